"""Tests against hand-calculated results for a dataset of ten readings."""

import json

import pytest
from pyspark.sql import functions as F
from pytest import approx

from heatwise import FeatureSet, Plant
from heatwise.functions import outcome
from heatwise.operators import features, heats
from heatwise.operators.repair import repair_dropouts
from heatwise.operators.validation import get_request_cutoffs
from tests.compare import column
from tests.made_up import timestamp_at, make_reading, make_request, table


@pytest.fixture
def readings(spark):
    rows = [
        make_reading(1, 10, timestamp_at(10), 0),
        make_reading(2, 10, timestamp_at(11), 2),
        make_reading(3, 10, timestamp_at(12), 0),
        make_reading(4, 10, timestamp_at(16), 6),
        make_reading(5, 10, timestamp_at(17), 0, 1669),
        make_reading(6, 11, timestamp_at(600), 0),
        make_reading(7, 11, timestamp_at(601), 12, 1690),
        make_reading(8, 13, timestamp_at(1200), 5, 1691),
        make_reading(9, 14, timestamp_at(1800), 7),
        make_reading(10, 14, timestamp_at(1801), 0),
    ]
    return table(spark, "measurements", rows[::-1])


def evaluate_expression(spark, expression, values):
    df = spark.range(1).select(
        F.posexplode(F.lit(values).cast("array<double>")).alias("id", "x")
    )
    return column(df.withColumn("result", expression("x")), "result")


def test_repair_interpolates_by_row_position_across_heats(readings):
    assert column(repair_dropouts(readings), "gas1") == [
        None,
        2,
        4,
        6,
        8,
        10,
        12,
        5,
        7,
        7,
    ]


def test_per_heat_repair_does_not_cross_heat_boundaries(readings):
    assert column(repair_dropouts(readings, "heat"), "gas1") == [
        None,
        2,
        4,
        6,
        6,
        None,
        12,
        5,
        7,
        7,
    ]


def test_rejects_unknown_repair_scope(readings):
    with pytest.raises(ValueError, match="scope"):
        features.training_table(readings, repair="plant")


def test_training_table(readings):
    actual = features.training_table(readings).orderBy("id").toArrow().to_pydict()
    assert actual["datetime"][0] == timestamp_at(5)
    assert actual["elapsed"] == [0, 1, 2, 6, 7, 0, 1, 0, 0, 1]
    assert actual["gas1_lag1"] == [None, None, 2, 4, 6, None, 10, None, None, 7]
    assert actual["gas1_first"] == [2] * 5 + [10, 10, 5, 7, 7]
    assert actual["gas1_std"] == approx([2.581989] * 5 + [1.414214] * 2 + [None, 0, 0])
    assert actual["prev_end_t_1"] == [None] * 5 + [1669, 1669, 1690, 1691, 1691]
    assert actual["end_t"] == [1669] * 5 + [1690, 1690, 1691, None, None]
    assert actual["status"] == ["lower"] * 5 + ["equal", "equal", "higher", None, None]


def test_training_table_uses_configured_columns_and_lag_counts(readings):
    feature_set = FeatureSet(sensor="co2", label="carbon", n_lags=2, n_previous=1)
    renamed_df = readings.withColumnsRenamed({"gas1": "co2", "end_t": "carbon"})
    training_df = features.training_table(
        renamed_df, Plant(target=1691, band=0), feature_set
    )
    assert training_df.columns == [
        *features.ID_COLUMNS,
        *feature_set.names,
        "carbon",
        "status",
    ]
    assert feature_set.names[:3] + feature_set.names[-2:] == [
        "co2",
        "co2_lag1",
        "co2_lag2",
        "prev_carbon_1",
        "elapsed",
    ]
    assert column(training_df, "status")[6:8] == ["lower", "equal"]


def test_latest_labels_are_the_same_on_every_row(readings):
    labels = (
        heats.latest_heat_labels(readings)
        .drop("id", "unit_id", "heatid")
        .distinct()
        .collect()
    )
    assert labels == [(14, 1691, 1690, 1669, None)]


def test_asof_features_use_request_time_truncated_to_seconds(spark, readings):
    payloads = [
        json.dumps({"gas1": 1, "datetime": timestamp_at(s).isoformat(), "heatid": 99})
        for s in (9.999, 12, 900)
    ]
    requests = table(
        spark,
        "prediction_requests",
        [make_request(*args) for args in enumerate(payloads)],
    )
    actual = (
        features.asof_features(get_request_cutoffs(requests), readings)
        .orderBy("request_id")
        .toArrow()
        .to_pydict()
    )
    assert actual["matched_id"] == [None, 3, 7]
    assert actual["gas1_mean"] == approx([None, 2 / 3, 6])
    assert actual["gas1_std"] == approx([None, 1.154701, 8.485281])
    assert actual["prev_end_t_1"] == [None, None, 1669]


def test_target_band_bounds_are_inclusive(spark):
    statuses = evaluate_expression(
        spark, outcome.status, [1669, 1670, 1690, 1691, None]
    )
    assert statuses == ["lower", "equal", "equal", "higher", None]


def test_deviation_bins_are_closed_on_the_right(spark):
    bin_numbers = evaluate_expression(spark, outcome.deviation_bin, [-50, 0, 50, 50.5])
    labels = [outcome.DEVIATION_LABELS[bin_number - 1] for bin_number in bin_numbers]
    assert labels == ["t <= -50", "-10 < t <= 0", "20 < t <= 50", "50 < t"]


def test_stop_cost_step_function(spark):
    costs = evaluate_expression(
        spark, outcome.stop_cost, [1679.9, 1680, 1689.9, 1690, 1705, 1e30, None]
    )
    assert costs == approx([100, 0, 0, 10, 20, 1e30, None])
