"""Test that block-partitioned series match standard window results and that block size stays bounded as a series grows."""

import random
from dataclasses import replace

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from heatwise.operators import running
from heatwise.operators.joins import BROADCAST_ROWS_SETTING, lookup_join
from heatwise.operators.repair import interpolate, mask_dropouts
from heatwise.operators.series import BLOCK_ROWS_SETTING, MAX_BLOCKS, Series, block_rows
from heatwise.schema import HEAT_KEY, READING_ORDER
from tests.compare import assert_same_rows


def split_series_randomly(readings, n_cuts: int) -> Series:
    sort_keys = readings.select(*HEAT_KEY, *READING_ORDER).toArrow().to_pylist()
    boundaries = sorted(
        random.Random(n_cuts).sample(sort_keys, n_cuts),
        key=lambda boundary: list(boundary.values()),
    )
    return replace(Series.of(readings, HEAT_KEY, READING_ORDER), cuts=boundaries)


@pytest.mark.parametrize("n_cuts", [1, 16, 300])
def test_scan_matches_single_window_for_any_block_boundaries(awkward_readings, n_cuts):
    df = awkward_readings.withColumn("gas1", mask_dropouts("gas1"))
    heat_window = Window.partitionBy(*HEAT_KEY).orderBy(*READING_ORDER)
    following_window = heat_window.rowsBetween(0, Window.unboundedFollowing)
    cases = {
        "number": (
            running.RowNumber(),
            F.row_number().over(heat_window).cast("bigint"),
        ),
        "total": (running.Sum("gas1"), F.sum("gas1").over(heat_window)),
        "high": (running.Max("gas1"), F.max("gas1").over(heat_window)),
        "low": (running.Min("gas1"), F.min("gas1").over(heat_window)),
        "first": (running.First("gas1"), F.first("gas1", True).over(heat_window)),
        "last": (running.Last("gas1"), F.last("gas1", True).over(heat_window)),
        "next": (
            running.BackwardFill("gas1"),
            F.first("gas1", True).over(following_window),
        ),
        "final": (
            running.SeriesAggregate(running.Last("gas1")),
            F.last("gas1", True).over(running.unbounded_frame(heat_window)),
        ),
        "std": (running.Moments("gas1"), F.stddev_samp("gas1").over(heat_window)),
        "lag": (running.Lags("gas1", 4), F.lag("gas1", 4).over(heat_window)),
    }
    actual = split_series_randomly(df, n_cuts).scan(
        df, **{name: aggregate for name, (aggregate, _) in cases.items()}
    )
    actual = actual.withColumns(
        {"std": running.Moments.sample_std(F.col("std")), "lag": F.get("lag", 3)}
    )
    expected = df.withColumns(
        {name: window_expr for name, (_, window_expr) in cases.items()}
    )
    assert_same_rows(actual.select("id", *cases), expected.select("id", *cases))


@pytest.mark.parametrize("n_cuts", [2, 300])
def test_interpolates_across_blocks_with_no_valid_readings(awkward_readings, n_cuts):
    df = awkward_readings.withColumn("gas1", mask_dropouts("gas1"))
    series = split_series_randomly(df, n_cuts)
    assert_same_rows(
        interpolate(df, series, "gas1"),
        interpolate(df, replace(series, cuts=[]), "gas1"),
    )


def test_variance_is_numerically_stable_with_large_mean(spark, configure):
    configure(BLOCK_ROWS_SETTING, 10)
    df = spark.range(1000).withColumn("value", 1e9 + F.col("id") % 2)
    moments = (
        Series.of(df, [], ["id"])
        .scan(df, all=running.SeriesAggregate(running.Moments("value")))
        .first()["all"]
    )
    assert moments.m2 == pytest.approx(250)


@pytest.mark.parametrize(
    "time", ["id", "0", "pow(1.0001, id)"], ids=["even", "all tied", "bunched"]
)
def test_skewed_key_is_split_into_small_blocks(spark, configure, time):
    configure(BLOCK_ROWS_SETTING, 1000)
    df = spark.range(90_000).selectExpr(
        "id", "if(id % 3 = 0, -1, id DIV 100) AS key", f"{time} AS time"
    )
    series = Series.of(df, ["key"], ["time", "id"])
    assert {boundary["key"] for boundary in series.cuts} == {-1}
    assert (
        series.tag(df).groupBy(*series.partition).count().agg(F.max("count")).first()[0]
        < 2500
    )


def test_block_count_is_bounded(spark, configure):
    configure("spark.sql.shuffle.partitions", 1_000_000)
    assert 10**13 / block_rows(spark, 10**13) <= MAX_BLOCKS


@pytest.mark.parametrize(("limit", "is_broadcast"), [(1000, True), (5, False)])
def test_lookup_join_broadcasts_only_within_row_limit(
    awkward_readings, configure, capsys, limit, is_broadcast
):
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    configure(BLOCK_ROWS_SETTING, 20)
    configure(BROADCAST_ROWS_SETTING, limit)
    counts_by_heat = awkward_readings.groupBy(*HEAT_KEY).count()
    joined = lookup_join(awkward_readings, counts_by_heat, HEAT_KEY, spread_by=["id"])
    joined.explain()
    assert ("BroadcastHashJoin" in capsys.readouterr().out) == is_broadcast
    assert_same_rows(joined, awkward_readings.join(counts_by_heat, HEAT_KEY))
