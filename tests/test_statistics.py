"""Check non-SQL results against brute-force references or error bounds, and test degenerate inputs."""

import random
from collections import Counter

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pytest import approx

from heatwise.operators import audit, outcomes, profile
from heatwise.operators.splits import assign_group_folds, plan_fold_assignments
from heatwise.queries import heats, profiling
from tests.compare import column, run_sql
from tests.made_up import timestamp_at, make_reading, table


def reference_fold_assignment(
    sizes: list[int], n_folds: int
) -> tuple[list[int], list[int]]:
    folds, totals = [], [0] * n_folds
    for size in sorted(sizes, reverse=True):
        folds.append(totals.index(min(totals)))
        totals[folds[-1]] += size
    return folds, totals


def reference_k_medians(values: list[float]) -> tuple[list[int], list[float]]:
    values = np.array(values)
    centres = np.quantile(values, [1 / 8, 3 / 8, 5 / 8, 7 / 8])
    for _ in range(100):
        nearest = np.abs(values[:, None] - centres).argmin(axis=1)
        centres = np.array(
            [
                np.median(values[nearest == k]) if k in nearest else centres[k]
                for k in range(4)
            ]
        )
    return (nearest + 1).tolist(), centres[nearest].tolist()


def assert_near_rank(value: float, values: list[float], quantile: float) -> None:
    ranks = np.flatnonzero(np.sort(values) == value) + 1
    assert np.abs(ranks - quantile * len(values)).min() <= 0.001 * len(values) + 1


@given(
    st.lists(st.integers(1, 6) | st.integers(1, 300), max_size=60), st.integers(2, 7)
)
def test_fold_plan_matches_greedy_assignment(sizes, n_folds):
    plans, totals = plan_fold_assignments(Counter(sizes).items(), n_folds)
    folds = [
        plan.folds[offset % len(plan.folds)]
        for plan in plans
        for offset in range(plan.stop - plan.start)
    ]
    assert (folds, totals) == reference_fold_assignment(sizes, n_folds)


def test_group_folds_assign_each_heat_to_one_fold(awkward_readings, as_if_huge):
    assignments = (
        assign_group_folds(awkward_readings, 5)
        .orderBy(F.desc("n_rows"), "unit_id", "heatid")
        .collect()
    )
    folds, totals = reference_fold_assignment([heat.n_rows for heat in assignments], 5)
    assert [(heat.fold, heat.fold_rows) for heat in assignments] == [
        (fold, totals[fold]) for fold in folds
    ]
    assert sum(totals) == awkward_readings.count()


def test_operating_modes_match_reference_k_medians(spark, month_dir):
    actual = heats.operating_modes(spark, month_dir).toArrow().to_pydict()
    cluster_ids, centres = reference_k_medians(actual["elapsed"])
    assert (actual["mode_no"], actual["mode_elapsed"]) == (cluster_ids, approx(centres))


@pytest.mark.parametrize("tables", ["month_dir", "awkward_dir"])
def test_approximate_daily_quantiles(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    sql = "SELECT unit_id, datetime_corrected::DATE, list(gas1) FROM measurements WHERE gas1 <> 0 GROUP BY ALL"
    daily_values = run_sql(f"{sql} ORDER BY 1, 2", data_dir)[2].to_pylist()
    actual = (
        profiling.approx_gas_quantiles(spark, data_dir)
        .orderBy("unit_id", "reading_date")
        .collect()
    )
    for row, values in zip(actual, daily_values, strict=True):
        assert row.n_values == len(values)
        for name, quantile in profile.DAILY_QUANTILES.items():
            assert_near_rank(row[name], values, quantile)


def test_approximate_heat_counts_are_exact_at_low_cardinality(spark, awkward_dir):
    sql = """
    WITH days AS (SELECT datetime_corrected::DATE AS day, (unit_id, heatid) AS heat, gas1 FROM measurements)
    SELECT day, count(*), count(DISTINCT heat), count(DISTINCT heat) FILTER (gas1 = 0),
        (SELECT count(DISTINCT heat) FROM days earlier WHERE earlier.day <= days.day)
    FROM days GROUP BY day ORDER BY day
    """
    expected = [tuple(row.values()) for row in run_sql(sql, awkward_dir).to_pylist()]
    assert (
        profiling.approx_heat_counts(spark, awkward_dir)
        .orderBy("reading_date")
        .collect()
        == expected
    )


def test_high_cardinality_heat_counts_are_within_tolerance_and_ignore_duplicates(spark):
    readings = spark.range(200_000).selectExpr(
        "id % 7 AS unit_id",
        "id AS heatid",
        "id % 2 AS gas1",
        "TIMESTAMP_NTZ '2023-01-01' AS datetime_corrected",
    )
    original, duplicated = (
        profile.daily_heat_counts(df).first()[2:]
        for df in (readings, readings.union(readings))
    )
    assert original == duplicated == approx((200_000, 100_000, 200_000), rel=0.05)


def test_constant_column_has_zero_variance_despite_rounding(spark):
    readings = table(
        spark,
        "measurements",
        [make_reading(id, id, timestamp_at(id), 0.1, 1680 + id) for id in range(49)],
    )
    assert set(column(profile.sigma_outliers(readings), "side")) == {"high"}
    assert profile.gas_histogram(readings).collect() == [(0, 1, 0.1, 0, 49)]
    assert audit.daily_drift(readings).select(
        "train_std", "shift"
    ).distinct().collect() == [(0, None)]
    assert outcomes.linear_trend(readings, "gas1", "end_t").first() == (
        49,
        None,
        None,
        None,
    )
    assert outcomes.linear_trend(readings, "end_t", "gas1").first() == approx(
        (49, 0, 0.1, 1)
    )
    matrix = outcomes.correlation_matrix(readings, ["gas1", "end_t"]).orderBy(
        "column_a", "column_b"
    )
    assert [row.correlation for row in matrix.collect()] == [1, None, None, None]
