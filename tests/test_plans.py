"""Test that physical query plans scale to large tables."""

import re

import pytest

from heatwise.operators import series
from heatwise.operators.features import train_serve_skew, training_table
from heatwise.plans.refresh import refresh_training_table
from heatwise.queries import (
    audit,
    features,
    heats,
    outcomes,
    profiling,
    repair,
    selection,
)
from heatwise.sources import csv
from heatwise.sources.readers import read_readings
from tests.compare import assert_same_rows


@pytest.fixture
def plan(capsys, configure):
    configure("spark.sql.maxMetadataStringLength", 10_000)

    def explain(df) -> str:
        df.explain()
        return capsys.readouterr().out

    return explain


@pytest.mark.parametrize(
    ("query", "columns"),
    [
        (profiling.threshold_counts, {"unit_id", "end_t"}),
        (repair.interpolate_global, {"id", "unit_id", "heatid", "gas1"}),
        (audit.heat_sequence_audit, {"unit_id", "heatid", "datetime"}),
        (
            outcomes.deviation_bin_counts,
            {"id", "unit_id", "heatid", "datetime", "end_t"},
        ),
    ],
)
def test_scans_prune_unused_columns(spark, small_dir, plan, query, columns):
    schemas = re.findall(r"ReadSchema: struct<(.*)>", plan(query(spark, small_dir)))
    assert set(re.findall(r"(\w+):", ",".join(schemas))) == columns


def test_layout_sampling_of_validated_readings_reads_only_key_columns(
    spark, small_dir, plan, monkeypatch
):
    sample_plans = []
    monkeypatch.setattr(
        series, "checkpoint", lambda df: sample_plans.append(plan(df)) or df
    )
    series.Layout.of(
        read_readings(spark, "parquet", f"{small_dir}/measurements.parquet")
    )
    [schema] = re.findall(r"ReadSchema: struct<(.*)>", "".join(sample_plans))
    assert set(re.findall(r"(\w+):", schema)) == {"id", "unit_id", "heatid", "datetime"}


def test_heat_tail_applies_group_limit_before_shuffle(spark, small_dir, plan):
    assert re.search(
        r"Exchange.*\n.*WindowGroupLimit.*Partial",
        plan(selection.heat_tail(spark, small_dir)),
    )


@pytest.mark.parametrize(
    "query", [features.running_features, heats.heat_summary, audit.late_readings]
)
def test_windows_over_long_series_are_partitioned_by_block(
    spark, awkward_dir, as_if_huge, plan, monkeypatch, query
):
    # A checkpoint would truncate the lineage and hide upstream windows from the plan.
    monkeypatch.setattr("heatwise.operators.repair.checkpoint", lambda df: df)
    windows = re.findall(
        r"windowspecdefinition\(([^()]*\bid#[^()]*)", plan(query(spark, awkward_dir))
    )
    assert windows and all("_block_" in window for window in windows)


def test_training_table_avoids_python_udfs_cross_joins_and_single_partitions(
    awkward_readings, as_if_huge, plan
):
    assert not re.search(
        "Python|Pandas|Cartesian|NestedLoop|SinglePartition",
        plan(training_table(awkward_readings)),
    )


def get_shuffled_columns(df, capsys) -> set[str]:
    df.explain("formatted")
    exchange_inputs = re.findall(
        r"\(\d+\) Exchange\nInput \[\d+\]: (.*)", capsys.readouterr().out
    )
    return set(re.findall(r"(\w+)#", ",".join(exchange_inputs)))


def test_reading_refreshed_training_table_shuffles_only_keys(
    tmp_path, awkward_readings, configure, capsys
):
    [median_id] = awkward_readings.approxQuantile("id", [0.5], 0)
    refresh_training_table(awkward_readings.where(f"id <= {median_id}"), tmp_path)
    refreshed = refresh_training_table(awkward_readings, tmp_path)
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    assert get_shuffled_columns(refreshed, capsys) & {"id", "gas1_mean"} == {"id"}
    assert_same_rows(refreshed, training_table(awkward_readings))


def test_csv_header_detection_does_not_sort_lines(
    spark, tmp_path, configure, plan, monkeypatch
):
    (tmp_path / "a.csv").write_text("gas1,heatid\n" + "9,1\n" * 7)
    (tmp_path / "b.csv").write_text("heatid,gas1\n" + "1,9\n" * 7)
    configure("spark.sql.files.minPartitionNum", 1)
    configure("spark.sql.execution.arrow.maxRecordsPerBatch", 3)
    plans = []
    monkeypatch.setattr(csv, "checkpoint", lambda df: plans.append(plan(df)) or df)
    assert (
        csv.read_csv_lines(spark, str(tmp_path)).select("heatid", "gas1").collect()
        == [("1", "9")] * 14
    )
    assert plans and "Sort" not in "".join(plans)


def test_train_serve_skew_sorts_readings_once(awkward_readings, configure, plan):
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    assert (
        len(re.findall(r"Sort \[.*datetime#", plan(train_serve_skew(awkward_readings))))
        == 1
    )
