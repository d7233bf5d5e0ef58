"""Tests for tables, stores and sources: round trips, idempotent and atomic writes, and read errors."""

import os
import uuid
from datetime import datetime
from pathlib import Path

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import AnalysisException, PySparkException
from pyspark.sql import functions as F

from heatwise.operators.features import training_table
from heatwise.operators.summary import heat_summary
from heatwise.plans import loading, refresh
from heatwise.plans.exploration import write_report
from heatwise.plans.preparation import write_splits
from heatwise.queries import heats, outcomes, profiling
from heatwise.session import materialized, create_scratch_folder
from heatwise.sources.csv import write_csv
from heatwise.sources.readers import read_readings
from heatwise.sources.store import MeasurementStore
from heatwise.sources.table import MERGE_FAN_IN, Table
from tests.compare import assert_same_rows, column, run_sql
from tests.made_up import (
    timestamp_at,
    make_raw_reading,
    make_reading,
    table,
    make_upload,
)


@pytest.fixture
def store(spark, tmp_path):
    return MeasurementStore(spark, tmp_path / "store")


@pytest.fixture
def quarantine(spark, tmp_path):
    return Table(spark, tmp_path / "quarantine")


def get_parquet_mtimes(folder) -> dict[Path, float]:
    return {path: path.stat().st_mtime for path in Path(folder).rglob("*.parquet")}


def test_append_is_atomic_and_idempotent_per_batch_label(spark, tmp_path):
    target_table = Table(spark, tmp_path)
    target_table.append(spark.range(2), "first")
    with pytest.raises((PySparkException, Py4JJavaError)):
        target_table.append(
            spark.range(2, 50).filter(F.assert_true(F.col("id") < 49).isNull()),
            "second",
        )
    assert column(target_table.read(), "id") == [0, 1]
    for _ in range(2):
        target_table.append(spark.range(2, 4), "second")
    assert column(Table(spark, tmp_path).read(), "id") == [0, 1, 2, 3]


def test_compaction_preserves_latest_row_per_key(spark, tmp_path):
    target = Table(spark, tmp_path, key=["id"])
    expected = {}
    for version in range(MERGE_FAN_IN + 3):
        target.append(
            spark.range(version // 2, version + 2, numPartitions=1).withColumn(
                "version", F.lit(version)
            )
        )
        target.compact()
        expected |= dict.fromkeys(range(version // 2, version + 2), version)
    assert sorted(target.read().collect()) == sorted(expected.items())
    assert len(target.superseded()) == MERGE_FAN_IN


def test_wide_table_drops_superseded_rows_at_any_file_position(spark, tmp_path):
    wide_table = Table(spark, tmp_path, key=["id"], wide=True)
    expected = {}
    for step in (1, 2, 7):
        wide_table.append(
            spark.range(0, 20_000, step, numPartitions=2).withColumn(
                "version", F.lit(step)
            )
        )
        expected |= dict.fromkeys(range(0, 20_000, step), step)
        assert sorted(wide_table.read().collect()) == sorted(expected.items())


def test_replace_keeps_previous_snapshot_readable(spark, tmp_path):
    target_table = Table(spark, tmp_path)
    target_table.append(spark.range(3))
    snapshot_df = target_table.read()
    target_table.replace(spark.range(5, 6))
    assert (column(target_table.read(), "id"), column(snapshot_df, "id")) == (
        [5],
        [0, 1, 2],
    )


def test_scratch_folders_are_created_in_checkpoint_dir(spark, configure, tmp_path):
    configure("spark.sql.legacy.setCommandRejectsSparkCoreConfs", False)
    configure("spark.checkpoint.dir", tmp_path)
    scratch_dir = Path(create_scratch_folder(spark, "test"))
    with materialized(spark.range(3)) as df:
        assert (df.count(), len(list(tmp_path.iterdir()))) == (3, 2)
    assert list(tmp_path.iterdir()) == [scratch_dir]


def test_ingest_stores_or_quarantines_every_line(spark, store, quarantine):
    # Synthetic data; the second data line is intentionally malformed.
    text = "gas1,heatid,datetime\n9,1,2023-01-01 23:59:59\nERR,1,2023-01-02 00:00:00\n0,1,2023-01-02 00:00:01\n"
    uploads = table(spark, "csv_uploads", [make_upload(8, text), make_upload(3, text)])
    for _ in range(2):
        assert loading.ingest_uploads(uploads, store, quarantine, "monday") == (4, 2)
    stored_rows = (
        store.read_stored().orderBy("id").select("id", "upload_id", "line_no").collect()
    )
    assert stored_rows == [(1, 3, 2), (2, 3, 4), (3, 8, 2), (4, 8, 4)]
    assert (
        quarantine.read().select("line_no", "gas1", "reasons").collect()
        == [(3, "ERR", "gas1:invalid")] * 2
    )


def test_append_does_not_modify_existing_files(spark, store, quarantine):
    store.append(
        table(spark, "measurements", [make_reading(40, 1, timestamp_at(0), 9)])
    )
    mtimes_before = get_parquet_mtimes(store.table.path)
    assert loading.append_raw(
        table(spark, "raw_readings", [make_raw_reading(1, gas1="")]), store, quarantine
    ) == (0, 1)
    assert get_parquet_mtimes(store.table.path) == mtimes_before
    batch = [
        make_raw_reading(9, gas1="2"),
        make_raw_reading(5, gas1="1"),
        make_raw_reading(9, gas1="2"),
    ]
    loading.append_raw(table(spark, "raw_readings", batch), store, quarantine)
    assert get_parquet_mtimes(store.table.path).items() > mtimes_before.items()
    assert store.read().orderBy("id").select("id", "gas1").collect() == [
        (40, 9),
        (41, 1),
        (42, 2),
        (43, 2),
    ]


def test_append_rejects_non_increasing_ids(spark, store):
    store.append(
        table(spark, "measurements", [make_reading(40, 1, timestamp_at(0), 9)])
    )
    with pytest.raises(ValueError, match="exceed"):
        store.append(
            table(spark, "measurements", [make_reading(40, 1, timestamp_at(1), 9)])
        )


def test_read_up_to_prunes_later_date_partitions(spark, store):
    timestamps = [
        datetime(2023, 1, 2, 0, 0, 2),
        datetime(2023, 1, 2, 0, 0, 2, 500),
        datetime(2023, 1, 3),
    ]
    store.append(
        table(
            spark,
            "measurements",
            [make_reading(id, 1, ts, 9) for id, ts in enumerate(timestamps)],
        )
    )
    for path in Path(store.table.path).glob("*/reading_date=2023-01-03/*.parquet"):
        path.write_text("spoilt on purpose, so that reading it would fail")
    assert column(store.read_up_to(datetime(2023, 1, 2, 0, 0, 2, 999_999)), "id") == [0]
    assert store.read_up_to(datetime(2020, 1, 1)).isEmpty()


def test_merge_preserves_labels_and_is_idempotent(spark, tmp_path, quarantine):
    keyed_store = loading.KeyedStore(spark, tmp_path / "keyed")
    keyed_store.build(
        table(
            spark,
            "measurements",
            [
                make_reading(1, 1, timestamp_at(9), 8),
                make_reading(2, 1, timestamp_at(10), 9, 1685),
            ],
        )
    )
    rows = [
        make_raw_reading(2, gas1="11"),
        make_raw_reading(1, gas1="10"),
        make_raw_reading(3, heatid="2", gas1="12"),
    ]
    keyed_store.merge(table(spark, "raw_readings", rows), quarantine)
    mtimes_before = get_parquet_mtimes(keyed_store.table.path)
    keyed_store.merge(table(spark, "raw_readings", rows * 2), quarantine)
    assert get_parquet_mtimes(keyed_store.table.path) == mtimes_before
    merged_rows = (
        keyed_store.read().orderBy("gas1").select("gas1", "end_t", "origin").collect()
    )
    assert merged_rows == [
        (8, None, "stored"),
        (11, 1685, "matched"),
        (12, None, "inserted"),
    ]


def test_incremental_refresh_rewrites_only_changed_heats(spark, tmp_path):
    rows = [
        make_reading(
            id, id // 2, timestamp_at(id), 10 + id, 1600 + id if id % 2 else None
        )
        for id in range(2, 24)
    ]
    rows += [
        make_reading(24, 12, timestamp_at(24), 0),
        make_reading(25, 1, timestamp_at(0), 9, unit_id=8),
    ]
    late_label = make_reading(26, 2, timestamp_at(3), 5, 1700)
    initial_df = table(spark, "measurements", rows)
    updated_df = table(spark, "measurements", [*rows, late_label])
    cases = [
        (refresh.refresh_heat_summary, heat_summary, {2, 12}),
        (refresh.refresh_training_table, training_table, {2, 3, 4, 5, 6, 12}),
    ]
    for update, rebuild, changed_heat_ids in cases:
        target_table = Table(spark, tmp_path / rebuild.__name__)
        for readings in (initial_df, updated_df, updated_df):
            result = update(readings, target_table.path)
        assert_same_rows(result.drop("n_new"), rebuild(updated_df))
        assert target_table.labels() == ["through_25", "through_26"]
        assert (
            set(column(target_table.read_batch("through_26"), "heatid", "heatid"))
            == changed_heat_ids
        )


@pytest.mark.parametrize(
    ("update", "rebuild"),
    [
        (refresh.refresh_heat_summary, heat_summary),
        (refresh.refresh_training_table, training_table),
    ],
)
def test_incremental_refreshes_during_outages_match_full_rebuild(
    awkward_readings, tmp_path, update, rebuild
):
    outage_ids = column(awkward_readings.filter("unit_id = 1 AND gas1 = 0"), "id")
    for last_id in (outage_ids[1], outage_ids[15], outage_ids[25], 10**16):
        result = update(awkward_readings.filter(F.col("id") <= last_id), tmp_path)
    assert_same_rows(result.drop("n_new"), rebuild(awkward_readings))


def test_write_splits_preserves_rows_and_partitions_by_split(
    awkward_readings, tmp_path
):
    training_df = training_table(awkward_readings)
    assert_same_rows(
        write_splits(training_df, tmp_path).drop("split_name"), training_df
    )
    partition_dirs = {path.parent.name for path in get_parquet_mtimes(tmp_path)}
    assert partition_dirs == {
        "split_name=train",
        "split_name=warmup",
        "split_name=test",
    }


def test_report_tables_match_reference_sql(
    spark, awkward_dir, awkward_readings, tmp_path
):
    definitions = vars(profiling) | vars(outcomes) | vars(heats)
    for name in write_report(awkward_readings, tmp_path).keys() - {"headlines"}:
        assert_same_rows(
            Table(spark, tmp_path / name).read(),
            run_sql(definitions[f"{name.upper()}_SQL"], awkward_dir),
        )


def test_csv_round_trip_with_multiple_input_splits(
    spark, awkward_readings, configure, tmp_path
):
    configure("spark.sql.files.maxPartitionBytes", 2000)
    write_csv(awkward_readings, f"{tmp_path}/export")
    omitted_cols = {
        "id": F.lit(None).cast("bigint"),
        "datetime_corrected": F.expr("datetime - INTERVAL 5 SECONDS"),
    }
    assert_same_rows(
        read_readings(spark, "csv", f"{tmp_path}/export"),
        awkward_readings.withColumns(omitted_cols),
    )


def test_ingest_supports_different_column_order_per_file(
    spark, tmp_path, store, quarantine
):
    (input_dir := tmp_path / "drop").mkdir()
    (input_dir / "a b.csv").write_text(
        "\ufeffheatid,datetime,gas1,end_t\r\n1,2023-01-01 00:00:02,8,1680\r\n"
    )
    (input_dir / "c.csv").write_text(
        "gas1,unit_id,datetime,heatid\n9,5,2023-01-01 00:00:01,2\n9,five,,2\n"
    )
    assert loading.ingest_files(
        spark, str(input_dir), store, quarantine, unit_id=3
    ) == (2, 1)
    stored_rows = (
        store.read()
        .orderBy("id")
        .select("id", "unit_id", "heatid", "gas1", "end_t")
        .collect()
    )
    assert stored_rows == [(1, 5, 2, 9, None), (2, 3, 1, 8, 1680)]
    assert quarantine.read().first().reasons == "unit_id:invalid,datetime:missing"


def test_ingest_quarantines_repeated_headers_and_reads_hidden_files(
    spark, tmp_path, store, quarantine
):
    (input_dir := tmp_path / "drop").mkdir()
    header = "heatid,datetime,gas1\n"
    (input_dir / "a.csv").write_text(
        f"{header}1,{timestamp_at(1)},8\n{header}{header}1,{timestamp_at(2)},9\n"
    )
    (input_dir / "_b.csv").write_text(
        f"{header}1,{timestamp_at(3)},10\n1,{timestamp_at(4)},\n"
    )
    (input_dir / "_SUCCESS").write_text("{\n}")
    assert loading.ingest_files(
        spark, str(input_dir), store, quarantine, unit_id=3
    ) == (3, 3)
    assert column(store.read(), "gas1") == [8, 9, 10]
    assert sorted(Path(row.file).name for row in quarantine.read().collect()) == [
        "_b.csv",
        "a.csv",
        "a.csv",
    ]
    assert column(
        loading.parse_file_readings(spark, str(input_dir / "_b.csv"), unit_id=3), "gas1"
    ) == [10]


def test_invalid_stored_rows_are_quarantined_and_logged(
    spark, store, quarantine, caplog
):
    nan, infinity = float("nan"), float("inf")
    rows = [
        make_reading(1, 1, timestamp_at(1), 9, nan),
        make_reading(2, None, timestamp_at(2), nan),
        make_reading(3, 1, timestamp_at(3), 9, infinity),
    ]
    store.append(table(spark, "measurements", rows))
    valid_df = read_readings(spark, "store", store.table.path, quarantine=quarantine)
    assert valid_df.select("id", "end_t").collect() == [(1, None)]
    assert column(quarantine.read(), "reasons") == [
        "heatid:missing,gas1:invalid",
        "end_t:invalid",
    ]
    assert "Skipped 2 of 3 stored rows" in caplog.text


def test_unreadable_sources_raise_errors(spark, tmp_path):
    spark.range(1).write.parquet(f"{tmp_path}/other")
    with pytest.raises(ValueError, match="kind of source"):
        read_readings(spark, "excel", str(tmp_path))
    with pytest.raises(ValueError, match="gas1:double"):
        read_readings(spark, "parquet", f"{tmp_path}/other")
    with pytest.raises(FileNotFoundError):
        read_readings(spark, "store", f"{tmp_path}/missing")
    with pytest.raises(AnalysisException):
        read_readings(spark, "csv", f"{tmp_path}/missing")
    with pytest.raises(Py4JJavaError):
        read_readings(spark, "database", "jdbc:nowhere:plant")
