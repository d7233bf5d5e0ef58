"""Ingestion jobs that validate readings, quarantine invalid rows, and append or upsert the rest.

Pass a ``commit_label`` to make a load idempotent: writes already committed under that label are skipped.
"""

import logging
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from heatwise.config import DEFAULT_PLANT, Plant
from heatwise.functions.numbers import last_known
from heatwise.operators.running import RowNumber
from heatwise.operators.selection import date_bounds
from heatwise.operators.series import Series
from heatwise.operators.validation import (
    select_valid_readings,
    validate_raw_readings,
    is_valid_row,
    rejected,
)
from heatwise.schema import HEAT_KEY, MEASUREMENTS
from heatwise.session import checkpoint, materialize, materialized
from heatwise.sources.csv import parse_upload_lines
from heatwise.sources.readers import validate_csv_files, filter_valid_lines
from heatwise.sources.store import PROVENANCE_COLUMNS, MeasurementStore
from heatwise.sources.table import Table

log = logging.getLogger(__name__)

READING_KEY = [*HEAT_KEY, "datetime"]
FILE_SORT_COLUMNS = ["datetime", *HEAT_KEY, "copy_no"]
READING_VALUE_COLUMNS = ["datetime_corrected", "end_t", "gas1"]


class LoadReport(NamedTuple):
    """Counts of valid and quarantined rows in a load."""

    inserted: int
    rejected: int


def ingest_uploads(
    uploads: DataFrame,
    store: MeasurementStore,
    quarantine: Table,
    commit_label: str | None = None,
    plant: Plant = DEFAULT_PLANT,
    order_by: Sequence[str] = tuple(PROVENANCE_COLUMNS),
) -> LoadReport:
    """Append valid rows from uploaded CSV files, assigning ids in upload and line order by default."""
    return _load_batch(
        validate_raw_readings(parse_upload_lines(uploads)),
        order_by,
        store,
        quarantine,
        commit_label,
        plant,
    )


def ingest_files(
    spark: SparkSession,
    path: str,
    store: MeasurementStore,
    quarantine: Table,
    unit_id: int | None = None,
    commit_label: str | None = None,
    plant: Plant = DEFAULT_PLANT,
) -> LoadReport:
    """Append valid rows from CSV files on disk, assigning ids in timestamp order.

    ``unit_id`` identifies the converter for files that have no such column.
    """
    validated = _add_duplicate_index(validate_csv_files(spark, path, unit_id))
    return _load_batch(
        validated, FILE_SORT_COLUMNS, store, quarantine, commit_label, plant
    )


def append_raw(
    raw: DataFrame,
    store: MeasurementStore,
    quarantine: Table,
    commit_label: str | None = None,
    plant: Plant = DEFAULT_PLANT,
) -> LoadReport:
    """Append valid raw logger rows, assigning ids in ``row_id`` order. Duplicates are kept."""
    return _load_batch(
        _add_duplicate_index(validate_raw_readings(raw)),
        ["row_id", "copy_no"],
        store,
        quarantine,
        commit_label,
        plant,
    )


def parse_upload_readings(
    uploads: DataFrame, quarantine: Table | None = None, plant: Plant = DEFAULT_PLANT
) -> DataFrame:
    """Return the readings that :func:`ingest_uploads` would write to an empty store, with provenance columns."""
    readings = filter_valid_lines(
        validate_raw_readings(parse_upload_lines(uploads)), plant, quarantine
    )
    return materialize(
        _assign_ids(readings, PROVENANCE_COLUMNS).select(
            *MEASUREMENTS.names, *PROVENANCE_COLUMNS
        )
    )


def parse_file_readings(
    spark: SparkSession,
    path: str,
    unit_id: int | None = None,
    quarantine: Table | None = None,
    plant: Plant = DEFAULT_PLANT,
) -> DataFrame:
    """Return the readings that :func:`ingest_files` would write to an empty store."""
    readings = filter_valid_lines(
        _add_duplicate_index(validate_csv_files(spark, path, unit_id)),
        plant,
        quarantine,
    )
    return materialize(
        _assign_ids(readings, FILE_SORT_COLUMNS).select(*MEASUREMENTS.names)
    )


class KeyedStore:
    """A store with one row per converter, heat and timestamp, where later versions overwrite earlier ones.

    A null temperature never overwrites an existing value. ``origin`` is ``stored`` for initial rows that no merge
    has matched, ``matched`` for initial rows matched by a merge, and ``inserted`` for rows added by a merge.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.table = Table(spark, path, key=READING_KEY, partition_by=["reading_date"])

    def build(self, readings: DataFrame) -> None:
        """Initialize the store from measurements, replacing any existing data."""
        self.table.replace(
            _merge_reading_versions(readings, "id").withColumn(
                "origin", F.lit("stored")
            )
        )

    def merge(
        self,
        raw: DataFrame,
        quarantine: Table,
        commit_label: str | None = None,
        plant: Plant = DEFAULT_PLANT,
    ) -> LoadReport:
        """Upsert a batch's valid rows, reading only partitions in its date range and writing only changed rows."""
        with materialized(validate_raw_readings(raw)) as validated:
            report = _quarantine_invalid(validated, quarantine, commit_label)
            changes = checkpoint(self._changes(select_valid_readings(validated, plant)))
        if not changes.isEmpty():
            self.table.append(changes, commit_label)
            self.table.compact()
        log.info(
            "Merged %d rows into %s and rejected %d",
            report.inserted,
            self.table.path,
            report.rejected,
        )
        return report

    def read(self) -> DataFrame:
        return self.table.read().select(*READING_KEY, *READING_VALUE_COLUMNS, "origin")

    def _changes(self, updates: DataFrame) -> DataFrame:
        batch = _merge_reading_versions(updates, "row_id")
        if not self.table.exists():
            return batch.withColumn("origin", F.lit("inserted"))
        row_values = F.struct(*READING_VALUE_COLUMNS, "origin")
        existing = self.table.read().filter(
            F.col("reading_date").between(*date_bounds(updates, "datetime"))
        )
        origin = F.when(F.col("old.origin") != "inserted", "matched").otherwise(
            "inserted"
        )
        return (
            batch.join(
                existing.select(*READING_KEY, row_values.alias("old")),
                READING_KEY,
                "left",
            )
            .withColumns({"end_t": F.coalesce("end_t", "old.end_t"), "origin": origin})
            .filter(~row_values.eqNullSafe(F.col("old")))
            .drop("old")
        )


def _load_batch(
    validated: DataFrame,
    order_by: Sequence[str],
    store: MeasurementStore,
    quarantine: Table,
    commit_label: str | None,
    plant: Plant,
) -> LoadReport:
    with materialized(validated) as cached:
        report = _quarantine_invalid(cached, quarantine, commit_label)
        if report.inserted:
            store.insert(select_valid_readings(cached, plant), order_by, commit_label)
    log.info(
        "Inserted %d rows into %s and rejected %d",
        report.inserted,
        store.table.path,
        report.rejected,
    )
    return report


def _quarantine_invalid(
    validated: DataFrame, quarantine: Table, commit_label: str | None
) -> LoadReport:
    report = LoadReport(
        *validated.agg(F.count_if(is_valid_row()), F.count_if(~is_valid_row())).first()
    )
    if report.rejected:
        quarantine.append(rejected(validated).drop("copy_no"), commit_label)
    return report


def _assign_ids(readings: DataFrame, order_by: Sequence[str]) -> DataFrame:
    return Series.of(readings, [], order_by).scan(readings, id=RowNumber())


def _add_duplicate_index(df: DataFrame) -> DataFrame:
    """Add ``copy_no`` as a tiebreaker for duplicate rows. Its values are nondeterministic until materialized."""
    return df.withColumn("copy_no", F.monotonically_increasing_id())


def _merge_reading_versions(readings: DataFrame, order_column: str) -> DataFrame:
    latest_values = [
        last_known(name, [order_column]).alias(name) for name in READING_VALUE_COLUMNS
    ]
    return (
        readings.groupBy(*READING_KEY)
        .agg(*latest_values)
        .withColumn("reading_date", F.to_date("datetime"))
    )
