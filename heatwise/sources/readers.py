"""One way in for every kind of source, always with the declared schema."""

import logging
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from heatwise.config import DEFAULT_PLANT, Plant
from heatwise.operators.validation import (
    select_valid_readings,
    validate_raw_readings,
    filter_invalid_measurements,
    rejected,
    measurement_error_columns,
    filter_valid_measurements,
)
from heatwise.schema import HEAT_KEY, MEASUREMENTS, TABLES
from heatwise.session import materialize
from heatwise.sources.csv import read_csv_lines
from heatwise.sources.database import Database
from heatwise.sources.store import MeasurementStore
from heatwise.sources.table import Table

log = logging.getLogger(__name__)

MAX_LOGGED_EXAMPLES = 20
SOURCE_KINDS = ("store", "parquet", "csv", "database")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a plant table from ``<data_dir>/<name>.parquet`` with its declared schema."""
    return spark.read.schema(TABLES[name]).parquet(f"{data_dir}/{name}.parquet")


def read_parquet(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read the ``schema`` columns from Parquet files. Raise ``ValueError`` on a missing column or type mismatch."""
    df = spark.read.parquet(path)
    dtypes = dict(df.dtypes)
    mismatches = [
        field.simpleString()
        for field in schema
        if dtypes.get(field.name) != field.dataType.simpleString()
    ]
    if mismatches:
        raise ValueError(f"{path} lacks the columns {', '.join(mismatches)}.")
    return df.select(*schema.names)


def validate_csv_files(
    spark: SparkSession, path: str, unit_id: int | None = None
) -> DataFrame:
    """Read and validate CSV files with headers. ``unit_id`` is the default converter id for lines without one."""
    lines = read_csv_lines(spark, path)
    if unit_id is not None:
        lines = lines.fillna({"unit_id": str(unit_id)})
    return validate_raw_readings(lines)


class ValidationResult(NamedTuple):
    """The result of validating stored readings: valid rows, skipped rows with rejection reasons, and row counts."""

    valid: DataFrame
    skipped: DataFrame
    rows_read: int
    rows_kept: int

    def report(self) -> DataFrame:
        """Return one row per skipped reading, with the ``rows_read`` and ``rows_kept`` totals."""
        count_cols = [
            F.lit(getattr(self, name)).cast("bigint").alias(name)
            for name in ("rows_read", "rows_kept")
        ]
        return self.skipped.select("id", *HEAT_KEY, "datetime", "reasons", *count_cols)


def validate_stored_readings(
    readings: DataFrame, quarantine: Table | None = None
) -> ValidationResult:
    """Validate an immutable snapshot of typed readings. Log skipped rows and overwrite ``quarantine`` with them.

    Errors are counted in one pass. Only columns with errors are checked again, so later scans can prune the rest.
    """
    error_cols = measurement_error_columns()
    count_exprs = [
        F.count("*"),
        F.count(F.coalesce(*error_cols.values())),
        *map(F.count, error_cols.values()),
    ]
    rows_read, n_skipped, *error_counts = readings.agg(*count_exprs).first()
    failures = {name: count for name, count in zip(error_cols, error_counts) if count}
    skipped = filter_invalid_measurements(readings if n_skipped else readings.limit(0))
    if n_skipped:
        examples = [
            tuple(row)
            for row in skipped.select("id", "reasons").take(MAX_LOGGED_EXAMPLES)
        ]
        log.warning(
            "Skipped %d of %d stored rows, by column %s, such as %s",
            n_skipped,
            rows_read,
            failures,
            examples,
        )
    if quarantine is not None:
        quarantine.replace(skipped)
    return ValidationResult(
        filter_valid_measurements(readings, list(failures)),
        skipped,
        rows_read,
        rows_read - n_skipped,
    )


def read_readings(
    spark: SparkSession,
    kind: str,
    location: str | Database,
    plant: Plant = DEFAULT_PLANT,
    quarantine: Table | None = None,
) -> DataFrame:
    """Return the valid readings from a source in the measurements schema. Read errors propagate to the caller.

    Args:
        spark: The Spark session.
        kind: One of ``SOURCE_KINDS``. CSV files have no ids, so ``id`` is null; use
            :func:`heatwise.plans.loading.parse_file_readings` to assign them.
        location: A path or, for a database source, a JDBC URL or a :class:`Database`.
        plant: Provides the sensor delay for sources that lack the corrected timestamp.
        quarantine: Table for invalid rows and their rejection reasons. Their count is logged even without it.
    """
    match kind:
        case "store":
            return validate_stored_readings(
                MeasurementStore(spark, location).read(), quarantine
            ).valid
        case "parquet":
            return validate_stored_readings(
                read_parquet(spark, location, MEASUREMENTS), quarantine
            ).valid
        case "csv":
            readings = filter_valid_lines(
                validate_csv_files(spark, location), plant, quarantine
            )
            return readings.withColumn("id", F.lit(None).cast("bigint")).select(
                *MEASUREMENTS.names
            )
        case "database":
            # Materialize a snapshot: jobs scan their input several times, and a live table could change between scans.
            database = (
                location if isinstance(location, Database) else Database(location)
            )
            return validate_stored_readings(
                materialize(database.read(spark)), quarantine
            ).valid
    raise ValueError(
        f"Unknown kind of source {kind!r}; choose one of {', '.join(SOURCE_KINDS)}."
    )


def filter_valid_lines(
    validated: DataFrame, plant: Plant = DEFAULT_PLANT, quarantine: Table | None = None
) -> DataFrame:
    """Return the lines that passed validation, parsed once. Report the rest as in :func:`validate_stored_readings`."""
    validated = materialize(validated)
    if n_rejected := rejected(validated).count():
        log.warning("Skipped %d of %d lines", n_rejected, validated.count())
    if quarantine is not None:
        quarantine.replace(rejected(validated))
    return select_valid_readings(validated, plant)
