"""Queries that parse, validate and store incoming converter data and client requests."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from heatwise.functions.clock import format_timestamp
from heatwise.operators import validation
from heatwise.plans import loading
from heatwise.session import create_scratch_folder
from heatwise.sources.csv import parse_upload_lines
from heatwise.sources.readers import read_table
from heatwise.sources.store import PROVENANCE_COLUMNS, MeasurementStore
from heatwise.sources.table import Table

LOADED_COLUMNS = [
    *PROVENANCE_COLUMNS,
    "unit_id",
    "heatid",
    "datetime",
    "datetime_corrected",
    "end_t",
    "gas1",
    "reading_date",
]
_RAW_COLUMNS = ["row_id", "unit_id", "heatid", "datetime", "end_t", "gas1"]

_NUMBER_PATTERN = r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?"
_TIME_PATTERN = r"^(\d{4}-\d\d-\d\d[T ]([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{1,6})?)(Z|[+-]\d\d:\d\d)?$"

# Adds typed columns and rejection reasons to a relation named ``cells``.
CHECKED_CELLS_SQL = rf"""
SELECT *,
    CASE WHEN regexp_full_match(trim(heatid, ' '), '[+-]?[0-9]+(\.0+)?')
        THEN try_cast(split_part(heatid, '.', 1) AS BIGINT) END AS typed_heatid,
    try_cast(regexp_extract(trim(datetime, ' '), '{_TIME_PATTERN}', 1) AS TIMESTAMP) AS typed_datetime,
    CASE WHEN regexp_full_match(trim(end_t, ' '), '{_NUMBER_PATTERN}') AND isfinite(try_cast(end_t AS DOUBLE))
        THEN try_cast(end_t AS DOUBLE) END AS typed_end_t,
    CASE WHEN regexp_full_match(trim(gas1, ' '), '{_NUMBER_PATTERN}') AND isfinite(try_cast(gas1 AS DOUBLE))
        THEN try_cast(gas1 AS DOUBLE) END AS typed_gas1,
    concat_ws(',',
        CASE WHEN typed_heatid IS NULL THEN if(trim(heatid, ' ') <> '', 'heatid:invalid', 'heatid:missing') END,
        CASE WHEN typed_datetime IS NULL
            THEN if(trim(datetime, ' ') <> '', 'datetime:invalid', 'datetime:missing') END,
        CASE WHEN typed_end_t IS NULL AND lower(trim(end_t, ' ')) NOT IN ('', 'nan') THEN 'end_t:invalid' END,
        CASE WHEN typed_gas1 IS NULL THEN if(trim(gas1, ' ') <> '', 'gas1:invalid', 'gas1:missing') END
    ) AS reasons
FROM cells
"""
_TYPED_READING_SQL = """
    unit_id, typed_heatid AS heatid, typed_datetime AS datetime,
    typed_datetime - INTERVAL 5 SECOND AS datetime_corrected, typed_end_t AS end_t, typed_gas1 AS gas1
"""


def csv_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the data lines of all uploads into string columns, handling any column order, quoting or line endings."""
    return parse_upload_lines(read_table(spark, data_dir, "csv_uploads"))


CSV_SCAN_SQL = r"""
WITH files AS (
    SELECT *, regexp_split_to_array(regexp_replace(file_text, '^\x{FEFF}', ''), '\r?\n') AS lines FROM csv_uploads
), lines AS (
    SELECT upload_id, unit_id, unnest(lines) AS line, generate_subscripts(lines, 1) AS line_no FROM files
), split AS (
    SELECT *, [
        nullif(if(cell LIKE '"%"', replace(cell[2:-2], '""', '"'), cell), '')
        FOR cell IN regexp_extract_all(line || ',', '("(?:[^"]|"")*"|[^,]*),', 1)
    ] AS cells
    FROM lines
)
SELECT data.upload_id, data.line_no, data.unit_id,
    data.cells[list_position(header.cells, 'heatid')] AS heatid,
    data.cells[list_position(header.cells, 'datetime')] AS datetime,
    data.cells[list_position(header.cells, 'gas1')] AS gas1,
    data.cells[list_position(header.cells, 'end_t')] AS end_t
FROM split data JOIN split header USING (upload_id)
WHERE header.line_no = 1 AND data.line_no > 1 AND data.line <> ''
"""
_CHECKED_LINES_SQL = f"WITH cells AS ({CSV_SCAN_SQL}) {CHECKED_CELLS_SQL}"
_CHECKED_RAW_SQL = f"WITH cells AS (FROM raw_readings) {CHECKED_CELLS_SQL}"


def validate_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw readings that pass validation, cast to their target types."""
    validated_df = validation.validate_raw_readings(
        read_table(spark, data_dir, "raw_readings")
    )
    return validation.select_valid_readings(validated_df).select(*_RAW_COLUMNS)


_VALID_RAW_SQL = (
    f"SELECT row_id, {_TYPED_READING_SQL} FROM ({_CHECKED_RAW_SQL}) WHERE reasons = ''"
)
VALIDATE_ROWS_SQL = f"SELECT * EXCLUDE (datetime_corrected) FROM ({_VALID_RAW_SQL})"


def rejected_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine invalid raw readings and return them with their original values and rejection reasons."""
    quarantine = Table(spark, create_scratch_folder(spark, "quarantine"))
    quarantine.append(
        validation.rejected(
            validation.validate_raw_readings(
                read_table(spark, data_dir, "raw_readings")
            )
        )
    )
    return quarantine.read().select(*_RAW_COLUMNS, "remark", "reasons")


REJECTED_ROWS_SQL = f"""
SELECT row_id, unit_id, heatid, datetime, end_t, gas1, remark, reasons FROM ({_CHECKED_RAW_SQL}) WHERE reasons <> ''
"""


def validate_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each distinct prediction request and report its validation errors."""
    return validation.parse_requests(
        read_table(spark, data_dir, "prediction_requests")
    ).select(
        "request_id",
        "unit_id",
        *validation.REQUEST_FIELDS,
        format_timestamp("datetime").alias("cutoff_text"),
        F.col("errors").isNull().alias("is_valid"),
        "errors",
    )


VALIDATE_REQUESTS_SQL = f"""
WITH bodies AS (
    SELECT DISTINCT request_id, unit_id, CASE WHEN try(json_type(payload)) = 'OBJECT' THEN payload END AS body
    FROM prediction_requests
), cells AS (
    SELECT *, body ->> 'gas1' AS gas1, body ->> 'datetime' AS datetime, body ->> 'heatid' AS heatid, '' AS end_t
    FROM bodies
), decoded AS (
    SELECT *, CASE WHEN body IS NULL THEN 'payload' ELSE nullif(concat_ws(',',
        CASE WHEN typed_gas1 IS NULL THEN 'gas1' END,
        CASE WHEN typed_datetime IS NULL THEN 'datetime' END,
        CASE WHEN typed_heatid IS NULL THEN 'heatid' END), '') END AS errors
    FROM ({CHECKED_CELLS_SQL})
)
SELECT request_id, unit_id, typed_gas1 AS gas1, typed_datetime AS datetime, typed_heatid AS heatid,
    strftime(typed_datetime, '%Y-%m-%d %H:%M:%S') AS cutoff_text, errors IS NULL AS is_valid, errors
FROM decoded
"""


def upload_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the valid lines, rejected lines and errors per column for each uploaded file."""
    uploads_df = read_table(spark, data_dir, "csv_uploads")
    return validation.build_upload_report(
        uploads_df, validation.validate_raw_readings(parse_upload_lines(uploads_df))
    )


UPLOAD_REPORT_SQL = f"""
SELECT upload_id, upload.unit_id, file_name, count(line_no) AS data_lines,
    count(*) FILTER (reasons = '') AS valid_lines,
    count(*) FILTER (reasons <> '') AS rejected_lines,
    count(*) FILTER (contains(reasons, 'heatid')) AS bad_heatid,
    count(*) FILTER (contains(reasons, 'datetime')) AS bad_datetime,
    count(*) FILTER (contains(reasons, 'end_t')) AS bad_end_t,
    count(*) FILTER (contains(reasons, 'gas1')) AS bad_gas1,
    count(DISTINCT typed_heatid) FILTER (reasons = '') AS n_heats,
    min(typed_datetime) FILTER (reasons = '') AS first_time,
    max(typed_datetime) FILTER (reasons = '') AS last_time,
    if(valid_lines > 0, 'inserted', 'no_valid_rows') AS outcome
FROM csv_uploads upload LEFT JOIN ({_CHECKED_LINES_SQL}) USING (upload_id)
GROUP BY 1, 2, 3
"""


def ingest_csv_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all uploads into a new store, quarantining invalid lines, and return the stored rows."""
    store, quarantine = _create_temp_store(spark)
    loading.ingest_uploads(
        read_table(spark, data_dir, "csv_uploads"), store, quarantine
    )
    return store.read_stored().select(*LOADED_COLUMNS)


INGEST_CSV_FILES_SQL = f"""
SELECT upload_id, line_no, {_TYPED_READING_SQL}, typed_datetime::DATE AS reading_date
FROM ({_CHECKED_LINES_SQL}) WHERE reasons = ''
"""


def append_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the valid raw readings to a seeded measurement store, assigning new ids, and return all rows."""
    store, quarantine = create_seeded_store(spark, data_dir)
    loading.append_raw(read_table(spark, data_dir, "raw_readings"), store, quarantine)
    return store.read()


APPEND_READINGS_SQL = f"""
FROM measurements
UNION ALL
SELECT (SELECT coalesce(max(id), 0) FROM measurements) + row_number() OVER (ORDER BY row_id), * EXCLUDE (row_id)
FROM ({_VALID_RAW_SQL})
"""


def merge_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the valid raw readings into a keyed store built from the measurements, and return all rows."""
    folder = create_scratch_folder(spark, "keyed-store")
    store = loading.KeyedStore(spark, f"{folder}/store")
    store.build(read_table(spark, data_dir, "measurements"))
    store.merge(
        read_table(spark, data_dir, "raw_readings"),
        Table(spark, f"{folder}/quarantine"),
    )
    return store.read()


MERGE_READINGS_SQL = f"""
WITH versions AS (
    SELECT false AS in_batch, * FROM measurements UNION ALL SELECT true, * FROM ({_VALID_RAW_SQL})
)
SELECT unit_id, heatid, datetime,
    last(datetime_corrected ORDER BY in_batch, id) AS datetime_corrected,
    last(end_t ORDER BY in_batch, id) FILTER (end_t IS NOT NULL) AS end_t,
    last(gas1 ORDER BY in_batch, id) AS gas1,
    CASE WHEN bool_and(in_batch) THEN 'inserted' WHEN bool_or(in_batch) THEN 'matched' ELSE 'stored' END AS origin
FROM versions GROUP BY ALL
"""


def scan_up_to(
    spark: SparkSession,
    data_dir: str,
    cutoff: datetime = datetime(2023, 1, 29, 0, 0, 2, 750_000),
) -> DataFrame:
    """Store the measurements partitioned by day, and return the history as of ``cutoff``."""
    store, _ = create_seeded_store(spark, data_dir)
    return store.read_up_to(cutoff)


SCAN_UP_TO_SQL = "FROM measurements WHERE datetime <= TIMESTAMP '2023-01-29 00:00:02'"


def create_seeded_store(
    spark: SparkSession, data_dir: str
) -> tuple[MeasurementStore, Table]:
    """Create a temporary store seeded with the measurements table, and an empty quarantine table."""
    store, quarantine = _create_temp_store(spark)
    store.append(read_table(spark, data_dir, "measurements"))
    return store, quarantine


def _create_temp_store(spark: SparkSession) -> tuple[MeasurementStore, Table]:
    folder = create_scratch_folder(spark, "store")
    return MeasurementStore(spark, f"{folder}/store"), Table(
        spark, f"{folder}/quarantine"
    )
