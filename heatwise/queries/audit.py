"""Data quality queries for the stored readings."""

from pyspark.sql import DataFrame, SparkSession

from heatwise.operators import audit
from heatwise.sources.readers import read_table


def dropout_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each sensor outage with its length, time range and adjacent non-zero readings."""
    return audit.find_dropout_runs(read_table(spark, data_dir, "measurements"))


DROPOUT_RUNS_SQL = """
WITH neighbours AS (
    SELECT *, count(nullif(gas1, 0)) OVER heat AS run, lag(gas1) OVER heat AS earlier, lead(gas1) OVER heat AS later
    FROM measurements WINDOW heat AS (PARTITION BY unit_id, heatid ORDER BY datetime, id)
)
SELECT first(id ORDER BY datetime, id) AS first_id, last(id ORDER BY datetime, id) AS last_id, unit_id, heatid,
    min(datetime) AS start_time, max(datetime) AS end_time, count(*) AS n_readings,
    first(earlier ORDER BY datetime, id) AS gas_before, last(later ORDER BY datetime, id) AS gas_after
FROM neighbours WHERE gas1 = 0 GROUP BY unit_id, heatid, run
"""


def frozen_sensor_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find runs in which the sensor reported the same non-zero value five or more times in a row."""
    return audit.find_stuck_sensor_runs(read_table(spark, data_dir, "measurements"))


FROZEN_SENSOR_RUNS_SQL = """
WITH runs AS (
    SELECT *,
        row_number() OVER (PARTITION BY unit_id, heatid ORDER BY datetime, id)
        - row_number() OVER (PARTITION BY unit_id, heatid, gas1 ORDER BY datetime, id) AS run
    FROM measurements
)
SELECT first(id ORDER BY datetime, id) AS first_id, unit_id, heatid, gas1,
    min(datetime) AS start_time, max(datetime) AS end_time, count(DISTINCT datetime) AS n_readings
FROM runs WHERE gas1 <> 0 GROUP BY unit_id, heatid, gas1, run HAVING n_readings >= 5
"""


def recovered_heats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize readings by time gap to recover the actual heats, even when the heat counter is stuck."""
    return audit.summarize_heat_parts(read_table(spark, data_dir, "measurements"))


HEAT_PARTS_SQL = """
WITH paused AS (
    SELECT *, coalesce(epoch(datetime - lag(datetime) OVER heat) > 300, true) AS begins
    FROM measurements WINDOW heat AS (PARTITION BY unit_id, heatid ORDER BY datetime, id)
)
SELECT *, count(*) FILTER (begins) OVER (PARTITION BY unit_id, heatid ORDER BY datetime, id) AS part_no FROM paused
"""
RECOVERED_HEATS_SQL = f"""
SELECT unit_id, heatid, part_no, min(datetime) AS start_time, max(datetime) AS end_time, count(*) AS n_readings,
    first(end_t ORDER BY datetime, id) FILTER (end_t IS NOT NULL) AS end_t
FROM ({HEAT_PARTS_SQL}) GROUP BY unit_id, heatid, part_no
"""


def heat_sequence_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that each converter's heats ran in ``heatid`` order without overlapping."""
    return audit.audit_heat_sequence(read_table(spark, data_dir, "measurements"))


HEAT_SEQUENCE_AUDIT_SQL = """
SELECT *, lag(heatid) OVER unit AS previous_heatid, heatid - previous_heatid - 1 AS skipped_ids,
    epoch(start_time - lag(end_time) OVER unit) AS idle_seconds,
    CASE WHEN previous_heatid IS NULL THEN 'first' WHEN start_time < lag(start_time) OVER unit THEN 'out_of_order'
        WHEN idle_seconds <= 0 THEN 'overlap' ELSE 'ok' END AS finding
FROM (SELECT unit_id, heatid, min(datetime) AS start_time, max(datetime) AS end_time FROM measurements GROUP BY ALL)
WINDOW unit AS (PARTITION BY unit_id ORDER BY heatid)
"""


def late_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find late-arriving and duplicate readings."""
    return audit.find_late_readings(read_table(spark, data_dir, "measurements"))


LATE_READINGS_SQL = """
SELECT id, unit_id, heatid, datetime,
    epoch(max(datetime) OVER (PARTITION BY unit_id ORDER BY id) - datetime) AS late_seconds,
    id > min(id) OVER (PARTITION BY unit_id, heatid, datetime, gas1, end_t) AS is_repeat
FROM measurements QUALIFY late_seconds > 0 OR is_repeat
"""


def daily_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the drift of each converter's daily mean gas level from its training baseline."""
    return audit.daily_drift(read_table(spark, data_dir, "measurements"))


DAILY_DRIFT_SQL = """
SELECT *, (mean_gas1 - train_mean) / nullif(train_std, 0) AS shift
FROM (
    SELECT unit_id, datetime_corrected::DATE AS reading_date, count(*) AS n_readings,
        avg((gas1 = 0)::INT) AS dropout_share, avg(nullif(gas1, 0)) AS mean_gas1
    FROM measurements GROUP BY ALL
) LEFT JOIN (
    SELECT unit_id, avg(gas1) AS train_mean, stddev_samp(gas1) AS train_std
    FROM measurements WHERE gas1 <> 0 AND datetime_corrected < DATE '2023-01-29' GROUP BY unit_id
) USING (unit_id)
"""
