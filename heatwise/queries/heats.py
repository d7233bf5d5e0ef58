"""Queries that summarise heats."""

from pyspark.sql import DataFrame, SparkSession

from heatwise.operators import heats, modes, summary
from heatwise.queries.features import STATUS_SQL
from heatwise.queries.repair import REPAIRED_SQL
from heatwise.sources.readers import read_table


def heat_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each heat's gas statistics, time range, duration and end temperature status."""
    return summary.heat_summary(read_table(spark, data_dir, "measurements"))


HEAT_SUMMARY_SQL = f"""
SELECT *, end_t - 1680 AS end_t_diff, {STATUS_SQL.format("end_t")} AS status
FROM (
    SELECT unit_id, heatid, count(*) AS n_readings,
        min(datetime_corrected) AS min_time, max(datetime_corrected) AS max_time,
        epoch(max_time - min_time) AS elapsed, hour(min_time)::INT AS start_hour, hour(max_time)::INT AS end_hour,
        day(min_time)::INT AS day_of_month, isodow(min_time) >= 6 AS is_weekend,
        avg(gas1) AS mean_gas1, stddev_samp(gas1) AS std_gas1, min(gas1) AS min_gas1, max(gas1) AS max_gas1,
        first(gas1 ORDER BY datetime, id) FILTER (gas1 IS NOT NULL) AS first_gas1,
        last(gas1 ORDER BY datetime, id) FILTER (gas1 IS NOT NULL) AS last_gas1,
        (last_gas1 - first_gas1) / nullif(count(gas1) - 1, 0) AS mean_diff_gas1,
        first(end_t ORDER BY datetime, id) FILTER (end_t IS NOT NULL) AS end_t
    FROM ({REPAIRED_SQL}) GROUP BY unit_id, heatid
)
"""


def heat_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each heat's first and last end temperature, and whether they differ."""
    return heats.heat_labels(read_table(spark, data_dir, "measurements"))


HEAT_LABELS_SQL = """
SELECT unit_id, heatid, count(end_t) AS n_labels,
    arg_min(end_t, position) AS first_end_t, arg_max(end_t, position) AS last_end_t,
    max(datetime) FILTER (end_t IS NOT NULL) AS label_time,
    coalesce(first_end_t <> last_end_t, false) AS labels_differ,
    count(*) - coalesce(max(position) FILTER (end_t IS NOT NULL), 0) AS unfilled_rows
FROM (SELECT *, row_number() OVER (PARTITION BY unit_id, heatid ORDER BY datetime, id) AS position FROM measurements)
GROUP BY unit_id, heatid
"""


def distinct_heats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each converter's distinct heats, numbered in order of first appearance."""
    return heats.distinct_heats(read_table(spark, data_dir, "measurements"))


DISTINCT_HEATS_SQL = """
SELECT unit_id, heatid, min(id) AS first_id,
    row_number() OVER (PARTITION BY unit_id ORDER BY min(id)) AS appearance_no, count(*) AS n_readings
FROM measurements GROUP BY unit_id, heatid
"""


def previous_heats(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each heat, return the end temperature and first and last gas values of the previous five heats."""
    return heats.previous_heats(read_table(spark, data_dir, "measurements"))


_LAG_COLUMNS_SQL = ", ".join(
    f"lag({column}, {offset}) OVER unit AS previous_{alias}_{offset}"
    for column, alias in [
        ("end_t", "end_t"),
        ("first_gas1", "first_gas"),
        ("last_gas1", "last_gas"),
    ]
    for offset in range(1, 6)
)
PREVIOUS_HEATS_SQL = f"""
SELECT unit_id, heatid, {_LAG_COLUMNS_SQL} FROM ({HEAT_SUMMARY_SQL})
WINDOW unit AS (PARTITION BY unit_id ORDER BY heatid)
"""


def latest_heat_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each reading with the end temperatures of the four heats before its converter's latest heat."""
    return heats.latest_heat_labels(read_table(spark, data_dir, "measurements"))


LATEST_HEAT_LABELS_SQL = f"""
WITH newest AS (FROM ({PREVIOUS_HEATS_SQL}) QUALIFY heatid = max(heatid) OVER (PARTITION BY unit_id))
SELECT id, unit_id, measurements.heatid, newest.heatid AS newest_heatid,
    previous_end_t_1 AS prev_end_t_1, previous_end_t_2 AS prev_end_t_2,
    previous_end_t_3 AS prev_end_t_3, previous_end_t_4 AS prev_end_t_4
FROM measurements JOIN newest USING (unit_id)
"""


def operating_modes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each heat to one of four operating modes by clustering on duration."""
    return modes.operating_modes(
        summary.heat_outcomes(read_table(spark, data_dir, "measurements"))
    )
