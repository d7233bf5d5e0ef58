"""Queries that filter, sample and sort readings."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from heatwise.operators import selection
from heatwise.queries.features import TRAINING_TABLE_SQL
from heatwise.queries.repair import REPAIRED_SQL
from heatwise.sources.readers import read_table

_LATEST_SQL = """
FROM measurements QUALIFY row_number() OVER (PARTITION BY unit_id ORDER BY datetime DESC, id DESC) = 1
"""


def select_heats(
    spark: SparkSession, data_dir: str, list_name: str = "weekly review"
) -> DataFrame:
    """Return all readings for the heats on an analyst's list."""
    selected_heats_df = read_table(spark, data_dir, "heat_picks").filter(
        F.col("list_name") == list_name
    )
    return selection.select_heats(
        read_table(spark, data_dir, "measurements"), selected_heats_df
    )


SELECT_HEATS_SQL = """
FROM measurements SEMI JOIN (FROM heat_picks WHERE list_name = 'weekly review') USING (unit_id, heatid)
"""


def current_heat(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all readings for each converter's latest heat."""
    return selection.current_heat(read_table(spark, data_dir, "measurements"))


CURRENT_HEAT_SQL = (
    f"FROM measurements SEMI JOIN ({_LATEST_SQL}) USING (unit_id, heatid)"
)


def head_and_latest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first two stored readings and the latest reading for each converter."""
    return selection.head_and_latest(read_table(spark, data_dir, "measurements"))


HEAD_AND_LATEST_SQL = f"""
SELECT unit_id, 'head' AS kind, (row_number() OVER (PARTITION BY unit_id ORDER BY id))::INT AS row_no,
    * EXCLUDE (unit_id)
FROM measurements QUALIFY row_no <= 2
UNION ALL
SELECT unit_id, 'latest', 1, * EXCLUDE (unit_id) FROM ({_LATEST_SQL})
"""


def heat_tail(spark: SparkSession, data_dir: str, n: int = 30) -> DataFrame:
    """Return the last ``n`` readings of each heat."""
    tail_df = selection.heat_tail(read_table(spark, data_dir, "measurements"), n)
    return tail_df.select(
        "id", "unit_id", "heatid", "datetime", "gas1", "end_t", "rows_from_end"
    )


HEAT_TAIL_SQL = """
SELECT id, unit_id, heatid, datetime, gas1, end_t,
    (row_number() OVER (PARTITION BY unit_id, heatid ORDER BY datetime DESC, id DESC))::INT AS rows_from_end
FROM measurements QUALIFY rows_from_end <= 30
"""


def recent_heats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the end temperature series for the 49 heats preceding each converter's latest heat."""
    return selection.recent_heats(read_table(spark, data_dir, "measurements"))


RECENT_HEATS_SQL = f"""
WITH arrivals AS (
    SELECT unit_id, heatid, (row_number() OVER (PARTITION BY unit_id ORDER BY min(id) DESC) - 1)::INT AS heats_back
    FROM measurements GROUP BY unit_id, heatid
)
SELECT id, unit_id, heatid, datetime, heats_back, end_t
FROM ({TRAINING_TABLE_SQL}) JOIN arrivals USING (unit_id, heatid) WHERE heats_back BETWEEN 1 AND 49
"""


def sample_heats(
    spark: SparkSession, data_dir: str, n: int = 3, seed: int = 2
) -> DataFrame:
    """Return a deterministic sample of whole heats, with raw and repaired gas values."""
    return selection.sample_heats(read_table(spark, data_dir, "measurements"), n, seed)


SAMPLE_HEATS_SQL = f"""
WITH drawn AS (
    SELECT unit_id, heatid,
        (row_number() OVER (ORDER BY md5(concat_ws(':', 2, unit_id, heatid)), unit_id, heatid))::INT AS draw_no
    FROM measurements GROUP BY unit_id, heatid
)
SELECT id, unit_id, heatid, datetime, draw_no, gas1_raw, gas1
FROM ({REPAIRED_SQL}) JOIN drawn USING (unit_id, heatid) WHERE draw_no <= 3
"""


def sort_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each reading two global row numbers, one ordered by heat and one by time."""
    return selection.sort_readings(read_table(spark, data_dir, "measurements"))


SORT_READINGS_SQL = """
SELECT id, unit_id, heatid, datetime,
    row_number() OVER (ORDER BY unit_id, heatid, datetime, id) AS heat_order_no,
    row_number() OVER (ORDER BY datetime, id) AS time_order_no
FROM measurements
"""
