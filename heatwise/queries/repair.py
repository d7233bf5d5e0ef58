"""Queries that repair sensor dropouts."""

from pyspark.sql import DataFrame, SparkSession

from heatwise.operators.features import sensor_change
from heatwise.operators.repair import repair_dropouts
from heatwise.sources.readers import read_table

_COLUMNS = ["id", "unit_id", "heatid", "gas1_raw", "gas1"]

_INTERPOLATION_SQL = """
WITH numbered AS (
    SELECT *, nullif(gas1, 0) AS good, row_number() OVER ({series}) AS p FROM measurements
), anchored AS (
    SELECT *,
        last_value(good IGNORE NULLS) OVER behind AS a, max(p) FILTER (gas1 <> 0) OVER behind AS i,
        first_value(good IGNORE NULLS) OVER ahead AS b, min(p) FILTER (gas1 <> 0) OVER ahead AS j
    FROM numbered
    WINDOW behind AS ({series} ROWS UNBOUNDED PRECEDING),
        ahead AS ({series} ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING)
)
SELECT id, unit_id, heatid, datetime, datetime_corrected, end_t, gas1 AS gas1_raw,
    coalesce(good, a + (b - a) * (p - i) / (j - i), a) AS gas1
FROM anchored
"""
REPAIRED_SQL = _INTERPOLATION_SQL.format(series="PARTITION BY unit_id ORDER BY id")
REPAIRED_PER_HEAT_SQL = _INTERPOLATION_SQL.format(
    series="PARTITION BY unit_id, heatid ORDER BY datetime, id"
)


def interpolate_global(spark: SparkSession, data_dir: str) -> DataFrame:
    """Interpolate gas dropouts over each converter's full series, across heat boundaries."""
    return repair_dropouts(read_table(spark, data_dir, "measurements"), "unit").select(
        *_COLUMNS
    )


INTERPOLATE_GLOBAL_SQL = (
    f"SELECT id, unit_id, heatid, gas1_raw, gas1 FROM ({REPAIRED_SQL})"
)


def interpolate_per_heat(spark: SparkSession, data_dir: str) -> DataFrame:
    """Interpolate gas dropouts within each heat, so that values do not leak between adjacent heats."""
    return repair_dropouts(read_table(spark, data_dir, "measurements"), "heat").select(
        *_COLUMNS
    )


INTERPOLATE_PER_HEAT_SQL = (
    f"SELECT id, unit_id, heatid, gas1_raw, gas1 FROM ({REPAIRED_PER_HEAT_SQL})"
)


def gas_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the difference in repaired gas between consecutive readings of each heat."""
    return sensor_change(read_table(spark, data_dir, "measurements"))


GAS_DIFF_SQL = f"""
SELECT id, unit_id, heatid, gas1,
    gas1 - lag(gas1) OVER (PARTITION BY unit_id, heatid ORDER BY datetime, id) AS gas1_diff
FROM ({REPAIRED_SQL})
"""
