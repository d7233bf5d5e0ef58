"""Queries that profile the stored readings."""

from pyspark.sql import DataFrame, SparkSession

from heatwise.operators import profile
from heatwise.plans.exploration import write_report
from heatwise.queries.heats import HEAT_SUMMARY_SQL
from heatwise.queries.repair import REPAIRED_SQL
from heatwise.schema import MEASUREMENTS
from heatwise.session import create_scratch_folder
from heatwise.sources.readers import read_table

# Per-group box plot statistics and histogram bins for column ``x`` of a relation named ``sample``.
_QUARTILES_SQL = """
SELECT *, count(*) OVER everything AS n, min(x) OVER everything AS lo, max(x) OVER everything AS hi,
    quantile_cont(x, 0.25) OVER everything AS q1, quantile_cont(x, 0.5) OVER everything AS median,
    quantile_cont(x, 0.75) OVER everything AS q3
FROM sample WHERE x IS NOT NULL WINDOW everything AS (PARTITION BY {by})
"""
BOX_SQL = f"""
SELECT {{by}}, avg(x) AS mean_value, count(*) AS n_values, q1, median, q3,
    least(q1, min(x) FILTER (x >= q1 - 1.5 * (q3 - q1))) AS whisker_low,
    greatest(q3, max(x) FILTER (x <= q3 + 1.5 * (q3 - q1))) AS whisker_high,
    count(*) FILTER (x < q1 - 1.5 * (q3 - q1) OR x > q3 + 1.5 * (q3 - q1)) AS n_outliers
FROM ({_QUARTILES_SQL}) GROUP BY {{by}}, q1, median, q3
"""
BINS_SQL = f"""
SELECT *,
    if(hi = lo, 1, coalesce({{n_bins}},
        ceil(greatest(log2(n) + 1, (hi - lo) * pow(n, 1 / 3) / nullif(2 * (q3 - q1), 0)))))::BIGINT AS n_bins,
    if(hi = lo, 0, least(floor((x - lo) * n_bins / (hi - lo)), n_bins - 1))::BIGINT AS bin_no,
    (hi - lo) / n_bins AS bin_width, lo + bin_no * bin_width AS bin_low
FROM ({_QUARTILES_SQL})
"""


def table_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the row count, data type and non-null count for each column of the measurements table."""
    return profile.table_profile(read_table(spark, data_dir, "measurements"))


TABLE_PROFILE_SQL = " UNION ALL ".join(f"""
    SELECT '{field.name}' AS column_name, {position} AS column_no, '{field.dataType.simpleString()}' AS data_type,
        count(*) AS n_rows, count({field.name}) AS n_filled, n_rows - n_filled AS n_null
    FROM measurements
    """ for position, field in enumerate(MEASUREMENTS, start=1))


def describe_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the count, mean, standard deviation, min, max and exact quartiles of the numeric columns."""
    return profile.describe(read_table(spark, data_dir, "measurements"))


DESCRIBE_READINGS_SQL = " UNION ALL ".join(f"""
    SELECT '{name}' AS column_name, count(x) AS n_values, avg(x) AS mean_value, stddev_samp(x) AS std_value,
        min(x) AS min_value, quantile_cont(x, 0.25) AS q1, quantile_cont(x, 0.5) AS median,
        quantile_cont(x, 0.75) AS q3, max(x) AS max_value
    FROM (SELECT {name}::DOUBLE AS x FROM measurements)
    """ for name in profile.NUMERIC_COLUMNS)


def approx_describe(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the :func:`describe_readings` statistics in a single pass, using approximate quartiles."""
    return profile.approx_describe(read_table(spark, data_dir, "measurements"))


def approx_gas_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate gas quantiles, including the tails, per converter and day."""
    return profile.daily_gas_quantiles(read_table(spark, data_dir, "measurements"))


def approx_heat_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate daily counts of distinct heats, heats with dropouts and cumulative heats."""
    return profile.daily_heat_counts(read_table(spark, data_dir, "measurements"))


def sigma_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw gas readings at least three standard deviations from the mean."""
    return profile.sigma_outliers(read_table(spark, data_dir, "measurements")).drop(
        "datetime_corrected", "end_t"
    )


SIGMA_OUTLIERS_SQL = """
SELECT id, unit_id, heatid, datetime, gas1,
    CASE WHEN gas1 >= avg(gas1) OVER () + 3 * stddev_samp(gas1) OVER () THEN 'high'
        WHEN gas1 <= avg(gas1) OVER () - 3 * stddev_samp(gas1) OVER () THEN 'low' END AS side
FROM measurements QUALIFY side IS NOT NULL
"""


def gas_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute an equal-width histogram of the raw gas readings, deriving the bin count from the data."""
    return profile.gas_histogram(read_table(spark, data_dir, "measurements"))


GAS_HISTOGRAM_SQL = f"""
WITH sample AS (SELECT 'raw' AS stage, gas1 AS x FROM measurements)
SELECT bin_no, n_bins, bin_low, bin_width, count(*) AS n_values
FROM ({BINS_SQL.format(by="stage", n_bins="NULL")}) GROUP BY ALL
"""


def gas_box_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute box plot statistics of the gas readings before and after dropout repair."""
    return profile.gas_box_stats(read_table(spark, data_dir, "measurements"))


GAS_BOX_STATS_SQL = f"""
WITH sample AS (
    SELECT 'raw' AS stage, gas1 AS x FROM measurements UNION ALL SELECT 'repaired', gas1 FROM ({REPAIRED_SQL})
)
SELECT * EXCLUDE (mean_value) FROM ({BOX_SQL.format(by="stage")})
"""


def threshold_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the end temperatures below and above the target for each converter."""
    return profile.threshold_counts(read_table(spark, data_dir, "measurements"))


THRESHOLD_COUNTS_SQL = """
SELECT unit_id, count(end_t) AS n_labelled,
    count(*) FILTER (end_t < 1680) AS n_below, count(*) FILTER (end_t > 1680) AS n_above
FROM measurements GROUP BY unit_id
"""


def exploration_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all report tables, and return the summary metrics per converter."""
    return write_report(
        read_table(spark, data_dir, "measurements"),
        create_scratch_folder(spark, "report"),
    )["headlines"]


EXPLORATION_REPORT_SQL = f"""
FROM (
    SELECT unit_id, count(*) AS n_readings, count(*) FILTER (gas1 = 0) AS zero_readings,
        count(*) FILTER (id IN (SELECT id FROM ({SIGMA_OUTLIERS_SQL}))) AS outlier_readings
    FROM measurements GROUP BY unit_id
) JOIN (
    SELECT unit_id, count(*) AS n_heats, count(*) FILTER (status = 'lower') AS n_lower,
        count(*) FILTER (status = 'equal') AS n_equal, count(*) FILTER (status = 'higher') AS n_higher,
        count(*) FILTER (status IS NULL) AS n_unlabelled, min(min_time) AS first_time, max(max_time) AS last_time,
        min(min_gas1) AS min_gas1, max(max_gas1) AS max_gas1, avg(end_t) AS mean_end_t,
        avg(elapsed) FILTER (status = 'equal') AS mean_equal_elapsed
    FROM ({HEAT_SUMMARY_SQL}) GROUP BY unit_id
) USING (unit_id)
"""
