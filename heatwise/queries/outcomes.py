"""Queries that relate heat outcomes to process conditions."""

from pyspark.sql import DataFrame, SparkSession

from heatwise.operators import outcomes
from heatwise.operators.summary import heat_outcomes
from heatwise.queries.audit import HEAT_PARTS_SQL, RECOVERED_HEATS_SQL
from heatwise.queries.features import STATUS_SQL
from heatwise.queries.heats import HEAT_SUMMARY_SQL, heat_summary
from heatwise.queries.profiling import BINS_SQL, BOX_SQL
from heatwise.sources.readers import read_table


def deviation_bin_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count heats in eight fixed bins of end temperature deviation from the target."""
    return outcomes.deviation_bin_counts(_load_heat_outcomes(spark, data_dir))


DEVIATION_BIN_COUNTS_SQL = f"""
WITH bins(bin_no, bin_label, low, high) AS (VALUES
    (1, 't <= -50', '-inf'::DOUBLE, -50), (2, '-50 < t <= -20', -50, -20), (3, '-20 < t <= -10', -20, -10),
    (4, '-10 < t <= 0', -10, 0), (5, '0 < t <= 10', 0, 10), (6, '10 < t <= 20', 10, 20),
    (7, '20 < t <= 50', 20, 50), (8, '50 < t', 50, 'inf'::DOUBLE)
)
SELECT bin_no, bin_label, count(heatid) AS n_heats
FROM bins LEFT JOIN ({HEAT_SUMMARY_SQL}) ON low < end_t_diff AND end_t_diff <= high GROUP BY ALL
"""


def duration_by_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean and box plot statistics of heat duration by status (cold, on target or hot)."""
    return outcomes.duration_by_status(_load_heat_outcomes(spark, data_dir))


DURATION_BY_STATUS_SQL = f"""
WITH sample AS (SELECT status, elapsed AS x FROM ({HEAT_SUMMARY_SQL}) WHERE status IS NOT NULL)
SELECT * RENAME (mean_value AS mean_elapsed) FROM ({BOX_SQL.format(by="status")})
"""


def end_temperature_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute box plot statistics of the end temperature by day of month and weekend flag."""
    return outcomes.end_temperature_by_day(_load_heat_outcomes(spark, data_dir))


END_TEMPERATURE_BY_DAY_SQL = f"""
WITH sample AS (SELECT day_of_month, is_weekend, end_t AS x FROM ({HEAT_SUMMARY_SQL}))
SELECT * EXCLUDE (mean_value) FROM ({BOX_SQL.format(by="day_of_month, is_weekend")})
"""


def heat_histograms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute histograms of heat duration, temperature deviation and start hour by status."""
    return outcomes.heat_histograms(_load_heat_outcomes(spark, data_dir))


HEAT_HISTOGRAMS_SQL = f"""
WITH measures AS (
    SELECT status, elapsed / 60 AS elapsed_minutes, end_t_diff, start_hour::DOUBLE AS start_hour
    FROM ({HEAT_SUMMARY_SQL}) WHERE status IS NOT NULL
), sample AS (FROM measures UNPIVOT (x FOR measure_name IN (elapsed_minutes, end_t_diff, start_hour)))
SELECT measure_name, status, bin_no, n_bins, bin_low, bin_width, count(*) AS n_heats
FROM ({BINS_SQL.format(by="measure_name", n_bins="CASE WHEN measure_name = 'start_hour' THEN 23 END")}) GROUP BY ALL
"""


def correlation_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise correlations between heat timing, gas statistics and end temperature."""
    return outcomes.correlation_matrix(heat_summary(spark, data_dir))


CORRELATION_MATRIX_SQL = f"""
WITH heats AS (
    SELECT unit_id, heatid, epoch(max_time) AS max_time, epoch(min_time) AS min_time, elapsed,
        start_hour::DOUBLE AS start_hour, max_gas1, min_gas1, std_gas1, mean_gas1, first_gas1, last_gas1, end_t
    FROM ({HEAT_SUMMARY_SQL})
), cells AS (FROM heats UNPIVOT INCLUDE NULLS (x FOR name IN (COLUMNS(* EXCLUDE (unit_id, heatid)))))
SELECT a.name AS column_a, b.name AS column_b, count(a.x + b.x) AS n_heats,
    nullif(corr(a.x, b.x), 'NaN'::DOUBLE) AS correlation
FROM cells a JOIN cells b USING (unit_id, heatid) GROUP BY ALL
"""


def linear_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a least-squares regression of per-heat mean gas on end temperature."""
    return outcomes.linear_trend(heat_summary(spark, data_dir))


LINEAR_TREND_SQL = f"""
SELECT count(mean_gas1 + end_t) AS n_heats, nullif(regr_slope(mean_gas1, end_t), 'NaN'::DOUBLE) AS slope,
    regr_intercept(mean_gas1, end_t) AS intercept, regr_r2(mean_gas1, end_t) AS r_squared
FROM ({HEAT_SUMMARY_SQL})
"""


def temperature_carry_over(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the autocorrelation of the end temperature at lags of one to five heats."""
    return outcomes.end_temperature_autocorrelation(
        _load_heat_outcomes(spark, data_dir)
    )


TEMPERATURE_CARRY_OVER_SQL = f"""
WITH heats AS (SELECT *, row_number() OVER (PARTITION BY unit_id ORDER BY heatid) AS place FROM ({HEAT_SUMMARY_SQL}))
SELECT (heat.place - earlier.place)::INT AS heats_back, count(*) AS n_heats,
    nullif(corr(heat.end_t, earlier.end_t), 'NaN'::DOUBLE) AS correlation
FROM heats heat JOIN heats earlier USING (unit_id)
WHERE heats_back BETWEEN 1 AND 5 AND heat.end_t IS NOT NULL AND earlier.end_t IS NOT NULL GROUP BY ALL
"""


def gas_curves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate gas readings by elapsed minute and heat status (cold, on target or hot)."""
    return outcomes.gas_curves(read_table(spark, data_dir, "measurements"))


GAS_CURVES_SQL = f"""
SELECT {STATUS_SQL.format("part.end_t")} AS status, floor(epoch(datetime - start_time) / 60)::INT AS minute,
    count(*) AS n_values, avg(gas1) AS mean_gas1, stddev_samp(gas1) AS std_gas1
FROM ({HEAT_PARTS_SQL}) JOIN ({RECOVERED_HEATS_SQL}) part USING (unit_id, heatid, part_no)
WHERE gas1 <> 0 AND part.end_t IS NOT NULL GROUP BY ALL
"""


def operating_losses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the actual restart and overheating costs per converter and day."""
    return outcomes.operating_losses(_load_heat_outcomes(spark, data_dir))


OPERATING_LOSSES_SQL = f"""
SELECT unit_id, max_time::DATE AS end_date, count(*) AS n_heats, count(*) - count(end_t) AS n_unlabelled,
    count(*) FILTER (end_t < 1680) AS n_restarts, 100::DOUBLE * n_restarts AS restart_cost,
    coalesce(sum(10 * floor((end_t - 1680) / 10)) FILTER (end_t >= 1680), 0) AS overheat_cost,
    restart_cost + overheat_cost AS total_cost, total_cost / nullif(count(end_t), 0) AS cost_per_heat
FROM ({HEAT_SUMMARY_SQL}) GROUP BY unit_id, end_date
"""


def _load_heat_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    return heat_outcomes(read_table(spark, data_dir, "measurements"))
