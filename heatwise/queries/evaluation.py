"""Queries that evaluate predictions from deployed models."""

from pyspark.sql import DataFrame, SparkSession

from heatwise.config import DEFAULT_PLANT
from heatwise.operators import evaluation, stop_rules
from heatwise.queries.features import STATUS_SQL
from heatwise.queries.profiling import BINS_SQL
from heatwise.sources.readers import read_table

COST_SQL = "if(pred < 1680, 100, 10 * floor((pred - 1680) / 10))"
_USABLE_SQL = "FROM prediction_log WHERE isfinite(pred)"
_ACTUALS_SQL = """
SELECT unit_id, heatid, min(datetime) AS heat_start, max(datetime) AS heat_end,
    first(end_t ORDER BY datetime, id) FILTER (end_t IS NOT NULL) AS first_end_t,
    last(end_t ORDER BY datetime, id) FILTER (end_t IS NOT NULL) AS actual
FROM measurements GROUP BY ALL
"""


def final_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each model's final prediction per heat, joined with the actual outcome."""
    return evaluation.final_predictions(
        *_read_predictions_and_measurements(spark, data_dir)
    )


FINAL_PREDICTIONS_SQL = f"""
SELECT finals.*, actual, {STATUS_SQL.format("first_end_t")} AS status, epoch(last_time - heat_start) AS elapsed
FROM (
    SELECT model_version, unit_id, heatid, count(*) AS n_estimates,
        min(datetime) AS first_time, max(datetime) AS last_time, last(pred ORDER BY datetime, log_id) AS pred
    {_USABLE_SQL} GROUP BY ALL
) finals LEFT JOIN ({_ACTUALS_SQL}) USING (unit_id, heatid)
"""


def stop_rule_savings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the savings from stopping at the first mode where the live prediction reaches a threshold."""
    probes = read_table(spark, data_dir, "stop_temperatures")
    return stop_rules.stop_rule_savings(
        *_read_predictions_and_measurements(spark, data_dir), probes
    )


STOP_RULE_SAVINGS_SQL = f"""
WITH points AS (
    FROM stop_temperatures WHERE isfinite(temperature) AND mode_no BETWEEN 1 AND 4
    QUALIFY row_number() OVER (PARTITION BY unit_id, heatid, mode_no ORDER BY datetime DESC, probe_id DESC) = 1
), estimated AS (
    SELECT model_version, unit_id, heatid, mode_no, temperature, actual,
        last(pred ORDER BY log.datetime, log_id) FILTER (log.datetime <= points.datetime) AS estimate
    FROM ({_USABLE_SQL}) log JOIN points USING (unit_id, heatid) JOIN ({_ACTUALS_SQL}) USING (unit_id, heatid)
    WHERE actual IS NOT NULL GROUP BY ALL
), stopped AS (
    SELECT model_version, threshold, actual, arg_min(temperature, mode_no) FILTER (estimate >= threshold) AS signalled,
        coalesce(signalled, arg_max(temperature, mode_no)) AS pred
    FROM estimated, (VALUES (1670), (1680), (1690)) thresholds (threshold)
    GROUP BY model_version, threshold, unit_id, heatid, actual HAVING count(*) = 4
)
SELECT model_version, threshold, count(*) AS n_heats, count(signalled) AS n_signalled,
    count(*) FILTER (pred < 1680) AS n_restarts, sum({COST_SQL}) AS replayed_cost,
    sum({COST_SQL.replace("pred", "actual")}) AS actual_cost, actual_cost - replayed_cost AS saving
FROM stopped GROUP BY model_version, threshold
"""


def error_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute MSE and MAE per model version, using each heat's final prediction."""
    return evaluation.error_metrics(final_predictions(spark, data_dir))


ERROR_METRICS_SQL = f"""
SELECT model_version, count(actual) AS n_heats, count(*) - n_heats AS n_unscored,
    avg((pred - actual) ^ 2) AS mse, avg(abs(pred - actual)) AS mae
FROM ({FINAL_PREDICTIONS_SQL}) GROUP BY model_version
"""


def asymmetric_cost(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the restart and overheating costs of all logged predictions per model version and converter."""
    return evaluation.asymmetric_cost(read_table(spark, data_dir, "prediction_log"))


ASYMMETRIC_COST_SQL = f"""
SELECT model_version, unit_id, count(pred) AS n_estimates, count(*) - n_estimates AS n_failed,
    count(*) FILTER (pred < 1680) AS n_below, coalesce(sum({COST_SQL}), 0) AS total_cost, avg({COST_SQL}) AS mean_cost
FROM (SELECT * REPLACE (if(isfinite(pred), pred, NULL) AS pred) FROM prediction_log) GROUP BY model_version, unit_id
"""


def gated_cost(
    spark: SparkSession,
    data_dir: str,
    gate_seconds: tuple[int, ...] = (500, DEFAULT_PLANT.cost_gate),
) -> DataFrame:
    """Compute mean prediction cost per threshold in ``gate_seconds``, charging only once a heat has run that long."""
    return evaluation.gated_cost(
        *_read_predictions_and_measurements(spark, data_dir), gate_seconds
    )


GATED_COST_SQL = f"""
WITH timed AS (
    SELECT model_version, pred, epoch(datetime - heat_start) AS elapsed, unnest([500, 799]) AS gate_seconds
    FROM ({_USABLE_SQL}) JOIN ({_ACTUALS_SQL}) USING (unit_id, heatid)
)
SELECT model_version, gate_seconds, count(*) AS n_estimates, count(*) FILTER (elapsed >= gate_seconds) AS n_gated,
    coalesce(sum({COST_SQL}) FILTER (elapsed >= gate_seconds), 0) / count(*) AS gated_cost
FROM timed GROUP BY model_version, gate_seconds
"""


def heat_final_cost(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the cost of each heat's final prediction and the mean cost per model version."""
    return evaluation.heat_final_cost(read_table(spark, data_dir, "prediction_log"))


HEAT_FINAL_COST_SQL = f"""
SELECT model_version, unit_id, heatid, pred, {COST_SQL} AS cost,
    avg(cost) OVER (PARTITION BY model_version) AS mean_cost
FROM ({FINAL_PREDICTIONS_SQL})
"""


def final_cost_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a histogram of final prediction costs for each model version."""
    return evaluation.final_cost_histogram(
        read_table(spark, data_dir, "prediction_log")
    )


FINAL_COST_HISTOGRAM_SQL = f"""
WITH sample AS (SELECT model_version, cost AS x FROM ({HEAT_FINAL_COST_SQL}))
SELECT model_version, bin_no, n_bins, bin_low, bin_width, count(*) AS n_heats
FROM ({BINS_SQL.format(by="model_version", n_bins="NULL")}) GROUP BY ALL
"""


def stop_signals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the lead time of the first prediction to reach the target, and whether the heat actually reached it."""
    return evaluation.stop_signals(*_read_predictions_and_measurements(spark, data_dir))


FIRST_SIGNALS_SQL = f"""
SELECT model_version, unit_id, heatid, log_id, datetime AS signal_time, pred AS signal_pred
{_USABLE_SQL} AND pred >= 1680
QUALIFY row_number() OVER (PARTITION BY model_version, unit_id, heatid ORDER BY datetime, log_id) = 1
"""
STOP_SIGNALS_SQL = f"""
SELECT model_version, unit_id, heatid, signal_time, signal_pred, epoch(heat_end - signal_time) AS lead_seconds, actual,
    CASE WHEN actual >= 1680 THEN if(signal_time IS NULL, 'missed', 'confirmed')
        WHEN actual < 1680 THEN if(signal_time IS NULL, 'quiet', 'false_alarm') END AS verdict
FROM (SELECT DISTINCT model_version, unit_id, heatid {_USABLE_SQL})
LEFT JOIN ({FIRST_SIGNALS_SQL}) USING (model_version, unit_id, heatid)
LEFT JOIN ({_ACTUALS_SQL}) USING (unit_id, heatid)
"""


def error_by_horizon(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's prediction error by minutes remaining in the heat."""
    return evaluation.error_by_horizon(
        *_read_predictions_and_measurements(spark, data_dir)
    )


ERROR_BY_HORIZON_SQL = f"""
SELECT model_version, least(floor(epoch(heat_end - datetime) / 60), 15)::INT AS minutes_left, count(*) AS n_estimates,
    avg(pred - actual) AS bias, avg(abs(pred - actual)) AS mae, avg((pred - actual) ^ 2) AS mse
FROM ({_USABLE_SQL}) JOIN ({_ACTUALS_SQL}) USING (unit_id, heatid)
WHERE actual IS NOT NULL AND datetime <= heat_end GROUP BY ALL
"""


def compare_model_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare model versions pairwise on the heats that both scored."""
    return evaluation.compare_versions(final_predictions(spark, data_dir))


COMPARE_MODEL_VERSIONS_SQL = f"""
WITH scored AS (
    SELECT *, abs(pred - actual) AS miss, {COST_SQL} AS cost FROM ({FINAL_PREDICTIONS_SQL}) WHERE actual IS NOT NULL
)
SELECT a.model_version AS version_a, b.model_version AS version_b, count(*) AS n_heats,
    avg(a.miss) AS mae_a, avg(b.miss) AS mae_b,
    count(*) FILTER (a.miss < b.miss) AS wins_a, count(*) FILTER (b.miss < a.miss) AS wins_b,
    avg(a.cost) AS mean_cost_a, avg(b.cost) AS mean_cost_b
FROM scored a JOIN scored b USING (unit_id, heatid) WHERE a.model_version < b.model_version GROUP BY ALL
"""


def prediction_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a 90% conformal interval for each final prediction in the holdout period."""
    return evaluation.prediction_intervals(final_predictions(spark, data_dir))


PREDICTION_INTERVALS_SQL = f"""
WITH finals AS (SELECT *, abs(pred - actual) AS miss FROM ({FINAL_PREDICTIONS_SQL})),
radii AS (
    SELECT model_version, count(*) AS n, list(miss ORDER BY miss)[(9 * (count(*) + 1) + 9) // 10] AS radius
    FROM finals WHERE actual IS NOT NULL AND last_time < DATE '2023-01-29' GROUP BY model_version
)
SELECT model_version, unit_id, heatid, pred, actual, coalesce(n, 0) AS n_calibration, radius,
    pred - radius AS lower_bound, pred + radius AS upper_bound, miss <= radius AS covered
FROM finals LEFT JOIN radii USING (model_version) WHERE last_time >= DATE '2023-01-29'
"""


def _read_predictions_and_measurements(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, data_dir, "prediction_log"), read_table(
        spark, data_dir, "measurements"
    )
