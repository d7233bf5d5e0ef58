"""Backtest a heat stop rule against the probe temperatures measured at each operating mode."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from heatwise.config import DEFAULT_PLANT, Plant
from heatwise.functions.numbers import is_finite, last_known
from heatwise.functions.outcome import stop_cost
from heatwise.operators.evaluation import VERSION, usable_estimates
from heatwise.operators.joins import lookup_join
from heatwise.schema import PREDICTION_ORDER, HEAT_KEY, MODEL_HEAT_KEY, READING_ORDER

N_MODES = 4
THRESHOLDS = (1670, 1680, 1690)


def stop_points(probes: DataFrame, n_modes: int = N_MODES) -> DataFrame:
    """Return each heat's latest valid probe per mode as ``points``, in mode order. Drop heats missing any mode."""
    probe = F.struct("datetime", "probe_id", "temperature")
    points = F.array(
        *[
            F.max(F.when(F.col("mode_no") == mode, probe))
            for mode in range(1, n_modes + 1)
        ]
    )
    heats = (
        probes.filter(is_finite("temperature"))
        .groupBy(*HEAT_KEY)
        .agg(points.alias("points"))
    )
    return heats.filter(F.forall("points", lambda point: point.isNotNull()))


def stop_rule_savings(
    prediction_log: DataFrame,
    readings: DataFrame,
    probes: DataFrame,
    thresholds: Sequence[int] = THRESHOLDS,
    n_modes: int = N_MODES,
    plant: Plant = DEFAULT_PLANT,
) -> DataFrame:
    """Compute the cost and savings of stopping heats based on model estimates, per model version and threshold.

    A heat stops at the first mode where the version's latest estimate reaches the threshold, falling back to the
    last mode. Only heats with an end temperature and a complete set of :func:`stop_points` are included.
    """
    actual = last_known("end_t", READING_ORDER).alias("actual")
    heats = stop_points(probes, n_modes).join(
        readings.filter("end_t IS NOT NULL").groupBy(*HEAT_KEY).agg(actual), HEAT_KEY
    )
    as_of_preds = [
        F.when(F.col("datetime") <= F.col("points.datetime")[mode], F.col("pred"))
        for mode in range(n_modes)
    ]
    heat_estimates = (
        lookup_join(
            usable_estimates(prediction_log), heats, HEAT_KEY, spread_by=["log_id"]
        )
        .groupBy(
            *MODEL_HEAT_KEY, "actual", F.col("points.temperature").alias("temperatures")
        )
        .agg(
            F.array(
                *[last_known(pred, PREDICTION_ORDER) for pred in as_of_preds]
            ).alias("estimates")
        )
    )
    temperatures = F.col("temperatures")
    estimates = F.col("estimates")
    threshold = F.col("threshold")
    signal_temperature = F.coalesce(
        *[
            F.when(estimates[mode] >= threshold, temperatures[mode])
            for mode in range(n_modes)
        ]
    )
    stop_temperature = F.coalesce(signal_temperature, temperatures[n_modes - 1])
    return (
        heat_estimates.withColumn(
            "threshold", F.explode(F.lit(sorted(set(thresholds))))
        )
        .groupBy(*VERSION, "threshold")
        .agg(
            F.count("*").alias("n_heats"),
            F.count(signal_temperature).alias("n_signalled"),
            F.count_if(stop_temperature < plant.target).alias("n_restarts"),
            F.sum(stop_cost(stop_temperature, plant)).alias("replayed_cost"),
            F.sum(stop_cost("actual", plant)).alias("actual_cost"),
        )
        .withColumn("saving", F.col("actual_cost") - F.col("replayed_cost"))
    )
