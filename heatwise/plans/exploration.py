"""Exploratory analysis job that writes a folder of report tables from stored readings."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from heatwise.config import DEFAULT_PLANT, Plant
from heatwise.operators import outcomes, profile
from heatwise.operators.summary import heat_summary
from heatwise.schema import UNIT_KEY
from heatwise.session import run_concurrently
from heatwise.sources.table import overwrite_table


def write_report(
    readings: DataFrame, output_dir: str, plant: Plant = DEFAULT_PLANT
) -> dict[str, DataFrame]:
    """Write each report table to ``output_dir/<name>`` and return the written tables by name."""
    summary = overwrite_table(
        heat_summary(readings, plant), f"{output_dir}/heat_summary"
    )
    builders = {
        "gas_box_stats": lambda: profile.gas_box_stats(readings),
        "describe_readings": lambda: profile.describe(readings),
        "gas_histogram": lambda: profile.gas_histogram(readings),
        "table_profile": lambda: profile.table_profile(readings),
        "headlines": lambda: summarize_units(readings, summary),
        "duration_by_status": lambda: outcomes.duration_by_status(summary),
        "deviation_bin_counts": lambda: outcomes.deviation_bin_counts(summary),
        "correlation_matrix": lambda: outcomes.correlation_matrix(summary),
        "linear_trend": lambda: outcomes.linear_trend(summary),
    }
    tables = run_concurrently(
        readings.sparkSession,
        lambda name: overwrite_table(builders[name](), f"{output_dir}/{name}"),
        builders,
    )
    return {"heat_summary": summary, **dict(zip(builders, tables))}


def summarize_units(readings: DataFrame, summary: DataFrame) -> DataFrame:
    """Aggregate sensor health metrics, heat counts and heat outcomes per converter."""
    status = F.col("status")
    sensor_health = readings.groupBy(*UNIT_KEY).agg(
        F.count("*").alias("n_readings"),
        F.count_if(F.col("gas1") == 0).alias("zero_readings"),
        F.count(profile.outlier_side(readings)).alias("outlier_readings"),
    )
    heat_stats = summary.groupBy(*UNIT_KEY).agg(
        F.count("*").alias("n_heats"),
        *[
            F.count_if(status == name).alias(f"n_{name}")
            for name in ("lower", "equal", "higher")
        ],
        F.count_if(status.isNull()).alias("n_unlabelled"),
        F.min("min_time").alias("first_time"),
        F.max("max_time").alias("last_time"),
        F.min("min_gas1").alias("min_gas1"),
        F.max("max_gas1").alias("max_gas1"),
        F.avg("end_t").alias("mean_end_t"),
        F.avg(F.when(status == "equal", F.col("elapsed"))).alias("mean_equal_elapsed"),
    )
    return sensor_health.join(heat_stats, UNIT_KEY)
