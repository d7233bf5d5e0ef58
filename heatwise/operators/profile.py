"""Data profiling for assessing the quality of the stored readings."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from heatwise.config import DEFAULT_PLANT, Plant
from heatwise.functions.numbers import stable_mean, stable_std
from heatwise.operators.distribution import QUARTILES, Distribution
from heatwise.operators.repair import repair_dropouts
from heatwise.operators.running import cumulative_frame
from heatwise.schema import HEAT_KEY, UNIT_KEY

NUMERIC_COLUMNS = ("heatid", "end_t", "gas1")
DAILY_QUANTILES = {"p01": 0.01, **QUARTILES, "p99": 0.99}

# Approximate quantiles have a relative rank error of about 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 10_000
# Distinct counts are exact up to 2**SKETCH_BITS and have a standard error of 0.8% above that.
SKETCH_BITS = 14


def table_profile(df: DataFrame) -> DataFrame:
    """Return each column's position, data type, non-null count and null count, computed in a single pass."""
    column_profiles = [
        F.struct(
            F.lit(name).alias("column_name"),
            F.lit(position).alias("column_no"),
            F.lit(data_type).alias("data_type"),
            F.count("*").alias("n_rows"),
            F.count(name).alias("n_filled"),
            (F.count("*") - F.count(name)).alias("n_null"),
        )
        for position, (name, data_type) in enumerate(df.dtypes, start=1)
    ]
    return _aggregate_to_rows(df, column_profiles)


def describe(df: DataFrame, columns: Sequence[str] = NUMERIC_COLUMNS) -> DataFrame:
    """Compute the count, mean, standard deviation, min, max and exact quartiles of numeric columns."""
    unpivoted = df.select(*[F.col(name).cast("double") for name in columns]).unpivot(
        [], None, "column_name", "value"
    )
    statistics = Distribution(unpivoted, "value", ["column_name"]).describe()
    column_names_df = df.sparkSession.range(1, numPartitions=1).select(
        F.explode(F.lit(list(columns))).alias("column_name")
    )
    return column_names_df.join(statistics, "column_name", "left").fillna(
        0, ["n_values"]
    )


def approx_describe(
    df: DataFrame, columns: Sequence[str] = NUMERIC_COLUMNS
) -> DataFrame:
    """Compute the :func:`describe` statistics in a single pass with fixed-size state, using approximate quartiles."""

    def build_column_stats(name: str) -> Column:
        value = F.col(name).cast("double")
        return F.struct(
            F.lit(name).alias("column_name"),
            F.count(value).alias("n_values"),
            stable_mean(value).alias("mean_value"),
            stable_std(value).alias("std_value"),
            F.min(value).alias("min_value"),
            *_approx_quantiles(value, QUARTILES),
            F.max(value).alias("max_value"),
        )

    return _aggregate_to_rows(df, [build_column_stats(name) for name in columns])


def daily_gas_quantiles(readings: DataFrame) -> DataFrame:
    """Compute approximate quartiles, p01 and p99 of the valid gas readings per converter and day."""
    return (
        readings.filter(F.col("gas1") != 0)
        .groupBy(*UNIT_KEY, F.to_date("datetime_corrected").alias("reading_date"))
        .agg(
            F.count("*").alias("n_values"),
            *_approx_quantiles(F.col("gas1"), DAILY_QUANTILES),
        )
    )


def daily_heat_counts(readings: DataFrame) -> DataFrame:
    """Estimate daily distinct counts of active heats, heats with dropouts and cumulative heats to date.

    Theta sketches depend only on the set of heats, so duplicates and row order do not affect the estimates.
    The running total is a window over one sketch per calendar day.
    """
    heat_hash = F.xxhash64(*HEAT_KEY)
    daily_sketches = readings.groupBy(
        F.to_date("datetime_corrected").alias("reading_date")
    ).agg(
        F.count("*").alias("n_readings"),
        F.theta_sketch_agg(heat_hash, SKETCH_BITS).alias("heats"),
        F.theta_sketch_agg(F.when(F.col("gas1") == 0, heat_hash), SKETCH_BITS).alias(
            "dropout_heats"
        ),
    )
    cumulative_sketch = F.theta_union_agg("heats", SKETCH_BITS).over(
        cumulative_frame(Window.orderBy("reading_date"))
    )
    return daily_sketches.select(
        "reading_date",
        "n_readings",
        F.theta_sketch_estimate("heats").alias("n_heats"),
        F.theta_sketch_estimate("dropout_heats").alias("n_dropout_heats"),
        F.theta_sketch_estimate(cumulative_sketch).alias("n_heats_to_date"),
    )


def outlier_side(
    readings: DataFrame, sigmas: float = 3.0, sensor: str = "gas1"
) -> Column:
    """Return a column that is ``high`` or ``low`` for outliers and null otherwise. Computes the thresholds eagerly."""
    mean, std = readings.agg(stable_mean(sensor), stable_std(sensor)).first()
    if std is None:
        return F.lit(None).cast("string")
    return F.when(F.col(sensor) >= mean + sigmas * std, "high").when(
        F.col(sensor) <= mean - sigmas * std, "low"
    )


def sigma_outliers(
    readings: DataFrame, sigmas: float = 3.0, sensor: str = "gas1"
) -> DataFrame:
    """Return the readings at least ``sigmas`` sample standard deviations from the mean, with their ``side``."""
    return readings.withColumn("side", outlier_side(readings, sigmas, sensor)).filter(
        "side IS NOT NULL"
    )


def gas_box_stats(readings: DataFrame) -> DataFrame:
    """Compute box plot statistics of the ``raw`` and ``repaired`` gas values."""
    gas_df = repair_dropouts(readings).select(
        F.col("gas1_raw").alias("raw"), F.col("gas1").alias("repaired")
    )
    return (
        Distribution(gas_df.unpivot([], None, "stage", "value"), "value", ["stage"])
        .box()
        .drop("mean_value")
    )


def gas_histogram(readings: DataFrame, n_bins: int | None = None) -> DataFrame:
    """Compute an equal-width histogram of the raw gas values. By default, the bin count is derived from the data."""
    return Distribution(readings, "gas1").histogram(n_bins)


def threshold_counts(readings: DataFrame, plant: Plant = DEFAULT_PLANT) -> DataFrame:
    """Count each converter's temperature measurements: in total, strictly below and strictly above the target."""
    return readings.groupBy(*UNIT_KEY).agg(
        F.count("end_t").alias("n_labelled"),
        F.count_if(F.col("end_t") < plant.target).alias("n_below"),
        F.count_if(F.col("end_t") > plant.target).alias("n_above"),
    )


def _approx_quantiles(value: Column, probabilities: dict[str, float]) -> list[Column]:
    quantiles = F.percentile_approx(
        value, list(probabilities.values()), QUANTILE_ACCURACY
    )
    return [quantiles[index].alias(name) for index, name in enumerate(probabilities)]


def _aggregate_to_rows(df: DataFrame, aggregates: Sequence[Column]) -> DataFrame:
    return df.agg(F.array(*aggregates).alias("figures")).select(F.inline("figures"))
