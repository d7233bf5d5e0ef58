"""Heat-level analyses on the output of ``heat_summary``, or ``heat_outcomes`` when gas columns are not needed."""

from collections.abc import Sequence
from itertools import combinations_with_replacement, product

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from heatwise.config import DEFAULT_PLANT, Plant
from heatwise.functions.clock import epoch_seconds, seconds_between
from heatwise.functions.numbers import (
    correlation,
    first_known,
    stable_mean,
    stable_std,
    has_variation,
)
from heatwise.functions.outcome import (
    DEVIATION_LABELS,
    deviation_bin,
    status,
    stop_cost,
)
from heatwise.operators.audit import split_merged_heats
from heatwise.operators.distribution import Distribution
from heatwise.operators.heats import with_predecessors
from heatwise.operators.joins import lookup_join
from heatwise.operators.series import Series
from heatwise.schema import HEAT_KEY, READING_ORDER, UNIT_KEY
from heatwise.session import checkpoint, materialize, create_small_dataframe

# Timing, gas and outcome columns included in the correlation matrix by default.
CORRELATED_COLUMNS = (
    "max_time",
    "min_time",
    "elapsed",
    "start_hour",
    "max_gas1",
    "min_gas1",
    "std_gas1",
    "mean_gas1",
    "first_gas1",
    "last_gas1",
    "end_t",
)
START_HOUR_BINS = 23


def deviation_bin_counts(heats: DataFrame) -> DataFrame:
    """Count the labelled heats in each fixed bin of deviation from the target, including empty bins."""
    bins = [
        F.struct(
            F.lit(bin_no).alias("bin_no"),
            F.lit(label).alias("bin_label"),
            F.count_if(F.col("bin") == bin_no).alias("n_heats"),
        )
        for bin_no, label in enumerate(DEVIATION_LABELS, start=1)
    ]
    binned = heats.select(deviation_bin("end_t_diff").alias("bin"))
    return binned.agg(F.array(*bins).alias("bins")).select(F.inline("bins"))


def duration_by_status(heats: DataFrame) -> DataFrame:
    """Compute the mean and box plot statistics of heat duration by status (cold, on target or hot)."""
    durations = Distribution(_filter_labelled(heats), "elapsed", ["status"])
    return durations.box().withColumnRenamed("mean_value", "mean_elapsed")


def end_temperature_by_day(heats: DataFrame) -> DataFrame:
    """Compute box plot statistics of the end temperature by day of month and weekend flag."""
    return (
        Distribution(heats, "end_t", ["day_of_month", "is_weekend"])
        .box()
        .drop("mean_value")
    )


def heat_histograms(heats: DataFrame) -> DataFrame:
    """Compute histograms of duration, deviation and start hour by status, using the same bins for every status."""
    measures = _filter_labelled(heats).select(
        "status",
        (F.col("elapsed") / 60).alias("elapsed_minutes"),
        "end_t_diff",
        F.col("start_hour").cast("double"),
    )
    unpivoted = checkpoint(measures.unpivot("status", None, "measure_name", "value"))
    n_bins = F.when(F.col("measure_name") == "start_hour", START_HOUR_BINS)
    bins = Distribution(unpivoted, "value", ["measure_name"]).bins(n_bins)
    return (
        unpivoted.groupBy("measure_name", "value", "status")
        .count()
        .join(bins, ["measure_name", "value"])
        .groupBy("measure_name", "status", "bin_no", "n_bins", "bin_low", "bin_width")
        .agg(F.sum("count").alias("n_heats"))
    )


def correlation_matrix(
    heats: DataFrame, columns: Sequence[str] = CORRELATED_COLUMNS
) -> DataFrame:
    """Compute the Pearson correlation of each column pair over the heats where both values are non-null.

    Timestamps are converted to epoch seconds. The coefficient is null when undefined: for fewer than two heats
    or a constant column.
    """
    dtypes = dict(heats.dtypes)
    numeric_df = heats.select(
        *[
            (
                epoch_seconds(name)
                if dtypes[name] == "timestamp_ntz"
                else F.col(name).cast("double")
            ).alias(name)
            for name in columns
        ]
    )
    column_pairs = list(combinations_with_replacement(columns, 2))
    points = F.array(
        *[F.struct(F.col(a).alias("x"), F.col(b).alias("y")) for a, b in column_pairs]
    )
    upper_triangle = (
        numeric_df.select(F.posexplode(points).alias("cell", "point"))
        .select("cell", "point.*")
        .filter("x IS NOT NULL AND y IS NOT NULL")
        .groupBy("cell")
        .agg(F.count("*").alias("n_heats"), correlation("x", "y").alias("correlation"))
    )
    cell_by_pair = {frozenset(pair): cell for cell, pair in enumerate(column_pairs)}
    matrix_cells = [
        {"column_a": a, "column_b": b, "cell": cell_by_pair[frozenset((a, b))]}
        for a, b in product(columns, columns)
    ]
    matrix = create_small_dataframe(
        heats.sparkSession, matrix_cells, "column_a string, column_b string, cell int"
    )
    return (
        matrix.join(upper_triangle, "cell", "left").drop("cell").fillna(0, ["n_heats"])
    )


def end_temperature_autocorrelation(heats: DataFrame, depth: int = 5) -> DataFrame:
    """Compute the autocorrelation of the end temperature at lags of 1 to ``depth`` heats.

    This shows how many previous heats are worth including as model features.
    """
    labels = checkpoint(heats.select(*HEAT_KEY, "end_t"))
    return (
        with_predecessors(
            labels, Series.of(labels, UNIT_KEY, ["heatid"]), ["end_t"], depth
        )
        .select("end_t", F.posexplode("predecessors.end_t").alias("index", "earlier"))
        .dropna()
        .groupBy((F.col("index") + 1).alias("heats_back"))
        .agg(
            F.count("*").alias("n_heats"),
            correlation("earlier", "end_t").alias("correlation"),
        )
    )


def gas_curves(readings: DataFrame, plant: Plant = DEFAULT_PLANT) -> DataFrame:
    """Aggregate valid gas readings by elapsed minute and heat status (cold, on target or hot).

    An early warning becomes possible where the curves diverge. Heats merged under one ID by a stuck counter are
    split into the actual heats, each with its own start time and first temperature.
    """
    part_key = [*HEAT_KEY, "part_no"]
    split_readings = materialize(
        split_merged_heats(
            readings.select("id", *HEAT_KEY, "datetime", "gas1", "end_t")
        )
    )
    end_status = status(first_known("end_t", READING_ORDER), plant).alias("status")
    heat_starts = (
        split_readings.groupBy(*part_key)
        .agg(F.min("datetime").alias("start_time"), end_status)
        .dropna(subset="status")
    )
    minute = F.floor(seconds_between("start_time", "datetime") / 60)
    return (
        lookup_join(
            split_readings.filter(F.col("gas1") != 0),
            heat_starts,
            part_key,
            spread_by=["id"],
        )
        .groupBy("status", minute.cast("int").alias("minute"))
        .agg(
            F.count("*").alias("n_values"),
            stable_mean("gas1").alias("mean_gas1"),
            stable_std("gas1").alias("std_gas1"),
        )
    )


def linear_trend(heats: DataFrame, x: str = "end_t", y: str = "mean_gas1") -> DataFrame:
    """Fit a least-squares line of ``y`` on ``x``. Slope, intercept and R squared are null unless ``x`` varies."""
    slope = F.when(has_variation(y), F.regr_slope(y, x)).otherwise(0.0)
    regression_stats = {
        "slope": slope,
        "intercept": F.avg(y) - slope * F.avg(x),
        "r_squared": F.when(has_variation(y), F.regr_r2(y, x)).otherwise(1.0),
    }
    return heats.dropna(subset=[x, y]).agg(
        F.count("*").alias("n_heats"),
        *[
            F.when(has_variation(x), expr).alias(name)
            for name, expr in regression_stats.items()
        ]
    )


def operating_losses(heats: DataFrame, plant: Plant = DEFAULT_PLANT) -> DataFrame:
    """Compute the actual restart and overheating costs per converter and heat end date."""
    is_restart = F.col("end_t") < plant.target
    cost = stop_cost("end_t", plant)
    total_cost = F.sum(F.coalesce(cost, F.lit(0.0)))
    return heats.groupBy(*UNIT_KEY, F.to_date("max_time").alias("end_date")).agg(
        F.count("*").alias("n_heats"),
        F.count_if(F.col("end_t").isNull()).alias("n_unlabelled"),
        F.count_if(is_restart).alias("n_restarts"),
        F.sum(F.when(is_restart, cost).otherwise(0.0)).alias("restart_cost"),
        F.sum(F.when(~is_restart, cost).otherwise(0.0)).alias("overheat_cost"),
        total_cost.alias("total_cost"),
        F.try_divide(total_cost, F.count("end_t")).alias("cost_per_heat"),
    )


def _filter_labelled(heats: DataFrame) -> DataFrame:
    return heats.filter(F.col("end_t").isNotNull())
