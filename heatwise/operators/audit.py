"""Data quality checks for the assumptions behind the features: sensor health, heat ordering and timely readings."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from heatwise.config import DEFAULT_PLANT, Plant
from heatwise.functions.clock import timestamp_literal, seconds_between
from heatwise.functions.numbers import first_known, last_known, stable_mean, stable_std
from heatwise.operators.heats import with_predecessors
from heatwise.operators.repair import mask_dropouts
from heatwise.operators.running import Lags, Last, Max, BackwardFill, Sum
from heatwise.operators.series import KeySample, Series
from heatwise.schema import HEAT_KEY, READING_ORDER, UNIT_KEY


def find_dropout_runs(readings: DataFrame) -> DataFrame:
    """Find each run of consecutive zero readings within a heat, with the valid readings before and after it."""
    marked = readings.withColumn(
        "good", F.when(F.col("gas1") != 0, F.struct("id", "gas1"))
    )
    with_neighbours = Series.of(readings, HEAT_KEY, READING_ORDER).scan(
        marked, before=Last("good"), after=BackwardFill("good")
    )
    runs = (
        with_neighbours.filter(F.col("gas1") == 0)
        .groupBy(*HEAT_KEY, "before", "after")
        .agg(
            first_known("id", READING_ORDER).alias("first_id"),
            last_known("id", READING_ORDER).alias("last_id"),
            F.min("datetime").alias("start_time"),
            F.max("datetime").alias("end_time"),
            F.count("*").alias("n_readings"),
        )
    )
    return runs.select(
        "first_id",
        "last_id",
        *HEAT_KEY,
        "start_time",
        "end_time",
        "n_readings",
        F.col("before.gas1").alias("gas_before"),
        F.col("after.gas1").alias("gas_after"),
    )


def find_stuck_sensor_runs(readings: DataFrame, min_readings: int = 5) -> DataFrame:
    """Find runs within a heat where at least ``min_readings`` consecutive readings have the same non-zero value.

    The repair step does not fix these runs, so they silently flatten a heat's statistics. Duplicate readings
    share a timestamp and are counted once.
    """
    series = Series.of(readings, HEAT_KEY, READING_ORDER)
    lagged = series.scan(readings, earlier=Lags(F.struct("gas1", "datetime"), 1))
    previous = F.get("earlier", 0)
    is_run_start = ~previous["gas1"].eqNullSafe(F.col("gas1"))
    return (
        series.scan(lagged, first_id=Last(F.when(is_run_start, F.col("id"))))
        .filter(F.col("gas1") != 0)
        .filter(~is_run_start & (F.col("datetime") > previous["datetime"]))
        .groupBy("first_id", *HEAT_KEY, "gas1")
        .agg(
            F.min(previous["datetime"]).alias("start_time"),
            F.max("datetime").alias("end_time"),
            (F.count("*") + 1).alias("n_readings"),
        )
        .filter(F.col("n_readings") >= min_readings)
    )


def split_merged_heats(
    readings: DataFrame, max_gap_seconds: float = 300.0
) -> DataFrame:
    """Add ``part_no``, a 1-based index of the actual heats that were recorded under one heat id.

    A stuck counter records many heats under the same id. The converter is emptied and charged between heats, so a
    new part starts after a gap longer than ``max_gap_seconds``.
    """
    series = Series.of(readings, HEAT_KEY, READING_ORDER)
    lagged = series.scan(readings, _earlier=Lags("datetime", 1))
    is_same_part = seconds_between(F.get("_earlier", 0), "datetime") <= max_gap_seconds
    return series.scan(
        lagged, part_no=Sum(F.when(is_same_part, 0).otherwise(1))
    ).select(*readings.columns, "part_no")


def summarize_heat_parts(
    readings: DataFrame, max_gap_seconds: float = 300.0
) -> DataFrame:
    """Return the time range, reading count and first temperature of each part from :func:`split_merged_heats`."""
    return (
        split_merged_heats(readings, max_gap_seconds)
        .groupBy(*HEAT_KEY, "part_no")
        .agg(
            F.min("datetime").alias("start_time"),
            F.max("datetime").alias("end_time"),
            F.count("*").alias("n_readings"),
            first_known("end_t", READING_ORDER).alias("end_t"),
        )
    )


def audit_heat_sequence(readings: DataFrame) -> DataFrame:
    """Label each heat ``first``, ``ok``, ``overlap`` or ``out_of_order`` relative to the previous heat by id."""
    heats = readings.groupBy(*HEAT_KEY).agg(
        F.min("datetime").alias("start_time"), F.max("datetime").alias("end_time")
    )
    series = Series.of(readings, UNIT_KEY, ["heatid"])
    previous = F.get("predecessors", 0)
    start = F.col("start_time")
    finding = (
        F.when(previous.isNull(), "first")
        .when(start < previous["start_time"], "out_of_order")
        .when(start <= previous["end_time"], "overlap")
        .otherwise("ok")
    )
    return with_predecessors(
        heats, series, ["heatid", "start_time", "end_time"], 1
    ).select(
        *heats.columns,
        previous["heatid"].alias("previous_heatid"),
        (F.try_subtract("heatid", previous["heatid"]) - 1).alias("skipped_ids"),
        seconds_between(previous["end_time"], start).alias("idle_seconds"),
        finding.alias("finding"),
    )


def find_late_readings(readings: DataFrame) -> DataFrame:
    """Find readings that arrived after a newer one from the same converter, or that duplicate an earlier one."""
    content_cols = ["heatid", "datetime", "gas1", "end_t"]
    sample = KeySample.of(readings, [*UNIT_KEY, *content_cols, "id"])
    # Sorting by content makes duplicates adjacent, however many there are.
    by_content = sample.series(UNIT_KEY, [*content_cols, "id"])
    with_max_time = sample.series(UNIT_KEY, ["id"]).scan(
        readings, newest=Max("datetime")
    )
    lagged = by_content.scan(with_max_time, earlier=Lags(F.struct(*content_cols), 1))
    return lagged.select(
        "id",
        *HEAT_KEY,
        "datetime",
        seconds_between("datetime", "newest").alias("late_seconds"),
        F.get("earlier", 0).eqNullSafe(F.struct(*content_cols)).alias("is_repeat"),
    ).filter((F.col("late_seconds") > 0) | F.col("is_repeat"))


def daily_drift(readings: DataFrame, plant: Plant = DEFAULT_PLANT) -> DataFrame:
    """Compute the z-score of each converter's daily mean gas level relative to the training period."""
    valid_gas = mask_dropouts("gas1")
    daily_stats = readings.groupBy(
        *UNIT_KEY, F.to_date("datetime_corrected").alias("reading_date")
    ).agg(
        F.count("*").alias("n_readings"),
        (F.count_if(valid_gas.isNull()) / F.count("*")).alias("dropout_share"),
        stable_mean(valid_gas).alias("mean_gas1"),
    )
    train_stats = (
        readings.filter(
            F.col("datetime_corrected") < timestamp_literal(plant.train_until)
        )
        .groupBy(*UNIT_KEY)
        .agg(
            stable_mean(valid_gas).alias("train_mean"),
            stable_std(valid_gas).alias("train_std"),
        )
    )
    z_score = F.try_divide(F.col("mean_gas1") - F.col("train_mean"), F.col("train_std"))
    return daily_stats.join(train_stats, UNIT_KEY, "left").withColumn("shift", z_score)
