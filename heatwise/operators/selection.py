"""Filter, sample and globally order readings and heats."""

from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from heatwise.functions.clock import timestamp_literal
from heatwise.operators.heats import backfill_labels
from heatwise.operators.joins import lookup_join, semi_join, top_n_per_group
from heatwise.operators.repair import repair_selected_readings
from heatwise.operators.running import RowNumber
from heatwise.operators.series import KeySample
from heatwise.schema import HEAT_KEY, READING_ORDER, UNIT_KEY
from heatwise.session import checkpoint


def readings_as_of(readings: DataFrame, cutoff: datetime) -> DataFrame:
    """Return readings whose uncorrected timestamp is at or before ``cutoff``, which is truncated to whole seconds."""
    return readings.filter(
        F.col("datetime") <= timestamp_literal(cutoff.replace(microsecond=0))
    )


def date_bounds(df: DataFrame, time_col: str) -> list[Column]:
    """Return the minimum and maximum dates in ``df`` as literals suitable for partition pruning."""
    epoch_days = (
        df.select(F.unix_date(F.to_date(time_col)).alias("day"))
        .agg(F.min("day"), F.max("day"))
        .first()
    )
    return [F.date_from_unix_date(F.lit(epoch_day)) for epoch_day in epoch_days]


def select_heats(readings: DataFrame, heats: DataFrame) -> DataFrame:
    """Return all readings for the given heats. Duplicate keys in ``heats`` do not duplicate readings."""
    return semi_join(readings, heats, HEAT_KEY, spread_by=["id"])


def latest_readings(readings: DataFrame) -> DataFrame:
    """Return the latest reading for each converter."""
    return top_n_per_group(readings, UNIT_KEY, READING_ORDER, 1, last=True).drop(
        "place"
    )


def current_heat(readings: DataFrame) -> DataFrame:
    """Return all readings of the heat that contains each converter's latest reading."""
    return select_heats(readings, latest_readings(readings))


def head_and_latest(readings: DataFrame, n: int = 2) -> DataFrame:
    """Return each converter's first ``n`` stored readings and its latest reading, distinguished by ``kind``."""
    head = top_n_per_group(readings, UNIT_KEY, ["id"], n).withColumn(
        "kind", F.lit("head")
    )
    latest = latest_readings(readings).withColumns(
        {"place": F.lit(1), "kind": F.lit("latest")}
    )
    non_key_cols = [name for name in readings.columns if name not in UNIT_KEY]
    return head.unionByName(latest).select(
        *UNIT_KEY, "kind", F.col("place").alias("row_no"), *non_key_cols
    )


def heat_tail(readings: DataFrame, n: int = 30) -> DataFrame:
    """Return the last ``n`` readings of each heat, the period in which the stop decision is made."""
    return top_n_per_group(
        readings, HEAT_KEY, READING_ORDER, n, last=True
    ).withColumnRenamed("place", "rows_from_end")


def recent_heats(readings: DataFrame, n: int = 49) -> DataFrame:
    """Return backfilled end temperatures for the ``n`` heats that arrived before each converter's latest heat."""
    arrivals = readings.groupBy(*HEAT_KEY).agg(F.min("id").alias("first_id"))
    recent = (
        top_n_per_group(arrivals, UNIT_KEY, ["first_id"], n + 1, last=True)
        .select(*HEAT_KEY, (F.col("place") - 1).alias("heats_back"))
        .filter(F.col("heats_back") > 0)
    )
    backfilled = backfill_labels(
        lookup_join(readings, recent, HEAT_KEY, spread_by=["id"])
    )
    return backfilled.select(
        "id",
        *HEAT_KEY,
        F.col("datetime_corrected").alias("datetime"),
        "heats_back",
        "end_t"
    )


def sample_heat_keys(df: DataFrame, n: int, seed: int) -> DataFrame:
    """Sample ``n`` heat keys uniformly and number them in ``draw_no``.

    Heats are ordered by a hash of the seed and key, so the sample is independent of partitioning and row order.
    """
    sample_order = [F.md5(F.concat_ws(":", F.lit(seed), *HEAT_KEY)), *HEAT_KEY]
    sampled_keys = df.select(*HEAT_KEY).distinct().orderBy(*sample_order).limit(n)
    return sampled_keys.withColumn(
        "draw_no", F.row_number().over(Window.orderBy(*sample_order))
    )


def sample_heats(readings: DataFrame, n: int = 3, seed: int = 2) -> DataFrame:
    """Return the readings of ``n`` sampled heats, with gas values before and after repair."""
    sampled_keys = checkpoint(sample_heat_keys(readings, n, seed))
    repaired = repair_selected_readings(readings, select_heats(readings, sampled_keys))
    numbered = lookup_join(repaired, sampled_keys, HEAT_KEY, spread_by=["id"])
    return numbered.select("id", *HEAT_KEY, "datetime", "draw_no", "gas1_raw", "gas1")


def sort_readings(readings: DataFrame) -> DataFrame:
    """Assign global row numbers by heat and time (``heat_order_no``) and by time alone (``time_order_no``)."""
    df = readings.select("id", *HEAT_KEY, "datetime")
    sample = KeySample.of(df, df.columns)
    by_heat = sample.series([], [*HEAT_KEY, *READING_ORDER]).scan(
        df, heat_order_no=RowNumber()
    )
    by_time = sample.series([], READING_ORDER).scan(by_heat, time_order_no=RowNumber())
    return by_time.select(*df.columns, "heat_order_no", "time_order_no")
