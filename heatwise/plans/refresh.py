"""Incremental refresh of tables derived from an append-only store.

A reading is *settled* once its repaired gas value is final. Only the trailing dropouts in a converter's series
are *pending*, because their repair depends on the next non-zero reading. A refresh therefore repairs only
pending and new readings.

Each commit is labelled with a watermark, the highest id processed. The rows and label are committed atomically,
so an interrupted or repeated refresh resumes from the last committed watermark.
"""

from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from heatwise.config import DEFAULT_FEATURES, DEFAULT_PLANT, FeatureSet, Plant
from heatwise.functions.numbers import first_known
from heatwise.operators.features import prepare_heats, training_table
from heatwise.operators.heats import with_predecessors, with_previous_labels
from heatwise.operators.joins import lookup_join
from heatwise.operators.repair import repair_dropouts
from heatwise.operators.series import Series
from heatwise.operators.summary import (
    merge_heat_aggregates,
    summary_columns,
    heat_aggregates,
)
from heatwise.schema import HEAT_KEY, READING_ORDER, UNIT_KEY
from heatwise.session import checkpoint, materialize
from heatwise.sources.table import Table

_WATERMARK_PREFIX = "through_"
_SUMMARY_STATE_COLUMNS = ["settled", "last_good_id"]


def refresh_heat_summary(
    readings: DataFrame, path: str, plant: Plant = DEFAULT_PLANT
) -> DataFrame:
    """Create or incrementally update the heat summary at ``path`` and return it.

    Each row stores partial aggregates of its heat's settled readings, so an update never rescans them, however
    long the heat. ``n_new`` counts a heat's readings that were appended since the table was first written.
    """
    table = Table(readings.sparkSession, path, key=HEAT_KEY)

    def build_summary_rows(heat_state: DataFrame, n_new: Column) -> DataFrame:
        totals = heat_state.withColumn(
            "whole", merge_heat_aggregates(F.col("settled"), F.col("pending"))
        ).select("*", "whole.*")
        return totals.select(
            *HEAT_KEY,
            *summary_columns(plant),
            n_new.cast("bigint").alias("n_new"),
            *_SUMMARY_STATE_COLUMNS,
        )

    def build_full() -> DataFrame:
        return build_summary_rows(
            _aggregate_heat_state(readings, repair_dropouts(readings)), n_new=F.lit(0)
        )

    def build_incremental(watermark: int) -> DataFrame:
        existing = table.read()
        to_repair = _get_readings_to_repair(readings, existing, watermark)
        previous_state = F.struct(
            *_SUMMARY_STATE_COLUMNS,
            (F.col("n_readings") - F.col("n_new")).alias("n_original"),
        )
        merged = (
            _aggregate_heat_state(
                to_repair, repair_dropouts(to_repair).filter("NOT is_anchor")
            )
            .join(
                existing.select(*HEAT_KEY, previous_state.alias("old")),
                HEAT_KEY,
                "left",
            )
            .withColumn(
                "settled", merge_heat_aggregates(F.col("old.settled"), F.col("settled"))
            )
            .withColumn("last_good_id", F.coalesce("last_good_id", "old.last_good_id"))
        )
        return build_summary_rows(
            merged, n_new=F.col("n_readings") - F.coalesce("old.n_original", F.lit(0))
        )

    return _refresh_table(readings, table, build_full, build_incremental).drop(
        *_SUMMARY_STATE_COLUMNS
    )


def refresh_training_table(
    readings: DataFrame,
    path: str,
    plant: Plant = DEFAULT_PLANT,
    features: FeatureSet = DEFAULT_FEATURES,
) -> DataFrame:
    """Create or incrementally update the training table at ``path`` and return it.

    A new reading changes the heat-level statistics on every row of its heat, so stale heats are fully rewritten.
    """
    table = Table(readings.sparkSession, path, key=["id"], wide=True)
    sensor = features.sensor

    def build_incremental(watermark: int) -> DataFrame:
        heats = checkpoint(_detect_heat_changes(readings, watermark, features))
        newly_repaired = checkpoint(
            repair_dropouts(
                _get_readings_to_repair(readings, heats, watermark), "unit", sensor
            ).filter("NOT is_anchor")
        )
        stale_heats = checkpoint(_find_stale_heats(heats, newly_repaired, features))
        affected_readings = lookup_join(
            readings,
            stale_heats.select(*HEAT_KEY, "first_fresh_id"),
            HEAT_KEY,
            spread_by=["id"],
        )
        settled = affected_readings.filter(
            F.col("first_fresh_id").isNull() | (F.col("id") < F.col("first_fresh_id"))
        )
        previously_repaired = (
            settled.filter(F.col(sensor) == 0)
            .drop(sensor)
            .join(table.read().select("id", sensor), "id")
        )
        parts = [
            newly_repaired,
            previously_repaired,
            settled.filter(F.col(sensor) != 0),
        ]
        repaired = materialize(
            reduce(DataFrame.union, [part.select(*readings.columns) for part in parts])
        )
        previous_labels = stale_heats.select(*HEAT_KEY, *features.previous)
        return prepare_heats(
            repaired,
            Series.of(repaired, HEAT_KEY, READING_ORDER),
            previous_labels,
            plant,
            features,
        )

    return _refresh_table(
        readings,
        table,
        lambda: training_table(readings, plant, features),
        build_incremental,
    )


def _refresh_table(
    readings: DataFrame,
    table: Table,
    build_full: Callable[[], DataFrame],
    build_incremental: Callable[[int], DataFrame],
) -> DataFrame:
    if not table.exists():
        table.replace(
            build_full(),
            f"{_WATERMARK_PREFIX}{readings.agg(F.max('id')).first()[0] or 0}",
        )
        return table.read()
    watermark = int(table.labels()[-1].removeprefix(_WATERMARK_PREFIX))
    new_watermark = readings.filter(F.col("id") > watermark).agg(F.max("id")).first()[0]
    if new_watermark is not None:
        table.append(
            build_incremental(watermark), f"{_WATERMARK_PREFIX}{new_watermark}"
        )
        table.compact()
    return table.read()


def _get_readings_to_repair(
    readings: DataFrame, heats: DataFrame, watermark: int
) -> DataFrame:
    """Return the new and pending readings of each converter that has new data.

    The last non-zero reading before them is included and flagged ``is_anchor``. ``heats`` provides each heat's
    ``last_good_id`` as of ``watermark``.
    """
    anchors = heats.groupBy(*UNIT_KEY).agg(F.max("last_good_id").alias("anchor_id"))
    updated_units = checkpoint(
        readings.filter(F.col("id") > watermark)
        .select(*UNIT_KEY)
        .distinct()
        .join(anchors, UNIT_KEY, "left")
    )
    start_id = F.coalesce("anchor_id", F.lit(watermark + 1))
    recent = readings.filter(
        F.col("id") >= updated_units.agg(F.min(start_id)).first()[0]
    )
    to_repair = lookup_join(recent, updated_units, UNIT_KEY, spread_by=["id"]).filter(
        F.col("id") >= start_id
    )
    return checkpoint(
        to_repair.select(
            *readings.columns,
            F.col("id").eqNullSafe(F.col("anchor_id")).alias("is_anchor"),
        )
    )


def _aggregate_heat_state(raw: DataFrame, repaired: DataFrame) -> DataFrame:
    """Aggregate each heat's ``settled`` and ``pending`` readings separately, with its converter's ``last_good_id``."""
    last_good_ids = (
        raw.filter(F.col("gas1") != 0)
        .groupBy(*UNIT_KEY)
        .agg(F.max("id").alias("last_good_id"))
    )
    joined = lookup_join(
        repaired, last_good_ids, UNIT_KEY, spread_by=["id"], how="left"
    )
    is_pending = F.coalesce(F.col("id") > F.col("last_good_id"), F.lit(False))
    return (
        joined.groupBy(*HEAT_KEY, "last_good_id", is_pending.alias("is_pending"))
        .agg(F.struct(*heat_aggregates()).alias("tally"))
        .groupBy(*HEAT_KEY, "last_good_id")
        .agg(
            F.first(
                F.when(~F.col("is_pending"), F.col("tally")), ignorenulls=True
            ).alias("settled"),
            F.first(
                F.when(F.col("is_pending"), F.col("tally")), ignorenulls=True
            ).alias("pending"),
        )
    )


def _detect_heat_changes(
    readings: DataFrame, watermark: int, features: FeatureSet
) -> DataFrame:
    """Return each heat's label, whether it is new or relabelled since ``watermark``, and its prior ``last_good_id``."""
    is_processed = F.col("id") <= watermark
    label = first_known(features.label, READING_ORDER)
    old_label = first_known(F.when(is_processed, F.col(features.label)), READING_ORDER)
    return readings.groupBy(*HEAT_KEY).agg(
        label.alias(features.label),
        (~F.bool_or(is_processed) | ~label.eqNullSafe(old_label)).alias("relabelled"),
        F.max(F.when(is_processed & (F.col(features.sensor) != 0), F.col("id"))).alias(
            "last_good_id"
        ),
    )


def _find_stale_heats(
    heats: DataFrame, newly_repaired: DataFrame, features: FeatureSet
) -> DataFrame:
    """Return heats that contain newly repaired readings or follow a relabelled heat, with their lagged labels."""
    heat_series = Series.of(heats, UNIT_KEY, ["heatid"])
    labelled = with_previous_labels(heats, heat_series, features)
    return (
        with_predecessors(labelled, heat_series, ["relabelled"], features.n_previous)
        .join(
            newly_repaired.groupBy(*HEAT_KEY).agg(F.min("id").alias("first_fresh_id")),
            HEAT_KEY,
            "left",
        )
        .filter(
            F.col("first_fresh_id").isNotNull()
            | F.array_contains("predecessors.relabelled", True)
        )
        .select(*HEAT_KEY, *features.previous, "first_fresh_id")
    )
