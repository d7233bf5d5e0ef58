"""Heat labels, heat ordering and lag features from preceding heats."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from heatwise.config import DEFAULT_FEATURES, FeatureSet
from heatwise.functions.numbers import first_known, last_known
from heatwise.operators.joins import lookup_join, top_n_per_group
from heatwise.operators.running import Lags, BackwardFill, RowNumber
from heatwise.operators.series import KeySample, Layout, Series
from heatwise.operators.summary import heat_summary
from heatwise.schema import HEAT_KEY, READING_ORDER, UNIT_KEY
from heatwise.session import checkpoint

# A heat can be measured more than once. Training uses its first temperature; online serving uses its last.
LABEL_AGGREGATORS = {"first": first_known, "last": last_known}


def backfill_labels(
    readings: DataFrame, label: str = "end_t", output_column: str | None = None
) -> DataFrame:
    """Fill null labels with the next non-null label in the same heat, in place or into ``output_column``."""
    heat = Series.of(readings, HEAT_KEY, READING_ORDER)
    return heat.scan(readings, **{output_column or label: BackwardFill(label)}).drop(
        heat.block
    )


def preaggregate_labels(
    readings: DataFrame, label: str = "end_t", **extra_aggregates: Column
) -> DataFrame:
    """Compute the given aggregates per labelled reading, collapsing each heat's unlabelled readings into one null row.

    Selecting a first or last label requires a sort. Running this hash aggregation first leaves few rows to sort.
    """
    masked_columns = [
        F.when(F.col(label).isNotNull(), F.col(name)).alias(name)
        for name in (*READING_ORDER, label)
    ]
    aggregates = {"n_readings": F.count("*")} | extra_aggregates
    return readings.groupBy(*HEAT_KEY, *masked_columns).agg(
        *[expr.alias(name) for name, expr in aggregates.items()]
    )


def layout_and_labels(
    readings: DataFrame, label: str = "end_t"
) -> tuple[Layout, DataFrame]:
    """Compute the readings' layout and a reduced DataFrame that retains every heat and label, in a single pass."""
    sample_hash = F.shiftrightunsigned(F.xxhash64(*HEAT_KEY, *READING_ORDER), 32)
    is_sampled = sample_hash < KeySample.rate(readings.sparkSession) * 2**32
    masked_columns = [
        F.when(is_sampled | F.col(label).isNotNull(), F.col(name)).alias(name)
        for name in READING_ORDER
    ]
    reduced_df = checkpoint(
        readings.select(
            *HEAT_KEY, *masked_columns, label, is_sampled.alias("is_drawn")
        ).distinct()
    )
    return Layout.from_sample(
        KeySample(reduced_df.filter("is_drawn").select(*HEAT_KEY, *READING_ORDER))
    ), reduced_df.drop("is_drawn")


def heat_labels(readings: DataFrame) -> DataFrame:
    """Return each heat's first and last temperature and the number of readings that cannot be backfilled."""
    position = F.struct(*READING_ORDER)
    aggregates = {
        "n_labels": F.count("*"),
        "first_end_t": first_known("end_t", READING_ORDER),
        "last_end_t": last_known("end_t", READING_ORDER),
        "last": F.max(position),
    }
    label_stats = (
        readings.filter("end_t IS NOT NULL")
        .groupBy(*HEAT_KEY)
        .agg(*aggregates.values())
        .toDF(*HEAT_KEY, *aggregates)
    )
    heats = (
        lookup_join(readings, label_stats, HEAT_KEY, spread_by=["id"], how="left")
        .groupBy(*HEAT_KEY, *aggregates)
        .agg(
            F.count_if(F.col("last").isNull() | (position > F.col("last"))).alias(
                "unfilled_rows"
            )
        )
    )
    return heats.select(
        *HEAT_KEY,
        F.zeroifnull("n_labels").alias("n_labels"),
        "first_end_t",
        "last_end_t",
        F.col("last.datetime").alias("label_time"),
        (~F.col("first_end_t").eqNullSafe(F.col("last_end_t"))).alias("labels_differ"),
        "unfilled_rows",
    )


def distinct_heats(readings: DataFrame) -> DataFrame:
    """Return each converter's distinct heats, numbered by the arrival order of their first readings."""
    heats = checkpoint(
        readings.groupBy(*HEAT_KEY).agg(
            F.min("id").alias("first_id"), F.count("*").alias("n_readings")
        )
    )
    numbered = Series.of(heats, UNIT_KEY, ["first_id"]).scan(
        heats, appearance_no=RowNumber()
    )
    return numbered.select(*HEAT_KEY, "first_id", "appearance_no", "n_readings")


def with_predecessors(
    heats: DataFrame, sequence: Series, columns: Sequence[str], depth: int
) -> DataFrame:
    """Add a ``predecessors`` array with the given columns of the previous ``depth`` heats, most recent first."""
    if sequence.cuts:
        # A series split into blocks is read twice, and this table is far smaller than its source readings.
        heats = checkpoint(heats)
    return sequence.scan(heats, predecessors=Lags(F.struct(*columns), depth)).drop(
        sequence.block
    )


def previous_labels(
    readings: DataFrame,
    sequence: Series,
    strategy: str,
    features: FeatureSet = DEFAULT_FEATURES,
) -> DataFrame:
    """Build each heat's previous-label features from the ``"first"`` or ``"last"`` labels of the preceding heats."""
    label = LABEL_AGGREGATORS[strategy](features.label, READING_ORDER).alias(
        features.label
    )
    heats = with_previous_labels(
        preaggregate_labels(readings, features.label).groupBy(*HEAT_KEY).agg(label),
        sequence,
        features,
    )
    return heats.select(*HEAT_KEY, *features.previous)


def with_previous_labels(
    heats: DataFrame, sequence: Series, features: FeatureSet = DEFAULT_FEATURES
) -> DataFrame:
    """Add the previous-label features to a table of heats and labels. Unlabelled heats are not skipped."""
    lag_columns = {
        name: F.get("predecessors", lag_index)[features.label]
        for lag_index, name in enumerate(features.previous)
    }
    lagged = with_predecessors(heats, sequence, [features.label], features.n_previous)
    return lagged.withColumns(lag_columns).drop("predecessors")


def previous_heats(readings: DataFrame, depth: int = 5) -> DataFrame:
    """For each heat, return the end temperature and the first and last gas values of the previous ``depth`` heats."""
    prefixes = {
        "end_t": "previous_end_t",
        "first_gas1": "previous_first_gas",
        "last_gas1": "previous_last_gas",
    }
    heats = checkpoint(heat_summary(readings).select(*HEAT_KEY, *prefixes))
    return with_predecessors(
        heats, Series.of(heats, UNIT_KEY, ["heatid"]), list(prefixes), depth
    ).select(
        *HEAT_KEY,
        *[
            F.get("predecessors", lag_index)[name].alias(f"{prefix}_{lag_index + 1}")
            for name, prefix in prefixes.items()
            for lag_index in range(depth)
        ],
    )


def latest_heat_labels(
    readings: DataFrame, features: FeatureSet = DEFAULT_FEATURES
) -> DataFrame:
    """Join every reading to the first labels of the heats preceding its converter's highest-numbered heat."""
    first_label = first_known(features.label, READING_ORDER).alias("label")
    heats = (
        preaggregate_labels(readings, features.label)
        .groupBy(*HEAT_KEY)
        .agg(first_label)
    )
    latest_heats = top_n_per_group(
        heats, UNIT_KEY, ["heatid"], features.n_previous + 1, last=True
    )
    labels_by_unit = latest_heats.groupBy(*UNIT_KEY).agg(
        F.max("heatid").alias("newest_heatid"),
        *[
            F.max(F.when(F.col("place") == rank, F.col("label"))).alias(name)
            for rank, name in enumerate(features.previous, start=2)
        ],
    )
    joined = lookup_join(readings, labels_by_unit, UNIT_KEY, spread_by=["id"])
    return joined.select("id", *HEAT_KEY, "newest_heatid", *features.previous)
