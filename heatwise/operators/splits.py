"""Time-based splits of prepared readings, and cross-validation folds grouped by heat."""

from collections.abc import Iterable
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from heatwise.config import DEFAULT_FEATURES, DEFAULT_PLANT, FeatureSet, Plant
from heatwise.functions import ColumnLike, as_column
from heatwise.functions.clock import timestamp_literal
from heatwise.operators.running import RowNumber
from heatwise.operators.series import Series
from heatwise.schema import HEAT_KEY
from heatwise.session import checkpoint, create_small_dataframe


def split_name(timestamp: ColumnLike, plant: Plant = DEFAULT_PLANT) -> Column:
    """Map a timestamp to ``train``, ``warmup`` or ``test``. Assignment is per row, so a heat can span splits."""
    timestamp = as_column(timestamp)
    return (
        F.when(timestamp < timestamp_literal(plant.train_until), "train")
        .when(timestamp < timestamp_literal(plant.test_from), "warmup")
        .otherwise("test")
    )


def training_rows(
    prepared: DataFrame,
    plant: Plant = DEFAULT_PLANT,
    features: FeatureSet = DEFAULT_FEATURES,
) -> DataFrame:
    """Return the labelled rows in the training period."""
    return prepared.filter(
        (F.col("datetime") < timestamp_literal(plant.train_until))
        & F.col(features.label).isNotNull()
    )


def holdout_rows(prepared: DataFrame, plant: Plant = DEFAULT_PLANT) -> DataFrame:
    """Return all rows after the training period, including unlabelled rows."""
    return prepared.filter(F.col("datetime") >= timestamp_literal(plant.train_until))


class FoldAssignment(NamedTuple):
    """Round-robin assignment to ``folds`` of the heats of size ``n_rows`` at positions ``start`` to ``stop - 1``."""

    n_rows: int
    start: int
    stop: int
    folds: list[int]


def assign_group_folds(df: DataFrame, n_folds: int = 2) -> DataFrame:
    """Greedily assign whole heats, largest first, to the fold with the fewest rows so far.

    The algorithm is sequential, but heats of equal size follow a round-robin pattern, so only the heat count
    per size is collected. N rows yield fewer than ``sqrt(2 N)`` distinct sizes. Each heat's fold is then
    derived from its position among heats of the same size.
    """
    if n_folds < 2:
        raise ValueError("Cross-validation needs at least two folds.")
    heat_sizes = checkpoint(df.groupBy(*HEAT_KEY).agg(F.count("*").alias("n_rows")))
    assignments, totals = plan_fold_assignments(
        heat_sizes.groupBy("n_rows").count().collect(), n_folds
    )
    schema = "n_rows bigint, start bigint, stop bigint, folds array<int>"
    assignments_df = create_small_dataframe(
        df.sparkSession, map(FoldAssignment._asdict, assignments), schema
    )

    size_series = Series.of(heat_sizes, ["n_rows"], HEAT_KEY)
    position = F.col("number") - 1
    fold = F.get("folds", ((position - F.col("start")) % F.size("folds")).cast("int"))
    return (
        size_series.join(
            size_series.scan(heat_sizes, number=RowNumber()), assignments_df, "inner"
        )
        .filter((position >= F.col("start")) & (position < F.col("stop")))
        .select(*HEAT_KEY, "n_rows", fold.alias("fold"))
        .withColumn("fold_rows", F.get(F.lit(totals), F.col("fold")).cast("bigint"))
    )


def plan_fold_assignments(
    size_counts: Iterable[tuple[int, int]], n_folds: int
) -> tuple[list[FoldAssignment], list[int]]:
    """Compute round-robin assignments and final row totals per fold from (heat size, heat count) pairs.

    A fold's load is its row total floor-divided by the current heat size. The least-loaded folds receive heats
    round-robin, smallest total first, until they reach the next fold's load and that fold joins the rotation.
    """
    assignments, totals = [], [0] * n_folds
    for size, count in sorted(size_counts, reverse=True):
        assigned = 0
        while assigned < count:
            min_load, *higher_loads = sorted({total // size for total in totals})
            folds = sorted(
                (f for f in range(n_folds) if totals[f] // size == min_load),
                key=totals.__getitem__,
            )
            batch_size = (
                min(count - assigned, (higher_loads[0] - min_load) * len(folds))
                if higher_loads
                else count - assigned
            )
            assignments.append(
                FoldAssignment(size, assigned, assigned + batch_size, folds)
            )
            for offset, fold in enumerate(folds):
                totals[fold] += size * len(range(offset, batch_size, len(folds)))
            assigned += batch_size
    return assignments, totals
