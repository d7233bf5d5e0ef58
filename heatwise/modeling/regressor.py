"""Gradient-boosted regression trees on Spark ML, packaged with their feature list and null imputation."""

import json
import math
from collections.abc import Sequence
from dataclasses import asdict, dataclass

from pyspark.ml import PipelineModel
from pyspark.ml.feature import SQLTransformer, VectorAssembler
from pyspark.ml.regression import GBTRegressor
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from heatwise.config import DEFAULT_FEATURES, FeatureSet
from heatwise.session import checkpoint

# Spark's trees reject nulls. A sentinel below all real values lets a single split isolate those rows.
MISSING_INPUT = -1e9
MIN_TASK_ROWS, MAX_TASK_ROWS = 10_000, 2_000_000
# Stage indices in a fitted pipeline, which imputes nulls, assembles the features and then applies the trees.
INPUTS_STAGE, TREES_STAGE = 1, 2

INPUT_VECTOR = "_input_vector"
# From this depth on, serializing all trees since the last checkpoint with every task can cost more than a checkpoint.
DEEP_TREES = 8
# Up to this many trees, serializing them is cheaper than a checkpoint, which writes every row's prediction.
FEW_TREES = 10
# Estimated number of rows a task can checkpoint in the time it takes to receive one more deep tree at every level.
ROWS_PER_SERIALIZED_TREE = 40_000

_FILLED = "_filled_"
_ESTIMATE = "_estimate"
_SETTINGS_NOTE = " -- settings: "


@dataclass(frozen=True)
class TreeSettings:
    """Hyperparameters of a tree ensemble.

    Attributes:
        n_trees: Number of boosting iterations.
        max_depth: Maximum tree depth. Each level of each tree takes one pass over the data.
        learning_rate: Fraction of the residual that each tree after the first corrects.
        subsample: Fraction of rows sampled for each tree.
        colsample: Fraction of features considered at each split.
        min_leaf_rows: Minimum number of rows per leaf.
        n_bins: Number of quantile bins per feature.
        seed: Random seed for all sampling.
        n_tasks: Number of partitions, unless each would have under ``MIN_TASK_ROWS`` or over ``MAX_TASK_ROWS`` rows.
            Spark samples per partition, so this affects the trees just as the seed does. Cluster size does not.
    """

    n_trees: int = 100
    max_depth: int = 6
    learning_rate: float = 0.3
    subsample: float = 1.0
    colsample: float = 1.0
    min_leaf_rows: int = 1
    n_bins: int = 64
    seed: int = 0
    n_tasks: int = 8


STANDARD = TreeSettings()
BASELINE = TreeSettings(n_trees=500, max_depth=10, learning_rate=0.01)
# Spark gives the first tree full weight, so a small ensemble is already close to convergence. Feature subsampling
# keeps it from relying on any single feature, which a sensor dropout can corrupt at serving time.
COMPACT = TreeSettings(
    n_trees=8, max_depth=4, learning_rate=0.6, colsample=0.5, n_bins=32
)


def partition_training_data(
    rows: DataFrame,
    n_rows: int,
    settings: TreeSettings,
    features: FeatureSet = DEFAULT_FEATURES,
    keep: Sequence[str] = (),
) -> DataFrame:
    """Repartition and checkpoint the data once, sized for ``n_rows`` rows, for reuse across fits on its subsets.

    The result has the id, the columns in ``keep`` and the features assembled into ``INPUT_VECTOR``. Partitioning by
    id avoids skew from very large heats and yields the same partitions regardless of the storage layout.
    """
    if n_rows == 0:
        raise ValueError("There are no labelled rows to train on.")
    n_partitions = max(
        min(settings.n_tasks, math.ceil(n_rows / MIN_TASK_ROWS)),
        math.ceil(n_rows / MAX_TASK_ROWS),
    )
    required_cols = dict.fromkeys(["id", *features.names, *keep])
    partitioned = (
        rows.select(*required_cols)
        .repartition(n_partitions, "id")
        .sortWithinPartitions("id")
    )
    assembled = PipelineModel(_input_stages(features.names, settings)).transform(
        partitioned
    )
    # Truncate the lineage, or each of the many training passes would serialize the whole query plan with its tasks.
    return checkpoint(assembled.select("id", *keep, INPUT_VECTOR))


def fit_regressor(
    rows: DataFrame,
    settings: TreeSettings = STANDARD,
    features: FeatureSet = DEFAULT_FEATURES,
    weight: Column | None = None,
) -> PipelineModel:
    """Fit a regressor on all ``rows`` with (weighted) squared error loss.

    Rows from :func:`partition_training_data` are not repartitioned.
    """
    examples = rows.withColumn("weight", F.lit(1.0) if weight is None else weight)
    if INPUT_VECTOR not in rows.columns:
        examples = partition_training_data(
            examples, rows.count(), settings, features, keep=[features.label, "weight"]
        )
    gbt = GBTRegressor(
        featuresCol=INPUT_VECTOR,
        labelCol=features.label,
        weightCol="weight",
        predictionCol=_ESTIMATE,
        lossType="squared",
        maxIter=settings.n_trees,
        maxDepth=settings.max_depth,
        # Spark fits each tree to the gradient, which is twice the residual.
        stepSize=settings.learning_rate / 2,
        subsamplingRate=settings.subsample,
        featureSubsetStrategy=str(float(settings.colsample)),
        minInstancesPerNode=settings.min_leaf_rows,
        maxBins=settings.n_bins,
        seed=settings.seed,
        checkpointInterval=_trees_per_checkpoint(examples, settings),
    )
    return PipelineModel([*_input_stages(features.names, settings), gbt.fit(examples)])


def score(model: PipelineModel, rows: DataFrame, output_col: str = "pred") -> DataFrame:
    """Add the model's prediction as ``output_col``. Features are resolved by name, so column order does not matter.

    Rows from :func:`partition_training_data` skip preprocessing, so they must be assembled from the model's features.
    """
    if INPUT_VECTOR in rows.columns:
        model = PipelineModel(model.stages[TREES_STAGE:])
    return model.transform(rows).select(
        *rows.columns, F.col(_ESTIMATE).alias(output_col, metadata={})
    )


def input_names(model: PipelineModel) -> list[str]:
    """Return the model's input column names in feature vector order."""
    return [
        name.removeprefix(_FILLED) for name in model.stages[INPUTS_STAGE].getInputCols()
    ]


def get_tree_settings(model: PipelineModel) -> TreeSettings:
    """Return the hyperparameters saved with the model, which reproduce its fit."""
    return TreeSettings(
        **json.loads(model.stages[0].getStatement().partition(_SETTINGS_NOTE)[2])
    )


def with_prediction_offset(model: PipelineModel, offset: float) -> PipelineModel:
    """Return a model that adds ``offset`` degrees to every prediction. The offset is saved with the model."""
    statement = f"SELECT * EXCEPT ({_ESTIMATE}), {_ESTIMATE} + {float(offset)}D AS {_ESTIMATE} FROM __THIS__"
    return PipelineModel([*model.stages, SQLTransformer(statement=statement)])


def _trees_per_checkpoint(examples: DataFrame, settings: TreeSettings) -> int:
    """Choose a checkpoint interval that balances write cost against tree serialization. It does not affect the model.

    With an interval of ``k``, each tree costs a task ``rows / k`` written rows and ``k / 2`` serialized trees.
    """
    if settings.max_depth < DEEP_TREES or settings.n_trees <= FEW_TREES:
        return FEW_TREES
    max_partition_rows = (
        examples.groupBy(F.spark_partition_id()).count().agg(F.max("count")).first()[0]
        or 0
    )
    return max(
        1,
        min(math.isqrt(2 * max_partition_rows // ROWS_PER_SERIALIZED_TREE), FEW_TREES),
    )


def _input_stages(feature_names: list[str], settings: TreeSettings) -> list:
    sentinel = f"{MISSING_INPUT}D"
    fill_sql = ", ".join(
        f"nanvl(coalesce(`{name}`, {sentinel}), {sentinel}) AS `{_FILLED}{name}`"
        for name in feature_names
    )
    return [
        SQLTransformer(
            statement=f"SELECT *, {fill_sql} FROM __THIS__{_SETTINGS_NOTE}{json.dumps(asdict(settings))}"
        ),
        VectorAssembler(
            inputCols=[_FILLED + name for name in feature_names], outputCol=INPUT_VECTOR
        ),
    ]
