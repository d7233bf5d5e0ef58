"""Early warnings during a heat: the probabilities that it ends below, at or above the target temperature."""

import logging
from collections.abc import Sequence
from functools import reduce

from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from heatwise.config import DEFAULT_FEATURES, DEFAULT_PLANT, FeatureSet, Plant
from heatwise.functions.clock import timestamp_literal
from heatwise.modeling.regressor import (
    INPUT_VECTOR,
    TreeSettings,
    partition_training_data,
)
from heatwise.operators.features import point_in_time_table
from heatwise.operators.joins import top_n_per_group
from heatwise.operators.summary import heat_outcomes
from heatwise.schema import HEAT_KEY
from heatwise.session import checkpoint, run_concurrently

log = logging.getLogger(__name__)

STATUSES = ["lower", "equal", "higher"]
WARNING_SECONDS = (300, 600)
FOREST_SETTINGS = TreeSettings(
    n_trees=100, max_depth=8, colsample=0.5, min_leaf_rows=10
)


def predict_status_warnings(
    readings: DataFrame,
    warning_seconds: Sequence[int] = WARNING_SECONDS,
    settings: TreeSettings = FOREST_SETTINGS,
    plant: Plant = DEFAULT_PLANT,
    features: FeatureSet = DEFAULT_FEATURES,
) -> DataFrame:
    """Predict the status probabilities and most likely status of each heat at every warning time it reaches.

    A separate random forest is fitted per warning time on the labelled heats of the training period, using the
    point-in-time features of the first reading at or after that time. Probabilities are null if there are no such
    heats. Metrics on the hold-out heats are logged.
    """
    examples = checkpoint(_warning_examples(readings, warning_seconds, plant, features))

    def predict_at(seconds: int) -> DataFrame:
        return _with_probabilities(
            examples.filter(F.col("at_seconds") == seconds), settings, features
        )

    scored = reduce(
        DataFrame.unionByName,
        run_concurrently(
            readings.sparkSession, predict_at, sorted(set(warning_seconds))
        ),
    )
    argmax_position = F.array_position("chances", F.array_max("chances")).cast("int")
    warnings = checkpoint(
        scored.select(
            *HEAT_KEY,
            "at_seconds",
            F.col("id").alias("reading_id"),
            "is_holdout",
            "status",
            *[
                F.get("chances", index).alias(f"p_{name}")
                for index, name in enumerate(STATUSES)
            ],
            F.try_element_at(F.lit(STATUSES), argmax_position).alias("warning"),
        )
    )
    for metrics in evaluate_warnings(warnings).collect():
        log.info("Hold-out quality of the warnings: %s", metrics.asDict())
    return warnings


def evaluate_warnings(warnings: DataFrame) -> DataFrame:
    """Compute the hold-out ``accuracy`` and ``brier`` score per warning time.

    ``baseline_brier`` is the score of always predicting the class frequencies of the training set.
    """
    is_holdout = F.col("is_holdout")
    one_hot = {name: (F.col("status") == name).cast("double") for name in STATUSES}
    squared_error = sum(
        (F.col(f"p_{name}") - outcome) ** 2 for name, outcome in one_hot.items()
    )
    rates = [
        (F.avg(F.when(~is_holdout, outcome)), F.avg(F.when(is_holdout, outcome)))
        for outcome in one_hot.values()
    ]
    labelled = warnings.dropna(subset="status")
    return labelled.groupBy("at_seconds").agg(
        F.count_if(is_holdout).alias("n_heats"),
        F.avg(
            F.when(is_holdout, (F.col("warning") == F.col("status")).cast("double"))
        ).alias("accuracy"),
        F.avg(F.when(is_holdout, squared_error)).alias("brier"),
        sum(
            prior * prior - 2 * prior * observed + observed for prior, observed in rates
        ).alias("baseline_brier"),
    )


def _warning_examples(
    readings: DataFrame,
    warning_seconds: Sequence[int],
    plant: Plant,
    features: FeatureSet,
) -> DataFrame:
    is_holdout = (F.col("datetime") >= timestamp_literal(plant.train_until)).alias(
        "is_holdout"
    )
    features_df = point_in_time_table(readings, plant, features).select(
        "id", *HEAT_KEY, is_holdout, *features.names
    )
    candidates = features_df.withColumn(
        "at_seconds", F.explode(F.lit(sorted(set(warning_seconds))))
    ).filter("elapsed >= at_seconds")
    first_readings = top_n_per_group(
        candidates, [*HEAT_KEY, "at_seconds"], ["elapsed", "id"], 1
    )
    return first_readings.join(
        heat_outcomes(readings, plant).select(*HEAT_KEY, "status"), HEAT_KEY
    )


def _with_probabilities(
    examples: DataFrame, settings: TreeSettings, features: FeatureSet
) -> DataFrame:
    keep_cols = [*HEAT_KEY, "at_seconds", "is_holdout", "status"]
    is_train = ~F.col("is_holdout") & F.col("status").isNotNull()
    n_train = examples.filter(is_train).count()
    if n_train == 0:
        return examples.select(
            "id", *keep_cols, F.lit(None).cast("array<double>").alias("chances")
        )
    partitioned = partition_training_data(
        examples, n_train, settings, features, keep=keep_cols
    )
    # Declare all classes in the metadata, including any that are missing from the training data.
    label_metadata = {"ml_attr": {"type": "nominal", "vals": STATUSES}}
    label = (F.array_position(F.lit(STATUSES), F.col("status")) - 1.0).alias(
        "label", metadata=label_metadata
    )
    model = RandomForestClassifier(
        featuresCol=INPUT_VECTOR,
        numTrees=settings.n_trees,
        maxDepth=settings.max_depth,
        subsamplingRate=settings.subsample,
        featureSubsetStrategy=str(float(settings.colsample)),
        minInstancesPerNode=settings.min_leaf_rows,
        maxBins=settings.n_bins,
        seed=settings.seed,
    ).fit(partitioned.filter(is_train).select(INPUT_VECTOR, label))
    return model.transform(partitioned).select(
        "id", *keep_cols, vector_to_array(F.col("probability")).alias("chances")
    )
