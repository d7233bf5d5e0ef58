"""Versioned model registry. Saving never modifies an earlier version, so a deployed model stays usable."""

import uuid

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from heatwise.modeling.regressor import TREES_STAGE, input_names
from heatwise.sources.folder import Folder

_PREFIX = "version-"


class ModelNotFoundError(FileNotFoundError):
    """Raised when no saved model exists at the expected path."""


class ModelStore:
    """A directory of numbered model versions. A version is visible only once all its files are written."""

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._folder = Folder(spark, path)

    def versions(self) -> list[str]:
        """Return the paths of the saved versions, oldest first."""
        return [
            f"{self._folder.path}/{name}"
            for name in self._folder.finished_children(_PREFIX)
        ]

    def save(self, model: PipelineModel) -> str:
        """Save the model as the latest version, which :meth:`load` will use, and return its path."""
        version_names = self._folder.finished_children(_PREFIX)
        next_version = int(version_names[-1].split("-")[1]) + 1 if version_names else 1
        path = f"{self._folder.path}/{_PREFIX}{next_version:06d}-{uuid.uuid4().hex[:8]}"
        model.save(path)
        Folder(self._spark, path).mark_finished()
        return path

    def load(self) -> PipelineModel:
        """Load the latest version."""
        return PipelineModel.load(self._newest())

    def split_counts(self) -> DataFrame:
        """Count the tree splits on each feature used by the latest version, ranked in ascending order."""
        path = self._newest()
        model = PipelineModel.load(path)
        ensemble = model.stages[TREES_STAGE]
        counts = (
            self._spark.read.parquet(f"{path}/stages/{TREES_STAGE}_{ensemble.uid}/data")
            .filter(F.col("nodeData.leftChild") >= 0)
            .groupBy(
                F.get(
                    F.lit(input_names(model)), F.col("nodeData.split.featureIndex")
                ).alias("feature")
            )
            .agg(F.count("*").alias("n_splits"))
        )
        return counts.select(
            "*",
            F.row_number().over(Window.orderBy("n_splits", "feature")).alias("rank_no"),
            F.sum("n_splits").over(Window.partitionBy()).alias("total_splits"),
            F.lit(ensemble.getNumTrees).alias("n_trees"),
            F.lit(ensemble.getMaxDepth()).alias("max_depth"),
        )

    def _newest(self) -> str:
        versions = self.versions()
        if not versions:
            raise ModelNotFoundError(
                f"No saved model at {self._folder.path}. Train one first."
            )
        return versions[-1]
