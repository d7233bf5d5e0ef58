"""Jobs that write model training tables."""

from pyspark.sql import DataFrame

from heatwise.config import DEFAULT_FEATURES, DEFAULT_PLANT, FeatureSet, Plant
from heatwise.operators.features import point_in_time_table, training_table
from heatwise.operators.splits import split_name, training_rows
from heatwise.plans.loading import parse_upload_readings
from heatwise.sources.store import PROVENANCE_COLUMNS
from heatwise.sources.table import Table, overwrite_table


def prepare(
    readings: DataFrame,
    path: str,
    plant: Plant = DEFAULT_PLANT,
    features: FeatureSet = DEFAULT_FEATURES,
) -> DataFrame:
    """Write the training table and read it back."""
    return overwrite_table(training_table(readings, plant, features), path)


def prepare_uploads(
    uploads: DataFrame,
    path: str,
    quarantine: Table,
    plant: Plant = DEFAULT_PLANT,
    features: FeatureSet = DEFAULT_FEATURES,
) -> DataFrame:
    """Write a training table from uploaded CSV files, bypassing the store. Rows are keyed by upload and line."""
    readings = parse_upload_readings(uploads, quarantine, plant)
    return overwrite_table(
        training_table(readings, plant, features, identity=PROVENANCE_COLUMNS), path
    )


def prepare_point_in_time(
    readings: DataFrame,
    path: str,
    plant: Plant = DEFAULT_PLANT,
    features: FeatureSet = DEFAULT_FEATURES,
) -> DataFrame:
    """Write training rows with the point-in-time features used in serving, in the training table schema."""
    return overwrite_table(
        training_rows(point_in_time_table(readings, plant, features), plant, features),
        path,
    )


def write_splits(
    prepared: DataFrame, path: str, plant: Plant = DEFAULT_PLANT
) -> DataFrame:
    """Write a training table partitioned by ``split_name`` and read it back."""
    table = Table(
        prepared.sparkSession, path, partition_by=["split_name"], gather=False
    )
    table.replace(prepared.withColumn("split_name", split_name("datetime", plant)))
    return table.read()
