"""Streaming ingestion of CSV exports."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from heatwise.config import DEFAULT_PLANT, Plant
from heatwise.plans.loading import ingest_uploads
from heatwise.schema import CSV_UPLOADS
from heatwise.sources.store import PROVENANCE_COLUMNS, MeasurementStore
from heatwise.streaming.job import LiveJob


def watch_csv_files(spark: SparkSession, path: str, unit_id: int) -> DataFrame:
    """Read one converter's CSV files from a folder as a stream of uploads, identified by a hash of the file path."""
    return spark.readStream.text(path, wholetext=True).select(
        F.xxhash64("_metadata.file_path").alias("upload_id"),
        F.lit(unit_id).cast("bigint").alias("unit_id"),
        F.col("_metadata.file_name").alias("file_name"),
        F.col("_metadata.file_modification_time")
        .cast("timestamp_ntz")
        .alias("received_at"),
        F.col("value").alias("file_text"),
    )


class LiveIngest(LiveJob):
    """Ingests a stream of uploads into a measurement ``store`` and routes invalid lines to a ``quarantine`` table."""

    input_schema = CSV_UPLOADS
    arrival_order = PROVENANCE_COLUMNS

    def __init__(self, spark: SparkSession, folder: str, plant: Plant = DEFAULT_PLANT):
        super().__init__(spark, folder)
        self.plant = plant
        self.store = MeasurementStore(spark, f"{folder}/store", exclusive=True)
        self.quarantine = self.own_table("quarantine")
        self.table = self.store.table

    def write_batch(self, batch_df: DataFrame, label: str) -> None:
        ingest_uploads(
            batch_df, self.store, self.quarantine, label, self.plant, self.arrival_order
        )
        self.table.compact()
        self.quarantine.compact()

    def read(self) -> DataFrame:
        return self.store.read_stored()


class StreamingFileIngest(LiveIngest):
    """A :class:`LiveIngest` for :func:`watch_csv_files`.

    Upload ids are path hashes and do not reflect arrival order, so each micro-batch is ordered by timestamp.
    """

    arrival_order = ["datetime", *PROVENANCE_COLUMNS]
