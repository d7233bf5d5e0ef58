"""The measurement store: an append-only table of readings, partitioned by day."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, LongType, StructField, StructType

from heatwise.operators.running import RowNumber
from heatwise.operators.selection import readings_as_of
from heatwise.operators.series import Series
from heatwise.schema import MEASUREMENTS
from heatwise.session import create_small_dataframe
from heatwise.sources.table import Table

# The source upload and line of a reading. Null unless it was loaded from an uploaded file.
PROVENANCE_COLUMNS = ["upload_id", "line_no"]
STORE_SCHEMA = StructType(
    [
        *MEASUREMENTS,
        *[StructField(name, LongType()) for name in PROVENANCE_COLUMNS],
        StructField("reading_date", DateType()),
    ]
)


class MeasurementStore:
    """An append-only store of readings with their ids and their raw and corrected timestamps."""

    def __init__(self, spark: SparkSession, path: str, exclusive: bool = False):
        self.table = Table(
            spark,
            path,
            STORE_SCHEMA,
            partition_by=["reading_date"],
            exclusive=exclusive,
        )

    def append(self, readings: DataFrame, label: str | None = None) -> None:
        """Append readings with preassigned ids, which must be greater than all stored ids."""
        if label not in self.table.labels():
            if (
                self.table.exists()
                and not readings.filter(F.col("id") <= self.last_id()).isEmpty()
            ):
                raise ValueError(
                    "Ids are the order of arrival, so appended ids must exceed the stored ones."
                )
            self._write(readings, label)

    def insert(
        self,
        readings: DataFrame,
        arrival_order: Sequence[str],
        label: str | None = None,
    ) -> None:
        """Append readings with sequential ids after the maximum stored id. ``arrival_order`` must have no ties."""
        if label not in self.table.labels():
            numbered = Series.of(readings, [], arrival_order).scan(
                readings, id=RowNumber()
            )
            self._write(numbered.withColumn("id", F.col("id") + self.last_id()), label)

    def last_id(self) -> int:
        """Return the maximum stored id, or 0 if empty. Ids increase monotonically, so older batches are not scanned."""
        max_ids = (
            batch.agg(F.max("id")).first()[0]
            for batch in self.table.read_newest_first()
        )
        return next((max_id for max_id in max_ids if max_id is not None), 0)

    def read(self) -> DataFrame:
        """Return all readings. Raise ``FileNotFoundError`` if the store has never been written."""
        return self.table.read().select(*MEASUREMENTS.names)

    def read_stored(self) -> DataFrame:
        """Return all readings with provenance and date columns, or an empty DataFrame if nothing was loaded yet."""
        return (
            self.table.read()
            if self.table.exists()
            else create_small_dataframe(self.table.spark, [], STORE_SCHEMA.toDDL())
        )

    def read_up_to(self, as_of: datetime) -> DataFrame:
        """Return the readings known at ``as_of``. Partitions for later dates are pruned."""
        pruned = self.table.read().filter(F.col("reading_date") <= as_of.date())
        return readings_as_of(pruned, as_of).select(*MEASUREMENTS.names)

    def _write(self, readings: DataFrame, label: str | None) -> None:
        null_cols = {
            name: F.lit(None).cast("bigint")
            for name in PROVENANCE_COLUMNS
            if name not in readings.columns
        }
        with_date = readings.withColumns(
            {**null_cols, "reading_date": F.to_date("datetime")}
        )
        self.table.append(with_date.select(*STORE_SCHEMA.names), label)
