"""Parquet tables with atomic writes that are safe to retry.

Every write is an ordinary Spark write into a new subfolder, a *batch*, which is committed only once Spark creates
its ``_SUCCESS`` marker. No files are overwritten or deleted, so a failed job leaves the table unchanged. A batch's
label is its idempotency key: each label is appended at most once, so rerunning a job creates no duplicates.

A table supports one writer at a time and any number of concurrent readers.
"""

import math
import re
import uuid
from collections.abc import Iterator, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from heatwise.sources.folder import Folder

BATCH_COLUMN = "batch"
MERGE_FAN_IN = 8
# Outdated rows are tracked in a per-file bitmap with one bit per row, packed into words that are grouped into pages.
_WORD_ROWS, _PAGE_ROWS = 64, 4096


def validate_label(label: str) -> str:
    """Return ``label`` if it is safe to use in a folder name; otherwise raise ``ValueError``."""
    if not re.fullmatch(r"[A-Za-z0-9_-]+", label):
        raise ValueError(
            f"A label may hold only letters, digits, '_' and '-', not {label!r}."
        )
    return label


class Batch(NamedTuple):
    """Metadata for a single write, which supersedes any earlier batches numbered ``replaces_from`` or higher."""

    number: int
    replaces_from: int
    label: str
    attempt: str

    @staticmethod
    def from_folder(name: str) -> "Batch":
        number, replaces_from, label, attempt = name.removeprefix(
            f"{BATCH_COLUMN}="
        ).split(".")
        return Batch(int(number), int(replaces_from), label, attempt)

    @property
    def folder(self) -> str:
        return f"{BATCH_COLUMN}={self.number:010d}.{self.replaces_from}.{self.label}.{self.attempt}"

    @property
    def generation(self) -> int:
        """The compaction level: how many times this batch's rows have been merged."""
        return round(math.log(self.number - self.replaces_from + 1, MERGE_FAN_IN))


class Table:
    """A Parquet table stored as a folder of batches.

    Args:
        spark: The Spark session.
        path: The table's root folder, which need not exist yet.
        schema: The declared schema. If omitted, it is inferred from the files.
        key: Primary key columns. If given, appends are upserts: reads return only the latest row for each key.
        partition_by: Partition columns. In a keyed table they must be functionally dependent on the key.
        gather: Whether to rebalance by the partition columns before writing, which avoids small files when there are
            many partitions.
        exclusive: Whether this instance is the only writer after its first write. If so, it caches the batch list
            rather than listing the folder again, which keeps a long-running job from slowing down.
        wide: Whether rows are much larger than their keys. If so, reads shuffle only the keys and broadcast a bitmap
            of the outdated rows.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType | None = None,
        key: Sequence[str] = (),
        partition_by: Sequence[str] = (),
        gather: bool = True,
        exclusive: bool = False,
        wide: bool = False,
    ):
        self.spark = spark
        self._folder = Folder(spark, path)
        self._schema = schema
        self._key = list(key)
        self._partition_by = list(partition_by)
        self._gather = gather
        self._exclusive = exclusive
        self._wide = wide
        self._remembered: list[Batch] | None = None

    @property
    def path(self) -> str:
        return self._folder.path

    def labels(self) -> list[str]:
        """Return the labels of all committed batches, oldest first."""
        return [batch.label for batch in self._batches()]

    def exists(self) -> bool:
        return bool(self._batches())

    def append(self, df: DataFrame, label: str | None = None) -> None:
        """Append ``df`` unless ``label`` is already committed. In a keyed table, keys must be unique within ``df``."""
        batches = self._batches()
        if all(batch.label != label for batch in batches):
            self._write(df, batches, label)

    def replace(self, df: DataFrame, label: str | None = None) -> None:
        """Replace the table's contents with ``df``."""
        self._write(df, self._batches(), label, replaces_from=0)

    def read(self) -> DataFrame:
        """Return a snapshot of the table. Later writes do not affect the returned DataFrame."""
        active_batches = _get_active_batches(self._batches())
        if not active_batches:
            raise FileNotFoundError(f"No table has been written at {self.path}.")
        return self._combine(active_batches)

    def read_batch(self, label: str) -> DataFrame:
        """Read the batch written under ``label``."""
        return self._combine([self._batches()[self.labels().index(label)]])

    def folder_of(self, label: str) -> str:
        """Return the path of the batch written under ``label``."""
        return f"{self.path}/{self._batches()[self.labels().index(label)].folder}"

    def read_newest_first(self) -> Iterator[DataFrame]:
        """Iterate over the active batches as DataFrames, newest first."""
        return (
            self._combine([batch])
            for batch in reversed(_get_active_batches(self._batches()))
        )

    def compact(self) -> None:
        """Merge consecutive recent batches, so that a read opens O(log n) batches after n writes."""
        while True:
            batches = self._batches()
            candidates = _get_active_batches(batches)[1:][-MERGE_FAN_IN:]
            if (
                len(candidates) < MERGE_FAN_IN
                or candidates[0].generation > candidates[-1].generation
            ):
                return
            self._write(
                self._combine(candidates),
                batches,
                candidates[-1].label,
                candidates[0].replaces_from,
            )

    def superseded(self) -> list[str]:
        """List folders that new readers no longer use. A retention policy may delete them, freeing their labels."""
        batches = self._batches()
        active_batches = set(_get_active_batches(batches))
        return [
            f"{self.path}/{batch.folder}"
            for batch in batches
            if batch not in active_batches
        ]

    def _batches(self) -> list[Batch]:
        return self._remembered or [
            Batch.from_folder(name)
            for name in self._folder.finished_children(f"{BATCH_COLUMN}=")
        ]

    def _write(
        self,
        df: DataFrame,
        batches: list[Batch],
        label: str | None,
        replaces_from: int | None = None,
    ):
        batch_number = batches[-1].number + 1 if batches else 0
        batch = Batch(
            batch_number,
            batch_number if replaces_from is None else replaces_from,
            validate_label(label) if label else "",
            uuid.uuid4().hex[:8],
        )
        if self._partition_by and self._gather:
            # Unlike repartition, rebalance splits skewed partitions across tasks and coalesces small ones.
            df = df.hint("rebalance", *self._partition_by)
        writer = df.write.option(
            "mapreduce.fileoutputcommitter.marksuccessfuljobs", True
        )
        # Invalidate the cache: a write that raises may still have committed, which only a folder listing can confirm.
        self._remembered = None
        writer.partitionBy(*self._partition_by).parquet(f"{self.path}/{batch.folder}")
        self._remembered = [*batches, batch] if self._exclusive else None
        self._schema = self._schema or df.schema

    def _scan(self, batches: list[Batch]) -> DataFrame:
        reader = self.spark.read.option("basePath", self.path)
        if self._schema:
            reader = reader.schema(
                StructType([*self._schema, StructField(BATCH_COLUMN, StringType())])
            )
        return reader.parquet(*[f"{self.path}/{batch.folder}" for batch in batches])

    def _combine(self, batches: list[Batch]) -> DataFrame:
        if not self._key or len(batches) == 1:
            return self._scan(batches).drop(BATCH_COLUMN)
        # The oldest batch holds most of the data, so it is only joined against the keys of later batches, never ranked.
        base = self._scan(batches[:1])
        updates = self._scan(batches[1:])
        key = [*self._key, *self._partition_by]
        recency_rank = F.row_number().over(
            Window.partitionBy(*key).orderBy(F.desc(BATCH_COLUMN))
        )
        columns = base.drop(BATCH_COLUMN).columns
        if self._wide:
            base = _add_row_location(base)
            updates = _add_row_location(updates)
            outdated = base.join(updates.select(*key), key, "left_semi")
            if len(batches) > 2:
                outdated = outdated.unionByName(
                    updates.withColumn("_age", recency_rank)
                    .filter("_age > 1")
                    .drop("_age")
                )
            return _exclude_outdated_rows(
                base.unionByName(updates), outdated, self._partition_by
            ).select(*columns)
        unchanged = base.drop(BATCH_COLUMN).join(updates, key, "left_anti")
        latest = (
            updates
            if len(batches) == 2
            else updates.withColumn(BATCH_COLUMN, recency_rank).filter(
                F.col(BATCH_COLUMN) == 1
            )
        )
        return unchanged.unionByName(latest.drop(BATCH_COLUMN)).select(*columns)


def overwrite_table(
    df: DataFrame, path: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Replace the contents of the table at ``path`` with ``df`` and read the result back."""
    table = Table(df.sparkSession, path, partition_by=partition_by)
    table.replace(df)
    return table.read()


def _add_row_location(scan: DataFrame) -> DataFrame:
    """Add each row's source file path and its row index within that file."""
    return scan.withColumns(
        {"_file": F.col("_metadata.file_path"), "_row": F.col("_metadata.row_index")}
    )


def _exclude_outdated_rows(
    df: DataFrame, outdated: DataFrame, partition_by: list[str]
) -> DataFrame:
    """Remove ``outdated`` rows without shuffling ``df``.

    Both inputs need the columns from :func:`_add_row_location`. Partition filters are pushed down to both join sides.
    """
    page_key = [*partition_by, "_file", "_page"]
    bitmap_cols = {
        "_page": F.expr(f"_row DIV {_PAGE_ROWS}"),
        "_word": F.expr(f"tinyint(_row % {_PAGE_ROWS} DIV {_WORD_ROWS})"),
        "_bit": F.expr(f"shiftleft(1L, int(_row % {_WORD_ROWS}))"),
    }
    words = (
        outdated.withColumns(bitmap_cols)
        .groupBy(*page_key, "_word")
        .agg(F.bit_or("_bit").alias("_bits"))
    )
    pages = words.groupBy(*page_key).agg(
        F.map_from_entries(F.collect_list(F.struct("_word", "_bits"))).alias("_words")
    )
    is_current = (
        F.zeroifnull(F.try_element_at("_words", "_word")).bitwiseAND(F.col("_bit")) == 0
    )
    return (
        df.withColumns(bitmap_cols)
        .join(F.broadcast(pages), page_key, "left")
        .filter(is_current)
    )


def _get_active_batches(batches: list[Batch]) -> list[Batch]:
    active_batches: list[Batch] = []
    for batch in batches:
        active_batches = [
            earlier
            for earlier in active_batches
            if earlier.number < batch.replaces_from
        ] + [batch]
    return active_batches
