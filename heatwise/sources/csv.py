"""Read CSV exports into string columns by header name.

Spark's CSV reader applies the first file's column order to all files, does not expose line numbers and cannot parse
file contents stored in a table column. Lines are therefore split with column functions instead.
"""

from collections.abc import Iterator, Sequence
from pathlib import PurePosixPath

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from heatwise.functions.text import split_csv_line, csv_column_indices, csv_value
from heatwise.operators.joins import lookup_join
from heatwise.session import checkpoint, create_scratch_folder, repartition_across_cores
from heatwise.sources.folder import Folder

READING_CSV_COLUMNS = ("heatid", "datetime", "gas1", "end_t")
EXPORT_COLUMNS = ("unit_id", *READING_CSV_COLUMNS)


def parse_upload_lines(uploads: DataFrame, chunk_lines: int = 2_000) -> DataFrame:
    """Return one row per non-empty data line of each upload, with its ``line_no`` (the header is 1) and fields.

    Files are split into chunks of lines before parsing, so that a large file is distributed across tasks.
    """
    lines = F.split(F.replace("file_text", F.lit("\r\n"), F.lit("\n")), "\n")
    chunk_starts = F.sequence(
        F.lit(2), F.greatest(F.size("lines"), F.lit(2)), F.lit(chunk_lines)
    )
    chunks = F.transform(
        chunk_starts,
        lambda start: F.struct(
            start.alias("start"), F.slice("lines", start, chunk_lines).alias("chunk")
        ),
    )
    chunked = (
        uploads.select("upload_id", "unit_id", lines.alias("lines"))
        .withColumn(
            "places", csv_column_indices(F.get("lines", 0), READING_CSV_COLUMNS)
        )
        .select("upload_id", "unit_id", "places", F.inline(chunks))
    )
    return (
        repartition_across_cores(chunked, "upload_id", "start")
        .select(
            "upload_id",
            "unit_id",
            "places",
            "start",
            F.posexplode("chunk").alias("index", "line"),
        )
        .filter(F.col("line") != "")
        .withColumns(
            {
                "line_no": F.col("start").cast("bigint") + F.col("index"),
                "cells": split_csv_line("line"),
            }
        )
        .select(
            "upload_id",
            "line_no",
            "unit_id",
            *_extract_named_fields(READING_CSV_COLUMNS),
        )
    )


def read_csv_lines(
    spark: SparkSession, path: str, names: Sequence[str] = EXPORT_COLUMNS
) -> DataFrame:
    """Read the named fields from CSV files with headers, along with each line's source ``file``.

    Column order may differ between files. Every non-empty line after the first is treated as data, including repeated
    headers. Large files are split across tasks.
    """
    lines = _read_text_lines(spark, path)
    headers = checkpoint(
        _extract_headers(lines).withColumn(
            "places", csv_column_indices("header", names)
        )
    )
    joined = lookup_join(
        lines.filter(F.col("line") != ""), headers, ["file"], spread_by=["split_start"]
    )
    matches_header = F.col("line") == F.col("header")
    columns = ["file", "places", "line"]
    header_counts = (
        joined.filter(matches_header)
        .groupBy(*columns)
        .count()
        .filter(F.col("count") > 1)
    )
    repeated_headers = header_counts.withColumn(
        "copy_no", F.explode(F.sequence(F.lit(2), "count"))
    )
    data_lines = (
        joined.filter(~matches_header)
        .select(*columns)
        .union(repeated_headers.select(*columns))
    )
    return data_lines.withColumn("cells", split_csv_line("line")).select(
        "file", *_extract_named_fields(names)
    )


def write_csv(readings: DataFrame, path: str) -> None:
    """Export readings to a new folder as CSV files with headers, omitting the columns added at ingestion."""
    writer = readings.select(*EXPORT_COLUMNS).write.option(
        "timestampNTZFormat", "yyyy-MM-dd HH:mm:ss.SSSSSS"
    )
    writer.csv(path, header=True)


def _read_text_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read the lines of all files. Spark skips files it considers hidden, so those are read from temporary copies."""

    def read_lines(source_path: str, file_col: Column) -> DataFrame:
        lines = spark.read.text(source_path).select(
            file_col, "_metadata.file_block_start", "value"
        )
        return lines.toDF("file", "split_start", "line")

    lines = read_lines(path, F.col("_metadata.file_path"))
    hidden_files = Folder(spark, path).hidden_files()
    if not hidden_files:
        return lines
    staging_folder = Folder(spark, create_scratch_folder(spark, "exports"))
    for file_index, file in enumerate(hidden_files):
        staging_folder.copy_in(file, f"{file_index}{PurePosixPath(file).suffix}")
    file_index = F.substring_index("_metadata.file_name", ".", 1).cast("int")
    return lines.union(
        read_lines(staging_folder.path, F.get(F.lit(hidden_files), file_index))
    )


def _extract_headers(lines: DataFrame) -> DataFrame:
    """Return each ``file`` with its ``header`` in a single pass, without sorting or buffering the other lines."""

    # Each split is read sequentially by a single task, so the first line seen for a file is its header.
    def take_first_line_per_file(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        seen_files = set()
        for batch in batches:
            for file in set(batch["file"].unique().to_pylist()) - seen_files:
                seen_files.add(file)
                yield batch.take([batch["file"].index(file).as_py()])

    first_splits = lines.filter(F.col("split_start") == 0).select(
        "file", F.col("line").alias("header")
    )
    return first_splits.mapInArrow(take_first_line_per_file, first_splits.schema)


def _extract_named_fields(names: Sequence[str]) -> list[Column]:
    return [
        csv_value(F.get("cells", F.col("places")[index])).alias(name)
        for index, name in enumerate(names)
    ]
