"""Spark session setup, shared scratch storage, and helpers for materialization and parallelism."""

import tempfile
from collections.abc import Callable, Iterable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import closing, contextmanager
from typing import TypeVar

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from heatwise.sources.folder import ScratchFolder

Item = TypeVar("Item")
Result = TypeVar("Result")

SESSION_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Recording the Python call site of every expression slows down the building of wide plans.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Streaming aggregations accept arbitrarily late rows, so their state is unbounded. Keep it on disk in RocksDB.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def build_session(
    app_name: str = "heatwise", settings: dict[str, str] | None = None
) -> SparkSession:
    """Start or reuse a session. Cluster size and ``spark.checkpoint.dir`` come from ``spark-submit``."""
    return (
        SparkSession.builder.appName(app_name)
        .config(map=SESSION_SETTINGS | (settings or {}))
        .getOrCreate()
    )


def ensure_shared_folder(spark: SparkSession) -> str:
    """Return the folder shared by all executors, and use it as the checkpoint directory if none is set."""
    sc = spark.sparkContext
    folder = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if folder is None:
        if sc.master.partition("[")[0] != "local":
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that all executors share."
            )
        folder = tempfile.mkdtemp(prefix="heatwise-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(folder)
    return folder


def create_scratch_folder(spark: SparkSession, purpose: str) -> str:
    """Create a temporary folder inside the shared folder. It exists until the application ends."""
    return ScratchFolder(spark, ensure_shared_folder(spark), purpose).path


def checkpoint(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``rows`` to shared storage so they survive executor loss. Best for aggregated tables."""
    ensure_shared_folder(rows.sparkSession)
    return rows.checkpoint()


def materialize(rows: DataFrame) -> DataFrame:
    """Like :func:`checkpoint`, but write Parquet, so scans of a large table get column pruning and filter pushdown."""
    return _write_and_read_parquet(
        rows, create_scratch_folder(rows.sparkSession, "rows")
    )


@contextmanager
def materialized(rows: DataFrame) -> Iterator[DataFrame]:
    """Like :func:`materialize`, but clean up after the ``with`` block, so long-running jobs do not fill the disk."""
    with closing(
        ScratchFolder(
            rows.sparkSession, ensure_shared_folder(rows.sparkSession), "rows"
        )
    ) as folder:
        yield _write_and_read_parquet(rows, folder.path)


def repartition_across_cores(rows: DataFrame, *cols: str) -> DataFrame:
    """Repartition to use all cores. Spark sizes partitions by bytes, which is too coarse for expensive parsing."""
    return rows.repartition(
        max(rows.sparkSession.sparkContext.defaultParallelism, len(rows.inputFiles())),
        *cols,
    )


def add_optimizer_barrier(rows: DataFrame, col_name: str) -> DataFrame:
    """Wrap an expensive column in a generator, so that Catalyst cannot inline it into downstream filters."""
    return rows.withColumn(col_name, F.explode(F.array(col_name)))


def create_small_dataframe(
    spark: SparkSession, records: Iterable[dict], schema_ddl: str
) -> DataFrame:
    """Create a DataFrame with the given DDL schema from a few in-memory records, such as tuning results."""
    schema = StructType.fromDDL(schema_ddl)
    return spark.createDataFrame(
        pa.Table.from_pylist(list(records), to_arrow_schema(schema)), schema
    )


def run_concurrently(
    spark: SparkSession,
    job: Callable[[Item], Result],
    items: Iterable[Item],
    max_workers: int = 4,
) -> list[Result]:
    """Run independent Spark jobs concurrently to use cores that would otherwise be idle."""
    with ThreadPoolExecutor(max_workers) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(job), item) for item in items
        ]
        return [future.result() for future in futures]


def _write_and_read_parquet(rows: DataFrame, folder: str) -> DataFrame:
    rows.write.parquet(f"{folder}/rows")
    return rows.sparkSession.read.schema(rows.schema).parquet(f"{folder}/rows")
