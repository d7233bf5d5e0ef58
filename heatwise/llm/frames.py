"""Column expressions and DataFrame transformations shared by the corpus operators. None of them uses Python UDFs."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from heatwise.session import materialize

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
_SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def text_or_empty() -> Column:
    """Return the ``text`` column with nulls replaced by empty strings."""
    return F.coalesce(F.col("text").cast("string"), F.lit(""))


def row_key(*extra_cols: str) -> Column:
    """Build a key that identifies a document even if ``doc_id`` is null or duplicated.

    Rows with the same id, text and ``extra_cols`` get the same key.
    """
    return F.struct(
        F.col("doc_id"), F.xxhash64(text_or_empty(), *extra_cols).alias("content")
    )


def select_rows_by_key(docs: DataFrame, key: Column, keys_df: DataFrame) -> DataFrame:
    """Return one full row of ``docs`` for each row of ``keys_df``, matched on its ``key`` column."""
    return lookup_columns(
        docs, key, keys_df.select("key"), F.struct("*").alias("row")
    ).select("row.*")


def lookup_columns(
    docs: DataFrame, key: Column, keys_df: DataFrame, *columns: Column
) -> DataFrame:
    """Deduplicate ``docs`` by ``key`` and inner join its ``columns`` to ``keys_df`` on the ``key`` column.

    Both join keys are cast to the same type first, so the documents are shuffled only once. A struct read from
    Parquet has nullable fields, and the join's implicit cast would stop Spark from reusing the existing partitioning.
    """
    key_type = keys_df.schema["key"].dataType.simpleString()
    deduplicated = docs.select(
        key.cast(key_type).alias("key"), *columns
    ).dropDuplicates(["key"])
    return deduplicated.join(
        keys_df.withColumn("key", F.col("key").cast(key_type)), "key"
    )


def hash_sample(df: DataFrame, n: int, seed: int = 0) -> DataFrame:
    """Sample up to ``n`` distinct rows, selected and sorted by hash so the result is independent of partitioning.

    The scan is prefiltered to about ``2 * n`` rows. A plain top-n would keep ``n`` rows per task.
    """
    row_hash = F.shiftrightunsigned(F.xxhash64("*", F.lit(seed)), 1)
    sampled = df.withColumn("_lot", row_hash).filter(
        F.col("_lot") <= 2.0**63 * 2 * n / max(df.count(), 1)
    )
    return sampled.distinct().orderBy("_lot").limit(n).drop("_lot")


def settle(df: DataFrame) -> DataFrame:
    """Materialize ``df`` by writing it to shared storage and reading it back.

    This truncates the lineage, so Spark is configured to delete the shuffle files immediately instead of waiting
    for garbage collection.
    """
    conf = df.sparkSession.conf
    previous_value = conf.get(_SHUFFLE_CLEANUP)
    conf.set(_SHUFFLE_CLEANUP, "true")
    try:
        return materialize(df)
    finally:
        conf.set(_SHUFFLE_CLEANUP, previous_value)


def with_start_offsets(
    df: DataFrame, size_col: str, *, stripe: str, order: str, keys: Sequence[str] = ()
) -> DataFrame:
    """Add ``start``, the exclusive prefix sum of ``size_col`` per ``keys``, ordered by ``stripe`` and then ``order``.

    Sums are computed within each stripe and only the stripe totals are combined, so a large group is spread
    across tasks.
    """
    preceding = (Window.unboundedPreceding, -1)
    across_stripes = Window.partitionBy(*keys).orderBy(stripe).rowsBetween(*preceding)
    within_stripe = (
        Window.partitionBy(*keys, stripe).orderBy(order).rowsBetween(*preceding)
    )
    totals = df.groupBy(*keys, stripe).agg(F.sum(size_col).alias(size_col))
    stripe_offsets = totals.select(
        *keys, stripe, F.zeroifnull(F.sum(size_col).over(across_stripes)).alias("start")
    )
    start = F.col("start") + F.zeroifnull(F.sum(size_col).over(within_stripe))
    return df.join(stripe_offsets, [*keys, stripe]).withColumn("start", start)
