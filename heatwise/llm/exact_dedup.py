"""Exact deduplication using a three-stage salted aggregation to avoid skew from large duplicate groups.

1. Each task combines identical texts within its partition (Spark's partial aggregation).
2. Partial results are aggregated by digest and salt, which distributes hot keys across tasks.
3. The salted results, at most ``n_salts`` per text, are aggregated by digest.

The full text is part of the grouping key in every stage, so hash collisions cannot merge different texts.
"""

import string
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from heatwise.llm.frames import select_rows_by_key, settle, text_or_empty
from heatwise.llm.lanes import join_with_salt_mask, salt_bitmask

N_SALTS = 64


def exact_duplicates(
    docs: DataFrame, n_salts: int = N_SALTS, digest: Callable = F.xxhash64
) -> DataFrame:
    """Assign each row of ``docs`` to a group of identical texts, ignoring ASCII case.

    Returns ``doc_id``, ``keep_id`` (the group's largest id), ``group_size``, ``kept`` and ``text_sha256``. Exactly
    one row per group is marked ``kept``, even if that row is duplicated. Null and empty texts are equal. A null id
    ranks below all others. Empty input gives an empty result, and other columns are ignored.
    """
    hashed_df = docs.select("doc_id", _sha256(_ascii_lower_text()).alias("text_sha256"))
    row_num = F.row_number().over(
        Window.partitionBy("text_sha256", "doc_id").orderBy("doc_id")
    )
    groups_df = _duplicate_groups(docs, n_salts, digest)
    joined_df = join_with_salt_mask(
        hashed_df.withColumn("repeat", row_num),
        groups_df,
        ["text_sha256"],
        spread_by=["doc_id"],
    )
    is_canonical = F.col("doc_id").eqNullSafe(F.col("keep_id")) & (F.col("repeat") == 1)
    return joined_df.select(
        "doc_id", "keep_id", "group_size", is_canonical.alias("kept"), "text_sha256"
    )


def drop_exact_duplicates(docs: DataFrame, n_salts: int = N_SALTS) -> DataFrame:
    """Return the rows that :func:`exact_duplicates` marks as ``kept``, with all their columns."""
    canonical_keys_df = _duplicate_groups(docs, n_salts, F.xxhash64).select(
        _document_key(F.col("keep_id"), F.col("text_sha256")).alias("key")
    )
    return select_rows_by_key(
        docs,
        _document_key(F.col("doc_id"), _sha256(_ascii_lower_text())),
        settle(canonical_keys_df),
    )


def _duplicate_groups(docs: DataFrame, n_salts: int, digest: Callable) -> DataFrame:
    """Return one summary row per distinct text. ``lanes`` is a bitmask of the salt buckets holding its documents."""
    salted_df = docs.select(
        _ascii_lower_text().alias("content"),
        (F.spark_partition_id() % n_salts).alias("salt"),
        F.col("doc_id").alias("keep_id"),
        F.lit(1).alias("group_size"),
        salt_bitmask("doc_id").alias("lanes"),
    )
    agg_fns = {"keep_id": F.max, "group_size": F.sum, "lanes": F.bit_or}
    agg_exprs = [agg_fn(name).alias(name) for name, agg_fn in agg_fns.items()]
    per_salt_df = salted_df.groupBy(
        digest(F.col("content")).alias("digest"), "salt", "content"
    ).agg(*agg_exprs)
    groups_df = per_salt_df.groupBy("digest", "content").agg(*agg_exprs)
    return groups_df.select(_sha256(F.col("content")).alias("text_sha256"), *agg_fns)


def _ascii_lower_text() -> Column:
    """Lowercase only A-Z. For pure ASCII text, ``lower`` is equivalent to ``translate`` and much faster."""
    text = text_or_empty()
    translated = F.translate(text, string.ascii_uppercase, string.ascii_lowercase)
    return F.when(F.octet_length(text) == F.length(text), F.lower(text)).otherwise(
        translated
    )


def _sha256(text: Column) -> Column:
    """Return a non-nullable SHA-256 hash. A nullable join key would be hashed again for the join's null check."""
    return F.coalesce(F.sha2(text, 256), F.lit(""))


def _document_key(doc_id: Column, text_sha256: Column) -> Column:
    return F.struct(doc_id.alias("doc_id"), text_sha256.alias("text_sha256"))
