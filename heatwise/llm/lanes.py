"""Salted joins for skewed keys.

Each row is assigned to one of 64 *salt buckets* by hashing other columns. The buckets a key uses are tracked in a
64-bit mask, which supports partial aggregation, and lookup rows are replicated only to those buckets. A hot key is
therefore spread over 64 tasks, each of which AQE can split further, while a single-row key needs just one copy.
Nothing is sampled or collected to the driver, and the query plan does not depend on data size.

The input is scanned twice, so it should be deterministic and cheap to read.
"""

import uuid
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

N_SALT_BUCKETS = 64


def salt_bucket(*spread_by: str) -> Column:
    """Return the row's salt bucket, derived from a hash of the ``spread_by`` columns."""
    return F.xxhash64(*spread_by).bitwiseAND(N_SALT_BUCKETS - 1).cast("int")


def salt_bitmask(*spread_by: str) -> Column:
    """Return a 64-bit mask with only the bit for the row's salt bucket set."""
    return F.call_function(
        "shiftleft", F.lit(1).cast("bigint"), salt_bucket(*spread_by)
    )


def with_group_aggregates(
    df: DataFrame, keys: Sequence[str], *, spread_by: Sequence[str], **aggs: Column
) -> DataFrame:
    """Add per-group aggregates to each row, like an unordered window over ``keys``. Keys must not be null."""
    agg_exprs = [expr.alias(name) for name, expr in aggs.items()]
    groups = df.groupBy(*keys).agg(
        F.bit_or(salt_bitmask(*spread_by)).alias("lanes"), *agg_exprs
    )
    return join_with_salt_mask(df, groups, keys, spread_by=spread_by)


def salted_join(
    df: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    *,
    spread_by: Sequence[str],
    how: str = "inner",
) -> DataFrame:
    """Run a salted inner or left join against a lookup table of any size.

    Duplicate lookup keys are collapsed by taking the minimum of each column.
    """
    masks = df.select(*keys, salt_bitmask(*spread_by).alias("lanes"))
    combined = masks.unionByName(
        lookup.withColumn("is_listed", F.lit(True)), allowMissingColumns=True
    )
    agg_exprs = [
        F.min(name).alias(name)
        for name in combined.columns
        if name not in masks.columns
    ]
    groups = combined.groupBy(*keys).agg(F.bit_or("lanes").alias("lanes"), *agg_exprs)
    return join_with_salt_mask(
        df,
        groups.filter("is_listed").drop("is_listed"),
        keys,
        spread_by=spread_by,
        how=how,
    )


def join_with_salt_mask(
    df: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    *,
    spread_by: Sequence[str],
    how: str = "inner",
) -> DataFrame:
    """Join to a lookup table whose ``lanes`` column already includes the :func:`salt_bitmask` of each matching row."""
    salt_col = f"lane_{uuid.uuid4().hex}"
    replicated = lookup.withColumn(
        salt_col, F.explode(F.sequence(F.lit(0), F.lit(N_SALT_BUCKETS - 1)))
    )
    salted_lookup = replicated.filter(F.getbit("lanes", salt_col) == 1).drop("lanes")
    return (
        df.withColumn(salt_col, salt_bucket(*spread_by))
        .join(salted_lookup, [*keys, salt_col], how)
        .drop(salt_col)
    )
