"""Joins and per-group limits that handle skewed keys."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from heatwise.operators.running import Last, SeriesAggregate, RowNumber
from heatwise.operators.series import Series
from heatwise.session import checkpoint

BROADCAST_ROWS_SETTING = "spark.heatwise.broadcastRows"
DEFAULT_BROADCAST_ROWS = 500_000


def lookup_join(
    df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    *,
    spread_by: Sequence[str],
    how: str = "inner",
) -> DataFrame:
    """Join ``df`` to a narrow lookup table with few rows per key.

    The lookup is counted first. If small, it is broadcast to avoid shuffling ``df``. Otherwise, hot keys are
    split into blocks by ``spread_by`` and their lookup rows are replicated to every block.
    """
    lookup_df = checkpoint(lookup_df)
    if lookup_df.count() <= int(
        df.sparkSession.conf.get(BROADCAST_ROWS_SETTING, str(DEFAULT_BROADCAST_ROWS))
    ):
        return df.join(F.broadcast(lookup_df), list(keys), how)
    series = Series.of(df, keys, spread_by)
    return series.join(df, lookup_df, how).drop(series.block)


def semi_join(
    df: DataFrame, keys_df: DataFrame, keys: Sequence[str], *, spread_by: Sequence[str]
) -> DataFrame:
    """Return the rows whose keys appear at least once in ``keys_df``, using :func:`lookup_join`."""
    matched_df = lookup_join(
        df, keys_df.select(*keys).distinct(), keys, spread_by=spread_by, how="left_semi"
    )
    return matched_df.select(*df.columns)


def asof_join(
    probe_df: DataFrame,
    history_df: DataFrame,
    keys: Sequence[str],
    *,
    probe_order: Sequence[str],
    row_order: Sequence[str],
) -> DataFrame:
    """Join each probe row to the latest row of ``history_df`` with the same keys at or before its timestamp.

    The matched row is added as the struct ``match``, which is null if there is none. ``probe_order`` and
    ``row_order`` each name a time column and a unique tie-breaker. Both inputs are unioned into one timeline and
    forward-filled, so each probe is compared with at most one row. Null timestamps never match.
    """

    def to_events(
        source: DataFrame, order: Sequence[str], is_probe: bool, payload_column: str
    ) -> DataFrame:
        time_column, tie_breaker = order
        return source.select(
            *keys,
            F.col(time_column).alias("time"),
            F.lit(is_probe).alias("is_probe"),
            F.col(tie_breaker).alias("tie"),
            F.struct(*[name for name in source.columns if name not in keys]).alias(
                payload_column
            ),
        )

    timeline = to_events(history_df, row_order, False, "row").unionByName(
        to_events(probe_df, probe_order, True, "probe"), allowMissingColumns=True
    )
    filled = Series.of(timeline, keys, ["time", "is_probe", "tie"]).scan(
        timeline, match=Last("row")
    )
    return filled.filter("is_probe").select(*keys, "probe.*", "match")


def top_n_per_group(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    n: int,
    *,
    last: bool = False,
) -> DataFrame:
    """Return the first ``n`` rows of each group, ranked in ``place``. If ``last`` is set, use descending order."""
    if n <= int(
        df.sparkSession.conf.get("spark.sql.optimizer.windowGroupLimitThreshold")
    ):
        # Up to this threshold, Spark applies the group limit before the shuffle, so skewed groups are not a problem.
        window = Window.partitionBy(*keys).orderBy(
            *map(F.desc if last else F.asc, order)
        )
        return df.withColumn("place", F.row_number().over(window)).filter(
            F.col("place") <= n
        )
    numbered = Series.of(df, keys, order).scan(
        df, place=RowNumber(), _size=SeriesAggregate(RowNumber())
    )
    rank = F.col("_size") - F.col("place") + 1 if last else F.col("place")
    return numbered.filter(rank <= n).select(
        *df.columns, rank.cast("int").alias("place")
    )
