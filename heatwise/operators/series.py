"""Skew-resistant window operations that split long ordered series across tasks.

``Window.partitionBy("unit_id", "heatid")`` sends a whole heat to a single task, and a converter with a
stuck counter puts a large fraction of the table in one heat. :class:`Series` handles this skew as follows:

1. A bounded sample of the key columns identifies long series and the boundaries that split them into blocks of
   roughly equal size, regardless of how their ids or timestamps are distributed.
2. Window functions run per block.
3. Each block of a split series is aggregated into one summary row. A window over these summaries computes the
   values carried into each block from the others, which are then broadcast-joined back.

The last step is skipped for short series and for tables with no long series. Block boundaries only
affect how work is distributed, never the result.
"""

import json
import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import cached_property, reduce
from operator import and_, le, lt

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType

from heatwise.operators.running import FROM_END, RunningExpression, unbounded_frame
from heatwise.schema import HEAT_KEY, READING_ORDER, UNIT_KEY
from heatwise.session import checkpoint, add_optimizer_barrier

BLOCK_ROWS_SETTING = "spark.heatwise.blockRows"
DEFAULT_BLOCK_ROWS = 25_000

# Blocks grow beyond the configured size to stay within these limits. This caps the collected sample at about a
# million rows and the broadcast summaries at 2 * MAX_BLOCKS rows, regardless of table size.
MAX_BLOCKS = 50_000
MAX_BLOCKS_PER_TASK = 16
SAMPLES_PER_BLOCK = 20
# A series of up to this many blocks is not worth splitting.
MAX_UNSPLIT_BLOCKS = 2

Comparison = Callable[[Column, Column], Column]


def block_rows(spark: SparkSession, n_rows: int) -> int:
    """Return the target number of rows per block for a table of ``n_rows`` rows."""
    n_tasks = int(spark.conf.get("spark.sql.shuffle.partitions"))
    min_block_rows = int(spark.conf.get(BLOCK_ROWS_SETTING, str(DEFAULT_BLOCK_ROWS)))
    return max(
        min_block_rows,
        math.ceil(n_rows / min(MAX_BLOCKS, MAX_BLOCKS_PER_TASK * n_tasks)),
    )


@dataclass(frozen=True)
class Series:
    """A grouping by ``keys`` and sort by ``order``, with the boundaries that split large groups into blocks.

    Attributes:
        keys: Non-null columns that identify a series. Empty for a global ordering of the table.
        order: Columns that sort a series, ascending. Scans require an ordering without ties.
        cuts: Block boundaries: the key and order values at which each new block starts, ascending.
        types: Schema of the key and order columns.
    """

    keys: list[str]
    order: list[str]
    cuts: list[dict]
    types: StructType

    @staticmethod
    def of(df: DataFrame, keys: Sequence[str], order: Sequence[str]) -> "Series":
        """Sample ``df`` and compute block boundaries for its long series. ``df`` should be cheap to recompute."""
        return KeySample.of(df, [*keys, *order]).series(keys, order)

    @property
    def block(self) -> str:
        """Name of the block column, which is kept in results so that consecutive steps share one shuffle."""
        return "_block_" + "_".join([*self.keys, "by", *self.order])

    @property
    def partition(self) -> list[str]:
        """Columns that identify a block."""
        return [*self.keys, self.block] if self.cuts or not self.keys else self.keys

    @property
    def row_window(self) -> WindowSpec:
        """Ordered window over the rows of a block."""
        return Window.partitionBy(*self.partition).orderBy(*self.order)

    def scan(
        self,
        df: DataFrame,
        initial_state: DataFrame | None = None,
        **expressions: RunningExpression,
    ) -> DataFrame:
        """Add running columns, as if each series were one window partition.

        Args:
            df: DataFrame containing the key and order columns.
            initial_state: State for resuming series whose earlier rows are not in ``df``. At most one row per
                series, with its keys and the summaries of the earlier rows, named after the output columns.
            **expressions: Running expressions, keyed by output column name.
        """
        scanned = self.tag(df).withColumns(
            {name: expr.within(self.row_window) for name, expr in expressions.items()}
        )
        if self.cuts:
            scanned = _merge_carried_values(
                scanned, self._carries(df, expressions), self._attach, expressions
            )
        return (
            scanned
            if initial_state is None
            else _merge_carried_values(scanned, initial_state, self.join, expressions)
        )

    def join(self, df: DataFrame, lookup: DataFrame, how: str = "left") -> DataFrame:
        """Join ``df`` to a lookup table with few rows per series, replicating them to each block of a long series."""
        if self.cuts:
            lookup = self._count_cuts(lookup, self.keys, lt, "_from_block")
            lookup = self._count_cuts(lookup, self.keys, le, "_to_block")
            block_ids = F.explode(F.sequence("_from_block", "_to_block"))
            lookup = lookup.withColumn(self.block, block_ids).drop(
                "_from_block", "_to_block"
            )
        return self.tag(df).join(lookup, self.partition, how)

    def tag(self, df: DataFrame) -> DataFrame:
        """Add the block column if it is required and not already present."""
        if self.block not in self.partition or self.block in df.columns:
            return df
        return add_optimizer_barrier(
            self._count_cuts(df, [*self.keys, *self.order], le, self.block), self.block
        )

    def _carries(
        self, df: DataFrame, expressions: dict[str, RunningExpression]
    ) -> DataFrame:
        """Compute the values carried into each block, at most two rows per boundary. Unsplit series are skipped."""
        # Catalyst prunes this window and its shuffle unless a summary uses it.
        reverse_window = Window.partitionBy(*self.partition).orderBy(
            *map(F.desc, self.order)
        )
        block_window = Window.partitionBy(*self.keys).orderBy(self.block)
        return (
            self.tag(df.where(self._may_be_cut))
            .withColumn(FROM_END, F.row_number().over(reverse_window))
            .groupBy(*self.partition)
            .agg(
                *[
                    expr.summary(self.order).alias(name)
                    for name, expr in expressions.items()
                ]
            )
            .withColumns(
                {
                    name: expr.carry(name, block_window)
                    for name, expr in expressions.items()
                }
            )
            .withColumn("_n_blocks", F.count("*").over(unbounded_frame(block_window)))
            .where(F.col("_n_blocks") > 1)
            .drop("_n_blocks")
        )

    def _attach(self, df: DataFrame, carries: DataFrame) -> DataFrame:
        return df.join(F.broadcast(carries), self.partition, "left")

    @cached_property
    def _may_be_cut(self) -> Column:
        predicates = [
            F.col(key).isin(sorted({boundary[key] for boundary in self.cuts}))
            for key in self.keys
        ]
        return reduce(and_, predicates, F.lit(True))

    def _count_cuts(
        self, df: DataFrame, columns: list[str], precedes: Comparison, output_col: str
    ) -> DataFrame:
        """Count the block boundaries that precede each row on ``columns``, or 0 if its series is not split.

        Uses a binary search with one projection per bit of the count, so that it stays within whole-stage codegen.
        """
        pivots_schema = ArrayType(StructType([self.types[name] for name in columns]))
        df = df.withColumn("_position", F.when(self._may_be_cut, F.struct(*columns)))
        position, count = F.col("_position"), F.lit(0)
        for bit in reversed(range(max(len(self.cuts), 1).bit_length())):
            pivots = [
                {name: boundary[name] for name in columns}
                for boundary in self.cuts[2**bit - 1 :: 2 ** (bit + 1)]
            ]
            pivot = F.get(
                F.from_json(
                    F.lit(json.dumps(pivots, default=_iso_text)), pivots_schema
                ),
                count,
            )
            df = df.withColumn(
                output_col,
                count * 2 + F.when(precedes(pivot, position), 1).otherwise(0),
            )
            count = F.col(output_col)
        return df.drop("_position")


class KeySample:
    """A bounded sample of selected columns, used to compute block boundaries for any series over them.

    The table is scanned once, at the sampling rate required by the minimum block size. The sample count gives an
    estimate of the table size, which determines how much to downsample before collecting to the driver.
    """

    def __init__(self, sampled_df: DataFrame):
        """Initialize from rows sampled at :meth:`rate`, which should be cheap to recompute."""
        rate = self.rate(sampled_df.sparkSession)
        estimated_rows = round(sampled_df.count() / rate)
        rows_per_block = block_rows(sampled_df.sparkSession, estimated_rows)
        self._types = sampled_df.schema
        self._stride = min(SAMPLES_PER_BLOCK, rows_per_block)
        self._sample = None
        if estimated_rows > MAX_UNSPLIT_BLOCKS * rows_per_block:
            self._sample = sampled_df.sample(
                min(self._stride / rows_per_block / rate, 1.0), seed=1
            ).toArrow()

    @staticmethod
    def rate(spark: SparkSession) -> float:
        """Return the fraction of rows to sample."""
        return min(SAMPLES_PER_BLOCK / block_rows(spark, 0), 1.0)

    @staticmethod
    def of(df: DataFrame, columns: Sequence[str]) -> "KeySample":
        """Sample the given columns in a separate pass over ``df``."""
        return KeySample(
            checkpoint(
                df.select(*columns).sample(KeySample.rate(df.sparkSession), seed=0)
            )
        )

    def series(self, keys: Sequence[str], order: Sequence[str]) -> Series:
        """Build a :class:`Series` that splits long series at block-sized intervals of the sample."""
        keys, order = list(keys), list(order)
        return Series(
            keys,
            order,
            [] if self._sample is None else self._cuts(keys, order),
            self._types,
        )

    def _cuts(self, keys: list[str], order: list[str]) -> list[dict]:
        sort_keys = [(name, "ascending") for name in keys + order]
        sample = self._sample.select(keys + order).sort_by(
            sort_keys, null_placement="at_start"
        )
        sample_pdf = sample.to_pandas()
        groups = sample_pdf.groupby(keys or np.zeros(len(sample_pdf)))[order[0]]
        position = groups.cumcount()
        is_long = groups.transform("size") > MAX_UNSPLIT_BLOCKS * self._stride
        block_starts = (
            sample_pdf[is_long & (position % self._stride == 0)].drop_duplicates().index
        )
        return sample.take(
            block_starts[position[block_starts] > 0].to_numpy()
        ).to_pylist()


@dataclass(frozen=True)
class Layout:
    """The three orderings used to process readings, with block boundaries computed from one shared sample.

    Attributes:
        unit: Readings per converter, ordered by arrival.
        heat: Readings per heat, ordered by time.
        sequence: Heats per converter, ordered by heat id.
    """

    unit: Series
    heat: Series
    sequence: Series

    @staticmethod
    def of(readings: DataFrame) -> "Layout":
        return Layout.from_sample(KeySample.of(readings, [*HEAT_KEY, *READING_ORDER]))

    @staticmethod
    def from_sample(sample: KeySample) -> "Layout":
        return Layout(
            unit=sample.series(UNIT_KEY, ["id"]),
            heat=sample.series(HEAT_KEY, READING_ORDER),
            sequence=sample.series(UNIT_KEY, ["heatid"]),
        )


def _merge_carried_values(
    df: DataFrame,
    carries: DataFrame,
    join: Callable[[DataFrame, DataFrame], DataFrame],
    expressions: dict[str, RunningExpression],
) -> DataFrame:
    """Join carried values to ``df`` and merge each into the running column of the same name."""
    aliases = {
        name: f"_carried_{name}" for name in expressions if name in carries.columns
    }
    merged = {
        name: expressions[name].merge(F.col(alias), F.col(name))
        for name, alias in aliases.items()
    }
    return (
        join(df, carries.withColumnsRenamed(aliases))
        .withColumns(merged)
        .drop(*aliases.values())
    )


def _iso_text(moment) -> str:
    return moment.isoformat()
