"""Window computations that can be evaluated per block and then merged across blocks.

Pass them to :meth:`heatwise.operators.series.Series.scan`.
"""

from abc import ABC, abstractmethod
from collections.abc import Sequence

from pyspark.sql import Column, Window, WindowSpec
from pyspark.sql import functions as F

from heatwise.functions import ColumnLike, as_column
from heatwise.functions.numbers import first_known, last_known, sort_key

# 1-based row number counted from the end of the block. Available to block summaries.
FROM_END = "_from_end"


def cumulative_frame(window: WindowSpec) -> WindowSpec:
    """Return a frame of all rows up to and including the current row."""
    return window.rowsBetween(Window.unboundedPreceding, Window.currentRow)


def preceding_frame(window: WindowSpec) -> WindowSpec:
    """Return a frame of all rows before the current row."""
    return window.rowsBetween(Window.unboundedPreceding, -1)


def unbounded_frame(window: WindowSpec) -> WindowSpec:
    """Return a frame covering the entire window partition."""
    return window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)


def next_non_null(name: str, window: WindowSpec) -> Column:
    """Return the first non-null value after the current row, in linear time unlike an unbounded-following frame."""
    return F.expr(f"lead(`{name}`) IGNORE NULLS").over(window)


class RunningExpression(ABC):
    """Base class for per-row expressions that depend on other rows of an ordered series."""

    @abstractmethod
    def within(self, row_window: WindowSpec) -> Column:
        """Evaluate the expression using only the rows of the current block."""

    @abstractmethod
    def summary(self, order: Sequence[str]) -> Column:
        """Aggregate a block into the summary that other blocks need."""

    @abstractmethod
    def carry(self, summary_col: str, block_window: WindowSpec) -> Column:
        """Compute the value carried into a block from the summaries of the other blocks."""

    @abstractmethod
    def merge(self, carried: Column, local: Column) -> Column:
        """Merge the carried value with the block-local value. Either may be null."""


class RunningAggregate(RunningExpression):
    """Base class for cumulative aggregates. Nulls are ignored."""

    def __init__(self, value: ColumnLike):
        self.value = as_column(value)

    @abstractmethod
    def aggregate(self, value: ColumnLike) -> Column:
        """Apply the aggregate function. Used for both rows and block summaries."""

    def over_rows(self, frame: WindowSpec) -> Column:
        return self.aggregate(self.value).over(frame)

    def over_blocks(self, summary_col: str, frame: WindowSpec) -> Column:
        return self.aggregate(summary_col).over(frame)

    def within(self, row_window: WindowSpec) -> Column:
        return self.over_rows(cumulative_frame(row_window))

    def summary(self, order: Sequence[str]) -> Column:
        return self.aggregate(self.value)

    def carry(self, summary_col: str, block_window: WindowSpec) -> Column:
        return self.over_blocks(summary_col, preceding_frame(block_window))


class Sum(RunningAggregate):
    """Running sum."""

    def aggregate(self, value: ColumnLike) -> Column:
        return F.sum(value)

    def merge(self, carried: Column, local: Column) -> Column:
        return F.coalesce(carried + local, carried, local)


class RowNumber(Sum):
    """1-based row number within the series, as a bigint."""

    def __init__(self) -> None:
        super().__init__(F.lit(1))


class Max(RunningAggregate):
    """Running maximum."""

    def aggregate(self, value: ColumnLike) -> Column:
        return F.max(value)

    def merge(self, carried: Column, local: Column) -> Column:
        return F.greatest(carried, local)


class Min(RunningAggregate):
    """Running minimum."""

    def aggregate(self, value: ColumnLike) -> Column:
        return F.min(value)

    def merge(self, carried: Column, local: Column) -> Column:
        return F.least(carried, local)


class First(RunningAggregate):
    """First non-null value up to and including the current row."""

    def aggregate(self, value: ColumnLike) -> Column:
        return F.first(value, ignorenulls=True)

    def summary(self, order: Sequence[str]) -> Column:
        return first_known(self.value, order)

    def merge(self, carried: Column, local: Column) -> Column:
        return F.coalesce(carried, local)


class FirstRow(First):
    """Value of the first row in the series, even if null, wrapped in a struct as the ``value`` field."""

    def over_rows(self, frame: WindowSpec) -> Column:
        return F.struct(F.first(self.value).over(frame).alias("value"))

    def summary(self, order: Sequence[str]) -> Column:
        return F.struct(F.min_by(self.value, sort_key(order)).alias("value"))


class Last(RunningAggregate):
    """Forward fill: the last non-null value up to and including the current row."""

    def aggregate(self, value: ColumnLike) -> Column:
        return F.last(value, ignorenulls=True)

    def summary(self, order: Sequence[str]) -> Column:
        return last_known(self.value, order)

    def merge(self, carried: Column, local: Column) -> Column:
        return F.coalesce(local, carried)


class Moments(RunningAggregate):
    """Running count ``n``, ``mean`` and sum of squared deviations ``m2``, as a struct.

    Blocks are merged with the pairwise update of Chan, Golub and LeVeque (1979), which is numerically stable
    when the variance is small relative to the mean.
    """

    def aggregate(self, value: ColumnLike) -> Column:
        return self.pack(
            F.count(value), F.avg(value), F.var_pop(value) * F.count(value)
        )

    def over_rows(self, frame: WindowSpec) -> Column:
        n = F.count(self.value).over(frame)
        return self.pack(
            n, F.avg(self.value).over(frame), F.var_pop(self.value).over(frame) * n
        )

    def over_blocks(self, summary_col: str, frame: WindowSpec) -> Column:
        block = F.col(summary_col)
        reference_mean = F.first(block["mean"], ignorenulls=True).over(
            unbounded_frame(frame)
        )
        offset = block["mean"] - reference_mean
        n = F.sum(block["n"]).over(frame)
        mean_offset = F.try_divide(F.sum(block["n"] * offset).over(frame), n)
        shifted_sum_squares = F.sum(block["m2"] + block["n"] * offset * offset).over(
            frame
        )
        return self.pack(
            n,
            reference_mean + mean_offset,
            F.abs(shifted_sum_squares - n * mean_offset * mean_offset),
        )

    def merge(self, carried: Column, local: Column) -> Column:
        n = carried["n"] + local["n"]
        delta = local["mean"] - carried["mean"]
        merged = self.pack(
            n,
            carried["mean"] + delta * local["n"] / n,
            carried["m2"] + local["m2"] + delta * delta * carried["n"] * local["n"] / n,
        )
        return F.when(
            carried["n"] > 0, F.when(local["n"] > 0, merged).otherwise(carried)
        ).otherwise(local)

    @staticmethod
    def pack(n: Column, mean: Column, m2: Column) -> Column:
        return F.struct(n.alias("n"), mean.alias("mean"), m2.alias("m2"))

    @staticmethod
    def sample_std(moments: Column) -> Column:
        """Return the sample standard deviation, or null for fewer than two values."""
        return F.when(moments["n"] > 1, F.sqrt(moments["m2"] / (moments["n"] - 1)))


class SeriesAggregate(RunningExpression):
    """A :class:`RunningAggregate` evaluated over the entire series, including later rows, and repeated on each row."""

    def __init__(self, aggregate: RunningAggregate):
        self.fold = aggregate

    def within(self, row_window: WindowSpec) -> Column:
        return self.fold.over_rows(unbounded_frame(row_window))

    def summary(self, order: Sequence[str]) -> Column:
        return self.fold.summary(order)

    def carry(self, summary_col: str, block_window: WindowSpec) -> Column:
        return self.fold.over_blocks(summary_col, unbounded_frame(block_window))

    def merge(self, carried: Column, local: Column) -> Column:
        return F.coalesce(carried, local)


class BackwardFill(RunningExpression):
    """Backward fill: replaces each null in a column with the next non-null value."""

    def __init__(self, name: str):
        self.name = name

    def within(self, row_window: WindowSpec) -> Column:
        return F.coalesce(self.name, next_non_null(self.name, row_window))

    def summary(self, order: Sequence[str]) -> Column:
        return first_known(self.name, order)

    def carry(self, summary_col: str, block_window: WindowSpec) -> Column:
        return next_non_null(summary_col, block_window)

    def merge(self, carried: Column, local: Column) -> Column:
        return F.coalesce(local, carried)


class Lags(RunningExpression):
    """Array of values from up to ``depth`` preceding rows, nearest first. Nulls are preserved."""

    def __init__(self, value: ColumnLike, depth: int):
        self.value = as_column(value)
        self.depth = depth

    def within(self, row_window: WindowSpec) -> Column:
        lags = F.array(
            *[
                F.lag(self.value, offset).over(row_window)
                for offset in range(1, self.depth + 1)
            ]
        )
        return F.slice(lags, 1, F.row_number().over(row_window) - 1)

    def summary(self, order: Sequence[str]) -> Column:
        tail_entry = F.when(
            F.col(FROM_END) <= self.depth, F.struct(FROM_END, self.value.alias("value"))
        )
        return F.sort_array(F.collect_list(tail_entry))["value"]

    def carry(self, summary_col: str, block_window: WindowSpec) -> Column:
        tails = F.collect_list(summary_col).over(
            block_window.rowsBetween(-self.depth, -1)
        )
        return F.slice(F.flatten(F.reverse(tails)), 1, self.depth)

    def merge(self, carried: Column, local: Column) -> Column:
        merged = F.coalesce(
            F.slice(F.concat(local, carried), 1, self.depth), local, carried
        )
        return F.when(F.size(local) == self.depth, local).otherwise(merged)


class PrecedingTopN(RunningExpression):
    """Top ``depth`` elements across the arrays of the preceding rows, in descending order. Null arrays are ignored.

    Rows must be sorted by their largest element, so that only the last ``depth`` arrays need to be checked.
    """

    def __init__(self, name: str, depth: int):
        self.name = name
        self.depth = depth

    def aggregate(self, value: ColumnLike) -> Column:
        """Return the top ``depth`` elements across all rows of a group, regardless of row order."""
        return self._greatest(F.collect_list(value))

    def within(self, row_window: WindowSpec) -> Column:
        return self.carry(self.name, row_window)

    def summary(self, order: Sequence[str]) -> Column:
        return F.when(F.count(self.name) > 0, self.aggregate(self.name))

    def carry(self, summary_col: str, block_window: WindowSpec) -> Column:
        lags = [
            F.expr(f"lag(`{summary_col}`, {offset}) IGNORE NULLS").over(block_window)
            for offset in range(1, self.depth + 1)
        ]
        return self._greatest(F.array_compact(F.array(*lags)))

    def merge(self, carried: Column, local: Column) -> Column:
        return self._greatest(F.array_compact(F.array(carried, local)))

    def _greatest(self, arrays: Column) -> Column:
        return F.slice(F.sort_array(F.flatten(arrays), asc=False), 1, self.depth)
