"""Predicates and aggregate functions for numeric columns."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from heatwise.functions import ColumnLike, as_column


def is_finite(value: ColumnLike) -> Column:
    """Check whether ``value`` is finite, propagating nulls. NaN fails because Spark sorts it above infinity."""
    return F.abs(value) < float("inf")


def finite_or_null(value: ColumnLike) -> Column:
    """Replace NaN and infinite values with null."""
    return F.when(is_finite(value), as_column(value))


def sort_key(order: Sequence[str]) -> Column:
    """Build a sort key from the given columns. A single column skips the struct for faster aggregation."""
    return F.col(order[0]) if len(order) == 1 else F.struct(*order)


def first_known(value: ColumnLike, order: Sequence[str]) -> Column:
    """Return the group's first non-null ``value`` in the given order."""
    return F.min_by(value, F.when(as_column(value).isNotNull(), sort_key(order)))


def last_known(value: ColumnLike, order: Sequence[str]) -> Column:
    """Return the group's last non-null ``value`` in the given order."""
    return F.max_by(value, F.when(as_column(value).isNotNull(), sort_key(order)))


def has_variation(value: ColumnLike) -> Column:
    """Check whether a group's values differ. Avoids variance, which rounding can make nonzero for equal values."""
    return F.min(value) < F.max(value)


def stable_mean(value: ColumnLike) -> Column:
    """Return the group's mean, with no rounding error when all values are equal."""
    return F.when(has_variation(value), F.avg(value)).otherwise(F.min(value))


def stable_std(value: ColumnLike) -> Column:
    """Return the group's sample standard deviation: exactly 0 if constant, null for fewer than two values."""
    return F.when(has_variation(value), F.stddev_samp(value)).when(
        F.count(value) > 1, 0.0
    )


def correlation(x: str, y: str) -> Column:
    """Return the group's Pearson correlation, or null unless both columns vary. Expects rows with both values."""
    pearson = F.try_divide(F.covar_pop(x, y), F.sqrt(F.var_pop(x) * F.var_pop(y)))
    return F.when(
        has_variation(x) & has_variation(y),
        F.when(F.abs(pearson) > 1, F.signum(pearson)).otherwise(pearson),
    )


def error_metrics(pred: ColumnLike, actual: ColumnLike) -> list[Column]:
    """Return ``mse`` and ``mae`` aggregates over the rows where both values are non-null."""
    error = as_column(pred) - as_column(actual)
    return [F.avg(error * error).alias("mse"), F.avg(F.abs(error)).alias("mae")]
