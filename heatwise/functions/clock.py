"""Arithmetic on timezone-naive plant timestamps.

``date_trunc``, ``date_format`` and ``timestamp_diff`` convert through the session time zone, so their results
shift around daylight-saving transitions. These expressions avoid that conversion.
"""

from datetime import datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

from heatwise.config import DEFAULT_PLANT, Plant
from heatwise.functions import ColumnLike, as_column


def timestamp_literal(dt: datetime) -> Column:
    """Build a ``timestamp_ntz`` literal. Any UTC offset is dropped without time zone conversion."""
    return F.lit(dt.replace(tzinfo=None).isoformat()).cast("timestamp_ntz")


def seconds_between(start: ColumnLike, end: ColumnLike) -> Column:
    """Return fractional seconds from ``start`` to ``end``; negative if ``end`` is earlier."""
    return (as_column(end) - as_column(start)).cast("decimal(18,6)").cast("double")


def epoch_seconds(ts: ColumnLike) -> Column:
    """Return fractional seconds since 1970-01-01."""
    return seconds_between(timestamp_literal(datetime(1970, 1, 1)), ts)


def corrected_time(ts: ColumnLike, plant: Plant = DEFAULT_PLANT) -> Column:
    """Subtract the gas sensor's delay from a reported timestamp to get the event time."""
    return as_column(ts) - F.lit(plant.sensor_delay)


def truncate_to_second(ts: ColumnLike) -> Column:
    """Truncate ``ts`` to whole seconds."""
    return _truncate_to_day(ts) + F.make_dt_interval(
        F.lit(0), F.hour(ts), F.minute(ts), F.second(ts)
    )


def truncate_to_hour(ts: ColumnLike) -> Column:
    """Truncate ``ts`` to the start of the hour."""
    return _truncate_to_day(ts) + F.make_dt_interval(F.lit(0), F.hour(ts))


def format_timestamp(ts: ColumnLike) -> Column:
    """Format ``ts`` as ``YYYY-MM-DD HH:MM:SS``."""
    return truncate_to_second(ts).cast("string")


def is_weekend(ts: ColumnLike) -> Column:
    """Check whether ``ts`` falls on a Saturday or Sunday."""
    return F.weekday(ts) >= 5


def _truncate_to_day(ts: ColumnLike) -> Column:
    return F.to_date(ts).cast("timestamp_ntz")
