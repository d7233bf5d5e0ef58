"""Strict parsers for string columns. Each parser returns null for invalid input.

A plain cast is too lenient: it accepts ``7.25f`` and ``inf`` as numbers and ``2023`` as a timestamp.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from heatwise.functions import ColumnLike
from heatwise.functions.numbers import finite_or_null

# Patterns for the accepted formats, and for optional suffixes that are ignored.
_NUMBER = r"[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?"
_WHOLE_NUMBER = r"[+-]?[0-9]++"
_ZERO_FRACTION = r"\.0++"
_TIME = (
    r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}:[0-9]{2}(?:\.[0-9]{1,6})?"
)
_UTC_OFFSET = r"Z|[+-][0-9]{2}:[0-9]{2}"


def parse_number(cell: ColumnLike) -> Column:
    """Parse a finite decimal number with an optional sign and exponent."""
    text = F.trim(cell)
    return F.when(
        text.rlike(rf"\A{_NUMBER}\z"), finite_or_null(text.try_cast("double"))
    )


def parse_whole_number(cell: ColumnLike) -> Column:
    """Parse a 64-bit integer, allowing a zero fractional part such as ``12.0``."""
    return _extract_without_suffix(cell, _WHOLE_NUMBER, _ZERO_FRACTION).try_cast(
        "bigint"
    )


def parse_time(cell: ColumnLike) -> Column:
    """Parse a valid ISO timestamp. Any UTC offset is dropped without time zone conversion."""
    return _extract_without_suffix(cell, _TIME, _UTC_OFFSET).try_cast("timestamp_ntz")


def is_blank(cell: ColumnLike) -> Column:
    """Check whether a cell is null, empty or only spaces."""
    return F.coalesce(F.trim(cell), F.lit("")) == ""


def is_blank_or_nan(cell: ColumnLike) -> Column:
    """Check whether a cell is a missing measurement: blank or ``NaN`` (case-insensitive)."""
    return is_blank(cell) | F.trim(cell).rlike(r"(?i)\Anan\z")


def _extract_without_suffix(
    cell: ColumnLike, pattern: str, suffix_pattern: str
) -> Column:
    return F.regexp_substr(
        F.trim(cell), F.lit(rf"\A{pattern}(?=(?:{suffix_pattern})?\z)")
    )
