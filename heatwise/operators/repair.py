"""Repair of sensor dropouts, which the sensor reports as exactly 0."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from heatwise.functions import ColumnLike, as_column
from heatwise.operators.joins import lookup_join
from heatwise.operators.running import Last, BackwardFill, RowNumber
from heatwise.operators.series import Series
from heatwise.schema import HEAT_KEY, READING_ORDER, UNIT_KEY
from heatwise.session import checkpoint

# Partition keys and sort order for each interpolation scope.
SCOPES = {"unit": (UNIT_KEY, ["id"]), "heat": (HEAT_KEY, READING_ORDER)}


def mask_dropouts(value: ColumnLike) -> Column:
    """Replace dropouts in ``value`` with null. Near-zero and negative readings are kept."""
    return F.when(as_column(value) != 0, as_column(value))


def repair_dropouts(
    readings: DataFrame, scope: str | Series = "unit", sensor: str = "gas1"
) -> DataFrame:
    """Interpolate the dropouts in ``sensor`` and keep the original values in ``<sensor>_raw``.

    Interpolation is linear in row position, not in time. Dropouts before the first valid reading of a series
    become null, and those after the last valid reading are forward-filled.

    Args:
        readings: Sensor readings.
        scope: ``"unit"`` to interpolate per converter in arrival order, across heats; ``"heat"`` to interpolate
            within each heat in time order; or a precomputed ``Series``.
        sensor: The column to repair.
    """
    if isinstance(scope, str) and scope not in SCOPES:
        raise ValueError(f"Unknown scope {scope!r}; choose one of {', '.join(SCOPES)}.")
    series = Series.of(readings, *SCOPES[scope]) if isinstance(scope, str) else scope
    masked = readings.withColumns(
        {f"{sensor}_raw": F.col(sensor), sensor: mask_dropouts(sensor)}
    )
    return interpolate(masked, series, sensor)


def repair_selected_readings(
    readings: DataFrame, selected_readings: DataFrame, sensor: str = "gas1"
) -> DataFrame:
    """Repair a subset of readings per converter, matching a full-table repair without shuffling the other rows.

    Returns each converter's rows from the last valid reading before ``selected_readings`` to the first one after.
    """
    id_ranges = selected_readings.groupBy(*UNIT_KEY).agg(
        F.min("id").alias("from_id"), F.max("id").alias("to_id")
    )
    valid_id = F.when(F.col(sensor) != 0, F.col("id"))
    from_id = F.col("from_id")
    to_id = F.col("to_id")
    expanded_ranges = checkpoint(
        lookup_join(readings, id_ranges, UNIT_KEY, spread_by=["id"])
        .groupBy(*UNIT_KEY)
        .agg(
            F.coalesce(
                F.max(F.when(valid_id <= from_id, valid_id)), F.min(from_id)
            ).alias("from_id"),
            F.coalesce(F.min(F.when(valid_id >= to_id, valid_id)), F.max(to_id)).alias(
                "to_id"
            ),
        )
    )
    # Unlike the per-converter bounds, these literal bounds are pushed down to the scan.
    prefiltered = readings.filter(
        F.col("id").between(*expanded_ranges.agg(F.min(from_id), F.max(to_id)).first())
    )
    readings_in_range = lookup_join(
        prefiltered, expanded_ranges, UNIT_KEY, spread_by=["id"]
    ).filter(F.col("id").between(from_id, to_id))
    return repair_dropouts(
        checkpoint(readings_in_range.select(*readings.columns)), "unit", sensor
    )


def interpolate(df: DataFrame, series: Series, value_column: str) -> DataFrame:
    """Fill nulls in a column by linear interpolation on row position between the surrounding non-null values.

    For long series, one lightweight pass over the blocks selects the gaps and their adjacent rows, and only those
    are interpolated. Non-null rows are read directly from the source, so downstream steps can read the result
    multiple times without repeating the shuffle.
    """
    flagged = df.withColumn("_is_gap", F.col(value_column).isNull())
    if not series.cuts:
        return _interpolate_nulls(flagged, series, value_column).select(*df.columns)

    is_gap = F.col("_is_gap")
    window = series.row_window
    payload_columns = [
        column
        for column in df.columns
        if column not in (*series.keys, *series.order, value_column)
    ]
    masked = flagged.withColumns(
        {column: F.when(is_gap, F.col(column)) for column in payload_columns}
    )
    # Also keep the first and last row of each block, since a gap may lie just across the block boundary.
    is_near_gap = (
        is_gap
        | F.lag(value_column).over(window).isNull()
        | F.lead(value_column).over(window).isNull()
    )
    gaps_and_neighbours = checkpoint(
        series.tag(masked)
        .withColumn("_near", is_near_gap)
        .filter("_near")
        .select(*flagged.columns)
    )
    filled = _interpolate_nulls(
        gaps_and_neighbours,
        Series.of(gaps_and_neighbours, series.keys, series.order),
        value_column,
    ).filter(is_gap)
    return df.filter(F.col(value_column).isNotNull()).union(
        checkpoint(filled.select(*df.columns))
    )


def _interpolate_nulls(df: DataFrame, series: Series, value_column: str) -> DataFrame:
    value = F.col(value_column)
    position = F.col("_place")
    known_point = F.when(
        value.isNotNull(), F.struct(position.alias("place"), value.alias("value"))
    )
    numbered = series.scan(df, _place=RowNumber()).withColumn("_anchor", known_point)
    left, right = F.col("_left"), F.col("_right")
    delta = (
        (right["value"] - left["value"])
        * (position - left["place"])
        / (right["place"] - left["place"])
    )
    with_endpoints = series.scan(
        numbered, _left=Last("_anchor"), _right=BackwardFill("_anchor")
    )
    return with_endpoints.withColumn(
        value_column, F.coalesce(value, left["value"] + delta, left["value"])
    )
