"""Per-heat summaries built from mergeable aggregates.

Each task partially aggregates its rows before the shuffle, so a very large heat adds only its scan cost.
Persisted aggregates can be updated incrementally without rescanning earlier readings.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from heatwise.config import DEFAULT_PLANT, Plant
from heatwise.functions.clock import is_weekend, seconds_between
from heatwise.functions.outcome import deviation, status
from heatwise.operators.repair import repair_dropouts
from heatwise.operators.running import RunningAggregate, Max, Min, Moments, Sum
from heatwise.schema import HEAT_KEY, READING_ORDER


def heat_summary(readings: DataFrame, plant: Plant = DEFAULT_PLANT) -> DataFrame:
    """Summarize the timing, repaired gas statistics and outcome of each heat."""
    return (
        repair_dropouts(readings)
        .groupBy(*HEAT_KEY)
        .agg(*heat_aggregates())
        .select(*HEAT_KEY, *summary_columns(plant))
    )


def heat_outcomes(readings: DataFrame, plant: Plant = DEFAULT_PLANT) -> DataFrame:
    """Compute only the timing and outcome columns of :func:`heat_summary`, which do not require dropout repair."""
    return (
        readings.groupBy(*HEAT_KEY)
        .agg(*heat_aggregates())
        .select(*HEAT_KEY, *_timing_columns(), *_outcome_columns(plant))
    )


def heat_aggregates() -> list[Column]:
    """Return the aggregate expressions needed to summarize a heat's readings."""
    return [
        agg.summary(READING_ORDER).alias(name)
        for name, agg in _running_heat_aggregates().items()
    ]


def merge_heat_aggregates(left: Column, right: Column) -> Column:
    """Merge two structs of partial aggregates over disjoint sets of a heat's readings. Either may be null."""
    return F.struct(
        *[
            agg.merge(left[name], right[name]).alias(name)
            for name, agg in _running_heat_aggregates().items()
        ]
    )


def summary_columns(plant: Plant = DEFAULT_PLANT) -> list[Column]:
    """Derive the :func:`heat_summary` columns from the output of :func:`heat_aggregates`."""
    return [*_timing_columns(), *_gas_columns(), *_outcome_columns(plant)]


def _running_heat_aggregates() -> dict[str, RunningAggregate]:
    def with_sort_key(name: str) -> Column:
        return F.when(
            F.col(name).isNotNull(),
            F.struct(*READING_ORDER, F.col(name).alias("value")),
        )

    return {
        "n_readings": Sum(F.lit(1)),
        "min_time": Min("datetime_corrected"),
        "max_time": Max("datetime_corrected"),
        "gas": Moments("gas1"),
        "min_gas": Min("gas1"),
        "max_gas": Max("gas1"),
        "first_gas": Min(with_sort_key("gas1")),
        "last_gas": Max(with_sort_key("gas1")),
        "first_label": Min(with_sort_key("end_t")),
    }


def _timing_columns() -> list[Column]:
    start, end = F.col("min_time"), F.col("max_time")
    return [
        F.col("n_readings"),
        start,
        end,
        seconds_between(start, end).alias("elapsed"),
        F.hour(start).alias("start_hour"),
        F.hour(end).alias("end_hour"),
        F.dayofmonth(start).alias("day_of_month"),
        is_weekend(start).alias("is_weekend"),
    ]


def _gas_columns() -> list[Column]:
    moments = F.col("gas")
    min_gas = F.col("min_gas")
    max_gas = F.col("max_gas")
    first = F.col("first_gas.value")
    last = F.col("last_gas.value")
    return [
        F.when(min_gas < max_gas, moments["mean"])
        .otherwise(min_gas)
        .alias("mean_gas1"),
        F.when(min_gas < max_gas, Moments.sample_std(moments))
        .when(moments["n"] > 1, 0.0)
        .alias("std_gas1"),
        min_gas.alias("min_gas1"),
        max_gas.alias("max_gas1"),
        first.alias("first_gas1"),
        last.alias("last_gas1"),
        # Consecutive differences sum to last - first, so their mean does not require a window.
        F.try_divide(last - first, moments["n"] - 1).alias("mean_diff_gas1"),
    ]


def _outcome_columns(plant: Plant) -> list[Column]:
    end_t = F.col("first_label.value")
    return [
        end_t.alias("end_t"),
        deviation(end_t, plant).alias("end_t_diff"),
        status(end_t, plant).alias("status"),
    ]
