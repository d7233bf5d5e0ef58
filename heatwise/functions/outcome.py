"""Classification and cost expressions for end temperatures."""

from itertools import pairwise

from pyspark.sql import Column
from pyspark.sql import functions as F

from heatwise.config import DEFAULT_PLANT, Plant
from heatwise.functions import ColumnLike, as_column

# Upper edges, in degrees from the target, of the right-closed bins used to report deviations.
DEVIATION_EDGES = (-50, -20, -10, 0, 10, 20, 50)
DEVIATION_LABELS = (
    f"t <= {DEVIATION_EDGES[0]}",
    *(f"{low} < t <= {high}" for low, high in pairwise(DEVIATION_EDGES)),
    f"{DEVIATION_EDGES[-1]} < t",
)


def status(temperature: ColumnLike, plant: Plant = DEFAULT_PLANT) -> Column:
    """Classify a temperature as ``lower``, ``equal`` or ``higher`` against the tolerance band, propagating nulls."""
    temperature = as_column(temperature)
    return (
        F.when(temperature < plant.target - plant.band, "lower")
        .when(temperature > plant.target + plant.band, "higher")
        .when(temperature.isNotNull(), "equal")
    )


def deviation(temperature: ColumnLike, plant: Plant = DEFAULT_PLANT) -> Column:
    """Return the deviation from the target in degrees; negative if below it."""
    return as_column(temperature) - plant.target


def deviation_bin(degrees: ColumnLike) -> Column:
    """Return the 1-based index of a deviation's bin in ``DEVIATION_LABELS``."""
    return sum(
        ((as_column(degrees) > edge).cast("int") for edge in DEVIATION_EDGES), F.lit(1)
    )


def stop_cost(temperature: ColumnLike, plant: Plant = DEFAULT_PLANT) -> Column:
    """Return the cost of ending a heat: the restart cost if below target, else the overheat cost per full step."""
    steps = deviation(temperature, plant) / plant.overheat_step
    # Avoid ``floor``: it returns a bigint, which an extreme prediction would saturate.
    full_steps = steps - steps % 1
    return F.when(steps < 0, F.lit(float(plant.restart_cost))).otherwise(
        plant.overheat_cost * full_steps
    )


def gated_cost(
    temperature: ColumnLike,
    elapsed: ColumnLike,
    min_elapsed: Column | int,
    plant: Plant = DEFAULT_PLANT,
) -> Column:
    """Return :func:`stop_cost` once a heat has run for ``min_elapsed`` seconds, otherwise 0."""
    return F.when(
        as_column(elapsed) >= min_elapsed, stop_cost(temperature, plant)
    ).otherwise(0.0)
