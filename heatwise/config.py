"""Configuration for the plant and the temperature model's features."""

from dataclasses import dataclass
from datetime import datetime, timedelta


@dataclass(frozen=True)
class Plant:
    """Targets, costs and train/test periods shared by all jobs.

    Attributes:
        target: Target end temperature of a heat, in degrees Celsius.
        band: Tolerance, in degrees, within which a heat counts as on target.
        restart_cost: Cost of ending below the target, in euros.
        overheat_cost: Cost of each full ``overheat_step`` above the target, in euros.
        overheat_step: Size of one overheating cost step, in degrees.
        sensor_delay: Reporting latency of the gas sensor.
        cost_gate: Elapsed seconds in a heat from which predictions incur a cost in the tuning metric.
        train_until: Exclusive end of the training period.
        test_from: Inclusive start of the backtest period; the gap after ``train_until`` is warm-up.
    """

    target: float = 1680.0
    band: float = 10.0
    restart_cost: float = 100.0
    overheat_cost: float = 10.0
    overheat_step: float = 10.0
    sensor_delay: timedelta = timedelta(seconds=5)
    cost_gate: int = 799
    train_until: datetime = datetime(2023, 1, 29)
    test_from: datetime = datetime(2023, 1, 30)

    def __post_init__(self) -> None:
        if self.band < 0 or self.overheat_step <= 0:
            raise ValueError(
                "band must not be negative and overheat_step must be positive"
            )
        if self.test_from < self.train_until:
            raise ValueError(
                "the test period must not start before the training period ends"
            )


@dataclass(frozen=True)
class FeatureSet:
    """Source columns and lookback lengths for the model's features.

    Attributes:
        sensor: Sensor column, sampled throughout a heat.
        label: Label column, measured at the end of a heat.
        n_lags: Number of earlier readings from the same heat used as lag features.
        n_previous: Number of earlier heats from the same converter whose labels are used as features.
    """

    sensor: str = "gas1"
    label: str = "end_t"
    n_lags: int = 5
    n_previous: int = 4

    def __post_init__(self) -> None:
        if self.n_lags < 1 or self.n_previous < 1:
            raise ValueError("n_lags and n_previous must be at least 1")

    @property
    def lags(self) -> list[str]:
        return [f"{self.sensor}_lag{lag}" for lag in range(1, self.n_lags + 1)]

    @property
    def statistics(self) -> list[str]:
        return [
            f"{self.sensor}_{name}"
            for name in ("mean", "std", "max", "min", "last", "first")
        ]

    @property
    def previous(self) -> list[str]:
        return [f"prev_{self.label}_{lag}" for lag in range(1, self.n_previous + 1)]

    @property
    def names(self) -> list[str]:
        """All feature names, in model input order."""
        return [self.sensor, *self.lags, *self.statistics, *self.previous, "elapsed"]


DEFAULT_PLANT = Plant()
DEFAULT_FEATURES = FeatureSet()
