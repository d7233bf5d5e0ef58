"""Tests for the sensor and heat counter analyses, using synthetic readings with hand-computed expected results."""

from pytest import approx

from heatwise.operators.audit import find_stuck_sensor_runs, summarize_heat_parts
from heatwise.operators.outcomes import end_temperature_autocorrelation, gas_curves
from tests.made_up import timestamp_at, make_reading, table

# Two heats share one heat ID: one ends below target and, after a gap, a 24-minute one ends above target.
STUCK_HEAT_READINGS = [
    make_reading(1, 9, timestamp_at(0), 8),
    make_reading(2, 9, timestamp_at(30), 0),
    make_reading(3, 9, timestamp_at(70), 9, 1650),
    *[
        make_reading(
            10 + step,
            9,
            timestamp_at(5000 + 240 * step),
            12 + step,
            1720 if step == 6 else None,
        )
        for step in range(7)
    ],
]


def test_stuck_heat_is_split_at_time_gap(spark):
    parts = summarize_heat_parts(
        table(spark, "measurements", STUCK_HEAT_READINGS)
    ).select("part_no", "start_time", "n_readings", "end_t")
    assert sorted(parts.collect()) == [
        (1, timestamp_at(0), 3, 1650),
        (2, timestamp_at(5000), 7, 1720),
    ]


def test_gas_curves_treat_stuck_heat_parts_separately(spark):
    curves = gas_curves(table(spark, "measurements", STUCK_HEAT_READINGS)).select(
        "status", "minute", "n_values", "mean_gas1"
    )
    expected_higher_curve = [("higher", 4 * step, 1, 12 + step) for step in range(7)]
    assert sorted(curves.collect()) == [
        *expected_higher_curve,
        ("lower", 0, 1, 8),
        ("lower", 1, 1, 9),
    ]


def test_stuck_sensor_run_requires_repeats_at_distinct_timestamps(spark):
    series = [
        (0, 7),
        (1, 9),
        (2, 9),
        (2, 9),
        (3, 9),
        (4, 0),
        (5, 0),
        (6, 0),
        (7, 8),
        (7, 8),
        (7, 8),
    ]
    readings = table(
        spark,
        "measurements",
        [
            make_reading(id, 1, timestamp_at(time), gas)
            for id, (time, gas) in enumerate(series)
        ],
    )
    runs = find_stuck_sensor_runs(readings, min_readings=3).select(
        "first_id", "gas1", "start_time", "end_time", "n_readings"
    )
    assert runs.collect() == [(1, 9, timestamp_at(1), timestamp_at(3), 3)]


def test_autocorrelation_alternates_sign_for_alternating_temperatures(spark):
    heats = table(
        spark,
        "measurements",
        [
            make_reading(id, 5 * id, timestamp_at(id), 9, 1660 + 40 * (id % 2))
            for id in range(9)
        ],
    )
    assert sorted(end_temperature_autocorrelation(heats, depth=2).collect()) == [
        (1, 8, approx(-1)),
        (2, 7, approx(1)),
    ]
