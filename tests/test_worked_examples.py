"""Tests that compare query results on small inputs with hand-calculated values."""

from datetime import date
from math import sqrt

import pytest
from pytest import approx

from fieldmeter.cli import available_queries
from tests.fleet import write_tables
from tests.support import NAN, at

FIRST, SECOND, THIRD = (date(2025, 3, day) for day in (1, 2, 3))

# Temperatures 10 and 84 calibrate to 9.9 and 85.38; the latter is flagged as anomalous.
READINGS = [
    ("a", at(hours=1), "temperature", 10.0, 90.0),
    ("a", at(hours=1), "temperature", 10.0, 90.0),
    ("a", at(hours=1.5), "light", 400.0, 80.0),
    ("a", at(hours=19), "temperature", 84.0, 70.0),
    ("a", at(hours=19), "temperature", NAN, 120.0),
    ("b", at(hours=1), "temperature", 10.0, 30.0),
    (None, None, "light", 2000.0, 80.0),
]


@pytest.fixture
def answer(spark, tmp_path):
    def run_query(name, **tables):
        rows = available_queries()[name](
            spark, write_tables(tmp_path, **tables or {"readings": READINGS})
        ).collect()
        rows.sort(key=lambda row: [(value is not None, value) for value in row])
        return [
            tuple(approx(value) if isinstance(value, float) else value for value in row)
            for row in rows
        ]

    return run_query


def test_sensor_stats(answer):
    value_stddev = sqrt((2 * 116**2 + 274**2 + 42**2) / 3)
    battery_stddev = sqrt((10**2 + 20**2 + 30**2) / 4)
    assert answer("sensor_stats") == [
        ("a", 126, 10, 400, value_stddev, 90, 70, 120, battery_stddev),
        ("b", 10, 10, 10, None, 30, 30, 30, None),
    ]


def test_battery_value_correlation(answer):
    pairs_by_type = {
        "rising": [(1, 1), (2, 3), (3, 2)],
        "constant": [(1, 5), (2, 5)],
        "unusable": [(NAN, 1)],
    }
    readings = [
        ("a", at(), reading_type, *pair)
        for reading_type in pairs_by_type
        for pair in pairs_by_type[reading_type]
    ]
    expected = [("constant", 2, None), ("rising", 3, 0.5), ("unusable", 0, None)]
    assert answer("battery_value_correlation", readings=readings) == expected


def test_fill_hourly_gaps(answer):
    readings = [
        ("a", at(hours=hour), "light", value, 50.0)
        for hour, value in ((0.1, 1.0), (0.9, 3.0), (3.5, 11.0))
    ]
    expected = [
        ("a", "light", at(hours=hour), *stats)
        for hour, stats in enumerate([(2, 2), (0, 5), (0, 8), (1, 11)])
    ]
    assert answer("fill_hourly_gaps", readings=readings) == expected


def test_hourly_wide_table(answer):
    assert answer("hourly_wide_table") == [
        ("a", at(hours=1), 9.9, None, None, 400, 2, 85),
        ("a", at(hours=19), 85.38, None, None, None, 1, 70),
        ("b", at(hours=1), 9.9, None, None, None, 1, 30),
    ]


def test_local_day_rollup(answer):
    assert [
        row[:1] + row[2:]
        for row in answer("local_day_rollup")
        if row[1] == "temperature"
    ] == [
        ("day", FIRST, None, 2, 2, 9.9, 0),
        ("day", SECOND, None, 1, 1, 85.38, 1),
        ("sensor", FIRST, "a", 1, 1, 9.9, 0),
        ("sensor", FIRST, "b", 1, 1, 9.9, 0),
        ("sensor", SECOND, "a", 1, 1, 85.38, 1),
        ("type", None, None, 3, 2, 35.06, 1),
    ]


def test_hourly_coverage(answer):
    sensors_per_hour = dict.fromkeys(range(24), 0) | {1: 2, 19: 1}
    assert answer("hourly_coverage") == [
        (at(hours=hour), 2, count, 50 * count)
        for hour, count in sensors_per_hour.items()
    ]


def test_apply_sensor_calibration(answer):
    # Both sensors follow 9 * value + 1, but only "a" has the ten spot checks required for per-sensor calibration.
    samples = [
        (sensor_id, value)
        for sensor_id, n_checks in (("a", 10), ("b", 9))
        for value in range(n_checks)
    ]
    checks = [
        (check_id, sensor_id, at(), "temperature", value, 50.0, 9 * value + 1)
        for check_id, (sensor_id, value) in enumerate(samples)
    ]
    actual = answer(
        "apply_sensor_calibration",
        readings=[READINGS[0], READINGS[5]],
        spot_checks=checks,
    )
    assert [row[-2:] for row in actual] == [(91, True), (9.9, False)]


def test_forecast_next_reading(answer):
    # Each sensor reports x and then 3x, where x is 0 or 2. The value and rolling mean features equal x (variance 1),
    # so each gets weight 3 / (2 + 1). The forecast 2x + 1 has an error of 1 against a label standard deviation of 3.
    sensor_specs = [
        (sensor_id, 2.0 * (sensor_id % 2), 0 if sensor_id < 12 else 9)
        for sensor_id in range(22)
    ]
    readings = [
        (str(sensor_id), at(day, hours=hour), "light", value, 50.0)
        for sensor_id, x, day in sensor_specs
        for hour, value in enumerate([x, 3 * x])
    ]
    assert answer("forecast_next_reading", readings=readings) == [
        ("light", 12, 10, 8 / 9, 8 / 9, 1 / 9)
    ]
