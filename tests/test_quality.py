"""Tests for data quality checks, coverage and diagnostics, using inputs small enough to verify by hand."""

import csv
from datetime import date

import pytest

from fieldmeter.operators import distributions, episodes, profiling
from fieldmeter.workspace import create_local_df
from tests.support import (
    at,
    collect_column,
    to_multiset,
    make_readings_df,
    make_series_rows,
)

SENSOR_TIMESTAMPS = [
    ("a", at(minutes=10)),
    ("a", at(minutes=50)),
    ("a", at(1, hours=5)),
    ("b", at(hours=12)),
]


def make_sensor_timestamps_df(spark, rows):
    return create_local_df(spark, rows, "sensor_id string, timestamp timestamp_ntz")


def test_last_bin_includes_upper_bound_and_constant_column_has_one_bin(spark):
    readings_df = make_readings_df(spark, make_series_rows(map(float, range(11))))
    bins_df = distributions.histograms(readings_df, {"value": 5, "battery_level": 5})
    assert collect_column(
        bins_df.filter("column_name = 'value'"), "n", order="bin"
    ) == [2, 2, 2, 2, 3]
    assert to_multiset(bins_df.filter("column_name = 'battery_level'")) == to_multiset(
        [("battery_level", 1, 50, 50, 11)]
    )
    assert {
        row.column_name for row in distributions.density_curves(readings_df).collect()
    } == {"value"}


def test_timestamp_summary_rounds_half_up_to_seconds(spark):
    timestamps = [at(), at(seconds=0.4), at(seconds=0.6), at(seconds=9)]
    summary = profiling.describe_timestamps(
        make_sensor_timestamps_df(spark, [("a", ts) for ts in timestamps])
    ).first()
    assert (summary.p25, summary.p50, summary.p75) == (
        at(),
        at(seconds=1),
        at(seconds=3),
    )
    assert summary.mean_time == at(seconds=3)


@pytest.mark.parametrize(("kind", "n_runs"), [("humidity", 3), ("light", 2)])
def test_stuck_probe_detection_finds_adjacent_runs_and_ignores_zero_light(
    spark, kind, n_runs
):
    values = [1.0] * 3 + [2.0] * 4 + [1.0] * 2 + [0.0] * 3
    runs_df = episodes.find_stuck_probes(
        make_readings_df(spark, make_series_rows(values, kind)), min_readings=3
    )
    expected = [
        (1.0, at(), at(hours=2), 3),
        (2.0, at(hours=3), at(hours=6), 4),
        (0.0, at(hours=9), at(hours=11), 3),
    ]
    assert to_multiset(runs_df) == to_multiset(
        [("a", kind, *run) for run in expected[:n_runs]]
    )
