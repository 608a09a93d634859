"""Tests for the side outputs that jobs write in addition to their returned results."""

import json
from pathlib import Path
from urllib.parse import urlparse

import pyarrow.parquet as pq
import pytest
from pytest import approx

from fieldmeter.cli import available_queries
from fieldmeter.workspace import get_checkpoint_dir
from tests.fleet import write_tables
from tests.support import at, counted_rows, make_series_rows

SINGLE_OUTLIER_ROWS = make_series_rows([1.0, 2.0] * 10 + [500.0])


@pytest.fixture
def written_by(spark, tmp_path):
    """Provide a function that runs a query and returns a loader for its JSON and Parquet outputs."""

    def run_query(name, **tables):
        scratch_dir = Path(urlparse(get_checkpoint_dir(spark)).path)
        existing_dirs = set(scratch_dir.iterdir())
        available_queries()[name](spark, write_tables(tmp_path, **tables))

        def load_output(output):
            (path,) = [
                subdir / output
                for subdir in set(scratch_dir.iterdir()) - existing_dirs
                if (subdir / output).exists()
            ]
            return (
                json.loads(path.read_text())
                if path.is_file()
                else pq.read_table(path).to_pylist()
            )

        return load_output

    return run_query


def test_quarantine_writes_valid_rows_and_rejection_counts(written_by):
    load_output = written_by(
        "quarantine_invalid",
        readings=[*make_series_rows([1.0, None]), (None, at(), "light", None, 101.0)],
    )
    assert [row["value"] for row in load_output("valid")] == [1]
    reason_counts = {
        reason: count for reason, count in load_output("reasons.json").items() if count
    }
    assert reason_counts == {
        "n_rows": 2,
        "missing_sensor_id": 1,
        "missing_value": 2,
        "invalid_battery": 1,
    }


def test_outlier_filter_writes_removed_row_count(written_by):
    assert written_by("zscore_filter_by_type", readings=SINGLE_OUTLIER_ROWS)(
        "removed.json"
    ) == {"rows_in": 21, "rows_removed": 1}


def test_iterative_outlier_filter_writes_retained_rows(written_by):
    retained_rows = written_by(
        "drop_outliers_until_stable", readings=SINGLE_OUTLIER_ROWS
    )("kept")
    assert sorted(row["value"] for row in retained_rows) == [1] * 10 + [2] * 10


def test_fitted_calibration_is_saved_as_parameter_table(written_by):
    checks = [
        (value, "a", at(), "light", value, 50.0, 2 * value + 1) for value in range(5)
    ]
    saved_params = written_by("fit_calibration_trimmed", spot_checks=checks)(
        "calibration_params"
    )
    assert saved_params == [
        {"reading_type": "light", "multiplier": approx(2), "offset_value": approx(1)}
    ]


def test_forecast_models_are_saved(written_by):
    (model,) = written_by(
        "forecast_next_reading", readings=make_series_rows([7.0] * 240)
    )("forecast")
    assert (model["reading_type"], model["intercept"]) == ("light", approx(7))


def test_explore_readings_writes_column_types(written_by):
    column_types = written_by("explore_readings", readings=SINGLE_OUTLIER_ROWS)(
        "columns.json"
    )
    assert list(column_types.values()) == [
        "string",
        "timestamp_ntz",
        "string",
        "double",
        "double",
    ]


def test_transform_readings_saves_statistics_without_extra_scans(spark, written_by):
    with counted_rows(spark) as row_counts:
        load_output = written_by("transform_readings", readings=SINGLE_OUTLIER_ROWS)
    assert row_counts["read"] == 2 * len(SINGLE_OUTLIER_ROWS)
    assert [
        stage["rows_dropped"] for stage in load_output("stages.json")["stages"]
    ] == [0, 0, 1, 0]
    assert (
        load_output("scaler")[0]["mean"],
        load_output("scaler")[0]["scale"],
    ) == approx((1.5, 0.5))
