"""End-to-end CLI tests using real input and output files."""

import json
from datetime import date

import pytest

from fieldmeter import cli
from fieldmeter.plans.incremental import (
    CurrentReadings,
    DistinctReadings,
    TimestampLoader,
)
from fieldmeter.sources.parquet import read_parquet
from fieldmeter.streaming.monitors import LatestReadings
from tests.support import at, collect_column, make_series_rows, write_file


def run(*args):
    cli.main([str(arg) for arg in args])


def test_saved_models_correct_new_readings(spark, tmp_path, data_dir):
    models_dir = tmp_path / "models"
    output_dir = tmp_path / "corrected"
    input_path = write_file(
        tmp_path / "new.parquet",
        make_series_rows([20.0], "temperature") + make_series_rows([3.0], "wind"),
    )
    run("train", "--checks", f"{data_dir}/spot_checks.parquet", "--models", models_dir)
    run(
        "correct", "--input", input_path, "--models", models_dir, "--output", output_dir
    )
    corrected = collect_column(
        read_parquet(spark, str(output_dir)), "corrected_value", order="reading_type"
    )
    assert corrected == [pytest.approx(20, abs=3), None]


def test_load_days_filters_by_date_range(spark, tmp_path):
    for day in (1, 2, 3, 4):
        write_file(
            tmp_path / "inbox" / f"2025-03-0{day}.parquet",
            make_series_rows([float(day)]),
        )
    date_range_args = ("--first-day", "2025-03-02", "--last-day", "2025-03-03")
    run(
        "load-days",
        "--input",
        tmp_path / "inbox",
        "--output",
        tmp_path / "out",
        *date_range_args,
    )
    assert collect_column(
        read_parquet(spark, str(tmp_path / "out" / "raw")), "value", order="value"
    ) == [2, 3]


@pytest.mark.parametrize(
    ("command", "table_type", "values"),
    [
        ("load-newer", TimestampLoader, [1, 2, 3]),
        ("merge", DistinctReadings, [1, 2, 3, 9]),
        ("upsert", CurrentReadings, [1, 3, 9]),
    ],
)
def test_incremental_load_commands(spark, tmp_path, command, table_type, values):
    for batch_id, batch_values in enumerate([[1.0, 2.0], [1.0, 9.0, 3.0]]):
        batch_args = () if command == "load-newer" else ("--batch", batch_id)
        input_path = write_file(
            tmp_path / f"{batch_id}.parquet", make_series_rows(batch_values)
        )
        run(command, "--input", input_path, "--table", tmp_path / "table", *batch_args)
    assert (
        collect_column(
            table_type(spark, str(tmp_path / "table")).read(), "value", order="value"
        )
        == values
    )


def test_stream_processes_available_files(spark, tmp_path):
    write_file(tmp_path / "inbox" / "day.parquet", make_series_rows([1.0, 2.0]))
    run(
        "stream",
        "latest-readings",
        "--input",
        tmp_path / "inbox",
        "--output",
        tmp_path / "latest",
    )
    assert collect_column(
        LatestReadings(spark, str(tmp_path / "latest")).read(), "value"
    ) == [2]


def test_query_writes_output(spark, tmp_path, data_dir):
    run(
        "query",
        "explore_readings",
        "--data-dir",
        data_dir,
        "--output",
        tmp_path / "overview",
    )
    n_rows = spark.sql("SELECT count(*) FROM sensor_readings").first()[0]
    assert read_parquet(spark, str(tmp_path / "overview")).first().n_rows == n_rows
