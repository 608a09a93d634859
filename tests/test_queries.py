"""Tests that each query with a reference SQL statement returns the same rows as that statement."""

import re
import sys
from concurrent.futures import Future, ThreadPoolExecutor

import pytest

from fieldmeter import workspace
from fieldmeter.cli import available_queries
from tests.support import assert_same_rows, physical_plan, run_sql

QUERIES = available_queries()
REFERENCE_SQL = {
    name: statement
    for name, query in QUERIES.items()
    if (
        statement := getattr(sys.modules[query.__module__], f"{name.upper()}_SQL", None)
    )
}

# Queries that are sensitive to ordering within large groups, constant-valued groups or unusual names.
SENSITIVE_QUERIES = [
    "transform_readings",
    "rolling_7d",
    "forecast_next_reading",
    "describe_numeric",
    "describe_timestamps",
    "standardize_by_type",
    "zscore_filter_by_type",
    "correct_outliers",
    "series_by_type",
    "localize_timestamps",
    "stage_counts",
    "load_daily_files",
    "cross_validate_error_models",
    "r2_score",
]

# Queries that compute whole-table statistics, which are undefined for empty input.
QUERIES_NEEDING_STATISTICS = [
    "ingest_readings",
    "explore_readings",
    "describe_numeric",
    "describe_timestamps",
    "histograms",
    "density_curves",
    "hourly_coverage",
    "load_daily_files",
]


@pytest.fixture(scope="module")
def fleet_runs(spark, data_dir, request) -> dict[str, Future]:
    """Run the selected queries concurrently in separate Spark sessions, since each spends most of its time waiting."""
    selected_tests = [
        item for item in request.session.items if "fleet_runs" in item.fixturenames
    ]
    query_names = [item.callspec.params["name"] for item in selected_tests]
    with ThreadPoolExecutor(5) as pool:
        return {
            name: pool.submit(QUERIES[name], spark.newSession(), data_dir)
            for name in query_names
        }


@pytest.mark.parametrize("name", REFERENCE_SQL)
def test_matches_reference_sql_on_fleet_tables(fleet_runs, data_dir, name):
    result_df = fleet_runs[name].result()
    plan = physical_plan(result_df)
    assert not any(
        node in plan for node in ("CartesianProduct", "NestedLoopJoin", "EvalPython")
    )
    assert_same_rows(result_df, run_sql(REFERENCE_SQL[name], data_dir))


@pytest.mark.parametrize(
    ("name", "columns", "n_shuffles"),
    [
        ("type_counts", ["reading_type"], 1),
        ("gaps_by_sensor", ["sensor_id", "timestamp"], 2),
        ("outage_intervals", ["sensor_id", "timestamp"], 2),
        ("histograms", ["value", "battery_level"], 1),
    ],
)
def test_plan_prunes_columns_and_has_expected_shuffle_count(
    spark, data_dir, monkeypatch, name, columns, n_shuffles
):
    step_dfs, original_stage = [], workspace.stage

    def stage_spy(df):
        step_dfs.append(df)
        return original_stage(df)

    monkeypatch.setattr(workspace, "stage", stage_spy)
    step_dfs.append(QUERIES[name](spark, data_dir))
    (archive_scan_df,) = [
        df
        for df in step_dfs
        if any(path.endswith("/readings.parquet") for path in df.inputFiles())
    ]
    (read_schema,) = re.findall(
        r"ReadSchema: struct<(.*)>", physical_plan(archive_scan_df)
    )
    plan = "".join(map(physical_plan, step_dfs))
    assert re.findall(r"(\w+):", read_schema) == columns
    assert len(re.findall(r"\(\d+\) Exchange", plan)) == n_shuffles


@pytest.mark.parametrize("name", SENSITIVE_QUERIES)
def test_matches_reference_sql_on_skewed_and_edge_case_data(
    spark, hostile_dir, small_blocks, name
):
    assert_same_rows(
        QUERIES[name](spark, hostile_dir), run_sql(REFERENCE_SQL[name], hostile_dir)
    )


@pytest.mark.parametrize("name", QUERIES_NEEDING_STATISTICS)
def test_matches_reference_sql_on_empty_tables(spark, empty_dir, name):
    assert_same_rows(
        QUERIES[name](spark, empty_dir), run_sql(REFERENCE_SQL[name], empty_dir)
    )
