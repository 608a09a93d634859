"""Tests for cleaning, outlier handling, enrichment and scaling, using inputs small enough to verify by hand."""

import json
import math
from datetime import date

import pyarrow.parquet as pq
import pytest
from pytest import approx
from fieldmeter.operators import cleaning, enrichment
from fieldmeter.queries import transformation as queries
from fieldmeter.sources.parquet import read_parquet
from tests.support import (
    NAN,
    at,
    collect_column,
    to_multiset,
    make_readings_df,
    run_sql,
)


def test_drops_duplicates_and_incomplete_rows_but_keeps_conflicts(spark):
    row = ("a", at(), "light", 1.0, 50.0)
    conflicting_row = ("a", at(), "light", 2.0, 50.0)
    incomplete_rows = [(*row[:index], None, *row[index + 1 :]) for index in range(5)]
    readings_df = make_readings_df(
        spark,
        [row, row, conflicting_row, *incomplete_rows, ("a", at(), "light", NAN, 50.0)],
    )
    assert cleaning.drop_duplicates(readings_df).count() == 7
    assert to_multiset(cleaning.get_valid_readings(readings_df)) == to_multiset(
        [row, conflicting_row]
    )


def test_splits_input_into_valid_and_rejected_rows(spark):
    valid_rows = [
        ("", at(), " ", 1.0, None),
        ("a", at(), "light", 1.0, 100.0),
        ("a", at(), "light", 1.0, NAN),
    ]
    valid_df, rejected_df = cleaning.split_invalid(
        make_readings_df(spark, [*valid_rows, (None, at(), "light", NAN, 100.5)])
    )
    assert valid_df.count() == 3
    assert collect_column(rejected_df, "reasons") == [
        "missing_sensor_id,missing_value,invalid_battery"
    ]


def test_default_calibration_and_anomaly_flags(spark):
    value_by_type = {
        "temperature": 84.0,
        "humidity": 100.4,
        "light": 5000.0,
        "pressure": -1e6,
        None: 1.0,
        "wind": None,
    }
    rows = [
        ("a", at(index), reading_type, value, 1.0)
        for index, (reading_type, value) in enumerate(value_by_type.items())
    ]
    flagged_df = enrichment.flag_anomalies(
        enrichment.calibrate(make_readings_df(spark, rows))
    )
    assert collect_column(flagged_df, "calibrated_value") == approx(
        [85.38, 99.896, 5000.0, -1e6, 1.0, None]
    )
    assert collect_column(flagged_df, "anomalous_reading") == [
        True,
        False,
        False,
        False,
        False,
        True,
    ]


def test_rolling_mean_is_unaffected_by_spike_exactly_seven_days_earlier(spark):
    timestamps = [at(), at(7, microseconds=-1), at(7)]
    rows = [
        ("a", ts, "light", value, 1.0)
        for ts, value in zip(timestamps, [1e18, 0.25, 0.75], strict=True)
    ]
    rolling_df = enrichment.add_rolling_days(
        enrichment.calibrate(make_readings_df(spark, rows))
    )
    assert collect_column(rolling_df, "window_rows") == [1, 2, 2]
    assert collect_column(rolling_df, "rolling_7d")[-1] == 0.5


def test_manual_submissions_are_transformed_like_archived_readings(
    spark, larger_data_dir
):
    transformed = queries.transform_submissions(spark, larger_data_dir).toArrow()
    last_stage_sql = f"SELECT rows_out FROM ({queries.STAGE_COUNTS_SQL}) WHERE source = 'submissions' AND stage_no = 4"
    assert (
        transformed.num_rows
        == run_sql(last_stage_sql, larger_data_dir)["rows_out"][0].as_py()
    )

    readings = transformed.to_pandas().sort_values(
        ["timestamp", "value", "battery_level"]
    )
    series_groups = readings.groupby(["sensor_id", "reading_type"])["calibrated_value"]
    assert list(readings.rolling_7) == approx(
        list(series_groups.transform(lambda values: values.rolling(7, 1).mean()))
    )
    daily_groups = readings.groupby(["sensor_id", "reading_type", "date"])[
        "calibrated_value"
    ]
    assert list(readings.daily_avg) == approx(list(daily_groups.transform("mean")))


def test_approximate_scaler_statistics_are_exact_given_estimated_median(
    spark, larger_data_dir
):
    readings = pq.read_table(f"{larger_data_dir}/readings.parquet").to_pandas()
    for fit in queries.approx_fit_scaler(spark, larger_data_dir).collect():
        values = readings[fit.column_name]
        assert (fit.n, fit.n_filled) == (values.count(), values.isna().sum())
        rank_tolerance = 0.001 * fit.n + 1
        assert (
            (values < fit.median).sum() + 1 - rank_tolerance
            <= fit.n / 2
            <= (values <= fit.median).sum() + rank_tolerance
        )
        imputed = values.fillna(fit.median)
        assert (fit.mean, fit.scale) == approx((imputed.mean(), imputed.std(ddof=0)))
