"""Tests for fitted models, validated against NumPy and held-out data."""

import math

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.ml.regression import LinearRegression
from pytest import approx

from fieldmeter.models import batteries, calibration, selection
from fieldmeter.models.folds import assign_folds
from fieldmeter.models.ridge import Ridge
from fieldmeter.queries import learning
from fieldmeter.queries.tables import TABLE_SCHEMAS
from fieldmeter.workspace import create_local_df
from tests.fleet import write_tables
from tests.support import at, collect_column, to_multiset, make_readings_df


def make_spot_checks_df(spark, pairs, sensor_id="a"):
    rows = [
        (check_id, sensor_id, at(), "light", value, 50.0, reference)
        for check_id, (value, reference) in enumerate(pairs)
    ]
    return create_local_df(spark, rows, TABLE_SCHEMAS["spot_checks"])


def test_ridge_matches_normal_equations(spark):
    rng = np.random.default_rng(0)
    features = rng.normal([0, 100, 5, 1], [1, 30, 2, 0], (80, 4))
    labels = features @ [2, -0.1, 0.5, 3] + rng.normal(7, 1, 80)
    rows = [("only", *row) for row in np.column_stack([features, labels]).tolist()]
    train_df = create_local_df(
        spark, rows, "name string, a double, b double, c double, d double, y double"
    )

    centred = features - features.mean(axis=0)
    for model in Ridge("abcd", "y").fit(train_df, ["name"], [0.5, 10.0]).collect():
        weights = np.linalg.solve(
            centred.T @ centred / 80 + model.penalty * np.eye(4),
            centred.T @ labels / 80,
        )
        assert [model[f"weight_{name}"] for name in "abcd"] == approx(weights.tolist())
        assert model.intercept == approx(
            labels.mean() - features.mean(axis=0) @ weights
        )


def test_trimmed_calibration_excludes_outlier_labels(spark):
    pairs = [(float(value), 2.0 * value + 1) for value in range(60)] + [
        (30.0, 5000.0),
        (10.0, 40.0),
    ]
    fit = calibration.fit_calibration_trimmed(make_spot_checks_df(spark, pairs)).first()
    assert (fit.n_start, fit.n_kept, fit.rounds, fit.converged) == (62, 60, 2, True)
    assert (fit.multiplier, fit.offset_value) == approx((2, 1))


def test_fitting_slope_requires_three_distinct_values(spark):
    two_values_df = make_spot_checks_df(
        spark, [(1.0, 3.0), (1.0, 3.0), (4.0, 9.0)], "two"
    )
    three_values_df = make_spot_checks_df(
        spark, [(1.0, 3.0), (2.0, 5.0), (4.0, 9.0)], "three"
    )
    calibration_df = calibration.fit_sensor_calibration(
        two_values_df.union(three_values_df)
    )
    assert collect_column(calibration_df, "multiplier", order="sensor_id") == approx(
        [2, 1]
    )
    assert collect_column(calibration_df, "offset_value", order="sensor_id") == approx(
        [1, 3]
    )


def test_battery_forecast_resets_after_replacement(spark):
    levels = [20.0, 10.0, 95.0, 90.0, 0.0, 86.0, 84.0]
    readings_df = make_readings_df(
        spark, [("a", at(day), None, None, level) for day, level in enumerate(levels)]
    )
    forecast = batteries.forecast_battery_life(readings_df).first()
    assert forecast.changed_at == at(2)
    assert (
        forecast.battery_level,
        forecast.drain_per_day,
        forecast.days_left,
    ) == approx((84, 2, 42))


def test_battery_forecast_keeps_empty_and_full_levels_but_ignores_outliers(spark):
    histories = {
        "empty": [15, 10, 5, 0, 0, 0],
        "new": [20, 15, 10, 5, 100, 100],
        "stray": [80, 78, 76, 5, 72, 70],
        "unconfirmed": [40, 38, 36, 100],
    }
    rows = [
        (name, at(day), None, None, level)
        for name in histories
        for day, level in enumerate(histories[name])
    ]
    assert [
        tuple(row)
        for row in sorted(
            batteries.forecast_battery_life(make_readings_df(spark, rows)).collect()
        )
    ] == [
        ("empty", None, at(5), 0, approx(5), 0),
        ("new", at(4), at(5), 100, None, None),
        ("stray", None, at(5), 70, approx(2), approx(35)),
        ("unconfirmed", None, at(2), 36, approx(2), approx(18)),
    ]


def test_grid_search_selects_best_hyperparameters(spark):
    def make_linear_df(start, stop):
        return create_local_df(
            spark, [(x, 2 * x + 1) for x in range(start, stop)], "x double, y double"
        )

    folds_df = assign_folds(make_linear_df(0, 29), ["x"])
    assert collect_column(folds_df, "fold", order="x") == [0] * 10 + [1] * 10 + [2] * 9
    candidates = {
        "line": selection.Candidate(LinearRegression(), {"regParam": [1.0, 0.0]})
    }
    for train_df in (folds_df, make_linear_df(0, 29)):
        report = selection.evaluate_models(
            train_df, make_linear_df(29, 35), candidates, ["x"], "y"
        ).first()
        assert tuple(report) == ("line", "regParam=0.0", 29, 6, approx(1), approx(1))


def test_temperature_models_match_numpy_and_are_deterministic(spark, larger_data_dir):
    report_df = learning.evaluate_models(spark, larger_data_dir)
    assert to_multiset(learning.evaluate_models(spark, larger_data_dir)) == to_multiset(
        report_df
    )
    models = {row.model: row for row in report_df.collect()}
    assert set(models) == {"linear", "tree", "forest"}
    assert 0 <= models["tree"].train_score <= 1

    checks = pq.read_table(f"{larger_data_dir}/spot_checks.parquet").to_pandas()
    checks = checks[checks.reading_type == "temperature"].dropna(
        subset=["value", "battery_level", "reference_value"]
    )
    checks = checks.sort_values(["timestamp", "check_id"], na_position="first")
    linear = models["linear"]
    n_test = math.ceil(len(checks) / 5)
    design_matrix = (
        checks[["value", "battery_level"]]
        .assign(one=float(linear.best_params == "intercept=true"))
        .to_numpy()
    )
    errors = (checks.reference_value - checks.value).to_numpy()
    residuals = (
        errors
        - design_matrix @ np.linalg.lstsq(design_matrix[:-n_test], errors[:-n_test])[0]
    )
    splits = slice(None, -n_test), slice(-n_test, None)
    r2_scores = [
        1 - (residuals[split] ** 2).mean() / errors[split].var() for split in splits
    ]
    assert (linear.train_rows, linear.test_rows) == (len(checks) - n_test, n_test)
    assert [linear.train_score, linear.test_score] == approx(r2_scores)


@pytest.mark.parametrize(
    ("values", "errors", "train_score"),
    [(range(10), [0.25] * 10, 1), ([20] * 10, [0.5, 0.25] * 5, 0)],
    ids=["constant label", "constant features"],
)
def test_models_handle_constant_columns(spark, tmp_path, values, errors, train_score):
    checks = [
        (index, "a", at(index), "temperature", float(value), 50.0, value + error)
        for index, (value, error) in enumerate(zip(values, errors, strict=True))
    ]
    report_df = learning.evaluate_models(
        spark, write_tables(tmp_path, spot_checks=checks)
    )
    scores = {row.model: row.train_score for row in report_df.collect()}
    assert [scores["linear"], scores["tree"]] == approx([train_score] * 2, abs=1e-9)


def test_model_report_is_empty_with_too_few_spot_checks(spark, empty_dir):
    assert learning.evaluate_models(spark, empty_dir).isEmpty()
