"""Queries that fit, evaluate and apply calibration, sensor-error and forecasting models."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldmeter.models import (
    batteries,
    calibration,
    forecasting,
    selection,
    sensor_error,
)
from fieldmeter.models.checks import CHECK_ORDER, ERROR, score_calibration
from fieldmeter.models.folds import temporal_train_test_split
from fieldmeter.plans.learning import (
    apply_saved_error_models,
    save_error_models,
    save_type_calibration,
)
from fieldmeter.queries import sql_fragments as sql
from fieldmeter.queries.tables import read_table
from fieldmeter.schema import MEASURE_COLUMNS
from fieldmeter.sources.parquet import write_parquet
from fieldmeter.workspace import scratch_folder, create_local_df

_CHECKS_SQL = """(
    SELECT *, reference_value - value AS error FROM spot_checks WHERE isfinite(value) AND isfinite(reference_value)
)"""

_ERROR_EXAMPLES_SQL = f"""(
    SELECT *, ntile(3) OVER (PARTITION BY reading_type ORDER BY timestamp NULLS FIRST, check_id) AS fold
    FROM {_CHECKS_SQL} WHERE reading_type IS NOT NULL AND isfinite(battery_level)
    QUALIFY count(*) OVER (PARTITION BY reading_type) >= 10
)"""

_PREDICTED_ERROR_SQL = "intercept + w_value * value + w_battery * battery_level"


def _error_models_sql(examples_sql: str, group_keys: str) -> str:
    """Build SQL that fits a ridge error model per group by Cramer's rule. The input needs a ``penalty`` column."""
    return f"""(
        SELECT {group_keys}, (ve * bb - be * vb) / (vv * bb - vb * vb) AS w_value,
               (be * vv - ve * vb) / (vv * bb - vb * vb) AS w_battery, e - w_value * v - w_battery * b AS intercept
        FROM (
            SELECT {group_keys}, avg(value) AS v, avg(battery_level) AS b, avg(error) AS e,
                   var_pop(value) + penalty AS vv, var_pop(battery_level) + penalty AS bb,
                   covar_pop(value, battery_level) AS vb, covar_pop(value, error) AS ve,
                   covar_pop(battery_level, error) AS be
            FROM {examples_sql} GROUP BY {group_keys}
        )
    )"""


def r2_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute R2 for raw and calibrated values against the reference values, per reading type."""
    return score_calibration(read_table(spark, data_dir, "spot_checks"))


R2_SCORE_SQL = f"""
    SELECT reading_type, count(*) AS n, {sql.r2("reference_value", "value")} AS r2_raw,
           {sql.r2("reference_value", sql.CALIBRATED_VALUE)} AS r2_calibrated
    FROM {_CHECKS_SQL} GROUP BY reading_type"""


def fit_calibration_trimmed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit and save a calibration per reading type, iteratively trimming outlier spot checks and refitting."""
    path = f"{scratch_folder(spark, 'calibration')}/calibration_params"
    return save_type_calibration(read_table(spark, data_dir, "spot_checks"), path)


FIT_CALIBRATION_TRIMMED_SQL = f"""
    WITH RECURSIVE remaining AS (
        SELECT 0 AS pass, reading_type, value AS x, reference_value AS y
        FROM {_CHECKS_SQL} WHERE reading_type IS NOT NULL
        UNION ALL
        SELECT pass + 1, reading_type, x, y
        FROM (
            SELECT *, if(min(x) OVER of_type < max(x) OVER of_type, regr_slope(y, x) OVER of_type, 1) AS slope,
                   y - avg(y) OVER of_type - slope * (x - avg(x) OVER of_type) AS residual
            FROM remaining WHERE pass < 10 WINDOW of_type AS (PARTITION BY reading_type)
        )
        QUALIFY abs(residual) <= greatest(1e-6, 3 * stddev(residual) OVER (PARTITION BY reading_type))
    ), passes AS (
        SELECT reading_type, pass, count(*) AS n, if(min(x) < max(x), regr_slope(y, x), 1) AS multiplier,
               avg(y) - multiplier * avg(x) AS offset_value
        FROM remaining GROUP BY reading_type, pass
    )
    SELECT reading_type, max(n) OVER of_type AS n_start, n AS n_kept,
           (count(DISTINCT n) OVER of_type - 1)::INT AS rounds, rounds < 10 AS converged, multiplier, offset_value
    FROM passes WINDOW of_type AS (PARTITION BY reading_type) QUALIFY pass = 10"""


def fit_sensor_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit and save a calibration multiplier and offset per sensor and reading type."""
    calibration_df = calibration.fit_sensor_calibration(
        read_table(spark, data_dir, "spot_checks")
    )
    return write_parquet(
        calibration_df, f"{scratch_folder(spark, 'calibration')}/sensor_calibration"
    )


FIT_SENSOR_CALIBRATION_SQL = f"""
    SELECT sensor_id, reading_type, count(*) AS n_checks,
           if(count(DISTINCT value) >= 3, regr_slope(reference_value, value), 1) AS multiplier,
           avg(reference_value) - multiplier * avg(value) AS offset_value
    FROM {_CHECKS_SQL} WHERE sensor_id IS NOT NULL AND reading_type IS NOT NULL GROUP BY sensor_id, reading_type"""


def apply_sensor_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Calibrate the archive with per-sensor coefficients, falling back to the defaults, and flag anomalies."""
    calibration_df = fit_sensor_calibration(spark, data_dir)
    return calibration.apply_sensor_calibration(
        read_table(spark, data_dir, "readings"), calibration_df
    )


APPLY_SENSOR_CALIBRATION_SQL = f"""
    SELECT {sql.FIVE}, coalesce(value * multiplier + offset_value, {sql.CALIBRATED_VALUE}) AS calibrated_value,
           calibrated_value IS NULL OR {sql.IS_FLAGGED} AS anomalous_reading
    FROM {sql.READINGS}
    LEFT JOIN (SELECT * FROM ({FIT_SENSOR_CALIBRATION_SQL}) WHERE n_checks >= 10) USING (sensor_id, reading_type)"""


def battery_outlook(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each sensor's battery drain rate and remaining battery life in days."""
    return batteries.forecast_battery_life(read_table(spark, data_dir, "readings"))


BATTERY_OUTLOOK_SQL = """
    WITH hours AS (
        SELECT sensor_id, date_trunc('hour', timestamp) AS hour,
               coalesce(avg(battery_level) FILTER (battery_level NOT IN (0, 100)), avg(battery_level)) AS level,
               level - lag(level) OVER (PARTITION BY sensor_id ORDER BY hour) AS rise,
               lead(level) OVER (PARTITION BY sensor_id ORDER BY hour) - level AS next_rise
        FROM readings WHERE sensor_id IS NOT NULL AND timestamp IS NOT NULL AND battery_level BETWEEN 0 AND 100
        GROUP BY sensor_id, hour
    ), lasting AS (
        SELECT sensor_id, hour, level, lag(level) OVER (PARTITION BY sensor_id ORDER BY hour) AS before FROM hours
        WHERE if(next_rise IS NULL, rise > 10, least(abs(rise), abs(next_rise)) > greatest(10, abs(rise + next_rise)))
              IS NOT TRUE OR rise IS NULL
    )
    SELECT sensor_id, changed_at, max(hour) AS last_hour, arg_max(level, hour) AS battery_level,
           CASE WHEN count(day) > 1 THEN -regr_slope(level, day) END AS drain_per_day,
           CASE WHEN battery_level = 0 THEN 0 WHEN drain_per_day > 1e-6 THEN battery_level / drain_per_day END
               AS days_left
    FROM (
        SELECT *, max(hour) FILTER (level - before > 10) OVER (PARTITION BY sensor_id) AS changed_at,
               CASE WHEN (changed_at IS NULL OR hour > changed_at) AND before IS DISTINCT FROM 0
                    THEN epoch(hour - min(hour) OVER ()) / 86400 END AS day
        FROM lasting
    )
    GROUP BY sensor_id, changed_at"""


def evaluate_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tune linear, decision tree and random forest models of temperature error; evaluate on the latest spot checks."""
    spot_checks = read_table(spark, data_dir, "spot_checks").filter(
        F.col("reading_type") == "temperature"
    )
    examples = sensor_error.build_error_examples(spot_checks)
    if examples.count() < sensor_error.MIN_CHECKS:
        return create_local_df(spark, [], selection.REPORT_SCHEMA)
    train_df, test_df = temporal_train_test_split(examples, CHECK_ORDER)
    return selection.evaluate_models(
        train_df, test_df, selection.default_candidates(), MEASURE_COLUMNS, ERROR
    )


def cross_validate_error_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the sensor-error model's ridge penalty per reading type by three-fold cross-validation."""
    return sensor_error.cross_validate_penalties(
        read_table(spark, data_dir, "spot_checks")
    )


CROSS_VALIDATE_ERROR_MODELS_SQL = f"""
    WITH training AS (
        SELECT * EXCLUDE (fold), held_out AS fold, unnest([1, 10, 100]) AS penalty
        FROM (SELECT *, unnest([1, 2, 3]) AS held_out FROM {_ERROR_EXAMPLES_SQL}) AS example
        WHERE held_out <> example.fold
    ), scores AS (
        SELECT reading_type, penalty, {sql.r2("error", _PREDICTED_ERROR_SQL)} AS score
        FROM {_ERROR_EXAMPLES_SQL}
        JOIN {_error_models_sql("training", "reading_type, fold, penalty")} USING (reading_type, fold)
        GROUP BY reading_type, fold, penalty
    )
    SELECT reading_type, penalty, avg(score) AS mean_score,
           row_number() OVER (PARTITION BY reading_type ORDER BY mean_score DESC, penalty) = 1 AS is_best
    FROM scores GROUP BY reading_type, penalty"""


def score_with_saved_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train sensor-error models on spot checks, save and reload them, and write the corrected archive."""
    scratch_dir = scratch_folder(spark, "models")
    save_error_models(
        read_table(spark, data_dir, "spot_checks"), f"{scratch_dir}/models"
    )
    return apply_saved_error_models(
        read_table(spark, data_dir, "readings"),
        f"{scratch_dir}/models",
        f"{scratch_dir}/corrected",
    )


SCORE_WITH_SAVED_MODELS_SQL = f"""
    WITH training AS (SELECT *, 1 AS penalty FROM {_ERROR_EXAMPLES_SQL})
    SELECT {sql.FIVE},
           CASE WHEN isfinite(value) AND isfinite(battery_level) THEN value + {_PREDICTED_ERROR_SQL} END
               AS corrected_value
    FROM {sql.READINGS} LEFT JOIN {_error_models_sql("training", "reading_type, penalty")} USING (reading_type)"""


def forecast_next_reading(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save models that predict each series' next reading; return model and baseline scores."""
    forecast = forecasting.forecast_next_reading(
        read_table(spark, data_dir, "readings")
    )
    write_parquet(forecast.models, f"{scratch_folder(spark, 'models')}/forecast")
    return forecast.scores


# In the 3x3 normal equations, a, b and c are the coefficient matrix columns and d is the right-hand side.
FORECAST_NEXT_READING_SQL = f"""
    WITH examples AS (
        SELECT reading_type, calibrated_value AS x, battery_level AS y, {sql.ROLLING_7} AS z,
               lead(calibrated_value) OVER ({sql.SERIES_WINDOW}) AS label,
               lead(timestamp::DATE) OVER ({sql.SERIES_WINDOW}) > max(timestamp::DATE) OVER () - 5 AS is_test
        FROM {sql.usable()}
        WHERE reading_type IN ('temperature', 'humidity', 'soil_moisture', 'light') AND NOT {sql.IS_FLAGGED}
        QUALIFY label IS NOT NULL
    ), equations AS (
        SELECT reading_type, avg(x) AS mean_x, avg(y) AS mean_y, avg(z) AS mean_z, avg(label) AS mean_label,
               array_value(var_pop(x) + 1, covar_pop(x, y), covar_pop(x, z)) AS a,
               array_value(covar_pop(x, y), var_pop(y) + 1, covar_pop(y, z)) AS b,
               array_value(covar_pop(x, z), covar_pop(y, z), var_pop(z) + 1) AS c,
               array_value(covar_pop(x, label), covar_pop(y, label), covar_pop(z, label)) AS d
        FROM examples WHERE NOT is_test GROUP BY reading_type
    ), predictions AS (
        SELECT reading_type, is_test, label, z,
               mean_label + ((x - mean_x) * array_dot_product(d, array_cross_product(b, c))
                             + (y - mean_y) * array_dot_product(d, array_cross_product(c, a))
                             + (z - mean_z) * array_dot_product(d, array_cross_product(a, b)))
                            / array_dot_product(a, array_cross_product(b, c)) AS predicted
        FROM examples JOIN equations USING (reading_type)
    )
    SELECT reading_type, count(*) FILTER (NOT is_test) AS train_rows, count(*) FILTER (is_test) AS test_rows,
           {sql.r2("label", "predicted", "NOT is_test")} AS train_score,
           {sql.r2("label", "predicted", "is_test")} AS test_score, {sql.r2("label", "z", "is_test")} AS baseline_score
    FROM predictions GROUP BY reading_type HAVING least(train_rows, test_rows) >= 10"""
