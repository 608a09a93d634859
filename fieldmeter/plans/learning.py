"""Jobs that fit, save and apply scalers, calibrations and sensor-error models."""

from collections.abc import Sequence
from typing import Literal

from pyspark.sql import DataFrame

from fieldmeter.models import calibration, sensor_error
from fieldmeter.operators.scaling import apply_scaler, fit_scaler
from fieldmeter.schema import MEASURE_COLUMNS
from fieldmeter.sources.parquet import read_parquet, write_parquet
from fieldmeter.workspace import scratch_scope


def save_scaler(
    df: DataFrame,
    scaler_path: str,
    columns: Sequence[str] = MEASURE_COLUMNS,
    by: Sequence[str] = (),
    median: Literal["exact", "approximate"] = "exact",
) -> DataFrame:
    """Fit the median imputer and scaler, save them as a Parquet table and return that table."""
    with scratch_scope():
        return write_parquet(fit_scaler(df, columns, by, median), scaler_path)


def apply_saved_scaler(
    df: DataFrame, scaler_path: str, columns: Sequence[str] = MEASURE_COLUMNS
) -> DataFrame:
    """Impute and standardize ``df`` with a saved scaler, without refitting its statistics."""
    return apply_scaler(df, read_parquet(df.sparkSession, scaler_path), columns)


def save_type_calibration(spot_checks: DataFrame, calibration_path: str) -> DataFrame:
    """Fit a trimmed linear calibration per reading type and return the full fit results.

    The coefficients are saved in the schema that ``recalibrate`` expects.
    """
    calibration_df = calibration.fit_calibration_trimmed(spot_checks)
    write_parquet(
        calibration_df.select("reading_type", *calibration.LINE_COLUMNS),
        calibration_path,
    )
    return calibration_df


def save_error_models(spot_checks: DataFrame, models_path: str) -> None:
    """Train a sensor-error model for each reading type and save them as a Parquet table."""
    write_parquet(sensor_error.fit_error_models(spot_checks), models_path)


def apply_saved_error_models(
    readings: DataFrame, models_path: str, output_path: str
) -> DataFrame:
    """Add ``corrected_value`` to the readings using the saved error models and write the result."""
    models = read_parquet(readings.sparkSession, models_path)
    return write_parquet(sensor_error.correct_readings(readings, models), output_path)
