"""Fit linear calibrations from spot checks, in the schema that ``calibrate_by_table`` expects.

The error is regressed on the sensor value. This is equivalent to regressing the reference value
on it, but is more numerically stable because the two values are nearly equal.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fieldmeter.config import DEFAULT_SETTINGS, Z_THRESHOLD, Settings
from fieldmeter.functions.columns import alias_columns
from fieldmeter.functions.statistics import covariance, mean
from fieldmeter.models.checks import ERROR, filter_valid_checks
from fieldmeter.operators.cleaning import nan_as_null
from fieldmeter.operators.enrichment import calibrate_by_table, flag_anomalies
from fieldmeter.operators.trimming import MAX_PASSES, trim_until_stable
from fieldmeter.schema import SERIES_KEY

LINE_COLUMNS = ("multiplier", "offset_value")

# Residuals within this tolerance are never outliers, however well the other checks fit.
MIN_OUTLIER_RESIDUAL = 1e-6


def _error_slope() -> Column:
    value = F.col("value")
    return F.zeroifnull(
        F.try_divide(covariance(value, F.col(ERROR)), covariance(value, value))
    )


def _calibration_coefficients(error_slope: Column) -> dict[str, Column]:
    return {
        "multiplier": 1 + error_slope,
        "offset_value": mean(F.col(ERROR)) - error_slope * F.avg("value"),
    }


def fit_sensor_calibration(checks: DataFrame) -> DataFrame:
    """Fit a least-squares linear calibration for each sensor and reading type.

    With fewer than three distinct values the slope is unreliable, so only an offset is fitted.
    """
    coefficients = _calibration_coefficients(
        F.when(F.count_distinct("value") >= 3, _error_slope()).otherwise(0.0)
    )
    by_series = (
        filter_valid_checks(checks).dropna(subset=list(SERIES_KEY)).groupBy(*SERIES_KEY)
    )
    return by_series.agg(F.count("*").alias("n_checks"), *alias_columns(coefficients))


def apply_sensor_calibration(
    readings: DataFrame,
    calibrations: DataFrame,
    min_checks: int = 10,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Calibrate readings with the output of ``fit_sensor_calibration`` and flag anomalies.

    Series with fewer than ``min_checks`` checks fall back to the calibration in ``settings``.
    """
    eligible_calibrations = calibrations.filter(F.col("n_checks") >= min_checks)
    calibrated = calibrate_by_table(
        nan_as_null(readings),
        eligible_calibrations,
        SERIES_KEY,
        fallback=settings.calibration,
    )
    return flag_anomalies(calibrated, settings.flag_ranges)


def fit_calibration_trimmed(
    checks: DataFrame, threshold: float = Z_THRESHOLD, max_passes: int = MAX_PASSES
) -> DataFrame:
    """Fit a calibration per reading type, iteratively trimming residuals beyond ``threshold`` standard deviations."""
    valid_checks = (
        filter_valid_checks(checks)
        .filter(F.isnotnull("reading_type"))
        .select("reading_type", "value", ERROR)
    )
    value = F.col("value")
    error = F.col(ERROR)
    n = F.count("*")
    slope = _error_slope()
    residual_variance = F.greatest(
        covariance(error, error) - slope * covariance(value, error), F.lit(0.0)
    )
    fit_exprs = _calibration_coefficients(slope) | {
        "residual_std": F.sqrt(F.try_divide(residual_variance * n, n - 1))
    }

    def is_outlier(fitted: Column) -> Column:
        residual = F.abs(
            error - (fitted["multiplier"] - 1) * value - fitted["offset_value"]
        )
        return (residual > MIN_OUTLIER_RESIDUAL) & (
            residual > threshold * fitted["residual_std"]
        )

    return trim_until_stable(
        valid_checks, "reading_type", fit_exprs, is_outlier, max_passes
    ).summary.drop("residual_std")
