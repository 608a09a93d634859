"""Spot checks, which pair a sensor reading with a ``reference_value`` from a trusted handheld instrument."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fieldmeter.config import DEFAULT_CALIBRATION, Calibration
from fieldmeter.functions.numbers import is_finite
from fieldmeter.functions.rules import calibrated_value
from fieldmeter.functions.statistics import r2

# Column holding the reference value minus the sensor value.
ERROR = "error"

# Chronological sort key for checks. Null timestamps sort first.
CHECK_ORDER = ("timestamp", "check_id")


def filter_valid_checks(checks: DataFrame, *extra_columns: str) -> DataFrame:
    """Keep checks with finite ``value``, ``reference_value`` and ``extra_columns``, and add the ``ERROR`` column."""
    for name in ("value", "reference_value", *extra_columns):
        checks = checks.filter(is_finite(F.col(name)))
    return checks.withColumn(ERROR, F.col("reference_value") - F.col("value"))


def score_calibration(
    checks: DataFrame, calibration: Mapping[str, Calibration] = DEFAULT_CALIBRATION
) -> DataFrame:
    """Compute the R2 of raw and calibrated values against the reference values for each reading type."""
    label = F.col("reference_value")
    return (
        filter_valid_checks(checks)
        .groupBy("reading_type")
        .agg(
            F.count("*").alias("n"),
            r2(label, F.col("value")).alias("r2_raw"),
            r2(label, calibrated_value(calibration)).alias("r2_calibrated"),
        )
    )
