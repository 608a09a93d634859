"""Calibration and row-level validation rules for readings.

The predicates use the standard column names, treat NaN as missing and never return null.
"""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

from fieldmeter.config import (
    DEFAULT_CALIBRATION,
    ANOMALY_RANGES,
    PLAUSIBLE_VALUE_RANGE,
    REPORT_RANGES,
    VALID_BATTERY_RANGE,
    Calibration,
    Range,
)
from fieldmeter.functions.numbers import is_finite, nan_to_null
from fieldmeter.schema import MEASURE_COLUMNS, READING_COLUMNS


def _as_double(name: str) -> Column:
    return nan_to_null(F.col(name).try_cast("double"))


def _case_by_reading_type(cases: Mapping[str, Column], default: Column) -> Column:
    reading_type = F.col("reading_type")
    case_expr = F.when(reading_type.isNull(), default)
    for name, result in cases.items():
        case_expr = case_expr.when(reading_type == name, result)
    return case_expr.otherwise(default)


def is_outside_bounds(
    value: Column, lo: Column | float | None, hi: Column | float | None
) -> Column:
    """Check whether a value is outside the inclusive bounds. Null values yield false; null bounds are ignored."""
    return F.coalesce((value < lo) | (value > hi), F.lit(False))


def is_outside_type_range(value: Column, ranges: Mapping[str, Range]) -> Column:
    """Check whether a value is outside the range for the row's reading type, if one is defined."""
    return _case_by_reading_type(
        {name: is_outside_bounds(value, *bounds) for name, bounds in ranges.items()},
        F.lit(False),
    )


def calibrated_value(
    calibration: Mapping[str, Calibration] = DEFAULT_CALIBRATION,
) -> Column:
    """Apply the reading type's linear calibration, falling back to the raw value if none is defined."""
    value = F.col("value")
    calibrated_by_type = {
        name: value * multiplier + offset
        for name, (multiplier, offset) in calibration.items()
    }
    return _case_by_reading_type(calibrated_by_type, value)


def is_anomalous(ranges: Mapping[str, Range] = ANOMALY_RANGES) -> Column:
    """Check whether the calibrated value is missing or outside the range for its reading type."""
    calibrated = _as_double("calibrated_value")
    return calibrated.isNull() | is_outside_type_range(calibrated, ranges)


def is_out_of_range(ranges: Mapping[str, Range] = REPORT_RANGES) -> Column:
    """Check whether the raw value is outside the quality report's range for its reading type."""
    return is_outside_type_range(_as_double("value"), ranges)


def is_implausible() -> Column:
    """Check whether the raw value is missing or outside the quality report's global range."""
    value = _as_double("value")
    return value.isNull() | is_outside_bounds(value, *PLAUSIBLE_VALUE_RANGE)


def has_invalid_battery() -> Column:
    """Check whether the battery level is outside 0-100. A missing level is not flagged."""
    return is_outside_bounds(_as_double("battery_level"), *VALID_BATTERY_RANGE)


def is_complete() -> Column:
    """Check that none of the five reading columns is null, NaN or infinite."""
    condition = F.lit(True)
    for name in READING_COLUMNS:
        condition &= F.isnotnull(name)
    for name in MEASURE_COLUMNS:
        condition &= is_finite(F.col(name))
    return condition


def ingestion_error_conditions() -> dict[str, Column]:
    """Return the error conditions checked during ingestion, keyed by name."""
    null_checks = {
        f"missing_{name}": F.isnull(name)
        for name in ("sensor_id", "timestamp", "reading_type")
    }
    return null_checks | {
        "missing_value": _as_double("value").isNull(),
        "invalid_battery": has_invalid_battery(),
    }
