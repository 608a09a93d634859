"""Deduplication, missing-value handling and row validation."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType

from fieldmeter.functions.columns import column
from fieldmeter.functions.numbers import finite_or_null, nan_to_null
from fieldmeter.functions.rules import ingestion_error_conditions, is_complete
from fieldmeter.schema import READING_COLUMNS


def _map_floats(df: DataFrame, convert: Callable[[Column], Column]) -> DataFrame:
    float_cols = [
        field.name
        for field in df.schema
        if isinstance(field.dataType, DoubleType | FloatType)
    ]
    return df.withColumns({name: convert(column(name)) for name in float_cols})


def nan_as_null(df: DataFrame) -> DataFrame:
    """Replace NaN with null in every floating-point column."""
    return _map_floats(df, nan_to_null)


def nonfinite_as_null(df: DataFrame) -> DataFrame:
    """Replace NaN and infinities with null in every floating-point column."""
    return _map_floats(df, finite_or_null)


def drop_duplicates(df: DataFrame) -> DataFrame:
    """Deduplicate rows on all columns, treating NaN as null."""
    return nan_as_null(df).distinct()


def drop_missing(readings: DataFrame) -> DataFrame:
    """Drop rows with a null, NaN or infinity in any of the five reading columns."""
    return readings.filter(is_complete())


def get_valid_readings(readings: DataFrame) -> DataFrame:
    """Return the distinct, complete rows of the five reading columns, the input to most analyses."""
    return drop_missing(readings.select(*READING_COLUMNS)).distinct()


def split_invalid(readings: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split readings into valid and rejected rows. Rejected rows list their validation errors in ``reasons``."""
    readings = nan_as_null(readings)
    error_conditions = ingestion_error_conditions()
    is_invalid = F.greatest(*error_conditions.values())
    reasons = F.concat_ws(
        ",", *(F.when(condition, name) for name, condition in error_conditions.items())
    )
    return readings.filter(~is_invalid), readings.filter(is_invalid).withColumn(
        "reasons", reasons
    )
