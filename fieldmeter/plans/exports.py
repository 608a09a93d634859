"""Exports for consumers outside Spark."""

from pyspark.sql import DataFrame

from fieldmeter.operators.ordering import sort_series, add_positions_from_files
from fieldmeter.sources.parquet import write_parquet


def export_sorted_series(readings: DataFrame, path: str) -> DataFrame:
    """Write readings to Parquet, globally sorted by sensor, type and timestamp when read in file name order.

    Returns the exported rows with their ``position``.
    """
    return add_positions_from_files(write_parquet(sort_series(readings), path)).select(
        "position", *readings.columns
    )
