"""Global sorting and row numbering without a single-partition window."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fieldmeter.operators.cleaning import nan_as_null
from fieldmeter.operators.joins import join_null_safe
from fieldmeter.schema import MEASURE_COLUMNS, SERIES_KEY, SERIES_ORDER
from fieldmeter.session import get_task_count
from fieldmeter.workspace import materialize_summary, stage


def _nulls_last(*names: str) -> list[Column]:
    return [F.asc_nulls_last(name) for name in names]


def sort_rows(df: DataFrame, order: Sequence[Column | str]) -> DataFrame:
    """Sort globally, distributing heavily duplicated rows across partitions to avoid skew.

    The source partition ID breaks ties. The partition count is fixed because duplicates compress
    so well that AQE would otherwise coalesce their partitions again.
    """
    salted_df = df.withColumn("_source", F.spark_partition_id())
    partitioned_df = salted_df.repartitionByRange(
        get_task_count(df.sparkSession), *order, "_source"
    )
    return partitioned_df.drop("_source").sortWithinPartitions(*order)


def sort_series(readings: DataFrame) -> DataFrame:
    """Sort readings by sensor, type, timestamp, value and battery level, with nulls and NaN last in each."""
    return sort_rows(nan_as_null(readings), _nulls_last(*SERIES_KEY, *SERIES_ORDER))


def add_positions_from_files(
    scan_df: DataFrame, within: Sequence[str] = ()
) -> DataFrame:
    """Add a 1-based ``position`` per ``within`` group to a file scan of saved ``sort_rows`` output.

    A row's position is its index in its file plus its group's row count in earlier files, which
    avoids a second shuffle.
    """
    indexed_df = scan_df.withColumns(
        {"_file": F.col("_metadata.file_name"), "_index": F.col("_metadata.row_index")}
    )
    file_stats_df = indexed_df.groupBy(*within, "_file").agg(
        F.count("*").alias("_n"), F.min("_index").alias("_first")
    )

    # Each group has one row per file. Sort by name length first, as part numbers exceed their padding after 100,000 files.
    file_window = Window.partitionBy(*within).orderBy(F.length("_file"), "_file")
    offset = F.sum("_n").over(file_window) - F.col("_n") - F.col("_first") + 1
    offsets_df = materialize_summary(
        file_stats_df.select(*within, "_file", offset.alias("_shift"))
    )
    joined_df = join_null_safe(indexed_df, offsets_df, [*within, "_file"])
    return joined_df.withColumn("position", F.col("_index") + F.col("_shift")).drop(
        "_file", "_index", "_shift"
    )


def add_row_numbers(
    df: DataFrame, order: Sequence[Column | str], within: Sequence[str] = ()
) -> DataFrame:
    """Add ``position``, the 1-based row number by ``order`` in each ``within`` group, for groups of any size."""
    return add_positions_from_files(stage(sort_rows(df, [*within, *order])), within)


def series_by_type(readings: DataFrame) -> DataFrame:
    """Combine values from all sensors into one series per reading type, numbered in timestamp order."""
    points_df = readings.select("reading_type", "timestamp", "value").dropna()
    numbered_df = add_row_numbers(
        points_df, ["timestamp", "value"], within=["reading_type"]
    )
    return numbered_df.select("reading_type", "position", "timestamp", "value")


def preview(readings: DataFrame, n: int = 5) -> DataFrame:
    """Return the ``n`` earliest readings. Each task keeps only its top ``n`` rows, avoiding a full sort."""
    order = _nulls_last("timestamp", *SERIES_KEY, *MEASURE_COLUMNS)
    earliest_df = nan_as_null(readings).orderBy(*order).limit(n)
    return earliest_df.select(
        F.row_number().over(Window.orderBy(*order)).alias("position"), *readings.columns
    )
