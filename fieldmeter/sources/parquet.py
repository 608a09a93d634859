"""Helpers for reading and writing plain Parquet tables."""

from collections.abc import Sequence
from typing import Literal

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from fieldmeter.filesystem import check_replaceable, escape_glob
from fieldmeter.functions.numbers import floor_div
from fieldmeter.functions.times import from_epoch_micros
from fieldmeter.session import session_options

# File creation dominates the cost of small writes, so even those should use every core.
MAX_PARALLELISM_CONF = {"spark.sql.adaptive.coalescePartitions.minPartitionSize": "1k"}


def nanos_to_timestamps(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Convert epoch nanosecond columns to UTC timestamps, rounded down to microseconds."""
    return df.withColumns(
        {name: from_epoch_micros(floor_div(F.col(name), 1000)) for name in columns}
    )


def read_parquet(
    spark: SparkSession, path: str, schema: StructType | str | None = None
) -> DataFrame:
    """Read a Parquet file or directory, inferring the schema unless one is given.

    Spark does not support the nanosecond timestamps that pandas writes. A ``timestamp`` column stored
    that way is read as ``bigint`` and converted to microsecond precision.
    """
    path = escape_glob(path)
    if schema is not None:
        return spark.read.schema(schema).parquet(path)
    try:
        return spark.read.parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PARQUET_TYPE_ILLEGAL":
            raise
    with session_options(spark, {"spark.sql.legacy.parquet.nanosAsLong": "true"}):
        df = spark.read.parquet(path)
    return (
        nanos_to_timestamps(df, ["timestamp"])
        if ("timestamp", "bigint") in df.dtypes
        else df
    )


def write_parquet(df: DataFrame, path: str) -> DataFrame:
    """Overwrite ``path`` with Snappy-compressed Parquet and return a DataFrame that reads it back."""
    check_replaceable(df.sparkSession, path, "part-")
    df.write.mode("overwrite").parquet(path, compression="snappy")
    return read_parquet(df.sparkSession, path, df.schema)


def write_partitioned(
    df: DataFrame,
    path: str,
    partition_columns: Sequence[str],
    mode: Literal["append", "replace_written"],
) -> None:
    """Write Snappy Parquet partitioned by ``partition_columns``. ``df`` should already be clustered by them.

    ``replace_written`` uses dynamic partition overwrite, replacing only the partitions present in ``df``.
    """
    writer = df.write.option(
        "partitionOverwriteMode", "dynamic" if mode == "replace_written" else "static"
    )
    with session_options(df.sparkSession, MAX_PARALLELISM_CONF):
        writer.parquet(
            path,
            "append" if mode == "append" else "overwrite",
            list(partition_columns),
            "snappy",
        )


def register_view(df: DataFrame, name: str) -> DataFrame:
    """Register ``df`` as the session-scoped temporary view ``name`` and return the view."""
    df.createOrReplaceTempView(name)
    return df.sparkSession.table(name)
