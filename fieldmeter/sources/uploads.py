"""Read and validate a drop folder of small per-logger uploads, which may be corrupt or have unexpected types."""

from collections.abc import Mapping, Sequence
from functools import partial
from typing import NamedTuple

from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from fieldmeter.filesystem import escape_glob, glob_names
from fieldmeter.functions.numbers import nan_to_null, parse_decimal
from fieldmeter.functions.times import parse_timestamp
from fieldmeter.schema import MEASURE_COLUMNS, READING_COLUMNS
from fieldmeter.sources import upload_decoding
from fieldmeter.workspace import create_local_df, stage

# Pickle the decoder by value so executors do not need this package installed.
cloudpickle.register_pickle_by_value(upload_decoding)

EXPECTED_TYPES = {
    "sensor_id": "string",
    "timestamp": "timestamp",
    "reading_type": "string",
    "value": "double",
    "battery_level": "double",
}

# Marker files and staging directories that Spark and this library create during writes.
_METADATA_ENTRIES = ("_SUCCESS", "_temporary", "_waiting")


class Uploads(NamedTuple):
    """Decoded uploads: metadata for every file, and the rows of fully readable files in a common schema.

    ``files`` has ``file_name``, the source ``columns`` (null if the footer is unreadable), ``n_rows``
    and any read ``error``. ``rows`` has ``file_name`` and the five reading columns, with nulls
    where a column is missing or a value cannot be converted.
    """

    files: DataFrame
    rows: DataFrame

    @classmethod
    def of(
        cls, decoded_df: DataFrame, columns: Sequence[str] = READING_COLUMNS
    ) -> "Uploads":
        """Split the output of ``decode`` into file metadata and data rows."""
        return cls(
            decoded_df.where("is_file").select(
                "file_name", "path", "is_scannable", "columns", "n_rows", "error"
            ),
            decoded_df.where(~F.col("is_file")).select("file_name", *columns),
        )


def percent_decode(text: Column) -> Column:
    return F.when(
        text.contains("%"), F.url_decode(F.replace(text, F.lit("+"), F.lit("%2B")))
    ).otherwise(text)


def list_empty_files(binary_df: DataFrame) -> DataFrame:
    """Return the ``path`` of each zero-byte file, which a binary scan lists but returns no row for.

    The listing is already in the JVM, so it is converted to a DataFrame there. No files are opened.
    """
    spark = binary_df.sparkSession
    input_files = spark._jvm.scala.Predef.genericWrapArray(
        binary_df._jdf.inputFiles()
    ).toList()
    jdf = spark._jsparkSession.createDataset(
        input_files, spark._jvm.org.apache.spark.sql.Encoders.STRING()
    ).toDF()
    # Normalize URIs: the listing uses "file:///" while the scan uses "file:/".
    paths = DataFrame(jdf, spark).select(
        F.regexp_replace("value", r"^(\w+):///", "$1:/").alias("path")
    )
    return paths.exceptAll(binary_df.select("_metadata.file_path"))


def list_hidden_files(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return ``file_name`` and a null ``content`` for entries that Spark skips, except ``_METADATA_ENTRIES``."""
    names = [
        name
        for name in glob_names(spark, input_dir, "[_.]*")
        if name not in _METADATA_ENTRIES
    ]
    hidden_files = [
        (name, None) for name in names if name.startswith(".") or "=" not in name
    ]
    return create_local_df(spark, hidden_files, "file_name string, content binary")


def read_drop_folder(spark: SparkSession, input_dir: str) -> DataFrame:
    """Read the ``file_name`` and ``content`` of every file in a directory. Hidden files have null content."""
    binary_df = spark.read.format("binaryFile").load(escape_glob(input_dir))
    empty_files = list_empty_files(binary_df).withColumn("content", F.lit(b""))
    files = binary_df.select(
        F.col("_metadata.file_path").alias("path"), "content"
    ).unionByName(empty_files)
    file_name = percent_decode(F.substring_index("path", "/", -1)).alias("file_name")
    return files.select(file_name, "content").unionByName(
        list_hidden_files(spark, input_dir)
    )


def decode(files: DataFrame, **options: bool) -> DataFrame:
    """Decode each ``content`` on the executors and parse its strings. Options go to ``upload_decoding.decode_files``."""
    parallelism = files.sparkSession.sparkContext.defaultParallelism
    if not files.isStreaming and files.rdd.getNumPartitions() < parallelism:
        # Per-file overhead is high relative to file size, so repartition even small inputs to use every core.
        files = files.repartition(parallelism, "file_name")
    schema = from_arrow_schema(
        upload_decoding.DECODED_SCHEMA, prefer_timestamp_ntz=True
    )
    decoded_df = files.mapInArrow(
        partial(upload_decoding.decode_files, **options), schema
    )
    parsed_cols = {
        name: F.coalesce(nan_to_null(F.col(name)), parse_decimal(F.col(f"{name}_text")))
        for name in MEASURE_COLUMNS
    }
    parsed_cols["timestamp"] = F.coalesce(
        "timestamp", parse_timestamp(F.col("timestamp_text")).utc
    )
    return decoded_df.withColumns(parsed_cols).drop(
        *(f"{name}_text" for name in parsed_cols)
    )


def decode_uploads(files: DataFrame) -> Uploads:
    """Decode each ``content`` once. A corrupt file cannot fail the job or affect another file's result."""
    return Uploads.of(stage(decode(files.select("file_name", "content"))))


def _to_column_structs(types: Mapping[str, str]) -> Column:
    return F.array(
        *(
            F.struct(F.lit(name).alias("name"), F.lit(dtype).alias("type"))
            for name, dtype in types.items()
        )
    )


def _get_column_type(columns: Column, name: Column | str) -> Column:
    return F.get(F.filter(columns, lambda field: field["name"] == name), 0)["type"]


def _format_column_list(label: str, columns: Column) -> Column:
    descriptions = F.transform(
        columns, lambda field: F.concat_ws(" ", field["name"], field["type"])
    )
    return F.when(
        F.size(columns) > 0,
        F.concat(F.lit(f"{label} "), F.array_join(descriptions, ", ")),
    )


def audit_files(
    files: DataFrame, expected: Mapping[str, str] = EXPECTED_TYPES
) -> DataFrame:
    """Return ``status`` (hidden, corrupt, empty, mismatched or ok), ``n_rows`` and ``detail`` for ``Uploads.files``."""
    actual_cols = F.col("columns")
    expected_cols = _to_column_structs(expected)
    status = (
        F.when(F.col("error") == upload_decoding.HIDDEN, "hidden")
        .when(F.isnotnull("error"), "corrupt")
        .when(F.col("n_rows") == 0, "empty")
        .when(F.sort_array(actual_cols) != F.sort_array(expected_cols), "mismatched")
        .otherwise("ok")
    )
    missing = F.array_except(expected_cols, actual_cols)
    extra = F.array_except(actual_cols, expected_cols)
    detail = F.concat_ws(
        "; ",
        "error",
        _format_column_list("lacks", missing),
        _format_column_list("has", extra),
    )
    return files.select(
        "file_name",
        status.alias("status"),
        "n_rows",
        F.nullif(detail, F.lit("")).alias("detail"),
    )


def check_schemas(
    files: DataFrame, expected: Mapping[str, str] = EXPECTED_TYPES
) -> DataFrame:
    """Compare each readable footer's schema with ``expected``, marking columns as missing, extra, mistyped or ok.

    Types are reported as string, timestamp, double, float, int, bigint or other. No data pages are read.
    """
    actual_cols = F.col("columns")
    expected_cols = _to_column_structs(expected)
    name = F.col("column_name")
    expected_type = F.col("expected_type")
    actual_type = F.col("actual_type")
    status = (
        F.when(actual_type.isNull(), "missing")
        .when(expected_type.isNull(), "extra")
        .when(expected_type != actual_type, "mistyped")
        .otherwise("ok")
    )
    return (
        decode(files.select("file_name", "content"), footer_only=True)
        .select(
            "file_name",
            "columns",
            F.explode(F.array_union(expected_cols["name"], actual_cols["name"])).alias(
                "column_name"
            ),
        )
        .withColumns(
            {
                "expected_type": _get_column_type(expected_cols, name),
                "actual_type": _get_column_type(actual_cols, name),
            }
        )
        .withColumn("status", status)
        .drop("columns")
    )


def check_types(uploads: Uploads) -> DataFrame:
    """Run the quality report's type check on each readable file with ``value`` and ``timestamp`` columns."""
    value_type, timestamp_type = (
        _get_column_type(F.col("columns"), name) for name in ("value", "timestamp")
    )
    eligible_files = uploads.files.where(
        F.isnull("error") & value_type.isNotNull() & timestamp_type.isNotNull()
    )
    null_timestamp_counts = (
        uploads.rows.where(F.isnull("timestamp")).groupBy("file_name").count()
    )
    return eligible_files.join(null_timestamp_counts, "file_name", "left").select(
        "file_name",
        F.col("n_rows").alias("total_records"),
        F.when(value_type == "double", 0)
        .otherwise(F.col("n_rows"))
        .alias("invalid_value_type"),
        F.coalesce("count", F.lit(0)).alias("invalid_timestamps"),
    )
