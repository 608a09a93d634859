"""Strict parsing of CSV exports containing the five reading columns, with optional quoting.

Spark's CSV reader pads short lines, truncates long ones, tolerates unescaped quotes and recognizes a header
only at the top of a file. Lines are therefore read as text and validated before their fields are cast.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldmeter.filesystem import escape_glob
from fieldmeter.functions.columns import alias_columns
from fieldmeter.functions.numbers import parse_decimal
from fieldmeter.functions.times import CLOCK_PATTERN, DATE_PATTERN
from fieldmeter.schema import MEASURE_COLUMNS, READING_COLUMNS
from fieldmeter.sources.inbox import with_file_name

_FIELD_PATTERN = r'(?:"(?:[^"]++|"")*+"|[^",]*+)'
_VALID_LINE_PATTERN = (
    rf"\A{_FIELD_PATTERN}(?:,{_FIELD_PATTERN}){{{len(READING_COLUMNS) - 1}}}\z"
)
_TIMESTAMP_PATTERN = rf"\A{DATE_PATTERN} {CLOCK_PATTERN}(?:\.\d{{1,9}})?\z"


def read_lines(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return ``file_name`` and ``line_text`` for every line of the UTF-8 files in a directory."""
    text_df = spark.read.option("recursiveFileLookup", True).text(
        escape_glob(input_dir)
    )
    return with_file_name(text_df, input_dir).withColumnRenamed("value", "line_text")


def _unquote_field(field: Column) -> Column:
    unquoted = F.replace(
        F.substr(field, F.lit(2), F.length(field) - 2), F.lit('""'), F.lit('"')
    )
    return F.nullif(F.when(field.startswith('"'), unquoted).otherwise(field), F.lit(""))


def _with_fields(lines: DataFrame) -> DataFrame:
    """Add ``_fields``, a struct of five strings with empty values as null. The struct is null for invalid lines."""
    line = F.col("line_text")
    raw_fields = F.when(
        line.rlike(_VALID_LINE_PATTERN),
        F.regexp_extract_all(F.concat(line, F.lit(",")), F.lit(f"({_FIELD_PATTERN}),")),
    )
    unquoted_fields = [
        _unquote_field(F.get("_raw", index)).alias(name)
        for index, name in enumerate(READING_COLUMNS)
    ]
    fields = F.when(F.isnotnull("_raw"), F.struct(*unquoted_fields))
    return (
        lines.withColumn("_raw", raw_fields).withColumn("_fields", fields).drop("_raw")
    )


def _get_field(name: str) -> Column:
    return F.col(f"_fields.{name}")


def parse_lines(lines: DataFrame) -> DataFrame:
    """Parse ``line_text`` into the five typed reading columns and classify each line in ``line_kind``.

    The kind is ``skipped`` for an empty line or a header anywhere in the file, ``reading`` for five
    well-formed fields whose timestamp and numeric values are valid or empty (NaN counts as empty),
    and ``malformed`` otherwise.
    """
    typed_columns = {name: _get_field(name) for name in READING_COLUMNS}
    typed_columns["timestamp"] = F.when(
        _get_field("timestamp").rlike(_TIMESTAMP_PATTERN),
        _get_field("timestamp").try_cast("timestamp_ntz"),
    )
    typed_columns |= {name: parse_decimal(_get_field(name)) for name in MEASURE_COLUMNS}

    is_header = F.col("_fields") == F.struct(
        *(F.lit(name).alias(name) for name in READING_COLUMNS)
    )
    is_reading = F.isnotnull("_fields") & (
        _get_field("timestamp").isNull() | F.isnotnull("timestamp")
    )
    for name in MEASURE_COLUMNS:
        is_reading &= (
            _get_field(name).isNull() | (_get_field(name) == "NaN") | F.isnotnull(name)
        )
    line_kind = (
        F.when((F.col("line_text") == "") | is_header, "skipped")
        .when(is_reading, "reading")
        .otherwise("malformed")
    )
    return (
        _with_fields(lines)
        .select("*", *alias_columns(typed_columns))
        .withColumn("line_kind", line_kind)
        .drop("_fields")
    )
