"""Aggregations applied to multiple columns in a single scan."""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fieldmeter.functions.columns import column, alias_columns
from fieldmeter.functions.numbers import finite_or_null


def _as_finite_double(name: str) -> Column:
    return finite_or_null(column(name).cast("double"))


def summarize_numbers(
    df: DataFrame,
    columns: Sequence[str],
    build_aggregates: Callable[[Column], Mapping[str, Column]],
    group_by: Sequence[str] = (),
) -> DataFrame:
    """Aggregate each column's finite values, returning one row per ``group_by`` group and ``column_name``."""
    summaries = [
        F.struct(
            F.lit(name).alias("column_name"),
            *alias_columns(build_aggregates(_as_finite_double(name)))
        )
        for name in columns
    ]
    return (
        df.groupBy(*group_by)
        .agg(F.array(*summaries).alias("_summaries"))
        .select(*group_by, F.inline("_summaries"))
    )


def count_numeric_values(
    df: DataFrame, columns: Sequence[str], group_by: Sequence[str] = ()
) -> DataFrame:
    """Count occurrences (``n_rows``) of each finite ``number`` per ``group_by`` group and ``column_name``.

    Sensors report at a fixed resolution, so the result is usually much smaller than the input.
    """
    value_structs = [
        F.struct(
            F.lit(name).alias("column_name"), _as_finite_double(name).alias("number")
        )
        for name in columns
    ]
    unpivoted_df = df.select(*group_by, F.inline(F.array(*value_structs))).filter(
        F.isnotnull("number")
    )
    return unpivoted_df.groupBy(*group_by, "column_name", "number").agg(
        F.count("*").alias("n_rows")
    )
