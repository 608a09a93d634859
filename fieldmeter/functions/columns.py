"""Helpers for naming and selecting columns."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def column(name: str) -> Column:
    """Return the top-level column with this exact name, even if it contains dots or backticks."""
    return F.col("`" + name.replace("`", "``") + "`")


def all_columns(df: DataFrame) -> list[Column]:
    return [column(name) for name in df.columns]


def alias_columns(expressions: Mapping[str, Column]) -> list[Column]:
    return [expression.alias(name) for name, expression in expressions.items()]


def row_hash(columns: Sequence[Column], seed: int) -> Column:
    """Return a seeded 64-bit hash. Spark's hash skips nulls, so null indicators are hashed as well."""
    return F.xxhash64(F.lit(seed), *columns, *(F.isnull(col) for col in columns))
