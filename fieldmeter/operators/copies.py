"""Collapse duplicate rows into one row with a count, and expand them again.

Collapsing uses map-side partial aggregation, so a row that is repeated a billion times costs
no more to shuffle than a row that occurs once in every task.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fieldmeter.functions.columns import all_columns
from fieldmeter.session import get_task_count

COPIES = "_copies"

# Maximum number of values in one exploded chunk.
_CHUNK = 10_000


def collapse_duplicates(df: DataFrame) -> DataFrame:
    """Return distinct rows with their occurrence count in the ``COPIES`` column."""
    return df.groupBy(*all_columns(df)).agg(F.count("*").alias(COPIES))


def explode_range(
    df: DataFrame, start: Column, end: Column, name: str, spread: bool = False
) -> DataFrame:
    """Repeat each row for every integer from ``start`` to ``end`` inclusive, stored in column ``name``.

    Ranges are exploded in chunks, so a long range never has to fit in memory. With ``spread``, the
    chunks are repartitioned first, so no single task has to generate a long range either.
    """
    chunk_start = F.col("_chunk")
    chunks_df = df.filter(start <= end).withColumn(
        "_chunk", F.explode(F.sequence(start, end, F.lit(_CHUNK)))
    )
    if spread:
        chunks_df = chunks_df.repartition(
            get_task_count(df.sparkSession), *all_columns(chunks_df)
        )
    chunk_values = F.sequence(chunk_start, F.least(chunk_start + (_CHUNK - 1), end))
    return chunks_df.withColumn(name, F.explode(chunk_values)).drop("_chunk")


def expand_duplicates(collapsed_df: DataFrame, name: str) -> DataFrame:
    """Reverse ``collapse_duplicates``, numbering each row's occurrences from 1 in column ``name``.

    Only heavily duplicated rows are shuffled. The input is read twice, so it should be staged.
    """
    row_count = F.col(COPIES)
    low_count_df = explode_range(
        collapsed_df.filter(row_count <= _CHUNK), F.lit(1), row_count, name
    )
    high_count_df = explode_range(
        collapsed_df.filter(row_count > _CHUNK), F.lit(1), row_count, name, spread=True
    )
    return low_count_df.unionByName(high_count_df).drop(COPIES)
