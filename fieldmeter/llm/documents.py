"""Helpers for reading a document table and joining results back to its rows."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fieldmeter.functions.columns import all_columns

# Composite key that identifies a document even when ids are null or duplicated.
DOCUMENT_KEY = ("doc_id", "text_hash")

# The characters that separate words.
WHITESPACE = " \t\n\x0b\x0c\r"


def sanitize_text(col_name: str = "text") -> Column:
    return F.make_valid_utf8(F.coalesce(F.col(col_name).cast("string"), F.lit("")))


def document_key_columns() -> list[Column]:
    return [F.col("doc_id"), F.xxhash64("text").alias("text_hash")]


def join_document_metadata(
    documents: DataFrame, metadata: DataFrame
) -> tuple[DataFrame, Column]:
    """Left join documents to ``metadata``, which must have at most one row per ``DOCUMENT_KEY``.

    Returns the joined DataFrame and its one new column: a metadata struct, null for unmatched documents.
    """
    col_name = "facts"
    while col_name in (column.lower() for column in documents.columns):
        col_name += "_"
    metadata_col = F.col(col_name)
    join_condition = metadata_col["doc_id"].eqNullSafe(F.col("doc_id")) & (
        metadata_col["text_hash"] == F.xxhash64("text")
    )
    return (
        documents.join(
            metadata.select(F.struct(*metadata.columns).alias(col_name)),
            join_condition,
            "left",
        ),
        metadata_col,
    )


def without(documents: DataFrame, excluded_keys: DataFrame) -> DataFrame:
    """Return the documents whose ``DOCUMENT_KEY`` is not in ``excluded_keys`` (an anti join)."""
    joined, metadata_col = join_document_metadata(documents, excluded_keys)
    return joined.filter(metadata_col.isNull()).select(all_columns(documents))


def bounded_sample(df: DataFrame, max_rows: int, seed: int) -> DataFrame:
    """Sample the ``max_rows`` rows with the smallest hashes, so the result is independent of partitioning.

    A pre-filter reduces the input to a few times that many rows, which keeps the final sort small.
    """
    normalized_hash = F.xxhash64(F.lit(seed), *all_columns(df)) / 2.0**64 + 0.5
    fraction = (2 * max_rows + 100) / max(df.count(), 1)
    return (
        df.filter(normalized_hash <= fraction)
        .orderBy(normalized_hash, *all_columns(df))
        .limit(max_rows)
    )
