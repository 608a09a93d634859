"""Line-level deduplication of boilerplate such as menus and footers, using only DataFrame functions.

Only line hashes are shuffled. They are range-partitioned and sorted by document and position,
so a line's first occurrence is processed before its duplicates. The result is a run-length
encoded bitmap per document, which can be stored and applied to the texts later.
"""

from collections.abc import Callable
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fieldmeter.functions.columns import all_columns
from fieldmeter.llm.documents import (
    DOCUMENT_KEY,
    WHITESPACE,
    join_document_metadata,
    document_key_columns,
    sanitize_text,
)
from fieldmeter.llm.joins import find_skewed_keys, stage_lookup, add_salt
from fieldmeter.workspace import stage, stage_with_metrics

_HASH_BYTES = 16
_RUN_BYTES = 32


def build_keep_bitmaps(
    documents: DataFrame, min_chars: int = 40, min_documents: int = 5
) -> DataFrame:
    """Build bitmaps of the lines to keep: ``doc_id, text_hash, n_lines, n_dropped, keep_runs``.

    The deduplication key is the trimmed, ASCII-lowercased line. If a key has at least ``min_chars``
    characters and occurs in at least ``min_documents`` documents, it is dropped from all but the one
    with the largest id, which keeps every occurrence. Null ids count as a single id that sorts
    lowest. Rows with the same id count as one document.

    ``keep_runs`` lists the runs of kept lines as ``(start, length)``, with zero-based line numbers.
    Documents with no dropped lines are omitted, and duplicate rows share one bitmap.
    """
    occurrences_df, metrics = stage_with_metrics(_hash_lines(documents, min_chars))
    duplicates_df = _find_duplicate_occurrences(
        occurrences_df, metrics["n_rows"], min_documents
    )
    dropped_positions_df = duplicates_df.groupBy(*DOCUMENT_KEY, "n_lines").agg(
        F.sort_array(F.collect_set("position")).alias("holes")
    )
    keep_runs = F.zip_with(
        F.array_prepend("holes", -1),
        F.array_append("holes", F.col("n_lines")),
        lambda prev_pos, next_pos: F.struct(
            (prev_pos + 1).alias("start"), (next_pos - prev_pos - 1).alias("length")
        ),
    )
    return dropped_positions_df.select(
        *DOCUMENT_KEY,
        F.col("n_lines").cast("long"),
        F.size("holes").cast("long").alias("n_dropped"),
        F.filter(keep_runs, lambda run: run["length"] > 0).alias("keep_runs"),
    )


def get_deduplicated_texts(documents: DataFrame, bitmaps: DataFrame) -> DataFrame:
    """Return one row per document: ``doc_id, n_lines, n_dropped, kept_text``. An empty text counts as one line."""
    joined_df, bitmap = _join_bitmaps(documents, bitmaps)
    return joined_df.select(
        "doc_id",
        F.coalesce(bitmap["n_lines"], F.size(_split_lines())).alias("n_lines"),
        F.coalesce(bitmap["n_dropped"], F.lit(0)).alias("n_dropped"),
        F.when(bitmap.isNull(), sanitize_text())
        .otherwise(_filter_lines(bitmap["keep_runs"]))
        .alias("kept_text"),
    )


def apply_bitmaps(documents: DataFrame, bitmaps: DataFrame) -> DataFrame:
    """Return all documents with duplicate lines removed. Texts with nothing to drop, including nulls, are unchanged."""
    joined_df, bitmap = _join_bitmaps(documents, bitmaps)
    text = F.when(bitmap.isNull(), F.col("text")).otherwise(
        _filter_lines(bitmap["keep_runs"])
    )
    return joined_df.withColumn("text", text).select(all_columns(documents))


def _split_lines() -> Column:
    return F.split(sanitize_text(), "\n")


def _hash_lines(documents: DataFrame, min_chars: int) -> DataFrame:
    split_df = documents.select(
        *document_key_columns(), _split_lines().alias("lines")
    ).withColumn("n_lines", F.size("lines"))
    lines_df = split_df.select(
        *DOCUMENT_KEY, "n_lines", F.posexplode_outer("lines").alias("position", "line")
    )
    stripped = F.btrim("line", F.lit(WHITESPACE))
    digest = F.unhex(
        F.sha2(F.translate(stripped, ascii_uppercase, ascii_lowercase), 256)
    )
    line_hash = F.substring(digest, 1, _HASH_BYTES).alias("line_hash")
    return lines_df.filter(F.length(stripped) >= min_chars).select(
        line_hash, *DOCUMENT_KEY, "n_lines", "position"
    )


def _find_duplicate_occurrences(
    occurrences_df: DataFrame, n_rows: int, min_documents: int
) -> DataFrame:
    """Return the occurrences of each frequent line, except those in the document with the largest id.

    Skewed line hashes are salted by document id, and their buckets land in adjacent range partitions.
    Documents are ranked within each bucket, then one row per bucket is aggregated to get the line's
    overall largest id and document count.
    """
    salted_df = add_salt(
        occurrences_df,
        "line_hash",
        find_skewed_keys(occurrences_df, "line_hash", n_rows),
        "doc_id",
    )
    partitioned_df = salted_df.repartitionByRange(
        "line_hash", "slice"
    ).sortWithinPartitions("line_hash", "slice", F.desc("doc_id"), "position")
    rank_window = Window.partitionBy("line_hash", "slice").orderBy(F.desc("doc_id"))
    unbounded_window = rank_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    ranked_df = partitioned_df.withColumn("rank", F.dense_rank().over(rank_window))
    ranked_df = ranked_df.withColumn(
        "n_documents", F.max("rank").over(unbounded_window)
    )

    is_salted = F.col("n_slices").isNotNull()
    is_local_duplicate = (F.col("rank") > 1) & (F.col("n_documents") >= min_documents)
    candidates_df = stage(ranked_df.filter(is_salted | is_local_duplicate))
    bucket_stats_df = (
        candidates_df.filter(is_salted & (F.col("rank") == 1))
        .select("line_hash", "doc_id", "n_documents")
        .distinct()
    )
    line_stats_df = bucket_stats_df.groupBy("line_hash").agg(
        F.max("doc_id").alias("first"), F.sum("n_documents").alias("n_all")
    )
    is_global_duplicate = ~F.col("doc_id").eqNullSafe(F.col("first")) & (
        F.col("n_all") >= min_documents
    )
    return candidates_df.join(F.broadcast(line_stats_df), "line_hash", "left").filter(
        ~is_salted | is_global_duplicate
    )


def _join_bitmaps(documents: DataFrame, bitmaps: DataFrame) -> tuple[DataFrame, Column]:
    return join_document_metadata(
        documents, stage_lookup(bitmaps, F.size("keep_runs") * _RUN_BYTES)
    )


def _filter_lines(runs: Column) -> Column:
    positions = F.flatten(
        F.transform(
            runs, lambda run: F.sequence(run["start"], run["start"] + run["length"] - 1)
        )
    )
    return _evaluate_once(
        _split_lines(),
        lambda lines: F.array_join(
            F.transform(positions, lambda pos: F.get(lines, pos)), "\n"
        ),
    )


def _evaluate_once(value: Column, fn: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once per row and pass it to ``fn``. Inside a lambda it would be recomputed per element."""
    return F.get(F.transform(F.array(value), fn), 0)
