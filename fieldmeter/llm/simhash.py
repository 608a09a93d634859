"""Near-duplicate detection using SimHash fingerprints and pigeonhole blocking.

Fingerprints within Hamming distance ``d`` match on all but ``d`` of any set of disjoint bit blocks.
Distinct fingerprints are therefore self-joined on each combination of blocks, with the distance
checked in the join (Manku, Jain and Das Sarma, 2007). Buckets are never truncated, so no pair is missed:
oversized buckets are split recursively in the same way, on the bits not yet in the bucket key.
"""

from dataclasses import dataclass
from functools import partial, reduce
from itertools import combinations
from math import comb, log2

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fieldmeter.functions.columns import all_columns
from fieldmeter.llm.arrays import (
    Words,
    to_list_array,
    lengths_to_offsets,
    segment_sums,
    xxh64,
)
from fieldmeter.llm.components import connected_components
from fieldmeter.llm.documents import (
    DOCUMENT_KEY,
    join_document_metadata,
    document_key_columns,
)
from fieldmeter.llm.joins import salted_join, stage_lookup
from fieldmeter.llm.tasks import map_texts
from fieldmeter.workspace import create_local_df, stage, stage_with_metrics

BITS = 64

# Maximum number of fingerprints compared pairwise in one bucket. Larger buckets are split further.
MAX_BUCKET = 1024

_MAX_MASKS = 64
_BUCKET = ["mask", "shared_bits"]


@dataclass(frozen=True)
class SimHash:
    """Treat documents as near duplicates if their shingle fingerprints differ in at most ``max_distance`` bits."""

    shingle_words: int = 3
    max_distance: int = 2
    seed: int = 42

    def __post_init__(self) -> None:
        if self.shingle_words < 1 or not 0 <= self.max_distance < BITS:
            raise ValueError(
                f"shingles need a word, and the distance must lie between 0 and {BITS - 1}"
            )

    def fingerprints(self, documents: DataFrame) -> DataFrame:
        """Return one row per document: ``doc_id, text_hash, fingerprint`` (a signed 64-bit integer).

        ASCII letters are lowercased. A bit is set if it is set in over half of the shingles' XXH64 hashes,
        counting duplicates. A text with too few words is a single shingle, and one with no words hashes to zero.
        """
        fingerprint_func = partial(
            _compute_fingerprints, width=self.shingle_words, seed=self.seed
        )
        return documents.select(
            *document_key_columns(),
            map_texts(documents.sparkSession, fingerprint_func, "long").alias(
                "fingerprint"
            ),
        )

    def groups(self, documents: DataFrame) -> DataFrame:
        """Return one row per document: ``doc_id, text_hash, fingerprint, component_id, is_first``.

        ``component_id`` is the smallest id in the connected component, and is null only if all its ids are null.
        ``is_first`` marks the canonical document: the one with that id, with ties broken by smallest text hash.
        Texts with no words are grouped like any others. Exact duplicates are compared only once.
        """
        fingerprints, doc_metrics = stage_with_metrics(self.fingerprints(documents))
        sort_key = F.struct(F.col("doc_id").isNull().alias("unnamed"), *DOCUMENT_KEY)
        nodes, node_metrics = stage_with_metrics(
            fingerprints.groupBy("fingerprint").agg(F.min(sort_key).alias("first"))
        )
        n_nodes = node_metrics["n_rows"]

        edges = find_near_duplicate_pairs(
            nodes.select("fingerprint"), n_nodes, self.max_distance
        )
        roots = connected_components(edges).withColumnRenamed("node", "fingerprint")
        components = stage(
            nodes.join(roots, "fingerprint", "left").withColumn(
                "root", F.coalesce("root", "fingerprint")
            )
        )
        canonical_docs = components.groupBy("root").agg(F.min("first").alias("first"))
        canonical_lookup = salted_join(
            components.drop("first"),
            canonical_docs,
            "root",
            n_rows=n_nodes,
            spread_by="fingerprint",
        )
        return salted_join(
            fingerprints,
            canonical_lookup,
            "fingerprint",
            n_rows=doc_metrics["n_rows"],
            spread_by="doc_id",
        ).select(
            *DOCUMENT_KEY,
            "fingerprint",
            F.col("first.doc_id").alias("component_id"),
            (F.col("first") == sort_key).alias("is_first"),
        )

    def deduplicate(self, documents: DataFrame) -> DataFrame:
        """Keep exactly one row per group: its canonical document, breaking ties by the row's string representation."""
        key_counts = self.groups(documents).groupBy(*DOCUMENT_KEY, "is_first").count()
        duplicate_keys = stage_lookup(
            key_counts.filter(~F.col("is_first") | (F.col("count") > 1))
        )
        joined, duplicate_info = join_document_metadata(documents, duplicate_keys)
        unique_rows = joined.filter(duplicate_info.isNull()).select(
            all_columns(documents)
        )
        if duplicate_keys.filter("is_first").isEmpty():
            return unique_rows
        row = F.struct(*all_columns(documents))
        tied_rows = joined.filter(duplicate_info["is_first"]).groupBy(duplicate_info)
        return unique_rows.union(
            tied_rows.agg(F.min_by(row, row.cast("string")).alias("row")).select(
                "row.*"
            )
        )


def find_near_duplicate_pairs(
    fingerprints: DataFrame, n_fingerprints: int, max_distance: int
) -> DataFrame:
    """Return the ``low, high`` pairs of distinct fingerprints within ``max_distance``, once per shared bucket."""
    masks = F.array(
        *(
            F.lit(mask).cast("long")
            for mask in _build_initial_masks(n_fingerprints, max_distance)
        )
    )
    entries = _assign_buckets(fingerprints.withColumn("mask", F.explode(masks)))
    entries = _split_oversized_buckets(entries, max_distance)
    low, high = (
        entries.withColumnRenamed("fingerprint", side) for side in ("low", "high")
    )
    is_near_duplicate = (
        F.bit_count(F.col("low").bitwiseXOR(F.col("high"))) <= max_distance
    )
    return (
        low.join(high.hint("merge"), _BUCKET)
        .filter((F.col("low") < F.col("high")) & is_near_duplicate)
        .select("low", "high")
    )


def _assign_buckets(entries: DataFrame) -> DataFrame:
    return entries.select(
        "mask",
        F.col("fingerprint").bitwiseAND(F.col("mask")).alias("shared_bits"),
        "fingerprint",
    )


def _split_oversized_buckets(entries: DataFrame, max_distance: int) -> DataFrame:
    """Split oversized buckets until none remain. Terminates because fewer unmasked bits allow fewer fingerprints."""
    spark, finished = entries.sparkSession, []
    while True:
        bucket_sizes = entries.groupBy(*_BUCKET).count()
        oversized = stage_lookup(
            bucket_sizes.filter(
                F.col("count") > float(max(MAX_BUCKET, 2**max_distance))
            )
        )
        masks = (
            [row.mask for row in oversized.select("mask").distinct().collect()]
            if not oversized.isEmpty()
            else []
        )
        if not masks:
            return reduce(DataFrame.union, finished, entries)
        finished.append(entries.join(oversized, _BUCKET, "left_anti"))
        refined_masks = [
            (mask, mask | block)
            for mask in masks
            for block in _split_mask(~mask, max_distance + 1)
        ]
        entries_to_split = entries.join(oversized, _BUCKET, "left_semi")
        split_entries = entries_to_split.join(
            create_local_df(spark, refined_masks, "mask long, finer long"), "mask"
        )
        entries = stage(
            _assign_buckets(
                split_entries.select(
                    "fingerprint", F.col("finer").alias("mask")
                ).distinct()
            )
        )


def _build_initial_masks(n_fingerprints: int, max_distance: int) -> list[int]:
    """Build a mask per combination of all but ``max_distance`` blocks, with enough blocks to keep collisions rare."""
    n_blocks, bits_needed = max_distance + 1, log2(4 * n_fingerprints + 1)
    while (
        BITS * (1 - max_distance / n_blocks) < bits_needed
        and comb(n_blocks + 1, max_distance) <= _MAX_MASKS
    ):
        n_blocks += 1
    return [
        sum(blocks)
        for blocks in combinations(_split_mask(-1, n_blocks), n_blocks - max_distance)
    ]


def _split_mask(mask: int, n_blocks: int) -> list[int]:
    """Distribute the set bits of ``mask`` round-robin across ``n_blocks`` signed 64-bit masks."""
    bit_values = [1 << position for position in range(BITS - 1)] + [-(1 << BITS - 1)]
    set_bits = [bit for bit in bit_values if mask & bit]
    return [sum(set_bits[start::n_blocks]) for start in range(n_blocks)]


def _compute_fingerprints(texts: pa.StringArray, width: int, seed: int) -> pa.Array:
    words = Words.split(pc.ascii_lower(texts))
    n_windows = max(len(words.values) - width + 1, 0)
    shingles = pc.binary_join_element_wise(
        *(words.values[shift : shift + n_windows] for shift in range(width)), " "
    )
    hashes = xxh64(shingles, seed)[words.window_starts(width)]
    n_shingles = np.maximum(words.counts - width + 1, 0)
    bit_counts = segment_sums(
        np.unpackbits(hashes.view(np.uint8)).reshape(-1, BITS),
        lengths_to_offsets(n_shingles),
        np.int32,
    )
    fingerprints = np.packbits(bit_counts > n_shingles[:, None] // 2).view(np.uint64)

    short_rows = np.flatnonzero((words.counts > 0) & (n_shingles == 0))
    fingerprints[short_rows] = xxh64(
        pc.binary_join(
            to_list_array(words.values, words.offsets).take(short_rows), " "
        ),
        seed,
    )
    return pa.array(fingerprints.view(np.int64))
