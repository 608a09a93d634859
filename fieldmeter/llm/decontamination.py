"""Detect benchmark contamination in training documents, even when passages are reordered.

A *seed* is the hash of a word n-gram. One scan reduces each document to an *excerpt*: the spans
whose seeds pass a Bloom filter built from the benchmark. Every tile consists of such seeds, so
tiling the excerpt is equivalent to tiling the full text, and no text is shuffled. Excerpts are joined
to items on seeds, and greedy string tiling scores each candidate pair that could reach the threshold.
"""

import unicodedata
from dataclasses import dataclass
from functools import cache, partial

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fieldmeter.llm import joins
from fieldmeter.llm.arrays import (
    Words,
    to_list_array,
    to_struct_array,
    lengths_to_offsets,
    rolling_hashes,
)
from fieldmeter.llm.documents import (
    DOCUMENT_KEY,
    join_document_metadata,
    document_key_columns,
    without,
)
from fieldmeter.llm.tasks import map_texts
from fieldmeter.llm.tiling import greedy_tiles
from fieldmeter.workspace import stage, stage_with_metrics

# Cap the Bloom filter at 2**28 bits (32 MB). A fuller filter only lets more false positives reach the join.
MAX_FILTER_ORDER = 28

_EXCERPT = "tokens array<long>, positions array<int>, seeds array<long>"
_TILE = pa.struct(
    [("item_start", pa.int32()), ("text_start", pa.int32()), ("length", pa.int32())]
)

# Each of the two Bloom filter probes shifts the seed left by this amount and reads its top bits.
_PROBE_SHIFTS = (0, MAX_FILTER_ORDER)


@dataclass(frozen=True)
class Decontaminator:
    """Detect leaks: documents whose tiles of at least ``min_match`` words cover ``threshold`` of an item's words.

    Words are runs of letters, marks and digits, compared after NFKC normalization and case folding. Each
    Chinese or Japanese character is a word. The benchmark has the columns ``item_id`` and ``text``. Items
    that are null or shorter than ``min_match`` words never match, as any overlap could be coincidental.
    """

    min_match: int = 5
    threshold: float = 0.5

    def __post_init__(self) -> None:
        if self.min_match < 1 or not 0 < self.threshold <= 1:
            raise ValueError(
                "a match needs a word, and the threshold must lie above 0 and at most at 1"
            )

    def leaks(self, documents: DataFrame, benchmark: DataFrame) -> DataFrame:
        """Return one row per document and leaked item: ``doc_id, text_hash, item_id, coverage, tiles``.

        ``tiles`` lists ``(item_start, text_start, length)`` in words, longest first. Benchmark rows are
        deduplicated, but duplicate documents each produce their own rows.
        """
        items, n_item_words = self._excerpts(
            benchmark.select("item_id", "text").distinct(), ["item_id"], None
        )
        items = items.withColumnsRenamed({"row": "item_row", "tokens": "item_tokens"})
        bloom = _bloom_filter(
            items.select(F.explode("seeds").alias("seed")), n_item_words
        )
        excerpts, n_excerpt_words = self._excerpts(
            documents, document_key_columns(), bloom
        )

        doc_seeds = excerpts.select(
            "row", F.explode(F.array_distinct("seeds")).alias("seed")
        )
        item_seeds = self._telling_seeds(items, n_item_words)
        item_lookup = items.select("item_row", "item_id", "item_tokens")
        if n_item_words * joins.ROW_BYTES <= joins.MAX_BROADCAST_BYTES:
            seed_matches = doc_seeds.join(F.broadcast(item_seeds), "seed")
            item_lookup = F.broadcast(item_lookup)
        else:
            seed_matches = joins.salted_join(
                doc_seeds, item_seeds, "seed", n_rows=n_excerpt_words, spread_by="row"
            )
        upper_bounds = seed_matches.groupBy("row", "item_row").agg(
            (F.sum("reach") + F.max("granted")).alias("reach")
        )
        pairs, metrics = stage_with_metrics(
            upper_bounds.filter(F.col("reach") >= self.threshold - 1e-9).drop("reach")
        )
        pairs = joins.salted_join(
            pairs, item_lookup, "item_row", n_rows=metrics["n_rows"], spread_by="row"
        )

        tile_udf = F.arrow_udf(
            self._tile, "array<struct<item_start int, text_start int, length int>>"
        ).asNondeterministic()
        tiled = pairs.join(excerpts, "row").withColumn(
            "tiles", tile_udf("item_tokens", "tokens", "positions")
        )
        n_covered = F.aggregate(
            "tiles", F.lit(0), lambda acc, tile: acc + tile["length"]
        )
        scored = tiled.select(
            *DOCUMENT_KEY,
            "item_id",
            (n_covered / F.size("item_tokens")).alias("coverage"),
            "tiles"
        )
        return scored.filter(F.col("coverage") >= self.threshold)

    def report(self, documents: DataFrame, benchmark: DataFrame) -> DataFrame:
        """Return ``doc_id, contaminated, n_items`` and the worst leak's ``item_id, coverage, n_tiles`` per document.

        The worst leak has the highest coverage, then the smallest item id. Clean documents get a null id and zeros.
        """
        leak = F.struct(
            (-F.col("coverage")).alias("order"),
            "item_id",
            "coverage",
            F.size("tiles").alias("n_tiles"),
        )
        leaks_by_doc = self.leaks(documents, benchmark).groupBy(*DOCUMENT_KEY)
        summary = leaks_by_doc.agg(
            F.count_distinct(F.struct("item_id")).alias("n_items"),
            F.min(leak).alias("worst"),
        )
        joined, metadata_col = join_document_metadata(
            documents.select("doc_id", "text"), joins.stage_lookup(summary)
        )
        return joined.select(
            "doc_id",
            metadata_col.isNotNull().alias("contaminated"),
            F.coalesce(metadata_col["n_items"], F.lit(0)).alias("n_items"),
            metadata_col["worst"]["item_id"].alias("item_id"),
            F.coalesce(metadata_col["worst"]["coverage"], F.lit(0.0)).alias("coverage"),
            F.coalesce(metadata_col["worst"]["n_tiles"], F.lit(0))
            .cast("long")
            .alias("n_tiles"),
        )

    def clean(self, documents: DataFrame, benchmark: DataFrame) -> DataFrame:
        """Return the documents that do not leak any benchmark item."""
        return without(
            documents,
            joins.stage_lookup(
                self.leaks(documents, benchmark).select(*DOCUMENT_KEY).distinct()
            ),
        )

    def _excerpts(
        self, texts: DataFrame, keys: list, bloom: np.ndarray | None
    ) -> tuple[DataFrame, int]:
        """Stage the non-empty excerpts with a unique ``row`` id, and return them with their total word count."""
        spark = texts.sparkSession
        bloom_bc = spark.sparkContext.broadcast(bloom)
        excerpt = map_texts(
            spark,
            lambda batch: _extract_excerpts(batch, self.min_match, bloom_bc.value),
            _EXCERPT,
        )
        df = texts.select(*keys, excerpt.alias("excerpt")).filter(
            F.size("excerpt.seeds") > 0
        )
        df = df.select(
            "*", "excerpt.*", F.monotonically_increasing_id().alias("row")
        ).drop("excerpt")
        staged, metrics = stage_with_metrics(df, n_words=F.sum(F.size("tokens")))
        return staged, metrics["n_words"] or 0

    def _telling_seeds(self, items: DataFrame, n_words: int) -> DataFrame:
        """Select the seeds to use as join keys. ``reach`` is the maximum fraction of its item that a seed can cover.

        Boilerplate shared by several items, such as an instruction, would pair every document containing
        it with all of them. If it is too short to meet the threshold alone, it is excluded from the join
        and its coverage is credited to every candidate as ``granted``, so there are no false negatives.
        """
        items_with_length = items.withColumn("n_words", F.size("item_tokens"))
        seeds = items_with_length.select(
            "item_row", "n_words", F.posexplode("seeds").alias("at", "seed")
        )
        common_flags = seeds.groupBy("seed").agg(
            (F.min("item_row") < F.max("item_row")).alias("common")
        )
        seeds = stage(
            joins.salted_join(
                seeds, common_flags, "seed", n_rows=n_words, spread_by="item_row"
            )
        )
        positions = seeds.filter("common").withColumn(
            "at", F.explode(F.sequence("at", F.col("at") + self.min_match - 1))
        )
        common_coverage = positions.groupBy("item_row").agg(
            (F.count_distinct("at") / F.max("n_words")).alias("granted")
        )
        seeds = seeds.join(
            common_coverage.filter(F.col("granted") < self.threshold),
            "item_row",
            "left",
        )
        join_seeds = seeds.filter(F.col("granted").isNull() | ~F.col("common")).fillna(
            {"granted": 0.0}
        )
        return join_seeds.select(
            "seed",
            "item_row",
            (self.min_match / F.col("n_words")).alias("reach"),
            "granted",
        )

    def _tile(
        self, items: pa.Array, excerpts: pa.Array, positions: pa.Array
    ) -> pa.Array:
        columns = (
            map(lambda cell: cell.values.to_numpy(), column)
            for column in (items, excerpts, positions)
        )
        return pa.array(
            map(partial(_tile_excerpt, min_match=self.min_match), *columns),
            pa.list_(_TILE),
        )


def _tile_excerpt(
    item: np.ndarray, tokens: np.ndarray, positions: np.ndarray, min_match: int
) -> list[tuple]:
    gaps = np.flatnonzero(np.diff(positions) > 1) + 1
    text = np.insert(tokens.astype(object), gaps, None)
    doc_positions = np.insert(positions, gaps, -1).tolist()
    return [
        (start, doc_positions[i], length)
        for start, i, length in greedy_tiles(item.tolist(), text, min_match)
    ]


def _bloom_filter(seeds: DataFrame, n_seeds: int) -> np.ndarray:
    """Build a Bloom filter with about 256 bits per seed, aggregating its 64-bit words on the executors."""
    log2_bits = min(max(n_seeds, 1).bit_length() + 8, MAX_FILTER_ORDER)
    probes = F.array(
        *(
            F.shiftrightunsigned(F.shiftleft("seed", shift), 64 - log2_bits)
            for shift in _PROBE_SHIFTS
        )
    )
    bit_indices = seeds.select(F.explode(probes).alias("bit"))
    bitmask = F.expr("bit_or(shiftleft(1L, int(bit % 64)))").alias("bits")
    words = bit_indices.groupBy(F.shiftright("bit", 6).alias("word")).agg(bitmask)
    nonzero_words = words.toArrow()
    bloom = np.zeros(1 << log2_bits - 6, np.int64)
    bloom[nonzero_words["word"].to_numpy()] = nonzero_words["bits"].to_numpy()
    return bloom.view(np.uint64)


def _extract_excerpts(
    texts: pa.StringArray, width: int, bloom: np.ndarray | None
) -> pa.StructArray:
    """Extract each text's seeds that pass the optional Bloom filter, along with the words they cover."""
    words = Words.split(pa.array(map(_normalize_text, texts.to_pylist()), pa.string()))
    starts = words.window_starts(width)
    seeds = rolling_hashes(words.hashes, width)[starts]
    for shift in _PROBE_SHIFTS if bloom is not None else ():
        bit_indices = seeds << shift >> 64 - (64 * len(bloom) - 1).bit_length()
        is_hit = (bloom[bit_indices >> 6] >> (bit_indices & 63) & 1).astype(bool)
        starts, seeds = starts[is_hit], seeds[is_hit]
    word_indices = np.flatnonzero(words.covered(starts, width))
    offsets = lengths_to_offsets(
        np.bincount(words.owners[word_indices], minlength=len(texts))
    )
    return to_struct_array(
        tokens=to_list_array(words.hashes[word_indices].view(np.int64), offsets),
        positions=to_list_array(
            (word_indices - words.offsets[words.owners[word_indices]]).astype(np.int32),
            offsets,
        ),
        seeds=to_list_array(
            seeds.view(np.int64), np.searchsorted(starts, words.offsets)
        ),
    )


def _normalize_text(text: str) -> str:
    """Apply NFKC normalization and case folding, and make spaces the only word separators."""
    char_map, is_standalone = _character_tables()
    code_points = np.frombuffer(
        unicodedata.normalize("NFKC", text).casefold().encode("utf-32-le"), np.uint32
    )
    standalone_indices = np.flatnonzero(is_standalone.take(code_points))
    code_points = char_map.take(code_points)
    if len(standalone_indices):
        code_points = np.insert(
            code_points,
            np.concatenate([standalone_indices, standalone_indices + 1]),
            ord(" "),
        )
    return code_points.tobytes().decode("utf-32-le")


@cache
def _character_tables() -> tuple[np.ndarray, np.ndarray]:
    """Build code point lookup tables that map non-word characters to spaces and flag single-character words."""
    char_map = np.arange(0x110000, dtype=np.uint32)
    all_chars = char_map.tobytes().decode("utf-32-le", "surrogatepass")
    is_standalone = np.zeros(len(char_map), bool)
    for match in regex.finditer(r"[^\p{L}\p{M}\p{N}]+", all_chars):
        char_map[match.start() : match.end()] = ord(" ")
    for match in regex.finditer(r"[\p{Han}\p{Hiragana}\p{Katakana}]+", all_chars):
        is_standalone[match.start() : match.end()] = True
    return char_map, is_standalone
