"""Byte-level byte-pair encoding (BPE) and decoding with a given vocabulary.

Encoding has two paths. Pre-tokens already in the vocabulary are looked up with a minimal perfect hash.
The rest are merged from their bytes, using a linked list and a min-heap of candidate merges.
No shuffle is needed: the vocabulary is broadcast and each task encodes the rows that it scans.
"""

import os
from base64 import b64decode
from collections.abc import Iterator
from functools import cached_property
from heapq import heapify, heappop, heappush
from struct import pack

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldmeter import filesystem
from fieldmeter.llm.arrays import to_list_array, to_struct_array, flatten_bytes
from fieldmeter.llm.perfect_hash import PerfectHash
from fieldmeter.llm.pre_tokens import SPLIT_PATTERN, split_texts
from fieldmeter.llm.tasks import map_texts, prepare_workers

DEFAULT_RANK_FILE = "byte_bpe_50k.tiktoken"

# Each Python worker caches merge results for up to this many short pre-tokens (about 25 MB of Arrow arrays).
MAX_REMEMBERED = 600_000
_MAX_REMEMBERED_BYTES = 32

_SLICE_BYTES = 2 << 20


class Tokenizer:
    """A BPE tokenizer whose token ids are also merge ranks. The vocabulary must contain all 256 single bytes.

    There are no special tokens: their literal strings are encoded like any other text.
    The pattern's letter and digit classes follow Unicode 16.
    """

    def __init__(self, ranks: dict[bytes, int], pattern: str = SPLIT_PATTERN) -> None:
        if any(bytes([byte]) not in ranks for byte in range(256)) or len(
            set(ranks.values())
        ) < len(ranks):
            raise ValueError(
                "a byte-level vocabulary needs every single byte, and no rank twice"
            )
        self._ranks = ranks
        self._pattern = regex.compile(pattern)
        self._whole_tokens = PerfectHash(pa.array(list(ranks), pa.binary()))
        self._ids = np.array(list(ranks.values()), np.int32)
        self._remembered = pa.record_batch(
            {"piece": pa.array([], pa.binary()), "packed": pa.array([], pa.binary())}
        )

    @classmethod
    def load(
        cls, spark: SparkSession, path: str | None = None, pattern: str = SPLIT_PATTERN
    ) -> "Tokenizer":
        """Load a file with one Base64 token and rank per line, by default from the local ``$TOKENIZER_DIR``."""
        path = (
            path
            or f"file://{os.path.abspath(os.environ['TOKENIZER_DIR'])}/{DEFAULT_RANK_FILE}"
        )
        entries = (
            line.split()
            for line in filesystem.read_bytes(spark, path).splitlines()
            if line.strip()
        )
        return cls({b64decode(token): int(rank) for token, rank in entries}, pattern)

    def encode(self, texts: pa.StringArray) -> pa.ListArray:
        """Encode each text as token ids. Each distinct pre-token is resolved once per call."""
        pieces = split_texts(texts, self._pattern)
        dict_encoded = pieces.values.dictionary_encode()
        ids = self._resolve(dict_encoded.dictionary).take(dict_encoded.indices)
        return to_list_array(
            ids.values, ids.offsets.to_numpy()[pieces.offsets.to_numpy()]
        )

    def decode(self, ids: pa.ListArray) -> pa.BinaryArray:
        """Decode each list of ids to bytes. A null list, or one with a null or unknown id, decodes to null."""
        flat = ids.values.fill_null(-1).to_numpy()
        tokens = self._tokens_by_id.take(
            pa.array(flat, mask=(flat < 0) | (flat >= len(self._tokens_by_id)))
        )
        decoded = pc.binary_join(
            to_list_array(tokens, ids.offsets.to_numpy()), pa.scalar(b"")
        )
        return pc.if_else(ids.is_valid(), decoded, None)

    @cached_property
    def _tokens_by_id(self) -> pa.BinaryArray:
        tokens = {rank: token for token, rank in self._ranks.items()}
        return pa.array(map(tokens.get, range(max(tokens) + 1)), pa.binary())

    def _resolve(self, pieces: pa.BinaryArray) -> pa.ListArray:
        indices = self._whole_tokens.find(pieces)
        hits = np.flatnonzero(indices >= 0)
        misses = np.flatnonzero(indices < 0)
        packed, offsets = flatten_bytes(self._merge_all(pieces.take(misses)))
        ids = np.concatenate([self._ids[indices[hits]], packed.view(np.int32)])
        hits_then_misses = to_list_array(
            ids,
            np.concatenate([np.arange(len(hits)), len(hits) + offsets // ids.itemsize]),
        )
        return hits_then_misses.take(
            np.argsort(np.concatenate([hits, misses]), kind="stable")
        )

    def _merge_all(self, pieces: pa.BinaryArray) -> pa.BinaryArray:
        """Return the packed ids of each distinct piece, using an LRU cache of merge results."""
        is_requested = pc.is_in(self._remembered["piece"], pieces)
        cache_hits = self._remembered.filter(is_requested)
        packed = cache_hits["packed"].take(pc.index_in(pieces, cache_hits["piece"]))
        cache_misses = pieces.filter(packed.is_null()).to_numpy(zero_copy_only=False)
        packed = pc.replace_with_mask(
            packed,
            packed.is_null(),
            pa.array(map(self._merge, cache_misses), pa.binary()),
        )

        is_cacheable = pc.less_equal(pc.binary_length(pieces), _MAX_REMEMBERED_BYTES)
        recent_entries = pa.record_batch({"piece": pieces, "packed": packed}).filter(
            is_cacheable
        )
        self._remembered = self._remembered.filter(pc.invert(is_requested))
        self._remembered = pa.concat_batches([recent_entries, self._remembered])[
            :MAX_REMEMBERED
        ]
        return packed

    def _merge(self, piece: bytes) -> bytes:
        """Merge adjacent tokens in O(n log n), lowest rank first and leftmost on ties.

        Tokens form a doubly linked list indexed by their starting byte offsets.
        A heap entry is stale once either of its two tokens has been part of another merge.
        """
        get_rank, size = self._ranks.get, len(piece)
        next_start = list(range(1, size + 2))
        prev_start = list(range(-1, size))
        heap = [
            (rank, i, i + 1, i + 2)
            for i in range(size - 1)
            if (rank := get_rank(piece[i : i + 2])) is not None
        ]
        heapify(heap)
        while heap:
            _, left, right, end = heappop(heap)
            if next_start[left] != right or next_start[right] != end:
                continue
            next_start[left], next_start[right], prev_start[end] = end, -1, left
            if left and (rank := get_rank(piece[prev_start[left] : end])) is not None:
                heappush(heap, (rank, prev_start[left], left, end))
            if (
                end < size
                and (rank := get_rank(piece[left : next_start[end]])) is not None
            ):
                heappush(heap, (rank, left, end, next_start[end]))
        ids, start = [], 0
        while start < size:
            ids.append(get_rank(piece[start : next_start[start]]))
            start = next_start[start]
        return pack(f"{len(ids)}i", *ids)


def encode_documents(
    documents: DataFrame, tokenizer: Tokenizer, with_decoded: bool = False
) -> DataFrame:
    """Tokenize each document into a row of ``doc_id, n_tokens, ids``. An empty text has no ids.

    ``with_decoded`` adds ``decoded``, the ids decoded back to bytes, to audit the encoding in the same pass.
    """
    spark = documents.sparkSession
    tokenizer_bc = spark.sparkContext.broadcast(tokenizer)

    def encode(texts: pa.StringArray) -> pa.StructArray:
        ids = tokenizer_bc.value.encode(texts)
        audit_fields = (
            {"decoded": tokenizer_bc.value.decode(ids)} if with_decoded else {}
        )
        return to_struct_array(
            n_tokens=ids.value_lengths().cast(pa.int64()), ids=ids, **audit_fields
        )

    schema_ddl = "n_tokens long, ids array<int>" + (
        ", decoded binary" if with_decoded else ""
    )
    encoded = documents.select(
        "doc_id", map_texts(spark, encode, schema_ddl, _SLICE_BYTES).alias("encoded")
    )
    return encoded.select("doc_id", "encoded.*")


def decode_documents(encoded: DataFrame, tokenizer: Tokenizer) -> DataFrame:
    """Decode rows of ``doc_id, ids`` into ``doc_id, decoded, text``: the exact bytes and their UTF-8 text.

    Both are null if ``ids`` is null or contains a null or unknown id. An incomplete multi-byte
    character appears in ``text`` as U+FFFD.
    """
    prepare_workers(encoded.sparkSession)
    tokenizer_bc = encoded.sparkSession.sparkContext.broadcast(tokenizer)

    @F.arrow_udf("binary")
    def decode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        yield from map(tokenizer_bc.value.decode, batches)

    decoded = encoded.select("doc_id", decode("ids").alias("decoded"))
    return decoded.withColumn(
        "text", F.make_valid_utf8(F.col("decoded").cast("string"))
    )
