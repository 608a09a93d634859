"""Vectorized text operations on flat Arrow and NumPy arrays, avoiding per-word Python loops in tasks."""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import cached_property
from itertools import repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

# An odd 64-bit multiplier with well-mixed bits: 2**64 divided by the golden ratio.
HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def slice_by_bytes(batches: Iterable[pa.Array], max_bytes: int) -> Iterator[pa.Array]:
    """Split string arrays into chunks of at most ``max_bytes``. An oversized string gets its own chunk."""
    for texts in batches:
        offsets = lengths_to_offsets(pc.binary_length(texts).to_numpy())
        start = 0
        while start < len(texts):
            stop = max(
                start + 1,
                int(np.searchsorted(offsets, offsets[start] + max_bytes, "right")) - 1,
            )
            yield texts[start:stop].cast(pa.string())
            start = stop


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each consecutive segment, followed by the end offset of the last."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def segment_sums(
    values: np.ndarray, offsets: np.ndarray, dtype: type = np.int64
) -> np.ndarray:
    """Sum each segment of ``values`` along the first axis. Empty segments sum to zero."""
    sums = np.zeros((len(offsets) - 1, *values.shape[1:]), dtype)
    non_empty_indices = np.flatnonzero(np.diff(offsets))
    if len(non_empty_indices):
        sums[non_empty_indices] = np.add.reduceat(
            values, offsets[non_empty_indices], dtype=dtype
        )
    return sums


def to_list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def to_struct_array(**fields: np.ndarray | pa.Array) -> pa.StructArray:
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


def flatten_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of all texts and each text's offset into that buffer."""
    texts = texts.cast(pa.large_binary())
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)
    return data[offsets[0] : offsets[-1]], offsets - offsets[0]


def xxh64(texts: pa.Array, seed: int = 42) -> np.ndarray:
    """Return the unsigned XXH64 hash of each text's bytes. With the default seed it matches Spark's ``xxhash64``."""
    byte_strings = texts.cast(pa.binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(
        map(xxhash.xxh64_intdigest, byte_strings, repeat(seed)),
        np.uint64,
        len(byte_strings),
    )


def rolling_hashes(values: np.ndarray, width: int) -> np.ndarray:
    """Return the Karp-Rabin hash, modulo 2**64, of each sliding window of ``width`` values."""
    n_windows = max(len(values) - width + 1, 0)
    hashes = np.zeros(n_windows, np.uint64)
    for offset in range(width):
        hashes += values[offset : offset + n_windows]
        hashes *= HASH_MULTIPLIER
    return hashes


@dataclass(frozen=True)
class Words:
    """A flattened array of words from a batch of texts. Text ``i`` spans ``values[offsets[i]:offsets[i + 1]]``."""

    values: pa.StringArray
    offsets: np.ndarray

    @classmethod
    def split(cls, texts: pa.StringArray) -> "Words":
        """Split texts into words on ASCII whitespace (space, tab, LF, VT, FF, CR), dropping empty tokens."""
        tokens = pc.ascii_split_whitespace(texts)
        values = tokens.flatten()
        offsets = tokens.offsets.to_numpy().astype(np.int64)
        non_empty_mask = pc.binary_length(values).to_numpy() > 0
        if non_empty_mask.all():
            return cls(values, offsets)
        return cls(
            values.filter(non_empty_mask),
            lengths_to_offsets(segment_sums(non_empty_mask, offsets)),
        )

    @cached_property
    def counts(self) -> np.ndarray:
        return np.diff(self.offsets)

    @cached_property
    def owners(self) -> np.ndarray:
        """The index of the text that each word belongs to."""
        return np.repeat(np.arange(len(self.counts)), self.counts)

    @cached_property
    def encoded(self) -> tuple[pa.StringArray, np.ndarray]:
        """The dictionary encoding: the distinct words and each word's index into them."""
        encoded = self.values.dictionary_encode()
        return encoded.dictionary, encoded.indices.to_numpy()

    @cached_property
    def hashes(self) -> np.ndarray:
        dictionary, indices = self.encoded
        return xxh64(dictionary)[indices]

    def window_starts(self, width: int) -> np.ndarray:
        """Return the start indices of all ``width``-word windows that fit within a single text."""
        end_text_indices = self.owners[width - 1 :]
        return np.flatnonzero(self.owners[: len(end_text_indices)] == end_text_indices)

    def covered(self, starts: np.ndarray, width: int) -> np.ndarray:
        """Return a boolean mask of the words covered by the windows beginning at ``starts``."""
        mask = np.zeros(len(self.values), bool)
        for offset in range(width):
            mask[starts + offset] = True
        return mask
