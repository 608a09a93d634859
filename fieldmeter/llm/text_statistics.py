"""Exact text quality metrics for symbol density and repetition."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from fieldmeter.llm.arrays import Words, flatten_bytes, segment_sums, rolling_hashes

SYMBOLS = b"#*$%&|<>"
REPEAT_WINDOW = 8

STATISTICS_FIELDS = "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long"

_SYMBOL_MASK_TABLE = bytes(byte in SYMBOLS for byte in range(256))


def text_statistics(texts: pa.StringArray, words: Words) -> dict[str, np.ndarray]:
    """Compute the ``STATISTICS_FIELDS`` for each text.

    ``word_chars`` counts characters in words, ``n_symbols`` counts characters in ``SYMBOLS``, and
    ``n_dup_lines`` counts non-blank lines that duplicate an earlier line. ``n_repeat_words`` counts words
    covered by a repeated n-gram of length ``REPEAT_WINDOW``, including its first occurrence.
    """
    data, offsets = flatten_bytes(texts)
    symbol_positions = np.flatnonzero(
        np.frombuffer(data.tobytes().translate(_SYMBOL_MASK_TABLE), bool)
    )
    n_spaces = np.diff(offsets) - segment_sums(
        pc.binary_length(words.values).to_numpy(), words.offsets
    )
    return {
        "n_words": words.counts,
        "word_chars": pc.utf8_length(texts).to_numpy() - n_spaces,
        "n_symbols": np.diff(np.searchsorted(symbol_positions, offsets)),
        "n_dup_lines": _count_duplicate_lines(texts),
        "n_repeat_words": _count_repeated_words(words),
    }


def _count_duplicate_lines(texts: pa.StringArray) -> np.ndarray:
    split = pc.split_pattern(texts, "\n")
    lines = pa.table({"owner": pc.list_parent_indices(split), "line": split.flatten()})
    lines = lines.filter(pc.not_equal(pc.ascii_trim_whitespace(lines["line"]), ""))
    distinct = lines.group_by(["owner", "line"], use_threads=False).aggregate([])
    n_total, n_distinct = (
        np.bincount(table["owner"].to_numpy(), minlength=len(texts))
        for table in (lines, distinct)
    )
    return n_total - n_distinct


def _count_repeated_words(words: Words) -> np.ndarray:
    """Count words in repeated n-grams per text, finding candidates by hash and verifying them word by word."""
    codes = words.encoded[1]
    starts = words.window_starts(REPEAT_WINDOW)
    hashes = rolling_hashes(words.hashes, REPEAT_WINDOW)[starts] + words.owners[
        starts
    ].astype(np.uint64)
    sorted_hashes = np.sort(hashes)
    duplicate_hashes = pa.array(
        sorted_hashes[1:][sorted_hashes[1:] == sorted_hashes[:-1]]
    )
    starts = starts[pc.is_in(hashes, duplicate_hashes).to_numpy(zero_copy_only=False)]

    ngrams = np.column_stack(
        [words.owners[starts], codes[starts[:, None] + np.arange(REPEAT_WINDOW)]]
    )
    packed = pa.py_buffer(ngrams.tobytes())
    ngram_bytes = pa.Array.from_buffers(
        pa.binary(ngrams.itemsize * ngrams.shape[1]), len(ngrams), [None, packed]
    )
    ngram_ids = ngram_bytes.dictionary_encode().indices.to_numpy()
    return segment_sums(
        words.covered(starts[np.bincount(ngram_ids)[ngram_ids] > 1], REPEAT_WINDOW),
        words.offsets,
    )
