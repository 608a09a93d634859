"""Greedy string tiling with running Karp-Rabin matching (Wise, 1993)."""

import heapq
from collections import defaultdict
from collections.abc import Iterator, Sequence
from itertools import groupby
from typing import NamedTuple

_INITIAL_SEARCH_LENGTH = 16
_BASE, _MODULUS = 1_000_003, (1 << 61) - 1

# A sequence of token hashes, where None marks a token that is unmatchable or already part of a tile.
Tokens = list[int | None]


class Tile(NamedTuple):
    item_start: int
    text_start: int
    length: int


def greedy_tiles(
    item: Sequence[int], text: Sequence[int | None], min_match: int
) -> list[Tile]:
    """Find non-overlapping matches of at least ``min_match`` tokens between ``item`` and ``text``, longest first.

    Ties are broken by the earliest position in the item, then in the text. The search starts with
    long windows, which produce few candidates, and halves the width down to ``min_match``.
    """
    item, text, tiles = list(item), list(text), []
    width = max(_INITIAL_SEARCH_LENGTH, min_match)
    while True:
        tiles += _mark_tiles(
            item, text, list(_find_maximal_matches(item, text, width)), width
        )
        if width == min_match or len(item) - item.count(None) < min_match:
            return tiles
        width = max(width // 2, min_match)


def _rolling_hashes(tokens: Tokens, width: int) -> Iterator[tuple[int, int]]:
    """Yield the start index and rolling hash of every window with no marked tokens."""
    base_power = pow(_BASE, width, _MODULUS)
    window_hash = 0
    run_length = 0
    for end, token in enumerate(tokens):
        if token is None:
            window_hash = run_length = 0
            continue
        run_length += 1
        window_hash = (
            window_hash * _BASE
            + token
            - (tokens[end - width] * base_power if run_length > width else 0)
        ) % _MODULUS
        if run_length >= width:
            yield end - width + 1, window_hash


def _find_match_boundaries(
    item: Tokens, text: Tokens, width: int, offset: int
) -> list[tuple[int, int]]:
    """Return sorted (diagonal, item start) pairs for equal windows whose tokens at ``offset`` do not match.

    Windows are indexed by that adjacent token, so pairs in the interior of a long match are skipped.
    """

    def get_adjacent_token(tokens: Tokens, start: int) -> int | None:
        return tokens[start + offset] if 0 <= start + offset < len(tokens) else None

    window_index = defaultdict(lambda: defaultdict(list))
    for item_start, window_hash in _rolling_hashes(item, width):
        window_index[window_hash][get_adjacent_token(item, item_start)].append(
            item_start
        )
    return sorted(
        (text_start - item_start, item_start)
        for text_start, window_hash in _rolling_hashes(text, width)
        for token, item_starts in window_index.get(window_hash, {}).items()
        if token is None or token != get_adjacent_token(text, text_start)
        for item_start in item_starts
        if item[item_start : item_start + width]
        == text[text_start : text_start + width]
    )


def _find_maximal_matches(item: Tokens, text: Tokens, width: int) -> Iterator[Tile]:
    """Yield maximal matches by pairing the n-th start window with the n-th end window on each diagonal."""
    starts = _find_match_boundaries(item, text, width, -1)
    ends = _find_match_boundaries(item, text, width, width)
    for (diagonal, first), (_, last) in zip(starts, ends, strict=True):
        yield Tile(first, first + diagonal, last - first + width)


def _mark_tiles(
    item: Tokens, text: Tokens, matches: list[Tile], width: int
) -> Iterator[Tile]:
    """Yield tiles longest first, marking their tokens in place and requeuing unmarked parts of overlapping matches."""
    heap = [
        (-length, item_start, text_start) for item_start, text_start, length in matches
    ]
    heapq.heapify(heap)
    n_unmarked = min(len(tokens) - tokens.count(None) for tokens in (item, text))
    while heap and n_unmarked >= width:
        neg_length, item_start, text_start = heapq.heappop(heap)
        length = -neg_length
        item_slice, text_slice = slice(item_start, item_start + length), slice(
            text_start, text_start + length
        )
        unmarked = [
            None not in pair
            for pair in zip(item[item_slice], text[text_slice], strict=True)
        ]
        if all(unmarked):
            item[item_slice] = text[text_slice] = [None] * length
            n_unmarked -= length
            yield Tile(item_start, text_start, length)
            continue
        for is_unmarked, group in groupby(range(length), unmarked.__getitem__):
            offsets = list(group)
            if is_unmarked and len(offsets) >= width:
                heapq.heappush(
                    heap,
                    (-len(offsets), item_start + offsets[0], text_start + offsets[0]),
                )
