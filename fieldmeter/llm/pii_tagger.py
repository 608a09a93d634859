"""Skip-chain conditional random field (CRF) for tagging PII that can only be detected from context.

Each token is classified from its orthographic features and its neighbours. Skip edges link capitalized
words and numbers that recur in a document, ignoring case, punctuation and possessive suffixes. For example,
the title in "Dr. Quill" also helps tag a standalone "QUILL's" many lines away.
"""

import re
from collections import Counter
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property
from itertools import batched, compress, groupby
from string import digits, punctuation

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from fieldmeter.llm.arrays import Words, flatten_bytes, segment_sums
from fieldmeter.llm.documents import WHITESPACE
from fieldmeter.llm.pii_patterns import Span
from fieldmeter.llm.skip_chain import (
    OUTSIDE,
    Beliefs,
    pairwise_gradient,
    propagate_beliefs,
)

# A training example: a text and its labelled PII spans.
Example = tuple[str, Sequence[Span]]

MIN_PROBABILITY = 0.8

# Line breaks and equals signs are separate tokens. _LINE_BREAK is the placeholder token for a line break.
_TOKEN = re.compile(f"[\n=]|[^{WHITESPACE}=]+")
_LINE_BREAK = "¶"

# Punctuation stripped from both ends of a token to get its core.
_EDGE_PUNCTUATION = punctuation.replace("=", "") + "«»“”„‘’¿¡…"

# Context window for a token's features, as relative positions. Padding tokens separate the documents.
_OFFSETS = (-2, -1, 0, 1)
_N_PADDING_TOKENS = 2

_MIN_EXAMPLES, _COMMON_SHARE = 20, 0.04

_DIGIT_STEPS = (1, 3, 4, 5, 7, 9, 10, 12, 20)
_LENGTH_STEPS = (2, 6, 16)
_INNER_SIGNS = "-./@"
_OPENERS = "(+\"'"
_CLOSERS = ".,:)\"'"
_FORM_SHAPE = (4, len(_DIGIT_STEPS) + 1, len(_LENGTH_STEPS) + 1, len(_INNER_SIGNS) + 1)
_EDGE_SHAPE = (len(_OPENERS) + 1, len(_CLOSERS) + 1)
_N_FORMS = int(np.prod(_FORM_SHAPE))
_N_EDGES = int(np.prod(_EDGE_SHAPE))


def _build_byte_lookup(chars: str) -> np.ndarray:
    """Build a table mapping each byte to its 1-based position in ``chars``, or 0 if absent."""
    return np.array([chars.find(chr(byte)) + 1 for byte in range(256)], np.uint8)


class _Tokens:
    """A batch of texts as one padded token sequence. Orthographic features are computed once per distinct token."""

    def __init__(self, texts: pa.StringArray) -> None:
        spaced = pc.replace_substring(
            pc.replace_substring(texts, "\n", f" {_LINE_BREAK} "), "=", " = "
        )
        self.words = Words.split(spaced)
        self.distinct, self.codes = self.words.encoded
        self.cores = pc.utf8_trim(self.distinct, _EDGE_PUNCTUATION)
        self.lowered = pc.utf8_lower(self.cores)
        self.blank = len(self.distinct)
        self.chain = np.insert(
            self.codes.astype(np.intp),
            np.repeat(self.words.offsets, _N_PADDING_TOKENS),
            self.blank,
        )
        self.real = np.flatnonzero(self.chain != self.blank)

        data, offsets = flatten_bytes(self.cores)
        self.n_digits = segment_sums(_build_byte_lookup(digits).take(data) > 0, offsets)
        is_capitalized = pc.utf8_is_upper(pc.utf8_slice_codeunits(self.cores, 0, 1))
        case_masks = [
            pc.utf8_is_upper(self.cores),
            is_capitalized,
            pc.utf8_is_lower(self.lowered),
        ]
        self.case = np.select(
            [mask.to_numpy(zero_copy_only=False) for mask in case_masks], [3, 2, 1]
        )

    def features(self, lexicon: pa.StringArray) -> np.ndarray:
        """Return the word shape, edge punctuation and lexicon feature ids for each distinct token and for padding."""
        data, offsets = flatten_bytes(self.cores)
        inner_punct = np.zeros(len(self.cores), np.uint8)
        punct_ids = _build_byte_lookup(_INNER_SIGNS).take(data)
        np.maximum.at(
            inner_punct,
            np.searchsorted(offsets, np.flatnonzero(punct_ids), "right") - 1,
            punct_ids[punct_ids > 0],
        )
        size_bins = np.digitize(self.n_digits, _DIGIT_STEPS), np.digitize(
            np.diff(offsets), _LENGTH_STEPS
        )
        shape_ids = np.ravel_multi_index(
            (self.case, *size_bins, inner_punct), _FORM_SHAPE
        )
        data, offsets = flatten_bytes(self.distinct)
        edge_punct = _build_byte_lookup(_OPENERS).take(
            data[offsets[:-1]]
        ), _build_byte_lookup(_CLOSERS).take(data[offsets[1:] - 1])
        word_ids = pc.index_in(self.lowered, lexicon).fill_null(len(lexicon)).to_numpy()
        feature_ids = np.stack(
            [
                shape_ids,
                _N_FORMS + np.ravel_multi_index(edge_punct, _EDGE_SHAPE),
                _N_FORMS + _N_EDGES + word_ids,
            ]
        )
        return np.pad(1 + feature_ids, ((0, 0), (0, 1)))

    @cached_property
    def similar(self) -> tuple[np.ndarray, np.ndarray]:
        """Positions of capitalized words and long numbers, and their group ids, keyed by text and normalized token."""
        is_linkable = (self.case >= 2) & (
            pc.binary_length(self.cores).to_numpy() > 2
        ) | (self.n_digits >= 4)
        stems = pc.replace_substring_regex(
            self.lowered.filter(is_linkable), "['’]s$|[-./()]", ""
        )
        stem_ids = np.full(len(is_linkable), -1)
        stem_ids[is_linkable] = stems.dictionary_encode().indices.to_numpy()
        candidates = np.flatnonzero(is_linkable.take(self.codes))
        return (
            self.real[candidates],
            self.words.owners[candidates] * len(stem_ids)
            + stem_ids[self.codes[candidates]],
        )


@dataclass(frozen=True, eq=False)
class Tagger:
    """Skip-chain CRF tagger. Label ``i + 1`` is ``kinds[i]``; ``unary`` is indexed by (offset, label, feature)."""

    kinds: tuple[str, ...]
    lexicon: pa.StringArray
    unary: np.ndarray
    chain: np.ndarray
    skip: np.ndarray

    @classmethod
    def fit(cls, examples: Sequence[Example], epochs: int = 6) -> "Tagger":
        """Train with mini-batch AdaGrad, maximizing the likelihood approximated by belief propagation."""
        kinds = tuple(sorted({span.kind for _, spans in examples for span in spans}))
        batches = []
        for batch in batched(examples, 32):
            tokens = _Tokens(pa.array([text for text, _ in batch], pa.string()))
            labels = np.full(len(tokens.chain), OUTSIDE)
            labels[tokens.real] = [
                label for example in batch for label in _token_labels(example, kinds)
            ]
            batches.append((tokens, labels))
        lexicon = _select_feature_words(batches, len(examples))

        n_labels = len(kinds) + 1
        unary = np.zeros(
            (len(_OFFSETS), n_labels, 2 + _N_FORMS + _N_EDGES + len(lexicon)),
            np.float32,
        )
        weights = (unary, *np.zeros((2, n_labels, n_labels), np.float32))
        tagger = cls(kinds, lexicon, *weights)
        accumulators = [np.ones_like(param) for param in weights]
        featurized_batches = [
            (tokens, tokens.features(lexicon), labels) for tokens, labels in batches
        ]
        for tokens, features, labels in featurized_batches * epochs:
            for param, acc, grad in zip(
                weights,
                accumulators,
                tagger._gradient(tokens, features, labels),
                strict=True,
            ):
                acc += grad * grad
                param += 0.5 * grad / np.sqrt(acc)
        return tagger

    def spans(
        self, texts: pa.StringArray, min_probability: float = MIN_PROBABILITY
    ) -> dict[int, list[Span]]:
        """Return the predicted PII spans keyed by text index, omitting texts with no candidate tokens.

        A span is a run of likely PII tokens of the same kind, at least one of which reaches
        ``min_probability``. Runs of only single characters are dropped, as they identify nobody.
        """
        tokens = _Tokens(texts)
        marginals = self._beliefs(tokens, tokens.features(self.lexicon)).marginals
        pii_probs = 1 - marginals[OUTSIDE].take(tokens.real)
        hits = np.flatnonzero(pii_probs > min(min_probability, 0.5))
        if not len(hits):
            return {}
        text_indices = tokens.words.owners[hits]
        kind_ids = marginals[1:, tokens.real[hits]].argmax(axis=0)
        positions = hits - tokens.words.offsets[text_indices]
        spans_by_text = {}
        for text_index, hit_indices in groupby(
            range(len(hits)), text_indices.__getitem__
        ):
            matches, spans = list(_TOKEN.finditer(texts[text_index].as_py())), []
            for (kind_id, _), run in groupby(
                hit_indices, lambda i: (kind_ids[i], positions[i] - i)
            ):
                run = list(run)
                cores = [
                    core
                    for i in run
                    if (core := _trimmed_token_range(matches[positions[i]]))
                ]
                if pii_probs[hits[run]].max() >= min_probability and any(
                    len(core) > 1 for core in cores
                ):
                    spans.append(
                        Span(self.kinds[kind_id], cores[0].start, cores[-1].stop)
                    )
            spans_by_text[int(text_index)] = spans
        return spans_by_text

    def _beliefs(self, tokens: _Tokens, features: np.ndarray) -> Beliefs:
        scores = np.zeros((len(self.chain), len(tokens.chain)), np.float32)
        for offset, weights in zip(_OFFSETS, self.unary, strict=True):
            scores += (
                weights.take(features, axis=1)
                .sum(axis=1)
                .take(np.roll(tokens.chain, -offset), axis=1)
            )
        # Force padding tokens to OUTSIDE so that messages do not leak across document boundaries.
        scores[OUTSIDE, tokens.chain == tokens.blank] += 1000
        return propagate_beliefs(scores, self.chain, self.skip, *tokens.similar)

    def _gradient(
        self, tokens: _Tokens, features: np.ndarray, labels: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        beliefs = self._beliefs(tokens, features)
        edges = beliefs.edges
        errors = (labels == np.arange(len(self.chain))[:, None]) - beliefs.marginals
        unary_grad = np.zeros_like(self.unary)
        for offset, grad in zip(_OFFSETS, unary_grad, strict=True):
            active_features = features.take(
                np.roll(tokens.chain, -offset), axis=1
            ).ravel()
            grad[:] = [
                np.bincount(
                    active_features, np.tile(error, len(features)), grad.shape[1]
                )
                for error in errors
            ]
        chain_grad = pairwise_gradient(
            self.chain, beliefs.chain_ends, (labels[:-1], labels[1:])
        )
        hub_labels = labels[edges.hubs].repeat(edges.degrees)
        skip_grad = pairwise_gradient(
            self.skip, beliefs.skip_ends, (hub_labels, labels[edges.spokes])
        )
        return unary_grad, chain_grad, skip_grad + skip_grad.T


def _select_feature_words(
    batches: Sequence[tuple[_Tokens, np.ndarray]], n_examples: int
) -> pa.StringArray:
    """Select the lexicon: common words, plus words that mostly occur in or near PII spans.

    A minimum document frequency keeps the model from memorizing names or words that precede them by chance.
    """
    doc_freq, near_span_freq = Counter(), Counter()
    for tokens, labels in batches:
        is_near_span = np.any(
            [np.roll(labels, offset) != OUTSIDE for offset in _OFFSETS], axis=0
        )[tokens.real]
        occurrences = list(
            zip(
                tokens.words.owners.tolist(),
                tokens.lowered.take(tokens.codes).to_pylist(),
                strict=True,
            )
        )
        doc_freq.update(word for _, word in set(occurrences))
        near_span_freq.update(
            word for _, word in set(compress(occurrences, is_near_span))
        )
    frequent = (
        (word, count) for word, count in doc_freq.items() if count >= _MIN_EXAMPLES
    )
    selected = (
        word
        for word, count in frequent
        if count >= _COMMON_SHARE * n_examples or 2 * near_span_freq[word] > count
    )
    return pa.array(sorted(selected), pa.string())


def _trimmed_token_range(token: re.Match) -> range:
    """Return the token's character range, excluding leading and trailing punctuation."""
    strip_chars = _EDGE_PUNCTUATION + "\n="
    start = token.end() - len(token.group().lstrip(strip_chars))
    return range(start, start + len(token.group().strip(strip_chars)))


def _token_labels(example: Example, kinds: tuple[str, ...]) -> Iterator[int]:
    text, spans = example
    for token in _TOKEN.finditer(text):
        span_labels = (
            1 + kinds.index(span.kind)
            for span in spans
            if span.start < token.end() and token.start() < span.end
        )
        yield next(span_labels, OUTSIDE)
