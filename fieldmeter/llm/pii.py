"""PII detection with regex patterns and a skip-chain conditional random field (CRF).

Pattern matches are always kept. The CRF tagger adds names, street addresses, ID numbers,
credentials and local-format phone numbers. Tagging runs per partition, without a shuffle.
"""

from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fieldmeter.llm.documents import bounded_sample, sanitize_text
from fieldmeter.llm.pii_examples import generate_synthetic_examples
from fieldmeter.llm.pii_patterns import Span, find_pattern_spans
from fieldmeter.llm.pii_tagger import MIN_PROBABILITY, Tagger
from fieldmeter.llm.tasks import map_texts

_SPANS_SCHEMA = "array<struct<kind string, start long, end long, by_pattern boolean>>"
_SPAN_ARROW_TYPE = pa.struct(
    {
        "kind": pa.string(),
        "start": pa.int64(),
        "end": pa.int64(),
        "by_pattern": pa.bool_(),
    }
)

_SLICE_BYTES = 256 << 10


def fit_tagger(
    documents: DataFrame,
    n_examples: int = 3000,
    passage_chars: int = 300,
    seed: int = 42,
) -> Tagger:
    """Train a tagger for an unlabeled corpus by injecting synthetic PII into sampled passages.

    The sample has at most ``n_examples`` passages of ``passage_chars`` characters, each starting at an
    offset derived from a hash of ``doc_id``. If labeled data is available, pass it to ``Tagger.fit`` instead.
    """
    max_start = F.greatest(F.length("text") - passage_chars, F.lit(1))
    passage = F.substring(
        sanitize_text(),
        (F.pmod(F.xxhash64("doc_id"), max_start) + 1).cast("int"),
        passage_chars,
    )
    sample_df = bounded_sample(
        documents.select("doc_id", passage.alias("passage")), n_examples, seed
    )
    return Tagger.fit(
        generate_synthetic_examples(
            [row.passage for row in sample_df.collect()], n_examples, seed
        )
    )


def detect_pii(
    documents: DataFrame, tagger: Tagger, min_probability: float = MIN_PROBABILITY
) -> DataFrame:
    """Return one row per document: ``doc_id, spans``. An empty text yields an empty list.

    A span is ``(kind, start, end, by_pattern)``, with code point offsets and an exclusive end. Spans are
    sorted by start, then in ``PATTERN_KINDS`` order. Tagger spans that overlap a pattern match are dropped.
    """
    detect_fn = partial(_detect_spans, tagger=tagger, min_probability=min_probability)
    return documents.select(
        "doc_id",
        map_texts(documents.sparkSession, detect_fn, _SPANS_SCHEMA, _SLICE_BYTES).alias(
            "spans"
        ),
    )


def _detect_spans(
    texts: pa.StringArray, tagger: Tagger, min_probability: float
) -> pa.ListArray:
    tagger_spans = tagger.spans(texts, min_probability)
    candidate_mask = pc.match_substring_regex(texts, "[0-9@]").to_pylist()
    pattern_spans = (
        find_pattern_spans(text.as_py()) if is_candidate else []
        for text, is_candidate in zip(texts, candidate_mask, strict=True)
    )
    return pa.array(
        [
            _merge_spans(spans, tagger_spans.get(row, []))
            for row, spans in enumerate(pattern_spans)
        ],
        pa.list_(_SPAN_ARROW_TYPE),
    )


def _merge_spans(pattern_spans: list[Span], tagger_spans: list[Span]) -> list[tuple]:
    if pattern_spans and tagger_spans:
        pattern_mask = np.zeros(max(span.end for span in pattern_spans), bool)
        for span in pattern_spans:
            pattern_mask[span.start : span.end] = True
        tagger_spans = [
            span
            for span in tagger_spans
            if not pattern_mask[span.start : span.end].any()
        ]
    return sorted(
        [(*span, True) for span in pattern_spans]
        + [(*span, False) for span in tagger_spans],
        key=lambda span: span[1],
    )
