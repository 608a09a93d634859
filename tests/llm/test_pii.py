"""Tests for PII patterns, belief propagation and tagging. All names, numbers and credentials are synthetic."""

import re
from hashlib import sha256
from itertools import product

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from fieldmeter.llm import queries
from fieldmeter.llm.pii import detect_pii, fit_tagger
from fieldmeter.llm.pii_examples import generate_synthetic_examples
from fieldmeter.llm.pii_patterns import PATTERN_KINDS, find_pattern_spans
from fieldmeter.llm.pii_tagger import Tagger
from fieldmeter.llm.skip_chain import propagate_beliefs
from fieldmeter.queries.tables import read_table
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    make_documents_df,
    generate_text,
    table_rows,
    with_clashing_columns,
)
from tests.support import to_multiset, physical_plan

TEXT_FRAGMENTS = [
    *"a@.-+ (0é٣",
    "b.c",
    "a@b.c",
    "1.2",
    "256",
    "0255.",
    "4242 4242",
    "+49 30 ",
]


def reference_spans(text):
    def digits(match):
        return [int(char) for char in re.findall("[0-9]", match)]

    def passes_luhn(numbers):
        return (
            sum(
                int(char)
                for index, n in enumerate(numbers[::-1])
                for char in str(n * (1 + index % 2))
            )
            % 10
            == 0
        )

    rules = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
        "ip": (
            r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
            lambda match: max(map(int, match.split("."))) <= 255,
        ),
        "card": (
            r"[0-9]([ -]?[0-9])+",
            lambda match: 12 <= len(digits(match)) <= 19 and passes_luhn(digits(match)),
        ),
        "phone": (
            r"\+[0-9][ ().0-9-]+[0-9]",
            lambda match: 9 <= len(digits(match)) <= 15,
        ),
    }
    matches = (
        (kind, match, is_valid)
        for kind, (pattern, is_valid) in rules.items()
        for match in re.finditer(pattern, text)
    )
    return [
        (kind, *match.span()) for kind, match, is_valid in matches if is_valid(match[0])
    ]


@pytest.fixture(scope="module")
def tagger(spark, larger_data_dir):
    return fit_tagger(read_table(spark, larger_data_dir, "documents"))


def tag_texts(tagger, *texts):
    spans_by_row = tagger.spans(pa.array(texts))
    return [
        [(kind, text[start:end]) for kind, start, end in spans_by_row.get(row, [])]
        for row, text in enumerate(texts)
    ]


@settings(max_examples=1500)
@given(st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=16).map("".join))
def test_pattern_spans_match_reference_regexes(text):
    assert find_pattern_spans(text) == reference_spans(text)


def test_pattern_search_is_not_quadratic_on_long_runs():
    text = "a" * 300_000 + " " + "7" * 300_000 + " " + "0" * 9000 + ".1.2.3 x@y.zz"
    assert [span.kind for span in find_pattern_spans(text)] == ["email", "ip"]


def test_belief_propagation_approximates_exact_inference():
    rng = np.random.default_rng(3)
    scores = rng.normal(size=(2, 7))
    chain = rng.normal(size=(2, 2)) / 2
    skip = np.array([[1.0, -1.0], [-1.0, 1.0]])
    scores[1, 0] += 4
    exact = np.zeros_like(scores)
    for labels in map(np.array, product(range(2), repeat=7)):
        energy = scores[labels, range(7)].sum() + chain[labels[:-1], labels[1:]].sum()
        energy += skip[labels[0], labels[[3, 6]]].sum()
        exact[labels, range(7)] += np.exp(energy)
    beliefs = propagate_beliefs(
        scores, chain, skip, tokens=np.array([0, 3, 6]), groups=np.zeros(3, int)
    )
    np.testing.assert_allclose(beliefs.marginals, exact / exact.sum(axis=0), atol=0.02)


def test_context_cue_tags_all_mentions_in_same_document_only(tagger):
    filler = " and " + generate_text(3000, seed=1) + " and "
    mentions = (
        f"{filler}Okonkwo{filler}OKONKWO's{filler}" + "Okonkwo was there and " * 20
    )
    with_cue, without_cue = tag_texts(
        tagger, f"it was Dr. Okonkwo{mentions}", f"it was{mentions}"
    )
    assert (
        with_cue
        == [("name", "Okonkwo")] * 2
        + [("name", "OKONKWO's")]
        + [("name", "Okonkwo")] * 20
    )
    assert without_cue == []


def test_context_distinguishes_pii_from_similar_text(tagger):
    pii_text = "Dear Anna Meier, call me at 555-867-5309 or ship to 12 Baker Street. My password=hunter22 works."
    non_pii_text = (
        "We met in Berlin on 2024-05-17 about order 55586753 and commit "
        + "3f9a" * 10
        + " of the Blue Lagoon."
    )
    expected = [("name", "Anna Meier"), ("phone", "555-867-5309")]
    expected += [("address", "12 Baker Street"), ("secret", "hunter22")]
    assert tag_texts(tagger, pii_text, non_pii_text) == [expected, []]


def test_precision_and_recall_on_held_out_examples(tagger):
    examples = generate_synthetic_examples(
        [generate_text(50, seed) for seed in range(300)], 300, seed=1
    )
    spans_by_row = tagger.spans(pa.array([text for text, _ in examples]))
    predicted = {(row, span) for row, spans in spans_by_row.items() for span in spans}
    expected = {
        (row, span) for row, (_, spans) in enumerate(examples) for span in spans
    }
    assert len(predicted & expected) > 0.9 * max(len(predicted), len(expected))


def test_detect_pii_handles_edge_cases_and_uses_code_point_offsets(spark, tagger):
    rows = [*EDGE_CASE_ROWS, (8, "😀 Phone: +1 (301) 555-0346, a@b.cc and Mrs. Müller")]
    result_df = detect_pii(
        with_clashing_columns(make_documents_df(spark, rows)), tagger
    )
    assert "Exchange" not in physical_plan(result_df)
    spans = (("phone", 9, 26, True), ("email", 28, 34, True), ("name", 44, 50, False))
    expected = [(doc_id, spans if doc_id == 8 else ()) for doc_id, _ in rows]
    assert to_multiset(
        [(row.doc_id, tuple(map(tuple, row.spans))) for row in result_df.collect()]
    ) == to_multiset(expected)


def test_handles_empty_corpus_and_empty_training_set(spark):
    empty_df = make_documents_df(spark, [])
    assert detect_pii(empty_df, fit_tagger(empty_df, n_examples=20)).isEmpty()
    assert tag_texts(Tagger.fit([]), "Dr. Quill and Quill", "") == [[], []]


def test_query_preserves_pattern_spans_and_detects_credentials(spark, larger_data_dir):
    texts = dict(table_rows(larger_data_dir, "documents"))
    rows = queries.personal_data_spans(spark, larger_data_dir).collect()
    assert len(rows) == len(texts)
    for row in rows:
        spans = sorted(reference_spans(texts[row.doc_id]), key=lambda span: span[1])
        serialized_spans = [":".join(map(str, span)) for span in spans]
        assert row[1:5] == tuple(
            sum(span[0] == kind for span in spans) for kind in PATTERN_KINDS
        )
        assert (
            row.base_sha256 == sha256(",".join(serialized_spans).encode()).hexdigest()
        )
        assert [
            span for span in row.spans.split(",") if span in serialized_spans
        ] == serialized_spans
    credential_doc_ids = {
        doc_id
        for doc_id, text in texts.items()
        if re.search('password=|token = "', text)
    }
    assert credential_doc_ids and credential_doc_ids <= {
        row.doc_id for row in rows if "secret" in row.spans
    }
    assert not [
        row.doc_id
        for row in rows
        if row.spans and not re.search("[0-9@]", texts[row.doc_id])
    ]
