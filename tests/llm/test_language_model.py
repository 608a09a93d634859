"""Tests for GRU numerics, exact unigram base scores and the improvement on held-out documents."""

import math
from collections import Counter
from zlib import crc32

import numpy as np
import pytest

from fieldmeter.llm import gru, language_model, queries
from fieldmeter.llm.gru import END, Network
from fieldmeter.llm.language_model import LanguageModel, Settings
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    split_ascii_words,
    make_documents_df,
    generate_text,
    table_rows,
    with_clashing_columns,
)

SMALL_SETTINGS = Settings(n_words=20, n_spellings=8, n_classes=4, portions=(1.0,))


@pytest.fixture
def network():
    return Network(units=3, class_edges=np.array([0, 1, 3, 7]))


@pytest.fixture
def weights(network):
    return np.random.default_rng(0).normal(
        size=len(network.initial_weights(np.ones(7), seed=0))
    )


def reference_base_scores(training_texts, rows):
    def tokenize(text):
        return [*split_ascii_words(text, lower=True), None]

    counts = Counter(token for text in training_texts for token in tokenize(text))
    denominator = counts.total() + len(counts) + 1
    for doc_id, text in rows:
        freqs = [counts[token] for token in tokenize(text)]
        yield doc_id, len(freqs), np.count_nonzero(freqs), sum(
            math.log10((count + 1) / denominator) for count in freqs
        )


def assert_base_scores(scored_rows, expected):
    actual = [
        (row.doc_id, row.n_tokens, row.n_known, row.base_score) for row in scored_rows
    ]
    sorted_rows = (
        sorted(rows, key=lambda row: (str(row[0]), row[1:]))
        for rows in (actual, expected)
    )
    for actual_row, expected_row in zip(*sorted_rows, strict=True):
        assert actual_row == (
            *expected_row[:3],
            pytest.approx(expected_row[3], rel=1e-9),
        )


def test_backpropagation_matches_finite_differences(network, weights):
    rng = np.random.default_rng(1)
    window = (
        rng.integers(0, 7, (6, 4)),
        rng.integers(0, 7, (6, 4)),
        rng.uniform(-1, 1, (3, 4)),
    )
    deltas = 1e-6 * np.eye(len(weights))
    loss_plus, loss_minus = (
        [network.gradient(w, *window)[0] for w in weights + sign * deltas]
        for sign in (1, -1)
    )
    numerical_gradient = np.subtract(loss_plus, loss_minus) / 2e-6
    np.testing.assert_allclose(
        network.gradient(weights, *window)[1], numerical_gradient, atol=1e-6
    )


def test_next_symbol_probabilities_sum_to_one(network, weights):
    symbols = np.array([[4, 2, next_symbol, END] for next_symbol in range(7)])
    log_probs = network.log_probabilities(
        weights, symbols.ravel(), np.arange(0, 29, 4)
    ).reshape(7, 4)
    assert np.exp(log_probs[:, 2]).sum() == pytest.approx(1)


def test_hidden_state_persists_across_windows_and_resets_between_documents(
    network, weights, monkeypatch
):
    documents = [
        np.append(np.random.default_rng(size).integers(1, 7, size), END)
        for size in (40, 0, 9, 100)
    ]
    unbatched = [
        network.log_probabilities(weights, symbols, np.array([0, len(symbols)]))
        for symbols in documents
    ]
    monkeypatch.setattr(gru, "_MAX_SCORING_WINDOW", 3)
    batched = network.log_probabilities(
        weights, np.concatenate(documents), np.cumsum([0, *map(len, documents)])
    )
    np.testing.assert_allclose(batched, np.concatenate(unbatched))


def test_learns_word_order(spark):
    model = LanguageModel.fit(
        make_documents_df(spark, enumerate(["a b c d " * 10] * 200)), SMALL_SETTINGS
    )
    forward, backward = sorted(
        model.score(
            make_documents_df(spark, [(1, "a b c d " * 10), (2, "d c b a " * 10)])
        ).collect()
    )
    assert forward.base_score == pytest.approx(backward.base_score)
    assert (
        forward.score > forward.base_score / 2 and backward.score < backward.base_score
    )


def test_edge_case_scores_match_reference_with_broadcast_or_joined_counts(
    spark, as_if_large, monkeypatch
):
    rows = [
        *EDGE_CASE_ROWS,
        (8, "x" * 100),
        (9, generate_text(300, seed=8) + " unseen" * 900),
    ]
    documents_df = with_clashing_columns(make_documents_df(spark, rows))
    for broadcast_limit in (10**6, 30):
        monkeypatch.setattr(language_model, "MAX_BROADCAST_WORDS", broadcast_limit)
        model = LanguageModel.fit(
            documents_df.filter("doc_id IS DISTINCT FROM 9"), SMALL_SETTINGS
        )
        scored_rows = model.score(documents_df).collect()
        assert len(model.scorer.lexicon.words) <= broadcast_limit
        assert_base_scores(
            scored_rows, reference_base_scores([text for _, text in rows[:-1]], rows)
        )
        assert all(-math.inf < row.score < 0 for row in scored_rows)


def test_empty_training_and_scoring_inputs(spark):
    model = LanguageModel.fit(make_documents_df(spark, []), SMALL_SETTINGS)
    (row,) = model.score(make_documents_df(spark, [(1, "a b")])).collect()
    assert row[:5] == (1, 3, 0, 0.0, pytest.approx(3 * math.log10(1 / 9)))
    assert model.score(make_documents_df(spark, [])).isEmpty()


def test_query_outperforms_unigram_baseline_on_held_out_documents(
    spark, larger_data_dir
):
    rows = table_rows(larger_data_dir, "documents")
    held_out = {doc_id for doc_id, _ in rows if crc32(str(doc_id).encode()) % 7 == 2}
    scored_rows = queries.language_model_scores(spark, larger_data_dir).collect()
    assert_base_scores(
        scored_rows,
        reference_base_scores(
            [text for doc_id, text in rows if doc_id not in held_out], rows
        ),
    )
    assert {row.doc_id for row in scored_rows if row.held_out} == held_out
    assert {row.train_tokens for row in scored_rows} == {
        sum(row.n_tokens for row in scored_rows if not row.held_out)
    }
    gains = [
        (row.score - row.base_score) / row.n_tokens
        for row in scored_rows
        if row.held_out
    ]
    assert np.median(gains) > 0.2 and np.mean(np.array(gains) > 0) > 0.95
