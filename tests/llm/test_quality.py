"""Tests for text statistics against a Python reference, and classifier accuracy and calibration on held-out data."""

from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from fieldmeter.llm import quality, queries
from fieldmeter.llm.arrays import Words
from fieldmeter.llm.quality import QualityModel, Thresholds
from fieldmeter.llm.text_statistics import text_statistics
from fieldmeter.queries.tables import read_table
from fieldmeter.workspace import create_local_df
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    split_ascii_words,
    make_documents_df,
    generate_text,
    table_rows,
    with_clashing_columns,
)
from tests.support import to_multiset, physical_plan

TEXT_FRAGMENTS = ["a ", "a a a a ", "é#", "\n", "\r", " |"]


def make_labels_df(spark, rows):
    return create_local_df(spark, list(rows), "doc_id long, quality int")


def reference_statistics(text):
    text, words = text or "", split_ascii_words(text)
    lines = [line for line in text.split("\n") if split_ascii_words(line)]
    ngrams = [tuple(words[start : start + 8]) for start in range(len(words) - 7)]
    ngram_counts = Counter(ngrams)
    repeated = {
        start + offset
        for start, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for offset in range(8)
    }
    n_chars, n_symbols = sum(len(word.decode()) for word in words), sum(
        map(text.count, "#*$%&|<>")
    )
    return len(words), n_chars, n_symbols, len(lines) - len(set(lines)), len(repeated)


def with_base_filter_flag(rows):
    statistics = [(doc_id, *reference_statistics(text)) for doc_id, text in rows]
    return [(*row, row[1] < 20 or 100 * row[5] > 30 * row[1]) for row in statistics]


@settings(max_examples=200)
@given(
    st.lists(
        st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=25).map("".join), min_size=1
    )
)
def test_statistics_match_reference(texts):
    array = pa.array(texts, pa.string())
    actual = text_statistics(array, Words.split(array))
    assert list(zip(*actual.values(), strict=True)) == [
        reference_statistics(text) for text in texts
    ]


@given(st.lists(st.text("ab é\n", max_size=12), min_size=1, max_size=5))
def test_margin_is_independent_of_other_texts_in_batch(texts):
    def compute_margins(batch):
        return quality._compute_margins(
            weights, pa.array(batch), Words.split(pa.array(batch))
        )

    weights = np.sin(np.arange(quality.N_WEIGHTS, dtype=np.float32))
    np.testing.assert_allclose(
        compute_margins(texts), [compute_margins([text])[0] for text in texts]
    )


def test_model_is_accurate_and_calibrated_on_held_out_data(
    spark, larger_data_dir, monkeypatch
):
    monkeypatch.setattr(quality, "SHARD_BYTES", 250_000)
    documents_df, labels_df = (
        read_table(spark, larger_data_dir, name) for name in ("documents", "labels")
    )
    model = QualityModel.fit(documents_df, labels_df.where("doc_id % 3 > 0"))
    holdout = (
        model.assess(documents_df)
        .join(labels_df.where("doc_id % 3 = 0"), "doc_id")
        .toArrow()
        .to_pandas()
    )
    assert ((holdout.probability >= 0.5) == holdout.quality).mean() > 0.96
    assert ((holdout.probability - holdout.quality) ** 2).mean() < 0.03
    assert holdout.probability.mean() == pytest.approx(holdout.quality.mean(), abs=0.04)
    refit_model = QualityModel.fit(
        documents_df.repartition(5), labels_df.where("doc_id % 3 > 0")
    )
    assert (
        np.array_equal(refit_model.weights, model.weights)
        and refit_model.slope == model.slope
    )


def test_calibration_recovers_true_parameters():
    rng = np.random.default_rng(0)
    margins = rng.normal(size=20_000)
    labels = rng.random(len(margins)) < 1 / (1 + np.exp(-(2.5 * margins - 1)))
    assert quality._calibrate(margins, labels) == pytest.approx((2.5, -1), abs=0.1)


def test_handles_edge_case_rows_and_labels(spark):
    # Synthetic training data: every third labelled text is corrupted with symbols.
    labelled = [
        (
            100 + n,
            generate_text(60, seed=100 + n).replace(" ", " " if n % 3 else "$$$ "),
        )
        for n in range(60)
    ]
    labels = [(100 + n, int(n % 3 > 0)) for n in range(60)]
    labels += [(None, 1), (1, None), (2, 7), (4, 0), (4, 1), (3, 0), (3, 0)]
    documents_df = with_clashing_columns(
        make_documents_df(spark, EDGE_CASE_ROWS + labelled)
    )
    model = QualityModel.fit(documents_df, make_labels_df(spark, labels), max_rows=50)
    scored_df = model.assess(documents_df)
    assert "Exchange" not in physical_plan(scored_df)
    assert to_multiset(scored_df.drop("kept", "probability")) == to_multiset(
        with_base_filter_flag(EDGE_CASE_ROWS + labelled)
    )
    expected = [
        row
        for row in EDGE_CASE_ROWS + labelled
        if len(split_ascii_words(row[1])) >= 20 and "$" not in row[1]
    ]
    assert to_multiset(model.keep_good(documents_df)) == to_multiset(
        with_clashing_columns(make_documents_df(spark, expected))
    )
    assert model.keep_good(documents_df, Thresholds(min_probability=1.1)).isEmpty()


@pytest.mark.parametrize("labels", [[], [(1, 0), (2, 0)]])
def test_falls_back_to_rules_when_a_class_is_missing(spark, labels):
    documents_df = make_documents_df(
        spark, [(1, generate_text(20, seed=1)), (2, generate_text(19, seed=1))]
    )
    model = QualityModel.fit(documents_df, make_labels_df(spark, labels))
    scored_df = model.assess(documents_df).select("doc_id", "kept", "probability")
    assert to_multiset(scored_df) == to_multiset([(1, True, 0.5), (2, False, 0.5)])
    assert model.assess(documents_df.limit(0)).isEmpty()


def test_query_rejects_documents_that_fail_base_filter(spark, data_dir):
    rows = queries.quality_verdicts(spark, data_dir).collect()
    assert to_multiset([row[:7] for row in rows]) == to_multiset(
        with_base_filter_flag(table_rows(data_dir, "documents"))
    )
    assert {(row.base_failed, row.kept) for row in rows} == {
        (False, True),
        (False, False),
        (True, False),
    }
