"""Tests for greedy string tiling against a reference implementation, and leak detection in synthetic documents."""

import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from fieldmeter.llm import decontamination, queries
from fieldmeter.llm.decontamination import Decontaminator
from fieldmeter.llm.tiling import greedy_tiles
from fieldmeter.workspace import create_local_df
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    make_documents_df,
    generate_text,
    table_rows,
    with_clashing_columns,
)
from tests.support import to_multiset

BENCHMARK_WORDS = [f"w{i}" for i in range(20)]


def make_benchmark_df(spark, rows):
    return create_local_df(spark, list(rows), "item_id long, text string")


def reference_greedy_tiling(item, text, min_match):
    item, text, tiles = list(item), list(text), []

    def match_length(i, j):
        length = 0
        while (
            length < min(len(item) - i, len(text) - j)
            and None is not item[i + length] == text[j + length]
        ):
            length += 1
        return length

    while True:
        matches = [
            (i, j, match_length(i, j))
            for i in range(len(item))
            for j in range(len(text))
        ]
        item_start, text_start, length = max(
            matches, key=lambda match: match[2], default=(0, 0, 0)
        )
        if length < min_match:
            return tiles
        tiles.append((item_start, text_start, length))
        item[item_start : item_start + length] = text[
            text_start : text_start + length
        ] = [None] * length


@settings(max_examples=300)
@given(st.lists(st.integers(-1, 1), max_size=45), st.data(), st.integers(1, 5))
def test_tiling_matches_reference(item, data, min_match):
    span_strategy = st.tuples(
        st.integers(0, 45), st.integers(0, 30), st.sampled_from([None, 0])
    )
    spans = data.draw(st.lists(span_strategy, max_size=4))
    text = [
        token
        for start, length, separator in spans
        for token in (*item[start : start + length], separator)
    ]
    assert greedy_tiles(item, text, min_match) == reference_greedy_tiling(
        item, text, min_match
    )


def test_tiles_repeated_token_without_all_pairs_comparison():
    assert greedy_tiles([7] * 500, [7] * 50_000, 5) == [(0, 0, 500)]


def test_detects_reordered_and_reformatted_passages(spark, at_any_scale):
    def join_spans(*spans):
        return " and ".join(
            " ".join(BENCHMARK_WORDS[start:stop]) for start, stop in spans
        )

    texts = {
        1: f"{generate_text(30_000, seed=5)} {join_spans((0, 20))}",
        2: join_spans((12, 20), (5, 12), (0, 5)),
        3: "“" + ",\n".join(BENCHMARK_WORDS[:10]).upper().replace("W", "Ｗ") + "!”",
        4: join_spans((0, 9)),
        5: join_spans((16, 20), (12, 16), (8, 12), (4, 8), (0, 4)),
        6: join_spans((0, 6), (0, 6), (0, 6)),
        7: "我说：天地玄黄，宇宙洪荒。",
    }
    items = [
        (8, " ".join(BENCHMARK_WORDS)),
        (8, " ".join(BENCHMARK_WORDS)),
        (None, "天地玄黄宇宙洪荒"),
        (9, "w0 w1"),
        (10, None),
    ]
    leaks = (
        Decontaminator()
        .leaks(make_documents_df(spark, texts.items()), make_benchmark_df(spark, items))
        .collect()
    )
    assert sorted(
        (row.doc_id, row.item_id, row.coverage, list(map(tuple, row.tiles)))
        for row in leaks
    ) == [
        (1, 8, 1.0, [(0, 30_000, 20)]),
        (2, 8, 1.0, [(12, 0, 8), (5, 9, 7), (0, 17, 5)]),
        (3, 8, 0.5, [(0, 0, 10)]),
        (7, None, 1.0, [(0, 2, 8)]),
    ]


def test_boilerplate_counts_towards_coverage_but_does_not_imply_a_leak(
    spark, monkeypatch
):
    # A 64-bit filter returns a positive for nearly every seed.
    monkeypatch.setattr(decontamination, "MAX_FILTER_ORDER", 6)
    prompt = "answer the following question in one word"
    items = [(i, f"{prompt} {generate_text(13, seed=i)}") for i in range(30)] + [
        (30, f"{prompt} now")
    ]
    texts = [
        (1, prompt),
        (2, f"{' '.join(items[4][1].split()[-5:])} so {prompt}"),
        (3, generate_text(200, seed=77)),
    ]
    leaks_df = Decontaminator().leaks(
        make_documents_df(spark, texts), make_benchmark_df(spark, items)
    )
    expected = [(1, 30, 7 / 8), (2, 30, 7 / 8), (2, 4, 0.6)]
    assert to_multiset(leaks_df.select("doc_id", "item_id", "coverage")) == to_multiset(
        expected
    )


def test_edge_case_rows_are_checked_independently(spark):
    contaminated_rows = [
        (None, " ".join(BENCHMARK_WORDS)),
        (4, " ".join(BENCHMARK_WORDS)),
        (4, " ".join(BENCHMARK_WORDS)),
    ]
    documents_df = with_clashing_columns(
        make_documents_df(spark, EDGE_CASE_ROWS + contaminated_rows)
    )
    benchmark_df = make_benchmark_df(
        spark, [(2, " ".join(BENCHMARK_WORDS)), (1, " ".join(BENCHMARK_WORDS))]
    )
    expected = [(doc_id, False, 0, None, 0.0, 0) for doc_id, _ in EDGE_CASE_ROWS]
    expected += [(doc_id, True, 2, 1, 1.0, 1) for doc_id, _ in contaminated_rows]
    assert to_multiset(
        Decontaminator().report(documents_df, benchmark_df)
    ) == to_multiset(expected)
    clean_df = Decontaminator().clean(documents_df, benchmark_df)
    assert to_multiset(clean_df) == to_multiset(
        with_clashing_columns(make_documents_df(spark, EDGE_CASE_ROWS))
    )


def test_empty_inputs_and_invalid_threshold(spark):
    rows = [(1, " ".join(BENCHMARK_WORDS))]
    assert (
        Decontaminator()
        .clean(make_documents_df(spark, rows), make_benchmark_df(spark, []))
        .count()
        == 1
    )
    assert (
        Decontaminator()
        .report(make_documents_df(spark, []), make_benchmark_df(spark, rows))
        .isEmpty()
    )
    with pytest.raises(ValueError, match="threshold"):
        Decontaminator(threshold=0)


def test_query_flags_only_documents_containing_a_benchmark_item(spark, larger_data_dir):
    def normalize(text):
        return f" {' '.join(re.findall(r'[^\W_]+', text.casefold()))} "

    items = [
        normalize(text)
        for (text,) in table_rows(larger_data_dir, "benchmark", ["text"])
    ]
    texts = {
        doc_id: normalize(text)
        for doc_id, text in table_rows(larger_data_dir, "documents")
    }
    expected = [
        (doc_id, any(item in text for item in items)) for doc_id, text in texts.items()
    ]
    assert any(is_contaminated for _, is_contaminated in expected)
    result_df = queries.benchmark_leaks(spark, larger_data_dir)
    assert to_multiset(result_df.select("doc_id", "contaminated")) == to_multiset(
        expected
    )
