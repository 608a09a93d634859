"""Tests for line deduplication against hand-computed results and Python and SQL reference implementations."""

import random
from collections import defaultdict

from fieldmeter import workspace
from fieldmeter.llm import line_dedup, queries
from fieldmeter.llm.line_dedup import (
    apply_bitmaps,
    build_keep_bitmaps,
    get_deduplicated_texts,
)
from tests.llm.corpus import EDGE_CASE_ROWS, make_documents_df, with_clashing_columns
from tests.support import assert_same_rows, to_multiset, physical_plan, run_sql

FOOTER = "Subscribe to our newsletter for more news"


def reference_line_dedup(rows, min_chars=40, min_documents=5):
    def normalize(line):
        return line.encode().strip().lower().decode()

    doc_ids_by_line = defaultdict(set)
    for doc_id, text in rows:
        for line in (text or "").split("\n"):
            doc_ids_by_line[normalize(line)].add(doc_id)

    def should_keep(doc_id, line):
        ids = doc_ids_by_line[normalize(line)]
        return (
            len(normalize(line)) < min_chars
            or len(ids) < min_documents
            or doc_id == max(ids - {None}, default=None)
        )

    for doc_id, text in rows:
        lines = (text or "").split("\n")
        retained_lines = [line for line in lines if should_keep(doc_id, line)]
        yield doc_id, len(lines), len(lines) - len(retained_lines), "\n".join(
            retained_lines
        )


def test_keeps_duplicate_line_only_in_document_with_max_id(spark):
    texts = [
        f"a\nb\n{FOOTER}\nc",
        FOOTER.upper(),
        f"\t{FOOTER} \r\n",
        f"{FOOTER}\n{FOOTER}\nd",
        f"{FOOTER}\n{FOOTER}",
    ]
    documents_df = make_documents_df(spark, enumerate(texts))
    bitmaps = {
        row.doc_id: (row.n_dropped, row.keep_runs)
        for row in build_keep_bitmaps(documents_df).collect()
    }
    assert bitmaps == {
        0: (1, [(0, 2), (3, 1)]),
        1: (1, []),
        2: (1, [(1, 1)]),
        3: (2, [(2, 1)]),
    }
    assert build_keep_bitmaps(documents_df.filter("doc_id > 0")).isEmpty()


def test_length_counts_characters_and_case_folding_is_ascii_only(spark):
    texts = [
        f"{'é' * 39}\n{'😀' * 40}\n{('É' if i % 2 else 'é') * 41}" for i in range(5)
    ]
    documents_df = make_documents_df(spark, enumerate(texts))
    result_df = get_deduplicated_texts(
        documents_df, build_keep_bitmaps(documents_df)
    ).select("doc_id", "n_dropped")
    assert to_multiset(result_df) == to_multiset(
        [(0, 1), (1, 1), (2, 1), (3, 1), (4, 0)]
    )


def test_edge_case_rows_and_skewed_lines_match_reference(spark, at_any_scale):
    rng = random.Random(0)
    line_pool = [FOOTER] * 40 + [f"{FOOTER} {i}" for i in range(60)] + ["", "short"]
    rows = [
        (rng.choice([None, *range(60)]), "\n".join(rng.choices(line_pool, k=6)))
        for _ in range(80)
    ]
    # Include a line with many occurrences but a low document frequency.
    rows += [(doc_id, f"{FOOTER}!\n" * 700) for doc_id in range(100, 104)] + [
        (99, f"{FOOTER}\nx\n" * 2000),
        *EDGE_CASE_ROWS,
    ]
    documents_df = with_clashing_columns(make_documents_df(spark, rows))
    bitmaps_df = build_keep_bitmaps(documents_df)
    expected = list(reference_line_dedup(rows))
    assert to_multiset(get_deduplicated_texts(documents_df, bitmaps_df)) == to_multiset(
        expected
    )

    deduped_df = apply_bitmaps(documents_df, bitmaps_df)
    assert deduped_df.dtypes == documents_df.dtypes
    texts = [
        (doc_id, deduped if n_dropped else text)
        for (doc_id, text), (*_, n_dropped, deduped) in zip(rows, expected)
    ]
    assert to_multiset(deduped_df) == to_multiset(
        with_clashing_columns(make_documents_df(spark, texts))
    )


def test_empty_input(spark):
    empty_df = make_documents_df(spark, [])
    assert get_deduplicated_texts(empty_df, build_keep_bitmaps(empty_df)).isEmpty()


def test_query_matches_sql_with_one_range_shuffle_and_no_python_udfs(
    spark, larger_data_dir, monkeypatch
):
    plans, original_stage = [], workspace.stage

    def record_plan_and_stage(df):
        plans.append(physical_plan(df))
        return original_stage(df)

    for module in (workspace, line_dedup):
        monkeypatch.setattr(module, "stage", record_plan_and_stage)
    result_df = queries.deduplicated_lines(spark, larger_data_dir)
    assert_same_rows(
        result_df, run_sql(queries.DEDUPLICATED_LINES_SQL, larger_data_dir)
    )
    assert not any(
        node in plan
        for plan in [*plans, physical_plan(result_df)]
        for node in ("Python", "Arrow", "RDD")
    )
    (window_plan,) = [plan for plan in plans if "Window" in plan]
    assert "rangepartitioning" in window_plan and "hashpartitioning" not in window_plan
