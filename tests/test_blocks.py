"""Tests for windows across block boundaries, row numbering and duplicate handling against Python references."""

import random
from collections import Counter

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from fieldmeter.operators import copies
from fieldmeter.operators.blocks import BLOCK, Blocks
from fieldmeter.operators.ordering import sort_rows, add_positions_from_files
from fieldmeter.sources.parquet import write_parquet
from fieldmeter.workspace import create_local_df
from tests.support import to_multiset

SCHEMA = "name string, place bigint, term bigint"


@pytest.fixture(scope="module")
def rows():
    """Return skewed rows with a hot key, a hot null key and small groups. About a third tie on ``place``."""
    rng = random.Random(1)
    names = rng.choices(["hot", None, "a", "b", "c"], [30, 15, 1, 1, 1], k=900)
    return [
        (name, rng.choice([500, rng.randrange(1000), rng.randrange(1000)]), i)
        for i, name in enumerate(names)
    ]


def test_small_groups_are_not_split(spark, rows):
    assert (
        Blocks.plan(create_local_df(spark, rows, SCHEMA), ["name"], ["place"]).cuts
        is None
    )


def test_lookback_crosses_block_boundaries_and_block_size_is_bounded(
    spark, rows, small_blocks
):
    df = create_local_df(spark, rows, SCHEMA)
    blocks = Blocks.plan(df, ["name"], ["place", "term"], lookback=6)
    actual = blocks.with_lookback(
        df, lambda w: {"recent": F.sum("term").over(w.rowsBetween(-6, 0))}
    ).collect()

    expected = {}
    for name in {row[0] for row in rows}:
        terms = [term for _, term in sorted(row[1:] for row in rows if row[0] == name)]
        expected |= {
            term: sum(terms[max(0, index - 6) : index + 1])
            for index, term in enumerate(terms)
        }
    assert len(actual) == len(rows)
    assert {row.term: row.recent for row in actual} == expected
    assert (
        max(Counter((row.name, row[BLOCK]) for row in actual).values()) < len(rows) / 6
    )


@pytest.mark.parametrize(("run_length", "stay_whole"), [(20, True), (1000, False)])
def test_runs_are_split_only_when_larger_than_block_size(
    spark, monkeypatch, run_length, stay_whole
):
    monkeypatch.setattr("fieldmeter.operators.blocks.MIN_BLOCK_ROWS", 300)
    df = create_local_df(
        spark, [(None, term // run_length, term) for term in range(3000)], SCHEMA
    )
    blocks = Blocks.plan(df, ["name"], ["place", "term"], lookback=6, whole_runs=True)
    actual = blocks.with_lookback(
        df, lambda w: {"recent": F.sum("term").over(w.rowsBetween(-6, 0))}
    ).collect()

    assert sorted(row.recent for row in actual) == [
        sum(range(max(0, term - 6), term + 1)) for term in range(3000)
    ]
    assert max(Counter(row[BLOCK] for row in actual).values()) < 3000 / 6
    n_segments = len({(row.place, row[BLOCK]) for row in actual})
    assert blocks.cuts.whole_runs == (n_segments == 3000 // run_length) == stay_whole


@pytest.mark.parametrize("cut", [False, True])
def test_running_sums_with_heavy_ties(spark, rows, request, cut):
    if cut:
        request.getfixturevalue("small_blocks")
    df = create_local_df(spark, rows, SCHEMA)
    blocks = Blocks.plan(df, ["name"], ["place"])
    assert (blocks.cuts is not None) == cut
    result_df = blocks.with_running_sums(
        df, {"so_far": F.col("term")}, {"to_come": F.col("term")}
    )

    def reference_sums(name, sort_key):
        group = [row for row in rows if row[0] == name]
        return sum(row[2] for row in group if row[1] <= sort_key), sum(
            row[2] for row in group if row[1] > sort_key
        )

    assert to_multiset(result_df) == to_multiset(
        [(*row, *reference_sums(*row[:2])) for row in rows]
    )


def test_row_numbers_span_files_and_duplicates_are_distributed(spark, rows, tmp_path):
    skewed_rows = [row[:2] for row in rows] + [("hot", 500)] * 2000
    random.Random(2).shuffle(skewed_rows)
    df = create_local_df(spark, skewed_rows, "name string, place bigint").repartition(8)
    numbered_df = add_positions_from_files(
        write_parquet(sort_rows(df, ["name", "place"]), str(tmp_path)), ["name"]
    )

    expected = []
    for name in {row[0] for row in skewed_rows}:
        sort_keys = sorted(
            sort_key for row_name, sort_key in skewed_rows if row_name == name
        )
        expected += [
            (name, sort_key, position)
            for position, sort_key in enumerate(sort_keys, start=1)
        ]
    assert to_multiset(numbered_df) == to_multiset(expected)

    rows_by_file = [
        pq.read_table(path).to_pylist() for path in sorted(tmp_path.glob("part-*"))
    ]
    keys_in_file_order = [
        (row["name"] or "", row["place"])
        for file_rows in rows_by_file
        for row in file_rows
    ]
    assert keys_in_file_order == sorted(keys_in_file_order)
    assert max(map(len, rows_by_file)) < 2000


def test_collapse_and_expand_duplicates_round_trip(spark, monkeypatch):
    monkeypatch.setattr(copies, "_CHUNK", 7)
    counts = {"once": 1, None: 7, "often": 100}
    df = create_local_df(
        spark,
        [[name] for name, count in counts.items() for _ in range(count)],
        "`odd.name` string",
    )
    expanded_df = copies.expand_duplicates(copies.collapse_duplicates(df), "copy")
    assert to_multiset(expanded_df) == to_multiset(
        [(name, index + 1) for name, count in counts.items() for index in range(count)]
    )
