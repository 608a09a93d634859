"""Tests for SimHash fingerprints, near-duplicate pairs and connected components against brute-force references."""

import random
from itertools import combinations

import pyarrow.parquet as pq
import pytest
import xxhash

from fieldmeter.llm import components, queries, simhash
from fieldmeter.llm.simhash import SimHash, find_near_duplicate_pairs
from fieldmeter.workspace import create_local_df
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    split_ascii_words,
    make_documents_df,
    generate_text,
    table_rows,
    with_clashing_columns,
)
from tests.support import to_multiset


def signed(number):
    return number - (number >> 63 << 64)


def reference_simhash(text, width=3):
    words = split_ascii_words(text, lower=True)
    shingles = [
        words[start : start + width]
        for start in range(max(len(words) - width + 1, bool(words)))
    ]
    hashes = [xxhash.xxh64_intdigest(b" ".join(shingle), 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def reference_connected_components(nodes, edges):
    groups = {node: {node} for node in nodes}
    for src, dst in edges:
        merged = groups[src] | groups[dst]
        groups.update(dict.fromkeys(merged, merged))
    return {node: min(group) for node, group in groups.items()}


def test_query_matches_brute_force(spark, data_dir, tmp_path):
    words = generate_text(900, seed=1).split()
    rows = table_rows(data_dir, "documents") + [
        (2000 - n, " ".join(words[:n])) for n in range(800, 900, 2)
    ]
    pq.write_table(
        make_documents_df(spark, rows).toArrow(), tmp_path / "documents.parquet"
    )
    fingerprints = {doc_id: reference_simhash(text) for doc_id, text in rows}
    edges = [
        pair
        for pair in combinations(fingerprints, 2)
        if (fingerprints[pair[0]] ^ fingerprints[pair[1]]).bit_count() <= 2
    ]
    assert any(fingerprints[src] != fingerprints[dst] for src, dst in edges)
    component_ids = reference_connected_components(fingerprints, edges)
    expected = [
        (doc_id, f"{value:016x}", component_ids[doc_id])
        for doc_id, value in fingerprints.items()
    ]
    assert to_multiset(
        queries.near_duplicate_groups(spark, str(tmp_path))
    ) == to_multiset(expected)


@pytest.mark.parametrize(
    ("max_bucket", "claimed_rows", "distance"),
    [(1024, 1, 2), (40, 1, 2), (1024, 10**11, 3)],
)
def test_finds_all_pairs_with_oversized_buckets_or_more_blocks(
    spark, monkeypatch, max_bucket, claimed_rows, distance
):
    monkeypatch.setattr(simhash, "MAX_BUCKET", max_bucket)
    rng = random.Random(1)
    fingerprints = {0, 2**64 - 1}
    while len(fingerprints) < 300:
        fingerprints.add(
            rng.choice(sorted(fingerprints)[:40])
            ^ 1 << rng.randrange(64)
            ^ 1 << rng.choice([0, 1, 2, 63])
        )
    df = create_local_df(
        spark, [[signed(value)] for value in fingerprints], "fingerprint long"
    )
    similar_pairs = (
        pair
        for pair in combinations(fingerprints, 2)
        if (pair[0] ^ pair[1]).bit_count() <= distance
    )
    expected = {tuple(sorted(map(signed, pair))) for pair in similar_pairs}
    assert (
        set(to_multiset(find_near_duplicate_pairs(df, claimed_rows, distance)))
        == expected
    )


def test_connected_components_of_path_and_star_graphs_across_partitions(
    spark, as_if_large, monkeypatch
):
    monkeypatch.setattr(components, "PAIRS_PER_TASK", 150)
    path = random.Random(2).sample(range(-100, 100), 200)
    edges = [
        *zip(path, path[1:]),
        *((700, leaf) for leaf in range(500, 700)),
        (900, 901),
        (901, 900),
        (950, 950),
    ]
    result_df = components.connected_components(
        create_local_df(spark, edges, "a long, b long").repartition(4)
    )
    expected = reference_connected_components(
        {node for edge in edges for node in edge}, edges
    )
    assert to_multiset(result_df) == to_multiset(
        [pair for pair in expected.items() if pair[0] != pair[1]]
    )


def test_assigns_group_to_every_edge_case_row(spark, at_any_scale):
    groups_df = SimHash().groups(
        with_clashing_columns(make_documents_df(spark, EDGE_CASE_ROWS))
    )
    expected = [
        (
            doc_id,
            signed(reference_simhash(text)),
            doc_id if split_ascii_words(text) else 1,
        )
        for doc_id, text in EDGE_CASE_ROWS
    ]
    assert to_multiset(
        groups_df.select("doc_id", "fingerprint", "component_id")
    ) == to_multiset(expected)


def test_deduplicate_keeps_one_row_per_group(spark):
    original = generate_text(5000, seed=9)
    near_duplicates = [
        (doc_id, f"{original.upper().replace('É', 'é')} word{doc_id}")
        for doc_id in range(20, 30)
    ]
    documents_df = with_clashing_columns(
        make_documents_df(spark, [*EDGE_CASE_ROWS, (30, original), *near_duplicates])
    )
    expected = [
        row for row in dict.fromkeys(EDGE_CASE_ROWS) if split_ascii_words(row[1])
    ] + [(1, None), near_duplicates[0]]
    assert to_multiset(SimHash().deduplicate(documents_df)) == to_multiset(
        with_clashing_columns(make_documents_df(spark, expected))
    )


def test_handles_empty_input_and_rejects_invalid_distance(spark):
    assert SimHash().deduplicate(make_documents_df(spark, [])).isEmpty()
    with pytest.raises(ValueError, match="distance"):
        SimHash(max_distance=64)
