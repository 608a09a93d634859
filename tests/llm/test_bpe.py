"""Tests for byte-level BPE: parity with tiktoken and lossless round trips."""

import os
import sys
from base64 import b64decode
from hashlib import sha256
from pathlib import Path

import pyarrow as pa
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from fieldmeter.llm import bpe, queries
from fieldmeter.llm.bpe import Tokenizer, decode_documents, encode_documents
from fieldmeter.llm.perfect_hash import PerfectHash
from fieldmeter.llm.pre_tokens import SPLIT_PATTERN
from fieldmeter.workspace import create_local_df
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    make_documents_df,
    generate_text,
    table_rows,
    with_clashing_columns,
)
from tests.support import to_multiset, physical_plan


@pytest.fixture(scope="module")
def ranks():
    lines = (
        Path(os.environ["TOKENIZER_DIR"], bpe.DEFAULT_RANK_FILE)
        .read_bytes()
        .splitlines()
    )
    return {b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


@pytest.fixture(scope="module")
def tokenizer(ranks):
    return Tokenizer(ranks)


@pytest.fixture(scope="module")
def expected_ids(ranks):
    return tiktoken.Encoding(
        "own", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    ).encode_ordinary


@given(st.lists(st.binary(max_size=4), min_size=1, max_size=60, unique=True))
def test_hash_is_minimal_and_perfect(keys):
    table = PerfectHash(pa.array(keys, pa.binary()))
    assert sorted(table.slots(pa.array(keys, pa.binary()))) == list(range(len(keys)))
    assert table.find(pa.array([*keys, b"no key"], pa.binary())).tolist() == [
        *range(len(keys)),
        -1,
    ]


@settings(max_examples=300)
@given(st.lists(st.text() | st.text("aA's tll1 \n\r\t\x1c\x85 é."), max_size=4))
def test_encoding_matches_tiktoken_and_round_trips(tokenizer, expected_ids, texts):
    ids = tokenizer.encode(pa.array(texts, pa.string()))
    assert ids.to_pylist() == [expected_ids(text) for text in texts]
    assert tokenizer.decode(ids).to_pylist() == [text.encode() for text in texts]


def test_pre_tokenization_matches_tiktoken_for_every_code_point(
    tokenizer, expected_ids
):
    # A character's class (letter, digit, whitespace or symbol) determines whether the apostrophe in "'s" attaches to it.
    code_points = [cp for cp in range(sys.maxunicode + 1) if not 0xD800 <= cp <= 0xDFFF]
    texts = [
        "'s\n\n".join(map(chr, code_points[start : start + 64])) + "'s"
        for start in range(0, len(code_points), 64)
    ]
    actual = tokenizer.encode(pa.array(texts)).to_pylist()
    assert [
        hex(ord(text[0]))
        for text, ids in zip(texts, actual)
        if ids != expected_ids(text)
    ] == []


def test_encodes_long_pre_token_and_bounds_cache_size(ranks, expected_ids, monkeypatch):
    monkeypatch.setattr(bpe, "MAX_REMEMBERED", 10)
    tokenizer = Tokenizer(ranks)
    for text in ("ab" * 20_000, generate_text(500, seed=1), generate_text(500, seed=2)):
        assert tokenizer.encode(pa.array([text])).to_pylist() == [expected_ids(text)]
        assert len(tokenizer._remembered) <= 10


def test_matches_whole_token_unreachable_by_merges():
    single_bytes = {bytes([byte]): byte for byte in range(256)}
    assert Tokenizer(single_bytes | {b"abc": 300}).encode(
        pa.array(["abc", "abcd"])
    ).to_pylist() == [[300], [*b"abcd"]]
    with pytest.raises(ValueError, match="every single byte"):
        Tokenizer({b"a": 0})


def test_edge_case_rows_round_trip_without_shuffle(spark, tokenizer):
    encoded_df = encode_documents(
        with_clashing_columns(make_documents_df(spark, EDGE_CASE_ROWS)), tokenizer
    )
    assert "Exchange" not in physical_plan(encoded_df)
    decoded_df = decode_documents(encoded_df, tokenizer).select("doc_id", "text")
    assert to_multiset(decoded_df) == to_multiset(
        [(doc_id, text or "") for doc_id, text in EDGE_CASE_ROWS]
    )
    assert encode_documents(make_documents_df(spark, []), tokenizer).isEmpty()


def test_decodes_invalid_ids_to_null_and_partial_utf8_to_replacement_char(
    spark, tokenizer, ranks
):
    id_lists = [None, [1, None], [-1], [10**6], [], [ranks[b"\xc3"]]]
    encoded_df = create_local_df(
        spark, list(enumerate(id_lists)), "doc_id long, ids array<int>"
    )
    decoded_df = decode_documents(encoded_df.coalesce(1), tokenizer)
    assert [row.text for row in sorted(decoded_df.collect())] == [
        None,
        None,
        None,
        None,
        "",
        "�",
    ]


def test_query_reports_encoded_and_decoded_digests(spark, data_dir, expected_ids):
    def digest(text):
        return sha256(text.encode()).hexdigest()

    rows = [
        (doc_id, text, expected_ids(text))
        for doc_id, text in table_rows(data_dir, "documents")
    ]
    expected = [
        (doc_id, len(ids), digest(" ".join(map(str, ids))), digest(text))
        for doc_id, text, ids in rows
    ]
    assert to_multiset(queries.token_round_trip(spark, data_dir)) == to_multiset(
        expected
    )
