"""Tests for array helpers, sampling, skew-safe joins and model averaging."""

import numpy as np
import pyarrow as pa
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from fieldmeter.llm import joins
from fieldmeter.llm.arrays import Words, to_list_array, slice_by_bytes, xxh64
from fieldmeter.llm.documents import bounded_sample
from fieldmeter.llm.tasks import average_weights, map_texts, serialize_weights
from fieldmeter.session import session_options
from fieldmeter.workspace import create_local_df
from tests.llm.corpus import split_ascii_words, make_documents_df
from tests.support import to_multiset, physical_plan


@given(
    st.lists(st.text("aé😀 \t\n\r\x0b\x0c\x1c ", max_size=8), min_size=1, max_size=6),
    st.integers(1, 20),
)
def test_slices_respect_byte_limit_and_words_match_reference(texts, max_bytes):
    slices = list(slice_by_bytes([pa.array(texts)], max_bytes))
    assert all(
        len(chunk) == 1 or len("".join(chunk.to_pylist()).encode()) <= max_bytes
        for chunk in slices
    )
    actual = [
        row
        for words in map(Words.split, slices)
        for row in to_list_array(words.values, words.offsets).to_pylist()
    ]
    assert actual == [
        [word.decode() for word in split_ascii_words(text)] for text in texts
    ]


def test_xxh64_matches_spark_and_invalid_utf8_is_replaced(spark):
    # Synthetic input: the second value is deliberately invalid UTF-8.
    texts_df = create_local_df(
        spark, [["é a".encode()], [b"a\xff"]], "text binary"
    ).select(F.col("text").cast("string"))
    hash_col = map_texts(
        spark, lambda batch: pa.array(xxh64(batch).view(np.int64)), "long"
    )
    expected_df = make_documents_df(spark, [(1, "é a"), (2, "a�")]).select(
        F.xxhash64("text")
    )
    assert to_multiset(texts_df.select(hash_col)) == to_multiset(expected_df)


def test_sample_is_bounded_and_independent_of_partitioning(spark):
    df = spark.range(5000)
    sample = to_multiset(bounded_sample(df, 50, seed=1))
    assert sample.total() == 50
    assert sample == to_multiset(bounded_sample(df.repartition(7), 50, seed=1))
    assert bounded_sample(df.limit(9), 50, seed=1).count() == 9


def test_salted_join_splits_skewed_key_and_matches_regular_join(spark):
    df = spark.range(6000).select(
        "id", F.when(F.col("id") % 2 == 0, -1).otherwise(F.col("id") % 500).alias("key")
    )
    lookup_df = spark.range(-1, 400).select(
        F.col("id").alias("key"), (F.col("id") * 2).alias("double")
    )
    skewed_keys_df = joins.find_skewed_keys(df, "key", 6000)
    assert [row.key for row in skewed_keys_df.collect()] == [-1]
    assert (
        max(
            to_multiset(
                joins.add_salt(df, "key", skewed_keys_df, "id").select("key", "slice")
            ).values()
        )
        < 1200
    )
    for how in ("inner", "left"):
        joined_df = joins.salted_join(
            df, lookup_df, "key", n_rows=6000, spread_by="id", how=how
        )
        assert to_multiset(joined_df) == to_multiset(df.join(lookup_df, "key", how))


def test_lookup_is_broadcast_only_within_size_limit(
    spark, without_automatic_broadcasts, monkeypatch
):
    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", 10 * joins.ROW_BYTES)
    for n_rows, is_broadcast in ((10, True), (11, False)):
        joined_df = spark.range(99).join(joins.stage_lookup(spark.range(n_rows)), "id")
        assert ("Broadcast" in physical_plan(joined_df)) == is_broadcast


def test_weighted_model_average_is_independent_of_partitioning(spark):
    batches = [
        serialize_weights(np.float32([1, -8]), 0.1),
        serialize_weights(np.float32([5, 0.1]), 0.3),
    ]
    models_df = spark.createDataFrame(pa.Table.from_batches(batches))
    mean = average_weights(models_df)
    np.testing.assert_allclose(mean, [4, -1.925], rtol=1e-6)
    with session_options(spark, {"spark.sql.shuffle.partitions": "300"}):
        assert average_weights(models_df).tobytes() == mean.tobytes()
    assert average_weights(models_df.limit(0)) is None
