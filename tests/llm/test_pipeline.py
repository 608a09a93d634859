"""Tests for the corpus pipeline, using synthetic documents that exercise each stage."""

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from fieldmeter.llm.bpe import Tokenizer, decode_documents
from fieldmeter.queries.tables import read_table
from fieldmeter.workspace import stage
from tests.llm.corpus import generate_text
from tests.support import to_multiset

FOOTER = "\nSubscribe to our newsletter for more news"
BENCHMARK_TEXT = generate_text(30, seed=500, line_words=30)
CLEAN_DOCUMENTS = {doc_id: generate_text(80, seed=doc_id) for doc_id in range(40)}


def write_corpus(directory, rows, labels, benchmark_texts):
    ids, texts = ([row[index] for row in rows] for index in (0, 1))
    document_columns = {
        "doc_id": pa.array(ids, pa.int64()),
        "text": pa.array(texts, pa.string()),
        "n_chars": pa.array([text and len(text) or None for text in texts], pa.int64()),
        "facts": pa.nulls(len(rows), pa.string()),
    }
    pq.write_table(pa.table(document_columns), directory / "documents.parquet")
    label_columns = {
        "doc_id": pa.array(list(labels), pa.int64()),
        "quality": pa.array(labels.values(), pa.int32()),
    }
    pq.write_table(pa.table(label_columns), directory / "labels.parquet")
    benchmark_columns = {
        "item_id": pa.array(range(len(benchmark_texts)), pa.int64()),
        "text": pa.array(benchmark_texts, pa.string()),
    }
    pq.write_table(pa.table(benchmark_columns), directory / "benchmark.parquet")
    return str(directory)


@pytest.fixture
def corpus_dir(tmp_path):
    low_quality = {
        doc_id: generate_text(80, seed=doc_id).replace(" ", "### ")
        for doc_id in range(100, 120)
    }
    with_footer = {
        doc_id: generate_text(80, seed=doc_id) + FOOTER for doc_id in range(200, 205)
    }
    original = generate_text(4000, seed=300, line_words=4000)
    near_duplicates = {300: original, 301: original + " more", 302: original}
    rows = [
        *(CLEAN_DOCUMENTS | low_quality | with_footer | near_duplicates).items(),
        (0, CLEAN_DOCUMENTS[0]),
        (150, None),
        (151, ""),
        (152, "too short"),
    ]
    rows += [
        (400, f"{generate_text(80, seed=400)} {BENCHMARK_TEXT}"),
        (None, generate_text(80, seed=401)),
    ]
    return write_corpus(
        tmp_path,
        rows,
        dict.fromkeys(range(30), 1) | dict.fromkeys(range(100, 115), 0),
        [BENCHMARK_TEXT],
    )


def test_each_stage_removes_only_expected_documents(spark, corpus_dir):
    documents_df = read_table(spark, corpus_dir, "documents")
    removed_by_stage = []
    for _, transform in corpus_pipeline.STAGES[:-1]:
        output_df = stage(transform(spark, documents_df, corpus_dir))
        assert output_df.dtypes == documents_df.dtypes
        removed_ids = to_multiset(documents_df.select("doc_id")) - to_multiset(
            output_df.select("doc_id")
        )
        removed_by_stage.append(sorted(doc_id for (doc_id,) in removed_ids.elements()))
        documents_df = output_df
    assert removed_by_stage == [
        [*range(100, 120), 150, 151, 152],
        [],
        [0, 301, 302],
        [400],
    ]
    rows = documents_df.collect()
    assert [row.doc_id for row in rows if row.text.endswith(FOOTER)] == [204]
    assert all(row.n_chars == len(row.text) for row in rows)

    decoded_df = decode_documents(
        corpus_pipeline.run(spark, corpus_dir), Tokenizer.load(spark)
    )
    assert to_multiset(decoded_df.select("doc_id", "text")) == to_multiset(
        documents_df.select("doc_id", "text")
    )


def test_handles_empty_corpus(spark, tmp_path):
    result_df = corpus_pipeline.run(spark, write_corpus(tmp_path, [], {}, []))
    assert result_df.columns == ["doc_id", "n_tokens", "ids"]
    assert result_df.isEmpty()
