"""Convert raw documents to token IDs: quality filtering, deduplication, decontamination and tokenization.

Each stage takes a SparkSession, the previous stage's output, and the directory containing the
``documents``, ``labels`` and ``benchmark`` tables. Every stage but the last preserves its input columns.
Null text is treated as empty, other nulls and extra columns pass through, and empty input yields empty output.

    spark-submit corpus_pipeline.py TABLES_FOLDER OUTPUT_FOLDER
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldmeter.llm import line_dedup
from fieldmeter.llm.bpe import Tokenizer, encode_documents
from fieldmeter.llm.decontamination import Decontaminator
from fieldmeter.llm.quality import QualityModel
from fieldmeter.llm.simhash import SimHash
from fieldmeter.queries.tables import read_table
from fieldmeter.session import build_session
from fieldmeter.workspace import stage


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are too short, too repetitive or rejected by a model trained on the labelled documents."""
    return QualityModel.fit(
        read_table(spark, sf_dir, "documents"), read_table(spark, sf_dir, "labels")
    ).keep_good(docs)


def drop_shared_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate frequent lines across documents and recompute ``n_chars`` if present. No documents are dropped."""
    deduped_df = line_dedup.apply_bitmaps(docs, line_dedup.build_keep_bitmaps(docs))
    if "n_chars" not in docs.columns:
        return deduped_df
    return deduped_df.withColumn(
        "n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove near-duplicate documents using SimHash, keeping one row with the lowest ID per cluster."""
    return SimHash(shingle_words=3, max_distance=2).deduplicate(docs)


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain at least half of a benchmark item."""
    return Decontaminator().clean(docs, read_table(spark, sf_dir, "benchmark"))


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize documents into ``doc_id, n_tokens, ids`` using the byte-level BPE vocabulary in ``$TOKENIZER_DIR``."""
    return encode_documents(docs, Tokenizer.load(spark))


STAGES = [
    ("quality_rules", filter_quality),
    ("line_dedup", drop_shared_lines),
    ("simhash_near_dedup", drop_near_duplicates),
    ("benchmark_decontamination", drop_benchmark_leaks),
    ("byte_level_bpe", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing each stage's output as Parquet."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage_fn in STAGES:
        docs = stage(stage_fn(spark, docs, sf_dir))
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "tables",
        help="folder with documents.parquet, labels.parquet and benchmark.parquet",
    )
    parser.add_argument("output", help="new folder for the token ids")
    arguments = parser.parse_args()
    run(build_session(), arguments.tables).write.parquet(arguments.output)
