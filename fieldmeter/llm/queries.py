"""Queries that run the corpus operators with production settings on a directory of tables.

Each query takes a SparkSession and the data directory. It reads ``documents (doc_id, text)``, ``labels (doc_id,
quality)``, ``benchmark (item_id, text)`` or ``pages (page_id, url, html)``, and returns large outputs
as SHA-256 digests. The ``*_SQL`` constants are the equivalent DuckDB queries.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldmeter.llm import line_dedup
from fieldmeter.llm.bpe import Tokenizer, encode_documents
from fieldmeter.llm.decontamination import Decontaminator
from fieldmeter.llm.language_model import LanguageModel, in_fold
from fieldmeter.llm.licenses import default_catalog, scan_licenses
from fieldmeter.llm.pii import detect_pii, fit_tagger
from fieldmeter.llm.pii_patterns import PATTERN_KINDS
from fieldmeter.llm.quality import QualityModel
from fieldmeter.llm.simhash import SimHash
from fieldmeter.llm.warc import Archive
from fieldmeter.queries.tables import read_table
from fieldmeter.workspace import scratch_folder


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each document contains at least half of a benchmark item, in any order."""
    return Decontaminator().report(
        read_table(spark, data_dir, "documents"),
        read_table(spark, data_dir, "benchmark"),
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's log10 probability under a model trained on six of seven corpus folds."""
    documents = read_table(spark, data_dir, "documents")
    is_holdout = in_fold(n_folds=7, fold=2)
    model = LanguageModel.fit(documents.filter(~is_holdout))
    return model.score(documents).select(
        "doc_id",
        is_holdout.alias("held_out"),
        "n_tokens",
        "n_known",
        F.lit(model.n_tokens).cast("long").alias("train_tokens"),
        "base_score",
        "score",
        "perplexity",
    )


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate long lines that occur in at least five documents, keeping each in only one document."""
    documents = read_table(spark, data_dir, "documents")
    deduplicated = line_dedup.get_deduplicated_texts(
        documents, line_dedup.build_keep_bitmaps(documents)
    )
    return deduplicated.select(
        "doc_id", "n_lines", "n_dropped", F.sha2("kept_text", 256).alias("kept_sha256")
    )


DEDUPLICATED_LINES_SQL = r"""
WITH split AS (SELECT doc_id, string_split(coalesce(text, ''), chr(10)) AS lines FROM documents),
lines AS (SELECT doc_id, unnest(lines) AS line, generate_subscripts(lines, 1) AS place FROM split),
keyed AS (
    SELECT *, translate(regexp_replace(line, '^[\x20\x09-\x0D]+|[\x20\x09-\x0D]+$', '', 'g'),
                        'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS line_key
    FROM lines),
widespread AS (
    SELECT line_key, max(doc_id) AS keeper FROM keyed WHERE length(line_key) >= 40
    GROUP BY line_key HAVING count(DISTINCT doc_id) >= 5),
judged AS (SELECT *, coalesce(keeper <> doc_id, false) AS dropped FROM keyed LEFT JOIN widespread USING (line_key))
SELECT doc_id, count(*) AS n_lines, count(*) FILTER (dropped) AS n_dropped,
       sha256(coalesce(string_agg(line, chr(10) ORDER BY place) FILTER (NOT dropped), '')) AS kept_sha256
FROM judged GROUP BY doc_id
"""


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to a content-addressed WARC archive, then read the records back and return their metadata."""
    archive = Archive(spark, scratch_folder(spark, "archive"))
    archive.store_pages(read_table(spark, data_dir, "pages"))
    return archive.records().select(
        "page_id",
        "payload_bytes",
        "payload_digest",
        "record_type",
        "refers_to",
        F.sha2("record", 256).alias("record_sha256"),
    )


ARCHIVED_PAGES_SQL = """
WITH payloads AS (SELECT page_id, coalesce(html, '') AS html FROM pages),
ranked AS (
    SELECT *, CASE WHEN strlen(html) >= 100 THEN min(page_id) OVER (PARTITION BY html) END AS first_id FROM payloads)
SELECT page_id, strlen(html) AS payload_bytes, sha256(html) AS payload_digest,
       CASE WHEN first_id < page_id THEN 'revisit' ELSE 'response' END AS record_type,
       nullif(first_id, page_id) AS refers_to
FROM ranked
"""


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's PII spans as "kind:start:end", with counts and a digest of the pattern matches."""
    documents = read_table(spark, data_dir, "documents")
    pattern_spans = F.filter("spans", lambda span: span["by_pattern"])

    def count_spans(kind: str) -> Column:
        return (
            F.size(F.filter(pattern_spans, lambda span: span["kind"] == kind))
            .cast("long")
            .alias(f"n_{kind}")
        )

    def format_spans(spans: Column) -> Column:
        formatted = F.transform(
            spans,
            lambda span: F.concat_ws(":", span["kind"], span["start"], span["end"]),
        )
        return F.array_join(formatted, ",")

    return detect_pii(documents, fit_tagger(documents)).select(
        "doc_id",
        *map(count_spans, PATTERN_KINDS),
        F.sha2(format_spans(pattern_spans), 256).alias("base_sha256"),
        format_spans(F.col("spans")).alias("spans"),
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and the smallest id in its near-duplicate group."""
    groups = SimHash().groups(read_table(spark, data_dir, "documents"))
    return groups.select(
        "doc_id",
        F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"),
        "component_id",
    )


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the comma-separated ids of the licences each document matches or declares, or null if none."""
    licenses = scan_licenses(
        read_table(spark, data_dir, "documents"), default_catalog(spark)
    )
    return licenses.withColumn(
        "license_ids", F.nullif(F.array_join("license_ids", ","), F.lit(""))
    )


def token_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode each document with the byte-level vocabulary in ``$TOKENIZER_DIR``, and decode it again."""
    encoded = encode_documents(
        read_table(spark, data_dir, "documents"),
        Tokenizer.load(spark),
        with_decoded=True,
    )
    return encoded.select(
        "doc_id",
        "n_tokens",
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias(
            "ids_sha256"
        ),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality statistics and whether it passes the rules and a model trained on the labels."""
    documents = read_table(spark, data_dir, "documents")
    return QualityModel.fit(documents, read_table(spark, data_dir, "labels")).assess(
        documents
    )
