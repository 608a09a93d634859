"""License detection by hashing canonicalized text, using only DataFrame functions.

Canonicalization ignores what the SPDX matching guidelines treat as insignificant: case, whitespace,
punctuation, comment markers, list markers, copyright lines and spelling variants. Digests are
joined against a catalog, so a match always covers an entire text, paragraph or line, and changing
one word makes it a different license. Only digests are shuffled.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldmeter.filesystem import escape_glob
from fieldmeter.llm.documents import DOCUMENT_KEY, document_key_columns, sanitize_text
from fieldmeter.llm.joins import stage_lookup
from fieldmeter.llm.license_catalog import iter_license_texts
from fieldmeter.workspace import create_local_df

# Maps spelling variants to their canonical form. Entries are stems with spaces removed.
EQUIVALENT_SPELLINGS = {
    "acknowledgement": "acknowledgment",
    "analogue": "analog",
    "authoris": "authoriz",
    "behaviour": "behavior",
    "catalogue": "catalog",
    "centre": "center",
    "copyrightowner": "copyrightholder",
    "favour": "favor",
    "fulfill": "fulfil",
    "https": "http",
    "judgement": "judgment",
    "labour": "labor",
    "licenc": "licens",
    "offence": "offense",
    "organis": "organiz",
    "programme": "program",
    "recognis": "recogniz",
    "utilis": "utiliz",
    "whilst": "while",
}

# Match granularities, from widest to narrowest.
SCOPES = ("text", "paragraph", "line")

# Match a copyright notice (to the end of the line) or a list marker, after any comment markers.
# "copyright" alone is not a notice, since line wrapping can put "copyright holder" at the start of a line.
_NON_ALPHANUMERIC = r"[^\p{L}\p{N}\n]{0,80}"
_HOLDERS = r"[^\n]*?(?=all rights reserved|\n|\z)"
_COPYRIGHT = (
    r"(?:copyright:?\h*+(?:\(c\)|©|[0-9]{4}|[\[<{])|©|\(c\)\h*+[0-9]{4})" + _HOLDERS
)
_LIST_MARKER = r"(?:[0-9]{1,2}[.)]|[a-z]\)|[ivx]{2,4}\))(?=\h)"
_LINE_OPENING = rf"\n{_NON_ALPHANUMERIC}?(?:{_COPYRIGHT}|{_LIST_MARKER})"

# Line wrapping cannot put "copyright" at the start of a paragraph, so there it is a notice unless it begins a legal term.
_UNDATED_COPYRIGHT = rf"(\A\n|\n{_NON_ALPHANUMERIC}+\n){_NON_ALPHANUMERIC}+copyright:?\h++(?!(?:holder|owner|notice|law|and)s?\b){_HOLDERS}"


def default_catalog(spark: SparkSession) -> DataFrame:
    """Return the built-in licenses and notices as ``license_id, text``."""
    return create_local_df(
        spark, list(iter_license_texts()), "license_id string, text string"
    )


def read_catalog(spark: SparkSession, directory: str) -> DataFrame:
    """Read a catalog from a directory with one file per license, named ``<license_id>`` or ``<license_id>.txt``."""
    files_df = spark.read.text(escape_glob(directory), wholetext=True)
    license_id = F.regexp_replace("_metadata.file_name", r"\.txt$", "")
    return files_df.select(license_id.alias("license_id"), F.col("value").alias("text"))


def canonical_digest(text: Column) -> Column:
    """Return the SHA-256 hex digest of the text's canonical form, or null if that form is empty."""
    return _hash_normalized_text(_normalize_lines(text))


def scan_licenses(documents: DataFrame, catalog: DataFrame) -> DataFrame:
    """Return one row per distinct document: ``doc_id, canonical_sha256, scope, license_ids``.

    ``license_ids`` is the sorted list of licenses matching the entire document, falling back to those
    matching any of its paragraphs or lines. ``scope`` is the widest scope that matched, or null.
    A text whose canonical form is empty has a null digest and matches nothing.
    Catalog rows with a null id or an empty canonical form are ignored.
    """
    lookup_df = catalog.select(
        canonical_digest(sanitize_text()).alias("digest"), "license_id"
    ).dropna()
    lookup_df = lookup_df.groupBy("digest").agg(
        F.collect_set("license_id").alias("ids")
    )
    lookup_df = stage_lookup(
        lookup_df, F.octet_length(F.concat_ws("", "digest", "ids"))
    )

    normalized_df = documents.select(
        *document_key_columns(),
        F.explode(F.array(_normalize_lines(sanitize_text()))).alias("bare"),
    )
    paragraphs = F.when(F.contains("bare", F.lit("\n\n")), F.split("bare", "\n\n"))
    scopes_df = normalized_df.select(
        *DOCUMENT_KEY,
        F.posexplode(F.array(F.array("bare"), paragraphs, F.split("bare", "\n"))),
    )
    segments_df = scopes_df.select(
        *DOCUMENT_KEY, F.col("pos").alias("scope"), F.explode("col").alias("part")
    )
    digests_df = segments_df.select(
        *DOCUMENT_KEY, "scope", _hash_normalized_text(F.col("part")).alias("digest")
    )

    is_full_text = F.col("scope") == 0
    is_match = F.col("ids").isNotNull()
    by_document = (
        digests_df.join(lookup_df, "digest", "left")
        .filter(is_full_text | is_match)
        .groupBy(*DOCUMENT_KEY)
    )
    summary_df = by_document.agg(
        F.max(F.when(is_full_text, F.col("digest"))).alias("canonical_sha256"),
        F.min(F.when(is_match, F.col("scope"))).alias("scope"),
        F.coalesce(
            F.max(F.when(is_full_text, F.col("ids"))), F.flatten(F.collect_set("ids"))
        ).alias("ids"),
    )
    return summary_df.select(
        "doc_id",
        "canonical_sha256",
        F.get(F.lit(list(SCOPES)), F.col("scope")).alias("scope"),
        F.sort_array(F.array_distinct("ids")).alias("license_ids"),
    )


def _normalize_lines(text: Column) -> Column:
    """Lowercase the text and keep only its significant letters and digits, preserving line breaks."""
    text = F.regexp_replace(
        F.concat(F.lit("\n"), F.lower(text)), _UNDATED_COPYRIGHT, "$1"
    )
    text = F.regexp_replace(text, _LINE_OPENING, "\n")
    # Treat "Version 2.0", "v2" and "2" as equivalent.
    text = F.regexp_replace(text, r"v(?:ersion|\.)?\s{0,8}(?=[0-9])", "")
    text = F.regexp_replace(text, r"\.0(?![0-9])", "")
    # The "+" in "GPL 2+" is significant, so expand it before stripping punctuation.
    text = F.regexp_replace(text, r"\+(?<=[0-9]\+)", "or later")
    return F.regexp_replace(
        F.replace(text, F.lit("&"), F.lit("and")), r"[^a-z\p{L}\p{N}\n]+", ""
    )


def _hash_normalized_text(normalized: Column) -> Column:
    canonical = F.replace(normalized, F.lit("\n"))
    for variant, replacement in EQUIVALENT_SPELLINGS.items():
        canonical = F.replace(canonical, F.lit(variant), F.lit(replacement))
    return F.when(F.btrim(normalized, F.lit("\n")) != "", F.sha2(canonical, 256))
