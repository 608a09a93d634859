"""A content-addressed archive of WARC records (ISO 28500).

An archive is a directory with two Parquet tables. ``payloads`` holds deduplicated payloads keyed by
SHA-256 digest. ``headers`` holds the exact bytes that precede the payload in each record, along with its
digest. Reading joins the two, verifies every payload and reconstructs the records byte for byte.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldmeter import filesystem
from fieldmeter.llm.joins import MAX_BROADCAST_BYTES, ROW_BYTES, salted_join
from fieldmeter.sources.parquet import read_parquet
from fieldmeter.workspace import observe_metrics, stage, stage_with_metrics

# Terminator for both header blocks and records.
BLANK_LINE = b"\r\n\r\n"

REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

# Defaults for pages without a date or target URI, since every record requires both.
UNKNOWN_DATE = "1970-01-01T00:00:00Z"
UNKNOWN_URL = "about:blank"

_DIGEST_LABEL = "sha256:"
_HTTP_HEADER = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %s\r\n\r\n"


@dataclass(frozen=True)
class Archive:
    """A write-once archive in the directory ``path``. It is complete once its manifest exists."""

    spark: SparkSession
    path: str

    def store_pages(
        self,
        pages: DataFrame,
        min_revisit_bytes: int = 100,
        crawled_at: str = UNKNOWN_DATE,
    ) -> None:
        """Store one record per ``page_id, url, html`` row, with the UTF-8 encoded HTML as its payload.

        Among pages with identical payloads of at least ``min_revisit_bytes``, the first by id and then URL is
        a ``response`` and the rest are ``revisit`` records that refer to it. Null ids sort last, and duplicate rows
        produce duplicate records. Null HTML is stored as empty. Line breaks in a URL are percent-encoded.
        """
        url = F.coalesce(F.col("url").cast("string"), F.lit(UNKNOWN_URL))
        url = F.replace(
            F.replace(url, F.lit("\r"), F.lit("%0D")), F.lit("\n"), F.lit("%0A")
        )
        page = F.struct(
            F.col("page_id").isNull().alias("unnamed"),
            F.col("page_id").alias("id"),
            url.alias("url"),
        )
        payload = F.coalesce(F.col("html").cast("binary"), F.lit(b""))
        contents = pages.select(
            page.alias("page"), payload.alias("payload")
        ).withColumn("digest", F.sha2("payload", 256))

        index, metrics = stage_with_metrics(
            contents.select(
                "page", "digest", F.octet_length("payload").alias("n_bytes")
            )
        )
        originals = (
            index.filter(F.col("n_bytes") >= min_revisit_bytes)
            .groupBy("digest")
            .agg(F.min("page").alias("first"))
        )
        joined = salted_join(
            index,
            originals,
            "digest",
            n_rows=metrics["n_rows"],
            spread_by="page",
            how="left",
        )
        is_revisit = F.coalesce(F.col("first") != F.col("page"), F.lit(False))
        header = (
            _build_page_header(is_revisit, crawled_at).cast("binary").alias("header")
        )
        self._store(
            joined.select(header, "digest", (~is_revisit).alias("has_payload")),
            contents,
            index,
        )

    def store_records(self, records: DataFrame) -> None:
        """Store complete WARC records from the binary column ``record``, skipping nulls.

        The payload is the body for HTTP messages and the entire content block for other records. The job
        fails if a record's length does not match its ``Content-Length``.
        """
        record, fields = F.col("record"), F.col("fields")
        block_start = F.octet_length(fields)
        block_end = F.octet_length(record) - len(BLANK_LINE)
        has_valid_length = (
            _extract_header_field(fields, "Content-Length").try_cast("long")
            == block_end - block_start
        )
        is_http = _extract_header_field(fields, "Content-Type").startswith(
            "application/http"
        )
        payload_offset = F.least(
            F.when(is_http, _find_body_offset(record, block_start)).otherwise(
                block_start
            ),
            block_end,
        )
        parse_error = F.raise_error(F.lit("a record is cut off or is no WARC record"))
        payload_offset = F.when(
            has_valid_length & F.endswith(record, F.lit(BLANK_LINE)), payload_offset
        ).otherwise(parse_error)
        parsed = (
            records.filter(record.isNotNull())
            .select(record, _fields(record).alias("fields"))
            .withColumn("cut", payload_offset)
        )
        contents = parsed.select(
            F.substring(record, 1, F.col("cut")).alias("header"),
            F.substring(record, F.col("cut") + 1, block_end - F.col("cut")).alias(
                "payload"
            ),
        ).withColumns({"digest": F.sha2("payload", 256), "has_payload": F.lit(True)})
        headers = stage(contents.drop("payload"))
        self._store(headers, contents, headers)

    def records(self) -> DataFrame:
        """Return one row per reconstructed record, with metadata parsed from its header fields.

        The columns are ``record, record_id, record_type, url, page_id, refers_to, payload, payload_bytes,
        payload_digest``. For a revisit of a stored page, ``refers_to`` and ``payload`` hold the original
        page's id and payload. The job fails if a payload is missing or does not match its digest.
        """
        n_records = filesystem.read_json(self.spark, f"{self.path}/manifest.json")[
            "n_records"
        ]
        headers = read_parquet(
            self.spark,
            f"{self.path}/headers",
            "header binary, digest string, has_payload boolean",
        )
        payloads = read_parquet(
            self.spark, f"{self.path}/payloads", "digest string, payload binary"
        )
        n_bytes = F.octet_length("payload").cast("long")
        payloads = payloads.withColumns(
            {"found": F.sha2("payload", 256), "n_bytes": n_bytes}
        )
        joined = salted_join(
            headers,
            payloads,
            "digest",
            n_rows=n_records,
            spread_by="header",
            how="left",
        )
        integrity_error = F.raise_error(
            F.concat(F.lit("missing or damaged payload "), "digest")
        )
        verified = joined.filter(
            F.when(F.col("found") == F.col("digest"), True).otherwise(integrity_error)
        )

        header = F.col("header")
        fields = _fields(header)
        body = F.when(F.col("has_payload"), F.col("payload")).otherwise(F.lit(b""))
        return verified.select(
            F.concat(header, body, F.lit(BLANK_LINE)).alias("record"),
            _extract_header_field(fields, "WARC-Record-ID").alias("record_id"),
            _extract_header_field(fields, "WARC-Type").alias("record_type"),
            _extract_header_field(fields, "WARC-Target-URI").alias("url"),
            _parse_page_id(_extract_header_field(fields, "WARC-Record-ID")).alias(
                "page_id"
            ),
            _parse_page_id(_extract_header_field(fields, "WARC-Refers-To")).alias(
                "refers_to"
            ),
            "payload",
            F.col("n_bytes").alias("payload_bytes"),
            F.col("found").alias("payload_digest"),
        )

    def export(self, folder: str) -> None:
        """Write the records to a new directory as uncompressed WARC files, one file per task."""
        record = F.col("record")
        unterminated_record = F.substring(
            record, 1, F.octet_length(record) - len(BLANK_LINE)
        ).cast("string")
        self.records().select(unterminated_record).write.text(
            folder, lineSep=BLANK_LINE.decode()
        )

    def _store(self, headers: DataFrame, contents: DataFrame, index: DataFrame) -> None:
        """Write both tables and then the manifest. ``index`` is a cheap source of the digests in ``contents``."""
        if filesystem.exists(self.spark, self.path) and filesystem.list_names(
            self.spark, self.path
        ):
            raise FileExistsError(f"{self.path} is not empty")
        digest_counts, digest_metrics = stage_with_metrics(
            index.groupBy("digest").count(), n_repeated=F.count_if(F.col("count") > 1)
        )
        payloads, observation = observe_metrics(
            _deduplicate_payloads(contents, digest_counts, digest_metrics["n_repeated"])
        )
        payloads.write.parquet(f"{self.path}/payloads", compression="zstd")
        if observation.get["n_rows"] != digest_metrics["n_rows"]:
            raise ValueError(
                "different payloads share a digest, or the input changed while it was stored"
            )
        headers, observation = observe_metrics(headers)
        headers.write.parquet(f"{self.path}/headers", compression="zstd")
        manifest = {
            "n_records": observation.get["n_rows"],
            "n_payloads": digest_metrics["n_rows"],
        }
        filesystem.write_json_atomic(self.spark, f"{self.path}/manifest.json", manifest)


def _deduplicate_payloads(
    contents: DataFrame, digest_counts: DataFrame, n_repeated: int
) -> DataFrame:
    """Deduplicate by exact bytes. Unique payloads skip the shuffle if the duplicate digests fit in a broadcast."""
    contents = contents.select("digest", "payload")
    if n_repeated * 2 * ROW_BYTES > MAX_BROADCAST_BYTES:
        return contents.distinct()
    if not n_repeated:
        return contents
    duplicate_digests = F.broadcast(digest_counts.filter(F.col("count") > 1))
    duplicates = contents.join(duplicate_digests, "digest", "left_semi")
    return contents.join(duplicate_digests, "digest", "left_anti").union(
        duplicates.distinct()
    )


def _build_page_header(is_revisit: Column, crawled_at: str) -> Column:
    """Build the WARC and HTTP headers for a page, omitting null fields."""
    http_header = F.format_string(_HTTP_HEADER, "n_bytes")
    fields = {
        "WARC-Type": F.when(is_revisit, "revisit").otherwise("response"),
        "WARC-Record-ID": _build_record_id(F.col("page")),
        "WARC-Date": F.lit(crawled_at),
        "WARC-Target-URI": F.col("page.url"),
        "WARC-Payload-Digest": F.concat(F.lit(_DIGEST_LABEL), "digest"),
        "WARC-Profile": F.when(is_revisit, REVISIT_PROFILE),
        "WARC-Refers-To": F.when(is_revisit, _build_record_id(F.col("first"))),
        "WARC-Refers-To-Target-URI": F.when(is_revisit, F.col("first.url")),
        "WARC-Refers-To-Date": F.when(is_revisit, crawled_at),
        "Content-Type": F.lit("application/http; msgtype=response"),
        "Content-Length": (
            F.octet_length(http_header)
            + F.when(is_revisit, 0).otherwise(F.col("n_bytes"))
        ).cast("string"),
    }
    lines = (F.concat(F.lit(f"{name}: "), value) for name, value in fields.items())
    return F.concat_ws("\r\n", F.lit("WARC/1.1"), *lines, F.lit(""), http_header)


def _build_record_id(page: Column) -> Column:
    """Build a record id from the page id and a hash that distinguishes different pages with the same id."""
    page_hash = F.substring(F.sha2(F.concat("digest", page["url"]), 256), 1, 32)
    return F.format_string("<urn:page:%s:%s>", page["id"], page_hash)


def _parse_page_id(record_id: Column) -> Column:
    return F.regexp_extract(record_id, "^<urn:page:(-?[0-9]+):", 1).try_cast("long")


def _fields(record: Column) -> Column:
    """Extract the WARC header from a record, including its terminating blank line."""
    return F.substring(record, 1, _find_body_offset(record, F.lit(0)))


def _extract_header_field(fields: Column, name: str) -> Column:
    return F.nullif(
        F.regexp_extract(fields.cast("string"), rf"(?i)\r\n{name}:[ \t]*([^\r\n]*)", 1),
        F.lit(""),
    )


def _find_body_offset(content: Column, start: Column) -> Column:
    """Return the byte offset after the first blank line from ``start``. Latin-1 maps each byte to one character."""
    position = F.position(
        F.lit(BLANK_LINE.decode()), F.decode(content, "ISO-8859-1"), start + 1
    )
    return F.when(position > 0, position + len(BLANK_LINE) - 1)
