"""Tests for the content-addressed archive, verified with an independent WARC parser. All pages are synthetic."""

import gzip
import io
from hashlib import sha256

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from fieldmeter.llm import queries
from fieldmeter.llm.warc import Archive
from fieldmeter.llm.warc_files import read_warc_files
from fieldmeter.workspace import create_local_df
from tests.llm.corpus import with_clashing_columns
from tests.support import assert_same_rows, to_multiset, run_sql

HUNDRED_BYTES = "é" * 50
LONG = "<p>WARC/1.1\r\n\r\nWARC-Type: revisit\r\n</p>" * 30_000
PAGES = [
    (3, "http://c.example/", HUNDRED_BYTES),
    (2, "http://b.example/é\r\nWARC-Type: forged", HUNDRED_BYTES),
    (2, "http://b.example/é\r\nWARC-Type: forged", HUNDRED_BYTES),
    (None, None, HUNDRED_BYTES),
    (4, "http://d.example/", "x" * 99),
    (5, "http://e.example/", "x" * 99),
    (6, "http://f.example/", None),
    (7, "", ""),
    (-8, "http://g.example/", LONG),
    (9, "http://h.example/", LONG),
]


def make_pages_df(spark, rows):
    return create_local_df(spark, rows, "page_id long, url string, html string")


def parse_warc_records(content):
    """Yield each record's header fields and content block, using only Content-Length to delimit the block."""
    stream = io.BytesIO(content)
    while version := stream.readline():
        assert version == b"WARC/1.1\r\n"
        fields = dict(
            line.decode().removesuffix("\r\n").split(": ", 1)
            for line in iter(stream.readline, b"\r\n")
        )
        block = stream.read(int(fields["Content-Length"]))
        assert stream.read(4) == b"\r\n\r\n"
        yield fields, block


@pytest.fixture
def archive(spark, tmp_path):
    return Archive(spark, str(tmp_path / "archive"))


def test_deduplicates_payloads_and_returns_well_formed_records(
    spark, archive, at_any_scale
):
    archive.store_pages(with_clashing_columns(make_pages_df(spark, PAGES)))
    records = archive.records().collect()
    revisit_targets = {3: 2, None: 2, 9: -8}
    assert to_multiset(
        [(row.page_id, row.record_type, row.refers_to, row.payload) for row in records]
    ) == to_multiset(
        [
            (
                page_id,
                "revisit" if page_id in revisit_targets else "response",
                revisit_targets.get(page_id),
                (html or "").encode(),
            )
            for page_id, _, html in PAGES
        ]
    )
    assert pq.read_table(f"{archive.path}/payloads").num_rows == 4
    response_ids = {row.record_id for row in records if row.record_type == "response"}
    for row in records:
        ((fields, block),) = parse_warc_records(row.record)
        assert (
            fields["WARC-Payload-Digest"] == f"sha256:{sha256(row.payload).hexdigest()}"
        )
        assert block.split(b"\r\n\r\n", 1)[1] == (
            row.payload if fields["WARC-Type"] == "response" else b""
        )
        assert fields.get("WARC-Refers-To", fields["WARC-Record-ID"]) in response_ids


def test_external_records_round_trip_byte_for_byte(spark, archive, tmp_path):
    def make_record(content_type, block):
        header = (
            b"WARC/1.1\r\nX-Odd:  \xc3\xa9 \r\nContent-Type: %s\r\nContent-Length: %d"
            % (content_type, len(block))
        )
        return b"%s\r\n\r\n%s\r\n\r\n" % (header, block)

    image = bytes(range(256)) + b"\r\n\r\n\xff"
    records = [
        make_record(
            b"application/http", b"HTTP/1.0 200 OK\r\nServer: \xf0\r\n\r\n" + image
        ),
        make_record(b"image/png", image),
        make_record(b"application/http", b"no blank line"),
        make_record(b"text/plain", b""),
    ]
    archive.store_records(
        create_local_df(
            spark, [[record] for record in [*records, None]], "record binary"
        )
    )
    assert to_multiset(archive.records().select("record")) == to_multiset(
        [[record] for record in records]
    )
    assert sorted(pq.read_table(f"{archive.path}/payloads")["payload"].to_pylist()) == [
        b"",
        image,
    ]

    archive.export(str(tmp_path / "files"))
    exported = b"".join(
        path.read_bytes() for path in (tmp_path / "files").glob("part-*")
    )
    assert sorted(block for _, block in parse_warc_records(exported)) == sorted(
        block for _, block in parse_warc_records(b"".join(records))
    )
    with pytest.raises(Exception, match="cut off"):
        Archive(spark, str(tmp_path / "other")).store_records(
            create_local_df(spark, [[records[0][:-9]]], "record binary")
        )


def test_reads_uncompressed_and_gzipped_exports(spark, archive, tmp_path):
    archive.store_pages(make_pages_df(spark, PAGES))
    archive.export(str(tmp_path / "plain"))
    records = to_multiset(archive.records().select("record"))
    assert to_multiset(read_warc_files(spark, str(tmp_path / "plain"))) == records

    gzip_path = tmp_path / "packed.warc.gz"
    gzip_path.write_bytes(
        b"".join(gzip.compress(record) for (record,) in records.elements())
    )
    assert to_multiset(read_warc_files(spark, str(gzip_path))) == records
    gzip_path.write_bytes(gzip_path.read_bytes()[:-30])
    with pytest.raises(Exception, match="packed.warc.gz is cut off"):
        read_warc_files(spark, str(gzip_path)).count()


@pytest.mark.parametrize("left", [[b"changed"], []])
def test_raises_on_corrupt_or_missing_payload(spark, archive, tmp_path, left):
    archive.store_pages(make_pages_df(spark, PAGES[:1]).coalesce(1))
    (part_file,) = (tmp_path / "archive" / "payloads").glob("part-*")
    digests = pq.read_table(part_file)["digest"][: len(left)]
    pq.write_table(
        pa.table({"digest": digests, "payload": pa.array(left, pa.binary())}), part_file
    )
    part_file.with_name(f".{part_file.name}.crc").unlink()
    with pytest.raises(Exception, match="missing or damaged payload"):
        archive.records().select("page_id").collect()


def test_empty_archive_is_readable_and_cannot_be_overwritten(spark, archive):
    archive.store_pages(make_pages_df(spark, []))
    assert archive.records().isEmpty()
    with pytest.raises(FileExistsError):
        archive.store_pages(make_pages_df(spark, PAGES))


def test_query_matches_sql(spark, data_dir, tmp_path):
    unique_pages = [page for page in dict.fromkeys(PAGES) if page[0] is not None]
    pq.write_table(
        make_pages_df(spark, unique_pages).toArrow(), tmp_path / "pages.parquet"
    )
    for input_dir in (data_dir, str(tmp_path)):
        result_df = queries.archived_pages(spark, input_dir).drop("record_sha256")
        assert_same_rows(result_df, run_sql(queries.ARCHIVED_PAGES_SQL, input_dir))
