"""Tests for corrupt uploads and schema drift."""

import io
import math
import shutil
from collections import Counter
from datetime import UTC, datetime
from decimal import Decimal

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from fieldmeter.plans.ingestion import load_uploads
from fieldmeter.queries import ingestion as queries
from fieldmeter.queries import sql_fragments as sql
from fieldmeter.schema import MEASURE_COLUMNS, READING_COLUMNS
from fieldmeter.sources import inbox as inbox_module
from fieldmeter.sources.inbox import Inbox
from fieldmeter.sources.uploads import (
    EXPECTED_TYPES,
    audit_files,
    check_schemas,
    check_types,
    decode_uploads,
    read_drop_folder,
)
from tests.support import NAN, make_arrow_table, at, to_multiset, physical_plan

ROWS = [("a", at(), "light", 1.0, 50.0), ("a", None, "light", NAN, None)]
VALID_TABLE = make_arrow_table(ROWS)
START_SECONDS = 1_740_787_200


def to_parquet_bytes(
    table: pa.Table = VALID_TABLE, **column_overrides: pa.Array
) -> bytes:
    columns = (
        dict(zip(table.column_names, table.columns, strict=True)) | column_overrides
    )
    buffer = io.BytesIO()
    pq.write_table(pa.table(columns), buffer)
    return buffer.getvalue()


def corrupt_last_column(content: bytes) -> bytes:
    column_chunk = pq.read_metadata(io.BytesIO(content)).row_group(0).column(4)
    offset = column_chunk.dictionary_page_offset
    return content[:offset] + b"\xff" * 20 + content[offset + 20 :]


@pytest.fixture(scope="module")
def folder(tmp_path_factory):
    """Create a drop folder of synthetic uploads, with one failure mode or edge case per file."""
    contents = {
        "sound 100%": to_parquet_bytes(),
        "reordered": to_parquet_bytes(
            VALID_TABLE.select([4, 3, 2, 1, 0]),
            sensor_id=pa.array(["a", "a"]).dictionary_encode(),
        ),
        "nanos": to_parquet_bytes(
            timestamp=pa.array([START_SECONDS * 10**9 + 1999, -1], pa.timestamp("ns"))
        ),
        "zoned": to_parquet_bytes(
            timestamp=pa.array(
                [START_SECONDS * 1000, 2**62], pa.timestamp("ms", "Asia/Tokyo")
            )
        ),
        "texts": to_parquet_bytes(
            timestamp=pa.array([" 2025-03-01T05:30:00+0530", "?"]),
            value=pa.array(["1e0", "1,5"]),
        ),
        "numbers": to_parquet_bytes(
            timestamp=pa.array([1, 2]),
            value=pa.array([1, 2], pa.int32()),
            battery_level=pa.array([Decimal("0.5")] * 2),
        ),
        "renamed": to_parquet_bytes(VALID_TABLE.rename_columns({"value": "Value"})),
        "no rows": to_parquet_bytes(VALID_TABLE.slice(0, 0)),
        "no bytes": b"",
        "plain text": b"sensor_id,timestamp",
        "cut off": to_parquet_bytes()[:-9],
        "damaged": corrupt_last_column(to_parquet_bytes()),
        "_a.parquet": to_parquet_bytes(),
    }
    drop_dir = tmp_path_factory.mktemp("drop")
    for name, content in contents.items():
        (drop_dir / name).write_bytes(content)
    return drop_dir


@pytest.fixture(scope="module")
def files(spark, folder):
    return read_drop_folder(spark, str(folder))


def test_audits_all_files_and_loads_only_valid_ones(files, tmp_path):
    result = load_uploads(files, str(tmp_path))
    expected = {
        ("ok", 2): ["sound 100%", "reordered", "nanos", "zoned"],
        ("mismatched", 2): ["texts", "numbers", "renamed"],
        ("empty", 0): ["no rows"],
        ("corrupt", None): ["no bytes", "plain text", "cut off", "damaged"],
        ("hidden", None): ["_a.parquet"],
    }
    expected_audit = [
        (name, *outcome) for outcome, names in expected.items() for name in names
    ]
    assert to_multiset(result.report.drop("detail")) == to_multiset(expected_audit)
    assert (
        result.report.filter("file_name = 'renamed'").first().detail
        == "lacks value double; has Value double"
    )
    assert Counter(row.file_name for row in result.rows.collect()) == dict.fromkeys(
        expected["ok", 2], 2
    )


def test_schema_alignment_preserves_all_readable_rows(files, tmp_path):
    aligned_df = load_uploads(files, str(tmp_path), align=True).rows.drop(
        "sensor_id", "reading_type"
    )
    baseline_rows = [(at(), 1.0, 50.0), (None, None, None)]
    expected = dict.fromkeys(
        ["sound 100%", "reordered", "zoned", "texts"], baseline_rows
    ) | {
        "nanos": [
            (at(microseconds=1), 1.0, 50.0),
            (datetime(1969, 12, 31, 23, 59, 59, 999_999), None, None),
        ],
        "numbers": [(None, 1.0, 0.5), (None, 2.0, 0.5)],
        "renamed": [(at(), None, 50.0), (None, None, None)],
    }
    assert to_multiset(aligned_df) == to_multiset(
        [(name, *row) for name, rows in expected.items() for row in rows]
    )


@pytest.mark.parametrize("max_excluded", [100, 2])
def test_inbox_tolerates_corrupt_files_and_schema_drift(
    spark, folder, files, monkeypatch, max_excluded
):
    monkeypatch.setattr(inbox_module, "MAX_EXCLUDED_FILES", max_excluded)
    uploads = decode_uploads(files)
    inbox_result = Inbox(str(folder)).open(spark)
    assert to_multiset(inbox_result.rows) == to_multiset(uploads.rows)
    assert to_multiset(inbox_result.audit) == to_multiset(audit_files(uploads.files))
    assert ("MapInArrow" in physical_plan(inbox_result.rows)) == (max_excluded == 2)


def test_check_schemas_uses_custom_expected_schema(files):
    actual = to_multiset(check_schemas(files, {"value": "int", "depth": "float"}))
    assert {row[1:] for row in actual if row[0] == "numbers"} == {
        ("value", "int", "int", "ok"),
        ("depth", "float", None, "missing"),
        ("sensor_id", None, "string", "extra"),
        ("reading_type", None, "string", "extra"),
        ("timestamp", None, "bigint", "extra"),
        ("battery_level", None, "other", "extra"),
    }
    assert actual["damaged", "value", "int", "double", "mistyped"] == 1
    assert not {"no bytes", "plain text", "cut off"} & {row[0] for row in actual}


def test_check_types_uses_stored_types(files):
    counts_by_file = {
        name: counts for name, *counts in check_types(decode_uploads(files)).collect()
    }
    assert [
        counts_by_file[name] for name in ("sound 100%", "texts", "numbers", "no rows")
    ] == [
        [2, 0, 1],
        [2, 2, 1],
        [2, 2, 2],
        [0, 0, 0],
    ]
    assert not {"renamed", "damaged", "no bytes"} & set(counts_by_file)


def reference_cell_value(column, value):
    """Return the expected result of casting a stored value, using plain Python conversions."""
    try:
        if column == "timestamp" and value is not None:
            timestamp = datetime.fromisoformat(
                value if isinstance(value, str) else value.isoformat()
            )
            return (
                timestamp.astimezone(UTC).replace(tzinfo=None)
                if timestamp.tzinfo
                else timestamp
            )
        if column in MEASURE_COLUMNS and value is not None:
            return None if math.isnan(float(value)) else float(value)
    except ValueError:
        return None
    return value


def reference_upload_results(data_dir):
    """Read each upload with PyArrow and return the expected audit, schema checks, type checks and rows."""
    audit = []
    schema_checks = []
    type_checks = []
    rows = []
    for upload in pq.read_table(f"{data_dir}/upload_files.parquet").to_pylist():
        name = upload["file_name"]
        try:
            parquet_file = pq.ParquetFile(pa.BufferReader(upload["content"]))
            types = {
                field.name: str(field.type).partition("[")[0]
                for field in parquet_file.schema_arrow
            }
            types = {
                column: {"int32": "int", "int64": "bigint"}.get(dtype, dtype)
                for column, dtype in types.items()
            }
            schema_checks += [
                (name, column, EXPECTED_TYPES.get(column), types.get(column))
                for column in types | EXPECTED_TYPES
            ]
            raw_rows = parquet_file.read().to_pylist()
        except (OSError, pa.ArrowInvalid):
            audit.append((name, "corrupt", None))
            continue
        cast_rows = [
            (
                name,
                *(
                    reference_cell_value(column, row.get(column))
                    for column in READING_COLUMNS
                ),
            )
            for row in raw_rows
        ]
        audit.append(
            (
                name,
                (
                    "empty"
                    if not cast_rows
                    else "ok" if types == EXPECTED_TYPES else "mismatched"
                ),
                len(cast_rows),
            )
        )
        n_null_timestamps = sum(row[2] is None for row in cast_rows)
        type_checks.append(
            (
                name,
                len(cast_rows),
                0 if types["value"] == "double" else len(cast_rows),
                n_null_timestamps,
            )
        )
        rows += cast_rows
    return audit, schema_checks, type_checks, rows


def test_fleet_upload_queries_match_pyarrow_reference(spark, larger_data_dir):
    audit, schema_checks, type_checks, rows = reference_upload_results(larger_data_dir)
    assert to_multiset(
        queries.audit_upload_files(spark, larger_data_dir).drop("detail")
    ) == to_multiset(audit)
    assert to_multiset(
        queries.check_file_schemas(spark, larger_data_dir).drop("status")
    ) == to_multiset(schema_checks)
    assert to_multiset(queries.type_check_files(spark, larger_data_dir)) == to_multiset(
        type_checks
    )
    assert to_multiset(
        queries.ingest_mixed_schemas(spark, larger_data_dir)
    ) == to_multiset(rows)
