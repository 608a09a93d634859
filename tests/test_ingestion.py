"""Tests for ingesting snapshots, daily files and CSV exports, using real files on disk."""

import json
from datetime import date, datetime

import pyarrow as pa
import pyarrow.parquet as pq

from fieldmeter.plans import ingestion
from fieldmeter.sources.inbox import Inbox
from fieldmeter.sources.parquet import read_parquet
from tests.support import (
    NAN,
    make_arrow_table,
    at,
    to_multiset,
    make_series_rows,
    generate_skewed_rows,
    write_file,
)


def test_snapshots_match_input_and_are_overwritten_on_rerun(spark, tmp_path):
    output_dir = tmp_path / "out [1]"
    ingestion.ingest(
        spark,
        write_file(tmp_path / "old.parquet", make_series_rows([1.0, 2.0])),
        str(output_dir),
    )
    rows = generate_skewed_rows(100)
    output_paths = ingestion.ingest(
        spark, write_file(tmp_path / "new.parquet", rows), str(output_dir)
    )

    train, test, raw = (
        to_multiset(read_parquet(spark, path)) for path in output_paths[:3]
    )
    assert raw == train + test == to_multiset(rows)
    assert test.total() == 30
    metadata = json.loads((output_dir / "ingestion.json").read_text())
    assert metadata["columns"]["timestamp"] == "timestamp_ntz"
    assert metadata["checks"]["missing_value"] == sum(
        row[3] is None or row[3] is NAN for row in rows
    )
    part_file = pq.ParquetFile(next((output_dir / "raw").glob("part-*")))
    assert part_file.metadata.row_group(0).column(0).compression == "SNAPPY"


def test_nanosecond_timestamps_are_truncated_to_microseconds(spark, tmp_path):
    nanos = pa.array([1_740_787_200_123_456_789], pa.timestamp("ns"))
    pq.write_table(
        make_arrow_table(make_series_rows([1.0])).set_column(1, "timestamp", nanos),
        tmp_path / "day.parquet",
    )
    for readings_df in (
        read_parquet(spark, str(tmp_path)),
        Inbox(str(tmp_path)).read(spark),
    ):
        assert readings_df.first().timestamp == at(microseconds=123_456)


def test_inbox_reads_mixed_parquet_encodings(spark, tmp_path):
    rows = make_series_rows([1.0])
    encodings = [
        {},
        {"compression": "brotli"},
        {"use_deprecated_int96_timestamps": True},
    ]
    for index, options in enumerate(encodings):
        pq.write_table(make_arrow_table(rows), tmp_path / f"{index}.parquet", **options)
    assert to_multiset(
        Inbox(str(tmp_path)).read(spark).drop("file_name")
    ) == to_multiset(rows * 3)


def test_load_days_opens_only_files_in_date_range(spark, tmp_path):
    inbox_dir = tmp_path / "in box"
    expected_files = {
        "2025-03-02 a+b%20[é].parquet": date(2025, 3, 2),
        "gate_2025-03-03_2024-01-01.parquet": date(2025, 3, 3),
    }
    for name in expected_files:
        write_file(inbox_dir / name, [("a", None, "light", NAN, 1.0)])
    write_file(
        inbox_dir / "2025-03-03_large" / "part-0.parquet",
        [("a", None, "light", NAN, 1.0)],
    )
    expected_files["2025-03-03_large"] = date(2025, 3, 3)

    # Synthetic invalid files that would fail the job if it opened them.
    for name in ("2025-03-01.parquet", "2025-02-30.parquet", "backlog.parquet"):
        (inbox_dir / name).write_text("not Parquet")

    report_path = tmp_path / "files.json"
    loaded_df = ingestion.load_days(
        spark,
        Inbox(str(inbox_dir), trusted=True),
        n_days=2,
        report_path=str(report_path),
    )
    assert to_multiset(loaded_df) == to_multiset(
        [(*file, "a", None, "light", None, 1.0) for file in expected_files.items()]
    )
    assert json.loads(report_path.read_text())["undated"] == [
        "2025-02-30.parquet",
        "backlog.parquet",
    ]


def test_every_csv_line_is_parsed_skipped_or_quarantined(spark, tmp_path):
    timestamp = datetime(2025, 3, 9, 2, 30, 0, 123_456)
    expected_by_line = {
        "007,2025-03-09 02:30:00.123456,light,1.5,-2e1": (
            "007",
            timestamp,
            "light",
            1.5,
            -20.0,
        ),
        '"007","2025-03-09 02:30:00.123456999","light","1.5",-2e1': (
            "007",
            timestamp,
            "light",
            1.5,
            -20.0,
        ),
        '"a, ""old"" mast",,"",NaN,': ('a, "old" mast', None, None, None, None),
        ' é\\ ,,"""",,': (" é\\ ", None, '"', None, None),
        '#1,,"\\",,""': ("#1", None, "\\", None, None),
        '"""""",," ",,': ('""', None, " ", None, None),
        '"""\0",,\0,,': ('"\0', None, "\0", None, None),
        ",,,,": (None,) * 5,
    }
    header = "sensor_id,timestamp,reading_type,value,battery_level"
    skipped = ["", header, ",".join(f'"{name}"' for name in header.split(","))]

    # Synthetic lines that are deliberately malformed.
    malformed = [
        " ",
        "a,,light,1",
        "a,,light,1,2,",
        '"a,,light,1,2',
        'a"b,,light,1,2',
        '"a"b,,light,1,2',
    ]
    malformed += ["a,,light, 1,2", "a,,light,1,47%"]
    malformed += ["a,2025-02-30 00:00:00,light,1,2", "a,2025-03-01T00:00:00,light,1,2"]

    export_dir = tmp_path / "exports"
    export_dir.mkdir()
    (export_dir / "export (2).csv").write_bytes(
        "\r\n".join([header, *expected_by_line, *skipped, *malformed]).encode(
            "utf-8-sig"
        )
    )
    result = ingestion.load_csv_exports(spark, str(export_dir), str(tmp_path / "out"))
    assert to_multiset(result.rows) == to_multiset(
        [("export (2).csv", *row) for row in expected_by_line.values()]
    )
    assert to_multiset(result.report) == to_multiset(
        [("export (2).csv", line) for line in malformed]
    )
