"""Tests for timestamp and numeric column expressions against their Python equivalents."""

from datetime import UTC, date, datetime, timedelta
from zoneinfo import ZoneInfo

import pytest
from pyspark.sql import functions as F

from fieldmeter.functions import times
from fieldmeter.functions.numbers import extract_json_number, parse_decimal
from fieldmeter.operators.timestamps import parse_timestamps
from fieldmeter.workspace import create_local_df

EPOCH = datetime(1970, 1, 1)

TIMESTAMPS = [
    datetime(2024, 3, 1, 18, 29, 59, 900_000),
    datetime(2024, 3, 1, 18, 30),
    datetime(2025, 3, 9, 2, 30),
    datetime(2025, 3, 9, 7, 0),
    datetime(2024, 11, 3, 1, 30, 0, 1),
    datetime(1969, 12, 31, 23, 59, 59, 999_999),
    datetime(1960, 5, 5, 4, 0),
    datetime(2262, 6, 1, 0, 0, 0, 123_457),
]


def evaluate(spark, dtype, inputs, expression):
    df = create_local_df(spark, [[value] for value in inputs], f"cell {dtype}")
    return [row[0] for row in df.select(expression(F.col("cell"))).collect()]


@pytest.mark.parametrize(
    "zone", ["Asia/Kolkata", "America/St_Johns", "America/New_York", "UTC"]
)
def test_converts_to_local_iso_timestamp_and_date(spark, zone):
    local_times = [
        ts.replace(tzinfo=UTC).astimezone(ZoneInfo(zone)) for ts in TIMESTAMPS
    ]
    formatted = evaluate(
        spark,
        "timestamp_ntz",
        TIMESTAMPS,
        lambda col: times.format_iso_timestamp(col, zone),
    )
    assert formatted == [ts.strftime("%Y-%m-%dT%H:%M:%S%z") for ts in local_times]
    dates = evaluate(
        spark, "timestamp_ntz", TIMESTAMPS, lambda col: times.to_local_date(col, zone)
    )
    assert dates == [ts.date() for ts in local_times]


def test_epoch_micros_and_hours_are_exact(spark):
    micros = evaluate(spark, "timestamp_ntz", TIMESTAMPS, times.epoch_micros)
    assert micros == [(ts - EPOCH) // timedelta(microseconds=1) for ts in TIMESTAMPS]
    assert evaluate(spark, "bigint", micros, times.from_epoch_micros) == TIMESTAMPS
    hours = evaluate(
        spark,
        "timestamp_ntz",
        TIMESTAMPS,
        lambda col: times.hour_start(times.epoch_hours(col)),
    )
    assert hours == [ts.replace(minute=0, second=0, microsecond=0) for ts in TIMESTAMPS]


def test_parse_timestamp_in_time_zone_with_dst(spark):
    expected = {
        "2025-01-08 14:05:11": datetime(2025, 1, 8, 13, 5, 11),
        " 2025-01-08T14:05:11.9999999Z  ": datetime(2025, 1, 8, 14, 5, 11, 999_999),
        "2025-01-08 14:05:11+05:30": datetime(2025, 1, 8, 8, 35, 11),
        "2025-01-08 14:05:11-0030": datetime(2025, 1, 8, 14, 35, 11),
        "2025-03-30 02:30:00": datetime(2025, 3, 30, 1, 30),
        "2024-10-27 02:30:00": datetime(2024, 10, 27, 0, 30),
    }
    invalid = [
        "2025-02-29 10:00:00",
        "2025-1-8 14:05:11",
        "2025-01-08 14:05",
        "2025-01-08 14:05:11 CET",
        "",
        None,
    ]
    expected |= dict.fromkeys(
        [
            *invalid,
            "\t2025-01-08 14:05:11",
            "0000-01-01 00:00:00",
            "2025-01-08 14:05:11+25:00",
        ]
    )
    parsed = evaluate(
        spark,
        "string",
        expected,
        lambda col: times.parse_timestamp(col, "Europe/Berlin").utc,
    )
    assert dict(zip(expected, parsed, strict=True)) == expected


def test_parse_timestamps_preserves_source_local_date(spark):
    df = create_local_df(
        spark, [["2025-03-02 00:10:00+05:30"], ["soon"], [None]], "timestamp string"
    )
    assert [tuple(row) for row in parse_timestamps(df).collect()] == [
        (datetime(2025, 3, 1, 18, 40), date(2025, 3, 2))
    ]


def test_parse_decimal_accepts_only_decimal_strings(spark):
    expected = {"1": 1.0, "-1.5e2": -150.0, "+.5": 0.5, "7.": 7.0}
    expected |= dict.fromkeys(
        ["1,5", "1d", "0x1p3", "Infinity", "NaN", " 1", "1\n", ".", "", None]
    )
    assert evaluate(spark, "string", expected, parse_decimal) == list(expected.values())


def test_extract_json_number_requires_well_formed_object(spark):
    expected = {
        '{"k": 69}': 69.0,
        ' {"a": {"k": 1}, "k": "2.5"} ': 2.5,
        '{"k": -1e2, "b": [1]}': -100.0,
    }
    missing_or_non_numeric = [
        '{"K": 1}',
        '{"a": {"k": 1}}',
        '{"k": true}',
        '{"k": [1]}',
        '{"k": "x"}',
        '{"k": null}',
        "5",
        None,
    ]
    malformed = [
        '{"k": 1',
        '{"k": 1} x',
        '{"k": 1}]',
        '{"k": 1},{"k": 2}',
        "{'k': 1}",
        '[{"k": 1}]',
        "",
    ]
    malformed += ['{"k":1},{}] junk', '{"k":1},{"seal":"0"}] junk']
    expected |= dict.fromkeys(missing_or_non_numeric + malformed)
    actual = evaluate(
        spark, "string", expected, lambda col: extract_json_number(col, "k")
    )
    assert dict(zip(expected, actual, strict=True)) == expected
