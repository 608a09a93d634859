"""Normalization of string, timezone-naive and timezone-aware ``timestamp`` columns."""

from datetime import datetime
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fieldmeter.config import OUTPUT_TIMEZONE, UTC
from fieldmeter.functions.columns import column
from fieldmeter.functions.times import (
    ParsedTimestamp,
    to_local_date,
    format_iso_timestamp,
    read_timestamp,
    timestamp_ntz_literal,
    to_instant,
)


def parse_reading_time(readings: DataFrame, input_zone: str = UTC) -> ParsedTimestamp:
    """Parse the ``timestamp`` column according to its data type."""
    return read_timestamp(
        F.col("timestamp"), readings.schema["timestamp"].dataType, input_zone
    )


def parse_timestamps(readings: DataFrame, input_zone: str = UTC) -> DataFrame:
    """Convert ``timestamp`` to UTC, add ``date``, and drop rows whose timestamp cannot be parsed.

    ``date`` is the source's local date, which may differ from the UTC date.
    """
    parsed = parse_reading_time(readings, input_zone)
    return readings.filter(parsed.written.isNotNull()).withColumns(
        {"timestamp": parsed.utc, "date": to_local_date(parsed.written)}
    )


def localize_timestamps(
    readings: DataFrame, input_zone: str = UTC, output_zone: str = OUTPUT_TIMEZONE
) -> DataFrame:
    """Convert ``timestamp`` to an instant and add ``timestamp_iso``, its ISO 8601 string in ``output_zone``."""
    utc_timestamp = F.col("timestamp")
    utc_df = readings.withColumn(
        "timestamp", parse_reading_time(readings, input_zone).utc
    )
    return utc_df.withColumns(
        {
            "timestamp": to_instant(utc_timestamp),
            "timestamp_iso": format_iso_timestamp(utc_timestamp, output_zone),
        }
    )


class DayColumn(NamedTuple):
    """Declares that column ``name`` holds the date of ``timestamp`` in ``zone``, or null. This is not validated.

    Spark does not skip Parquet row groups on ``timestamp_ntz`` filters, so filtering on ``timestamp`` alone
    causes a full scan. The column is never inferred from its name, since it could hold the delivery date.
    """

    name: str = "date"
    zone: str = UTC

    def prune(
        self,
        readings: DataFrame,
        start_time: datetime,
        end_time: datetime | None = None,
    ) -> DataFrame:
        """Filter out dates that do not overlap the given UTC time range. Null dates are always kept."""
        day = column(self.name)
        in_range = day >= to_local_date(
            timestamp_ntz_literal(start_time.isoformat()), self.zone
        )
        if end_time:
            in_range &= day <= to_local_date(
                timestamp_ntz_literal(end_time.isoformat()), self.zone
            )
        return readings.filter(day.isNull() | in_range)


def with_date(readings: DataFrame, zone: str = UTC) -> DataFrame:
    """Set ``date`` to the date of ``timestamp`` in ``zone``, or to null if the timestamp is missing."""
    return readings.withColumn(
        "date", to_local_date(parse_reading_time(readings).utc, zone)
    )
