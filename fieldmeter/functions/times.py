"""Parse, convert and format timestamps independently of the session time zone.

Timestamps are represented internally as ``timestamp_ntz`` values in UTC. Functions such as
``date_trunc`` and ``date_format`` first interpret these in the session time zone, which shifts
values that fall in a DST gap, so the expressions here avoid them.
"""

from datetime import timedelta
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, StringType, TimestampNTZType, TimestampType

from fieldmeter.config import UTC

HOURS_PER_DAY = 24
SECONDS_PER_HOUR = 3_600
SECONDS_PER_DAY = HOURS_PER_DAY * SECONDS_PER_HOUR
MICROS_PER_SECOND = 1_000_000
MICROS_PER_DAY = SECONDS_PER_DAY * MICROS_PER_SECOND

DATE_PATTERN = r"(?!0000)\d{4}-\d{2}-\d{2}"
CLOCK_PATTERN = r"(?:[01]\d|2[0-3]):[0-5]\d:[0-5]\d"

# Group 1 is the local timestamp, up to microsecond precision. Group 2 is Z, a UTC offset or empty.
_TIMESTAMP_PATTERN = (
    rf"\A *+({DATE_PATTERN}[ T]{CLOCK_PATTERN}(?!\d)(?:\.\d{{1,6}}+)?+)\d*+"
    r"(Z|[+-](?:[01]\d|2[0-3]):?[0-5]\d|) *+\z"
)


class ParsedTimestamp(NamedTuple):
    """A timestamp in the source's local time and in UTC. Both are null for invalid input."""

    written: Column
    utc: Column


def _epoch() -> Column:
    return F.expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'")


def timestamp_ntz_literal(text: str | None) -> Column:
    """Build a ``timestamp_ntz`` from an ISO string. A ``datetime`` literal would be read in the local time zone."""
    return F.lit(text).cast("timestamp_ntz")


def interval_literal(duration: timedelta) -> Column:
    """Convert a ``timedelta`` to an interval literal."""
    return F.expr(f"INTERVAL '{duration.total_seconds():f}' SECOND")


def _to_utc(local_ts: Column, zone: str) -> Column:
    """Convert to UTC. Ambiguous times use the earlier instant; nonexistent times shift forward by the DST gap."""
    return (
        local_ts
        if zone == UTC
        else F.convert_timezone(F.lit(zone), F.lit(UTC), local_ts)
    )


def parse_timestamp(text: Column, zone: str = UTC) -> ParsedTimestamp:
    """Parse ``YYYY-MM-DD HH:MM:SS`` (space or ``T`` separator) with optional fractional seconds and UTC offset.

    Surrounding spaces are ignored. An explicit ``Z`` or offset takes precedence over ``zone``.
    """
    local_ts = F.regexp_extract(text, _TIMESTAMP_PATTERN, 1).try_cast("timestamp_ntz")
    suffix = F.regexp_extract(text, _TIMESTAMP_PATTERN, 2)
    signed_hhmm = F.translate(suffix, "Z:", "0").try_cast("int")
    offset = F.make_dt_interval(
        hours=(signed_hhmm / 100).cast("int"), mins=signed_hhmm % 100
    )
    utc = F.when(suffix == "", _to_utc(local_ts, zone)).otherwise(local_ts - offset)
    return ParsedTimestamp(local_ts, utc)


def read_timestamp(
    column: Column, data_type: DataType, zone: str = UTC
) -> ParsedTimestamp:
    """Read a string, ``timestamp_ntz`` (interpreted in ``zone``) or ``timestamp`` column. Other types yield null."""
    if isinstance(data_type, StringType):
        return parse_timestamp(column, zone)
    if isinstance(data_type, TimestampNTZType):
        return ParsedTimestamp(column, _to_utc(column, zone))
    if isinstance(data_type, TimestampType):
        utc = from_epoch_micros(F.unix_micros(column))
    else:
        utc = F.lit(None).cast("timestamp_ntz")
    return ParsedTimestamp(utc, utc)


def epoch_micros(time: Column) -> Column:
    """Return epoch microseconds for a ``timestamp_ntz``, which ``unix_micros`` does not accept."""
    elapsed = time - _epoch()
    seconds = elapsed.cast("long")
    fraction = elapsed - seconds.cast("interval second")
    return seconds * MICROS_PER_SECOND + (fraction * MICROS_PER_SECOND).cast("long")


def from_epoch_micros(micros: Column) -> Column:
    return F.timestamp_add("MICROSECOND", micros, _epoch())


def to_instant(utc: Column) -> Column:
    """Convert a UTC ``timestamp_ntz`` to a ``timestamp``."""
    return F.timestamp_micros(epoch_micros(utc))


def _local_epoch_seconds(utc: Column, zone: str = UTC) -> Column:
    """Return whole epoch seconds shifted by the UTC offset of ``zone``. Much cheaper than calendar arithmetic."""
    # Spark truncates fractional seconds towards the epoch, so adjust pre-1970 timestamps to round down.
    seconds = F.unix_timestamp(
        F.when(utc >= _epoch(), utc).otherwise(
            utc - interval_literal(timedelta(microseconds=999_999))
        )
    )
    return (
        seconds
        if zone == UTC
        else F.unix_seconds(F.from_utc_timestamp(F.timestamp_seconds(seconds), zone))
    )


def to_local_date(utc: Column, zone: str = UTC) -> Column:
    """Return the local date in ``zone`` for a UTC timestamp."""
    if zone == UTC:
        return utc.cast("date")
    return F.date_from_unix_date(
        F.floor(_local_epoch_seconds(utc, zone) / SECONDS_PER_DAY).cast("int")
    )


def epoch_minutes(time: Column) -> Column:
    """Return whole minutes since the Unix epoch."""
    return F.floor(_local_epoch_seconds(time) / 60)


def epoch_hours(time: Column) -> Column:
    """Return whole hours since the Unix epoch, so consecutive hours map to consecutive integers."""
    return F.floor(_local_epoch_seconds(time) / SECONDS_PER_HOUR)


def hour_start(epoch_hour: Column) -> Column:
    """Convert an ``epoch_hours`` value to the timestamp at the start of that hour."""
    return F.timestamp_add("HOUR", epoch_hour, _epoch())


def format_iso_timestamp(utc: Column, zone: str) -> Column:
    """Format as ISO 8601 local time in ``zone``, truncated to seconds, e.g. ``2025-03-02T00:00:00+0530``."""
    local_seconds = _local_epoch_seconds(utc, zone)
    offset_seconds = local_seconds - _local_epoch_seconds(utc)
    offset_minutes = (F.abs(offset_seconds) / 60).cast("int")
    hhmm = (offset_minutes / 60).cast("int") * 100 + offset_minutes % 60
    return F.concat(
        F.replace(
            F.timestamp_add("SECOND", local_seconds, _epoch()).cast("string"),
            F.lit(" "),
            F.lit("T"),
        ),
        F.when(offset_seconds < 0, "-").otherwise("+"),
        F.lpad(hhmm.cast("string"), 4, "0"),
    )
