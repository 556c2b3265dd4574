"""Time arithmetic in UTC, independent of the session time zone. Durations are whole seconds."""

from __future__ import annotations

from datetime import UTC, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

MINUTE = 60
HOUR = 60 * MINUTE
DAY = 24 * HOUR
MICROS = 1_000_000

EPOCH = datetime(1970, 1, 1, tzinfo=UTC)
_LOCAL_EPOCH = "TIMESTAMP_NTZ'1970-01-01'"

# Inclusive bounds of the SQL DATETIME range (years 1000 to 9999), in epoch milliseconds.
MIN_EPOCH_MILLIS = -30_610_224_000_000
MAX_EPOCH_MILLIS = 253_402_300_799_999


def _floored_micros(timestamp: str | Column, period_seconds: int) -> Column:
    micros = F.unix_micros(timestamp)
    return micros - F.pmod(micros, period_seconds * MICROS)


def floor_time(timestamp: str | Column, period_seconds: int) -> Column:
    """Round `timestamp` down to the start of its epoch-aligned period."""
    return F.timestamp_micros(_floored_micros(timestamp, period_seconds))


def period_index(timestamp: str | Column, period_seconds: int) -> Column:
    """Return the index of the epoch-aligned period containing `timestamp`; negative before the epoch."""
    return F.call_function(
        "div",
        _floored_micros(timestamp, period_seconds),
        F.lit(period_seconds * MICROS),
    )


def shift_time(timestamp: str | Column, seconds: int) -> Column:
    """Add elapsed seconds to `timestamp`, unaffected by daylight saving time."""
    return F.timestamp_micros(F.unix_micros(timestamp) + seconds * MICROS)


def utc_date(timestamp: str | Column) -> Column:
    """Return the UTC date of `timestamp`."""
    return F.date_from_unix_date(period_index(timestamp, DAY).cast("int"))


def utc_week_start(timestamp: str | Column) -> Column:
    """Return the Monday of the UTC week containing `timestamp`."""
    return F.trunc(utc_date(timestamp), "week")


def _valid_millis_or_null(millis: str) -> Column:
    column = F.col(millis)
    return F.when(column.between(MIN_EPOCH_MILLIS, MAX_EPOCH_MILLIS), column)


def instant_from_millis(millis: str) -> Column:
    """Convert epoch milliseconds to a timestamp; null outside years 1000 to 9999. Units are not inferred."""
    return F.timestamp_millis(_valid_millis_or_null(millis))


def local_time_from_micros(micros: Column) -> Column:
    """Convert microseconds since 1970-01-01 local time to TIMESTAMP_NTZ."""
    return F.expr(_LOCAL_EPOCH) + micros * F.expr("INTERVAL '0.000001' SECOND")


def local_time_from_millis(millis: str) -> Column:
    """Convert milliseconds since 1970-01-01 local time to TIMESTAMP_NTZ; null outside years 1000 to 9999."""
    return local_time_from_micros(_valid_millis_or_null(millis) * 1000)


def local_millis(timestamp: str) -> Column:
    """Convert a TIMESTAMP_NTZ to whole milliseconds since 1970-01-01 local time."""
    return F.timestamp_diff("millisecond", F.expr(_LOCAL_EPOCH), timestamp)


def epoch_micros(dt: datetime) -> int:
    """Return microseconds since the epoch, treating a naive datetime as UTC."""
    return (dt.replace(tzinfo=dt.tzinfo or UTC) - EPOCH) // timedelta(microseconds=1)
