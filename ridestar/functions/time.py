"""Time helpers that do not depend on the session time zone.

Dates and elapsed times are computed from microseconds since the epoch, so a
clock change in the session's zone can never turn one real hour into two.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, DateType, StringType, TimestampNTZType, TimestampType

_MICROS_PER_MINUTE = 60 * 1_000_000
_SECONDS_PER_DAY = 86_400


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def standardize_timestamp(c: Column | str, source_type: DataType, strict: bool = True) -> Column:
    """Convert a string, date, datetime or timestamp column to a UTC timestamp.

    A date becomes 00:00 UTC of that day.  A string that cannot be parsed
    raises an error when ``strict`` (ANSI casting) and becomes NULL otherwise.
    NULL stays NULL.
    """
    c = _col(c)
    if isinstance(source_type, TimestampType):
        return c
    if isinstance(source_type, DateType):
        return F.timestamp_seconds(F.unix_date(c).cast("bigint") * F.lit(_SECONDS_PER_DAY))
    if isinstance(source_type, TimestampNTZType):
        # The cast reads the clock time in the session's zone; this moves it to the same clock time in UTC.
        return F.from_utc_timestamp(c.cast("timestamp"), F.current_timezone())
    if isinstance(source_type, StringType):
        return c.cast("timestamp") if strict else c.try_cast("timestamp")
    raise TypeError(f"cannot standardize a {source_type.simpleString()} column to a timestamp")


def minutes_between(start: Column | str, end: Column | str) -> Column:
    """Whole elapsed minutes from ``start`` to ``end``, truncated toward zero."""
    diff = F.unix_micros(_col(end)) - F.unix_micros(_col(start))
    return F.when(diff >= 0, F.floor(diff / _MICROS_PER_MINUTE)).otherwise(
        -F.floor(-diff / _MICROS_PER_MINUTE)
    ).cast("bigint")


def utc_date(ts: Column | str) -> Column:
    """Calendar date of a timestamp in UTC, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(_col(ts)) / _SECONDS_PER_DAY).cast("int"))


def days_between(end: Column | str, start: Column | str) -> Column:
    """Signed number of days from date ``start`` to date ``end``."""
    return F.datediff(_col(end), _col(start)).cast("bigint")
