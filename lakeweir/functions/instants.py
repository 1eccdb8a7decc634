"""Date and timestamp helpers that are independent of the session time zone."""

from __future__ import annotations

from datetime import date, datetime
from zoneinfo import ZoneInfo

from pyspark.sql import Column
from pyspark.sql import functions as F

# Length of each unit in microseconds.
MICROS_PER_UNIT = {
    "millisecond": 10**3,
    "second": 10**6,
    "minute": 60 * 10**6,
    "hour": 3600 * 10**6,
    "day": 86400 * 10**6,
}


def _require_timezone(dt: datetime) -> datetime:
    if dt.tzinfo is None:
        raise ValueError(f"{dt} names no instant; give it a time zone")
    return dt


def timestamp_lit(dt: datetime) -> Column:
    """Return a timestamp literal for a timezone-aware datetime."""
    return F.lit(_require_timezone(dt))


def date_in_zone(dt: datetime, time_zone: str) -> date:
    """Return the local date of ``dt`` in ``time_zone``."""
    return _require_timezone(dt).astimezone(ZoneInfo(time_zone)).date()


def truncate_timestamp(ts: Column, unit: str) -> Column:
    """Truncate a timestamp to the millisecond, second, minute, hour or day in UTC."""
    micros = F.unix_micros(ts)
    return F.timestamp_micros(micros - F.pmod(micros, F.lit(MICROS_PER_UNIT[unit])))


def epoch_day(ts: Column) -> Column:
    """Return the number of days from 1970-01-01 to a timestamp's UTC date."""
    return F.floor(F.unix_seconds(ts) / 86400).cast("int")


def utc_date(ts: Column) -> Column:
    """Return the UTC date of a timestamp."""
    return F.date_from_unix_date(epoch_day(ts))


def local_date(ts: Column, time_zone: str) -> Column:
    """Return the date of a timestamp in ``time_zone``, accounting for daylight saving time."""
    return utc_date(F.from_utc_timestamp(ts, time_zone))


def format_utc(ts: Column) -> Column:
    """Format a timestamp as ISO 8601 in UTC, truncated to seconds, e.g. ``2025-01-31T09:05:00Z``."""
    seconds = F.pmod(F.unix_seconds(ts), F.lit(86400))
    time_part = F.format_string(
        "T%02d:%02d:%02dZ",
        F.floor(seconds / 3600),
        F.floor(seconds / 60) % 60,
        seconds % 60,
    )
    return F.concat(utc_date(ts).cast("string"), time_part)


def parse_batch_timestamp(batch_id: Column) -> Column:
    """Parse a ``yyyyMMddHHmmss`` batch id as a UTC timestamp; null if it cannot be parsed."""
    pattern = r"\A(\d{4})(\d\d)(\d\d)(\d\d)(\d\d)(\d\d)\z"
    return F.when(
        batch_id.rlike(pattern),
        F.regexp_replace(batch_id, pattern, "$1-$2-$3T$4:$5:$6Z").try_cast("timestamp"),
    )
