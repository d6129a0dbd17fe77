"""Event-time and ingest-time expressions.

Dates and hours are computed from epoch microseconds, so they are UTC
whatever the session time zone is, and they stay inside whole-stage codegen.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_MICROS_PER_HOUR = 3_600_000_000
_MICROS_PER_DAY = 24 * _MICROS_PER_HOUR

# Accepted event-time text after trimming: a date, optionally 'T' or one space
# and HH:mm, HH:mm:ss or HH:mm:ss.f (up to 6 digits), optionally Z or +HH:mm/-HH:mm.
EVENT_TIME_PATTERN = (
    r"^(\d{4}-\d{2}-\d{2})"
    r"(?:[T ](\d{2}:\d{2})(:\d{2}(?:\.\d{1,6})?)?)?"
    r"(Z|[+-]\d{2}:\d{2})?\z"
)


def parse_event_time(text: Column) -> Column:
    """Read event-time text as a UTC timestamp; null when unreadable.

    Text without a zone is UTC, text with an offset is converted to UTC and a
    date alone means midnight.  Other forms (dd.MM.yyyy, epoch digits, empty
    text) and impossible dates give null instead of failing the job.
    """
    t = F.trim(text)
    date = F.regexp_extract(t, EVENT_TIME_PATTERN, 1)
    hour_minute = F.regexp_extract(t, EVENT_TIME_PATTERN, 2)
    seconds = F.regexp_extract(t, EVENT_TIME_PATTERN, 3)
    zone = F.regexp_extract(t, EVENT_TIME_PATTERN, 4)
    canonical = F.concat(
        date,
        F.lit("T"),
        F.when(hour_minute == "", F.lit("00:00")).otherwise(hour_minute),
        F.when(seconds == "", F.lit(":00")).otherwise(seconds),
        F.when(zone.isin("", "Z"), F.lit("+00:00")).otherwise(zone),
    )
    return F.when(t.rlike(EVENT_TIME_PATTERN), F.try_to_timestamp(canonical))


def _micros(ts: Column) -> Column:
    return F.unix_micros(ts)


def utc_date(ts: Column) -> Column:
    """Calendar date of a timestamp in UTC."""
    m = _micros(ts)
    days = (m - F.pmod(m, F.lit(_MICROS_PER_DAY))) / F.lit(_MICROS_PER_DAY)
    return F.date_from_unix_date(days.cast("int"))


def utc_hour(ts: Column) -> Column:
    """Hour of day (0-23) of a timestamp in UTC."""
    in_day = F.pmod(_micros(ts), F.lit(_MICROS_PER_DAY))
    return ((in_day - F.pmod(in_day, F.lit(_MICROS_PER_HOUR))) / F.lit(_MICROS_PER_HOUR)).cast("int")


def utc_hour_start(ts: Column) -> Column:
    """Start of the UTC hour that holds a timestamp, keeping the date."""
    m = _micros(ts)
    return F.timestamp_micros(m - F.pmod(m, F.lit(_MICROS_PER_HOUR)))
