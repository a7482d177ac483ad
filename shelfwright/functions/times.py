"""Arithmetic on dates and on timestamps without a zone.

Spark's ``date_trunc``, ``timestampdiff`` and ``lit(datetime)`` pass through the session time zone,
which moves times that fall into a daylight-saving gap. The expressions here never do.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

SECONDS_PER_DAY = 86_400
DAYS_PER_WEEK = 7
HEAD_OFFICE_ZONE = "America/New_York"
_SECONDS_PER_BUCKET = 600


def timestamp_ntz_literal(value: datetime) -> Column:
    """A timestamp literal without a zone."""
    return F.lit(value.isoformat(sep=" ")).cast("timestamp_ntz")


def add_hours(timestamp: Column, hours: Column | int) -> Column:
    """Add a signed number of hours to ``timestamp``."""
    return timestamp + F.lit(hours).cast("interval hour")


def to_head_office_time(utc_timestamp: Column) -> Column:
    """Convert a UTC timestamp to the head office time zone, accounting for daylight saving."""
    return F.convert_timezone(F.lit("UTC"), F.lit(HEAD_OFFICE_ZONE), utc_timestamp)


def seconds_between(start: Column, end: Column) -> Column:
    """Return the whole seconds from ``start`` to ``end``, rounded toward negative infinity."""
    elapsed = end - start
    truncated = elapsed.cast("long")
    return truncated - (elapsed < truncated.cast("interval second")).cast("long")


def hour_start(timestamp: Column) -> Column:
    """Truncate ``timestamp`` to the hour."""
    return add_hours(timestamp.cast("date").cast("timestamp_ntz"), F.hour(timestamp))


def time_bucket(timestamp: Column, bucket_seconds: int = _SECONDS_PER_BUCKET) -> Column:
    """Return the fixed-width bucket index of ``timestamp``. The default width suits series of any density."""
    return F.floor(
        (timestamp - timestamp_ntz_literal(datetime(1970, 1, 1))).cast("long")
        / bucket_seconds
    )


def week_start(day: Column) -> Column:
    """Return the Monday on or before a date or timestamp."""
    return F.trunc(day.cast("date"), "week")


def weekday_name(day: Column) -> Column:
    """Return the full English name of a date's weekday."""
    names = (
        "Monday",
        "Tuesday",
        "Wednesday",
        "Thursday",
        "Friday",
        "Saturday",
        "Sunday",
    )
    return F.get(F.array(*map(F.lit, names)), F.weekday(day))
