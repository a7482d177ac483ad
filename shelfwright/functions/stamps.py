"""Parse and validate the inventory feed's timestamp strings.

A timestamp such as ``2020-10-02T01:15:00-04:00`` looks like ISO 8601 but is not: its first 19 characters
are the time in UTC, and adding the signed hour offset gives the shop's local time, here
21:15 on the previous day. Offset minutes are ignored.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from shelfwright.functions.times import add_hours

TIMESTAMP_PATTERN = (
    r"\A[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}[+-][0-9]{2}:[0-9]{2}\z"
)


def is_valid(raw_timestamp: Column) -> Column:
    """Return whether a timestamp string has the expected format and a valid date and time. Never null."""
    return (
        raw_timestamp.isNotNull()
        & raw_timestamp.rlike(TIMESTAMP_PATTERN)
        & utc_time(raw_timestamp).isNotNull()
    )


def timestamp_error(raw_timestamp: Column) -> Column:
    """Return the validation error (``missing``, ``bad_format`` or ``bad_time``), or null if valid."""
    return (
        F.when(raw_timestamp.isNull() | (raw_timestamp == ""), "missing")
        .when(~raw_timestamp.rlike(TIMESTAMP_PATTERN), "bad_format")
        .when(utc_time(raw_timestamp).isNull(), "bad_time")
    )


def utc_time(raw_timestamp: Column) -> Column:
    """Extract the UTC time from a valid timestamp string."""
    return F.substring(raw_timestamp, 1, 19).try_cast("timestamp_ntz")


def utc_date(raw_timestamp: Column) -> Column:
    """Extract the UTC date from a valid timestamp string."""
    return F.substring(raw_timestamp, 1, 10).try_cast("date")


def utc_offset_hours(raw_timestamp: Column) -> Column:
    """Extract the shop's signed UTC offset in hours from a valid timestamp string."""
    return F.substring(raw_timestamp, 20, 3).try_cast("int")


def parse_local_time(raw_timestamp: Column) -> Column:
    """Parse a valid timestamp string into the shop's local time."""
    return add_hours(utc_time(raw_timestamp), utc_offset_hours(raw_timestamp))
