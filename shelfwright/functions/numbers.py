"""Null-aware arithmetic on quantities."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def coalesce_zero(value: Column | str) -> Column:
    """Replace null with 0."""
    return F.coalesce(value, F.lit(0))


def clamp_non_negative(value: Column | str) -> Column:
    """Replace negative and null values with 0."""
    return F.greatest(value, F.lit(0))


def safe_divide(numerator: Column, denominator: Column) -> Column:
    """Return the quotient if the denominator is positive, otherwise null."""
    return F.when(denominator > 0, numerator / denominator)


def truncated_div(dividend: Column, divisor: Column | int) -> Column:
    """Perform exact integer division, truncating toward zero."""
    return F.call_function("div", dividend, F.lit(divisor))


def floor_div(dividend: Column, divisor: Column | int) -> Column:
    """Perform exact integer division by a positive divisor, rounding toward negative infinity."""
    return truncated_div(dividend - F.pmod(dividend, F.lit(divisor)), divisor)


def ceil_div(dividend: Column, divisor: Column | int) -> Column:
    """Perform exact integer division by a positive divisor, rounding toward positive infinity."""
    return -floor_div(-dividend, divisor)


def hash_bucket(key: Column | str, num_buckets: int) -> Column:
    """Return a deterministic bucket id from 0 to ``num_buckets - 1``. Null keys also get a bucket."""
    return F.pmod(F.xxhash64(key), F.lit(num_buckets)).cast("int")


def positive_hash(*keys: Column | str) -> Column:
    """Return a deterministic, non-negative 63-bit hash."""
    return F.shiftrightunsigned(F.xxhash64(*keys), 1)
