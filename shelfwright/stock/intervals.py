"""Validity intervals for stock levels, and the daily stock snapshots derived from them.

A series is keyed by location *name* and variant. Null is treated as a regular key value, so all
unknown items at a location share one series, which can be heavily skewed.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfwright.functions import stamps
from shelfwright.functions.times import (
    SECONDS_PER_DAY,
    timestamp_ntz_literal,
    add_hours,
    time_bucket,
)
from shelfwright.operators.greatest import top_per_key
from shelfwright.operators.series import SeriesSpec
from shelfwright.session import repartition_for_expansion
from shelfwright.sources.rules import Rules
from shelfwright.stock.calendar import Calendar
from shelfwright.stock.records import DESCRIPTION_COLUMNS

SERIES_KEYS = ["inventory_location", "variant_id"]
LOCAL_TIME_COLUMN = "inventory_update_local_timestamp"
INTERVAL_REBUILD_COLUMNS = ("inventory_update_utc_timestamp", "next_start")
_SLICE_DAYS = 28
_PROVENANCE_COLUMNS = ["current_inventory_indicator", "schema_src"]


def build_intervals(records_df: DataFrame, as_of: datetime) -> DataFrame:
    """Build one interval per record, valid until the next record in its series or until ``as_of``.

    The last record of a day determines that day's level, so earlier ones get an ``end_date`` one day before
    their ``start_date``. ``INTERVAL_REBUILD_COLUMNS`` allow stored intervals to be rebuilt without the sources.
    """
    # An item has at most one record per day, so only the null-variant series need fine-grained buckets.
    fine = time_bucket(F.col(LOCAL_TIME_COLUMN))
    coarse = time_bucket(F.col(LOCAL_TIME_COLUMN), _SLICE_DAYS * SECONDS_PER_DAY)
    bucket = F.when(F.isnull("variant_id"), fine).otherwise(coarse)
    series = SeriesSpec(
        SERIES_KEYS, _record_sort_columns(records_df), bucket, long_slices=True
    )
    return series.with_neighbours(
        records_df, following={"next_start": LOCAL_TIME_COLUMN}
    ).select(
        "inventory_location",
        *_stock_detail_columns(records_df),
        F.col(LOCAL_TIME_COLUMN).alias("start_timestamp"),
        F.coalesce("next_start", _local_now(as_of)).alias("end_timestamp"),
        F.col(LOCAL_TIME_COLUMN).cast("date").alias("start_date"),
        _interval_end_date(F.col("next_start"), _local_now(as_of)).alias("end_date"),
        *_PROVENANCE_COLUMNS,
        *INTERVAL_REBUILD_COLUMNS,
    )


def intervals_to_records(intervals_df: DataFrame) -> DataFrame:
    """Reconstruct the records that the intervals were built from."""
    records_df = intervals_df.withColumnRenamed("start_timestamp", LOCAL_TIME_COLUMN)
    return records_df.select(*SERIES_KEYS, *_record_sort_columns(records_df))


def build_end_of_day_intervals(records_df: DataFrame, as_of: datetime) -> DataFrame:
    """Return the latest record per series and local date, valid from ``start_date`` to ``end_date``.

    A variant has at most one such record per location and day, regardless of update volume. That makes it
    safe to partition by variant alone. Downstream joins, aggregations and windows per variant reuse this
    partitioning, so the daily rows, which are several times as numerous, are not shuffled again.

    Sorting by variant before the shuffle greatly improves compression. Unknown items have a null variant,
    so they are salted by location and date to avoid skew until deduplicated. The local timestamp is
    shuffled as an offset from UTC, which repeats across records and compresses well.
    """
    dated_df = records_df.withColumn(
        "start_date", F.col(LOCAL_TIME_COLUMN).cast("date")
    )
    salt = F.when(F.isnull("variant_id"), F.hash("inventory_location", "start_date"))
    salted_df = dated_df.withColumn("spread", salt).sortWithinPartitions(
        "variant_id", "location_id", LOCAL_TIME_COLUMN
    )
    repartitioned_df = (
        salted_df.withColumn("ahead", F.col(LOCAL_TIME_COLUMN) - _record_utc_time())
        .drop(LOCAL_TIME_COLUMN)
        .repartition("variant_id", "spread")
        .withColumn(LOCAL_TIME_COLUMN, _record_utc_time() + F.col("ahead"))
    )
    daily_keys = ["variant_id", "inventory_location", "start_date", "spread"]
    latest_first = [F.desc(name) for name in _record_sort_columns(records_df)]
    end_of_day_df = top_per_key(
        repartitioned_df, daily_keys, latest_first, 1, "place"
    ).select(
        "inventory_location",
        *_stock_detail_columns(records_df),
        *_PROVENANCE_COLUMNS,
        "start_date",
        _local_now(as_of).alias("now"),
    )
    window = Window.partitionBy("variant_id", "inventory_location").orderBy(
        "start_date"
    )
    end_date = _interval_end_date(F.lead("start_date").over(window), F.col("now"))
    return (
        repartition_for_expansion(end_of_day_df, "variant_id")
        .withColumn("end_date", end_date)
        .drop("now")
    )


def daily_stock(intervals_df: DataFrame, calendar: Calendar, rules: Rules) -> DataFrame:
    """Return the closing stock level per calendar day, location name and variant, with the location's market."""
    daily_df = calendar.expand(
        rules.with_location_market(intervals_df), F.col("start_date"), F.col("end_date")
    )
    return daily_df.select(
        "date",
        "day_of_week",
        "inventory_location",
        "msa",
        *_stock_detail_columns(intervals_df),
        *_PROVENANCE_COLUMNS,
    )


def _record_sort_columns(records_df: DataFrame) -> list[str]:
    """Return the sort columns: local timestamp first, then tiebreakers for a deterministic order."""
    detail_columns = [
        "location_id",
        "inventory_quantity",
        "sku_id",
        *_description_columns(records_df),
    ]
    return [
        LOCAL_TIME_COLUMN,
        *detail_columns,
        *_PROVENANCE_COLUMNS,
        "inventory_update_utc_timestamp",
    ]


def _stock_detail_columns(df: DataFrame) -> list[str]:
    return [
        "location_id",
        "variant_id",
        "sku_id",
        *_description_columns(df),
        "inventory_quantity",
    ]


def _description_columns(df: DataFrame) -> list[str]:
    """Return the product type and title columns, or their surrogate key ``description`` if present."""
    return ["description"] if "description" in df.columns else DESCRIPTION_COLUMNS


def _record_utc_time() -> Column:
    """Parse the record's UTC timestamp, falling back to the Unix epoch for unparseable manual entries."""
    return F.coalesce(
        stamps.utc_time(F.col("inventory_update_utc_timestamp")),
        timestamp_ntz_literal(datetime(1970, 1, 1)),
    )


def _local_now(as_of: datetime) -> Column:
    """Convert ``as_of`` to local time using the UTC offset in the record's timestamp.

    Manually entered timestamps may be invalid, in which case the result is null.
    """
    timestamp = F.col("inventory_update_utc_timestamp")
    return F.when(
        stamps.is_valid(timestamp),
        add_hours(timestamp_ntz_literal(as_of), stamps.utc_offset_hours(timestamp)),
    )


def _interval_end_date(next_start: Column, now: Column) -> Column:
    return F.coalesce(F.date_sub(next_start.cast("date"), 1), now.cast("date"))
