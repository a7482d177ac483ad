"""Validation and deduplication of the stock feed, whose updates arrive out of order and often repeat."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfwright.functions import stamps
from shelfwright.operators.greatest import greatest_per_key

SHELF_KEYS = ("inventory_item_id", "location_id")


def get_valid_updates(levels_df: DataFrame) -> DataFrame:
    """Return the updates with a valid ``updated_at`` timestamp."""
    return levels_df.filter(stamps.is_valid(F.col("updated_at")))


def parse_update_timestamps(levels_df: DataFrame) -> DataFrame:
    """Return the valid updates with ``updated_at`` parsed into UTC and local timestamps."""
    updated_at = F.col("updated_at")
    timestamps = {
        "utc_timestamp": stamps.utc_time(updated_at),
        "local_timestamp": stamps.parse_local_time(updated_at),
    }
    return get_valid_updates(levels_df).withColumns(timestamps)


def get_invalid_updates(levels_df: DataFrame) -> DataFrame:
    """Return the updates with an invalid timestamp, each with a rejection ``reason``."""
    updated_at = F.col("updated_at")
    return levels_df.filter(~stamps.is_valid(updated_at)).withColumn(
        "reason", stamps.timestamp_error(updated_at)
    )


def normalize_updates(levels_df: DataFrame) -> DataFrame:
    """Return the valid updates with their UTC date, renaming columns to match the reports."""
    return get_valid_updates(levels_df).select(
        *SHELF_KEYS,
        stamps.utc_date(F.col("updated_at")).alias("utc_date"),
        "updated_at",
        F.col("available").alias("inventory_quantity"),
        F.col("current_indicator").alias("current_inventory_indicator"),
        "schema_src",
    )


def get_latest_daily_updates(updates_df: DataFrame) -> DataFrame:
    """Return the latest ``normalize_updates`` row per item, location and UTC date.

    Ties are broken by the highest quantity.
    """
    order_by = [
        "updated_at",
        "inventory_quantity",
        "current_inventory_indicator",
        "schema_src",
    ]
    return greatest_per_key(
        updates_df, [*SHELF_KEYS, "utc_date"], order_by, id_first=True
    )


def get_latest_shelf_updates(updates_df: DataFrame) -> DataFrame:
    """Return the latest ``normalize_updates`` row per item and location, with its local timestamp.

    The feed's own current-row indicator is unreliable, so it is ignored.
    """
    latest_df = greatest_per_key(
        updates_df, SHELF_KEYS, ["updated_at", "inventory_quantity", "schema_src"]
    )
    local_timestamp = stamps.parse_local_time(F.col("updated_at")).alias(
        "local_timestamp"
    )
    return latest_df.select(
        *SHELF_KEYS, "updated_at", local_timestamp, "inventory_quantity", "schema_src"
    )


def get_stock_readings(levels_df: DataFrame) -> DataFrame:
    """Return the valid updates with a non-null quantity, adding their UTC timestamp as ``reading_at``."""
    readings_df = get_valid_updates(levels_df).filter("available IS NOT NULL")
    return readings_df.withColumn("reading_at", stamps.utc_time(F.col("updated_at")))


def readings(readings_df: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Deduplicate ``get_stock_readings`` rows per item, location and UTC second, keeping the highest quantity.

    Pass additional aggregate expressions in ``extra_aggs``.
    """
    return readings_df.groupBy(*SHELF_KEYS, "reading_at").agg(
        F.max("available").alias("available"), *extra_aggs
    )
