"""Stratified sampling of items for inventory cycle counts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwright.functions.numbers import ceil_div
from shelfwright.operators.series import SeriesSpec

# Hashes are uniform 64-bit values, so their top 12 bits split a location into 4,096 even buckets.
_HASH_BUCKET_SHIFT_BITS = 52


def sample_for_cycle_count(
    current_stock_df: DataFrame, seed: int, one_in_n: int = 20
) -> DataFrame:
    """Sample exactly ``ceil(item count / one_in_n)`` items per location, each with equal probability.

    Items are ranked by a hash of seed, location and item, so the sample is deterministic regardless of
    row order, partitioning or task retries.
    """
    hashed_df = current_stock_df.withColumn(
        "ticket", F.xxhash64(F.lit(seed), "location_id", "inventory_item_id")
    )
    hash_bucket = F.shiftright("ticket", _HASH_BUCKET_SHIFT_BITS)
    series = SeriesSpec(["location_id"], ["ticket", "inventory_item_id"], hash_bucket)
    return (
        series.with_position(hashed_df, "position", total="location_items")
        .filter(F.col("position") <= ceil_div(F.col("location_items"), one_in_n))
        .select(
            "location_id", "inventory_item_id", "inventory_quantity", "location_items"
        )
    )
