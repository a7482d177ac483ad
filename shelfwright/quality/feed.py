"""Stock feed quality checks: mistyped levels, high-frequency items and arrival lag."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwright.functions import stamps
from shelfwright.functions.numbers import coalesce_zero
from shelfwright.functions.times import seconds_between
from shelfwright.operators.greatest import greatest_per_key
from shelfwright.operators.joins import aggregate_for_skew_join
from shelfwright.operators.percentiles import estimated_percentiles
from shelfwright.stock.feed import SHELF_KEYS, get_stock_readings, get_valid_updates
from shelfwright.stock.movements import build_shelf_series
from shelfwright.stock.records import RECORD_KEYS

# This many counters keep the frequent-items sketch's error below 0.1 percent of a shop's rows.
_TRACKED_ITEMS = 4_096


def detect_spikes(levels: DataFrame, factor: int = 20) -> DataFrame:
    """Return readings that are more than ``factor`` times both the previous and the next reading."""
    readings = greatest_per_key(
        get_stock_readings(levels),
        [*SHELF_KEYS, "reading_at"],
        ["available", "updated_at"],
    )
    return (
        build_shelf_series()
        .with_neighbours(
            readings, {"previous_quantity": "available"}, {"next_quantity": "available"}
        )
        .dropna(subset=["previous_quantity", "next_quantity"])
        .filter(
            F.col("available")
            > factor * F.greatest("previous_quantity", "next_quantity", F.lit(1))
        )
        .select(
            *SHELF_KEYS, "updated_at", "available", "previous_quantity", "next_quantity"
        )
    )


def with_delete_list_flag(
    updates: DataFrame,
    delete_list: DataFrame,
    product_variants: DataFrame,
    locations: DataFrame,
) -> DataFrame:
    """Add a ``listed`` flag for updates on the delete list under any of their location names and variants."""
    join_keys = [*SHELF_KEYS, "updated_at"]
    location_names = locations.selectExpr(
        "id AS location_id", "name AS inventory_location"
    ).distinct()
    listed_updates = (
        delete_list.distinct()
        .join(location_names, "inventory_location")
        .join(
            product_variants.selectExpr(
                "id AS variant_id", "inventory_item_id"
            ).distinct(),
            "variant_id",
        )
        .selectExpr(
            *SHELF_KEYS,
            "inventory_update_utc_timestamp AS updated_at",
            "true AS listed",
        )
        .distinct()
    )
    return updates.join(listed_updates, join_keys, "left").withColumn(
        "listed", F.isnotnull("listed")
    )


def find_frequent_items(levels: DataFrame, min_support: float = 0.01) -> DataFrame:
    """Return items whose share of their shop's feed rows is at least ``min_support``, plus some just below.

    Only one frequent-items sketch per task and shop is shuffled. The threshold is 25% below
    ``min_support``, so that sketch error cannot cause false negatives.
    """
    threshold = 0.75 * min_support
    candidates = F.expr(
        f"approx_top_k(inventory_item_id, {round(2 / threshold)}, {_TRACKED_ITEMS})"
    )
    return (
        levels.groupBy("schema_src")
        .agg(F.count("*").alias("shop_rows"), candidates.alias("candidates"))
        .selectExpr(
            "schema_src",
            "shop_rows",
            "inline(candidates) AS (inventory_item_id, update_count)",
        )
        .filter(F.col("update_count") >= threshold * F.col("shop_rows"))
        .select("schema_src", "inventory_item_id", "shop_rows", "update_count")
    )


def compute_arrival_lag(levels: DataFrame) -> DataFrame:
    """Summarise the lag in seconds between each update and its first arrival, per shop and UTC day."""
    updated_at = F.col("updated_at")
    lags = (
        get_valid_updates(levels)
        .groupBy("schema_src", *SHELF_KEYS, "updated_at")
        .agg(
            seconds_between(stamps.utc_time(updated_at), F.min("synced_at")).alias(
                "lag"
            )
        )
        .withColumn("utc_date", stamps.utc_date(updated_at))
    )
    exact_aggregates = [
        F.count("*").alias("update_count"),
        F.max("lag").alias("max_lag_seconds"),
    ]
    percentiles = {"p50": 50, "p95": 95, "p99": 99}
    return estimated_percentiles(
        lags,
        ["schema_src", "utc_date"],
        "lag",
        percentiles,
        *exact_aggregates,
        rank_error=0.0005,
    )


def check_delete_list(
    delete_list: DataFrame, all_records: DataFrame, daily_records: DataFrame
) -> DataFrame:
    """Classify each entry of the manually maintained delete list by its ``outcome``.

    The outcome is ``deletes`` (removes records), ``incomplete`` (has a null key), ``not_needed``
    (superseded by a later update on the same day) or ``unmatched`` (usually a typo).
    """
    entries = aggregate_for_skew_join(
        delete_list, RECORD_KEYS, F.count("*").alias("times_listed")
    )
    for records, count_col in [
        (all_records, "feed_records"),
        (daily_records, "deleted_records"),
    ]:
        matched_df = records.join(delete_list.distinct(), RECORD_KEYS, "left_semi")
        entries = entries.join(
            aggregate_for_skew_join(
                matched_df, RECORD_KEYS, F.count("*").alias(count_col)
            ),
            RECORD_KEYS,
            "left",
        )
    outcome = (
        F.when(
            F.expr(" OR ".join(f"{key} IS NULL" for key in RECORD_KEYS)), "incomplete"
        )
        .when(F.isnotnull("deleted_records"), "deletes")
        .when(F.isnotnull("feed_records"), "not_needed")
        .otherwise("unmatched")
    )
    deleted_count = coalesce_zero("deleted_records").alias("deleted_records")
    return entries.select(
        *RECORD_KEYS, "times_listed", deleted_count, outcome.alias("outcome")
    )
