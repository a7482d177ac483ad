"""Inventory planning: reorder points, bin sizing, unstocked listings and delisted stock."""

from __future__ import annotations

import math
from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfwright.catalog.snapshots import target_quantity
from shelfwright.functions.numbers import ceil_div
from shelfwright.operators.joins import broadcast_if_small
from shelfwright.sources.rules import Rules


def compute_reorder_points(
    market_days: DataFrame,
    report_day: date,
    lead_days: int = 7,
    safety_factor: float = 1.65,
) -> DataFrame:
    """Compute the reorder point (lead time demand plus safety stock) per shop and variant.

    Demand is estimated from in-stock days only, since it cannot be observed during a stockout.
    The default safety factor corresponds to a 95 percent service level.
    """
    is_report_day = F.col("date") == report_day
    demand = F.expr("if(inventory_quantity > 0, sku_sales_quantity, NULL)")
    demand_stats = (
        market_days.filter(F.isnotnull("variant_id") & (F.col("date") <= report_day))
        .groupBy("schema_src", "variant_id")
        .agg(
            F.bool_or(is_report_day).alias("carried"),
            F.max(F.when(is_report_day, F.col("inventory_quantity"))).alias(
                "inventory_quantity"
            ),
            F.count(demand).alias("in_stock_days"),
            F.avg(demand).alias("mean_sales"),
            (safety_factor * F.stddev_samp(demand) * math.sqrt(lead_days)).alias(
                "safety_stock"
            ),
        )
    )
    return (
        demand_stats.filter("carried")
        .drop("carried")
        .withColumn(
            "reorder_point", lead_days * F.col("mean_sales") + F.col("safety_stock")
        )
        .withColumn(
            "reorder", F.expr("coalesce(inventory_quantity <= reorder_point, false)")
        )
    )


def suggest_bins(
    store_days: DataFrame, listings: DataFrame, percentile: int = 95
) -> DataFrame:
    """Suggest bin counts for one day's listings, sized to the given ``percentile`` of weekly store sales.

    Each listing has at most one observation per store and day. These are pre-aggregated into a histogram.
    """
    listing_keys = ["variant_id", "msa"]
    by_sales = Window.partitionBy(*listing_keys).orderBy("last_7_days_sku_sales")
    histogram = store_days.groupBy(*listing_keys, "last_7_days_sku_sales").agg(
        F.count("*").alias("weeks")
    )
    peak_sales = (
        histogram.withColumn("reached", F.sum("weeks").over(by_sales))
        .withColumn(
            "observations", F.sum("weeks").over(Window.partitionBy(*listing_keys))
        )
        .filter(100 * F.col("reached") >= percentile * F.col("observations"))
        .groupBy(*listing_keys, "observations")
        .agg(F.min("last_7_days_sku_sales").alias("peak_week_sales"))
    )
    suggested_bins = F.greatest(
        ceil_div(F.col("peak_week_sales"), F.col("qty_per_bin")), F.lit(1)
    )
    return peak_sales.join(listings.filter("qty_per_bin > 0"), listing_keys).select(
        "msa",
        "variant_id",
        "qty_per_bin",
        "qty_of_bins",
        "observations",
        "peak_week_sales",
        suggested_bins.alias("suggested_bins"),
        (suggested_bins - F.col("qty_of_bins")).alias("bin_change"),
    )


def find_unstocked_listings(
    daily_stock: DataFrame, catalog: DataFrame, rules: Rules, end_date: date
) -> DataFrame:
    """Return, per day and store, the variants that are listed in its market but have no stock record there.

    For each listing, takes the array difference between the market's stores and the stores that stock it.
    Both arrays are bounded by the number of locations in the market, and only missing stores are exploded.
    """
    store_stock = rules.without_warehouses(
        daily_stock.filter(F.isnotnull("msa") & (F.col("date") <= end_date))
    )
    store_names = F.collect_list("inventory_location")
    open_stores = store_stock.select("date", "msa", "inventory_location").distinct()
    market_stores = broadcast_if_small(
        open_stores.groupBy("date", "msa").agg(store_names.alias("stores"))
    )
    stocking_stores = store_stock.groupBy("variant_id", "date", "msa").agg(
        store_names.alias("stocking")
    )
    missing_stores = F.expr("array_except(stores, coalesce(stocking, array()))")
    return (
        catalog.join(stocking_stores, ["variant_id", "date", "msa"], "left")
        .join(market_stores, ["date", "msa"])
        .select(
            "date",
            F.explode(missing_stores).alias("inventory_location"),
            "variant_id",
            "msa",
            target_quantity().alias("target_quantity"),
        )
    )


def find_delisted_stock(
    daily_stock: DataFrame, catalog: DataFrame, report_day: date
) -> DataFrame:
    """Return the report day's on-hand stock of variants that have been delisted in their market.

    The refill report excludes these rows, so the stock would otherwise never be flagged for clearance.
    """
    last_listing = (
        catalog.filter(F.col("date") <= report_day)
        .groupBy("variant_id", "msa")
        .agg(
            F.max("date").alias("last_listed"),
            F.max_by("product_name", "date").alias("product_name"),
        )
    )
    on_hand = daily_stock.filter(
        (F.col("date") == report_day) & (F.col("inventory_quantity") > 0)
    )
    return on_hand.join(
        last_listing.filter(F.col("last_listed") < report_day), ["variant_id", "msa"]
    ).select(
        "inventory_location",
        "variant_id",
        "msa",
        "product_name",
        "inventory_quantity",
        "last_listed",
    )
