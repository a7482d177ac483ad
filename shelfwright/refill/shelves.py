"""Compare daily stock with catalog targets to build the refill dashboard rows."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfwright.catalog.snapshots import LISTING_DAY_KEYS, target_quantity
from shelfwright.functions.numbers import floor_div, coalesce_zero, truncated_div
from shelfwright.functions.times import to_head_office_time, timestamp_ntz_literal
from shelfwright.operators.joins import broadcast_if_small
from shelfwright.sources.rules import Rules


def listed_stock(daily_stock: DataFrame, snapshots: DataFrame) -> DataFrame:
    """Join stock to all catalog rows for the same day, market and variant, and add the replenishment quantity.

    Stock not listed in that day's catalog is dropped. Overstocked shelves get a negative quantity.
    """
    need = target_quantity() - F.col("inventory_quantity")
    return daily_stock.join(snapshots, LISTING_DAY_KEYS).withColumn(
        "qty_replenishment", need
    )


def format_for_dashboard(stock_df: DataFrame, as_of: datetime) -> DataFrame:
    """Project ``listed_stock`` to the published schema and add the run timestamp."""
    return stock_df.withColumn(
        "updated_timestamp", to_head_office_time(timestamp_ntz_literal(as_of))
    ).selectExpr(
        "date",
        "load_timestamp AS product_updated_at",
        "updated_timestamp",
        "inventory_location",
        "variant_id",
        "sku_id",
        "product_name",
        "macro_category",
        "micro_category",
        "inventory_quantity",
        "current_inventory_indicator",
        "lower(target_selection) AS target_selection",
        "qty_per_bin",
        "qty_of_bins",
        "qty_replenishment",
        "msa",
    )


def suppliable(shelves: DataFrame, rules: Rules) -> DataFrame:
    """Filter to variants that a warehouse in the same market has in stock on that day."""
    has_warehouse_stock = F.expr("bool_or(is_warehouse AND inventory_quantity > 0)")
    flagged = rules.with_warehouse_flag(shelves)
    with_supply_flag = flagged.withColumn(
        "suppliable", has_warehouse_stock.over(Window.partitionBy(*LISTING_DAY_KEYS))
    )
    return with_supply_flag.filter("suppliable").selectExpr(*shelves.columns)


def with_traffic(stock_df: DataFrame, traffic: DataFrame) -> DataFrame:
    """Join refill needs to each location's trailing order count, which is 0 on days without orders."""
    order_counts = traffic.withColumnsRenamed(
        {"local_order_date": "date", "sales_location_id": "location_id"}
    )
    return stock_df.join(
        broadcast_if_small(order_counts), ["date", "location_id"], "left"
    ).select(
        "date",
        "msa",
        "inventory_location",
        "location_id",
        "variant_id",
        "inventory_quantity",
        "qty_replenishment",
        coalesce_zero("last_7_day_sales").alias("last_7_day_sales"),
    )


def bins_to_fill(stock: Column, qty_per_bin: Column, bin_count: Column) -> Column:
    """Return the number of whole bins to refill, computed in integer tenths of a bin to avoid rounding errors."""
    return floor_div(
        10 * bin_count.cast("long") - _filled_tenths(stock, qty_per_bin), 10
    )


def with_bin_counts(stock_df: DataFrame) -> DataFrame:
    """Compute the number of filled bins, truncated to one decimal, and the number of whole bins to refill."""
    stock = F.col("inventory_quantity")
    qty_per_bin = F.col("qty_per_bin")
    refill_bins = bins_to_fill(stock, qty_per_bin, F.col("qty_of_bins"))
    return stock_df.select(
        "date",
        "msa",
        "inventory_location",
        "variant_id",
        "inventory_quantity",
        "qty_per_bin",
        "qty_of_bins",
        (_filled_tenths(stock, qty_per_bin) / 10).alias("qty_of_bins_current"),
        refill_bins.alias("bin_replenishment"),
        (refill_bins * qty_per_bin).alias("bin_units"),
    )


def _filled_tenths(stock: Column, qty_per_bin: Column) -> Column:
    return truncated_div(10 * stock, F.when(qty_per_bin != 0, qty_per_bin))
