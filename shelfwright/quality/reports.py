"""Reconcile the reports with their sources to find omissions, double counting and market mismatches."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfwright.catalog.snapshots import LISTING_DAY_KEYS
from shelfwright.sales.net import SKU_DAY_KEYS, filter_from_sales_day
from shelfwright.sources.rules import Rules
from shelfwright.stock.calendar import Calendar


def compute_refill_coverage(
    daily_stock: DataFrame, snapshots: DataFrame, chosen_loads: DataFrame, rules: Rules
) -> DataFrame:
    """Aggregate stock by day, shop and refill report outcome: ``reported`` or the first exclusion reason."""
    listings = (
        snapshots.selectExpr(*LISTING_DAY_KEYS)
        .distinct()
        .selectExpr("*", "true AS listed")
    )
    catalog_days = chosen_loads.selectExpr(
        "snapshot_date AS date", "true AS has_catalog"
    )
    joined_df = daily_stock.join(listings, LISTING_DAY_KEYS, "left").join(
        catalog_days, "date", "left"
    )
    has_warehouse_stock = F.expr("bool_or(is_warehouse AND inventory_quantity > 0)")
    outcome = (
        F.when(F.isnull("inventory_location"), "unnamed_location")
        .when(F.isnull("variant_id"), "unknown_variant")
        .when(F.isnull("has_catalog"), "no_catalog_day")
        .when(F.isnull("listed"), "not_listed")
        .when(
            has_warehouse_stock.over(Window.partitionBy(*LISTING_DAY_KEYS)), "reported"
        )
        .otherwise("no_warehouse_stock")
    )
    return (
        rules.with_warehouse_flag(joined_df)
        .withColumn("outcome", outcome)
        .groupBy("date", "schema_src", "outcome")
        .agg(
            F.count("*").alias("stock_rows"),
            F.sum("inventory_quantity").alias("inventory_quantity"),
        )
    )


def find_market_mismatches(daily_stock: DataFrame, rules: Rules) -> DataFrame:
    """Find stock whose market by location name, as used in the refill report, differs from its shop's."""
    stock = rules.with_shop_market(
        daily_stock.withColumnRenamed("msa", "location_msa"), "shop_msa"
    )
    return (
        stock.filter("coalesce(location_msa != shop_msa, true)")
        .groupBy("date", "schema_src", "location_msa", "shop_msa")
        .agg(
            F.count_distinct("location_id").alias("location_count"),
            F.count("*").alias("stock_rows"),
            F.sum("inventory_quantity").alias("inventory_quantity"),
        )
    )


def reconcile_net_sales(
    net_lines: DataFrame, line_facts: DataFrame, sales_from: date
) -> DataFrame:
    """Return the differences between reported and settled net sales per day, shop and variant."""
    reported = net_lines.selectExpr(
        *SKU_DAY_KEYS, "sales_quantity - refund_quantity AS reported", "0 AS settled"
    )
    settled = filter_from_sales_day(
        line_facts.filter("NOT cancelled"), sales_from
    ).selectExpr(
        *SKU_DAY_KEYS, "0 AS reported", "quantity - refund_quantity AS settled"
    )
    return (
        reported.unionByName(settled)
        .filter("variant_id IS NOT NULL")
        .groupBy(*SKU_DAY_KEYS)
        .agg(
            F.sum("reported").alias("reported_quantity"),
            F.sum("settled").alias("settled_quantity"),
        )
        .selectExpr("*", "reported_quantity - settled_quantity AS difference")
        .filter("difference != 0")
    )


def find_sales_without_stock(
    sku_sales: DataFrame,
    shop_stock: DataFrame,
    product_variants: DataFrame,
    calendar: Calendar,
) -> DataFrame:
    """Return sales that the scorecard omits for lack of a matching stock row, each with a ``reason``."""
    stock = shop_stock.withColumnRenamed("date", "local_order_date")
    calendar_days = calendar.days.selectExpr(
        "date AS local_order_date", "true AS in_calendar"
    )
    variants = (
        product_variants.selectExpr("id AS variant_id")
        .distinct()
        .selectExpr("*", "true AS known")
    )
    reason = F.when(F.isnull("in_calendar"), "outside_calendar").when(
        F.isnull("known"), "unknown_variant"
    )
    return (
        sku_sales.filter("variant_id IS NOT NULL")
        .join(stock, ["variant_id", "local_order_date", "schema_src"], "left_anti")
        .join(calendar_days, "local_order_date", "left")
        .join(variants, "variant_id", "left")
        .select(
            *SKU_DAY_KEYS,
            "sku_sales_quantity",
            reason.otherwise("no_stock_record").alias("reason"),
        )
    )
