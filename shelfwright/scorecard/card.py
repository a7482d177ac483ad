"""The retail score card: stock, net sales and categories per day, market and variant."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfwright.catalog.snapshots import LISTING_DAY_KEYS
from shelfwright.functions.times import DAYS_PER_WEEK
from shelfwright.operators.days import day_window
from shelfwright.sources.rules import Rules

# Placeholder shop and market that dashboards use for sales with no location.
BLANKS_SHOP, BLANKS_MARKET = "MIA-blanks", "Miami"


def aggregate_stock_by_shop(daily_stock: DataFrame) -> DataFrame:
    """Sum stock per day, shop and variant across all locations, including warehouses and unnamed ones."""
    grouped = daily_stock.groupBy("date", "day_of_week", "schema_src", "variant_id")
    return grouped.agg(F.sum("inventory_quantity").alias("inventory_quantity"))


def with_sales(shop_stock: DataFrame, sku_sales: DataFrame, rules: Rules) -> DataFrame:
    """Add the shop's market and daily net sales to each stock row. Sales with no stock row are dropped."""
    sales = sku_sales.selectExpr(
        "local_order_date AS date", "schema_src", "variant_id", "sku_sales_quantity"
    )
    joined = shop_stock.join(sales, ["variant_id", "date", "schema_src"], "left")
    return rules.with_shop_market(joined).selectExpr(
        "date",
        "day_of_week",
        "schema_src",
        "msa",
        "variant_id",
        "inventory_quantity",
        "coalesce(sku_sales_quantity, 0) AS sku_sales_quantity",
    )


def with_catalog(market_days: DataFrame, snapshots: DataFrame) -> DataFrame:
    """Left join the catalog snapshots, producing one row per match. Unmatched rows get null categories."""
    return market_days.join(snapshots, LISTING_DAY_KEYS, "left").select(
        "date",
        _trailing_window_start(),
        "day_of_week",
        "msa",
        "variant_id",
        "inventory_quantity",
        "sku_sales_quantity",
        "macro_category",
        "micro_category",
        F.lower("target_selection").alias("target_selection"),
        "load_timestamp",
    )


def with_trailing_sales(score_card: DataFrame, trailing_from: date) -> DataFrame:
    """Add sales for the previous seven days, starting from the first date with a full week of history.

    Conflicting catalog rows cause join fan-out. As the published metric always has, this sums the week's rows,
    duplicates included, and multiplies by the day's row count. ``days_of_supply_market`` has the plain sum.
    """
    listing_keys = ["variant_id", "msa"]
    trailing_sales = F.sum("sku_sales_quantity").over(
        day_window(listing_keys, "date", -DAYS_PER_WEEK, -1)
    )
    daily_row_count = F.count("*").over(day_window(listing_keys, "date", 0, 0))
    is_defined = F.expr("variant_id IS NOT NULL AND msa IS NOT NULL") & (
        F.col("date") >= trailing_from
    )
    return score_card.withColumn(
        "last_7_days_sku_sales", F.when(is_defined, trailing_sales * daily_row_count)
    )


def add_unlocated_sales_shop(
    market_days: DataFrame, unlocated_grid: DataFrame
) -> DataFrame:
    """Add a placeholder shop with no stock for sales without a location. Real shops keep their metrics."""
    placeholder = unlocated_grid.withColumns(
        {"schema_src": F.lit(BLANKS_SHOP), "msa": F.lit(BLANKS_MARKET)}
    )
    # Only a real shop with the same name can duplicate placeholder rows, so the others need no shuffle.
    matches_placeholder = F.col("schema_src").eqNullSafe(BLANKS_SHOP) & F.col(
        "msa"
    ).eqNullSafe(BLANKS_MARKET)
    deduplicated = (
        market_days.filter(matches_placeholder)
        .unionByName(placeholder, allowMissingColumns=True)
        .distinct()
    )
    combined = (
        market_days.filter(~matches_placeholder).distinct().unionByName(deduplicated)
    )
    return combined.select(
        "date", _trailing_window_start(), *market_days.drop("date").columns
    )


def _trailing_window_start() -> Column:
    return F.date_sub("date", DAYS_PER_WEEK).alias("last_7_days_begin")
