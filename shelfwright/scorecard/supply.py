"""Days of supply: how long stock would last at the trailing seven-day sales rate."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfwright.catalog.snapshots import LISTING_DAY_KEYS
from shelfwright.functions.numbers import coalesce_zero, clamp_non_negative, safe_divide
from shelfwright.functions.times import DAYS_PER_WEEK
from shelfwright.operators.days import day_window, with_trailing_totals
from shelfwright.operators.percentiles import estimated_percentiles

UNKNOWN = "unknown"
_ROLLUP_LEVELS = {
    "total": ["date"],
    "market": ["date", "msa"],
    "macro": ["date", "msa", "macro_category"],
    "micro": ["date", "msa", "macro_category", "micro_category"],
}


def market_supply(market_days: DataFrame, trailing_from: date) -> DataFrame:
    """Compute days of supply per day, shop and variant. Trailing sales only include days with a stock row."""
    trailing_window = day_window(
        ["variant_id", "schema_src"], "date", -DAYS_PER_WEEK, -1
    )
    trailing_sales = market_days.filter("variant_id IS NOT NULL").select(
        "date",
        "schema_src",
        "msa",
        "variant_id",
        "inventory_quantity",
        F.sum("sku_sales_quantity")
        .over(trailing_window)
        .alias("last_7_days_sku_sales"),
    )
    return _with_days_of_supply(trailing_sales.filter(F.col("date") >= trailing_from))


def location_supply(
    daily_stock: DataFrame, location_sales: DataFrame, trailing_from: date
) -> DataFrame:
    """Compute days of supply per day, location and variant, including sales on days with unknown stock."""
    sales = location_sales.selectExpr(
        "variant_id",
        "sales_location_id AS location_id",
        "local_order_date AS date",
        "sku_sales_quantity",
    )
    valid_stock = daily_stock.filter(
        "inventory_location IS NOT NULL AND variant_id IS NOT NULL"
    )
    stock = valid_stock.filter(F.col("date") >= trailing_from).select(
        "date",
        "inventory_location",
        "location_id",
        "msa",
        "variant_id",
        "inventory_quantity",
    )
    lookback_days = {
        "sku_sales_quantity": range(1),
        "last_7_days_sku_sales": range(1, DAYS_PER_WEEK + 1),
    }
    # Co-partition with daily stock so the lookup shuffles neither side.
    sales = sales.repartition("variant_id")
    return _with_days_of_supply(
        with_trailing_totals(
            stock,
            sales,
            ["variant_id", "location_id"],
            "sku_sales_quantity",
            lookback_days,
        )
    )


def with_categories(df: DataFrame, filled_catalog: DataFrame) -> DataFrame:
    """Add each listing's categories from the catalog, defaulting to ``unknown``."""
    category_cols = ["macro_category", "micro_category"]
    joined = df.join(
        filled_catalog.select(*LISTING_DAY_KEYS, *category_cols),
        LISTING_DAY_KEYS,
        "left",
    )
    return joined.fillna(UNKNOWN, category_cols)


def build_supply_rollup(supply: DataFrame, filled_catalog: DataFrame) -> DataFrame:
    """Roll up ``market_supply`` per day to the micro category, macro category, market and total levels.

    A distinct count would shuffle every row once per level. Instead, each variant's first row in a group is
    flagged within its existing partition, and the flags are summed like the other metrics.
    """
    detail_keys = _ROLLUP_LEVELS["micro"]
    variant_window = Window.partitionBy("variant_id", "date").orderBy(*detail_keys)
    first_row_flags = {
        level: ~F.lag(F.struct(*keys)).over(variant_window).eqNullSafe(F.struct(*keys))
        for level, keys in _ROLLUP_LEVELS.items()
    }
    detail_totals = (
        with_categories(supply, filled_catalog)
        .fillna(UNKNOWN, ["msa"])
        .withColumns(first_row_flags)
        .groupBy(*detail_keys)
        .agg(
            *(F.count_if(level).alias(level) for level in _ROLLUP_LEVELS),
            F.sum(clamp_non_negative("inventory_quantity")).alias("stock"),
            F.sum(coalesce_zero("last_7_days_sku_sales")).alias("sold"),
        )
    )
    level_structs = [
        F.struct(
            F.lit(level).alias("level"),
            *(F.when(F.lit(key in keys), F.col(key)).alias(key) for key in detail_keys),
            F.col(level).alias("variants"),
        )
        for level, keys in _ROLLUP_LEVELS.items()
    ]
    return _with_days_of_supply(
        detail_totals.select(F.inline(F.array(*level_structs)), "stock", "sold")
        .groupBy("date", "level", *detail_keys[1:])
        .agg(
            F.sum("variants").alias("variant_count"),
            F.sum("stock").alias("inventory_quantity"),
            F.sum("sold").alias("last_7_days_sku_sales"),
        )
    )


def estimate_supply_quantiles(supply: DataFrame) -> DataFrame:
    """Estimate the 10th, 50th and 90th percentiles of ``location_supply`` per day and market."""
    percentiles = {"p10": 10, "p50": 50, "p90": 90}
    non_null = supply.filter("days_of_supply IS NOT NULL")
    count = F.count("*").alias("value_count")
    return estimated_percentiles(
        non_null,
        ["date", "msa"],
        "days_of_supply",
        percentiles,
        count,
        rank_error=0.002,
    )


def estimate_lost_sales(supply: DataFrame) -> DataFrame:
    """Estimate unit sales lost to stockouts per location and variant, using the in-stock sales rate."""
    totals = supply.groupBy("inventory_location", "variant_id").agg(
        F.expr("count_if(inventory_quantity > 0) AS in_stock_days"),
        F.expr("count_if(inventory_quantity <= 0) AS out_days"),
        F.expr("sum(if(inventory_quantity > 0, sku_sales_quantity, 0)) AS sold"),
        F.expr(
            "sum(if(inventory_quantity <= 0, sku_sales_quantity, 0)) AS sold_while_out"
        ),
    )
    return totals.filter("in_stock_days > 0 AND out_days > 0").selectExpr(
        "inventory_location",
        "variant_id",
        "in_stock_days",
        "out_days",
        "sold / in_stock_days AS daily_rate",
        "sold_while_out",
        # Divide last so floating-point error cannot turn a zero loss into a nonzero value.
        "greatest(sold * out_days - sold_while_out * in_stock_days, 0) / in_stock_days AS lost_units",
    )


def find_dead_stock(
    store_days: DataFrame, report_day: date, lookback_days: int = 28
) -> DataFrame:
    """Find location-variant pairs with stock but no sales on all ``lookback_days`` ending on ``report_day``."""
    is_recent = F.col("date") > report_day - timedelta(days=lookback_days)
    is_idle = is_recent & F.expr("inventory_quantity > 0 AND sku_sales_quantity <= 0")
    stock_activity = (
        store_days.filter(F.col("date") <= report_day)
        .groupBy("inventory_location", "variant_id", "msa")
        .agg(
            F.max_by("inventory_quantity", "date").alias("inventory_quantity"),
            F.expr("max(if(sku_sales_quantity > 0, date, NULL)) AS last_sale_date"),
            F.count_if(is_idle).alias("idle_days"),
        )
    )
    return stock_activity.filter(F.col("idle_days") == lookback_days).drop("idle_days")


def _with_days_of_supply(df: DataFrame) -> DataFrame:
    stock = F.expr("if(inventory_quantity < 0, 0, inventory_quantity)")
    return df.withColumn(
        "days_of_supply",
        safe_divide(DAYS_PER_WEEK * stock, F.col("last_7_days_sku_sales")),
    )
