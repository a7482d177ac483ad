"""Weekly score card summaries and pre-aggregated totals for the dashboard filters."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwright.functions.numbers import clamp_non_negative, safe_divide
from shelfwright.functions.times import DAYS_PER_WEEK, week_start
from shelfwright.operators.days import lag_one_week
from shelfwright.scorecard.supply import with_categories


def summarize_by_week_and_category(
    market_days: DataFrame, filled_catalog: DataFrame
) -> DataFrame:
    """Compute units sold, average stock, turnover, in-stock rate and growth per week, shop and macro category."""
    segment_keys = ["schema_src", "macro_category"]
    daily_totals = (
        with_categories(market_days.filter("variant_id IS NOT NULL"), filled_catalog)
        .groupBy("date", *segment_keys)
        .agg(
            F.sum("sku_sales_quantity").alias("sold"),
            F.sum(clamp_non_negative("inventory_quantity")).alias("stock"),
            F.expr("count_if(inventory_quantity > 0) AS in_stock"),
            F.count("inventory_quantity").alias("counted"),
        )
    )
    weekly_totals = daily_totals.groupBy(
        week_start(F.col("date")).alias("week_start"), *segment_keys
    ).agg(
        F.count("*").alias("days"),
        F.sum("sold").alias("units_sold"),
        F.avg("stock").alias("average_stock"),
        safe_divide(F.sum("sold"), F.avg("stock")).alias("turnover"),
        safe_divide(F.sum("in_stock"), F.sum("counted")).alias("in_stock_rate"),
    )
    units_change = F.col("units_sold") - lag_one_week(
        "units_sold", segment_keys, "week_start"
    )
    return weekly_totals.withColumn("units_change", units_change)


def find_unexplained_losses(market_days: DataFrame) -> DataFrame:
    """Find the weeks in which a shop's stock of a variant fell by more than the units sold.

    Deliveries are not recorded, so they can mask a loss but never cause a false positive.
    """
    sunday_stock = F.when(
        F.weekday("date") == DAYS_PER_WEEK - 1, F.col("inventory_quantity")
    )
    weekly_totals = (
        market_days.filter("variant_id IS NOT NULL")
        .groupBy(
            week_start(F.col("date")).alias("week_start"), "schema_src", "variant_id"
        )
        .agg(
            F.sum("sku_sales_quantity").alias("units_sold"),
            F.max(sunday_stock).alias("closing_quantity"),
        )
    )
    opening_quantity = lag_one_week(
        "closing_quantity", ["variant_id", "schema_src"], "week_start"
    )
    balances = weekly_totals.withColumn(
        "opening_quantity", opening_quantity
    ).selectExpr(
        "week_start",
        "schema_src",
        "variant_id",
        "opening_quantity",
        "units_sold",
        "closing_quantity",
        "opening_quantity - units_sold - closing_quantity AS unexplained_loss",
    )
    return balances.filter("unexplained_loss > 0")


def build_dashboard_cube(score_card: DataFrame) -> DataFrame:
    """Compute score card totals for every combination of market, weekday and assortment tier.

    Rows are pre-aggregated per variant so the cube expands those aggregates instead of the daily rows.
    Distinct variants are then counted within their existing partitions, and only the totals are shuffled.
    """
    dimensions = ["msa", "day_of_week", "target_selection"]
    variant_totals = score_card.groupBy("variant_id", *dimensions).agg(
        F.count("*").alias("row_count"),
        F.expr("count_if(inventory_quantity <= 0) AS out_of_stock_rows"),
        F.sum("sku_sales_quantity").alias("units_sold"),
    )
    sums = [
        F.sum(name).alias(name)
        for name in ("row_count", "out_of_stock_rows", "units_sold")
    ]
    # Unlike ``cube``, ``explode`` preserves the partitioning by variant.
    exploded = variant_totals.withColumn(
        "rolled_up", F.explode(F.lit(list(range(2 ** len(dimensions)))))
    )
    masked_dimensions = {
        name: F.when(F.bit_get("rolled_up", F.lit(bit)) == 0, F.col(name))
        for bit, name in enumerate(reversed(dimensions))
    }
    subtotals = (
        exploded.withColumns(masked_dimensions)
        .groupBy("variant_id", "rolled_up", *dimensions)
        .agg(*sums)
    )
    return subtotals.groupBy("rolled_up", *dimensions).agg(
        *sums, F.count("variant_id").alias("variant_count")
    )
