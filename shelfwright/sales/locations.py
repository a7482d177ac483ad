"""Orders by sales location: store traffic, and sales not attributed to any store."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwright.functions.times import DAYS_PER_WEEK, to_head_office_time
from shelfwright.operators.days import day_window
from shelfwright.sources.rules import Rules
from shelfwright.stock.calendar import Calendar
from shelfwright.workspace import checkpoint_dataframe


def located_orders(shop_orders: DataFrame, rules: Rules) -> DataFrame:
    """Return the order rows that have a sales location, including duplicates and cancelled orders."""
    orders_with_location = rules.with_sales_location(shop_orders).filter(
        "sales_location_id IS NOT NULL"
    )
    return orders_with_location.selectExpr(
        "id AS order_id",
        "created_at",
        "customer_name",
        "sales_location_id",
        "overridden",
    )


def count_daily_orders(orders: DataFrame) -> DataFrame:
    """Count order rows per sales location and day, in the head office time zone."""
    order_date = (
        to_head_office_time(F.col("created_at")).cast("date").alias("local_order_date")
    )
    dated_orders = orders.filter("created_at IS NOT NULL")
    return dated_orders.groupBy(order_date, "sales_location_id").agg(
        F.count("*").alias("count_of_orders")
    )


def with_trailing_order_counts(daily_orders: DataFrame) -> DataFrame:
    """Add ``last_7_day_sales``: the order count for the current day plus the seven preceding days."""
    trailing_window = day_window(
        ["sales_location_id"], "local_order_date", -DAYS_PER_WEEK, 0
    )
    return daily_orders.withColumn(
        "last_7_day_sales", F.sum("count_of_orders").over(trailing_window)
    )


def aggregate_unlocated_sales(location_sales: DataFrame) -> DataFrame:
    """Return net units per day and variant for orders with no sales location, such as web orders."""
    return location_sales.filter("sales_location_id IS NULL").drop("sales_location_id")


def densify_daily_sales(sales: DataFrame, calendar: Calendar) -> DataFrame:
    """Return a row per calendar day for each variant sold in the calendar range, filling missing sales with 0.

    If there are no sales, the grid still has one row per day, with a null variant.
    """
    daily_sales = sales.withColumnRenamed("local_order_date", "date")
    period_sales = checkpoint_dataframe(
        daily_sales.filter(F.col("date").between(calendar.first_day, calendar.last_day))
    )
    variants = period_sales.select("variant_id").distinct()
    if period_sales.isEmpty():
        variants = sales.sparkSession.sql("SELECT bigint(NULL) AS variant_id")
    return (
        calendar.expand(variants, calendar.first_day, calendar.last_day)
        .join(period_sales, ["variant_id", "date"], "left")
        .select("date", "day_of_week", "variant_id", "sku_sales_quantity")
        .fillna({"sku_sales_quantity": 0})
    )
