"""Net sales using the scorecard's counting rules.

The scorecard drops exact duplicates but does not resolve record versions: an edited line is counted with
both quantities, equal refunds on a line are counted once, and different refunds fan out the line.
``sales.settled`` counts each record once, and the ``net_sales_audit`` query shows where the two differ.
"""

from __future__ import annotations

from datetime import date, datetime, time, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwright.functions.times import timestamp_ntz_literal, add_hours
from shelfwright.operators.joins import skew_safe_left_join

# A sales day starts at 04:00 UTC in all markets, regardless of daylight saving time.
SALES_DAY_START_HOUR = 4
SKU_DAY_KEYS = ["local_order_date", "schema_src", "variant_id"]
LOCATION_SKU_DAY_KEYS = ["local_order_date", "sales_location_id", "variant_id"]


def sales_day_start(day: date) -> datetime:
    """Return the start time of a sales day in UTC."""
    return datetime.combine(day, time()) + timedelta(hours=SALES_DAY_START_HOUR)


def filter_from_sales_day(orders: DataFrame, sales_from: date) -> DataFrame:
    """Keep rows created on or after sales day ``sales_from``, adding their sales day as ``local_order_date``."""
    created_at = F.col("created_at")
    recent_orders = orders.filter(
        created_at >= timestamp_ntz_literal(sales_day_start(sales_from))
    )
    return recent_orders.withColumn(
        "local_order_date", add_hours(created_at, -SALES_DAY_START_HOUR).cast("date")
    )


def counted_orders(orders: DataFrame, sales_from: date, *extra_cols: str) -> DataFrame:
    """Return distinct uncancelled order versions, even if another version of the order is cancelled."""
    uncancelled = filter_from_sales_day(orders, sales_from).filter(
        "cancelled_at IS NULL"
    )
    return uncancelled.selectExpr(
        "local_order_date", "schema_src", "id AS order_id", *extra_cols
    ).distinct()


def counted_lines(order_lines: DataFrame) -> DataFrame:
    """Return distinct order line versions with a non-null variant."""
    columns = [
        "_sdc_source_key_id AS order_id",
        "id AS line_id",
        "variant_id",
        "quantity",
    ]
    return order_lines.filter("variant_id IS NOT NULL").selectExpr(*columns).distinct()


def counted_refunds(refund_lines: DataFrame) -> DataFrame:
    """Return the distinct refund quantities for each order line."""
    return refund_lines.selectExpr(
        "line_item_id AS line_id", "quantity AS refund_quantity"
    ).distinct()


def net_lines(
    orders: DataFrame,
    lines: DataFrame,
    refunds: DataFrame,
    line_orders: DataFrame | None = None,
) -> DataFrame:
    """Return one row per counted order, line and refund. Orders without lines are kept with zero quantities.

    If ``lines`` was repartitioned, pass ``line_orders`` to supply its ``order_id`` values without that shuffle.
    """
    lines_with_refunds = lines.join(refunds, "line_id", "left")
    return skew_safe_left_join(
        orders, lines_with_refunds, "order_id", line_orders
    ).selectExpr(
        *orders.columns,
        "line_id",
        "variant_id",
        "coalesce(quantity, 0) AS sales_quantity",
        "coalesce(refund_quantity, 0) AS refund_quantity",
    )


def aggregate_sales_by_shop(lines: DataFrame) -> DataFrame:
    """Sum sold, refunded and net units per day, shop and variant. Refunds are attributed to the order date."""
    totals = lines.groupBy(*SKU_DAY_KEYS).agg(
        F.sum("sales_quantity").alias("sales_quantity"),
        F.sum("refund_quantity").alias("refund_quantity"),
    )
    return totals.selectExpr(
        "*", "sales_quantity - refund_quantity AS sku_sales_quantity"
    )


def aggregate_sales_by_location(lines: DataFrame) -> DataFrame:
    """Sum net units per day, sales location and variant."""
    net_units = F.expr("sum(sales_quantity - refund_quantity) AS sku_sales_quantity")
    return lines.groupBy(*LOCATION_SKU_DAY_KEYS).agg(net_units)
