"""Order facts, deduplicated to the most recently synced version of each order, line and refund."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfwright.functions.numbers import safe_divide
from shelfwright.operators.greatest import greatest_per_key
from shelfwright.sources.rules import Rules


def get_latest_versions(
    versions: DataFrame, *extra_aggs: Column, by_id: bool = False
) -> DataFrame:
    """Return the most recently synced version per ``id``, breaking ties by the greatest values in column order.

    With ``by_id``, the result stays partitioned by ``id``. A join on it then avoids a shuffle, but cannot
    split a skewed key.
    """
    order_cols = [
        "synced_at",
        *(name for name in versions.columns if name not in ("id", "synced_at")),
    ]
    return greatest_per_key(
        versions, ["id"], order_cols, *extra_aggs, id_first=by_id
    ).drop("synced_at")


def deduplicate_orders(shop_orders: DataFrame, rules: Rules | None = None) -> DataFrame:
    """Return one row per order, adding ``sales_location_id`` if ``rules`` is given.

    An order is cancelled if any of its versions is, since versions can arrive out of order.
    """
    any_cancelled = F.expr("bool_or(cancelled_at IS NOT NULL) AS cancelled")
    base_cols = ["id AS order_id", "schema_src", "created_at"]
    if rules is None:
        pruned_orders = shop_orders.drop(
            "location_id", "customer__first_name", "customer__last_name"
        )
        return get_latest_versions(pruned_orders, any_cancelled).selectExpr(
            *base_cols, "cancelled"
        )
    orders_with_location = rules.with_sales_location(
        get_latest_versions(shop_orders, any_cancelled)
    )
    return orders_with_location.selectExpr(*base_cols, "sales_location_id", "cancelled")


def line_facts(
    orders: DataFrame, order_lines: DataFrame, refund_lines: DataFrame
) -> DataFrame:
    """Return one row per order line, with its refunded units and order details from ``deduplicate_orders``."""
    lines = get_latest_versions(order_lines, by_id=True).selectExpr(
        "id AS line_id", "_sdc_source_key_id AS order_id", "variant_id", "quantity"
    )
    refund_totals = (
        get_latest_versions(refund_lines)
        .groupBy(F.col("line_item_id").alias("line_id"))
        .agg(F.sum("quantity").alias("refund_quantity"))
    )
    return (
        lines.join(refund_totals, "line_id", "left")
        .join(orders, "order_id")
        .selectExpr(
            "line_id",
            *orders.columns,
            "variant_id",
            "coalesce(quantity, 0) AS quantity",
            "coalesce(refund_quantity, 0) AS refund_quantity",
        )
    )


def compute_return_rates(facts: DataFrame) -> DataFrame:
    """Compute the order cancellation rate and unit refund rate per shop and variant."""
    order_totals = (
        facts.filter("variant_id IS NOT NULL")
        .groupBy("order_id", "variant_id", "schema_src", "cancelled")
        .agg(
            F.sum("quantity").alias("sold"), F.sum("refund_quantity").alias("refunded")
        )
    )
    variant_totals = order_totals.groupBy("schema_src", "variant_id").agg(
        F.count("*").alias("order_count"),
        F.count_if("cancelled").alias("cancelled_orders"),
        F.expr("count_if(cancelled) / count(*) AS cancel_rate"),
        F.expr("sum(if(cancelled, 0, sold)) AS units_sold"),
        F.expr("sum(if(cancelled, 0, refunded)) AS units_refunded"),
    )
    return variant_totals.withColumn(
        "refund_rate", safe_divide(F.col("units_refunded"), F.col("units_sold"))
    )
