"""Compare each sale with the most recent stock reading at the time of sale."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwright.operators.joins import as_of_join, aggregate_for_skew_join
from shelfwright.stock.feed import SHELF_KEYS


def with_stock_at_sale(
    facts: DataFrame, readings: DataFrame, variants: DataFrame
) -> DataFrame:
    """As-of join uncancelled order lines to stock readings by item and location, and flag oversold lines."""
    item_ids = aggregate_for_skew_join(
        variants, ["variant_id"], F.min("inventory_item_id").alias("inventory_item_id")
    )
    sales = (
        facts.filter("NOT cancelled")
        .selectExpr(
            "line_id",
            "variant_id",
            "sales_location_id AS location_id",
            "created_at",
            "quantity",
        )
        .join(item_ids, "variant_id", "left")
    )
    return as_of_join(
        sales, readings, SHELF_KEYS, "created_at", "reading_at"
    ).selectExpr(
        "line_id",
        "variant_id",
        "inventory_item_id",
        "location_id AS sales_location_id",
        "created_at",
        "quantity",
        "reading_at",
        "available AS stock_before",
        "quantity > available AS oversold",
    )
