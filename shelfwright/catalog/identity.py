"""Entity resolution for variants that were deleted and re-created."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwright.operators.components import with_connected_component
from shelfwright.operators.joins import with_group_aggregates
from shelfwright.workspace import checkpoint_dataframe


def group_linked_variants(product_variants: DataFrame) -> DataFrame:
    """Group variants that share an inventory item or a SKU, directly or transitively.

    Each variant is linked only to the smallest id with the same item or SKU, so the edge count for a
    widely shared key is linear rather than quadratic.
    """
    item_expr = "'item ' || inventory_item_id"
    sku_expr = "'sku ' || nullif(lower(trim(sku)), '')"
    match_keys = product_variants.selectExpr(
        "id AS a", f"explode(array({item_expr}, {sku_expr})) AS mark"
    )
    edges = with_group_aggregates(
        match_keys.dropna().distinct(), "mark", F.min("a").alias("b")
    )
    components = checkpoint_dataframe(
        with_connected_component(
            product_variants.selectExpr("id AS node").distinct(), edges
        )
    )
    group_aggregates = [
        F.min("node").alias("group_id"),
        F.count("*").alias("group_size"),
    ]
    grouped = with_group_aggregates(components, "component", *group_aggregates)
    return grouped.selectExpr("node AS variant_id", "group_id", "group_size")
