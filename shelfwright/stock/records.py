"""Enrich each day's latest stock update with variant, product and location, and apply manual corrections."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfwright.functions import stamps
from shelfwright.operators.joins import null_safe_join
from shelfwright.sources.rules import Rules

DESCRIPTION_COLUMNS = ["product_type", "product_title"]
ITEM_KEY = "inventory_item_id"
RECORD_KEYS = ["inventory_location", "variant_id", "inventory_update_utc_timestamp"]


def deduplicate_variants(product_variants: DataFrame) -> DataFrame:
    """Return the distinct variant rows. An item or variant ID may still appear in several differing rows."""
    columns = [
        "_sdc_source_key_id AS product_id",
        "id AS variant_id",
        "inventory_item_id",
        "sku AS sku_id",
    ]
    return product_variants.selectExpr(*columns).distinct()


def deduplicate_products(products: DataFrame) -> DataFrame:
    """Return the distinct product rows."""
    return products.selectExpr(
        "id AS product_id", "product_type", "title AS product_title"
    ).distinct()


def location_names(locations: DataFrame, rules: Rules) -> DataFrame:
    """Return the reporting names of each location, omitting excluded locations."""
    named_locations = locations.filter("name IS NOT NULL").selectExpr(
        "id AS location_id", "name AS inventory_location"
    )
    return (
        rules.without_excluded_locations(named_locations)
        .select("location_id", "inventory_location")
        .distinct()
    )


def build_item_lookup(variants: DataFrame, products: DataFrame) -> DataFrame:
    """Build a lookup from inventory item to every matching combination of variant and product."""
    items = variants.filter("inventory_item_id IS NOT NULL").join(
        products, "product_id", "left"
    )
    return items.select(
        "inventory_item_id", "variant_id", "sku_id", *DESCRIPTION_COLUMNS
    )


def enrich_updates(
    updates: DataFrame, items: DataFrame, locations: DataFrame, *extra_cols: str
) -> DataFrame:
    """Join updates to ``items`` and ``locations``, producing one record per combination of matches.

    The left joins preserve every update: stock for unknown items or excluded locations gets nulls and
    still counts toward its shop's total. ``extra_cols`` names additional update columns to keep.
    """
    return (
        updates.join(items, "inventory_item_id", "left")
        .join(locations, "location_id", "left")
        .select(
            F.col("updated_at").alias("inventory_update_utc_timestamp"),
            stamps.parse_local_time(F.col("updated_at")).alias(
                "inventory_update_local_timestamp"
            ),
            "inventory_location",
            "location_id",
            *items.drop("inventory_item_id").columns,
            "inventory_quantity",
            "current_inventory_indicator",
            "schema_src",
            *extra_cols,
        )
    )


def build_description_lookup(items: DataFrame, backfill: DataFrame) -> DataFrame:
    """Assign an order-preserving integer code, ``description``, to each variant's distinct types and titles.

    Most reports need these long strings only as tiebreakers, and can shuffle the code instead.
    """
    columns = ["variant_id", *DESCRIPTION_COLUMNS]
    descriptions = (
        items.select(columns)
        .union(backfill.select(columns))
        .repartition("variant_id")
        .distinct()
    )
    variant_window = Window.partitionBy("variant_id").orderBy(*DESCRIPTION_COLUMNS)
    return descriptions.withColumn("description", F.row_number().over(variant_window))


def encode_descriptions(df: DataFrame, descriptions: DataFrame) -> DataFrame:
    """Replace product type and title with their code from ``build_description_lookup``."""
    return null_safe_join(
        df, descriptions, ["variant_id", *DESCRIPTION_COLUMNS], "inner"
    ).drop(*DESCRIPTION_COLUMNS)


def decode_descriptions(df: DataFrame, descriptions: DataFrame) -> DataFrame:
    """Replace the code added by ``encode_descriptions`` with the product type and title."""
    code_index = df.columns.index("description")
    joined = df.join(descriptions, ["variant_id", "description"], "left")
    return joined.select(
        *df.columns[:code_index], *DESCRIPTION_COLUMNS, *df.columns[code_index + 1 :]
    )


def map_deletions_to_items(deletions: DataFrame, variants: DataFrame) -> DataFrame:
    """Expand each deletion to one row per inventory item of its variant, partitioned by item.

    Records that were just joined on the item key can then be matched without another shuffle.
    """
    item_deletions = deletions.join(
        variants.select("variant_id", ITEM_KEY), "variant_id"
    )
    return item_deletions.repartition(ITEM_KEY)


def apply_deletions(records: DataFrame, deletions: DataFrame) -> DataFrame:
    """Remove the records listed in ``deletions``. Null join keys never match."""
    join_keys = (
        [ITEM_KEY, *RECORD_KEYS] if ITEM_KEY in deletions.columns else RECORD_KEYS
    )
    return records.join(deletions.distinct(), join_keys, "left_anti").select(
        records.columns
    )


def apply_corrections(
    records: DataFrame, deletions: DataFrame, backfill: DataFrame
) -> DataFrame:
    """Apply deletions before appending the manual backfill, whose rows often reuse a deleted record's key."""
    return apply_deletions(records, deletions).drop(ITEM_KEY).unionByName(backfill)
