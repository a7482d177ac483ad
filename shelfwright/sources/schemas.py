"""Declared schemas of the source tables. Timestamps are timezone-naive and in UTC unless named local."""

from __future__ import annotations

from pyspark.sql.types import (
    DataType,
    DateType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
    TimestampType,
)

_LONG = LongType()
_INT = IntegerType()
_TEXT = StringType()
_DATE, _TIME = DateType(), TimestampNTZType()


def _build_schema(**columns: DataType) -> StructType:
    return StructType([StructField(name, dtype) for name, dtype in columns.items()])


SCHEMAS = {
    "inventory_levels": _build_schema(
        inventory_item_id=_LONG,
        location_id=_LONG,
        updated_at=_TEXT,
        available=_LONG,
        current_indicator=_TEXT,
        schema_src=_TEXT,
        synced_at=_TIME,
    ),
    "product_variants": _build_schema(
        id=_LONG, _sdc_source_key_id=_LONG, inventory_item_id=_LONG, sku=_TEXT
    ),
    "products": _build_schema(id=_LONG, product_type=_TEXT, title=_TEXT),
    "locations": _build_schema(id=_LONG, name=_TEXT),
    "wrong_history": _build_schema(
        inventory_location=_TEXT, variant_id=_LONG, inventory_update_utc_timestamp=_TEXT
    ),
    "inventory_backfill": _build_schema(
        inventory_update_utc_timestamp=_TEXT,
        inventory_update_local_timestamp=_TIME,
        inventory_location=_TEXT,
        location_id=_LONG,
        variant_id=_LONG,
        sku_id=_TEXT,
        product_type=_TEXT,
        product_title=_TEXT,
        inventory_quantity=_LONG,
        current_inventory_indicator=_TEXT,
        schema_src=_TEXT,
    ),
    "calendar_dates": _build_schema(date=_DATE),
    "catalog_loads": _build_schema(
        load_date=_TIME,
        variant_id=_LONG,
        product_name=_TEXT,
        macro_category=_TEXT,
        micro_category=_TEXT,
        target_selection=_TEXT,
        qty_per_bin=_INT,
        qty_of_bins=_INT,
        msa=_TEXT,
    ),
    "shop_orders": _build_schema(
        id=_LONG,
        created_at=_TIME,
        cancelled_at=_TIME,
        schema_src=_TEXT,
        location_id=_LONG,
        customer__first_name=_TEXT,
        customer__last_name=_TEXT,
        synced_at=_TIME,
    ),
    "order_lines": _build_schema(
        id=_LONG,
        _sdc_source_key_id=_LONG,
        variant_id=_LONG,
        quantity=_LONG,
        synced_at=_TIME,
    ),
    "refund_lines": _build_schema(
        id=_LONG, line_item_id=_LONG, quantity=_LONG, synced_at=_TIME
    ),
    "report_rules": _build_schema(
        rule_kind=_TEXT, match_text=_TEXT, market=_TEXT, location_id=_LONG
    ),
}

ORDER_TABLES = ("shop_orders", "order_lines", "refund_lines")

# The ingestion timestamp column of each table. Tables not listed here do not track arrival time.
ARRIVAL_COLUMNS = {
    "inventory_levels": "synced_at",
    "catalog_loads": "load_date",
    "shop_orders": "synced_at",
    "order_lines": "synced_at",
    "refund_lines": "synced_at",
}


def find_schema_mismatches(table: str, actual_schema: StructType) -> list[str]:
    """List missing columns and type mismatches against the schema of ``table``. Extra columns are ignored."""
    actual_types = {field.name: field.dataType for field in actual_schema}
    mismatches = []
    for field in SCHEMAS[table]:
        actual_type = actual_types.get(field.name)
        # Parquet stores instants in UTC, so they read correctly as timezone-naive UTC timestamps.
        is_utc_instant = actual_type == TimestampType() and field.dataType == _TIME
        if actual_type is None:
            mismatches.append(f"{table}.{field.name} is missing")
        elif actual_type != field.dataType and not is_utc_instant:
            expected_type = field.dataType.simpleString()
            mismatches.append(
                f"{table}.{field.name} is {actual_type.simpleString()}, expected {expected_type}"
            )
    return mismatches
