"""Data quality checks for the replicated source tables. Failures are reported and never fail a job."""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfwright.catalog.snapshots import is_valid_listing
from shelfwright.functions import stamps
from shelfwright.functions.numbers import coalesce_zero
from shelfwright.operators.joins import broadcast_if_small
from shelfwright.operators.series import SeriesSpec
from shelfwright.sources.rules import Rules
from shelfwright.sources.shop import Sources

TABLES_WITH_IDS = (
    "products",
    "product_variants",
    "locations",
    "shop_orders",
    "order_lines",
    "refund_lines",
)
CHECKED_TABLES = (*TABLES_WITH_IDS, "inventory_levels", "report_rules")

# {table: {check name: (foreign key column, parent table, parent key column)}}
FOREIGN_KEYS = {
    "inventory_levels": {
        "unknown_location": ("location_id", "locations", "id"),
        "unknown_item": ("inventory_item_id", "product_variants", "inventory_item_id"),
    },
    "product_variants": {"unknown_product": ("_sdc_source_key_id", "products", "id")},
    "order_lines": {
        "unknown_order": ("_sdc_source_key_id", "shop_orders", "id"),
        "unknown_variant": ("variant_id", "product_variants", "id"),
    },
    "refund_lines": {"unknown_line": ("line_item_id", "order_lines", "id")},
}


def run_source_checks(sources: Sources) -> DataFrame:
    """Run all source checks and return the failed and total row counts per table and check."""
    results = [_check_versions(table, sources[table]) for table in TABLES_WITH_IDS]
    results.append(
        _check_feed(sources["inventory_levels"], Rules(sources["report_rules"]))
    )
    for table, constraints in FOREIGN_KEYS.items():
        for check_name, (foreign_key, parent_table, parent_key) in constraints.items():
            child_keys = sources[table].select(foreign_key)
            parent_keys = sources[parent_table].select(parent_key)
            results.append(
                _check_foreign_key(table, check_name, child_keys, parent_keys)
            )
    return reduce(DataFrame.union, results)


def audit_loads(loads: DataFrame) -> DataFrame:
    """Count rows per catalog load and flag loads with no valid listings or under half the previous load's."""
    load_counts = (
        loads.groupBy("load_date", "variant_id", "msa")
        .agg(F.count("*").alias("copies"))
        .groupBy("load_date")
        .agg(
            F.sum("copies").alias("row_count"),
            F.sum(_copies_if(is_valid_listing())).alias("usable_rows"),
            F.count_if(is_valid_listing()).alias("listings"),
        )
    )
    load_series = SeriesSpec([], ["load_date"], F.col("load_date").cast("date"))
    compared = load_series.with_neighbours(
        load_counts, {"previous_listings": "listings"}, {"next_load": "load_date"}
    )
    return compared.selectExpr(
        *load_counts.columns,
        "NOT date(next_load) <=> date(load_date) AS chosen",
        "previous_listings",
        "listings = 0 OR coalesce(2 * listings < previous_listings, false) AS suspect",
    )


def remove_suspect_loads(loads: DataFrame) -> DataFrame:
    """Drop the rows of catalog loads that ``audit_loads`` flags as suspect."""
    suspect_loads = broadcast_if_small(
        audit_loads(loads).filter("suspect").select("load_date")
    )
    return loads.join(suspect_loads, "load_date", "left_anti")


def _count_row_copies(df: DataFrame) -> DataFrame:
    """Deduplicate rows, ignoring ``synced_at``, and add each row's occurrence count as ``copies``."""
    content = df.drop("synced_at")
    return content.groupBy(*content.columns).agg(F.count("*").alias("copies"))


def _copies_if(condition: Column) -> Column:
    return F.when(condition, F.col("copies")).otherwise(0)


def _check_versions(table: str, df: DataFrame) -> DataFrame:
    versions = _count_row_copies(df)
    id_counts = versions.groupBy("id").agg(
        F.sum("copies").alias("copies"), F.count("*").alias("versions")
    )
    failures = {
        "repeated_row": F.expr("copies - versions"),
        "conflicting_id": _copies_if(F.expr("versions > 1")),
    }
    return _summarise_failures(table, id_counts, failures)


def _check_feed(levels: DataFrame, rules: Rules) -> DataFrame:
    failures = {
        "repeated_row": F.expr("copies - 1"),
        "invalid_stamp": _copies_if(~stamps.is_valid(F.col("updated_at"))),
        "unmapped_shop": _copies_if(~F.col("has_market_rule")),
    }
    return _summarise_failures(
        "inventory_levels",
        rules.with_market_rule_flag(_count_row_copies(levels)),
        failures,
    )


def _check_foreign_key(
    table: str, check_name: str, child_keys: DataFrame, parent_keys: DataFrame
) -> DataFrame:
    parent_lookup = (
        parent_keys.toDF("key").distinct().selectExpr("key", "true AS known")
    )
    key_counts = _count_row_copies(child_keys.toDF("key")).join(
        parent_lookup, "key", "left"
    )
    return _summarise_failures(
        table,
        key_counts,
        {check_name: _copies_if(F.expr("key IS NOT NULL AND known IS NULL"))},
    )


def _summarise_failures(
    table: str, row_counts: DataFrame, failures: Mapping[str, Column]
) -> DataFrame:
    failure_counts = F.array(
        *(coalesce_zero(F.sum(failed_rows)) for failed_rows in failures.values())
    )
    counts_by_check = F.map_from_arrays(F.lit(list(failures)), failure_counts)
    return row_counts.agg(
        counts_by_check.alias("failed"),
        coalesce_zero(F.sum("copies")).alias("total_rows"),
    ).select(
        F.lit(table).alias("table_name"),
        F.explode("failed").alias("check_name", "failed_rows"),
        "total_rows",
    )
