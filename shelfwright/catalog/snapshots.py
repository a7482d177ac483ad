"""Build daily catalog snapshots and listing history from full catalog loads."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfwright.functions.times import to_head_office_time
from shelfwright.operators.days import with_run_number
from shelfwright.operators.greatest import greatest_per_key, top_per_key
from shelfwright.operators.joins import broadcast_if_small
from shelfwright.operators.series import SeriesSpec
from shelfwright.stock.calendar import Calendar

LISTING_DAY_KEYS = ["variant_id", "date", "msa"]
PLACEHOLDER_VARIANT_ID = 1
UNASSIGNED_CATEGORY = "0"

# Maps catalog market labels to market codes. Labels that are already codes are omitted.
MARKET_CODES = {
    "Miami": ["MIA"],
    "New York": ["NYC"],
    "Los Angeles": ["LAX"],
    "San Francisco": ["SFO"],
    "Dallas": ["DAL"],
    "Portland": ["POR"],
    "BAL/WAS": ["BAL", "WAS"],
}

_TRACKED_COLUMNS = [
    "macro_category",
    "micro_category",
    "target_selection",
    "qty_per_bin",
    "qty_of_bins",
]
_DEDUP_ORDER_COLUMNS = [
    "qty_of_bins",
    "qty_per_bin",
    "product_name",
    "macro_category",
    "micro_category",
    "target_selection",
]


def is_valid_listing() -> Column:
    """Return whether a catalog row has a non-placeholder variant and a market. Never null."""
    return F.expr(
        f"variant_id IS NOT NULL AND variant_id != {PLACEHOLDER_VARIANT_ID} AND msa IS NOT NULL"
    )


def null_if_unassigned(category_col: str) -> Column:
    """Replace the unassigned placeholder in a category column with null."""
    return F.when(
        F.col(category_col) != UNASSIGNED_CATEGORY, F.col(category_col)
    ).alias(category_col)


def target_quantity() -> Column:
    """Return the target number of units for each location in the market."""
    return F.expr("bigint(qty_of_bins) * qty_per_bin")


def chosen_loads(loads: DataFrame) -> DataFrame:
    """Select the latest load for each UTC day (``snapshot_date``).

    A day is dropped if its latest load has no valid listings, even if an earlier load had some.
    """
    load_times = loads.groupBy(F.expr("date(load_date) AS snapshot_date")).agg(
        F.expr("max(load_date) AS load_date"),
        F.max(F.when(is_valid_listing(), F.col("load_date"))).alias("usable"),
    )
    daily_loads = load_times.filter("load_date = usable").drop("usable")
    return broadcast_if_small(
        daily_loads.withColumn(
            "load_timestamp", to_head_office_time(F.col("load_date"))
        )
    )


def get_effective_load_time(daily_loads: DataFrame, day: Column) -> datetime | None:
    """Return the timestamp of the latest selected load on or before ``day``, or None if there is none."""
    return (
        daily_loads.filter(F.col("snapshot_date") <= day)
        .agg(F.max("load_date"))
        .first()[0]
    )


def build_daily_snapshots(loads: DataFrame, daily_loads: DataFrame) -> DataFrame:
    """Return the distinct listings of the selected loads. Conflicting rows for a listing are all kept.

    The result is partitioned by variant, like daily stock, and sorted by ``LISTING_DAY_KEYS``, so
    deduplication and joins share one shuffle and one sort. Sorting before the shuffle keeps a variant's
    listings adjacent, which greatly improves compression of their string columns.
    """
    code_map = F.map_from_arrays(
        F.lit(list(MARKET_CODES)), F.lit(list(MARKET_CODES.values()))
    )
    listings = (
        loads.filter(is_valid_listing())
        .join(daily_loads, "load_date")
        .select(
            "load_timestamp",
            F.col("snapshot_date").alias("date"),
            "variant_id",
            "product_name",
            null_if_unassigned("macro_category"),
            null_if_unassigned("micro_category"),
            "target_selection",
            "qty_per_bin",
            "qty_of_bins",
            F.explode(
                F.coalesce(F.try_element_at(code_map, "msa"), F.array("msa"))
            ).alias("msa"),
        )
        .sortWithinPartitions("variant_id", "msa", "date")
        .repartition("variant_id")
    )
    # Avoid ``distinct`` here: the optimizer would eliminate the sort above as redundant.
    dedup_keys = [*LISTING_DAY_KEYS, *listings.drop(*LISTING_DAY_KEYS).columns]
    return top_per_key(listings, dedup_keys, ["variant_id"], 1, "copy").drop("copy")


def forward_fill_snapshots(
    snapshots: DataFrame, daily_loads: DataFrame, calendar: Calendar
) -> DataFrame:
    """Forward-fill to one row per day and listing. On conflict, prefer more bins, then more units per bin."""
    version_count = F.count("*").alias("versions")
    deduplicated = greatest_per_key(
        snapshots, LISTING_DAY_KEYS, _DEDUP_ORDER_COLUMNS, version_count, id_first=True
    )
    series_spec = SeriesSpec([], ["snapshot_date"], F.year("snapshot_date"))
    validity_periods = series_spec.with_neighbours(
        daily_loads, following={"replaced": "snapshot_date"}
    )
    effective_listings = deduplicated.withColumnRenamed("date", "snapshot_date").join(
        validity_periods, "snapshot_date"
    )
    valid_to = F.coalesce(F.date_sub("replaced", 1), calendar.last_day)
    return calendar.expand(effective_listings, F.col("snapshot_date"), valid_to).select(
        "date",
        "variant_id",
        "msa",
        "snapshot_date",
        "versions",
        "product_name",
        *_TRACKED_COLUMNS,
    )


def build_listing_history(filled_catalog: DataFrame, calendar: Calendar) -> DataFrame:
    """Return one SCD Type 2 row per listing and run of consecutive days with equal categories, tier and bins."""
    listing_keys = ["variant_id", "msa"]
    daily_listings = filled_catalog.withColumn(
        "target_selection", F.lower("target_selection")
    )
    versions = (
        with_run_number(
            daily_listings, listing_keys, "date", "version", same=_TRACKED_COLUMNS
        )
        .groupBy(*listing_keys, "version", *_TRACKED_COLUMNS)
        .agg(F.min("date").alias("valid_from"), F.max("date").alias("valid_to"))
    )
    is_current = (F.col("valid_to") == calendar.last_day).alias("is_current")
    return versions.select(
        *listing_keys,
        "version",
        "valid_from",
        "valid_to",
        is_current,
        *_TRACKED_COLUMNS,
    )
