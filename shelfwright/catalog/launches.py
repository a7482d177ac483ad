"""Launch metrics for new listings: first stock dates, first sale and trial-period sales."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfwright.functions.numbers import coalesce_zero, safe_divide

_LISTING_KEYS = ["variant_id", "msa"]


def find_new_listings(
    snapshots: DataFrame, daily_loads: DataFrame, since: date
) -> DataFrame:
    """Return listings first seen on or after ``since``, with that ``listed_date``. Relistings do not count.

    Listings in the earliest snapshot are also excluded, because there is no history before it.
    """
    first_snapshot_date = daily_loads.agg(F.min("snapshot_date")).scalar()
    first_seen = snapshots.groupBy(*_LISTING_KEYS).agg(
        F.min("date").alias("listed_date")
    )
    return first_seen.filter(
        (F.col("listed_date") >= since) & (F.col("listed_date") > first_snapshot_date)
    )


def add_launch_metrics(
    launches: DataFrame, location_days: DataFrame, trial_days: int = 28
) -> DataFrame:
    """Add each launch's first warehouse, store and sale dates, and its trial-period sales metrics."""
    is_store = ~F.col("is_warehouse")
    in_stock = F.col("inventory_quantity") > 0
    days_since_listing = F.datediff("date", "listed_date")
    in_trial = is_store & days_since_listing.between(0, trial_days - 1)

    def first_date(condition: Column) -> Column:
        return F.min(F.when(condition & (days_since_listing >= 0), F.col("date")))

    by_launch = location_days.join(launches, _LISTING_KEYS, "right").groupBy(
        *_LISTING_KEYS, "listed_date"
    )
    return by_launch.agg(
        first_date(~is_store & in_stock).alias("first_warehouse_date"),
        first_date(is_store & in_stock).alias("first_store_date"),
        first_date(is_store & (F.col("sku_sales_quantity") > 0)).alias(
            "first_sale_date"
        ),
        F.count_if(in_trial).alias("trial_store_days"),
        coalesce_zero(F.sum(F.when(in_trial, F.col("sku_sales_quantity")))).alias(
            "trial_units"
        ),
    ).withColumn(
        "units_per_store_day",
        safe_divide(F.col("trial_units"), F.col("trial_store_days")),
    )
