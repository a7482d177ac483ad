"""Catalog reports over a source directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shelfwright.catalog import identity, launches, snapshots
from shelfwright.plans.stages import Stages
from shelfwright.settings import DEFAULTS, Settings
from shelfwright.sources.shop import Sources


def product_snapshot(spark: SparkSession, folder: str) -> DataFrame:
    """Return each day's latest catalog load, with normalized categories and market codes."""
    return Stages.read(spark, folder).snapshots


def catalog_daily_filled(
    spark: SparkSession, folder: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return one catalog row per day, variant and market, forward-filled over days without a load."""
    return Stages.read(spark, folder, settings).filled_catalog


def catalog_history(
    spark: SparkSession, folder: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the SCD Type 2 history of each listing's categories, tier and bins."""
    stages = Stages.read(spark, folder, settings)
    return snapshots.build_listing_history(stages.filled_catalog, stages.calendar)


def listing_launches(
    spark: SparkSession, folder: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return each new listing's first warehouse, store and sale dates, to identify stalled launches."""
    stages = Stages.read(spark, folder, settings)
    new_listings = launches.find_new_listings(
        stages.snapshots, stages.chosen_loads, settings.trailing_from
    )
    return launches.add_launch_metrics(
        new_listings, stages.rules.with_warehouse_flag(stages.location_supply)
    )


def variant_identity_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Group variants that share inventory items or SKUs, so a re-created variant keeps its history."""
    return identity.group_linked_variants(
        Sources.read(spark, folder)["product_variants"]
    )
