"""Refill reports built from a source folder. The published dashboard tables are in ``plans.queries``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwright.plans.stages import Stages
from shelfwright.quality.sources import remove_suspect_loads
from shelfwright.refill import allocation, backtest, planning, shelves
from shelfwright.settings import DEFAULTS, Settings


def replenishment_with_traffic(
    spark: SparkSession, folder: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return refill needs with each location's trailing order count, for prioritising busy stores."""
    stages = Stages.read(spark, folder, settings)
    return shelves.with_traffic(stages.listed_stock, stages.traffic)


def bin_replenishment(
    spark: SparkSession, folder: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return refill needs in whole bins instead of single units."""
    return shelves.with_bin_counts(Stages.read(spark, folder, settings).listed_stock)


def warehouse_shortfall(
    spark: SparkSession, folder: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Report where store need exceeds warehouse supply, including need that the refill report excludes."""
    return allocation.find_shortfalls(Stages.read(spark, folder, settings).store_needs)


def store_pick_list(
    spark: SparkSession, folder: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return each store's ten most urgent refills per day, among variants that a warehouse can supply."""
    return allocation.build_pick_lists(Stages.read(spark, folder, settings).store_needs)


def warehouse_allocation(
    spark: SparkSession, folder: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Allocate limited warehouse stock to each market's stores, lowest stock first."""
    return allocation.allocate_lowest_stock_first(
        Stages.read(spark, folder, settings).store_needs
    )


def fair_share_allocation(
    spark: SparkSession, folder: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Allocate limited warehouse stock evenly, redistributing any share that exceeds a store's need."""
    return allocation.allocate_fair_shares(
        Stages.read(spark, folder, settings).store_needs
    )


def store_transfers(
    spark: SparkSession, folder: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Suggest transfers from overstocked to understocked stores when no warehouse has stock."""
    return allocation.transfers(Stages.read(spark, folder, settings).store_needs)


def listed_not_stocked(
    spark: SparkSession, folder: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return listed variants that have no stock record at a store and therefore never trigger a refill."""
    stages = Stages.read(spark, folder, settings).keep_stock()
    return planning.find_unstocked_listings(
        stages.daily_stock, stages.filled_catalog, stages.rules, settings.report_day
    )


def reorder_points(
    spark: SparkSession, folder: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the reorder point per shop and variant, with a flag for whether to reorder now."""
    return planning.compute_reorder_points(
        Stages.read(spark, folder, settings).market_days, settings.report_day
    )


def bin_capacity_review(
    spark: SparkSession, folder: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compare the catalog's bin counts with the counts needed for peak weekly sales."""
    stages = Stages.read(spark, folder, settings)
    return planning.suggest_bins(
        stages.store_days, stages.catalog_on(F.lit(settings.report_day))
    )


def avoidable_stockouts(
    spark: SparkSession, folder: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Report how often each store was out of stock while a warehouse in its market had the variant."""
    return allocation.summarise_stockout_causes(
        Stages.read(spark, folder, settings).store_needs
    )


def delisted_stock(
    spark: SparkSession, folder: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return remaining stock of delisted variants, ignoring suspect catalog loads to avoid false delistings."""
    stages = Stages.read(spark, folder, settings)
    validated_stages = stages.with_sources(
        catalog_loads=remove_suspect_loads(stages.sources["catalog_loads"])
    )
    return planning.find_delisted_stock(
        stages.daily_stock, validated_stages.filled_catalog, settings.report_day
    )


def refill_policy_backtest(
    spark: SparkSession, folder: str, settings: Settings = DEFAULTS, lead_days: int = 2
) -> DataFrame:
    """Simulate lost sales, refills and mean stock per shelf under the single-unit and whole-bin policies."""
    stages = Stages.read(spark, folder, settings)
    return backtest.backtest_policies(
        stages.store_days, stages.filled_catalog, lead_days
    )
