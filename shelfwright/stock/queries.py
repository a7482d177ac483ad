"""Stock reports over a source folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shelfwright.plans.stages import Stages
from shelfwright.settings import DEFAULTS, Settings
from shelfwright.stock import (
    counting,
    feed,
    hindsight,
    intervals,
    movements,
    records,
    stockouts,
)


def latest_level_per_day(spark: SparkSession, folder: str) -> DataFrame:
    """Return the latest stock update per item, location and UTC day."""
    return Stages.read(spark, folder).daily_levels


def dim_variants(spark: SparkSession, folder: str) -> DataFrame:
    """Return the deduplicated lookup from inventory item to variant, SKU and product."""
    return Stages.read(spark, folder).variants


def dim_products(spark: SparkSession, folder: str) -> DataFrame:
    """Return the deduplicated lookup from product to type and title."""
    return Stages.read(spark, folder).products


def inventory_enriched(spark: SparkSession, folder: str) -> DataFrame:
    """Return each day's latest stock update, enriched with variant, product, location name and local time."""
    return Stages.read(spark, folder).enriched_records


def inventory_corrected(spark: SparkSession, folder: str) -> DataFrame:
    """Return the stock history with known bad records removed and manual backfill records added."""
    return Stages.read(spark, folder).corrected_records


def inventory_intervals(
    spark: SparkSession, folder: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the validity interval of each stock level."""
    corrected = Stages.read(spark, folder).corrected_records
    return intervals.build_intervals(corrected, settings.as_of).drop(
        *intervals.INTERVAL_REBUILD_COLUMNS
    )


def reference_calendar(
    spark: SparkSession, folder: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the reporting calendar, shifted two days ahead so that it includes today."""
    return Stages.read(spark, folder, settings).calendar.days


def daily_inventory(
    spark: SparkSession, folder: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the closing stock per day, location and variant, with the location's market."""
    stages = Stages.read(spark, folder, settings)
    spans = records.decode_descriptions(stages.stock_spans, stages.descriptions)
    return intervals.daily_stock(spans, stages.calendar, stages.rules)


def stock_as_known(
    spark: SparkSession, folder: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compare the stock levels known at each nightly refresh with those known now, and flag missed stockouts."""
    stages = Stages.read(spark, folder, settings)
    return hindsight.get_known_and_final_levels(
        stages.sources["inventory_levels"], stages.calendar
    )


def stockout_spells(
    spark: SparkSession, folder: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return each run of consecutive out-of-stock days per location and variant."""
    return stockouts.spells(Stages.read(spark, folder, settings).daily_stock)


def stock_movements(spark: SparkSession, folder: str) -> DataFrame:
    """Return a daily ledger of units in and out per item and location."""
    return movements.build_daily_ledger(Stages.read(spark, folder).readings)


def time_weighted_availability(
    spark: SparkSession, folder: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the fraction of each day that a location's items were in stock, which closing levels do not show."""
    return movements.availability(Stages.read(spark, folder).readings, settings.as_of)


def restock_wait_times(spark: SparkSession, folder: str) -> DataFrame:
    """Return statistics on the time from stockout to restock per location."""
    return stockouts.compute_restock_wait_times(Stages.read(spark, folder).readings)


def stock_age_fifo(
    spark: SparkSession, folder: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the age of the units on hand, assuming first in, first out (FIFO)."""
    return movements.compute_fifo_stock_age(
        Stages.read(spark, folder).readings, settings.as_of
    )


def cycle_count_sample(spark: SparkSession, folder: str, seed: int = 1) -> DataFrame:
    """Return a reproducible 5% random sample of each location's items for a physical count."""
    return counting.sample_for_cycle_count(
        feed.get_latest_shelf_updates(Stages.read(spark, folder).updates), seed
    )
