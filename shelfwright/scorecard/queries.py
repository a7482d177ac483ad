"""Score card reports built from a source folder. The published score card is in ``plans.queries``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shelfwright.plans.stages import Stages
from shelfwright.scorecard import card, summaries, supply
from shelfwright.settings import DEFAULTS, Settings


def daily_market_inventory(
    spark: SparkSession, folder: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return stock per day, shop and variant, summed across the shop's locations."""
    return Stages.read(spark, folder, settings).shop_stock


def daily_market_stock_sales(
    spark: SparkSession, folder: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return stock per day, shop and variant, with the shop's market and daily net sales."""
    return Stages.read(spark, folder, settings).market_days


def score_card_base(
    spark: SparkSession, folder: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the score card's daily metrics and categories, without trailing sales."""
    return Stages.read(spark, folder, settings).categorised_days


def trailing7_sku_sales(
    spark: SparkSession, folder: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the score card's trailing seven-day sales, with one row per day, market and variant."""
    score_card = Stages.read(spark, folder, settings).score_card
    return score_card.select(
        "date", "msa", "variant_id", "last_7_days_sku_sales"
    ).distinct()


def market_sales_with_blanks(
    spark: SparkSession, folder: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return daily stock and sales per shop, plus a placeholder shop for sales without a location."""
    stages = Stages.read(spark, folder, settings)
    return card.add_unlocated_sales_shop(stages.market_days, stages.unlocated_grid)


def days_of_supply_market(
    spark: SparkSession, folder: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return days of supply per shop and variant, based on the trailing seven-day sales rate."""
    return Stages.read(spark, folder, settings).market_supply


def days_of_supply_location(
    spark: SparkSession, folder: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """The score card at store level: stock, sales, last week's sales and days of supply."""
    return Stages.read(spark, folder, settings).location_supply


def days_of_supply_rollup(
    spark: SparkSession, folder: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return days of supply at the company, market, macro category and micro category levels."""
    stages = Stages.read(spark, folder, settings)
    return supply.build_supply_rollup(stages.market_supply, stages.filled_catalog)


def approx_days_of_supply_quantiles(
    spark: SparkSession, folder: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """The spread of days of supply across each market's shelves per day."""
    return supply.estimate_supply_quantiles(
        Stages.read(spark, folder, settings).location_supply
    )


def lost_sales_estimate(
    spark: SparkSession, folder: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Estimate unit sales lost to stockouts per location and variant."""
    return supply.estimate_lost_sales(
        Stages.read(spark, folder, settings).location_supply
    )


def dead_stock(
    spark: SparkSession, folder: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return store inventory that has been in stock for four weeks with no sales."""
    return supply.find_dead_stock(
        Stages.read(spark, folder, settings).store_days, settings.report_day
    )


def weekly_score_card(
    spark: SparkSession, folder: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return units sold, average stock, turnover, in-stock rate and growth per week, shop and category."""
    stages = Stages.read(spark, folder, settings)
    return summaries.summarize_by_week_and_category(
        stages.market_days, stages.filled_catalog
    )


def weekly_unexplained_loss(
    spark: SparkSession, folder: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the weeks in which a shop's stock of a variant fell by more than the units sold."""
    return summaries.find_unexplained_losses(
        Stages.read(spark, folder, settings).market_days
    )


def score_card_cube(
    spark: SparkSession, folder: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return dashboard totals for every combination of market, weekday and assortment tier."""
    return summaries.build_dashboard_cube(
        Stages.read(spark, folder, settings).categorised_days
    )
