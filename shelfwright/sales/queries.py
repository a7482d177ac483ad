"""Sales reports built from a source folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shelfwright.plans.stages import Stages
from shelfwright.sales import baskets, demand, locations, rankings, settled, shelf_check
from shelfwright.settings import DEFAULTS, Settings


def orders_distinct(
    spark: SparkSession, folder: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return deduplicated, uncancelled orders with their sales day."""
    return Stages.read(spark, folder, settings).counted_orders


def lines_distinct(spark: SparkSession, folder: str) -> DataFrame:
    """Return deduplicated order lines with a non-null variant."""
    return Stages.read(spark, folder).counted_lines


def refunds_distinct(spark: SparkSession, folder: str) -> DataFrame:
    """Return the distinct refund quantities for each order line."""
    return Stages.read(spark, folder).counted_refunds


def order_lines_net(
    spark: SparkSession, folder: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return uncancelled orders joined to their lines and refunds, using the scorecard's counting rules."""
    return Stages.read(spark, folder, settings).net_lines


def daily_sku_sales(
    spark: SparkSession, folder: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return sold, refunded and net units per day, shop and variant."""
    return Stages.read(spark, folder, settings).shop_sales


def order_location_override(spark: SparkSession, folder: str) -> DataFrame:
    """Return each order's sales location, reassigning orders from point-of-sale accounts to their store."""
    return Stages.read(spark, folder).located_orders


def daily_location_orders(spark: SparkSession, folder: str) -> DataFrame:
    """Count orders per day and sales location."""
    return locations.count_daily_orders(Stages.read(spark, folder).located_orders)


def trailing_location_orders(spark: SparkSession, folder: str) -> DataFrame:
    """Return daily and trailing order counts per sales location, as a measure of store traffic."""
    return Stages.read(spark, folder).traffic


def daily_location_sku_sales(
    spark: SparkSession, folder: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return net units per day, sales location and variant. Sales with a null location are grouped separately."""
    return Stages.read(spark, folder, settings).location_sales


def null_location_sales(
    spark: SparkSession, folder: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return net units per day and variant for orders with no sales location."""
    return locations.aggregate_unlocated_sales(
        Stages.read(spark, folder, settings).location_sales
    )


def unlocated_sales_grid(
    spark: SparkSession, folder: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return sales with no location as a dense grid of calendar days and variants."""
    return Stages.read(spark, folder, settings).unlocated_grid


def weekly_top_sellers(
    spark: SparkSession, folder: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return each shop's ten best sellers per week, with their rank in the previous week."""
    return rankings.rank_top_sellers(Stages.read(spark, folder, settings).shop_sales)


def abc_classes(
    spark: SparkSession, folder: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Classify each shop's variants as A, B or C by share of units sold, for prioritising refills."""
    return rankings.classify_by_share(Stages.read(spark, folder, settings).shop_sales)


def refund_cancel_rates(spark: SparkSession, folder: str) -> DataFrame:
    """Return cancellation and refund rates per shop and variant."""
    return settled.compute_return_rates(Stages.read(spark, folder).line_facts)


def stock_at_sale(spark: SparkSession, folder: str) -> DataFrame:
    """Return the stock level at the time of each sale, flagging oversold lines."""
    stages = Stages.read(spark, folder)
    return shelf_check.with_stock_at_sale(
        stages.located_line_facts, stages.readings, stages.variants
    )


def smoothed_demand_rate(
    spark: SparkSession, folder: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Estimate a smoothed daily demand rate per location and variant, suitable for intermittent demand."""
    return demand.estimate_croston_demand(
        Stages.read(spark, folder, settings).location_sales, settings.sales_from
    )


def approx_active_assortment(
    spark: SparkSession, folder: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return approximate distinct counts of variants sold and orders per shop over a rolling seven-day window."""
    return demand.active_assortment(Stages.read(spark, folder, settings).net_lines)


def frequent_baskets(spark: SparkSession, folder: str) -> DataFrame:
    """Return variant itemsets that occur in at least ten orders, so that stores can stock them together."""
    return baskets.find_frequent_itemsets(Stages.read(spark, folder).line_facts)
