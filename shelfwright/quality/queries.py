"""Data quality checks and audits that run against a source folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shelfwright.plans.stages import Stages
from shelfwright.quality import feed, name_lists, reports
from shelfwright.quality.sources import CHECKED_TABLES, audit_loads, run_source_checks
from shelfwright.settings import DEFAULTS, Settings
from shelfwright.sinks.target import Target
from shelfwright.sources.shop import Sources, check_schemas
from shelfwright.stock.feed import get_invalid_updates, parse_update_timestamps


def catalog_load_audit(spark: SparkSession, source_dir: str) -> DataFrame:
    """Detect failed or truncated catalog loads, which silently empty a day's refill report."""
    return audit_loads(Sources.read(spark, source_dir)["catalog_loads"])


def suspect_stock_updates(spark: SparkSession, source_dir: str) -> DataFrame:
    """Find stock levels that look mistyped and flag those already on the delete list."""
    sources = Sources.read(spark, source_dir)
    lookups = [
        sources[table] for table in ("wrong_history", "product_variants", "locations")
    ]
    return feed.with_delete_list_flag(
        feed.detect_spikes(sources["inventory_levels"]), *lookups
    )


def delete_list_audit(spark: SparkSession, source_dir: str) -> DataFrame:
    """Report which entries of the manual delete list take effect, and why the others do not."""
    stages = Stages.read(spark, source_dir)
    all_records = stages.with_stages(daily_levels=stages.updates).enriched_records
    return feed.check_delete_list(
        stages.sources["wrong_history"], all_records, stages.enriched_records
    )


def report_rules_audit(spark: SparkSession, source_dir: str) -> DataFrame:
    """Find unused rules, names that nearly match a rule, and unlisted sites with no sales."""
    return name_lists.audit_rules(Sources.read(spark, source_dir))


def approx_busiest_items(spark: SparkSession, source_dir: str) -> DataFrame:
    """Estimate the most frequent items in each shop's stock feed."""
    return feed.find_frequent_items(Sources.read(spark, source_dir)["inventory_levels"])


def approx_feed_lag(spark: SparkSession, source_dir: str) -> DataFrame:
    """Estimate the stock feed's arrival lag per shop and day."""
    return feed.compute_arrival_lag(Sources.read(spark, source_dir)["inventory_levels"])


def replenishment_coverage(
    spark: SparkSession, source_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Report how much of each shop's stock the refill report covers, and why the rest is excluded."""
    stages = Stages.read(spark, source_dir, settings)
    return reports.compute_refill_coverage(
        stages.daily_stock, stages.snapshots, stages.chosen_loads, stages.rules
    )


def market_code_mismatches(
    spark: SparkSession, source_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Find stock that the refill report and the scorecard assign to different markets."""
    stages = Stages.read(spark, source_dir, settings)
    return reports.find_market_mismatches(stages.daily_stock, stages.rules)


def net_sales_audit(
    spark: SparkSession, source_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Reconcile the scorecard's net sales against deduplicated orders, lines and refunds."""
    stages = Stages.read(spark, source_dir, settings)
    return reports.reconcile_net_sales(
        stages.net_lines, stages.line_facts, settings.sales_from
    )


def sales_missing_from_score_card(
    spark: SparkSession, source_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Find sales that the scorecard omits because they have no matching stock row."""
    stages = Stages.read(spark, source_dir, settings)
    variants = stages.sources["product_variants"]
    return reports.find_sales_without_stock(
        stages.shop_sales, stages.shop_stock, variants, stages.calendar
    )
