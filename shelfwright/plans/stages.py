"""Intermediate tables derived from the sources and shared across reports."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from datetime import date, datetime, timedelta
from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwright.catalog import snapshots as catalog
from shelfwright.functions.times import timestamp_ntz_literal
from shelfwright.refill import allocation
from shelfwright.refill import shelves as refill
from shelfwright.sales import locations, net, settled
from shelfwright.scorecard import card, supply
from shelfwright.session import repartition_for_expansion
from shelfwright.settings import DEFAULTS, Settings
from shelfwright.sources.rules import Rules
from shelfwright.sources.shop import Sources
from shelfwright.stock import feed, intervals, records
from shelfwright.stock.calendar import Calendar, report_date
from shelfwright.workspace import cached, map_concurrently, materialize


class Stages:
    """The stages of one pipeline run. Each is planned on first access and evaluated lazily."""

    def __init__(self, sources: Sources, settings: Settings = DEFAULTS) -> None:
        self.sources = sources
        self.settings = settings

    @classmethod
    def read(
        cls, spark: SparkSession, source_dir: str, settings: Settings = DEFAULTS
    ) -> Stages:
        """Create the stages from the tables in ``source_dir``."""
        return cls(Sources.read(spark, source_dir), settings)

    def with_sources(self, **tables: DataFrame) -> Stages:
        """Return a new run with the given source tables replaced."""
        return Stages(self.sources.replace(**tables), self.settings)

    def with_stages(self, **overrides: DataFrame) -> Stages:
        """Return a new run with stage overrides, such as stored tables, that downstream stages build on."""
        run = Stages(self.sources, self.settings)
        for name, df in overrides.items():
            if not isinstance(getattr(Stages, name, None), cached_property):
                raise ValueError(f"there is no stage {name}")
            setattr(run, name, df)
        return run

    def days_earlier(self, days: int) -> Stages:
        """Return the run as of ``days`` days earlier, using only the rows that had arrived by then."""
        settings = self.settings.days_earlier(days)
        return Stages(self.sources.known_at(settings.as_of), settings)

    def between(self, start_date: date, end_date: date) -> Stages:
        """Limit the run to an inclusive date range. Stock is read in full, as old levels may still apply."""
        duration = end_date - start_date + timedelta(days=1)

        def filter_to_range(table: str, time_col: str, start: datetime) -> DataFrame:
            in_range = (F.col(time_col) >= timestamp_ntz_literal(start)) & (
                F.col(time_col) < timestamp_ntz_literal(start + duration)
            )
            return self.sources[table].filter(in_range)

        return self.with_sources(
            calendar_dates=self.sources["calendar_dates"].filter(
                report_date().between(start_date, end_date)
            ),
            catalog_loads=filter_to_range(
                "catalog_loads",
                "load_date",
                datetime.fromordinal(start_date.toordinal()),
            ),
            shop_orders=filter_to_range(
                "shop_orders", "created_at", net.sales_day_start(start_date)
            ),
        )

    def keep_stock(self) -> Stages:
        """Eagerly materialize ``stock_spans``, for jobs that read daily stock more than once."""
        return self.with_stages(
            stock_spans=repartition_for_expansion(
                materialize(self.stock_spans), "variant_id"
            )
        )

    @contextmanager
    def shared(self) -> Iterator[Stages]:
        """Yield a run with ``stock_spans`` and ``snapshots`` cached by variant, for multi-table writes."""
        run = self.with_stages(snapshots=self.snapshots)
        inputs = run.stock_spans, run.snapshots
        with cached(*inputs):
            # Warm both caches concurrently; the first query over both would populate them sequentially.
            map_concurrently(run.snapshots.sparkSession, lambda df: df.count(), inputs)
            yield run

    def catalog_on(self, day: Column) -> DataFrame:
        """Return the ``filled_catalog`` rows for one day, computed only from the load in effect that day."""
        loaded_at = catalog.get_effective_load_time(self.chosen_loads, day)
        load_df = self.sources["catalog_loads"].filter(
            F.col("load_date") == timestamp_ntz_literal(loaded_at or datetime.min)
        )
        listings = catalog.build_daily_snapshots(load_df, self.chosen_loads)
        return catalog.forward_fill_snapshots(
            listings, self.chosen_loads, self.calendar
        ).filter(F.col("date") == day)

    def _with_lines(self, orders: DataFrame) -> DataFrame:
        """Join orders to lines and refunds. Deduplication and the refund join share one shuffle by line ID."""
        lines = net.counted_lines(self.sources["order_lines"].repartition("id"))
        return net.net_lines(
            orders, lines, self.counted_refunds, line_orders=self.counted_lines
        )

    @cached_property
    def rules(self) -> Rules:
        """Name-matching rules for locations, markets and point-of-sale accounts."""
        return Rules(self.sources["report_rules"])

    @cached_property
    def calendar(self) -> Calendar:
        """The dates covered by the reports."""
        return Calendar(self.sources["calendar_dates"], self.settings.calendar_from)

    @cached_property
    def variants(self) -> DataFrame:
        """Deduplicated product variants."""
        return records.deduplicate_variants(self.sources["product_variants"])

    @cached_property
    def products(self) -> DataFrame:
        """Deduplicated products."""
        return records.deduplicate_products(self.sources["products"])

    @cached_property
    def items(self) -> DataFrame:
        """Lookup from inventory items to their variants and products."""
        return records.build_item_lookup(self.variants, self.products)

    @cached_property
    def descriptions(self) -> DataFrame:
        """Lookup of the numeric codes for each variant's types and titles."""
        return records.build_description_lookup(
            self.items, self.sources["inventory_backfill"]
        )

    @cached_property
    def location_names(self) -> DataFrame:
        """Names of the locations included in reports."""
        return records.location_names(self.sources["locations"], self.rules)

    @cached_property
    def updates(self) -> DataFrame:
        """Valid stock updates."""
        return feed.normalize_updates(self.sources["inventory_levels"])

    @cached_property
    def readings(self) -> DataFrame:
        """One stock level per item, location and second."""
        return feed.readings(feed.get_stock_readings(self.sources["inventory_levels"]))

    @cached_property
    def daily_levels(self) -> DataFrame:
        """The latest update per item, location and UTC day."""
        return feed.get_latest_daily_updates(self.updates)

    @cached_property
    def enriched_records(self) -> DataFrame:
        """Daily stock levels enriched with variant, product and location name."""
        return records.enrich_updates(
            self.daily_levels, self.items, self.location_names
        )

    @cached_property
    def corrected_records(self) -> DataFrame:
        """Stock records with manual deletions and backfills applied."""
        corrections = self.sources["wrong_history"], self.sources["inventory_backfill"]
        return records.apply_corrections(self.enriched_records, *corrections)

    @cached_property
    def abridged_records(self) -> DataFrame:
        """``corrected_records`` with type and title dictionary-encoded, which greatly cuts shuffle cost."""
        items = records.encode_descriptions(self.items, self.descriptions)
        backfill = records.encode_descriptions(
            self.sources["inventory_backfill"], self.descriptions
        )
        levels = repartition_for_expansion(self.daily_levels, records.ITEM_KEY)
        enriched = records.enrich_updates(
            levels, items, self.location_names, records.ITEM_KEY
        )
        deletions = records.map_deletions_to_items(
            self.sources["wrong_history"], self.variants
        )
        return records.apply_corrections(enriched, deletions, backfill)

    @cached_property
    def stock_spans(self) -> DataFrame:
        """End-of-day stock records with their validity intervals, partitioned by variant."""
        return intervals.build_end_of_day_intervals(
            self.abridged_records, self.settings.as_of
        )

    @cached_property
    def daily_stock(self) -> DataFrame:
        """Stock per day, location name and variant."""
        return intervals.daily_stock(self.stock_spans, self.calendar, self.rules)

    @cached_property
    def chosen_loads(self) -> DataFrame:
        """The catalog load selected for each day."""
        return catalog.chosen_loads(self.sources["catalog_loads"])

    @cached_property
    def snapshots(self) -> DataFrame:
        """Listings for each day with a catalog load, including conflicting rows."""
        return catalog.build_daily_snapshots(
            self.sources["catalog_loads"], self.chosen_loads
        )

    @cached_property
    def filled_catalog(self) -> DataFrame:
        """The forward-filled catalog, with one row per calendar day, variant and market."""
        return catalog.forward_fill_snapshots(
            self.snapshots, self.chosen_loads, self.calendar
        )

    @cached_property
    def listed_stock(self) -> DataFrame:
        """Daily stock with its catalog rows and refill demand."""
        return refill.listed_stock(self.daily_stock, self.snapshots)

    @cached_property
    def shelves(self) -> DataFrame:
        """Rows of the ``daily_location_inventory`` table."""
        return refill.format_for_dashboard(self.listed_stock, self.settings.as_of)

    @cached_property
    def suppliable_shelves(self) -> DataFrame:
        """Rows of the ``replenishment_report`` table."""
        return refill.suppliable(self.shelves, self.rules)

    @cached_property
    def store_needs(self) -> DataFrame:
        """Each store's refill demand with the warehouse supply in its market."""
        return allocation.store_needs(self.daily_stock, self.snapshots, self.rules)

    @cached_property
    def counted_orders(self) -> DataFrame:
        """Order versions included in sales."""
        return net.counted_orders(self.sources["shop_orders"], self.settings.sales_from)

    @cached_property
    def counted_lines(self) -> DataFrame:
        """Order line versions included in sales."""
        return net.counted_lines(self.sources["order_lines"])

    @cached_property
    def counted_refunds(self) -> DataFrame:
        """Refunded quantities deducted from sales."""
        return net.counted_refunds(self.sources["refund_lines"])

    @cached_property
    def net_lines(self) -> DataFrame:
        """``counted_orders`` joined to their lines and refunds."""
        return self._with_lines(self.counted_orders)

    @cached_property
    def shop_sales(self) -> DataFrame:
        """Net sales per day, shop and variant."""
        return net.aggregate_sales_by_shop(self.net_lines)

    @cached_property
    def location_sales(self) -> DataFrame:
        """Net sales per day, sales location and variant."""
        orders_with_location = self.rules.with_sales_location(
            self.sources["shop_orders"]
        )
        orders = net.counted_orders(
            orders_with_location, self.settings.sales_from, "sales_location_id"
        )
        return net.aggregate_sales_by_location(self._with_lines(orders))

    @cached_property
    def located_orders(self) -> DataFrame:
        """Order rows that have a sales location."""
        return locations.located_orders(self.sources["shop_orders"], self.rules)

    @cached_property
    def traffic(self) -> DataFrame:
        """Daily and trailing order counts per sales location."""
        return locations.with_trailing_order_counts(
            locations.count_daily_orders(self.located_orders)
        )

    @cached_property
    def unlocated_grid(self) -> DataFrame:
        """Sales without a location, densified to every calendar day."""
        return locations.densify_daily_sales(
            locations.aggregate_unlocated_sales(self.location_sales), self.calendar
        )

    @cached_property
    def line_facts(self) -> DataFrame:
        """Order lines deduplicated to their latest version."""
        orders = settled.deduplicate_orders(self.sources["shop_orders"])
        return settled.line_facts(
            orders, self.sources["order_lines"], self.sources["refund_lines"]
        )

    @cached_property
    def located_line_facts(self) -> DataFrame:
        """``line_facts`` with the sales location."""
        orders = settled.deduplicate_orders(self.sources["shop_orders"], self.rules)
        return settled.line_facts(
            orders, self.sources["order_lines"], self.sources["refund_lines"]
        )

    @cached_property
    def shop_stock(self) -> DataFrame:
        """Stock per day, shop and variant."""
        return card.aggregate_stock_by_shop(self.daily_stock)

    @cached_property
    def market_days(self) -> DataFrame:
        """Stock and net sales per day, shop and variant."""
        return card.with_sales(self.shop_stock, self.shop_sales, self.rules)

    @cached_property
    def categorised_days(self) -> DataFrame:
        """The scorecard before trailing sales are added."""
        return card.with_catalog(self.market_days, self.snapshots)

    @cached_property
    def score_card(self) -> DataFrame:
        """Rows of the ``score_card`` table."""
        return card.with_trailing_sales(
            self.categorised_days, self.settings.trailing_from
        )

    @cached_property
    def market_supply(self) -> DataFrame:
        """Days of supply per day, shop and variant."""
        return supply.market_supply(self.market_days, self.settings.trailing_from)

    @cached_property
    def location_supply(self) -> DataFrame:
        """Stock, sales and days of supply per day, location and variant."""
        return supply.location_supply(
            self.daily_stock, self.location_sales, self.settings.trailing_from
        )

    @cached_property
    def store_days(self) -> DataFrame:
        """``location_supply`` excluding warehouses."""
        return self.rules.without_warehouses(self.location_supply)
