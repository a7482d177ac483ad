"""Allocate warehouse stock to stores. Each day is computed independently.

A group is one (date, market, variant) combination with at most one row per location. Window partitions
are therefore small, and the windows reuse daily stock's existing partitioning by variant.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from shelfwright.catalog.snapshots import LISTING_DAY_KEYS, target_quantity
from shelfwright.functions.numbers import clamp_non_negative, safe_divide, truncated_div
from shelfwright.functions.times import week_start
from shelfwright.operators.greatest import top_per_key
from shelfwright.sources.rules import Rules

_GROUP_KEYS = ["date", "msa", "variant_id"]


def store_needs(
    daily_stock: DataFrame, snapshots: DataFrame, rules: Rules
) -> DataFrame:
    """Return each store's ``need`` per listed variant and the warehouse ``supply`` in its market.

    If catalog rows conflict, the largest target quantity is used.
    """
    targets = snapshots.groupBy(*LISTING_DAY_KEYS).agg(
        F.max(target_quantity()).alias("target")
    )
    supply = F.expr("sum(if(is_warehouse, greatest(inventory_quantity, 0), 0))").over(
        _group_window()
    )
    return (
        rules.with_warehouse_flag(daily_stock.join(targets, LISTING_DAY_KEYS))
        .withColumn("supply", supply)
        .filter("NOT is_warehouse")
        .withColumn("need", F.expr("target - inventory_quantity"))
        .select(
            *_GROUP_KEYS, "inventory_location", "inventory_quantity", "need", "supply"
        )
    )


def find_shortfalls(needs: DataFrame) -> DataFrame:
    """Return the groups where total store need exceeds warehouse supply."""
    totals = (
        needs.filter("need > 0")
        .groupBy(*_GROUP_KEYS)
        .agg(
            F.count("*").alias("stores_in_need"),
            F.sum("need").alias("store_need"),
            F.max("supply").alias("supply"),
        )
    )
    shortfalls = totals.filter("store_need > supply")
    return shortfalls.selectExpr(
        "*", "store_need - supply AS shortfall", "supply = 0 AS withheld"
    )


def summarise_stockout_causes(needs: DataFrame) -> DataFrame:
    """Count total and avoidable stockout days per week and store.

    A stockout is avoidable if a warehouse in the same market had stock. Avoidable stockouts point to a
    delivery problem, and the rest to a purchasing problem.
    """
    shelf_days = needs.filter("inventory_quantity IS NOT NULL")
    weekly_counts = shelf_days.groupBy(
        week_start(F.col("date")).alias("week_start"), "inventory_location", "msa"
    ).agg(
        F.count("*").alias("shelf_days"),
        F.expr("count_if(inventory_quantity <= 0) AS empty_days"),
        F.expr("count_if(inventory_quantity <= 0 AND supply > 0) AS avoidable_days"),
    )
    return weekly_counts.withColumn(
        "avoidable_share", safe_divide(F.col("avoidable_days"), F.col("empty_days"))
    )


def build_pick_lists(needs: DataFrame, max_items: int = 10) -> DataFrame:
    """Return each store's top daily refills with warehouse supply, ranking stockouts first, then largest need."""
    priority_order = [F.expr("inventory_quantity > 0"), F.desc("need"), "variant_id"]
    candidates = needs.filter("need > 0 AND supply > 0")
    return top_per_key(
        candidates,
        ["date", "inventory_location"],
        priority_order,
        max_items,
        "pick_rank",
    ).selectExpr(
        "date",
        "inventory_location",
        "pick_rank",
        "msa",
        "variant_id",
        "inventory_quantity",
        "need AS qty_replenishment",
    )


def allocate_lowest_stock_first(needs: DataFrame) -> DataFrame:
    """Allocate each store its full need, in ascending order of stock, until the group's supply runs out."""
    priority_window = _cumulative_window("inventory_quantity", "inventory_location")
    remaining_supply = (
        F.col("supply") - F.sum("need").over(priority_window) + F.col("need")
    )
    allocations = needs.filter("need > 0").select(
        *_GROUP_KEYS,
        "inventory_location",
        F.row_number().over(priority_window).alias("priority"),
        "need",
        F.least("need", clamp_non_negative(remaining_supply)).alias("allocated"),
    )
    return allocations.selectExpr("*", "need - allocated AS unmet")


def allocate_fair_shares(needs: DataFrame) -> DataFrame:
    """Allocate supply with max-min fairness, equivalent to a unit-by-unit round robin in store name order.

    Each store gets its need up to a common cap, the highest the supply allows. In ascending order of need,
    each store's candidate cap is an even split of the supply remaining after smaller needs are met; the
    largest candidate is the cap. Leftover units go one each to the first stores, by name, with unmet need.
    """
    by_need = _cumulative_window("need", "inventory_location")
    remaining_supply = F.col("supply") - F.sum("need").over(by_need) + F.col("need")
    remaining_stores = (
        F.count("*").over(_unbounded_window(by_need)) - F.row_number().over(by_need) + 1
    )
    by_name = _cumulative_window("inventory_location")
    leftover_units = F.col("supply") - F.sum("even").over(_unbounded_window(by_name))
    has_unmet_need = F.col("need") > F.col("even")
    gets_extra_unit = has_unmet_need & (
        F.count_if(has_unmet_need).over(by_name) <= leftover_units
    )
    return (
        needs.filter("need > 0")
        .withColumn("proposal", truncated_div(remaining_supply, remaining_stores))
        .withColumn("even", F.least("need", F.max("proposal").over(_group_window())))
        .withColumn("allocated", F.col("even") + gets_extra_unit.cast("long"))
        .select(*_GROUP_KEYS, "inventory_location", "need", "allocated")
    )


def transfers(needs: DataFrame) -> DataFrame:
    """Match store surpluses to store needs, largest first, in groups with no warehouse supply.

    Running totals give each donor and each receiver an interval on a shared axis. Each overlap between a
    donor and a receiver interval is one transfer, so a group has fewer transfers than stores and no
    pairwise join is needed.
    """
    unsupplied = needs.filter("supply = 0 AND need != 0")
    stores = unsupplied.selectExpr("*", "need < 0 AS donor", "abs(need) AS amount")
    by_amount_desc = Window.partitionBy(*LISTING_DAY_KEYS, "donor").orderBy(
        F.desc("amount"), "inventory_location"
    )
    by_end_desc = Window.partitionBy(*LISTING_DAY_KEYS).orderBy(F.desc("end"), "donor")

    def forward_fill_location(condition: Column) -> Column:
        location = F.when(condition, F.col("inventory_location"))
        return F.last(location, ignorenulls=True).over(by_end_desc)

    intervals = stores.withColumn("end", F.sum("amount").over(by_amount_desc)).select(
        *_GROUP_KEYS,
        forward_fill_location(F.col("donor")).alias("from_location"),
        forward_fill_location(~F.col("donor")).alias("to_location"),
        (F.col("end") - F.lead("end", default=0).over(by_end_desc)).alias("units"),
    )
    return intervals.filter(
        "units > 0 AND from_location IS NOT NULL AND to_location IS NOT NULL"
    )


def _group_window() -> WindowSpec:
    return Window.partitionBy(*LISTING_DAY_KEYS)


def _cumulative_window(*order_cols: str) -> WindowSpec:
    return (
        _group_window()
        .orderBy(*order_cols)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )


def _unbounded_window(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
