"""Backtest refill policies against historical store sales to compare their costs.

A shelf (one variant in one store) must be simulated sequentially, but shelves are independent and their
row counts are bounded by the length of the history. Each shelf's days are therefore collected into an
array, reusing the existing partitioning by variant, and folded with a single ``aggregate`` expression.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfwright.catalog.snapshots import LISTING_DAY_KEYS, target_quantity
from shelfwright.functions.arrays import let, make_struct
from shelfwright.functions.numbers import clamp_non_negative
from shelfwright.refill.shelves import bins_to_fill

POLICIES = ("units", "bins")
_TOTAL_FIELDS = ("demand_units", "lost_units", "refills", "ordered_units", "stock_days")


def backtest_policies(
    store_days: DataFrame, filled_catalog: DataFrame, lead_days: int = 2
) -> DataFrame:
    """Simulate demand, lost sales, refills and mean stock per shelf and policy, from the second day onwards.

    The first day sets the opening stock. On each later day, refills ordered at least ``lead_days`` earlier
    arrive, actual sales are fulfilled from available stock, and an order is placed for the day's target
    minus on-hand and on-order stock. The policy determines whether it is in single units or whole bins.
    """
    day_struct = F.struct(
        "date",
        clamp_non_negative("inventory_quantity").alias("stock"),
        clamp_non_negative("sku_sales_quantity").alias("demand"),
        target_quantity().alias("target"),
        "qty_per_bin",
        "qty_of_bins",
    )
    by_shelf = store_days.join(filled_catalog, LISTING_DAY_KEYS, "left").groupBy(
        "variant_id", "inventory_location"
    )
    histories = by_shelf.agg(F.sort_array(F.collect_list(day_struct)).alias("days"))
    initial_state = make_struct(
        stock=F.col("days")[0]["stock"],
        open=F.array().cast("array<struct<due: date, units: long>>"),
        **dict.fromkeys(_TOTAL_FIELDS, F.lit(0).cast("long")),
    )
    later_days = F.slice("days", 2, F.size("days"))
    final_state = F.aggregate(
        later_days,
        initial_state,
        lambda state, day: _simulate_day(state, day, lead_days),
    )
    simulated = histories.withColumn(
        "policy", F.explode(F.lit(list(POLICIES)))
    ).withColumn("closing", final_state)
    return simulated.selectExpr(
        "policy",
        "inventory_location",
        "variant_id",
        "size(days) - 1L AS days",
        *(f"closing.{field}" for field in _TOTAL_FIELDS if field != "stock_days"),
        "try_divide(closing.stock_days, size(days) - 1) AS mean_stock",
    )


def _simulate_day(state: Column, day: Column, lead_days: int) -> Column:
    """Advance the simulation by one day and return the shelf's end-of-day state."""
    pending = F.filter(state["open"], lambda refill: refill["due"] > day["date"])
    arrived = F.filter(state["open"], lambda refill: refill["due"] <= day["date"])

    def compute_order_quantity(stock_position: Column) -> Column:
        bin_units = (
            bins_to_fill(stock_position, day["qty_per_bin"], day["qty_of_bins"])
            * day["qty_per_bin"]
        )
        return clamp_non_negative(
            F.when(F.col("policy") == "bins", bin_units).otherwise(
                day["target"] - stock_position
            )
        )

    def build_next_state(balance: Column, order_qty: Column) -> Column:
        return make_struct(
            stock=clamp_non_negative(balance),
            open=F.concat(
                pending,
                F.array(
                    make_struct(due=F.date_add(day["date"], lead_days), units=order_qty)
                ),
            ),
            demand_units=state["demand_units"] + day["demand"],
            lost_units=state["lost_units"] + clamp_non_negative(-balance),
            refills=state["refills"] + (order_qty > 0).cast("long"),
            ordered_units=state["ordered_units"] + order_qty,
            stock_days=state["stock_days"] + clamp_non_negative(balance),
        )

    def place_order(balance: Column) -> Column:
        order_qty = let(
            clamp_non_negative(balance) + _sum_refill_units(pending),
            compute_order_quantity,
        )
        return let(order_qty, lambda units: build_next_state(balance, units))

    return let(state["stock"] + _sum_refill_units(arrived) - day["demand"], place_order)


def _sum_refill_units(refills: Column) -> Column:
    return F.aggregate(
        refills, F.lit(0).cast("long"), lambda total, refill: total + refill["units"]
    )
