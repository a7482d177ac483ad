"""Test refill quantities against hand-computed values and allocations against a unit-by-unit reference."""

from __future__ import annotations

from collections import Counter
from datetime import datetime
from random import Random

import pytest

from shelfwright import Settings
from shelfwright.refill import allocation, backtest, queries, shelves
from tests import made_up
from tests.made_up import (
    DEPOT,
    OTHER_STORE,
    STORE,
    level,
    make_listing,
    noon_timestamp,
    october,
)
from tests.support import collect_sorted_rows

CATALOG_ROW = make_listing(datetime(2020, 10, 8, 10), per_bin=4, bins=3)


def test_replenishment_can_be_negative_or_null_and_bin_counts_truncate_toward_zero(
    stages_of,
):
    updates = [
        level(noon_timestamp(8), 23, DEPOT),
        level(noon_timestamp(8), -7, STORE),
        level(noon_timestamp(8), None, OTHER_STORE),
    ]
    stages = stages_of(inventory_levels=updates, catalog_loads=[CATALOG_ROW])
    assert collect_sorted_rows(stages.shelves, "qty_replenishment") == [
        (None,),
        (-11,),
        (19,),
    ]
    bin_counts_df = shelves.with_bin_counts(stages.listed_stock)
    bin_counts = collect_sorted_rows(
        bin_counts_df, "qty_of_bins_current", "bin_replenishment", "bin_units"
    )
    assert bin_counts == [(None, None, None), (-1.7, 4, 16), (5.7, -3, -12)]


@pytest.mark.parametrize(("in_depot", "kept"), [(0, 0), (None, 0), (1, 2)])
def test_report_filters_entire_groups_by_warehouse_stock(stages_of, in_depot, kept):
    updates = [level(noon_timestamp(8), in_depot, DEPOT), level(noon_timestamp(8), 5)]
    assert (
        stages_of(
            inventory_levels=updates, catalog_loads=[CATALOG_ROW]
        ).suppliable_shelves.count()
        == kept
    )


def test_delisted_stock_ignores_truncated_loads_and_reports_real_delistings(
    spark, tmp_path
):
    all_variants = [100, 200, 300, 400, 500]
    variants_by_day = {8: all_variants, 9: [500], 10: [100, 300, 400, 500]}
    source_dir = made_up.write_sources(
        tmp_path,
        inventory_levels=[
            level(noon_timestamp(8), 5),
            level(noon_timestamp(8), 7, item=20),
        ],
        catalog_loads=[
            make_listing(datetime(2020, 10, day), variant)
            for day in variants_by_day
            for variant in variants_by_day[day]
        ],
        **made_up.LOOKUP_TABLES,
    )

    def collect_delisted_stock(day: int) -> list[tuple]:
        delisted_df = queries.delisted_stock(
            spark, source_dir, Settings(as_of=datetime(2020, 10, day + 1, 3))
        )
        return collect_sorted_rows(
            delisted_df, "variant_id", "inventory_quantity", "last_listed"
        )

    assert collect_delisted_stock(9) == []
    assert collect_delisted_stock(10) == [(200, 7, october(9))]


def test_stockout_is_avoidable_while_warehouse_has_stock(stages_of):
    store_updates = [
        level(noon_timestamp(5), 2),
        level(noon_timestamp(6), 0),
        level(noon_timestamp(10), 3),
    ]
    depot_updates = [
        level(noon_timestamp(5), 9, DEPOT),
        level(noon_timestamp(7), 0, DEPOT),
    ]
    loads = [make_listing(datetime(2020, 10, day)) for day in range(5, 12)]
    stages = stages_of(
        inventory_levels=store_updates + depot_updates, catalog_loads=loads
    )
    causes_df = allocation.summarise_stockout_causes(stages.store_needs)
    assert collect_sorted_rows(causes_df) == [
        (october(5), "NYC-1", "NYC", 7, 4, 1, 0.25)
    ]


@pytest.mark.parametrize(
    ("lead_days", "in_bins", "in_units"),
    [(2, (1, 2, 12, 4.75), (1, 4, 14, 5.25)), (1, (0, 2, 12, 7.0), (0, 4, 15, 8.25))],
)
def test_backtest_matches_hand_computed_results(spark, lead_days, in_bins, in_units):
    # Capacity is three bins of four units. Opening stock is 5, followed by daily demand of 3, 3, 1 and 1.
    rows = [
        (october(day), "NYC-1", "NYC", 100, 5, units_sold)
        for day, units_sold in enumerate([9, 3, 3, 1, 1], start=1)
    ]
    columns = [
        "date",
        "inventory_location",
        "msa",
        "variant_id",
        "inventory_quantity",
        "sku_sales_quantity",
    ]
    store_days_df = spark.createDataFrame(rows, columns)
    catalog_df = store_days_df.selectExpr(
        "variant_id", "date", "msa", "4 AS qty_per_bin", "3 AS qty_of_bins"
    )
    backtest_df = backtest.backtest_policies(store_days_df, catalog_df, lead_days).drop(
        "inventory_location", "variant_id"
    )
    assert collect_sorted_rows(backtest_df) == [
        ("bins", 4, 8, *in_bins),
        ("units", 4, 8, *in_units),
    ]


@pytest.fixture(scope="module")
def groups():
    """Return random allocation inputs as ``{variant: (supply, {store: need})}``."""
    rng = Random(11)
    return {
        variant: (
            rng.choice([0, 0, 1, 5, 10, 17, 99]),
            {store: rng.randint(-6, 9) for store in "AaBbÉ"[: rng.randint(1, 5)]},
        )
        for variant in range(400)
    }


@pytest.fixture(scope="module")
def needs(spark, groups):
    rows = [
        (october(8), "NYC", variant, store, 9 - need, need, supply)
        for variant, (supply, need_by_store) in groups.items()
        for store, need in need_by_store.items()
    ]
    columns = [
        "date",
        "msa",
        "variant_id",
        "inventory_location",
        "inventory_quantity",
        "need",
        "supply",
    ]
    return spark.createDataFrame(rows, columns)


def compute_reference_allocation(groups, sort_key) -> list[tuple]:
    """Sort the needed units by ``sort_key(store, need, unit)`` and allocate until supply runs out."""
    rows = []
    for variant, (supply, need_by_store) in groups.items():
        units = sorted(
            (sort_key(s, need, unit), s)
            for s, need in need_by_store.items()
            for unit in range(need)
        )
        allocated = Counter(store for _, store in units[:supply])
        rows += [
            (variant, store, allocated[store])
            for store, need in need_by_store.items()
            if need > 0
        ]
    return sorted(rows)


def test_fair_shares_match_round_robin_allocation(groups, needs):
    allocations = collect_sorted_rows(
        allocation.allocate_fair_shares(needs),
        "variant_id",
        "inventory_location",
        "allocated",
    )
    assert allocations == compute_reference_allocation(
        groups, lambda store, need, unit: (unit, store)
    )


def test_lowest_stock_first_matches_greedy_allocation(groups, needs):
    allocations = collect_sorted_rows(
        allocation.allocate_lowest_stock_first(needs),
        "variant_id",
        "inventory_location",
        "allocated",
    )
    assert allocations == compute_reference_allocation(
        groups, lambda store, need, unit: (-need, store)
    )


def test_transfers_match_pairing_of_surplus_and_deficit_units(groups, needs):
    expected_units = Counter()
    for variant, (supply, need_by_store) in groups.items():
        stores_by_imbalance = sorted(
            need_by_store, key=lambda store: (-abs(need_by_store[store]), store)
        )
        surplus = [
            store for store in stores_by_imbalance for _ in range(-need_by_store[store])
        ]
        deficit = [
            store for store in stores_by_imbalance for _ in range(need_by_store[store])
        ]
        expected_units.update(
            (variant, *pair) for pair in zip(surplus, deficit) if supply == 0
        )
    actual = collect_sorted_rows(
        allocation.transfers(needs),
        "variant_id",
        "from_location",
        "to_location",
        "units",
    )
    assert actual == sorted((*route, units) for route, units in expected_units.items())
