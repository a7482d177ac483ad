"""Test sales metrics against hand-computed and brute-force results."""

from __future__ import annotations

from collections import Counter
from datetime import datetime
from itertools import combinations
from random import Random

import pytest

from shelfwright.sales import baskets, demand, rankings
from tests.made_up import DEFAULT_ARRIVAL_TIME, STORE, make_order_line, october, order
from tests.support import collect_sorted_rows

END_OF_SALES_DAY_OCT_8 = datetime(2020, 10, 9, 3, 59)


def test_distinct_refunds_fan_out_lines_in_shop_sales_but_not_line_facts(stages_of):
    stages = stages_of(
        shop_orders=[order(1, END_OF_SALES_DAY_OCT_8)],
        order_lines=[make_order_line(9, 1, 10)] * 2,
        refund_lines=[
            (refund_id, 9, units, DEFAULT_ARRIVAL_TIME)
            for refund_id, units in enumerate([2, 2, 3])
        ],
    )
    assert collect_sorted_rows(stages.shop_sales) == [
        (october(8), "ny", 100, 20, 5, 15)
    ]
    assert collect_sorted_rows(stages.line_facts, "quantity", "refund_quantity") == [
        (10, 7)
    ]


def test_net_lines_exclude_cancelled_versions_and_keep_orders_without_variants(
    stages_of,
):
    cancelled_orders = [
        order(
            order_id,
            END_OF_SALES_DAY_OCT_8,
            DEFAULT_ARRIVAL_TIME,
            synced_at=END_OF_SALES_DAY_OCT_8,
        )
        for order_id in (1, 2)
    ]
    stages = stages_of(
        shop_orders=[
            *cancelled_orders,
            order(2, END_OF_SALES_DAY_OCT_8),
            order(3, END_OF_SALES_DAY_OCT_8),
        ],
        order_lines=[
            make_order_line(1, 1, 5),
            make_order_line(2, 2, 6),
            make_order_line(3, 3, 7, variant=None),
        ],
    )
    assert collect_sorted_rows(
        stages.net_lines, "order_id", "variant_id", "sales_quantity"
    ) == [(2, 100, 6), (3, None, 0)]
    assert collect_sorted_rows(stages.line_facts, "order_id", "cancelled") == [
        (1, True),
        (2, True),
        (3, False),
    ]


def test_sales_dates_use_fixed_offset_and_traffic_dates_follow_dst(stages_of):
    stages = stages_of(shop_orders=[order(1, datetime(2020, 11, 10, 4, 30))])
    assert stages.counted_orders.first().local_order_date.day == 10
    assert stages.traffic.first().local_order_date.day == 9


def test_traffic_uses_eight_day_window_and_attributes_pos_orders_to_their_store(
    stages_of,
):
    pos_order = (
        9,
        datetime(2020, 10, 9, 16),
        None,
        "ny",
        None,
        "Till",
        "1",
        DEFAULT_ARRIVAL_TIME,
    )
    stages = stages_of(
        shop_orders=[
            pos_order,
            *(order(day, datetime(2020, 10, day, 16)) for day in (1, 1, 8)),
        ]
    )
    assert collect_sorted_rows(stages.traffic) == [
        (october(1), STORE, 2, 2),
        (october(8), STORE, 1, 3),
        (october(9), STORE, 1, 2),
    ]


def test_abc_class_upper_bounds_are_inclusive(spark):
    rows = [("ny", variant, units) for variant, units in enumerate([80, 15, 5, 0])]
    sales_df = spark.createDataFrame(
        rows, "schema_src string, variant_id long, sku_sales_quantity long"
    )
    classes = collect_sorted_rows(
        rankings.classify_by_share(sales_df), "cumulative_share", "abc_class"
    )
    assert classes == [(0.8, "A"), (0.95, "B"), (1.0, "C")]


def test_croston_demand_matches_smoothing_recurrence(spark):
    rows = [
        (october(day), STORE, 100, units) for day, units in [(4, 10), (5, -1), (6, 20)]
    ]
    schema = "local_order_date date, sales_location_id long, variant_id long, sku_sales_quantity long"
    estimate = demand.estimate_croston_demand(
        spark.createDataFrame(rows, schema), sales_from=october(1)
    ).first()
    assert (estimate.demand_size, estimate.demand_interval) == pytest.approx((11, 3.8))


@pytest.mark.parametrize("least", [10, 2])
def test_frequent_itemsets_match_brute_force_subset_counts(spark, least):
    rng = Random(2)
    orders = [
        range(12),
        range(9),
        *(sorted(rng.sample(range(8), rng.randint(1, 6))) for _ in range(70)),
    ]
    subset_counts = Counter(
        s
        for basket in orders
        for size in range(2, 13)
        for s in combinations(basket, size)
    )
    rows = [
        (order_id, variant, False)
        for order_id, basket in enumerate(orders)
        for variant in [*basket, None]
    ]
    rows += [*rows[:30], (999, 0, True), (999, 1, True)]
    facts_df = spark.createDataFrame(
        rows, "order_id long, variant_id long, cancelled boolean"
    )
    expected = sorted(
        (",".join(map(str, s)), len(s), count)
        for s, count in subset_counts.items()
        if count >= least
    )
    assert (
        collect_sorted_rows(baskets.find_frequent_itemsets(facts_df, min_orders=least))
        == expected
    )


def test_frequent_itemsets_count_many_large_orders_without_collecting_them(spark):
    large_orders_df = spark.range(8 * 2_000).selectExpr(
        "-1 - id div 2000 AS order_id", "id AS variant_id"
    )
    two_item_orders_df = spark.range(9 * 16_000).selectExpr(
        "id div 2 AS order_id", "id % 16000 AS variant_id"
    )
    itemsets_df = baskets.find_frequent_itemsets(
        large_orders_df.union(two_item_orders_df).selectExpr("*", "false AS cancelled")
    )
    assert collect_sorted_rows(itemsets_df) == sorted(
        (f"{variant},{variant + 1}", 2, 10) for variant in range(0, 16_000, 2)
    )


def test_identical_large_orders_below_min_support_produce_no_itemsets(spark):
    large_orders = [range(30 + 60 * i, 90 + 60 * i) for i in range(5)] + [range(30)] * 5
    single_item_orders = [
        [variant] for variant in range(330) for _ in range(5 if variant < 30 else 9)
    ]
    rows = [
        (order_id, variant, False)
        for order_id, basket in enumerate(large_orders + single_item_orders)
        for variant in basket
    ]
    facts_df = spark.createDataFrame(
        rows, "order_id long, variant_id long, cancelled boolean"
    )
    assert (
        len(rows),
        collect_sorted_rows(baskets.find_frequent_itemsets(facts_df)),
    ) == (3300, [])
