"""Tests for shuffle counts and partition sizing when most tables are too large to broadcast."""

from __future__ import annotations

import re

import pytest
from pyspark.sql import DataFrame

from shelfwright import Sources, Stages
from shelfwright.sales.settled import compute_return_rates
from shelfwright.scorecard.card import (
    BLANKS_MARKET,
    BLANKS_SHOP,
    add_unlocated_sales_shop,
)
from shelfwright.scorecard.summaries import build_dashboard_cube
from shelfwright.scorecard.supply import build_supply_rollup
from shelfwright.session import TASK_BYTES, create_sized_session
from shelfwright.sources.shop import read_table
from shelfwright.stock.stockouts import spells
from shelfwright.upkeep import sales as upkeep
from tests.support import (
    assert_same_rows,
    collect_sorted_rows,
    expected,
    final_plan,
    initial_plan,
)


@pytest.fixture
def stages(untuned, odd_folder) -> Stages:
    """Return stages with sort-merge join hints to simulate source tables too large to broadcast."""
    base_stages = Stages.read(untuned, odd_folder)
    large_tables = ("wrong_history", "product_variants", "refund_lines", "shop_orders")
    return base_stages.with_sources(
        **{table: base_stages.sources[table].hint("merge") for table in large_tables}
    )


def get_shuffle_keys(df: DataFrame, column: str) -> list[list[str]]:
    """Return the partition keys of each planned shuffle whose input includes ``column``, earliest first."""
    shuffles = re.findall(
        rf"\) Exchange\nInput .*\b{column}#.*\nArguments: (.*)", initial_plan(df)
    )
    return [re.findall(r"(\w+)#", keys) for keys in shuffles]


def test_location_sales_shuffle_lines_once_by_line_and_once_by_order(
    stages, odd_folder
):
    assert get_shuffle_keys(stages.location_sales, "quantity") == [["id"], ["order_id"]]
    assert_same_rows(
        stages.location_sales, expected(odd_folder).table("daily_location_sku_sales")
    )


@pytest.mark.parametrize("tasks", [10, 20])
def test_shop_stock_partition_count_scales_with_source_size(untuned, odd_folder, tasks):
    session = create_sized_session(untuned, tasks * TASK_BYTES)
    df = Stages(
        Sources(lambda table: read_table(session, odd_folder, table))
    ).shop_stock
    assert df.rdd.getNumPartitions() == tasks


def test_shop_sales_shuffle_lines_once_by_line_and_once_by_order(stages, odd_folder):
    assert get_shuffle_keys(stages.shop_sales, "quantity") == [["id"], ["order_id"]]
    assert_same_rows(stages.shop_sales, expected(odd_folder).table("daily_sku_sales"))


def test_sales_batch_looks_up_each_ledger_once(spark, odd_folder, target, monkeypatch):
    queried_ledgers = []

    def lookup_spy(tables, ledger, keys, lookup=upkeep.lookup):
        queried_ledgers.append(ledger.name)
        return lookup(tables, ledger, keys)

    monkeypatch.setattr(upkeep, "lookup", lookup_spy)
    base_stages = Stages.read(spark, odd_folder)
    job = upkeep.SHOP_SALES
    for batch_id in (0, 1):
        batch_filter = f"pmod(hash(id, synced_at), 2) = {batch_id}"
        batch = {
            feed: base_stages.sources[feed].filter(batch_filter) for feed in job.feeds
        }
        job.apply(target, base_stages.with_sources(**batch))
    assert queried_ledgers and len(queried_ledgers) == len(set(queried_ledgers))
    assert_same_rows(job.read(target), expected(odd_folder).table("daily_sku_sales"))


def test_abridged_records_partition_count_scales_with_source_size(untuned, odd_folder):
    session = create_sized_session(untuned, 20 * TASK_BYTES)
    df = Stages(
        Sources(lambda table: read_table(session, odd_folder, table))
    ).abridged_records
    assert df.rdd.getNumPartitions() >= 20


def test_adds_unlocated_sales_shop_without_shuffling_existing_shops(spark):
    daily_exprs = [
        "DATE '2020-10-08' AS date",
        "'Thursday' AS day_of_week",
        "variant_id",
        "0L AS sku_sales_quantity",
    ]
    variants_df = (
        spark.range(4)
        .selectExpr("nullif(id % 2, 0) AS variant_id")
        .repartition("variant_id")
    )

    def build_with_unlocated_shop(shop: str, market: str) -> DataFrame:
        shop_exprs = [
            f"'{shop}' AS schema_src",
            f"'{market}' AS msa",
            "bigint(NULL) AS inventory_quantity",
        ]
        return add_unlocated_sales_shop(
            variants_df.selectExpr(*daily_exprs, *shop_exprs), grid_df
        )

    grid_df = (
        spark.range(2)
        .selectExpr("nullif(id, 0) AS variant_id")
        .coalesce(1)
        .selectExpr(*daily_exprs)
    )
    assert collect_sorted_rows(
        build_with_unlocated_shop(BLANKS_SHOP, BLANKS_MARKET), "variant_id"
    ) == [(None,), (1,)]
    result_df = build_with_unlocated_shop("shop_mia", "MIA")
    assert collect_sorted_rows(result_df, "variant_id") == [
        (None,),
        (None,),
        (1,),
        (1,),
    ]
    assert "hashpartitioning(date" not in final_plan(result_df)


def test_refund_join_reuses_order_partitioning(stages, odd_folder):
    assert get_shuffle_keys(stages.line_facts, "variant_id") == [["order_id"]]
    assert_same_rows(
        compute_return_rates(stages.line_facts),
        expected(odd_folder).table("refund_cancel_rates"),
    )


def test_listings_are_sorted_by_variant_before_shuffle(stages, odd_folder):
    post_shuffle, pre_shuffle = final_plan(stages.snapshots).split(
        "Exchange hashpartitioning(variant_id"
    )
    assert re.search(r"Sort \[variant_id#", pre_shuffle)
    assert "HashAggregate" not in post_shuffle
    assert_same_rows(stages.snapshots, expected(odd_folder).table("product_snapshot"))


def test_conflicting_listings_are_deduplicated_without_extra_sort(stages):
    post_shuffle, _ = final_plan(stages.filled_catalog).split(
        "Exchange hashpartitioning(variant_id"
    )
    assert post_shuffle.count("Sort [") == 1 and "xxhash64" not in post_shuffle
