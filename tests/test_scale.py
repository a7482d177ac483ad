"""Test the query plan properties that the jobs need to scale on a cluster."""

from __future__ import annotations

import re
from datetime import datetime
from pathlib import Path
from types import SimpleNamespace

import pytest

from shelfwright import Sources, Stages
from shelfwright.refill import allocation, backtest
from shelfwright.sales import queries as sales
from shelfwright.session import TUNING_CONFIG, apply_tuning_defaults
from shelfwright.sources.shop import read_stream
from shelfwright.stock import stockouts
from shelfwright.workspace import (
    CHECKPOINT_SETTING,
    new_scratch_path,
    set_aside,
    get_checkpoint_dir,
)
from tests.made_up import LOOKUP_TABLES, order, write_sources
from tests.support import final_plan, initial_plan

PER_VARIANT_STAGES = {
    "replenishment report": lambda stages: stages.suppliable_shelves,
    "score card": lambda stages: stages.score_card,
    "days of supply": lambda stages: stages.location_supply,
    "fair shares": lambda stages: allocation.allocate_fair_shares(stages.store_needs),
    "transfers": lambda stages: allocation.transfers(stages.store_needs),
    "backtest": lambda stages: backtest.backtest_policies(
        stages.store_days, stages.filled_catalog
    ),
    "spells": lambda stages: stockouts.spells(stages.daily_stock),
}


@pytest.fixture(scope="module")
def cluster(spark):
    """Return a session with low size thresholds, so small inputs are planned like large ones."""
    session = spark.newSession()
    for setting in (
        "autoBroadcastJoinThreshold",
        "advisoryPartitionSizeInBytes",
        "skewJoin.skewedPartitionThresholdInBytes",
    ):
        session.conf.set(f"spark.sql.adaptive.{setting}", "16KB")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "8KB")
    return apply_tuning_defaults(session)


@pytest.mark.parametrize("name", PER_VARIANT_STAGES)
def test_daily_rows_are_never_shuffled(cluster, medium_folder, name):
    plan_tree = initial_plan(
        PER_VARIANT_STAGES[name](Stages.read(cluster, medium_folder))
    ).split("\n\n")[0]
    # Daily stock is the left input of every join, so the operators above its Generate node are printed first.
    assert "Exchange" not in plan_tree.split("Generate")[0]
    assert not re.search("NestedLoop|Cartesian|Python", plan_tree)


@pytest.mark.parametrize("stage", ["shelves", "suppliable_shelves"])
def test_product_title_is_not_shuffled_with_stock_rows(cluster, medium_folder, stage):
    stages = Stages.read(cluster, medium_folder)
    plan = initial_plan(getattr(stages, stage))
    exchanges = re.findall(
        r"\) Exchange\nInput (.*inventory_quantity.*)\nArguments: (.*)", plan
    )
    # Manual backfill records include their own titles and are shuffled by title once to assign numeric IDs.
    assert [
        "product_title" in keys
        for columns, keys in exchanges
        if "product_title" in columns
    ] == [True]
    assert not re.search(r"max\(struct\(.*product_title", plan)
    assert not {"product_title", "inventory_update_utc_timestamp"} & set(
        stages.stock_spans.columns
    )


def test_reading_sources_does_not_modify_session_config(spark, small_folder, tmp_path):
    session = spark.newSession()
    original_conf = session.conf.getAll
    Sources.read(session, small_folder)["locations"].write.parquet(
        str(tmp_path / "locations.parquet")
    )
    read_stream(session, str(tmp_path), "locations")
    Sources.from_catalog(session)
    assert session.conf.getAll == original_conf
    assert not original_conf.keys() & TUNING_CONFIG.keys()


def test_scans_use_column_pruning_and_predicate_pushdown(cluster, medium_folder):
    plan = initial_plan(Stages.read(cluster, medium_folder).score_card)
    read_schemas = " ".join(re.findall("ReadSchema: .*", plan))
    assert "synced_at" not in read_schemas
    assert "customer" not in read_schemas
    assert "GreaterThanOrEqual(created_at,2020-09-09T04:00)" in plan


def test_pick_lists_apply_partial_limit_before_shuffle(cluster, medium_folder):
    plan = initial_plan(
        allocation.build_pick_lists(Stages.read(cluster, medium_folder).store_needs)
    )
    assert re.search(r"row_number\(\), 10, Partial", plan)


def test_previous_ranks_are_computed_without_shuffling_comparison_rows(
    cluster, medium_folder
):
    plan = initial_plan(sales.weekly_top_sellers(cluster, medium_folder))
    shuffled_columns = " ".join(re.findall(r"\) Exchange\nInput (.*)", plan))
    assert "rival" in plan and "rival" not in shuffled_columns
    assert not re.search("Window|NestedLoop|Cartesian", plan)


@pytest.mark.parametrize("stage", ["net_lines", "line_facts"])
def test_skewed_order_is_split_across_tasks(cluster, tmp_path, stage):
    orders = [order(order_id, datetime(2020, 10, 8, 18)) for order_id in range(20_000)]
    lines_df = cluster.range(0, 100_000, numPartitions=16).selectExpr(
        "id",
        "if(id < 20000, id, 0) AS _sdc_source_key_id",
        "xxhash64(id) AS variant_id",
        "1L AS quantity",
        "TIMESTAMP_NTZ '2020-10-09' AS synced_at",
    )
    stages = Stages.read(
        cluster, write_sources(tmp_path, shop_orders=orders, **LOOKUP_TABLES)
    )
    assert "skew=true" in final_plan(
        getattr(stages.with_sources(order_lines=lines_df), stage)
    )


def test_tuning_defaults_do_not_override_user_config(cluster):
    assert cluster.conf.get("spark.sql.autoBroadcastJoinThreshold") == "8KB"
    assert all(cluster.conf.get(setting, None) for setting in TUNING_CONFIG)


def test_scratch_path_is_under_checkpoint_dir(spark):
    assert new_scratch_path(spark).startswith(spark.conf.get(CHECKPOINT_SETTING))


def test_set_aside_cleans_up_only_its_own_files(spark):
    original_paths = set(Path(get_checkpoint_dir(spark)).iterdir())
    with set_aside(spark.range(3)) as df:
        assert df.count() == 3
        assert set(Path(get_checkpoint_dir(spark)).iterdir()) > original_paths
    assert set(Path(get_checkpoint_dir(spark)).iterdir()) == original_paths


def test_cluster_requires_explicit_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match=CHECKPOINT_SETTING):
        get_checkpoint_dir(SimpleNamespace(sparkContext=context, conf={}))
