"""Tests for shuffles, writes and partition sizing in an untuned Spark session."""

from __future__ import annotations

import re
from datetime import datetime

import pytest

from shelfwright import Stages
from shelfwright.operators.joins import split_by_keys
from shelfwright.refill.queries import listed_not_stocked
from shelfwright.sales.queries import frequent_baskets
from shelfwright.session import TASK_BYTES, create_sized_session
from shelfwright.sinks.merges import append_new_rows
from shelfwright.sinks.target import Table
from shelfwright.sources.shop import read_table
from tests.made_up import (
    DEPOT,
    LOOKUP_TABLES,
    level,
    make_listing,
    noon_timestamp,
    write_sources,
)
from tests.support import collect_sorted_rows, initial_plan

CATALOG_ROW = make_listing(datetime(2020, 10, 8, 10))


@pytest.fixture(scope="module")
def folder(tmp_path_factory):
    tables = {
        "inventory_levels": [level(noon_timestamp(8), 5, DEPOT)],
        "catalog_loads": [CATALOG_ROW],
        **LOOKUP_TABLES,
    }
    return write_sources(tmp_path_factory.mktemp("footprint"), **tables)


@pytest.mark.parametrize("words", [1, 16, 4096])
def test_split_by_keys_is_exact_and_does_not_shuffle_unmatched_rows(untuned, words):
    untuned.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    df = untuned.range(3000).selectExpr(
        "id", "nullif(id % 1000, 7) AS a", "string(nullif(id % 4, 3)) AS b"
    )
    keys_df = untuned.range(600).selectExpr(
        "int(nullif(id % 300, 7)) AS a", "string(nullif(id % 5, 3)) AS b"
    )
    matched_df, unmatched_df = split_by_keys(df, keys_df, words)
    assert collect_sorted_rows(matched_df) == collect_sorted_rows(
        df.join(keys_df, ["a", "b"], "left_semi"), *df.columns
    )
    assert collect_sorted_rows(unmatched_df) == collect_sorted_rows(
        df.join(keys_df, ["a", "b"], "left_anti"), *df.columns
    )
    assert "Exchange" not in initial_plan(unmatched_df).split("Range")[0]


def test_daily_rows_are_not_shuffled_in_untuned_session(untuned, folder):
    stages = Stages.read(untuned, folder)
    score_card_df = stages.with_stages(
        snapshots=stages.snapshots.hint("merge")
    ).score_card
    assert "Exchange" not in initial_plan(score_card_df).split("Generate")[0]


def test_sized_session_scales_partitions_and_preserves_user_config(untuned):
    untuned.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "1MB")
    original_conf = untuned.conf.getAll
    for tasks in (100, 600):
        conf = create_sized_session(untuned, tasks * TASK_BYTES).conf
        assert conf.get(
            "spark.sql.adaptive.coalescePartitions.initialPartitionNum"
        ) == str(tasks)
        assert conf.get("spark.sql.files.maxPartitionBytes") == str(TASK_BYTES)
        assert conf.getAll.items() >= original_conf.items()
    assert untuned.conf.getAll == original_conf


def test_catalog_is_shuffled_once_by_variant(untuned, folder):
    plan = initial_plan(Stages.read(untuned, folder).filled_catalog)
    shuffles = re.findall(r"\) Exchange\nInput .*product_name.*\nArguments: (.*)", plan)
    assert len(shuffles) == 1 and re.match(
        r"hashpartitioning\(variant_id#\d+L, \d+\)", shuffles[0]
    )


def test_stock_spans_are_partitioned_by_variant(untuned, folder):
    plan = initial_plan(Stages.read(untuned, folder).stock_spans)
    shuffles = re.findall(r"\) Exchange\nInput .*start_date.*\nArguments: (.*)", plan)
    assert [re.findall(r"(\w+)#", keys) for keys in shuffles] == [
        ["variant_id", "spread"],
        ["variant_id"],
    ]


def test_append_new_rows_uses_one_shuffle(spark, target, written_plans):
    ledger = Table("ledger")
    target.publish(ledger, spark.range(4).selectExpr("nullif(id, 0) AS id"))
    with target.publishing():
        (appended_df,) = append_new_rows(
            target, {ledger: spark.range(12).selectExpr("nullif(id % 6, 0) AS id")}
        )
    assert collect_sorted_rows(appended_df) == [(4,), (5,)]
    *_, plan = written_plans.values()
    assert plan.count("Exchange") == 1


@pytest.mark.parametrize("report", [frequent_baskets, listed_not_stocked])
def test_large_intermediate_tables_are_written_instead_of_checkpointed(
    untuned, folder, monkeypatch, written_plans, report
):
    monkeypatch.setattr(
        type(untuned.range(0)), "checkpoint", lambda _: pytest.fail("kept as raw rows")
    )
    report(untuned, folder)
    assert written_plans
