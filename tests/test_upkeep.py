"""Test incremental tables with out-of-order data, replayed batches and crashes, in batch and streaming modes."""

from __future__ import annotations

from dataclasses import replace
from datetime import datetime
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from shelfwright.streaming import queries as streams
from shelfwright.upkeep import monitors, queries, sales
from tests.made_up import (
    to_arrow_table,
    level,
    make_order_line,
    noon_timestamp,
    october,
    order,
    write_sources,
)
from tests.support import collect_sorted_rows


def apply(job, target, batch):
    job.apply(target, batch)
    return job.read(target)


def test_overwritten_source_file_is_reprocessed(spark, tmp_path, target):
    source_dir = write_sources(
        tmp_path, shop_orders=[order(1, datetime(2020, 10, 8, 18))]
    )
    queries.daily_sku_sales_incremental(spark, source_dir, str(target.folder))
    pq.write_table(
        to_arrow_table("order_lines", [make_order_line(9, 1, 3)]),
        tmp_path / "order_lines.parquet",
    )
    sales_df = queries.daily_sku_sales_incremental(
        spark, source_dir, str(target.folder)
    )
    assert collect_sorted_rows(sales_df, "variant_id", "sku_sales_quantity") == [
        (100, 3)
    ]


def test_late_reading_updates_or_retracts_alert(stages_of, target):
    def ingest_and_collect_alerts(*readings):
        batch = stages_of(
            inventory_levels=[
                level(noon_timestamp(day), units) for day, units in readings
            ]
        )
        alerts_df = apply(monitors.STOCKOUT_ALERTS, target, batch)
        return [
            (event_time.day, *rest)
            for event_time, *rest in collect_sorted_rows(
                alerts_df, "event_time", "alert", "previous_quantity"
            )
        ]

    assert ingest_and_collect_alerts((1, 9), (2, 5), (5, 0), (7, 4)) == [
        (5, "out", 5),
        (7, "back", 0),
    ]
    assert ingest_and_collect_alerts((3, -1)) == [(3, "out", 5), (7, "back", 0)]
    assert ingest_and_collect_alerts((3, 2), (5, 1)) == []


def test_null_variant_group_is_deleted_when_order_lines_arrive(stages_of, target):
    initial_df = apply(
        sales.SHOP_SALES,
        target,
        stages_of(shop_orders=[order(1, datetime(2020, 10, 8, 18))]),
    )
    assert collect_sorted_rows(initial_df) == [(october(8), "ny", None, 0, 0, 0)]
    updated_df = apply(
        sales.SHOP_SALES, target, stages_of(order_lines=[make_order_line(9, 1, 3)])
    )
    assert collect_sorted_rows(updated_df) == [(october(8), "ny", 100, 3, 0, 3)]
