"""Test source readers and data quality checks."""

from __future__ import annotations

from datetime import UTC, datetime

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from shelfwright import Settings, Sources
from shelfwright.quality import feed, name_lists, queries
from shelfwright.quality.sources import audit_loads, run_source_checks
from shelfwright.sources.shop import check_schemas
from tests.made_up import (
    DEFAULT_ARRIVAL_TIME,
    DEPOT,
    LOOKUP_TABLES,
    level,
    make_order_line,
    make_listing,
    noon_timestamp,
    order,
    write_sources,
)
from tests.support import collect_sorted_rows


def test_catalog_tables_are_projected_to_declared_schema(spark):
    spark.sql(
        "SELECT 'NYC-1' AS name, 'spare' AS extra, 2 AS id"
    ).createOrReplaceTempView("sites")
    locations_df = Sources.from_catalog(spark, {"locations": "sites"})["locations"]
    assert (locations_df.dtypes, collect_sorted_rows(locations_df)) == (
        [("id", "bigint"), ("name", "string")],
        [(2, "NYC-1")],
    )


def test_tz_aware_timestamps_are_read_as_naive_utc(spark, tmp_path):
    columns = {
        "id": [1],
        "line_item_id": [1],
        "quantity": [1],
        "synced_at": [DEFAULT_ARRIVAL_TIME.replace(tzinfo=UTC)],
    }
    pq.write_table(pa.table(columns), tmp_path / "refund_lines.parquet")
    check_schemas(spark, str(tmp_path), ["refund_lines"])
    assert collect_sorted_rows(
        Sources.read(spark, str(tmp_path))["refund_lines"], "synced_at"
    ) == [(DEFAULT_ARRIVAL_TIME,)]


def test_boundary_row_is_included_in_snapshot_and_starts_next_batch(stages_of):
    sources = stages_of(inventory_levels=[level(noon_timestamp(8), 5)]).sources
    assert sources.known_at(DEFAULT_ARRIVAL_TIME)["inventory_levels"].count() == 1
    assert [
        batch["inventory_levels"].count()
        for batch in sources.batches([DEFAULT_ARRIVAL_TIME])
    ] == [0, 1]


def test_tz_aware_as_of_time_is_rejected():
    with pytest.raises(ValueError, match="without a zone"):
        Settings(as_of=datetime(2020, 11, 16, tzinfo=UTC))


def test_source_check_counts_include_duplicate_rows(stages_of):
    duplicate_line = make_order_line(1, 1, 2, synced_at=datetime(2020, 10, 9))
    lines = [
        make_order_line(1, 1, 2),
        duplicate_line,
        make_order_line(1, 1, 3),
        make_order_line(2, 404, 1, variant=None),
        make_order_line(3, 1, 1, variant=404),
    ]
    report_df = run_source_checks(
        stages_of(shop_orders=[order(1, None)], order_lines=lines).sources
    )
    assert collect_sorted_rows(
        report_df.filter("table_name = 'order_lines'").drop("table_name")
    ) == [
        ("conflicting_id", 3, 5),
        ("repeated_row", 1, 5),
        ("unknown_order", 1, 5),
        ("unknown_variant", 1, 5),
    ]


def test_load_smaller_than_half_of_previous_load_is_suspect(stages_of):
    load_sizes = {1: 6, 2: 3, 3: 1}
    loads = [
        make_listing(datetime(2020, 10, day), 100 + n)
        for day, size in load_sizes.items()
        for n in range(size)
    ]
    audit_df = audit_loads(stages_of(catalog_loads=loads).sources["catalog_loads"])
    assert collect_sorted_rows(audit_df, "listings", "suspect") == [
        (1, True),
        (3, False),
        (6, False),
    ]


def test_spike_detection_requires_previous_and_next_readings(stages_of):
    levels = [
        level(noon_timestamp(day), units)
        for day, units in enumerate([900, 0, 20, -5, 21, 1, 900], start=1)
    ]
    spikes_df = feed.detect_spikes(
        stages_of(inventory_levels=levels).sources["inventory_levels"]
    )
    assert collect_sorted_rows(
        spikes_df, "previous_quantity", "available", "next_quantity"
    ) == [(-5, 21, 1)]


def test_delete_list_audit_classifies_each_entry(spark, tmp_path):
    morning_timestamp = "2020-10-08T12:00:00-04:00"
    entries = [
        ("NYC-1", 100, ts)
        for ts in (
            noon_timestamp(8),
            noon_timestamp(8),
            morning_timestamp,
            noon_timestamp(9),
            None,
        )
    ]
    levels = [level(morning_timestamp, 4), level(noon_timestamp(8), 900)]
    source_dir = write_sources(
        tmp_path, inventory_levels=levels, wrong_history=entries, **LOOKUP_TABLES
    )
    assert collect_sorted_rows(
        queries.delete_list_audit(spark, source_dir).drop(
            "inventory_location", "variant_id"
        )
    ) == [
        (None, 1, 0, "incomplete"),
        (morning_timestamp, 1, 0, "not_needed"),
        (noon_timestamp(8), 2, 1, "deletes"),
        (noon_timestamp(9), 1, 0, "unmatched"),
    ]


def test_renamed_warehouse_triggers_all_three_audit_findings(stages_of):
    stages = stages_of(
        locations=[
            (DEPOT, "nyc-Depot "),
            (DEPOT, "nyc-Depot "),
            (2, "NYC-1"),
            (3, "NYC-Closed"),
        ],
        inventory_levels=[
            level(noon_timestamp(8), 5, DEPOT),
            level(None, 5, DEPOT),
            level(noon_timestamp(8), 5),
        ],
        shop_orders=[order(1, None)],
        report_rules=[
            ("warehouse", "NYC-Depot", None, None),
            ("shop_market", "ny", "NYC", None),
        ],
    )
    assert collect_sorted_rows(name_lists.audit_rules(stages.sources)) == [
        ("near_miss", "warehouse", "NYC-Depot", "nyc-Depot ", 2),
        ("never_sells", None, None, "nyc-Depot ", 2),
        ("unused_rule", "warehouse", "NYC-Depot", None, 0),
    ]
