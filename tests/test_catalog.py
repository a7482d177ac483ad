"""Tests for the daily catalog against hand-computed results."""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import functions as F

from shelfwright.catalog.identity import group_linked_variants
from shelfwright.catalog.snapshots import build_listing_history
from tests.made_up import make_listing, october
from tests.support import collect_sorted_rows


def test_snapshot_uses_latest_load_per_day(stages_of):
    evening = datetime(2020, 10, 8, 22)
    loads = [
        make_listing(datetime(2020, 10, 8, 10), 500),
        *[make_listing(evening, 100, "BAL/WAS", macro="0")] * 2,
        make_listing(evening, 100, "WAS", macro=None),
        make_listing(evening, 1),
        make_listing(evening, 200, None),
        make_listing(evening, 300, "Miami"),
        make_listing(datetime(2020, 11, 2, 1), 400, "miami"),
    ]
    snapshots_df = stages_of(catalog_loads=loads).snapshots
    assert collect_sorted_rows(
        snapshots_df, "variant_id", "msa", "macro_category", "load_timestamp"
    ) == [
        (100, "BAL", None, datetime(2020, 10, 8, 18)),
        (100, "WAS", None, datetime(2020, 10, 8, 18)),
        (300, "MIA", "Drinks", datetime(2020, 10, 8, 18)),
        (400, "miami", "Drinks", datetime(2020, 11, 1, 20)),
    ]


def test_falls_back_to_previous_snapshot_when_latest_load_is_empty(stages_of):
    loads = [
        make_listing(datetime(2020, 10, 7, 10), 100),
        make_listing(datetime(2020, 10, 8, 10), 200),
        make_listing(datetime(2020, 10, 8, 23), 1),
        make_listing(datetime(2020, 10, 9, 10), 300),
    ]
    stages = stages_of(catalog_loads=loads)
    assert collect_sorted_rows(stages.snapshots, "date") == [
        (october(7),),
        (october(9),),
    ]
    assert collect_sorted_rows(
        stages.catalog_on(F.lit(october(8))), "variant_id", "snapshot_date"
    ) == [(100, october(7))]


def test_reverted_values_start_new_version_but_case_changes_do_not(stages_of):
    changes = [(1, 3, "Core"), (3, 3, "CORE"), (5, 2, "Core"), (6, 3, "Core")]
    loads = [
        make_listing(datetime(2020, 10, day), bins=bins, tier=tier)
        for day, bins, tier in changes
    ]
    stages = stages_of(catalog_loads=loads)
    history_df = build_listing_history(stages.filled_catalog, stages.calendar)
    assert collect_sorted_rows(
        history_df, "version", "valid_from", "valid_to", "is_current"
    ) == [
        (1, october(1), october(4), False),
        (2, october(5), october(5), False),
        (3, october(6), date(2020, 11, 16), True),
    ]


def test_links_variants_by_item_id_and_sku_ignoring_blanks(stages_of):
    linked_variants = [(5, 0, 10, "a"), (3, 0, 10, " B"), (9, 0, None, "b ")]
    variants = [*linked_variants, (7, 0, None, " "), (8, 0, None, ""), (2, 0, 11, "10")]
    groups_df = group_linked_variants(
        stages_of(product_variants=variants).sources["product_variants"]
    )
    assert collect_sorted_rows(groups_df) == [
        (2, 2, 1),
        (3, 3, 3),
        (5, 3, 3),
        (7, 7, 1),
        (8, 8, 1),
        (9, 3, 3),
    ]
