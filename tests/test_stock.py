"""Test stock history against hand-computed values."""

from __future__ import annotations

from datetime import date, datetime

import pytest

from shelfwright import Settings
from shelfwright.stock import feed, intervals, movements, stockouts
from tests.made_up import (
    INVALID_TIMESTAMPS,
    OFFICE,
    STORE,
    TEST_SITE,
    level,
    noon_timestamp,
    october,
)
from tests.support import collect_sorted_rows

OCT_12_EVENING_SETTINGS = Settings(as_of=datetime(2020, 10, 13, 3))


def test_every_update_is_either_parsed_or_quarantined(stages_of):
    timestamps = [
        *INVALID_TIMESTAMPS,
        "2020-10-02T01:15:00-04:00",
        "2020-02-29T23:00:00+05:45",
    ]
    levels_df = stages_of(
        inventory_levels=[level(ts, None) for ts in timestamps]
    ).sources["inventory_levels"]
    assert (
        dict(
            collect_sorted_rows(
                feed.get_invalid_updates(levels_df), "updated_at", "reason"
            )
        )
        == INVALID_TIMESTAMPS
    )
    assert collect_sorted_rows(
        feed.parse_update_timestamps(levels_df), "utc_timestamp", "local_timestamp"
    ) == [
        (datetime(2020, 2, 29, 23), datetime(2020, 3, 1, 4)),
        (datetime(2020, 10, 2, 1, 15), datetime(2020, 10, 1, 21, 15)),
    ]


def test_updates_are_deduplicated_by_utc_date_but_intervals_use_local_date(stages_of):
    updates = [
        level("2020-10-08T00:38:18-04:00", 16),
        level("2020-10-08T15:00:00-04:00", 12),
        level("2020-10-09T02:00:00-04:00", 9),
        level("2020-10-11T14:00:00-04:00", 20),
    ]
    stages = stages_of(OCT_12_EVENING_SETTINGS, inventory_levels=updates)
    intervals_df = intervals.build_intervals(
        stages.corrected_records, stages.settings.as_of
    )
    assert collect_sorted_rows(
        intervals_df, "start_date", "end_date", "inventory_quantity"
    ) == [
        (october(8), october(7), 12),
        (october(8), october(10), 9),
        (october(11), october(12), 20),
    ]
    daily_stock = collect_sorted_rows(stages.daily_stock, "date", "inventory_quantity")
    assert daily_stock == list(zip(map(october, range(8, 13)), [9, 9, 9, 20, 20]))


def test_excluded_locations_close_each_others_intervals_and_count_toward_shop_stock(
    stages_of,
):
    updates = [
        level(noon_timestamp(8), 9),
        level(noon_timestamp(8), 5, TEST_SITE),
        level(noon_timestamp(10), 7, OFFICE),
    ]
    stock_df = stages_of(OCT_12_EVENING_SETTINGS, inventory_levels=updates).shop_stock
    assert [
        units
        for _, units in collect_sorted_rows(stock_df, "date", "inventory_quantity")
    ] == [14, 14, 16, 16, 16]


def test_backfill_record_is_kept_when_its_key_is_on_delete_list(stages_of):
    backfill_record = (
        noon_timestamp(9),
        datetime(2020, 10, 9, 12),
        "NYC-1",
        STORE,
        100,
        "A-1",
        None,
        "Fizz",
        6,
        "N",
        "ny",
    )
    stages = stages_of(
        inventory_levels=[
            level(noon_timestamp(8), 4),
            level(noon_timestamp(9), 600),
            level(noon_timestamp(9), 3, TEST_SITE),
        ],
        wrong_history=[
            ("NYC-1", 100, noon_timestamp(9)),
            (None, 100, noon_timestamp(9)),
        ],
        inventory_backfill=[backfill_record],
    )
    assert collect_sorted_rows(stages.corrected_records, "inventory_quantity") == [
        (3,),
        (4,),
        (6,),
    ]


def test_out_of_range_dates_are_clipped_to_calendar(stages_of):
    updates = [
        level("0001-01-01T12:00:00-04:00", 1),
        level("9999-12-30T12:00:00-04:00", 2),
    ]
    stages = stages_of(inventory_levels=updates)
    days = collect_sorted_rows(stages.calendar.days, "date")
    assert collect_sorted_rows(stages.daily_stock, "date", "inventory_quantity") == [
        (day, 1) for (day,) in days
    ]


def test_calendar_takes_day_name_from_shifted_date_and_day_number_from_source_date(
    stages_of,
):
    calendar_df = stages_of(
        calendar_dates=[(date(2020, 9, day),) for day in (6, 7, 13)]
    ).calendar.days
    assert collect_sorted_rows(calendar_df) == [
        (date(2020, 9, 9), 1, "Wednesday"),
        (date(2020, 9, 15), 0, "Tuesday"),
    ]


def test_null_quantity_ends_stockout_period(stages_of):
    updates = [
        level(noon_timestamp(day), units)
        for day, units in [(5, 3), (6, 0), (7, -1), (9, None), (11, 0)]
    ]
    stockouts_df = stockouts.spells(
        stages_of(OCT_12_EVENING_SETTINGS, inventory_levels=updates).daily_stock
    )
    assert collect_sorted_rows(stockouts_df, "start_date", "days", "ongoing") == [
        (october(6), 3, False),
        (october(11), 2, True),
    ]


@pytest.fixture
def readings(stages_of):
    history = [(5, 10), (6, 0), (6, -9), (7, 4), (9, 9), (11, 6), (20, 0)]
    return stages_of(
        inventory_levels=[level(noon_timestamp(day), units) for day, units in history]
    ).readings


def test_daily_ledger_records_movements_across_days(readings):
    ledger = collect_sorted_rows(
        movements.build_daily_ledger(readings),
        "utc_date",
        "opening_quantity",
        "units_in",
        "units_out",
    )
    assert ledger[:3] == [
        (october(5), 10, 0, 0),
        (october(6), 10, 0, 10),
        (october(7), 0, 4, 0),
    ]


def test_fifo_stock_age_depletes_oldest_units_first(readings):
    stock_age_df = movements.compute_fifo_stock_age(
        readings, as_of=datetime(2020, 10, 12, 16)
    )
    assert collect_sorted_rows(stock_age_df) == [
        (10, STORE, 6, 2, datetime(2020, 10, 7, 16), pytest.approx((1 * 5 + 5 * 3) / 6))
    ]


def test_availability_fills_days_without_readings_and_stops_at_as_of_time(readings):
    availability_df = movements.availability(readings, as_of=datetime(2020, 10, 9, 6))
    daily_seconds = collect_sorted_rows(
        availability_df, "utc_date", "covered_seconds", "in_stock_seconds"
    )
    daily_hours = [
        (covered // 3600, in_stock // 3600) for _, covered, in_stock in daily_seconds
    ]
    assert daily_hours == [(8, 8), (24, 16), (24, 8), (24, 24), (6, 6)]


def test_ongoing_stockout_has_no_restock_wait_time(readings):
    assert collect_sorted_rows(stockouts.compute_restock_wait_times(readings)) == [
        (STORE, 2, 1, 86_400, 86_400, 86_400)
    ]
