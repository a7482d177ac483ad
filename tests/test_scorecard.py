"""The score card's trailing sales and days of supply, worked out by hand."""

from __future__ import annotations

from datetime import date, datetime

from shelfwright import Settings
from tests.made_up import level, make_order_line, make_listing, noon_timestamp, order
from tests.support import collect_sorted_rows

OCT_16_EVENING_SETTINGS = Settings(as_of=datetime(2020, 10, 17, 3))
OCT_8_SALE_TABLES = {
    "inventory_levels": [level(noon_timestamp(8), 30)],
    "shop_orders": [order(1, datetime(2020, 10, 8, 18))],
    "order_lines": [make_order_line(1, 1, 15)],
}


def collect_trailing_sales_by_day(df) -> list[tuple]:
    return [
        (day.day, units)
        for day, units in collect_sorted_rows(df, "date", "last_7_days_sku_sales")
    ]


def test_conflicting_catalog_rows_inflate_trailing_sales_but_not_days_of_supply(
    stages_of,
):
    conflicting_listings = [
        make_listing(datetime(2020, 10, day, 10), bins=bins)
        for day in (8, 9)
        for bins in (1, 2)
    ]
    stages = stages_of(
        OCT_16_EVENING_SETTINGS, catalog_loads=conflicting_listings, **OCT_8_SALE_TABLES
    )
    duplicate_rows = [(8, None)] * 2 + [(9, 60)] * 2
    remaining_rows = [(day, 30) for day in range(10, 16)]
    assert collect_trailing_sales_by_day(stages.score_card) == [
        *duplicate_rows,
        *remaining_rows,
        (16, 0),
    ]
    supply_rows = collect_sorted_rows(stages.market_supply, "date", "days_of_supply")
    assert [days for _, days in supply_rows] == [None, *[14] * 7, None]


def test_shop_without_market_keeps_rows_with_null_trailing_sales(stages_of):
    score_card_df = stages_of(
        OCT_16_EVENING_SETTINGS, report_rules=[], **OCT_8_SALE_TABLES
    ).score_card
    assert collect_trailing_sales_by_day(score_card_df) == [
        (day, None) for day in range(8, 17)
    ]


def test_trailing_sales_are_null_until_first_full_week(stages_of):
    stages = stages_of(
        inventory_levels=[level("2020-09-01T16:00:00-04:00", 5)],
        shop_orders=[order(1, datetime(2020, 9, 14, 18))],
        order_lines=[make_order_line(1, 1, 2)],
    )
    trailing_sales = dict(
        collect_sorted_rows(stages.score_card, "date", "last_7_days_sku_sales")
    )
    assert (trailing_sales[date(2020, 9, 15)], trailing_sales[date(2020, 9, 16)]) == (
        None,
        2,
    )


def test_location_supply_includes_sales_before_first_stock_record(stages_of):
    stages = stages_of(
        OCT_16_EVENING_SETTINGS,
        **{**OCT_8_SALE_TABLES, "inventory_levels": [level(noon_timestamp(15), -4)]},
    )
    assert collect_sorted_rows(
        stages.location_supply, "last_7_days_sku_sales", "days_of_supply"
    ) == [(0, None), (15, 0)]
    assert collect_trailing_sales_by_day(stages.market_supply) == [(15, None), (16, 0)]
