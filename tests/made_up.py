"""Synthetic source tables for tests. All names, customers and invalid timestamps are fictional."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date, datetime, timedelta
from pathlib import Path
from random import Random

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from shelfwright.sources.schemas import SCHEMAS

DEPOT = 1
STORE = 2
OTHER_STORE = 3
TEST_SITE = 4
OFFICE = 5
DEFAULT_ARRIVAL_TIME = datetime(2020, 11, 16)

LOOKUP_TABLES = {
    "calendar_dates": [
        (date(2020, 9, 1) + timedelta(days=offset),) for offset in range(75)
    ],
    "locations": [
        (DEPOT, "NYC-Depot"),
        (STORE, "NYC-1"),
        (OTHER_STORE, "NYC-2"),
        (TEST_SITE, "NYC-Trial"),
        (OFFICE, "Office"),
    ],
    "report_rules": [
        ("warehouse", "NYC-Depot", None, None),
        ("excluded_location", "NYC-Trial", None, None),
        ("excluded_location", "Office", None, None),
        ("shop_market", "ny", "NYC", None),
        ("customer_location", "Till 1", None, STORE),
    ],
    "product_variants": [(100, 1000, 10, "A-1"), (200, 2000, 20, "B-1")],
    "products": [(1000, "Soda", "Fizz"), (2000, "Nuts", "Cashews")],
}

INVALID_TIMESTAMPS = {
    None: "missing",
    "": "missing",
    "2020-10-01T10:00:00Z": "bad_format",
    "2020-10-01T10:00:00.5-04:00": "bad_format",
    "2020-10-01t10:00:00-04:00": "bad_format",
    "2020-10-01T10:00:00-04:00\n": "bad_format",
    " 2020-10-01T10:00:00-04:00": "bad_format",
    "2020-10-01T10:00:00-0٤:00": "bad_format",
    "2020-10-01": "bad_format",
    "2020-09-31T10:00:00-04:00": "bad_time",
    "2021-02-29T10:00:00-04:00": "bad_time",
    "2020-10-01T24:00:00-04:00": "bad_time",
    "2020-10-01T23:59:60-04:00": "bad_time",
}


def october(day: int) -> date:
    return date(2020, 10, day)


def level(
    updated_at: str | None,
    available: int | None,
    location=STORE,
    item=10,
    synced_at=DEFAULT_ARRIVAL_TIME,
) -> tuple:
    return (item, location, updated_at, available, "N", "ny", synced_at)


def noon_timestamp(day: int) -> str:
    """Return the source timestamp string for noon in New York on the given day of October."""
    return f"2020-10-{day:02d}T16:00:00-04:00"


def make_listing(
    loaded_at: datetime,
    variant=100,
    msa="New York",
    per_bin=4,
    bins=3,
    macro="Drinks",
    tier="Core",
) -> tuple:
    return (loaded_at, variant, "Fizz", macro, "Soda", tier, per_bin, bins, msa)


def order(
    order_id: int,
    created_at: datetime | None,
    cancelled_at=None,
    location=STORE,
    synced_at=DEFAULT_ARRIVAL_TIME,
) -> tuple:
    return (
        order_id,
        created_at,
        cancelled_at,
        "ny",
        location,
        "Ada",
        "Example",
        synced_at,
    )


def make_order_line(
    line_id: int,
    order_id: int,
    quantity: int | None,
    variant=100,
    synced_at=DEFAULT_ARRIVAL_TIME,
) -> tuple:
    return (line_id, order_id, variant, quantity, synced_at)


def to_arrow_table(table: str, rows: Sequence[tuple]) -> pa.Table:
    schema = to_arrow_schema(SCHEMAS[table])
    return pa.Table.from_pylist(
        [dict(zip(schema.names, row, strict=True)) for row in rows], schema
    )


def write_sources(folder: Path, **tables: Sequence[tuple]) -> str:
    """Write every source table to ``folder`` as Parquet. Omitted tables are written empty."""
    for table in SCHEMAS:
        pq.write_table(
            to_arrow_table(table, tables.get(table, [])), folder / f"{table}.parquet"
        )
    return str(folder)


def make_edge_case_tables(seed: int) -> dict[str, list[tuple]]:
    """Generate random low-cardinality tables with frequent ties, nulls, duplicates and conflicting versions."""
    generator = _EdgeCaseRowGenerator(seed)
    levels = generator.levels()
    backfill = [generator.written_record() for _ in range(40)]
    base_tables = {
        "inventory_levels": levels,
        "wrong_history": generator.delete_list(levels, backfill),
        "inventory_backfill": backfill,
        "catalog_loads": [row for _ in range(60) for row in generator.catalog_load()],
        "shop_orders": [
            row for order_id in range(900) for row in generator.order_versions(order_id)
        ],
        "order_lines": [
            row for line_id in range(2600) for row in generator.line_versions(line_id)
        ],
        "refund_lines": [generator.refund() for _ in range(450)],
        "locations": [
            *enumerate(_LOCATION_NAMES, 1),
            (2, "NYC-1 (moved)"),
            (11, "NYC-2"),
            (12, None),
            (4, "NYC-😀"),
        ],
        "products": [
            *LOOKUP_TABLES["products"],
            (1000, None, "Fizz, new"),
            (3000, "", None),
        ],
        "product_variants": [
            *LOOKUP_TABLES["product_variants"],
            (100, 1000, 10, " a-1 "),
            (300, 2000, 20, None),
            (300, 3000, 30, ""),
            (400, 4000, 40, " "),
            (400, 1000, 41, "É-4"),
            (500, 2000, None, "é-4"),
            (600, 1000, 60, ""),
        ],
    }
    missing_dates = {(october(2),), (october(9),)}
    return {name: generator.with_copies(rows) for name, rows in base_tables.items()} | {
        "calendar_dates": [
            day for day in LOOKUP_TABLES["calendar_dates"] if day not in missing_dates
        ],
        "report_rules": [
            *LOOKUP_TABLES["report_rules"],
            ("warehouse", "BAL-Hub", None, None),
            ("location_market", "Kiosk é", "NYC", None),
            ("location_market", "BAL-1", None, None),
            ("shop_market", "ny2", "NYC", None),
            ("shop_market", "bal", "BAL", None),
            ("shop_market", "blank", None, None),
            ("customer_location", "Till 2", None, None),
        ],
    }


_LOCATION_NAMES = [
    *(name for _, name in LOOKUP_TABLES["locations"]),
    "BAL-Hub",
    "BAL-1",
    "Kiosk é",
    " NYC",
    "WAS-1",
]
_LOCATIONS = [1, 1, 2, 2, 3, 3, *range(4, 14)]
_SHOPS = ["ny", "ny", "ny2", "bal", "nowhere", "blank"]
_ITEMS = [10, 10, 20, 30, 40, 41, 98, 99]
_VARIANTS = [100, 100, 200, 300, 400, 500, 999, 1, None]
_LEVELS = [None, -3, 0, 0, 1, 2, 5, 9, 14, 30, 900]
_OLD_TIMESTAMP = "2019-02-03T10:00:00-05:00"


class _EdgeCaseRowGenerator(Random):
    def time(self, step_hours: int = 3) -> datetime:
        """Return a random time, usually near the end of DST and the as-of time, sometimes after the latter."""
        start, days = self.choice(
            [(datetime(2020, 8, 30, 1, 30), 80), (datetime(2020, 10, 28, 2), 21)]
        )
        return start + timedelta(
            hours=step_hours * self.randrange(24 * days // step_hours)
        )

    def stamp(self, event_time: datetime) -> str:
        return event_time.isoformat() + self.choice(
            ["-04:00", "-04:00", "-05:00", "-08:00", "+05:30", "-01:00"]
        )

    def one_of_each(self, *domains: Sequence) -> tuple:
        return tuple(map(self.choice, domains))

    def versions(self) -> range:
        return range(self.choice([1, 1, 1, 2]))

    def with_copies(self, rows: list[tuple]) -> list[tuple]:
        with_duplicates = rows + self.sample(rows, len(rows) // 5)
        return self.sample(with_duplicates, len(with_duplicates))

    def levels(self) -> list[tuple]:
        events = [
            (*self.one_of_each(_ITEMS, _LOCATIONS), self.time()) for _ in range(2500)
        ]
        rows = [
            (*key, self.stamp(event_time), self.choice(_LEVELS))
            for *key, event_time in events + events[:400]
        ]
        rows += rows[400:600] + [
            (10, STORE, invalid, 5) for invalid in INVALID_TIMESTAMPS
        ]
        rows += [(60, location, _OLD_TIMESTAMP, 7) for location in (STORE, OTHER_STORE)]
        return [
            (*row, *self.one_of_each(["N", "Y", None], _SHOPS), self.time())
            for row in rows
        ]

    def written_record(self) -> tuple:
        event_time = self.time()
        timestamps = self.choice(
            [self.stamp(event_time), self.stamp(event_time), "soon"]
        ), event_time - timedelta(hours=4)
        identifiers = self.one_of_each(
            [*_LOCATION_NAMES, None], _LOCATIONS, [100, 200, 777], ["A-1", None]
        )
        return (
            *timestamps,
            *identifiers,
            None,
            "Fizz",
            *self.one_of_each(_LEVELS, "NY", _SHOPS),
        )

    def delete_list(self, levels: list[tuple], backfill: list[tuple]) -> list[tuple]:
        timestamps = [timestamp for _, _, timestamp, *_ in self.sample(levels, 900)]
        random_keys = [
            (
                *self.one_of_each([*_LOCATION_NAMES[:3], None], [100, 200, None]),
                timestamp,
            )
            for timestamp in timestamps
        ]
        backfill_keys = [
            (name, variant, timestamp)
            for timestamp, _, name, _, variant, *_ in backfill[:5]
        ]
        return [*random_keys, *backfill_keys, ("NYC-2", 600, _OLD_TIMESTAMP)]

    def catalog_load(self) -> list[tuple]:
        loaded_at = self.time(step_hours=12)
        bin_domains = [4, 4, 4, 7, 0, -3, None], [3, 3, 3, 1, None]
        label_domains = ["Drinks", "Drinks", "0", "unknown", None], [
            "Core",
            "CORE",
            "Été ",
            None,
        ]
        return [
            make_listing(
                loaded_at, variant, msa, *self.one_of_each(*bin_domains, *label_domains)
            )
            for variant in self.choice([[*_VARIANTS, 600]] * 6 + [[1], [100]])
            for msa in [
                "New York",
                "BAL/WAS",
                self.choice(["NYC", "BAL", "new york", None]),
            ]
        ]

    def order_versions(self, order_id: int) -> list[tuple]:
        created_at = self.time(step_hours=1)
        time_domains = [created_at] * 8 + [self.time(), None], [None] * 5 + [created_at]
        attribute_domains = (
            _SHOPS,
            [*_LOCATIONS, None, None, None],
            ["Till", "Ada", None],
            ["1", "2", None],
        )
        return [
            (
                order_id,
                *self.one_of_each(*time_domains, *attribute_domains),
                self.time(),
            )
            for _ in self.versions()
        ]

    def line_versions(self, line_id: int) -> list[tuple]:
        domains = [self.randrange(950)] * 5 + [7], _VARIANTS, [None, -1, 1, 1, 2, 6]
        return [
            (line_id, *self.one_of_each(*domains), self.time(step_hours=1))
            for _ in self.versions()
        ]

    def refund(self) -> tuple:
        return (
            *self.one_of_each(range(400), range(0, 2700, 9), [None, 1, 2]),
            self.time(),
        )
