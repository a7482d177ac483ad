"""Monitoring tables for stockouts, location reporting gaps and unmatched order lines.

Late-arriving rows are applied in timestamp order, so they can insert, update or retract an entry.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfwright.functions.times import (
    SECONDS_PER_DAY,
    timestamp_ntz_literal,
    add_hours,
    seconds_between,
)
from shelfwright.operators.joins import aggregate_for_skew_join
from shelfwright.plans.stages import Stages
from shelfwright.sinks.chains import SuccessorLinkedTable
from shelfwright.sinks.merges import append_new_rows, lookup, merge, upsert
from shelfwright.sinks.target import Table, Target
from shelfwright.stock.feed import (
    SHELF_KEYS,
    get_stock_readings,
    readings,
    parse_update_timestamps,
)
from shelfwright.stock.stockouts import detect_stockout_alerts, with_next_reading
from shelfwright.upkeep.job import Upkeep
from shelfwright.workspace import set_aside

MAX_ORDER_DELAY_HOURS = 1

# These share a partitioning scheme, so that rewriting transitions also replaces their alerts.
_ALERTS = Table.by_day("stockout_alerts", "event_time")
_TRANSITIONS = Table.by_day("stockout_alerts_steps", "next_at")
_LINKED_TRANSITIONS = SuccessorLinkedTable(
    _TRANSITIONS, SHELF_KEYS, {"next_at": "reading_at", "next_quantity": "available"}
)
_REPORTING_GAPS = Table("silent_locations")
_ACTIVE_DAYS = Table("silent_locations_days")
_UNMATCHED = Table.by_id("unmatched_lines", "order_id")
_ORDER_ARRIVALS = Table.by_id("unmatched_lines_orders", "order_id")
_LINE_ARRIVALS = Table.by_id("unmatched_lines_lines", "order_id")


def _merge_alerts(target: Target, batch: Stages) -> None:
    """Link each new reading to its adjacent readings and write the resulting alerts."""
    new_readings = get_stock_readings(batch.sources["inventory_levels"]).select(
        *SHELF_KEYS, "reading_at", "available"
    )

    def relink(replaced: DataFrame, successors: DataFrame) -> DataFrame:
        to_relink = (
            replaced.select(new_readings.columns)
            .union(new_readings)
            .withColumn("own", F.lit(True))
        )
        combined = to_relink.unionByName(successors, allowMissingColumns=True)
        return (
            with_next_reading(readings(combined, F.bool_or("own").alias("own")))
            .filter("own")
            .drop("own")
        )

    if target.has(_TRANSITIONS):
        transitions, partitions = _LINKED_TRANSITIONS.splice(
            target, new_readings, relink
        )
    else:
        transitions = target.write(
            _TRANSITIONS, with_next_reading(readings(new_readings))
        )
        partitions = None
    target.write(_ALERTS, detect_stockout_alerts(transitions), replacing=partitions)


def _merge_reporting_gaps(target: Target, batch: Stages) -> None:
    """Recompute each location's reporting gaps longer than a day.

    Such a gap always crosses a day boundary, so only the first and last update times per day are stored.
    """
    update_times = parse_update_timestamps(
        batch.sources["inventory_levels"]
    ).selectExpr(
        "location_id",
        "date(utc_timestamp) AS utc_date",
        "utc_timestamp AS first_at",
        "utc_timestamp AS last_at",
    )

    def aggregate_daily_bounds(df: DataFrame) -> DataFrame:
        bounds = F.min("first_at").alias("first_at"), F.max("last_at").alias("last_at")
        return df.groupBy("location_id", "utc_date").agg(*bounds)

    next_time = F.lead("first_at").over(
        Window.partitionBy("location_id").orderBy("utc_date")
    )
    gaps = merge(target, _ACTIVE_DAYS, update_times, aggregate_daily_bounds).select(
        "location_id",
        F.col("last_at").alias("silent_from"),
        next_time.alias("silent_until"),
    )
    seconds = seconds_between(
        F.col("silent_from"),
        F.coalesce("silent_until", timestamp_ntz_literal(batch.settings.as_of)),
    )
    long_gaps = gaps.withColumn("silent_seconds", seconds).filter(
        F.col("silent_seconds") > SECONDS_PER_DAY
    )
    target.write(_REPORTING_GAPS, long_gaps)


def _merge_unmatched(target: Target, batch: Stages) -> None:
    """Recompute the unmatched lines of every order affected by the batch."""
    orders = batch.sources["shop_orders"]
    lines = batch.sources["order_lines"]
    incoming = {
        _ORDER_ARRIVALS: orders.selectExpr("id AS order_id", "synced_at"),
        _LINE_ARRIVALS: lines.selectExpr(
            "id AS line_id", "_sdc_source_key_id AS order_id", "synced_at"
        ),
    }
    new_orders, new_lines = append_new_rows(target, incoming)
    with set_aside(
        new_orders.select("order_id").union(new_lines.select("order_id")).distinct()
    ) as order_ids:
        unmatched = _find_unmatched_lines(
            *(lookup(target, state_table, order_ids) for state_table in incoming)
        )
        upsert(target, _UNMATCHED, unmatched, order_ids)


def _find_unmatched_lines(orders: DataFrame, lines: DataFrame) -> DataFrame:
    deadline = add_hours(F.col("line_synced_at"), MAX_ORDER_DELAY_HOURS)
    return (
        lines.groupBy("line_id", "order_id")
        .agg(F.min("synced_at").alias("line_synced_at"))
        .join(
            aggregate_for_skew_join(
                orders, ["order_id"], F.min("synced_at").alias("order_synced_at")
            ),
            "order_id",
            "left",
        )
        .filter(F.isnull("order_synced_at") | (F.col("order_synced_at") > deadline))
        .select("line_id", "order_id", "line_synced_at", "order_synced_at")
    )


STOCKOUT_ALERTS = Upkeep(_ALERTS, ("inventory_levels",), _merge_alerts)
SILENT_LOCATIONS = Upkeep(_REPORTING_GAPS, ("inventory_levels",), _merge_reporting_gaps)
UNMATCHED_LINES = Upkeep(_UNMATCHED, ("shop_orders", "order_lines"), _merge_unmatched)
