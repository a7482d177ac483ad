"""Stockout periods, alerts and restock wait times."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfwright.functions.times import seconds_between
from shelfwright.operators.days import with_run_number
from shelfwright.operators.percentiles import exact_percentiles
from shelfwright.stock.feed import SHELF_KEYS
from shelfwright.stock.intervals import SERIES_KEYS
from shelfwright.stock.movements import build_shelf_series


def spells(daily_stock: DataFrame) -> DataFrame:
    """Find each run of consecutive days on which a location closed with a variant out of stock."""
    valid_stock = daily_stock.dropna(subset=SERIES_KEYS)
    keys = ["variant_id", "inventory_location"]
    # Only the latest non-stockout day matters, so collapse those days to one row per key before sorting.
    out_date = F.expr("if(inventory_quantity <= 0, date, NULL) AS out_date")
    days = valid_stock.groupBy(*keys, out_date).agg(F.max("date").alias("date"))
    last_known_date = F.max("date").over(Window.partitionBy(*keys))
    stockout_days = days.withColumn("last_known", last_known_date).filter(
        "out_date IS NOT NULL"
    )
    return (
        with_run_number(stockout_days, keys, "date", "spell")
        .groupBy(*SERIES_KEYS, "spell")
        .agg(
            F.min("date").alias("start_date"),
            F.max("date").alias("end_date"),
            F.count("*").cast("int").alias("days"),
            F.expr("bool_or(date = last_known) AS ongoing"),
        )
        .drop("spell")
    )


def with_next_reading(readings: DataFrame) -> DataFrame:
    """Add ``next_at`` and ``next_quantity`` from the next reading of the same item and location."""
    lead_cols = {"next_at": "reading_at", "next_quantity": "available"}
    return build_shelf_series().with_neighbours(readings, following=lead_cols)


def detect_stockout_alerts(transitions: DataFrame) -> DataFrame:
    """Return alternating stockout (``out``) and restock (``back``) alerts per item and location."""
    return transitions.filter("(available > 0) != (next_quantity > 0)").selectExpr(
        *SHELF_KEYS,
        "next_at AS event_time",
        "if(next_quantity > 0, 'back', 'out') AS alert",
        "next_quantity AS inventory_quantity",
        "available AS previous_quantity",
    )


def compute_restock_wait_times(readings: DataFrame) -> DataFrame:
    """Compute stockout counts and percentiles of the seconds until restock per location."""
    series = build_shelf_series("event_time")
    alerts = series.with_neighbours(
        detect_stockout_alerts(with_next_reading(readings)),
        following={"back_at": "event_time"},
    )
    wait_seconds = seconds_between(F.col("event_time"), F.col("back_at"))
    wait_times = alerts.filter("alert = 'out'").select(
        "location_id", wait_seconds.alias("wait")
    )
    percentiles = {
        "median_wait_seconds": 50,
        "p90_wait_seconds": 90,
        "max_wait_seconds": 100,
    }
    return exact_percentiles(
        wait_times, ["location_id"], "wait", percentiles
    ).selectExpr(
        "location_id",
        "value_count + null_count AS stockouts",
        "null_count AS still_out",
        *percentiles,
    )
