"""Stock movement metrics from inventory readings: units in and out, time in stock and stock age."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfwright.functions.numbers import coalesce_zero, clamp_non_negative
from shelfwright.functions.times import (
    SECONDS_PER_DAY,
    timestamp_ntz_literal,
    seconds_between,
)
from shelfwright.operators.series import SeriesSpec
from shelfwright.stock.feed import SHELF_KEYS


def build_shelf_series(time_col: str = "reading_at") -> SeriesSpec:
    """Build the time series spec for readings per item and location, partitioned by day.

    With at most one reading per second, a partition never exceeds 86,400 rows.
    """
    return SeriesSpec(SHELF_KEYS, [time_col], F.col(time_col).cast("date"))


def build_daily_ledger(readings: DataFrame) -> DataFrame:
    """Compute opening stock, units in, units out and closing stock per item, location and UTC day."""
    intraday_window = Window.partitionBy(*SHELF_KEYS, "utc_date").orderBy("reading_at")
    change = F.col("available") - F.lag("available").over(intraday_window)
    daily_totals = (
        readings.withColumn("utc_date", F.col("reading_at").cast("date"))
        .withColumn("change", change)
        .groupBy(*SHELF_KEYS, "utc_date")
        .agg(
            F.count("*").alias("readings"),
            F.min_by("available", "reading_at").alias("first_quantity"),
            F.sum(clamp_non_negative("change")).alias("rises"),
            F.sum(clamp_non_negative(-F.col("change"))).alias("falls"),
            F.max_by("available", "reading_at").alias("closing_quantity"),
        )
    )
    previous_closing = F.lag("closing_quantity").over(
        Window.partitionBy(*SHELF_KEYS).orderBy("utc_date")
    )
    return daily_totals.withColumn(
        "opening_quantity", F.coalesce(previous_closing, "first_quantity")
    ).selectExpr(
        *SHELF_KEYS,
        "utc_date",
        "readings",
        "opening_quantity",
        "rises + greatest(first_quantity - opening_quantity, 0) AS units_in",
        "falls + greatest(opening_quantity - first_quantity, 0) AS units_out",
        "closing_quantity",
    )


def availability(readings: DataFrame, as_of: datetime) -> DataFrame:
    """Compute the seconds that items were tracked and in stock, and their ratio, per location and UTC day.

    To avoid exploding each reading over the days it covers, readings are converted to deltas in the
    location's tracked and in-stock item counts. The deltas are summed per day and carried forward.
    """
    as_of_ts = timestamp_ntz_literal(as_of)
    day = F.col("utc_date")

    def seconds_left_in_day(start: Column) -> Column:
        return seconds_between(
            start, F.least(F.date_add(day, 1).cast("timestamp_ntz"), as_of_ts)
        )

    past_readings = readings.filter(F.col("reading_at") < as_of_ts)
    deltas = (
        build_shelf_series()
        .with_neighbours(past_readings, previous={"previous": "available"})
        .selectExpr(
            "location_id",
            "reading_at",
            "date(reading_at) AS utc_date",
            "int(previous IS NULL) AS covered",
            "int(available > 0) - int(coalesce(previous, 0) > 0) AS in_stock",
        )
        .withColumn("seconds", seconds_left_in_day(F.col("reading_at")))
    )
    measures = ("covered", "in_stock")
    active_days = deltas.groupBy("location_id", day.alias("active_date")).agg(
        *(F.sum(name).alias(name) for name in measures),
        *(F.expr(f"sum({name} * seconds) AS {name}_gain") for name in measures),
    )
    location_window = Window.partitionBy("location_id").orderBy("active_date")
    fill_end_date = F.coalesce(
        F.date_sub(F.lead("active_date").over(location_window), 1),
        as_of_ts.cast("date"),
    )
    closing_counts = {
        f"{name}_items": F.sum(name).over(location_window) for name in measures
    }
    running_counts = active_days.withColumns({"until": fill_end_date, **closing_counts})
    all_days = running_counts.withColumn(
        "utc_date", F.explode(F.sequence("active_date", "until"))
    )

    def total_seconds(name: str) -> Column:
        closing_count = F.col(f"{name}_items")
        day_seconds = seconds_left_in_day(day.cast("timestamp_ntz"))
        active_day_total = (closing_count - F.col(name)) * day_seconds + F.col(
            f"{name}_gain"
        )
        return F.when(day == F.col("active_date"), active_day_total).otherwise(
            closing_count * day_seconds
        )

    duration_cols = [total_seconds(name).alias(f"{name}_seconds") for name in measures]
    totals = all_days.select("location_id", day, *duration_cols)
    in_stock_ratio = F.col("in_stock_seconds") / F.col("covered_seconds")
    return totals.filter("covered_seconds > 0").withColumn(
        "availability", in_stock_ratio
    )


def compute_fifo_stock_age(readings: DataFrame, as_of: datetime) -> DataFrame:
    """Compute the age of the units on hand per item and location, assuming first in, first out (FIFO).

    Under FIFO the units on hand are the most recently received, so the latest stock level is
    allocated to lots from newest to oldest until it is fully accounted for.
    """
    as_of_ts = timestamp_ntz_literal(as_of)
    levels = readings.filter(F.col("reading_at") <= as_of_ts).withColumn(
        "available", clamp_non_negative("available")
    )
    receipts = (
        build_shelf_series()
        .with_neighbours(
            levels, previous={"previous": "available"}, following={"next": "available"}
        )
        .select(
            *SHELF_KEYS,
            "reading_at",
            clamp_non_negative(F.col("available") - coalesce_zero("previous")).alias(
                "received"
            ),
            F.expr("if(next IS NULL, available, 0)").alias("last_level"),
        )
        .filter("received > 0 OR last_level > 0")
    )
    newest_first = SeriesSpec(
        SHELF_KEYS,
        [F.desc("reading_at")],
        -F.unix_date(F.col("reading_at").cast("date")),
    )
    lots = (
        newest_first.with_running_total(
            receipts, "older_units", F.expr("last_level - received")
        )
        .withColumn("units", F.expr("least(received, received + older_units)"))
        .filter("units > 0")
    )
    age_days = seconds_between(F.col("reading_at"), as_of_ts) / SECONDS_PER_DAY
    return lots.groupBy(*SHELF_KEYS).agg(
        F.sum("units").alias("on_hand"),
        F.count("*").alias("lots"),
        F.min("reading_at").alias("oldest_received_at"),
        (F.sum(F.col("units") * age_days) / F.sum("units")).alias("mean_age_days"),
    )
