"""Point-in-time stock levels at each nightly refresh, compared with final levels after late-arriving data."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfwright.stock.calendar import Calendar
from shelfwright.stock.feed import SHELF_KEYS, get_stock_readings

NIGHTLY_CUTOFF = timedelta(hours=4, minutes=30)


def get_known_and_final_levels(
    levels_df: DataFrame, calendar: Calendar, cutoff: timedelta = NIGHTLY_CUTOFF
) -> DataFrame:
    """Return the latest reading per shelf at each day's cutoff, without (known) and with (final) late arrivals.

    ``cutoff`` is the offset from midnight UTC. Each reading is assigned to the first cutoff at or after its
    event time, and to the first by which it had also arrived. Aggregating leaves at most one row per shelf
    and day regardless of update volume, and a running maximum forward-fills the readings.
    """

    def get_cutoff_date(timestamp: Column) -> Column:
        return F.date_add(
            (timestamp - F.lit(cutoff + timedelta.resolution)).cast("date"), 1
        )

    reading = F.struct(
        F.col("reading_at").alias("at"), F.col("available").alias("quantity")
    )
    effective_at = {
        "final": F.col("reading_at"),
        "known": F.greatest("reading_at", "synced_at"),
    }
    readings_df = get_stock_readings(levels_df).select(
        *SHELF_KEYS,
        reading.alias("reading"),
        *(get_cutoff_date(ts).alias(name) for name, ts in effective_at.items()),
    )
    daily_df = (
        readings_df.withColumn(
            "since", F.explode(F.array_distinct(F.array(*effective_at)))
        )
        .groupBy(*SHELF_KEYS, "since")
        .agg(
            *(
                F.max(F.when(F.col(name) == F.col("since"), F.col("reading"))).alias(
                    name
                )
                for name in effective_at
            )
        )
    )
    window = Window.partitionBy(*SHELF_KEYS).orderBy("since")
    end_date = F.coalesce(
        F.date_sub(F.lead("since").over(window), 1), calendar.last_day
    )
    intervals_df = daily_df.withColumns(
        {"until": end_date, **{name: F.max(name).over(window) for name in effective_at}}
    )
    return calendar.expand(intervals_df, F.col("since"), F.col("until")).selectExpr(
        "date",
        *SHELF_KEYS,
        "known.at AS known_at",
        "known.quantity AS known_quantity",
        "final.at AS final_at",
        "final.quantity AS final_quantity",
        "coalesce(known.quantity > 0 AND final.quantity <= 0, false) AS hidden_stockout",
    )
