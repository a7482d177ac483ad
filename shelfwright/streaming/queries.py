"""Queries that replay a source folder's history through a streaming job and return the final table.

To consume feeds that are still receiving data, use ``live.follow`` or the ``follow`` command.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shelfwright.plans.stages import Stages
from shelfwright.settings import DEFAULTS, Settings
from shelfwright.sinks.target import Target
from shelfwright.streaming.live import replay
from shelfwright.upkeep import monitors, sales


def stream_stockout_alerts(
    spark: SparkSession, folder: str, target: str | None = None
) -> DataFrame:
    """Return an alert for each stockout and restock of an item at a location."""
    return replay(
        monitors.STOCKOUT_ALERTS, Stages.read(spark, folder), Target(spark, target)
    )


def stream_silent_locations(
    spark: SparkSession,
    folder: str,
    target: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Return the periods in which a location sent no stock updates for more than a day."""
    return replay(
        monitors.SILENT_LOCATIONS,
        Stages.read(spark, folder, settings),
        Target(spark, target),
    )


def stream_hourly_orders(
    spark: SparkSession, folder: str, target: str | None = None
) -> DataFrame:
    """Return order counts per hour and sales location. Redelivered orders are counted once."""
    return replay(
        sales.HOURLY_ORDERS, Stages.read(spark, folder), Target(spark, target)
    )


def stream_trailing_sales(
    spark: SparkSession,
    folder: str,
    target: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Return units sold per variant in the seven days before each date, from joined orders and lines."""
    return replay(
        sales.TRAILING_SALES,
        Stages.read(spark, folder, settings),
        Target(spark, target),
    )


def stream_unmatched_lines(
    spark: SparkSession, folder: str, target: str | None = None
) -> DataFrame:
    """Return the lines that live sales figures missed because their order did not arrive within an hour."""
    return replay(
        monitors.UNMATCHED_LINES, Stages.read(spark, folder), Target(spark, target)
    )
