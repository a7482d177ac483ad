"""Incrementally load a table from a source folder, in monthly batches by arrival time.

With a ``target``, subsequent calls merge only newly landed files. Without one, the table is built in a
new directory under ``spark.checkpoint.dir``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shelfwright.settings import DEFAULTS, Settings
from shelfwright.sinks.target import Target
from shelfwright.sources.shop import (
    MONTHLY_BOUNDARIES,
    check_schemas,
    create_session_for_sources,
)
from shelfwright.upkeep import sales
from shelfwright.upkeep.job import Upkeep


def order_line_facts(
    spark: SparkSession, folder: str, target: str | None = None
) -> DataFrame:
    """Return one fact row per order line, counting each order, line and refund exactly once."""
    return _run_incremental_job(sales.LINE_FACTS, spark, folder, target, DEFAULTS)


def daily_sku_sales_incremental(
    spark: SparkSession,
    folder: str,
    target: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Return daily net sales, updated incrementally as orders, lines and late refunds arrive."""
    return _run_incremental_job(sales.SHOP_SALES, spark, folder, target, settings)


def _run_incremental_job(
    job: Upkeep,
    spark: SparkSession,
    folder: str,
    target: str | None,
    settings: Settings,
) -> DataFrame:
    check_schemas(spark, folder, job.feeds)
    return job.catch_up(
        Target(create_session_for_sources(spark, folder), target),
        folder,
        settings,
        MONTHLY_BOUNDARIES,
    )
