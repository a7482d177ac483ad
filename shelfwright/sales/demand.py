"""Estimates of demand rates and active assortment size."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfwright.functions.times import DAYS_PER_WEEK
from shelfwright.operators.days import explode_day_offsets

# HyperLogLog sketches with 2^14 buckets have a relative error of about 0.8 percent.
_SKETCH_PRECISION = 14


def estimate_croston_demand(
    location_sales: DataFrame, sales_from: date, alpha: float = 0.1
) -> DataFrame:
    """Estimate daily demand per location and variant using Croston's method (1972) for intermittent demand.

    Demand size and the interval between sale days are exponentially smoothed separately. The recurrence is
    unrolled into a weighted sum, where a day's weight decays by a factor of ``1 - alpha`` per later sale day.
    """
    series_keys = ["variant_id", "sales_location_id"]
    by_day = Window.partitionBy(*series_keys).orderBy("local_order_date")
    position = F.row_number().over(by_day)
    series_length = F.count("*").over(
        by_day.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    )
    previous_sale_date = F.coalesce(
        F.lag("local_order_date").over(by_day), F.lit(sales_from - timedelta(days=1))
    )
    sale_days = location_sales.dropna(subset=series_keys).filter(
        "sku_sales_quantity > 0"
    )
    weighted = sale_days.select(
        "*",
        F.datediff("local_order_date", previous_sale_date).alias("gap"),
        (
            F.when(position == 1, 1.0).otherwise(alpha)
            * F.pow(1 - alpha, series_length - position)
        ).alias("share"),
    )
    smoothed = weighted.groupBy("sales_location_id", "variant_id").agg(
        F.count("*").alias("sale_days"),
        F.max("local_order_date").alias("last_sale_date"),
        F.expr("sum(share * sku_sales_quantity) AS demand_size"),
        F.expr("sum(share * gap) AS demand_interval"),
    )
    return smoothed.selectExpr("*", "demand_size / demand_interval AS daily_rate")


def active_assortment(net_lines: DataFrame) -> DataFrame:
    """Estimate distinct variants and orders per shop over the seven days ending on each day with sales.

    Lines are pre-aggregated into daily HyperLogLog sketches, so only the sketches are replicated per window.
    """
    sketch_columns = {"variant_count": "variant_id", "order_count": "order_id"}
    daily_sketches = (
        net_lines.filter("variant_id IS NOT NULL")
        .groupBy(F.col("local_order_date").alias("sales_day"), "schema_src")
        .agg(
            F.count("*").alias("line_rows"),
            *(
                F.hll_sketch_agg(column, _SKETCH_PRECISION).alias(name)
                for name, column in sketch_columns.items()
            ),
        )
    )
    rolling_counts = (
        explode_day_offsets(
            daily_sketches, "sales_day", 0, DAYS_PER_WEEK - 1, "local_order_date"
        )
        .groupBy("local_order_date", "schema_src")
        .agg(
            F.sum("line_rows").alias("line_rows"),
            *(
                F.hll_sketch_estimate(F.hll_union_agg(name)).alias(name)
                for name in sketch_columns
            ),
            F.max("sales_day").alias("last_sales_day"),
        )
    )
    return rolling_counts.filter("last_sales_day = local_order_date").drop(
        "last_sales_day"
    )
