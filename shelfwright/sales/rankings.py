"""Variant sales rankings per shop. Data can be skewed toward one shop, so no task processes a full ranking."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfwright.functions.times import DAYS_PER_WEEK, week_start
from shelfwright.operators.greatest import top_per_key
from shelfwright.operators.joins import broadcast_if_small
from shelfwright.operators.series import SeriesSpec
from shelfwright.workspace import materialize

_SHOP_WEEK_KEYS = ["week_start", "schema_src"]
_SHOP_WEEK_VARIANT_KEYS = [*_SHOP_WEEK_KEYS, "variant_id"]


def rank_top_sellers(sku_sales: DataFrame, top_n: int = 10) -> DataFrame:
    """Return each shop's weekly top sellers with their previous week's rank, even if outside the top N.

    Only the top sellers need ranks, so the other weekly totals are counted without being shuffled.
    """
    sales_with_week = sku_sales.withColumn(
        "week_start", week_start(F.col("local_order_date"))
    )
    weekly_sales = materialize(_sum_units_sold(sales_with_week, "week_start"))
    top_sellers = materialize(
        top_per_key(
            weekly_sales, _SHOP_WEEK_KEYS, _sales_rank_order(), top_n, "sales_rank"
        )
    )
    previous_week = weekly_sales.withColumn(
        "week_start", F.date_add("week_start", DAYS_PER_WEEK)
    )
    return top_sellers.join(
        _compute_ranks(top_sellers, previous_week), _SHOP_WEEK_VARIANT_KEYS, "left"
    ).selectExpr(
        *_SHOP_WEEK_KEYS,
        "sales_rank",
        "variant_id",
        "units_sold",
        "int(rank) AS previous_rank",
    )


def classify_by_share(
    sku_sales: DataFrame, a_percent: int = 80, b_percent: int = 95
) -> DataFrame:
    """Assign an ABC class per shop and variant, based on the cumulative unit share of higher-ranked variants."""
    running_totals = SeriesSpec(["schema_src"], _sales_rank_order()).with_running_total(
        _sum_units_sold(sku_sales),
        "cumulative",
        F.col("units_sold"),
        total="shop_units",
    )
    prior_x100 = F.expr("100 * (cumulative - units_sold)")
    total_units = F.col("shop_units")
    abc_class = F.when(prior_x100 < a_percent * total_units, "A").when(
        prior_x100 < b_percent * total_units, "B"
    )
    return running_totals.select(
        "schema_src",
        "variant_id",
        "units_sold",
        F.expr("cumulative / shop_units AS cumulative_share"),
        abc_class.otherwise("C").alias("abc_class"),
    )


def _sum_units_sold(sku_sales: DataFrame, *period_cols: str) -> DataFrame:
    grouped = sku_sales.filter("variant_id IS NOT NULL").groupBy(
        *period_cols, "schema_src", "variant_id"
    )
    return grouped.agg(F.sum("sku_sales_quantity").alias("units_sold")).filter(
        "units_sold > 0"
    )


def _compute_ranks(variants: DataFrame, weekly_sales: DataFrame) -> DataFrame:
    """Rank ``variants`` in ``weekly_sales`` by counting the rows at or above each one in its shop and week."""
    to_rank = weekly_sales.join(
        broadcast_if_small(variants.select(_SHOP_WEEK_VARIANT_KEYS)),
        _SHOP_WEEK_VARIANT_KEYS,
    )
    peers = weekly_sales.selectExpr(
        *_SHOP_WEEK_KEYS, "variant_id AS rival", "units_sold AS rival_units"
    )
    ranks_at_or_above = (
        "rival_units > units_sold OR rival_units = units_sold AND rival <= variant_id"
    )
    pairs = peers.join(broadcast_if_small(to_rank), _SHOP_WEEK_KEYS).filter(
        ranks_at_or_above
    )
    return pairs.groupBy(_SHOP_WEEK_VARIANT_KEYS).agg(F.count("*").alias("rank"))


def _sales_rank_order() -> list[Column]:
    return [F.desc("units_sold"), F.asc("variant_id")]
