"""Recommend variants that a store has never carried, based on sales at similar stores.

The chain has few stores and many variants, so each variant is represented as a short vector of sales rates
with one element per store. Only store-level data, such as the similarity matrix, is held on the driver.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.ml.functions import array_to_vector
from pyspark.ml.stat import Correlation
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfwright.functions.numbers import clamp_non_negative
from shelfwright.functions.times import DAYS_PER_WEEK
from shelfwright.operators.greatest import top_per_key
from shelfwright.workspace import checkpoint_dataframe

# Weight of a zero-sales prior, which shrinks estimates with little supporting data towards zero.
_SHRINKAGE = 0.1


def recommend_variants(
    store_days: DataFrame, listings: DataFrame, top_n: int = 10
) -> DataFrame:
    """Return the ``top_n`` new variants for each store, ranked by ``expected_weekly_units``.

    The estimate is the similarity-weighted mean over all stores that carry the variant, scaled by the
    store's relative sales velocity. Only variants still listed in at least one market are recommended;
    ``listed_in_market`` indicates whether the variant is listed in the store's own market.
    """
    weekly_units = clamp_non_negative(
        DAYS_PER_WEEK * F.avg("sku_sales_quantity")
    ).alias("units")
    sales = checkpoint_dataframe(
        store_days.groupBy("variant_id", "inventory_location", "msa")
        .agg(weekly_units)
        .withColumn(
            "chain_units", F.avg("units").over(Window.partitionBy("variant_id"))
        )
    )
    velocity = F.expr("(sum(units) + 1) / (sum(chain_units) + 1) AS pace")
    stores = (
        sales.groupBy("inventory_location", "msa")
        .agg(velocity)
        .toArrow()
        .sort_by("inventory_location")
    )
    variants = _rates_by_store(sales, stores["inventory_location"].to_pylist())
    peers = store_days.sparkSession.createDataFrame(
        _with_peer_weights(stores, variants)
    )
    markets = listings.groupBy("variant_id").agg(F.collect_set("msa").alias("markets"))

    peer_units = F.expr(
        "aggregate(carriers, 0D, (total, peer) -> total + weights[peer] * rates[peer])"
    )
    peer_velocity = F.expr(
        "aggregate(carriers, 0D, (total, peer) -> total + paced_weights[peer])"
    )
    estimate = F.col("pace") * peer_units / (peer_velocity + _SHRINKAGE)
    candidates = (
        variants.join(markets, "variant_id")
        .withColumn("inventory_location", F.explode("missing_at"))
        .join(peers, "inventory_location")
        .select(
            "inventory_location",
            "msa",
            "variant_id",
            F.round(estimate, 6).alias("expected_weekly_units"),
            F.size("carriers").alias("carrying_stores"),
            F.expr("array_contains(markets, msa) AS listed_in_market"),
        )
    )
    order_by = [F.desc("expected_weekly_units"), "variant_id"]
    top_variants = top_per_key(
        candidates, ["inventory_location"], order_by, top_n, "recommendation_rank"
    )
    return top_variants.filter("expected_weekly_units > 0")


def _rates_by_store(sales: DataFrame, stores: list[str]) -> DataFrame:
    """Return each variant's ``rates`` by store, store indices (``carriers``) and ``missing_at`` stores."""
    store_names = F.lit(stores).cast("array<string>")
    units_by_store = F.map_from_entries(
        F.collect_list(F.struct("inventory_location", "units"))
    )
    return (
        sales.groupBy("variant_id")
        .agg(units_by_store.alias("by_store"))
        .select(
            "variant_id",
            F.transform(store_names, lambda name: F.col("by_store")[name]).alias(
                "rates"
            ),
            F.array_except(store_names, F.map_keys("by_store")).alias("missing_at"),
        )
        .withColumn(
            "carriers",
            F.expr(
                "array_compact(transform(rates, (rate, at) -> nvl2(rate, at, NULL)))"
            ),
        )
    )


def _with_peer_weights(stores: pa.Table, variants: DataFrame) -> pa.Table:
    """Add store similarity ``weights``, and ``paced_weights`` scaled by each peer's sales velocity."""
    similarity = np.zeros((len(stores), len(stores)))
    if variants.limit(2).count() == 2:
        # Log-transform the rates; otherwise the best seller alone would make all stores look similar.
        log_rates = array_to_vector(
            F.expr("transform(rates, rate -> ln(1 + coalesce(rate, 0)))")
        )
        (correlations,) = Correlation.corr(
            variants.select(log_rates.alias("rates")), "rates"
        ).first()
        similarity = np.nan_to_num(correlations.toArray())
    weights = similarity.clip(min=0) ** 2
    velocity = stores["pace"].to_numpy()
    for name, matrix in {
        "weights": weights,
        "paced_weights": weights * velocity,
    }.items():
        stores = stores.append_column(
            name, pa.array(matrix.tolist(), pa.list_(pa.float64()))
        )
    return stores
