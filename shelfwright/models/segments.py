"""Cluster variants by their weekday sales profile."""

from __future__ import annotations

import numpy as np
from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwright.functions.times import DAYS_PER_WEEK
from shelfwright.operators.joins import broadcast_if_small
from shelfwright.workspace import checkpoint_dataframe

_WEEKDAYS = range(DAYS_PER_WEEK)


def build_weekday_profiles(shop_sales: DataFrame, min_units: int = 30) -> DataFrame:
    """Compute the share of units sold per weekday, Monday first, for variants with at least ``min_units``."""
    weekday = F.weekday("local_order_date")
    quantity = F.col("sku_sales_quantity")
    weekday_units = [
        F.sum(F.when(weekday == day, quantity).otherwise(0)) for day in _WEEKDAYS
    ]
    total = F.sum(quantity)
    return (
        shop_sales.filter("variant_id IS NOT NULL AND sku_sales_quantity > 0")
        .groupBy("variant_id")
        .agg(
            total.alias("units_sold"),
            F.array(*(units / total for units in weekday_units)).alias("profile"),
        )
        .filter(F.col("units_sold") >= min_units)
    )


def segment(
    profiles: DataFrame, n_segments: int = 4, seed: int = 1, n_init: int = 2
) -> DataFrame:
    """Assign each variant a k-means ``segment`` and its ``distance`` from the segment's mean profile.

    Uses the lowest-cost model of ``n_init`` runs. Segments are numbered by how late in the week they sell.
    """
    points = checkpoint_dataframe(profiles).withColumn(
        "features", array_to_vector("profile")
    )
    n_clusters = points.select("profile").distinct().limit(n_segments).count()
    if n_clusters < 2:
        assigned = points.withColumn("segment", F.lit(0))
    else:
        models = [
            KMeans(k=n_clusters, seed=seed + run, tol=1e-3).fit(points)
            for run in range(n_init)
        ]
        assigned = _assign_segments(
            points, min(models, key=lambda model: model.summary.trainingCost)
        )

    profile = F.col("profile")
    centroid = F.col("mean")
    mean_profile = F.array(*(F.avg(profile[day]) for day in _WEEKDAYS))
    centroids = assigned.groupBy("segment").agg(mean_profile.alias("mean"))
    distance = F.sqrt(sum((profile[day] - centroid[day]) ** 2 for day in _WEEKDAYS))
    return assigned.join(broadcast_if_small(centroids), "segment").select(
        "variant_id", "units_sold", "segment", distance.alias("distance")
    )


def _assign_segments(points: DataFrame, model: KMeansModel) -> DataFrame:
    clusters_by_mean_weekday = np.argsort(
        np.dot(model.clusterCenters(), _WEEKDAYS)
    ).tolist()
    segment_id = (
        F.array_position(F.lit(clusters_by_mean_weekday), F.col("prediction")) - 1
    )
    return model.transform(points).withColumn("segment", segment_id.cast("int"))
