"""Exact and approximate percentiles for groups of any size."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfwright.operators.series import SeriesSpec


def exact_percentiles(
    df: DataFrame, keys: Sequence[str], value_col: str, percentiles: Mapping[str, int]
) -> DataFrame:
    """Compute ``value_count``, ``null_count`` and one column per {name: percent} entry for each key.

    A percentile is the smallest value that is >= at least that percent of the non-null values. Spark's
    ``percentile_disc`` holds a group's values in memory; this uses a distributed cumulative histogram.
    """
    histogram = df.groupBy(*keys, value_col).agg(
        F.count(value_col).alias("_values"),
        F.count_if(F.isnull(value_col)).alias("_nulls"),
    )
    cumulative_df = SeriesSpec(keys, [value_col]).with_running_total(
        histogram, "_reached", F.col("_values"), total="_size"
    )
    return cumulative_df.groupBy(*keys).agg(
        F.sum("_values").alias("value_count"),
        F.sum("_nulls").alias("null_count"),
        *(
            F.min(
                F.when(
                    F.expr(f"100 * _reached >= {percent:d} * _size"), F.col(value_col)
                )
            ).alias(name)
            for name, percent in percentiles.items()
        ),
    )


def estimated_percentiles(
    df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    percentiles: Mapping[str, int],
    *extra_aggregates: Column,
    rank_error: float,
) -> DataFrame:
    """Compute approximate percentiles and ``extra_aggregates`` for each key.

    The percentiles share one mergeable sketch of bounded size. Each estimate is an actual value from
    the group, with a relative rank error of at most ``rank_error``.
    """
    fractions = [percent / 100 for percent in percentiles.values()]
    sketch = F.percentile_approx(value_col, fractions, round(1 / rank_error)).alias(
        "_estimates"
    )
    estimates = {
        name: F.get("_estimates", index) for index, name in enumerate(percentiles)
    }
    return (
        df.groupBy(*keys)
        .agg(*extra_aggregates, sketch)
        .withColumns(estimates)
        .drop("_estimates")
    )
