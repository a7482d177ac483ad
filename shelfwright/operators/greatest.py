"""Select the greatest row or the top N rows per group."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def greatest_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    *extra_aggs: Column,
    id_first: bool = False,
) -> DataFrame:
    """Return the greatest row per key by ``order_by``, with nulls lowest and strings compared by code point.

    The result contains the keys, the ``order_by`` columns and the aggregates in ``extra_aggs``. Partial
    aggregation runs before the shuffle, so a hot key costs no more than any other.

    Set ``id_first`` when the first key is a high-cardinality number. This skips the hash sort key, whose
    random bytes do not compress in the shuffle.
    """
    # This is a sort-based aggregate, which is fastest when the first column decides nearly every comparison.
    group_cols = keys if id_first else [F.xxhash64(*keys).alias("_hash"), *keys]
    aggregated = df.groupBy(*group_cols).agg(
        F.max(F.struct(*order_by)).alias("_winner"), *extra_aggs
    )
    extra_cols = aggregated.columns[len(group_cols) + 1 :] if extra_aggs else []
    return aggregated.select(*keys, "_winner.*", *extra_cols)


def top_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    top_n: int,
    rank_col: str,
) -> DataFrame:
    """Return the first ``top_n`` rows per key, numbered from 1 in ``rank_col``.

    Spark applies the limit in every task before the shuffle (``WindowGroupLimit``).
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn(rank_col, row_number).filter(F.col(rank_col) <= top_n)
