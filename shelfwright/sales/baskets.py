"""Frequent itemset mining to find variants that are often bought together."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwright.operators.greatest import top_per_key
from shelfwright.operators.joins import with_group_aggregates
from shelfwright.workspace import materialize

# An itemset is keyed by its highest variant ID and a prefix of the other IDs.
# An occurrence table has one row per itemset and order that contains it.
_ITEMSET_KEYS = ["prefix", "variant_id"]
_ITEMSET_ORDER_KEYS = [*_ITEMSET_KEYS, "order_id"]


def find_frequent_itemsets(line_facts: DataFrame, min_orders: int = 10) -> DataFrame:
    """Return all itemsets of two or more variants that occur in at least ``min_orders`` uncancelled orders.

    Itemsets grow one variant at a time by combining two frequent itemsets with the same prefix (Eclat; Zaki,
    2000). Each step uses only joins and counts, so no order or variant list is ever collected in one place.
    """
    purchases = line_facts.filter("NOT cancelled AND variant_id IS NOT NULL")
    occurrences = _filter_by_min_support(
        purchases.selectExpr("'' AS prefix", "variant_id", "order_id").distinct(),
        min_orders,
    )
    levels = []
    while not levels or not occurrences.isEmpty():
        occurrences = _filter_by_min_support(
            _generate_candidate_itemsets(occurrences, min_orders), min_orders
        )
        itemsets = occurrences.select(
            "variant_ids", F.lit(len(levels) + 2).alias("set_size"), "order_count"
        )
        levels.append(itemsets.distinct())
    return reduce(DataFrame.union, levels)


def _filter_by_min_support(occurrences: DataFrame, min_orders: int) -> DataFrame:
    """Keep occurrences of itemsets that meet the minimum support, adding ``variant_ids`` and ``order_count``."""
    keyed = materialize(
        occurrences.selectExpr(
            *_ITEMSET_ORDER_KEYS, "prefix || variant_id AS variant_ids"
        )
    )
    with_support = with_group_aggregates(
        keyed, ["variant_ids"], F.count("*").alias("order_count")
    )
    return materialize(with_support.filter(F.col("order_count") >= min_orders))


def _generate_candidate_itemsets(occurrences: DataFrame, min_orders: int) -> DataFrame:
    """Return all occurrences of candidate itemsets one variant larger, without self-joining the largest orders.

    A frequent extension must occur in at least one order outside the itemset's ``min_orders - 1`` largest.
    Candidates are therefore generated from the other orders, then checked against the largest with a semi join.
    """
    with_size = with_group_aggregates(
        occurrences.select(_ITEMSET_ORDER_KEYS),
        ["prefix", "order_id"],
        F.count("*").alias("size"),
    )
    extendable = materialize(with_size.filter("size > 1"))
    largest_orders = top_per_key(
        extendable, _ITEMSET_KEYS, [F.desc("size"), "order_id"], min_orders - 1, "place"
    ).select(_ITEMSET_ORDER_KEYS)
    extensions = extendable.selectExpr("prefix", "order_id", "variant_id AS partner")

    other_orders = extendable.select(_ITEMSET_ORDER_KEYS).join(
        largest_orders, _ITEMSET_ORDER_KEYS, "left_anti"
    )
    candidates = materialize(
        other_orders.join(extensions, ["prefix", "order_id"]).filter(
            "partner > variant_id"
        )
    )
    large_order_probes = (
        candidates.select(*_ITEMSET_KEYS, "partner")
        .distinct()
        .join(largest_orders, _ITEMSET_KEYS)
    )
    large_order_matches = large_order_probes.join(
        extensions, extensions.columns, "left_semi"
    )
    return candidates.unionByName(large_order_matches).selectExpr(
        "prefix || variant_id || ',' AS prefix", "partner AS variant_id", "order_id"
    )
