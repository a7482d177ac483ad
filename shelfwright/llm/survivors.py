"""Apply deduplication results to documents while avoiding a shuffle of the retained texts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwright.llm.bloom import MAX_BROADCAST_BYTES, build_membership_predicate
from shelfwright.llm.texts import row_key
from shelfwright.operators.greatest import top_per_key
from shelfwright.operators.joins import broadcast_if_small
from shelfwright.workspace import materialize


def select_retained_rows(
    docs: DataFrame,
    all_keys: DataFrame,
    retained_keys: DataFrame,
    filter_bytes: int = MAX_BROADCAST_BYTES,
) -> DataFrame:
    """Return one unchanged row of ``docs`` for each row key ``at`` in ``retained_keys``.

    ``all_keys`` must contain every row's ``row_key``. A Bloom filter of dropped or duplicated keys lets all
    other rows pass through without a shuffle. The few retained rows that match the filter are recovered by
    an exact join, so ``filter_bytes`` affects performance but never the result. Ties between rows with the
    same key are broken deterministically.
    """
    flagged_keys = all_keys.selectExpr("at", "false AS stays").union(
        retained_keys.selectExpr("at", "true")
    )
    aggregates = F.bool_or("stays").alias("stays"), F.count_if(~F.col("stays")).alias(
        "rows"
    )
    key_stats = materialize(flagged_keys.groupBy("at").agg(*aggregates))
    affected_hashes = key_stats.filter("NOT stays OR rows > 1").select(
        F.xxhash64("at").alias("hash")
    )
    maybe_affected = build_membership_predicate(affected_hashes, filter_bytes)(
        F.xxhash64("at")
    )

    # Match the materialized key's exact type so the join needs no cast and the window can reuse its partitioning.
    join_key = row_key().cast(key_stats.schema["at"].dataType)
    rows = docs.select(join_key.alias("at"), F.struct("*").alias("row"))
    keys_to_recover = broadcast_if_small(
        key_stats.filter(F.col("stays") & maybe_affected).select("at")
    )
    recovered_rows = rows.filter(maybe_affected).join(keys_to_recover, "at")
    deduplicated = top_per_key(
        recovered_rows, ["at"], [F.xxhash64(F.col("row").cast("string"))], 1, "copy"
    )
    return (
        rows.filter(~maybe_affected)
        .select("row")
        .union(deduplicated.select("row"))
        .select("row.*")
    )
