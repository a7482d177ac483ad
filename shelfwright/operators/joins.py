"""Join operators that are not built into Spark."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfwright.functions.numbers import hash_bucket
from shelfwright.functions.times import time_bucket
from shelfwright.operators.series import SeriesSpec

BROADCAST_ROW_LIMIT = 100_000
_UNMATCHABLE_SALT_BUCKETS = 4_096
_BLOOM_FILTER_WORDS = 2**18


def broadcast_if_small(
    df: DataFrame, row_limit: int = BROADCAST_ROW_LIMIT
) -> DataFrame:
    """Eagerly collect ``df`` and add a broadcast hint, or return it unchanged if it exceeds ``row_limit``.

    Intended for aggregates of large tables that yield few columns. The planner overestimates their
    size and would shuffle the other side of the join before runtime statistics are available.
    """
    head = df.limit(row_limit + 1).toArrow()
    if head.num_rows > row_limit:
        return df
    return F.broadcast(df.sparkSession.createDataFrame(head, df.schema))


def null_safe_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    """Join on same-named keys using null-safe equality, keeping the left side's key columns."""
    right_aliases = {key: f"_right_{key}" for key in keys}
    condition = " AND ".join(
        f"`{key}` <=> `{alias}`" for key, alias in right_aliases.items()
    )
    return left.join(
        right.withColumnsRenamed(right_aliases), F.expr(condition), how
    ).drop(*right_aliases.values())


def null_safe_semi_join(df: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Return the rows of ``df`` with a null-safe match on all columns of ``keys_df``."""
    return null_safe_join(df, keys_df, keys_df.columns, "left_semi")


def null_safe_anti_join(df: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Return the rows of ``df`` that ``null_safe_semi_join`` excludes."""
    return null_safe_join(df, keys_df, keys_df.columns, "left_anti")


def split_by_keys(
    df: DataFrame, keys_df: DataFrame, num_words: int = _BLOOM_FILTER_WORDS
) -> tuple[DataFrame, DataFrame]:
    """Return the semi join and anti join with ``keys_df``, for keys matching a small part of a large table.

    A Bloom filter of at most ``num_words`` 64-bit words is broadcast as a table, and only rows that pass
    it reach the exact join. Its size affects performance but never the result. Null keys never match.
    """
    key_hash = F.xxhash64(
        *(F.col(name).cast(df.schema[name].dataType) for name in keys_df.columns)
    )
    word_index = F.pmod(F.shiftright(key_hash, 12), F.lit(num_words))
    first_bit, second_bit = (
        F.call_function(
            "shiftleft",
            F.lit(1).cast("long"),
            F.shiftright(key_hash, shift).bitwiseAND(63),
        )
        for shift in (0, 6)
    )
    mask = first_bit.bitwiseOR(second_bit)
    bloom_filter = keys_df.groupBy(word_index.alias("_word")).agg(
        F.bit_or(mask).alias("_bits")
    )
    probed_df = df.join(F.broadcast(bloom_filter), word_index == F.col("_word"), "left")
    might_match = F.col("_bits").bitwiseAND(mask).eqNullSafe(mask)
    matched_df, false_positives_df = (
        probed_df.filter(might_match)
        .select(df.columns)
        .join(keys_df, keys_df.columns, how)
        .select(df.columns)
        for how in ("left_semi", "left_anti")
    )
    return matched_df, probed_df.filter(~might_match).select(df.columns).union(
        false_positives_df
    )


def skew_safe_left_join(
    parents: DataFrame,
    children: DataFrame,
    key: str,
    child_keys: DataFrame | None = None,
) -> DataFrame:
    """Left join ``parents`` to ``children`` that may be heavily skewed on the join key.

    Spark can split a hot key on the right of an inner join but not of a left join, so this unions the
    inner join with the unmatched parents. ``child_keys`` is an optional cheaper source of the child keys.
    """
    distinct_child_keys = (
        (children if child_keys is None else child_keys).select(key).distinct()
    )
    unmatched_parents = parents.join(distinct_child_keys, key, "left_anti")
    return parents.join(children, key).unionByName(
        unmatched_parents, allowMissingColumns=True
    )


def aggregate_for_skew_join(
    df: DataFrame, keys: Sequence[str], *aggregates: Column
) -> DataFrame:
    """Aggregate by key so that a later join remains eligible for skew join optimization.

    Spark splits a hot key only if both sides of the join come straight from a shuffle. After a plain
    ``groupBy`` it would reuse the aggregate's partitioning instead; grouping by the key's hash as
    well prevents that.
    """
    return (
        df.groupBy(F.xxhash64(*keys).alias("_hash"), *keys)
        .agg(*aggregates)
        .drop("_hash")
    )


def with_group_aggregates(
    df: DataFrame, key: str | list[str], *aggregates: Column
) -> DataFrame:
    """Add per-key aggregates using a join, avoiding a window's skew. Rows with a null key are dropped."""
    return df.join(
        aggregate_for_skew_join(
            df, [key] if isinstance(key, str) else key, *aggregates
        ),
        key,
    )


def as_of_join(
    events: DataFrame,
    states: DataFrame,
    keys: Sequence[str],
    event_time_col: str,
    state_time_col: str,
) -> DataFrame:
    """Join each event to the latest state with the same keys at or before the event time.

    States must be unique by keys and time, with neither null. Events without a matching state get nulls.
    Both sides are unioned into one time-bucketed series, so each event matches at most one state.
    """
    state = F.struct(*(name for name in states.columns if name not in keys))
    timeline = events.withColumns(
        {"_at": F.col(event_time_col), "_is_event": F.lit(True)}
    ).unionByName(
        states.select(*keys, F.col(state_time_col).alias("_at"), state.alias("_state")),
        allowMissingColumns=True,
    )
    # Events with a null key or time never match. Salt them across slices that sort before all others.
    is_matchable = F.expr(
        " AND ".join(f"`{name}` IS NOT NULL" for name in (*keys, "_at"))
    )
    salted_slice = hash_bucket(
        F.struct(*events.columns), _UNMATCHABLE_SALT_BUCKETS
    ) - F.lit(2**62)
    slice_by = F.when(is_matchable, time_bucket(F.col("_at"))).otherwise(salted_slice)
    series = SeriesSpec(keys, ["_at", F.asc_nulls_first("_is_event")], slice_by)
    filled_df = series.with_last_known(
        timeline, "_found", F.col("_state"), gaps_only=True
    )
    return filled_df.select(*events.columns, "_found.*")
