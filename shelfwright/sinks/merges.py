"""Incremental updates to stored tables. Only the affected partitions are read and rewritten.

Functions that write must be called inside ``Target.publishing``.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame

from shelfwright.operators.differences import count_copies
from shelfwright.operators.joins import null_safe_semi_join, null_safe_anti_join
from shelfwright.sinks.target import Table, Target
from shelfwright.workspace import map_concurrently


def lookup(target: Target, table: Table, keys: DataFrame) -> DataFrame:
    """Return the stored rows that match ``keys``. The key columns must determine the partition."""
    return null_safe_semi_join(
        target.read(table, target.partitions_of(table, keys)), keys
    )


def merge(
    target: Target,
    table: Table,
    changes: DataFrame,
    merge_fn: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Merge ``changes`` into the affected partitions using ``merge_fn`` and return the rewritten rows."""
    if not target.has(table):
        return target.write(table, merge_fn(changes))
    affected_partitions = target.partitions_of(table, changes)
    combined = target.read(table, affected_partitions).unionByName(
        changes, allowMissingColumns=True
    )
    return target.write(table, merge_fn(combined), replacing=affected_partitions)


def upsert(target: Target, table: Table, df: DataFrame, keys: DataFrame) -> None:
    """Replace the stored rows that match ``keys`` with ``df``. Keys with no replacement rows are deleted."""
    if not target.has(table):
        target.write(table, df)
        return
    partitions = target.partitions_of(table, keys)
    target.write(
        table,
        null_safe_anti_join(target.read(table, partitions), keys).unionByName(df),
        replacing=partitions,
    )


def append_new_rows(
    target: Target, batches: Mapping[Table, DataFrame]
) -> list[DataFrame]:
    """Append and return the distinct rows not already in each table. Existing data is not rewritten."""

    def append_batch(table: Table) -> DataFrame:
        batch = batches[table]
        if target.has(table):
            target.require_same_columns(table, batch)
            existing_rows = target.read(table, target.partitions_of(table, batch))
            # A single shuffle both deduplicates the batch and drops rows that are already stored.
            new_rows = (
                count_copies(existing_rows, batch)
                .filter("in_old = 0")
                .select(batch.columns)
            )
        else:
            new_rows = batch.distinct()
        return target.write(table, new_rows, replacing=())

    return map_concurrently(target.spark, append_batch, batches)
