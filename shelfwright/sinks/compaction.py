"""Compact incrementally maintained tables so that small batches touch little data.

Partitions fragmented into many folders by appends are compacted, and oversized id ranges are split.
Both run only once enough data has been added, so their amortized cost also scales with batch size.
"""

from __future__ import annotations

import math
from collections.abc import Mapping

from pyspark.sql import functions as F

from shelfwright.sinks.target import Reducer, Table, Target
from shelfwright.workspace import map_concurrently

MAX_FOLDERS = 32
# The target range size is this value times the table's range count. Range size and count therefore both
# grow with the square root of the table size, until the range size reaches its limit.
RANGE_STEP_BYTES = 32 * 2**10
MAX_RANGE_BYTES = 256 * 2**20


def compact(target: Target, folds: Mapping[Table, Reducer]) -> None:
    """Compact partitions written in the open ``publishing`` block, applying any per-table reducers in ``folds``."""
    snapshot = target.before_block()

    def compact_table(table: Table) -> None:
        previous_partitions = snapshot.partitions(table)
        current_partitions = target.partitions(table)
        folder_sizes = {
            partition: {folder: target.path(table, folder).size() for folder in folders}
            for partition, folders in current_partitions.items()
            if folders != previous_partitions.get(partition)
            and (table.ranged or len(folders) > MAX_FOLDERS)
        }
        splits = _compute_split_points(
            target,
            table,
            {name: sum(sizes.values()) for name, sizes in folder_sizes.items()},
        )
        if to_rewrite := set().union(
            *(
                sizes if name in splits else _select_folders_to_compact(sizes)
                for name, sizes in folder_sizes.items()
            )
        ):
            target.rewrite(
                table, to_rewrite, folds.get(table), set().union(*splits.values())
            )

    map_concurrently(target.spark, compact_table, target.tables())


def _select_folders_to_compact(sizes: Mapping[str, int]) -> list[str]:
    """Select folders to compact if a partition has too many, skipping any larger than the rest combined."""
    total_bytes = sum(sizes.values())
    return [
        folder
        for folder, size in sizes.items()
        if len(sizes) > MAX_FOLDERS and 2 * size <= total_bytes
    ]


def _compute_split_points(
    target: Target, table: Table, sizes: Mapping[str, int]
) -> dict[str, set[int]]:
    """Return the ids at which new ranges start, for each range larger than twice the target size."""
    if not table.ranged or not sizes:
        return {}
    num_ranges = max(
        len(target.partitions(table)), math.sqrt(sum(sizes.values()) / RANGE_STEP_BYTES)
    )
    target_bytes = min(num_ranges * RANGE_STEP_BYTES, MAX_RANGE_BYTES)
    split_counts = {
        name: math.ceil(size / target_bytes)
        for name, size in sizes.items()
        if size > 2 * target_bytes
    }
    if not split_counts:
        return {}
    num_quantiles = 4 * max(split_counts.values())
    key = table.derived_from
    quantiles = F.percentile_approx(
        key, [i / num_quantiles for i in range(num_quantiles)]
    )
    df = target.read(table, split_counts).filter(F.isnotnull(key))
    range_stats = df.groupBy(target.partition(table).cast("string")).agg(
        F.min(key), F.max(key), quantiles
    )
    split_points = {}
    for name, min_id, max_id, quantile_ids in range_stats.collect():
        # Quantiles are rounded, so clamp split points to the range. A range with a single id cannot be split.
        if min_id < max_id:
            candidates = (
                quantile_ids[num_quantiles * i // split_counts[name]]
                for i in range(1, split_counts[name])
            )
            split_points[name] = {
                min(max(point, min_id + 1), max_id) for point in candidates
            }
    return split_points
