"""Near-duplicate detection with SimHash (Charikar, 2002), using Golay-code blocking keys to find candidate pairs.

Fingerprints are deduplicated first, so exact duplicates add no further cost. Fingerprints that share a key
are grouped into bounded-size tiles, tiles are self-joined on the key, and each tile pair is verified by
Hamming distance. This spreads a skewed key across many tasks. Each task emits only a spanning forest of its
matches rather than every pair, and the forests are merged by distributed connected components.

Every table here grows with the corpus, so all joins are sort-merge joins. Without hints the planner would
broadcast the keys, because it estimates one per fingerprint when there are about eighty.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from itertools import islice

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfwright.llm import golay
from shelfwright.llm.survivors import select_retained_rows
from shelfwright.llm.texts import each_bytes, make_text_udf, row_key
from shelfwright.operators.components import with_connected_component
from shelfwright.operators.joins import with_group_aggregates
from shelfwright.workspace import materialize

HASH_SEED = 42
TILE_SIZE = 512
_SHINGLE_BATCH_SIZE = (1 << 16) - 1
_PAIR_BATCH_SIZE = 1 << 19


def fingerprint(text: Column | str, shingle_words: int = 4) -> Column:
    """Compute a text's 64-bit SimHash: a bit is set if it is set in over half of the shingles' XXH64 hashes.

    A-Z are lowercased and words are split on ASCII whitespace. Repeated shingles count each time. A text with
    fewer than ``shingle_words`` words forms a single shingle, and a null or blank text gives 0.
    """
    return make_text_udf(
        partial(_simhash, shingle_words=shingle_words), "long", each_bytes
    )(text)


def find_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 4,
    max_distance: int = 4,
    tile_size: int = TILE_SIZE,
) -> DataFrame:
    """Group documents by transitively linking fingerprints within Hamming distance ``max_distance``.

    Returns one row per input row: ``doc_id``, ``fingerprint`` (a signed long) and ``component_id``, the
    smallest id in its group. No match is missed, regardless of ``tile_size``.

    Null and blank texts have fingerprint 0 and are matched like any other. Long texts are never truncated.
    Duplicate rows belong to the same group. ``component_id`` is null only if every id in the group is null.
    Empty input gives an empty result.
    """
    fingerprints = _compute_fingerprints(docs, shingle_words)
    groups = _cluster_fingerprints(fingerprints, max_distance, tile_size).hint("merge")
    labelled = with_group_aggregates(
        groups, "component", F.min("first")["at"]["doc_id"].alias("component_id")
    )
    return fingerprints.join(labelled.hint("merge"), "fingerprint").select(
        "at.doc_id", "fingerprint", "component_id"
    )


def remove_near_duplicates(
    docs: DataFrame, shingle_words: int = 4, max_distance: int = 4
) -> DataFrame:
    """Keep the row of ``docs`` with the smallest id, unchanged, from each ``find_near_duplicates`` group."""
    fingerprints = _compute_fingerprints(docs, shingle_words)
    groups = _cluster_fingerprints(fingerprints, max_distance, TILE_SIZE)
    return select_retained_rows(
        docs,
        fingerprints,
        groups.groupBy("component").agg(F.min("first")["at"].alias("at")),
    )


def links(
    fingerprints: DataFrame, max_distance: int = 4, tile_size: int = TILE_SIZE
) -> DataFrame:
    """Return edges ``(a, b)`` between distinct fingerprints, with the same connectivity as all matching pairs."""
    if not 0 <= max_distance <= golay.MAX_DISTANCE:
        raise ValueError(
            f"Golay keys find distances from 0 to {golay.MAX_DISTANCE}, not {max_distance}"
        )
    keyed = fingerprints.select("fingerprint").mapInArrow(
        _generate_blocking_keys, "key long, fingerprint long"
    )
    candidates = with_group_aggregates(
        keyed.hint("merge"), "key", F.count("*").alias("crowd")
    ).filter("crowd > 1")
    tile = F.pmod(F.xxhash64("fingerprint"), F.ceil(F.col("crowd") / tile_size)).alias(
        "tile"
    )
    tiles = materialize(
        candidates.groupBy("key", tile).agg(
            F.collect_list("fingerprint").alias("members")
        )
    )
    join_condition = F.expr("one.key = other.key AND one.tile <= other.tile")
    tile_pairs = tiles.alias("one").join(
        tiles.alias("other").hint("merge"), join_condition
    )
    repartitioned = tile_pairs.repartition("one.key", "one.tile", "other.tile")
    members = repartitioned.selectExpr("one.members AS ones", "other.members AS others")
    return members.mapInArrow(
        partial(_verify_candidate_pairs, max_distance=max_distance), "a long, b long"
    )


def _compute_fingerprints(docs: DataFrame, shingle_words: int) -> DataFrame:
    return materialize(
        docs.select(
            row_key().alias("at"),
            fingerprint("text", shingle_words).alias("fingerprint"),
        )
    )


def _cluster_fingerprints(
    fingerprints: DataFrame, max_distance: int, tile_size: int
) -> DataFrame:
    """Return each distinct ``fingerprint`` with its ``first`` row and its connected ``component``."""
    first_row = F.min(F.struct(F.isnull("at.doc_id").alias("nameless"), "at")).alias(
        "first"
    )
    unique_fingerprints = materialize(
        fingerprints.groupBy("fingerprint").agg(first_row)
    )
    nodes = unique_fingerprints.selectExpr("fingerprint AS node")
    components = with_connected_component(
        nodes, links(unique_fingerprints, max_distance, tile_size)
    )
    labels = components.withColumnRenamed("node", "fingerprint")
    return materialize(unique_fingerprints.join(labels.hint("merge"), "fingerprint"))


def _simhash(text: bytes, shingle_words: int) -> int:
    words = text.lower().split()
    ngrams = zip(
        *(islice(words, start, None) for start in range(min(shingle_words, len(words))))
    )
    hashes = (
        xxhash.xxh64_intdigest(shingle, HASH_SEED) for shingle in map(b" ".join, ngrams)
    )
    bit_counts = np.zeros(64, np.int64)
    num_shingles = 0
    while len(batch := np.fromiter(islice(hashes, _SHINGLE_BATCH_SIZE), np.uint64)):
        bit_counts += (
            np.unpackbits(batch.view(np.uint8))
            .reshape(-1, 64)
            .sum(axis=0, dtype=np.uint16)
        )
        num_shingles += len(batch)
    return int(np.packbits(2 * bit_counts > num_shingles).view(np.int64)[0])


def _generate_blocking_keys(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        fingerprints = batch["fingerprint"].to_numpy()
        row_indices, keys = golay.fuzzy_keys(fingerprints)
        yield pa.record_batch({"key": keys, "fingerprint": fingerprints[row_indices]})


def _verify_candidate_pairs(
    batches: Iterator[pa.RecordBatch], max_distance: int
) -> Iterator[pa.RecordBatch]:
    """For each batch of tile pairs, yield a spanning forest of the member pairs within ``max_distance``."""
    for batch in batches:
        forest = np.empty((2, 0), np.int64)
        for pairs in _iter_member_pairs(batch["ones"], batch["others"]):
            distance = np.bitwise_count((pairs[0] ^ pairs[1]).view(np.uint64))
            matches = pairs[:, (distance > 0) & (distance <= max_distance)]
            forest = _spanning_forest(np.hstack([forest, matches]))
        yield pa.record_batch({"a": forest[0], "b": forest[1]})


def _iter_member_pairs(
    left_tiles: pa.ListArray, right_tiles: pa.ListArray
) -> Iterator[np.ndarray]:
    """Yield the Cartesian product of each row's left and right tile members, in bounded-size batches."""
    left_values = left_tiles.flatten().to_numpy()
    right_values = right_tiles.flatten().to_numpy()
    right_sizes = right_tiles.value_lengths().to_numpy().astype(np.int64)
    tile_indices = np.repeat(
        np.arange(len(left_tiles)), left_tiles.value_lengths().to_numpy()
    )
    counts = right_sizes[tile_indices]
    starts = (np.cumsum(right_sizes) - right_sizes)[tile_indices]
    split_points = np.flatnonzero(np.diff(np.cumsum(counts) // _PAIR_BATCH_SIZE)) + 1
    for left, count, start in zip(
        *(np.split(array, split_points) for array in (left_values, counts, starts))
    ):
        right_indices = np.arange(count.sum()) + np.repeat(
            start - (np.cumsum(count) - count), count
        )
        yield np.stack([np.repeat(left, count), right_values[right_indices]])


def _spanning_forest(edges: np.ndarray) -> np.ndarray:
    """Return edges from each node to the smallest node in its component, using hooking and pointer jumping."""
    nodes, endpoints = np.unique(edges, return_inverse=True)
    root = np.arange(len(nodes))
    while endpoints.size:
        np.minimum.at(root, endpoints.max(axis=0), endpoints.min(axis=0))
        while (root != root[root]).any():
            root = root[root]
        endpoints = root[endpoints]
        endpoints = endpoints[:, endpoints[0] != endpoints[1]]
    return np.stack([nodes, nodes[root]])[:, nodes != nodes[root]]
