"""Tests for SimHash grouping against a brute-force reference, and for the Golay keys' recall guarantee."""

from __future__ import annotations

import random
from collections import Counter
from collections.abc import Iterable
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
import xxhash

from shelfwright.llm import golay, queries, simhash
from tests.llm.corpora import make_documents_df, make_documents, prose, read_rows
from tests.support import collect_sorted_rows, final_plan


def compute_reference_fingerprint(text: str | None) -> int:
    words = (text or "").encode().lower().split()
    shingles = (
        [b" ".join(words[i : i + 4]) for i in range(max(len(words) - 3, 1))]
        if words
        else []
    )
    hash_bits = [f"{xxhash.xxh64_intdigest(shingle, 42):064b}" for shingle in shingles]
    return int(
        "0"
        + "".join(
            "01"[2 * column.count("1") > len(hash_bits)] for column in zip(*hash_bits)
        ),
        2,
    )


def find_connected_components(
    nodes: Iterable[int], edges: Iterable[tuple[int, int]]
) -> dict[int, frozenset[int]]:
    components = {node: frozenset([node]) for node in nodes}
    for src, dst in edges:
        if dst not in components[src]:
            components |= dict.fromkeys(
                merged := components[src] | components[dst], merged
            )
    return components


def find_pairs_within_distance(
    fingerprints: Iterable[int], max_distance: int = 4
) -> list[tuple[int, int]]:
    return [
        (a, b)
        for a, b in combinations(set(fingerprints), 2)
        if ((a ^ b) % 2**64).bit_count() <= max_distance
    ]


def compute_reference_groups(rows: list[dict]) -> list[tuple]:
    fingerprints = [compute_reference_fingerprint(row["text"]) for row in rows]
    components = find_connected_components(
        fingerprints, find_pairs_within_distance(fingerprints)
    )
    component_ids = {}
    doc_fingerprints = [
        (row["doc_id"], value)
        for row, value in zip(rows, fingerprints)
        if row["doc_id"] is not None
    ]
    for doc_id, value in sorted(doc_fingerprints):
        component_ids.setdefault(components[value], doc_id)
    return [
        (row["doc_id"], f"{value:016x}", component_ids.get(components[value]))
        for row, value in zip(rows, fingerprints)
    ]


def test_codeword_indices_cover_all_single_bit_neighbours():
    words = np.random.default_rng(0).integers(0, 1 << 23, 500)
    for word, indices in zip(words, golay.codeword_indices(words)):
        assert set(indices) == set(
            golay.codeword_indices(word ^ 1 << np.arange(23))[:, 0]
        )
        assert len(set(indices)) in (1, 6)


def test_fingerprints_within_hamming_distance_four_share_a_key():
    error_masks = [
        sum(1 << bit for bit in bits)
        for n in range(5)
        for bits in combinations(range(64), n)
    ]
    rng = np.random.default_rng(0)
    for masks in np.array_split(np.array(error_masks, np.uint64).view(np.int64), 20):
        fingerprints = rng.integers(-(2**63), 2**63, len(masks))
        original_keys, flipped_keys = (
            rows << 40 | keys
            for rows, keys in map(
                golay.fuzzy_keys, (fingerprints, fingerprints ^ masks)
            )
        )
        assert np.bincount(
            np.intersect1d(original_keys, flipped_keys, assume_unique=True) >> 40,
            minlength=len(masks),
        ).all()


@pytest.mark.parametrize("folder", ["medium_folder", "odd_corpus", "empty_corpus"])
def test_groups_match_brute_force_reference(spark, request, folder):
    folder = request.getfixturevalue(folder)
    actual = collect_sorted_rows(queries.near_duplicate_groups(spark, folder))
    assert Counter(actual) == Counter(compute_reference_groups(read_rows(folder)))


@pytest.mark.parametrize("distance", [2, 4])
def test_tiling_preserves_connectivity_of_dense_clusters_and_chains(spark, distance):
    rng = random.Random(0)

    def flip_random_bits(value: int, num_bits: int) -> int:
        return value ^ sum(1 << bit for bit in rng.sample(range(64), num_bits))

    centre, chain = rng.getrandbits(64), [0]
    for _ in range(60):
        chain.append(flip_random_bits(chain[-1], rng.randint(1, 5)))
    cluster = [flip_random_bits(centre, rng.randint(1, 5)) for _ in range(800)]
    fingerprints = (
        np.unique(np.array(chain + cluster, np.uint64)).view(np.int64).tolist()
    )
    fingerprints_df = spark.createDataFrame(pa.table({"fingerprint": fingerprints}))
    edges = collect_sorted_rows(simhash.links(fingerprints_df, distance, tile_size=16))
    assert find_connected_components(fingerprints, edges) == find_connected_components(
        fingerprints, find_pairs_within_distance(fingerprints, distance)
    )
    assert len(edges) < 10 * len(fingerprints)


def test_rejects_unsupported_max_distance(spark):
    with pytest.raises(ValueError, match="from 0 to 4"):
        simhash.links(spark.sql("SELECT 0L AS fingerprint"), max_distance=5)


def test_removes_near_duplicates_and_keeps_distinct_documents(spark):
    text = prose(0, 2000)
    docs = make_documents_df(
        spark, make_documents([prose(1, 2000), f"{text} postscript", text, prose(2, 3)])
    )
    assert collect_sorted_rows(simhash.remove_near_duplicates(docs), "doc_id") == [
        (0,),
        (1,),
        (3,),
    ]


def test_keeps_one_unchanged_row_per_group(odd_docs, odd_rows):
    deduplicated = simhash.remove_near_duplicates(odd_docs)
    assert deduplicated.dtypes == odd_docs.dtypes
    rows = deduplicated.collect()
    assert set(rows) <= set(odd_docs.collect())
    expected = {
        (doc_id, value)
        for doc_id, value, component_id in compute_reference_groups(odd_rows)
        if doc_id == component_id
    }
    assert Counter(
        (row.doc_id, f"{compute_reference_fingerprint(row.text):016x}") for row in rows
    ) == Counter(expected)


def test_intermediate_writes_do_not_use_broadcast_joins(untuned, written_plans):
    text = prose(0, 2000)
    docs = make_documents_df(
        untuned, make_documents([text, f"{text} postscript", prose(1, 50)])
    )
    assert collect_sorted_rows(simhash.remove_near_duplicates(docs), "doc_id") == [
        (0,),
        (2,),
    ]
    assert written_plans and not any(
        "Broadcast" in plan for plan in written_plans.values()
    )


def test_group_assignment_does_not_use_broadcast_joins(untuned):
    docs = make_documents_df(
        untuned, make_documents([prose(0, 50), prose(1, 50), prose(0, 50)])
    )
    groups = simhash.find_near_duplicates(docs)
    assert "Broadcast" not in final_plan(groups)
    assert collect_sorted_rows(groups, "doc_id", "component_id") == [
        (0, 0),
        (1, 1),
        (2, 0),
    ]
