"""Tests for exact deduplication and its underlying Golomb coding and Bloom filter."""

from __future__ import annotations

from collections import Counter
from hashlib import sha256

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from shelfwright.llm import exact, golomb, queries
from shelfwright.llm.bloom import BloomFilter
from tests.llm.corpora import (
    run_reference_sql,
    document,
    make_documents_df,
    make_documents,
)
from tests.support import assert_same_rows, collect_sorted_rows

REPORT = "exact_duplicate_groups"


@given(st.lists(st.integers(0, 2**48)))
def test_golomb_coding_round_trips(values):
    assert golomb.decode(
        golomb.encode(np.array(sorted(values), np.int64))
    ).tolist() == sorted(values)


def test_golomb_coding_uses_under_12_bits_per_hash():
    hashes = np.sort(np.random.default_rng(0).integers(0, 10_000 * 1024, 10_000))
    assert len(golomb.encode(hashes)) * 8 / len(hashes) < 12


def test_bloom_filter_has_no_false_negatives_and_few_false_positives():
    added_hashes, absent_hashes = np.random.default_rng(0).integers(
        -(2**63), 2**63, (2, 20_000)
    )
    bloom = BloomFilter.empty(len(added_hashes))
    bloom.add(added_hashes)
    assert bloom.holds(added_hashes).all()
    assert bloom.holds(absent_hashes).mean() < 0.01


@pytest.mark.parametrize("folder", ["medium_folder", "odd_corpus", "empty_corpus"])
def test_report_matches_reference_sql(spark, request, folder):
    folder = request.getfixturevalue(folder)
    assert_same_rows(
        queries.exact_duplicate_groups(spark, folder), run_reference_sql(folder, REPORT)
    )


def test_hash_collisions_and_saturated_bloom_filter_do_not_affect_results(
    odd_docs, odd_corpus
):
    actual = exact.find_exact_duplicates(odd_docs, sparseness=0.1, filter_bytes=1)
    assert_same_rows(actual, run_reference_sql(odd_corpus, REPORT))


def test_keeps_longest_text_and_breaks_ties_by_smallest_id(spark):
    rows = [*make_documents(["ab", "a b", "a\tb", "AB", "a b"]), document(None, "a\nb")]
    assert collect_sorted_rows(
        exact.find_exact_duplicates(make_documents_df(spark, rows)),
        "doc_id",
        "keep_id",
        "group_size",
        "kept",
    ) == [
        (None, 1, 4, False),
        (0, 1, 4, False),
        (1, 1, 4, True),
        (2, 1, 4, False),
        (3, 3, 1, True),
        (4, 4, 1, True),
    ]


def test_keeps_one_unchanged_row_per_group(odd_docs, odd_corpus, no_docs):
    deduplicated = exact.remove_exact_duplicates(odd_docs)
    assert deduplicated.dtypes == odd_docs.dtypes
    rows = deduplicated.collect()
    assert set(rows) <= set(odd_docs.collect())
    expected = {
        (row["keep_id"], row["text_sha256"])
        for row in run_reference_sql(odd_corpus, REPORT).to_pylist()
    }
    actual = [
        (row.doc_id, sha256(b"".join((row.text or "").encode().split())).hexdigest())
        for row in rows
    ]
    assert Counter(actual) == Counter(expected)
    assert collect_sorted_rows(exact.remove_exact_duplicates(no_docs)) == []


def test_candidates_include_all_duplicates_and_few_false_positives(spark, monkeypatch):
    monkeypatch.setattr(exact, "HASHES_PER_SORT", 1)
    # A third of the rows share the same text, and 100 duplicate pairs span partitions.
    text = F.expr(
        "CASE WHEN id % 3 = 0 THEN -1 WHEN id >= 44850 THEN id - 44850 ELSE id END"
    ).cast("string")
    digests = spark.range(0, 45_000, 1, 2).select(
        F.col("id").alias("holder"), text.alias("text_sha256")
    )
    candidates = {
        row.hash
        for row in exact.find_duplicate_candidates(digests, sparseness=1024).collect()
    }
    duplicates = {
        row_id
        for row_id in range(45_000)
        if row_id % 3 == 0 or not 150 <= row_id < 44_850
    }
    assert duplicates <= candidates
    assert len(candidates - duplicates) < 100
