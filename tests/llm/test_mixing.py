"""Tests for resampling sources to target mixture weights."""

from __future__ import annotations

from collections import Counter, defaultdict
from fractions import Fraction
from itertools import cycle

import pytest
from pyspark.sql import functions as F

from shelfwright.llm import mixing, queries
from shelfwright.llm.mixing import MixConfig
from tests.llm.corpora import document, make_documents_df, read_rows
from tests.support import collect_sorted_rows


def count_words(row: dict) -> int:
    return len((row["text"] or "").encode().split())


def compute_reference_targets(rows: list[dict]) -> dict[str | None, Fraction]:
    word_counts = Counter()
    for row in rows:
        word_counts[row["source"]] += count_words(row)
    weights = dict(
        zip(
            sorted(word_counts, key=lambda source: (source is None, source)),
            cycle([5, 2, 1]),
        )
    )
    capped_targets = {}
    while True:
        remaining_budget = Fraction(word_counts.total() - sum(capped_targets.values()))
        targets = {
            source: remaining_budget * weight / sum(weights.values())
            for source, weight in weights.items()
        }
        sources_over_cap = [
            source
            for source, target in targets.items()
            if target > 3 * word_counts[source]
        ]
        if not sources_over_cap:
            return capped_targets | targets
        for source in sources_over_cap:
            capped_targets[source] = 3 * word_counts[source]
            del weights[source]


@pytest.mark.parametrize("folder", ["medium_folder", "odd_corpus", "empty_corpus"])
def test_each_source_is_within_half_a_document_of_target(spark, request, folder):
    rows = read_rows(folder := request.getfixturevalue(folder))
    results = queries.source_mix(spark, folder).collect()
    expected_sizes = Counter((row["doc_id"], count_words(row)) for row in rows)
    assert Counter((row.doc_id, row.size) for row in results) == expected_sizes
    rows_by_source = defaultdict(list)
    for row in results:
        rows_by_source[row.source].append(row)
    for source, target in compute_reference_targets(rows).items():
        source_rows = rows_by_source[source]
        assert [row.target for row in source_rows] == pytest.approx(
            [float(target)] * len(source_rows)
        )
        assert {row.source_size for row in source_rows} == {
            sum(row.size for row in source_rows)
        }
        assert (
            abs(sum(row.taken for row in source_rows) - target)
            <= max(row.size for row in source_rows) / 2
        )
        copies = [row.copies for row in source_rows]
        assert max(copies) <= min(3, min(copies) + 1)


def test_mix_depends_on_seed_but_not_partitioning(spark):
    rows = [
        document(doc_id, "w " * (doc_id % 40 + 1), source="abc"[doc_id % 3])
        for doc_id in range(600)
    ]

    def collect_mix(num_partitions: int, seed: int) -> list[tuple]:
        docs = make_documents_df(spark, rows, num_partitions)
        return collect_sorted_rows(
            mixing.compute_mix(
                docs,
                mixing.assign_cyclic_weights(docs, [5.0, 2.0, 1.0]),
                MixConfig(seed=seed),
            )
        )

    assert collect_mix(1, seed=0) == collect_mix(5, seed=0) != collect_mix(5, seed=1)


def test_sampling_rates_match_length_weighted_inclusion_probabilities(spark):
    text = F.repeat(F.lit("w "), F.lit([1, 3, 15])[F.col("id") % 3])
    docs = (
        spark.range(9000)
        .select("id", F.lit("web"), text)
        .toDF("doc_id", "source", "text")
    )
    mixed = mixing.compute_mix(
        docs,
        mixing.assign_cyclic_weights(docs, [1.0]),
        MixConfig(share=0.5, length_power=1),
    )
    # Every three documents total 19 words; half are sampled, using document weights of 2, 4 and 16.
    expected = [9.5 * weight / (1 * 2 + 3 * 4 + 15 * 16) for weight in (2, 4, 16)]
    assert [
        rate for _, rate in collect_sorted_rows(mixed.groupBy("size").avg("copies"))
    ] == pytest.approx(expected, abs=0.02)


def test_resampling_repeats_rows_unchanged_and_drops_unweighted_sources(
    spark, odd_docs
):
    weights = spark.sql("VALUES ('web', 1D), (NULL, 1D) AS weights(source, weight)")
    mixed = mixing.resample_documents(odd_docs, weights)
    assert mixed.dtypes == odd_docs.dtypes
    weighted_docs = odd_docs.filter("source = 'web' OR source IS NULL")
    assert Counter(mixed.collect()) == Counter(weighted_docs.collect() * 3)
