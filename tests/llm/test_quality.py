"""Tests for the factorisation machine and its quality scores on held-out documents."""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F

from shelfwright.llm import corpus, quality, queries
from shelfwright.llm.vectors import SparseVector
from tests.llm.corpora import (
    document,
    make_documents_df,
    make_labels_df,
    prose,
    read_rows,
    write_corpus,
)
from tests.support import collect_sorted_rows


def test_linear_time_logit_matches_pairwise_sum():
    rng = np.random.default_rng(0)
    model = quality.FactorisationMachine(
        0.5, rng.normal(size=30), rng.normal(size=(30, 4))
    )
    indices = rng.choice(30, 12, replace=False)
    values = rng.normal(size=12)
    scaled_factors = model.factors[indices] * values[:, None]
    expected = (
        0.5
        + model.weights[indices] @ values
        + sum(a @ b for a, b in combinations(scaled_factors, 2))
    )
    assert model.logit(SparseVector(indices, values)) == pytest.approx(expected)


def test_learns_xor_feature_interaction(spark):
    # Numeric text is high quality in one source and low quality in the other; alphabetic text is the reverse.
    features = [(doc_id % 2, doc_id // 2 % 2) for doc_id in range(1200)]
    rows = [
        document(
            doc_id,
            prose(doc_id, 30, "0123456789" if is_numeric else "abcdefghij"),
            source="ab"[source],
        )
        for doc_id, (is_numeric, source) in enumerate(features)
    ]
    labels = [
        (doc_id, is_numeric ^ source)
        for doc_id, (is_numeric, source) in enumerate(features)
    ]
    docs = make_documents_df(spark, rows)
    metadata = [F.col("source")]
    model = quality.fit_quality_model(
        docs, make_labels_df(spark, labels[:1000]), metadata
    )
    scores = collect_sorted_rows(quality.score_quality(docs, model, metadata))
    assert [(doc_id, round(score)) for doc_id, score in scores[1000:]] == labels[1000:]


def test_predicts_held_out_quality_without_label_leakage(
    spark, medium_folder, tmp_path
):
    scores_by_id = {
        row.doc_id: row
        for row in queries.quality_scores(spark, medium_folder).collect()
    }
    labels = read_rows(medium_folder, "labels")
    held_out = [row for row in labels if scores_by_id[row["doc_id"]].held_out]
    for label in (0, 1):
        predictions = [
            scores_by_id[row["doc_id"]].predicted
            for row in held_out
            if row["quality"] == label
        ]
        assert predictions.count(label) / len(predictions) >= 0.85

    for row in held_out:
        row["quality"] ^= 1
    masked_rows = [
        row | {"lang": None, "source": "elsewhere"} for row in read_rows(medium_folder)
    ]
    mislabelled_folder = write_corpus(tmp_path, masked_rows, labels)
    assert collect_sorted_rows(
        queries.quality_scores(spark, mislabelled_folder)
    ) == sorted(scores_by_id.values())


def test_handles_edge_case_documents_and_labels(spark, odd_docs, odd_corpus, odd_rows):
    metadata = [F.col("lang"), F.col("source")]
    model = quality.fit_quality_model(
        odd_docs, corpus.labels(spark, odd_corpus, "quality"), metadata
    )
    scores = collect_sorted_rows(quality.score_quality(odd_docs, model, metadata))
    assert len(scores) == len(odd_rows)
    assert all(0 <= score <= 1 for _, score in scores)
    assert dict(scores)[0] == dict(scores)[1]


def test_scores_default_to_half_without_labels(spark, odd_docs, empty_corpus):
    model = quality.fit_quality_model(odd_docs, make_labels_df(spark, []))
    assert set(
        collect_sorted_rows(quality.score_quality(odd_docs, model), "score")
    ) == {(0.5,)}
    assert collect_sorted_rows(queries.quality_scores(spark, empty_corpus)) == []
