"""Tests for ordinal toxicity grading on held-out documents. The insults are synthetic tokens."""

from __future__ import annotations

import numpy as np
import pytest

from shelfwright.llm import corpus, queries, toxicity
from tests.llm.corpora import (
    document,
    make_documents_df,
    make_labels_df,
    make_documents,
    prose,
    read_rows,
    with_conflicting_columns,
)
from tests.support import collect_sorted_rows

INSULTS = ["", "zwurst", "vrysty vrystier", "xuxqy xuxqy xuxqs"]
TEXTS = [f"{prose(doc_id, 40)} {INSULTS[doc_id % 4]}" for doc_id in range(500)]


@pytest.fixture(scope="module")
def model(spark) -> toxicity.ToxicityModel:
    labels_df = make_labels_df(spark, [(doc_id, doc_id % 4) for doc_id in range(400)])
    return toxicity.fit_from_ordinal_labels(
        make_documents_df(spark, make_documents(TEXTS)), labels_df
    )


def test_predicts_held_out_grades_with_increasing_thresholds(spark, model):
    assert len(model.thresholds) == 3 and (np.diff(model.thresholds) > 0).all()
    for row in toxicity.grade_toxicity(
        make_documents_df(spark, make_documents(TEXTS)[400:]), model
    ).collect():
        assert (row.grade, row.toxic) == (row.doc_id % 4, row.doc_id % 4 > 0)
        assert row.severity == pytest.approx(row.grade, abs=0.1)


def test_long_document_is_toxic_only_when_it_contains_insults(model):
    long_text = prose(0, 300_000)
    assert model.predict(long_text)[1] == 0
    assert model.predict(f"{long_text} VRYSTIEST, Vrysty!")[1] > 0


def test_binary_labels_are_converted_to_grades_by_insult_count(spark):
    insult_counts = [0, 1, 0, 4, 0, 16] * 60
    docs_df = make_documents_df(
        spark,
        make_documents(
            prose(seed, 40) + " zwurst" * count
            for seed, count in enumerate(insult_counts)
        ),
    )
    model = toxicity.fit_from_binary_labels(
        docs_df,
        make_labels_df(spark, enumerate(min(count, 1) for count in insult_counts)),
    )
    assert [model.predict("zwurst " * count)[1] for count in (0, 1, 4, 16)] == [
        0,
        1,
        2,
        3,
    ]


def test_recall_and_false_positive_rate_on_held_out_corpus(spark, large_folder):
    docs_df = corpus.documents(spark, large_folder)
    model = toxicity.fit_from_binary_labels(
        docs_df, corpus.labels(spark, large_folder, "toxic").filter("doc_id % 4 != 0")
    )
    predictions = dict(
        collect_sorted_rows(toxicity.grade_toxicity(docs_df, model), "doc_id", "toxic")
    )
    held_out = [
        row for row in read_rows(large_folder, "labels") if row["doc_id"] % 4 == 0
    ]
    # Exclude low-quality documents from recall: some are labelled toxic but no longer contain an insult.
    assert (
        np.mean(
            [
                predictions[row["doc_id"]]
                for row in held_out
                if row["toxic"] and row["quality"]
            ]
        )
        >= 0.95
    )
    assert (
        np.mean([predictions[row["doc_id"]] for row in held_out if not row["toxic"]])
        <= 0.01
    )


def test_removes_toxic_document_and_preserves_edge_case_documents(
    spark, odd_docs, model
):
    docs_df = odd_docs.union(
        with_conflicting_columns(make_documents_df(spark, [document(None, TEXTS[3])]))
    )
    assert collect_sorted_rows(
        toxicity.remove_toxic_documents(docs_df, model)
    ) == collect_sorted_rows(odd_docs)


def test_handles_edge_case_labels_and_empty_corpus(
    spark, odd_docs, odd_rows, odd_corpus, empty_corpus
):
    assert collect_sorted_rows(queries.toxicity_grades(spark, odd_corpus), "toxic") == [
        (False,)
    ] * len(odd_rows)
    assert toxicity.fit_from_binary_labels(
        odd_docs, make_labels_df(spark, [(3, 0)])
    ).predict("zwurst") == (0, 0, 0)
    assert collect_sorted_rows(queries.toxicity_grades(spark, empty_corpus)) == []
