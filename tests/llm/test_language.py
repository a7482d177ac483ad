"""Tests for language identification, evaluated on held-out documents."""

from __future__ import annotations

import numpy as np
import pytest

from shelfwright.llm import language, queries
from shelfwright.llm.probabilities import fit_calibration, softmax
from shelfwright.llm.samples import sample_balanced_by_label
from tests.llm.corpora import (
    document,
    make_documents_df,
    make_labels_df,
    make_documents,
    prose,
    read_rows,
    write_corpus,
)
from tests.support import collect_sorted_rows

# Three synthetic languages, two of which share most of their letters.
ALPHABETS = {"aa": "abcdefgh", "bb": "cdefghij", "el": "αβγδεζηθ"}


@pytest.fixture(scope="module")
def model(spark) -> language.LanguageModel:
    rows = [
        document(doc_id, prose(doc_id, 40, ALPHABETS[lang]), lang)
        for doc_id, lang in enumerate([*ALPHABETS] * 60)
    ]
    return language.fit_language_model(make_documents_df(spark, rows))


def test_predicts_held_out_languages_without_label_leakage(
    spark, medium_folder, tmp_path
):
    rows = read_rows(medium_folder)
    predictions = {
        row.doc_id: row
        for row in queries.predicted_languages(spark, medium_folder).collect()
    }
    held_out = [row for row in rows if predictions[row["doc_id"]].held_out]
    accuracy = np.mean(
        [predictions[row["doc_id"]].lang_pred == row["lang"] for row in held_out]
    )
    assert 0.2 < len(held_out) / len(rows) < 0.3
    assert accuracy >= 0.97
    assert np.mean(
        [predictions[row["doc_id"]].score for row in held_out]
    ) == pytest.approx(accuracy, abs=0.03)

    for row in held_out:
        row.update(lang="xx", source="elsewhere")
    mislabelled_folder = write_corpus(tmp_path, rows[::-1])
    assert collect_sorted_rows(
        queries.predicted_languages(spark, mislabelled_folder)
    ) == sorted(predictions.values())


def test_prediction_does_not_truncate_long_text(model):
    text = prose(0, 2000, ALPHABETS["aa"]) + f" {prose(1, 5000, ALPHABETS['el'])}" * 100
    assert model.predict(text)[0] == "el"


def test_l1_penalty_produces_sparse_weights():
    idf = np.ones(1 << language.BUCKET_BITS, np.float32)
    texts = [
        prose(seed, 40, ALPHABETS[lang]) for seed, lang in enumerate(["aa", "bb"] * 50)
    ]
    examples = [(language.tf_idf(text, idf), i % 2) for i, text in enumerate(texts)]
    configs = language.LanguageTrainingConfig(l1=0), language.LanguageTrainingConfig(
        l1=0.1
    )
    dense, sparse = (language.fit_ftrl(examples, 2, config) for config in configs)
    assert len(sparse[1]) < len(dense[1]) / 2
    bucket_to_row, weights = sparse
    assert all(
        (values @ weights[bucket_to_row[buckets]]).argmax() == label
        for (buckets, values), label in examples
    )


def test_calibration_recovers_temperature_and_shift():
    rng = np.random.default_rng(0)
    logits = rng.normal(0, 6, (4000, 3))
    classes = np.array(
        [rng.choice(3, p=probs) for probs in softmax((logits + [2, 0, 0]) / 4)]
    )
    assert fit_calibration(logits, classes, shifts=[-2, 0, 2]) == pytest.approx(
        (4, 2), rel=0.16
    )


def test_sample_is_bounded_and_keeps_rare_labels(spark):
    docs = make_documents_df(spark, make_documents(["text"] * 1000) * 2)
    labels = [(doc_id, int(doc_id < 5)) for doc_id in range(1000)] * 2 + [
        (None, 1),
        (7, None),
    ]
    sample = sample_balanced_by_label(docs, make_labels_df(spark, labels), size=50)
    assert (
        collect_sorted_rows(sample, "label", "weight")
        == [(0, 995 / 45)] * 45 + [(1, 1.0)] * 5
    )


def test_handles_edge_case_documents(odd_docs, odd_rows):
    predictions = language.identify_languages(
        odd_docs, language.fit_language_model(odd_docs)
    ).collect()
    assert len(predictions) == len(odd_rows)
    assert {row.doc_id: row.score for row in predictions if row.lang_pred == "und"} == {
        0: 0,
        1: 0,
        2: 0,
        11: 0,
    }
    assert {row.lang_pred for row in predictions} == {"und", "en", "ja"}
    assert all(0 <= row.score <= 1 for row in predictions)


def test_training_and_prediction_handle_empty_input(spark, no_docs, model):
    assert collect_sorted_rows(language.identify_languages(no_docs, model)) == []
    assert language.fit_language_model(no_docs).predict("words") == ("und", 0)
