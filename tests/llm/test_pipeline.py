"""End-to-end tests that run the corpus pipeline stages in sequence. The toxic term is synthetic."""

from __future__ import annotations

from collections import Counter

import pytest

import corpus_pipeline
from shelfwright.llm import corpus
from shelfwright.workspace import materialize
from tests.llm.corpora import FOOTER, document, prose, write_corpus


def collect_stage_results(spark, docs, folder: str) -> list[list]:
    results, expected_dtypes = [], docs.dtypes
    for name, stage in corpus_pipeline.STAGES:
        assert (
            docs.dtypes == expected_dtypes
        ), f"{name} was given other columns than the documents have"
        docs = materialize(stage(spark, docs, folder))
        results.append(docs.collect())
    return results


def assert_round_trips(encoded: list, documents: list) -> None:
    id_to_token = {
        rank: token for token, rank in corpus.load_vocabulary().ranks.items()
    }
    decoded = Counter(
        (row.doc_id, b"".join(map(id_to_token.get, row.ids)).decode())
        for row in encoded
    )
    assert decoded == Counter((row.doc_id, row.text or "") for row in documents)
    assert all(row.round_trips for row in encoded)


def test_each_stage_produces_expected_output(spark, tmp_path):
    texts = {doc_id: f"{prose(doc_id, 50)}\n{FOOTER}" for doc_id in range(90)}
    texts |= {
        doc_id: f"{prose(doc_id, 50)} zwurst zwurst" for doc_id in range(100, 130)
    }
    # Document 202 duplicates document 0 only after boilerplate removal.
    texts |= {200: prose(200, 3000), 201: prose(200, 3000) + " end", 202: prose(0, 50)}
    rows = [
        document(doc_id, text, source="abc"[doc_id % 3])
        for doc_id, text in texts.items()
    ]
    labels = [{"doc_id": doc_id, "toxic": int(doc_id >= 100)} for doc_id in range(120)]
    folder = write_corpus(tmp_path, rows, labels)
    docs = corpus.documents(spark, folder)
    non_toxic, cleaned, deduplicated, mixed, encoded = collect_stage_results(
        spark, docs, folder
    )

    assert sorted(row.doc_id for row in non_toxic) == [*range(90), 200, 201, 202]
    assert len(cleaned) == len(non_toxic)
    assert [row.doc_id for row in cleaned if FOOTER in row.text] == [89]
    assert all(row.n_chars == len(row.text) for row in cleaned)
    assert sorted(row.doc_id for row in deduplicated) == [*range(90), 200]
    word_count = sum(len(row.text.split()) for row in mixed if row.source == "a")
    assert word_count == pytest.approx(3 * 30 * 50, abs=25)
    assert_round_trips(encoded, mixed)
    assert all(0 < row.n_tokens == len(row.ids) for row in encoded)


def test_all_stages_handle_edge_case_documents(spark, odd_docs, odd_rows, odd_corpus):
    non_toxic, cleaned, deduplicated, mixed, encoded = collect_stage_results(
        spark, odd_docs, odd_corpus
    )
    assert len(odd_rows) == len(non_toxic) == len(cleaned) > len(deduplicated)
    assert set(mixed) <= set(deduplicated)
    assert_round_trips(encoded, mixed)


def test_empty_corpus_produces_no_tokens(spark, empty_corpus):
    tokens = corpus_pipeline.run(spark, empty_corpus)
    assert (tokens.columns, tokens.count()) == (
        ["doc_id", "ids", "n_tokens", "round_trips"],
        0,
    )
