"""Fixtures for the edge-case and empty corpora, as DataFrames and Parquet folders."""

from __future__ import annotations

import pytest
from pyspark.sql import DataFrame, SparkSession

from shelfwright.llm import corpus
from tests.llm.corpora import (
    make_edge_case_documents,
    with_conflicting_columns,
    write_corpus,
)


@pytest.fixture(scope="session")
def odd_rows() -> list[dict]:
    return make_edge_case_documents()


@pytest.fixture(scope="session")
def odd_corpus(tmp_path_factory: pytest.TempPathFactory, odd_rows: list[dict]) -> str:
    label_rows = [
        (0, 0, 0),
        (4, None, 0),
        (7, 1, None),
        (7, 0, 0),
        (None, 1, 1),
        (11, 0, 1),
    ] + [(3, 1, 0)] * 2
    labels = [dict(zip(("doc_id", "quality", "toxic"), row)) for row in label_rows]
    return write_corpus(tmp_path_factory.mktemp("odd-corpus"), odd_rows, labels)


@pytest.fixture(scope="session")
def empty_corpus(tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_corpus(tmp_path_factory.mktemp("empty-corpus"), [])


@pytest.fixture(scope="session")
def odd_docs(spark: SparkSession, odd_corpus: str) -> DataFrame:
    return with_conflicting_columns(corpus.documents(spark, odd_corpus).repartition(3))


@pytest.fixture(scope="session")
def no_docs(spark: SparkSession, empty_corpus: str) -> DataFrame:
    return corpus.documents(spark, empty_corpus)


@pytest.fixture(scope="session")
def large_folder(data_folder: str) -> str:
    return f"{data_folder}/sf0.1"
