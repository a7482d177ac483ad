"""Tests for line-level deduplication across documents."""

from __future__ import annotations

import pytest

from shelfwright.llm import lines, queries
from shelfwright.llm.lines import LineDedupConfig
from tests.llm.corpora import (
    FOOTER,
    run_reference_sql,
    make_documents_df,
    make_documents,
    prose,
)
from tests.support import assert_same_rows, collect_sorted_rows


@pytest.mark.parametrize("folder", ["medium_folder", "odd_corpus", "empty_corpus"])
def test_report_matches_reference_sql(spark, request, folder):
    folder = request.getfixturevalue(folder)
    expected = run_reference_sql(folder, "repeated_line_counts")
    assert_same_rows(queries.repeated_line_counts(spark, folder), expected)


def test_removes_only_long_lines_shared_by_at_least_three_documents(spark):
    short_line = "é" * 19
    infrequent_line = "a line that only two documents have"
    texts = [
        f"{FOOTER}\n{short_line}\n{infrequent_line}\n{infrequent_line}\n{FOOTER}",
        f"\t{FOOTER.upper()} \r\n{short_line}\n{infrequent_line}",
        FOOTER,
        f"{FOOTER}\n{short_line}\n{FOOTER}\n",
        None,
    ]
    assert collect_sorted_rows(
        lines.deduplicate_lines(make_documents_df(spark, make_documents(texts)))
    ) == [
        (0, f"{short_line}\n{infrequent_line}\n{infrequent_line}", 5, 2),
        (1, f"{short_line}\n{infrequent_line}", 3, 1),
        (2, "", 1, 1),
        (3, texts[3], 4, 0),
        (4, None, 1, 0),
    ]


def test_oldest_first_keeps_earliest_occurrence_with_saturated_bloom_filters(spark):
    docs = make_documents_df(
        spark,
        make_documents(
            f"{prose(seed, 10)}\n{prose(1000 + seed // 3, 10)}" for seed in range(300)
        ),
    )
    actual = lines.deduplicate_lines(
        docs, LineDedupConfig(newest_first=False, filter_bytes=1)
    )
    assert collect_sorted_rows(actual, "doc_id", "n_dropped") == [
        (doc_id, int(doc_id % 3 > 0)) for doc_id in range(300)
    ]


def test_candidates_include_all_repeated_lines_and_few_false_positives(spark):
    docs = make_documents_df(
        spark, make_documents(f"{prose(seed, 10)}\n{FOOTER}" for seed in range(2000))
    )
    keys = [
        row.key for row in lines.find_candidate_lines(docs, LineDedupConfig()).collect()
    ]
    assert keys.count(FOOTER.lower().encode()) == 2000
    assert len(keys) < 2100


def test_other_columns_pass_through(odd_docs):
    deduplicated = lines.remove_repeated_lines(odd_docs)
    assert deduplicated.dtypes == odd_docs.dtypes
    assert collect_sorted_rows(deduplicated.drop("text")) == collect_sorted_rows(
        odd_docs.drop("text")
    )
    assert [
        row.doc_id for row in deduplicated.collect() if FOOTER in (row.text or "")
    ] == [13]
