"""Tests for invertible fingerprints, using Python set differences as the reference."""

from __future__ import annotations

import random

import pytest
import xxhash
from pyspark.sql import functions as F

from shelfwright.llm.fingerprints import (
    DEFAULT_WIDTH,
    compare_versions,
    fingerprint,
    diff_fingerprints,
)
from tests.llm.corpora import FOOTER, document, make_documents_df
from tests.support import collect_sorted_rows, initial_plan


def digests(text: str | None) -> set[int]:
    lines = {line.strip() for line in (text or "").encode().split(b"\n")} - {b""}
    return {xxhash.xxh64_intdigest(line, 42) >> 1 for line in lines}


def make_paragraphs(*numbers: int) -> str:
    return "\n".join(f"paragraph {number}" for number in numbers)


def versions(spark, pairs: list[tuple[str | None, str | None]]):
    """Build documents with the old version in ``text`` and the new version in ``other``."""
    rows = [
        document(doc_id, old, source=new) for doc_id, (old, new) in enumerate(pairs)
    ]
    return make_documents_df(spark, rows).withColumnRenamed("source", "other")


def assert_change(change, old: str | None, new: str | None) -> None:
    old, new = digests(old), digests(new)
    assert (change.removed, change.added) == (sorted(old - new), sorted(new - old))
    assert change.likeness == pytest.approx(
        len(old & new) / len(old | new) if old | new else 1
    )


def test_peeling_recovers_all_differences_and_increases_width_on_failure(spark):
    rng = random.Random(0)
    pairs = [
        [make_paragraphs(*rng.sample(range(n), rng.randint(0, n))) for _ in "ab"]
        for n in range(200)
    ]
    results = compare_versions(
        versions(spark, pairs), {"other": F.col("other")}
    ).collect()
    for row in results:
        assert_change(row.other, row.document.text, row.document.other)
    assert {row.other.width for row in results} >= {DEFAULT_WIDTH, 4 * DEFAULT_WIDTH}


def test_shared_paragraphs_do_not_increase_width(spark):
    docs = versions(
        spark, [(make_paragraphs(*range(5000)), make_paragraphs(*range(2, 5003)))]
    )
    change = compare_versions(docs, {"other": F.col("other")}).first().other
    assert (len(change.removed), len(change.added), change.width) == (
        2,
        3,
        DEFAULT_WIDTH,
    )
    assert len(change.fingerprint.split()) == 1 + 3 * DEFAULT_WIDTH


def test_diffs_stored_fingerprints_without_source_text(spark):
    truncated_pairs = [
        (make_paragraphs(*range(300)), make_paragraphs(*range(stop)))
        for stop in (298, 100)
    ]
    docs = versions(spark, [*truncated_pairs, ("", None)])

    def collect_diffs(old_width: int, new_width: int) -> list:
        fingerprinted = docs.withColumns(
            {"a": fingerprint("text", old_width), "b": fingerprint("other", new_width)}
        )
        return [
            row[1]
            for row in sorted(
                fingerprinted.select("doc_id", diff_fingerprints("a", "b")).collect()
            )
        ]

    small_diff, large_diff, empty_diff = collect_diffs(DEFAULT_WIDTH, DEFAULT_WIDTH)
    assert (small_diff.complete, set(small_diff.removed), small_diff.added) == (
        True,
        digests(make_paragraphs(298, 299)),
        [],
    )
    assert (large_diff.complete, empty_diff.complete, empty_diff.removed) == (
        False,
        True,
        [],
    )
    assert set(collect_diffs(128, 128)[1].removed) == digests(
        make_paragraphs(*range(100, 300))
    )
    assert collect_diffs(DEFAULT_WIDTH, 128) == [None] * 3


def test_handles_edge_case_documents(odd_docs, odd_rows):
    other_versions = {
        "same": F.col("text"),
        "footer": F.lit(FOOTER),
        "nothing": F.lit(None),
    }
    results = compare_versions(odd_docs, other_versions).collect()
    assert len(results) == len(odd_rows)
    for row in results:
        assert (row.same.fingerprint, row.same.likeness) == (row.fingerprint, 1)
        assert_change(row.footer, row.document.text, FOOTER)
        assert_change(row.nothing, row.document.text, None)


def test_plan_has_no_python_udfs_or_shuffles(no_docs):
    comparison = compare_versions(no_docs, {"upper": F.upper("text")})
    assert collect_sorted_rows(comparison) == []
    assert not any(
        operator in initial_plan(comparison)
        for operator in ("Python", "Arrow", "Exchange")
    )
