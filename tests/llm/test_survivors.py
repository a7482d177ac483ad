"""Tests for selecting exactly the rows retained by deduplication while minimising text shuffles."""

from __future__ import annotations

import re

import pytest
from pyspark.sql import functions as F

from shelfwright.llm import corpus, survivors
from shelfwright.llm.bloom import MAX_BROADCAST_BYTES
from shelfwright.llm.texts import row_key
from tests.support import collect_sorted_rows, initial_plan


@pytest.mark.parametrize("filter_bytes", [1, MAX_BROADCAST_BYTES])
def test_retained_rows_appear_once_regardless_of_bloom_filter_size(spark, filter_bytes):
    docs = spark.range(1500).selectExpr(
        "nullif(id % 1000, 0) AS doc_id", "string(id % 1000) AS text"
    )
    keys = docs.select(row_key().alias("at"))
    keep_condition = "coalesce(doc_id, 0) % 3 = 0"
    retained_keys = docs.filter(keep_condition).select(row_key().alias("at"))
    actual = survivors.select_retained_rows(docs, keys, retained_keys, filter_bytes)
    assert collect_sorted_rows(actual) == collect_sorted_rows(
        docs.filter(keep_condition).distinct()
    )


def test_most_retained_rows_stay_in_their_input_partition(spark):
    docs = spark.range(0, 4000, 1, 4).selectExpr("id AS doc_id", "string(id) AS text")
    keys = docs.select(row_key().alias("at"))
    retained = survivors.select_retained_rows(
        docs, keys, keys.filter("at.doc_id % 2 = 0")
    )
    doc_partitions = collect_sorted_rows(
        retained.withColumn("task", F.spark_partition_id()), "doc_id", "task"
    )
    assert len(doc_partitions) == 2000
    assert (
        sum(partition_id != doc_id // 1000 for doc_id, partition_id in doc_partitions)
        < 40
    )


def test_candidate_rows_are_shuffled_once_when_broadcast_is_disabled(
    spark, small_folder, monkeypatch
):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    monkeypatch.setattr(survivors, "broadcast_if_small", lambda df: df)
    docs = corpus.documents(session, small_folder)
    keys = docs.select(row_key().alias("at"))
    plan = initial_plan(
        survivors.select_retained_rows(docs, keys, keys.filter("at.doc_id % 2 = 0"))
    )
    assert len(re.findall(r"\) Exchange\nInput .*\brow#", plan)) == 1
