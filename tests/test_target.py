"""Test that publishing is atomic and affects only the specified partitions."""

from __future__ import annotations

from pathlib import Path

import pytest
from pyspark.errors import PySparkException

from shelfwright import Table, Target
from shelfwright.sinks import compaction
from shelfwright.sinks.merges import append_new_rows, lookup, upsert
from shelfwright.sinks.target import UnpublishedTableError
from tests.made_up import october
from tests.support import collect_sorted_rows, initial_plan

DAYS = Table("days", partition_by="day")
OTHER = Table.by_id("other", "value")


@pytest.fixture
def rows(spark):
    def make_df(*pairs):
        records = [(day and october(day), value) for day, value in pairs]
        return spark.createDataFrame(records, "day date, value long")

    return make_df


def list_data_files(target: Target) -> set[Path]:
    return set(Path(str(target.folder)).rglob("*.parquet"))


def test_new_version_is_visible_only_to_new_readers(target, rows):
    old_df = target.publish(DAYS, rows((1, 1), (2, 2)))
    target.publish(DAYS, rows((3, 3)))
    assert collect_sorted_rows(target.reopened().read(DAYS)) == [(october(3), 3)]
    assert collect_sorted_rows(old_df) == [(october(1), 1), (october(2), 2)]
    assert len(target.superseded()) == 1


def test_partial_overwrite_replaces_or_drops_only_specified_partitions(target, rows):
    target.publish(DAYS, rows((1, 1), (2, 2), (3, 3), (None, 4)))
    untouched_files = target.read(DAYS, {"2020-10-01"}).inputFiles()
    replaced_partitions = target.partitions_of(DAYS, rows((2, 0), (3, 0), (None, 0)))
    published_df = target.publish(DAYS, rows((2, 20)), replacing=replaced_partitions)
    assert collect_sorted_rows(published_df) == [(october(1), 1), (october(2), 20)]
    assert set(untouched_files) < set(published_df.inputFiles())
    assert {
        path.rpartition("day=")[2] for path in target.superseded()
    } == replaced_partitions


def test_readers_prune_partitions(target, rows):
    plan = initial_plan(
        target.publish(DAYS, rows((1, 1), (2, 2))).filter("day = DATE '2020-10-02'")
    )
    assert "2020-10-02" in plan.split("PartitionFilters:")[1].splitlines()[0]


def test_failed_transaction_rolls_back_and_leaves_no_files(target, rows):
    target.publish(DAYS, rows((1, 1)))
    original_files = list_data_files(target)
    with pytest.raises(PySparkException, match="DIVIDE_BY_ZERO"), target.publishing():
        target.write(DAYS, rows((1, 2)))
        target.progress["job"] = 1
        assert collect_sorted_rows(target.reopened().read(DAYS)) == [(october(1), 1)]
        target.write(OTHER, rows((1, 0)).selectExpr("1 div value AS value"))
    for reader in (target, target.reopened()):
        assert (
            collect_sorted_rows(reader.read(DAYS)),
            reader.progress,
            reader.table_names(),
        ) == ([(october(1), 1)], {}, ["days"])
    assert list_data_files(target) == original_files


def test_uncommitted_files_from_killed_job_are_not_visible(target, rows):
    rows((1, 1)).write.partitionBy("day").parquet(
        f"{target.folder}/days/_writes/write=killed"
    )
    with pytest.raises(UnpublishedTableError):
        target.reopened().read(DAYS)
    assert collect_sorted_rows(target.publish(DAYS, rows((1, 2)))) == [(october(1), 2)]
    assert target.superseded() == [f"{target.folder}/days/_writes/write=killed"]


def test_stale_writer_is_rejected(target, rows):
    stale_writer = target.reopened()
    target.publish(DAYS, rows((1, 1)))
    with pytest.raises(FileExistsError):
        stale_writer.publish(DAYS, rows((1, 2)))
    assert collect_sorted_rows(target.reopened().read(DAYS)) == [(october(1), 1)]


def test_partial_write_rejects_schema_mismatch(target, rows):
    target.publish(DAYS, rows((1, 1)))
    with pytest.raises(ValueError, match="holds"):
        target.publish(
            DAYS, rows((2, 2)).selectExpr("day", "string(value)"), replacing=()
        )


def test_empty_table_preserves_schema(target, rows):
    empty_df = target.publish(DAYS, rows())
    assert (empty_df.dtypes, empty_df.count()) == (
        [("day", "date"), ("value", "bigint")],
        0,
    )


def test_upsert_deletes_keys_without_replacement_rows(target, rows):
    target.publish(OTHER, rows((1, 1), (1, 2**40), (1, None), (1, -7)))
    with target.publishing():
        upsert(target, OTHER, rows((2, 1)), rows((1, 1), (1, None)).select("value"))
    assert collect_sorted_rows(target.read(OTHER)) == [
        (october(1), -7),
        (october(1), 2**40),
        (october(2), 1),
    ]


@pytest.mark.parametrize("table", [DAYS, Table("flat")], ids=lambda table: table.name)
def test_compaction_merges_appends_and_preserves_rows(target, rows, table, monkeypatch):
    monkeypatch.setattr(compaction, "MAX_FOLDERS", 2)
    for value in (1, 1, 2):
        with target.publishing():
            target.write(table, rows((1, value)), replacing=())
            compaction.compact(target, folds={})
    assert collect_sorted_rows(target.read(table), "value") == [(1,), (1,), (2,)]
    assert len(target.superseded()) == 3


def test_compaction_merges_small_appends_without_rewriting_large_files(
    spark, target, monkeypatch
):
    monkeypatch.setattr(compaction, "MAX_FOLDERS", 2)
    large_files = target.publish(
        table := Table("flat"), spark.range(1, 50_000)
    ).inputFiles()
    with target.publishing():
        for _ in range(2):
            target.write(table, spark.range(1), replacing=())
        compaction.compact(target, folds={table: lambda df: df.distinct()})
    assert target.read(table).count() == 50_000
    assert set(large_files) < set(target.read(table).inputFiles())


@pytest.mark.parametrize(
    "ids", ["id", "xxhash64(id)", "9223372036854775807 - id", "if(id % 3 = 0, 7, id)"]
)
def test_range_partitions_are_split_regardless_of_id_distribution(spark, target, ids):
    df = spark.range(100_000).selectExpr(f"{ids} AS value", "xxhash64(id) AS filling")
    with target.publishing():
        target.write(OTHER, df)
        compaction.compact(target, folds={})
    keys_df = df.filter("filling % 1000 = 0").select("value").distinct()
    assert len(target.partitions(OTHER)) >= 4
    assert collect_sorted_rows(lookup(target, OTHER, keys_df)) == collect_sorted_rows(
        df.join(keys_df, "value", "left_semi")
    )


def test_other_sessions_read_latest_committed_rows_by_table_name(spark, target, rows):
    def read_from_new_session() -> list[tuple]:
        return collect_sorted_rows(spark.newSession().sql("SELECT * FROM shown.days"))

    target.expose("shown", [DAYS])
    target.publish(DAYS, rows())
    assert read_from_new_session() == []
    target.publish(DAYS, rows((1, 0), (2, 0)))
    target.publish(DAYS, rows((1, 1), (1, 1), (2, 2), (None, 3)))
    with pytest.raises(InterruptedError), target.publishing():
        target.write(DAYS, rows((1, 9)))
        assert len(read_from_new_session()) == 4
        raise InterruptedError
    target.reopened().publish(DAYS, rows((2, 20)), replacing={"2020-10-02"})
    assert read_from_new_session() == [
        (None, 3),
        (october(1), 1),
        (october(1), 1),
        (october(2), 20),
    ]
    with pytest.raises(PySparkException, match="UNABLE_TO_INFER_SCHEMA"):
        spark.read.parquet(f"{target.folder}/days")


def test_append_new_rows_returns_only_inserted_rows(target, rows):
    with target.publishing():
        append_new_rows(target, {DAYS: rows((1, None), (1, None))})
        (inserted_df,) = append_new_rows(target, {DAYS: rows((1, None), (1, 2))})
    assert collect_sorted_rows(inserted_df) == [(october(1), 2)]
    assert collect_sorted_rows(target.read(DAYS)) == [
        (october(1), None),
        (october(1), 2),
    ]
