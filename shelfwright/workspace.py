"""Persist intermediate results so that they survive executor loss, and run Spark jobs concurrently."""

from __future__ import annotations

import atexit
import re
import shutil
import tempfile
import uuid
from collections.abc import Callable, Iterable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from shelfwright.files import HadoopPath

CHECKPOINT_SETTING = "spark.checkpoint.dir"
_SINGLE_MACHINE = re.compile(r"local(-cluster)?(\[.*\])?")
_MAX_BUCKETS = 100_000
_Item = TypeVar("_Item")
_Result = TypeVar("_Result")


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Return the configured checkpoint directory, setting it on the SparkContext if needed.

    Only a local session may leave it unset, in which case a temporary directory is used and removed on exit.
    """
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if not checkpoint_dir:
        if not _SINGLE_MACHINE.fullmatch(sc.master):
            raise RuntimeError(
                f"set {CHECKPOINT_SETTING} to a folder that every executor can reach"
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="shelfwright-")
        atexit.register(shutil.rmtree, checkpoint_dir, ignore_errors=True)
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir


def new_scratch_path(spark: SparkSession) -> str:
    """Return a unique path under the checkpoint directory, for a job with no explicit target."""
    return f"{get_checkpoint_dir(spark).rstrip('/')}/run-{uuid.uuid4().hex}"


def checkpoint_dataframe(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``rows`` to the checkpoint directory, truncating the lineage."""
    get_checkpoint_dir(rows.sparkSession)
    return rows.checkpoint()


def materialize(rows: DataFrame) -> DataFrame:
    """Write ``rows`` as Parquet under the checkpoint directory and read them back.

    Unlike a checkpoint, the result is compressed, supports column pruning and has a known size. Iterative
    joins need that size: a checkpoint keeps an estimate whose digit count multiplies with each iteration.
    """
    spark = rows.sparkSession
    path = new_scratch_path(spark)
    rows.write.parquet(path, compression="zstd")
    return spark.read.schema(rows.schema).parquet(path)


def materialize_bucketed(rows: DataFrame, key: str) -> DataFrame:
    """Like ``materialize``, but bucket by ``key`` so that a later join on it shuffles only the other side.

    The write does not shuffle, so each task should hold only a few distinct values of the key.
    """
    spark = rows.sparkSession
    table_name = f"scratch_{uuid.uuid4().hex}"
    writer = rows.write.bucketBy(min(get_shuffle_partitions(spark), _MAX_BUCKETS), key)
    writer.saveAsTable(
        table_name, format="parquet", path=new_scratch_path(spark), compression="zstd"
    )
    bucketed_df = spark.table(table_name)
    # Drop the table to keep the catalog clean. The files and their bucketing remain usable.
    spark.sql(f"DROP TABLE {table_name}")
    return bucketed_df


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


@contextmanager
def set_aside(rows: DataFrame) -> Iterator[DataFrame]:
    """Materialize ``rows`` under the checkpoint directory and delete the files when the block exits.

    Unlike a checkpoint, this leaves no files behind, however many batches a stream runs. The planner also
    knows its size, so it can broadcast a small set of keys instead of shuffling the table they are joined to.
    """
    spark = rows.sparkSession
    path = HadoopPath(spark, new_scratch_path(spark))
    try:
        rows.write.parquet(str(path), compression="zstd")
        yield spark.read.schema(rows.schema).parquet(str(path))
    finally:
        path.discard()


@contextmanager
def cached(*frames: DataFrame) -> Iterator[None]:
    """Cache DataFrames until the block exits. Lineage is preserved, so lost partitions are recomputed."""
    for df in frames:
        df.persist()
    try:
        yield
    finally:
        for df in reversed(frames):
            df.unpersist()


def map_concurrently(
    spark: SparkSession, func: Callable[[_Item], _Result], items: Iterable[_Item]
) -> list[_Result]:
    """Apply ``func`` to each item concurrently, for independent Spark actions in the caller's job group."""
    with ThreadPoolExecutor() as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(func), item) for item in items
        ]
    return [future.result() for future in futures]
