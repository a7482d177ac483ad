"""Spark configuration tuned for the jobs. It affects query plans and performance, never results.

Jobs never modify the caller's session. They plan their work in a separate one from ``create_sized_session``.
"""

from __future__ import annotations

import math
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

# These only take effect when a session starts.
STARTUP_CONFIG = {
    "spark.ui.enabled": "false",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # One report generates more classes than the default cache holds, and each is slow until JIT-compiled.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Recording the Python call site of every column expression triples the time to build a plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

_BROADCAST_THRESHOLD_KEY = "spark.sql.autoBroadcastJoinThreshold"
_AQE_BROADCAST_THRESHOLD_KEY = "spark.sql.adaptive.autoBroadcastJoinThreshold"
_INITIAL_PARTITIONS_KEY = "spark.sql.adaptive.coalescePartitions.initialPartitionNum"
_SOURCE_BYTES_KEY = "spark.shelfwright.sourceBytes"
# The Parquet size of about a million rows of these tables, which a task can sort or group in memory.
TASK_BYTES = 8 * 2**20
_SMALL_SOURCE_BYTES = 4 * TASK_BYTES
TUNING_CONFIG = {
    # Parquet compresses these tables up to 100x, so only very small ones are safe to broadcast by file size.
    # For larger inputs, AQE picks a broadcast or hash join from the shuffle size, falling back to sort-merge.
    _BROADCAST_THRESHOLD_KEY: "256KB",
    _AQE_BROADCAST_THRESHOLD_KEY: "4MB",
    "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "64MB",
    # Split skewed join keys even if the next step then needs an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Daily stock is partitioned by variant. Avoid reshuffling it for joins on variant plus other keys.
    "spark.sql.requireAllClusterKeysForCoPartition": "false",
    # Rows compress to a few bytes and are later exploded by day, so even small partitions are expensive.
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "64KB",
    # For the same reason, a row group justifies its own task well below Spark's default of 4 MB.
    "spark.sql.files.openCostInBytes": "512KB",
    # Spark's defaults would give one task twenty million rows from a file, or several million from a shuffle.
    "spark.sql.files.maxPartitionBytes": str(TASK_BYTES),
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "24MB",
    # Listing a few months of daily partitions is faster on the driver than in a separate job.
    "spark.sql.sources.parallelPartitionDiscovery.threshold": "128",
}


def apply_tuning_defaults(spark: SparkSession) -> SparkSession:
    """Apply the ``TUNING_CONFIG`` settings that are not already set on the session."""
    overridden_keys = {
        key for key in TUNING_CONFIG if spark.conf.get(key, None) is not None
    }
    if _BROADCAST_THRESHOLD_KEY in overridden_keys:
        # AQE falls back to this threshold unless its own is set.
        overridden_keys.add(_AQE_BROADCAST_THRESHOLD_KEY)
    for key in TUNING_CONFIG.keys() - overridden_keys:
        spark.conf.set(key, TUNING_CONFIG[key])
    return spark


def create_sized_session(spark: SparkSession, source_bytes: int) -> SparkSession:
    """Return a tuned session with the config of ``spark`` and shuffle partitions scaled to the source size.

    It shares the cluster, the caches and the catalog with ``spark``, but not its temporary views.
    """
    parent_conf = spark.conf.getAll
    if parent_conf.get(_SOURCE_BYTES_KEY) == str(source_bytes):
        return spark
    session = spark.newSession()
    for key, value in parent_conf.items() - session.conf.getAll.items():
        session.conf.set(key, value)
    min_partitions = int(
        parent_conf.get(_INITIAL_PARTITIONS_KEY)
        or spark.conf.get("spark.sql.shuffle.partitions")
    )
    session.conf.set(
        _INITIAL_PARTITIONS_KEY,
        str(max(min_partitions, math.ceil(source_bytes / TASK_BYTES))),
    )
    session.conf.set(_SOURCE_BYTES_KEY, str(source_bytes))
    return apply_tuning_defaults(session)


def repartition_for_expansion(df: DataFrame, key: str) -> DataFrame:
    """Repartition by ``key`` before a step that greatly increases row count or row width.

    AQE coalesces partitions by shuffle size, which does not reflect that expansion. For large sources,
    an explicit partition count prevents coalescing, so the data per task stays constant as sources grow.
    """
    conf = df.sparkSession.conf
    if int(conf.get(_SOURCE_BYTES_KEY, "0")) <= _SMALL_SOURCE_BYTES:
        return df.repartition(key)
    return df.repartition(int(conf.get(_INITIAL_PARTITIONS_KEY)), key)


def estimate_write_tasks(spark: SparkSession) -> int:
    """Estimate the number of tasks needed to write a report over all sources without a shuffle.

    Uses the source size recorded by ``create_sized_session``. Returns 0 if that size is unknown, or so small
    that a shuffle is cheaper than writing extra files.
    """
    source_bytes = int(spark.conf.get(_SOURCE_BYTES_KEY, "0"))
    if source_bytes <= _SMALL_SOURCE_BYTES:
        return 0
    target_tasks = max(
        spark.sparkContext.defaultParallelism, math.ceil(source_bytes / TASK_BYTES)
    )
    num_partitions = int(spark.conf.get(_INITIAL_PARTITIONS_KEY))
    # Distribute partitions evenly across tasks.
    return math.ceil(num_partitions / max(num_partitions // target_tasks, 1))


def build_session(
    master: str | None = None, config: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session. ``master`` defaults to the one passed to ``spark-submit``."""
    builder = SparkSession.builder.appName("shelfwright").config(
        map={**STARTUP_CONFIG, **(config or {})}
    )
    return apply_tuning_defaults(
        (builder.master(master) if master else builder).getOrCreate()
    )
