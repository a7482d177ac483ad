"""Incrementally update a table from streaming feeds.

Rows can arrive days late with no upper bound, so no watermark would let Spark's state store evict
anything. State is kept in the target's partitioned tables instead, and each batch reads only the
partitions it affects.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from datetime import datetime
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from shelfwright.files import HadoopPath
from shelfwright.plans.stages import Stages
from shelfwright.sinks.target import Target
from shelfwright.sources.shop import MONTHLY_BOUNDARIES, read_stream, table_path
from shelfwright.upkeep.job import Upkeep


def follow(
    job: Upkeep,
    streams: Mapping[str, DataFrame],
    stages_factory: Callable[[], Stages],
    target: Target,
    interval: str | None = None,
) -> StreamingQuery:
    """Start a streaming query that merges ``streams``, one per feed of the job, into the target.

    The batch ID is committed together with the batch's tables, so a restarted query skips a batch that
    was merged just before the failure.

    Args:
        stages_factory: Provides the non-streaming tables and the as-of time. Called for every batch so
            that a long-running query can pick up new catalog loads and an updated as-of time.
        interval: A trigger interval such as ``"5 minutes"``. If omitted, the query processes all
            available data and stops.
    """
    progress_key = f"{job.table.name} stream batch"

    def merge_batch(batch_df: DataFrame, batch_id: int) -> None:
        if target.progress.get(progress_key) != batch_id:
            incoming = {
                feed: batch_df.filter(F.isnotnull(feed)).select(f"{feed}.*")
                for feed in job.feeds
            }
            job.apply(
                target,
                stages_factory().with_sources(**incoming),
                {progress_key: batch_id},
            )

    # Wrap each feed in its own struct column so that one query with one checkpoint consumes all feeds.
    tagged_streams = [
        streams[feed].select(F.struct("*").alias(feed)) for feed in job.feeds
    ]
    combined = reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True),
        tagged_streams,
    )
    writer = combined.writeStream.foreachBatch(merge_batch)
    writer = (
        writer.trigger(processingTime=interval)
        if interval
        else writer.trigger(availableNow=True)
    )
    return writer.option(
        "checkpointLocation", f"{target.folder}/_checkpoints/{job.table.name}"
    ).start()


def replay(
    job: Upkeep,
    history: Stages,
    target: Target,
    boundaries: Sequence[datetime] = MONTHLY_BOUNDARIES,
) -> DataFrame:
    """Replay historical feeds through the streaming job in arrival order and return the final table.

    Each period is written to its own landing folder, and the query restarts from its checkpoint for each.
    Periods are written atomically and only once, so an interrupted replay is safe to rerun.
    """
    landing_dir = f"{target.folder}/_landing/{job.table.name}"
    for index, period in enumerate(history.sources.batches(boundaries)):
        for feed in job.feeds:
            period_dir = HadoopPath(
                target.spark, f"{table_path(landing_dir, feed)}/period-{index}"
            )
            if not period_dir.exists():
                with period_dir.drafted() as staging_dir:
                    period[feed].write.parquet(str(staging_dir))
        streams = {
            feed: read_stream(target.spark, landing_dir, feed) for feed in job.feeds
        }
        follow(job, streams, lambda: history, target).awaitTermination()
    return job.read(target)
