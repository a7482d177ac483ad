"""Exact deduplication using Golomb-coded fingerprints (Sanders, Schlag and Müller, IEEE BigData 2013).

Most documents are unique, so the algorithm identifies them without shuffling their text:

1. Each partition sorts short hashes of its texts and sends them to the owner of each hash range,
   compressed to a few bytes per document. It retains the mapping from hashes to documents.
2. Each owner replies to every message with a bitmap of the hashes that also occur in another message.
3. The bitmaps are matched against the retained mappings to identify duplicate candidates.
4. Only candidates are shuffled with their text and grouped by exact byte content.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfwright.llm import golomb
from shelfwright.llm.bloom import MAX_BROADCAST_BYTES, build_membership_predicate
from shelfwright.llm.survivors import select_retained_rows
from shelfwright.llm.texts import ASCII_WHITESPACE, row_key, text_or_empty
from shelfwright.operators.joins import aggregate_for_skew_join
from shelfwright.workspace import set_aside, materialize, materialize_bucketed

SPARSENESS = 1024
HASHES_PER_OWNER = 1 << 21
HASHES_PER_SORT = 1 << 18
_MESSAGE_SCHEMA = (
    "serial int, owner int, payload binary, holders array<long>, repeats array<long>"
)
_REPLY_SCHEMA = "sender int, serial int, bitmap binary"


def find_exact_duplicates(
    docs: DataFrame,
    sparseness: float = SPARSENESS,
    filter_bytes: int = MAX_BROADCAST_BYTES,
) -> DataFrame:
    """Group documents whose texts are identical after removing all ASCII whitespace.

    Returns one row per input row: ``doc_id``, ``keep_id`` (of the retained row), ``group_size``, ``kept``
    and ``text_sha256`` (of the normalised text). The row with the most code points in its original text
    is retained, with ties broken by the smallest id.

    About one in ``sparseness`` unique texts is a false-positive candidate. Candidates are selected in a second
    scan using a broadcast filter of at most ``filter_bytes``. Neither parameter affects the result.

    Null texts are treated as empty and match all blank texts. Null ids rank last in ties. Duplicate rows each
    count toward ``group_size``, and all rows with the retained id are marked ``kept``. Texts are compared
    without truncation. Empty input produces an empty result.
    """
    unique_df, candidates_df = _split_unique_and_candidates(
        docs, sparseness, filter_bytes
    )
    singleton_exprs = [
        "at.doc_id",
        "at.doc_id AS keep_id",
        "1L AS group_size",
        "true AS kept",
        "text_sha256",
    ]
    return unique_df.selectExpr(*singleton_exprs).unionByName(
        _verify_candidates(candidates_df)
    )


def remove_exact_duplicates(
    docs: DataFrame,
    sparseness: float = SPARSENESS,
    filter_bytes: int = MAX_BROADCAST_BYTES,
) -> DataFrame:
    """Deduplicate ``docs``, returning the retained row of each ``find_exact_duplicates`` group once, unchanged."""
    unique_df, candidates_df = _split_unique_and_candidates(
        docs, sparseness, filter_bytes
    )
    unique_keys = unique_df.select("at")
    best_keys = candidates_df.groupBy("content").agg(_winner().alias("at"))
    all_keys = unique_keys.union(candidates_df.select("at"))
    retained_keys = unique_keys.union(best_keys.select("at"))
    return select_retained_rows(docs, all_keys, retained_keys, filter_bytes)


def find_duplicate_candidates(digests: DataFrame, sparseness: float) -> DataFrame:
    """Return, as column ``hash``, each ``holder`` whose ``text_sha256`` has the same short hash as another row's."""
    row_count = digests.count()
    num_owners = max(
        digests.sparkSession.sparkContext.defaultParallelism,
        row_count // HASHES_PER_OWNER + 1,
    )
    hash_ranges = _HashRanges(
        num_owners, width=int(row_count * sparseness / num_owners) + 1
    )
    messages = digests.select(
        "holder", F.xxhash64("text_sha256").alias("hash")
    ).mapInArrow(hash_ranges.messages, _MESSAGE_SCHEMA)
    # Materialize the messages so they stay consistent with the reply bitmaps if tasks are retried.
    sent = materialize_bucketed(
        messages.withColumn("sender", F.spark_partition_id()), "sender"
    )
    received = sent.select("owner", "sender", "serial", "payload")
    replies = received.groupBy("owner").applyInArrow(_build_replies, _REPLY_SCHEMA)
    messages_by_sender = sent.select("sender", "serial", "holders", "repeats").groupBy(
        "sender"
    )
    return messages_by_sender.cogroup(replies.groupBy("sender")).applyInArrow(
        _resolve_candidates, "hash long"
    )


def _split_unique_and_candidates(
    docs: DataFrame, sparseness: float, filter_bytes: int
) -> tuple[DataFrame, DataFrame]:
    """Return the digests of rows known to be unique and the normalised texts of the remaining candidates."""
    normalised_df = docs.select(
        row_key().alias("at"),
        F.length(text_or_empty()).alias("length"),
        F.regexp_replace(text_or_empty(), f"[{ASCII_WHITESPACE}]+", "")
        .cast("binary")
        .alias("content"),
    )
    digests = materialize(
        normalised_df.select("at", F.sha2("content", 256).alias("text_sha256"))
    )
    row_hash = F.xxhash64("at")
    with set_aside(
        find_duplicate_candidates(digests.withColumn("holder", row_hash), sparseness)
    ) as candidate_hashes:
        is_candidate = build_membership_predicate(candidate_hashes, filter_bytes)(
            row_hash
        )
    return digests.filter(~is_candidate), materialize(
        normalised_df.filter(is_candidate)
    )


@dataclass(frozen=True)
class _HashRanges:
    """Partitions the hash space ``[0, owners * width)`` into one contiguous range of size ``width`` per owner."""

    owners: int
    width: int

    def messages(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Yield a partition's messages, deduplicating the hashes in each to avoid skew from hot keys."""
        serial = 0
        for table in _coalesce_batches(batches, HASHES_PER_SORT):
            hashes = table["hash"].to_numpy() % (self.owners * self.width)
            order = np.argsort(hashes)
            hashes = hashes[order]
            holders = table["holder"].to_numpy()[order]
            owners, starts = np.unique(hashes // self.width, return_index=True)
            shards = zip(
                np.split(hashes % self.width, starts[1:]), np.split(holders, starts[1:])
            )
            payloads, first_holders, duplicate_holders = zip(
                *(_encode_message(*shard) for shard in shards)
            )
            yield pa.record_batch(
                {
                    "serial": np.arange(serial, serial + len(owners), dtype=np.int32),
                    "owner": owners.astype(np.int32),
                    "payload": pa.array(payloads, pa.binary()),
                    "holders": pa.array(first_holders, pa.list_(pa.int64())),
                    "repeats": pa.array(duplicate_holders, pa.list_(pa.int64())),
                }
            )
            serial += len(owners)


def _coalesce_batches(
    batches: Iterator[pa.RecordBatch], rows: int
) -> Iterator[pa.Table]:
    """Combine batches into tables of about ``rows`` rows. Longer sorted runs have smaller gaps to encode."""
    buffer, row_count = [], 0
    for batch in batches:
        buffer.append(batch)
        row_count += batch.num_rows
        if row_count >= rows:
            yield pa.Table.from_batches(buffer)
            buffer, row_count = [], 0
    if row_count:
        yield pa.Table.from_batches(buffer)


def _encode_message(
    hashes: np.ndarray, holders: np.ndarray
) -> tuple[bytes, np.ndarray, np.ndarray]:
    """Given sorted hashes, return the encoded distinct values, their first holders and all holders of duplicates."""
    distinct, first_indices, counts = np.unique(
        hashes, return_index=True, return_counts=True
    )
    return (
        golomb.encode(distinct),
        holders[first_indices],
        holders[np.repeat(counts > 1, counts)],
    )


def _build_replies(messages: pa.Table) -> pa.Table:
    """Build a bitmap for each message, flagging the hashes that the owner received more than once."""
    runs = [golomb.decode(payload) for payload in messages["payload"].to_pylist()]
    _, inverse, counts = np.unique(
        np.concatenate(runs), return_inverse=True, return_counts=True
    )
    duplicate_masks = np.split(
        counts[inverse] > 1, np.cumsum([len(run) for run in runs])[:-1]
    )
    bitmaps = pa.array(
        [np.packbits(mask).tobytes() for mask in duplicate_masks], pa.binary()
    )
    return messages.select(["sender", "serial"]).append_column("bitmap", bitmaps)


def _resolve_candidates(sent: pa.Table, replies: pa.Table) -> pa.Table:
    """Return a sender's holders (row key hashes) flagged by a reply bitmap or by local duplicate detection."""
    sent = sent.sort_by("serial")
    replies = replies.sort_by("serial")
    candidates = [sent["repeats"].combine_chunks().flatten().to_numpy()]
    for holders, bitmap in zip(
        sent["holders"], replies["bitmap"].to_pylist(), strict=True
    ):
        is_candidate = np.unpackbits(
            np.frombuffer(bitmap, np.uint8), count=len(holders)
        ).astype(bool)
        candidates.append(holders.values.to_numpy()[is_candidate])
    return pa.table({"hash": np.unique(np.concatenate(candidates))})


def _verify_candidates(candidates_df: DataFrame) -> DataFrame:
    """Group candidates by byte content, using map-side aggregation and a join that can split skewed partitions."""
    aggs = _winner()["doc_id"].alias("keep_id"), F.count("*").alias("group_size")
    members = candidates_df.select("at.doc_id", "content")
    return members.join(
        aggregate_for_skew_join(candidates_df, ["content"], *aggs), "content"
    ).select(
        "doc_id",
        "keep_id",
        "group_size",
        F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"),
        F.sha2("content", 256).alias("text_sha256"),
    )


def _winner() -> Column:
    """Select the key of the row to retain in a group: longest original text first, then smallest id."""
    return F.min(F.struct(-F.col("length"), F.isnull("at.doc_id"), "at"))["at"]
