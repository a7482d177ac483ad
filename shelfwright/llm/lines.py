"""Remove boilerplate lines shared by many documents, such as menus, footers and cookie notices.

Two Bloom filters identify candidate lines. A line hash that is already in the seen-once filter is added to
the seen-twice filter. The seen-once filter must be sized for every line, so it is split into task-local
shards. The seen-twice filter contains only repeated hashes and is broadcast. Only lines that match it are
shuffled, in order to count them by exact text and choose the one document that retains them.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfwright.functions.arrays import indices, let
from shelfwright.llm.bloom import (
    MAX_BROADCAST_BYTES,
    BloomFilter,
    broadcast_bloom_filter,
    build_membership_predicate,
)
from shelfwright.llm.texts import each_bytes, row_key, text_or_empty
from shelfwright.operators.joins import aggregate_for_skew_join
from shelfwright.workspace import set_aside, materialize

HASHES_PER_SHARD = 1 << 24


@dataclass(frozen=True)
class LineDedupConfig:
    """Line deduplication settings. A line's key is its text trimmed of ASCII whitespace, with A-Z lowercased.

    If a key has at least ``min_length`` code points and occurs in at least ``min_documents`` documents, its
    lines are removed from all but one of them: the largest id if ``newest_first`` is set, otherwise the
    smallest. ``filter_bytes`` caps each broadcast filter's size; it affects performance but never the result.
    """

    min_length: int = 20
    min_documents: int = 3
    newest_first: bool = True
    filter_bytes: int = MAX_BROADCAST_BYTES

    def keys(self, text: bytes) -> dict[bytes, list[int]]:
        """Map each key in ``text`` that meets ``min_length`` to its line numbers."""
        line_numbers = defaultdict(list)
        for line_number, line in enumerate(text.split(b"\n")):
            key = line.strip().lower()
            # A code point takes at most four bytes, so long keys can skip decoding.
            if (
                len(key) >= 4 * self.min_length
                or len(key.decode(errors="replace")) >= self.min_length
            ):
                line_numbers[key].append(line_number)
        return line_numbers


def deduplicate_lines(
    docs: DataFrame, config: LineDedupConfig = LineDedupConfig()
) -> DataFrame:
    """Return ``doc_id``, the deduplicated ``text``, the original ``n_lines`` and ``n_dropped`` per input row.

    Texts of any length are split on line feeds. A null or empty text counts as one empty line and is left
    unchanged. A text with all its lines removed becomes empty. Rows that share an id count as one document.
    So do all rows with a null id, which never retain a boilerplate line. Empty input gives an empty result.
    """
    annotated = _with_dropped_lines(docs.select("doc_id", "text"), config)
    return annotated.select(
        "row.doc_id",
        _remaining_text().alias("text"),
        (F.regexp_count(text_or_empty("row.text"), F.lit("\n")) + 1)
        .cast("long")
        .alias("n_lines"),
        F.coalesce(F.array_size("dropped"), F.lit(0)).cast("long").alias("n_dropped"),
    )


def remove_repeated_lines(
    docs: DataFrame, config: LineDedupConfig = LineDedupConfig()
) -> DataFrame:
    """Return all rows and columns of ``docs``, with ``text`` deduplicated as in ``deduplicate_lines``."""
    updated_row = F.col("row").withField("text", _remaining_text())
    return (
        _with_dropped_lines(docs, config)
        .select(updated_row.alias("row"))
        .select("row.*")
    )


def find_candidate_lines(docs: DataFrame, config: LineDedupConfig) -> DataFrame:
    """Return one row per document and ``key`` that matches the seen-twice filter, with its line ``numbers``."""
    filter_words = _build_repeat_filter(docs, config)

    def emit_candidates(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen_twice = BloomFilter(filter_words.value)
        for batch in batches:
            lines = [
                (row_index, key, line_numbers)
                for row_index, text in enumerate(each_bytes(batch["text"]))
                for key, line_numbers in config.keys(text).items()
            ]
            hits = np.flatnonzero(
                seen_twice.holds(_hash_keys(key for _, key, _ in lines))
            )
            if len(hits):
                row_indices, keys, line_numbers = zip(*(lines[hit] for hit in hits))
                line_numbers = pa.array(line_numbers, pa.list_(pa.int32()))
                yield pa.record_batch(
                    {
                        "at": batch["at"].take(list(row_indices)),
                        "key": keys,
                        "numbers": line_numbers,
                    }
                )

    keyed = docs.select(row_key().alias("at"), "text")
    row_key_type = keyed.schema["at"].dataType.simpleString()
    return keyed.mapInArrow(
        emit_candidates, f"at {row_key_type}, key binary, numbers array<int>"
    )


def _build_repeat_filter(
    docs: DataFrame, config: LineDedupConfig
) -> Broadcast[np.ndarray]:
    """Broadcast the bit array of a Bloom filter of all key hashes found in multiple rows, with few false positives."""

    def emit_line_hashes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Emit each hash at most twice per batch, so very frequent lines do not skew the shuffle.
        for batch in batches:
            hashes = _hash_keys(
                key for text in each_bytes(batch["text"]) for key in config.keys(text)
            )
            unique_hashes, counts = np.unique(hashes, return_counts=True)
            yield pa.record_batch(
                {"hash": np.repeat(unique_hashes, np.minimum(counts, 2))}
            )

    with set_aside(
        docs.select("text").mapInArrow(emit_line_hashes, "hash long")
    ) as hash_df:
        num_hashes = hash_df.count()
        num_shards = max(
            docs.sparkSession.sparkContext.defaultParallelism,
            num_hashes // HASHES_PER_SHARD + 1,
        )
        find_repeats = partial(_find_repeated_hashes, capacity=num_hashes // num_shards)
        with set_aside(
            hash_df.repartition(num_shards, "hash")
            .mapInArrow(find_repeats, "hash long")
            .distinct()
        ) as repeats:
            return broadcast_bloom_filter(repeats, config.filter_bytes)


def _find_repeated_hashes(
    batches: Iterator[pa.RecordBatch], capacity: int
) -> Iterator[pa.RecordBatch]:
    """Yield a shard's hashes that repeat within a batch or already match its seen-once filter."""
    seen_once = BloomFilter.empty(capacity)
    for batch in batches:
        unique_hashes, counts = np.unique(batch["hash"].to_numpy(), return_counts=True)
        yield pa.record_batch(
            {"hash": unique_hashes[(counts > 1) | seen_once.holds(unique_hashes)]}
        )
        seen_once.add(unique_hashes)


def _hash_keys(keys: Iterator[bytes]) -> np.ndarray:
    return np.fromiter(map(xxhash.xxh64_intdigest, keys), np.uint64).view(np.int64)


def _find_lines_to_drop(candidates: DataFrame, config: LineDedupConfig) -> DataFrame:
    """Return the row key ``at`` and the ``dropped`` line numbers for each row with lines to remove."""
    key_docs = candidates.select("key", "at.doc_id").distinct()
    retained_id = (F.max if config.newest_first else F.min)("doc_id")
    key_stats = aggregate_for_skew_join(
        key_docs, ["key"], retained_id.alias("holder"), F.count("*").alias("documents")
    )
    confirmed = candidates.join(
        key_stats.filter(F.col("documents") >= config.min_documents), "key"
    )
    duplicates = confirmed.filter(~F.col("at.doc_id").eqNullSafe(F.col("holder")))
    lines = duplicates.select("at", F.explode("numbers").alias("number"))
    return aggregate_for_skew_join(
        lines, ["at"], F.collect_set("number").alias("dropped")
    )


def _with_dropped_lines(docs: DataFrame, config: LineDedupConfig) -> DataFrame:
    """Return each ``row`` with its ``dropped`` line numbers, or null. Most unaffected rows bypass the join."""
    with set_aside(find_candidate_lines(docs, config)) as candidates:
        lines_to_drop = materialize(_find_lines_to_drop(candidates, config))
    might_contain = build_membership_predicate(
        lines_to_drop.select(F.xxhash64("at").alias("hash")), config.filter_bytes
    )
    rows = docs.select(row_key().alias("at"), F.struct("*").alias("row"))
    maybe_affected = might_contain(F.xxhash64("at"))
    joined = rows.filter(maybe_affected).join(lines_to_drop, "at", "left")
    return joined.unionByName(rows.filter(~maybe_affected), allowMissingColumns=True)


def _remaining_text() -> Column:
    def drop_lines(lines: Column) -> Column:
        return F.transform(
            F.array_except(indices(lines), "dropped"),
            lambda line_number: lines[line_number],
        )

    cleaned_text = F.array_join(let(F.split("row.text", "\n"), drop_lines), "\n")
    return F.when(F.isnull("dropped"), F.col("row.text")).otherwise(cleaned_text)
