"""Bloom filters over 64-bit hashes, with broadcast support for pruning rows before a shuffle."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BITS_PER_HASH = 16
NUM_PROBES = 4
MAX_BROADCAST_BYTES = 64 << 20


class BloomFilter:
    """A blocked Bloom filter with no false negatives and about 0.5% false positives within capacity.

    All bits for a hash are in one 64-bit word, so a lookup needs a single memory access.
    """

    def __init__(self, words: np.ndarray) -> None:
        self.words = words

    @classmethod
    def empty(cls, capacity: int) -> BloomFilter:
        """Create an empty filter sized for ``capacity`` hashes."""
        return cls(np.zeros(capacity * BITS_PER_HASH // 64 + 1, np.int64))

    def add(self, hashes: np.ndarray) -> None:
        """Add the hashes to the filter."""
        np.bitwise_or.at(self.words, *_word_indices_and_masks(hashes, len(self.words)))

    def holds(self, hashes: np.ndarray) -> np.ndarray:
        """Return whether each hash might be in the filter."""
        word_indices, masks = _word_indices_and_masks(hashes, len(self.words))
        return self.words[word_indices] & masks == masks


def build_membership_predicate(
    hashes: DataFrame, max_bytes: int = MAX_BROADCAST_BYTES
) -> Callable[[Column], Column]:
    """Build a column predicate that matches every ``hash`` in ``hashes``, with occasional false positives."""
    broadcast_words = broadcast_bloom_filter(hashes, max_bytes)

    @F.arrow_udf("boolean")
    def might_contain(values: pa.Array) -> pa.Array:
        return pa.array(BloomFilter(broadcast_words.value).holds(values.to_numpy()))

    return might_contain


def broadcast_bloom_filter(
    hashes: DataFrame, max_bytes: int = MAX_BROADCAST_BYTES
) -> Broadcast[np.ndarray]:
    """Build a Bloom filter over the non-null ``hash`` column and broadcast its bit array.

    The input is scanned twice, so materialize it first. The filter grows with the row count up to
    ``max_bytes``. Beyond that the false positive rate rises, which slows callers but never changes their results.
    """
    bloom = BloomFilter.empty(min(hashes.count(), max_bytes * 8 // BITS_PER_HASH))
    num_words = len(bloom.words)

    def compute_word_masks(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.record_batch(
                list(_word_indices_and_masks(batch["hash"].to_numpy(), num_words)),
                ["word", "mask"],
            )

    word_masks = hashes.select("hash").mapInArrow(
        compute_word_masks, "word int, mask long"
    )
    words = word_masks.groupBy("word").agg(F.bit_or("mask").alias("bits")).toArrow()
    bloom.words[words["word"].to_numpy()] = words["bits"].to_numpy()
    return hashes.sparkSession.sparkContext.broadcast(bloom.words)


def _word_indices_and_masks(
    hashes: np.ndarray, num_words: int
) -> tuple[np.ndarray, np.ndarray]:
    """Derive each hash's word index from its high bits, and its bitmask from six low bits per probe."""
    masks = np.bitwise_or.reduce(
        [1 << (hashes >> 6 * probe & 63) for probe in range(NUM_PROBES)]
    )
    return ((hashes >> 6 * NUM_PROBES) % num_words).astype(np.int32), masks
