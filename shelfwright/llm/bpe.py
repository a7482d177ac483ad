"""Byte-level BPE that encodes each distinct word of the corpus once.

A word is a match of the pre-tokenization pattern. Texts are split into words and grouped into
dictionary-encoded blocks: each block stores its distinct words and a dictionary index (slot) per position.
The words of all blocks are exploded and shuffled, each distinct word is encoded, and its token ids are
joined back to the blocks, where the positions are used to reassemble the documents.

Deduplicating words per block keeps the shuffle small and avoids skew: even the most frequent word
contributes only one row per block. The positions, which make up most of the data, are never shuffled.
"""

from __future__ import annotations

from array import array
from collections import defaultdict
from collections.abc import Iterable, Iterator
from functools import lru_cache, partial
from itertools import count, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, StructField, StructType

from shelfwright.functions.arrays import make_struct
from shelfwright.llm.texts import each_text
from shelfwright.llm.vocabulary import Vocabulary
from shelfwright.workspace import materialize_bucketed

BLOCK_CHARACTERS = 1 << 25
_BLOCK_ENTRIES = 1 << 19
_MAX_BUFFER_BYTES = 1 << 27
_BLOCK_SCHEMA = (
    "doc_ids array<long>, lengths array<int>, words array<binary>, positions binary"
)
# Transferring a row to Python costs far more than joining it, so ids are exploded in chunks.
_TOKENS_PER_ROW = 8
_UNKNOWN_TOKEN = "\N{REPLACEMENT CHARACTER}".encode()


def encode(
    docs: DataFrame, vocabulary: Vocabulary, block_characters: int = BLOCK_CHARACTERS
) -> DataFrame:
    """Return ``doc_id`` and token ``ids`` for each input row. No special tokens are used.

    Null and empty texts produce no ids. A text longer than ``block_characters`` is encoded whole and ends
    its block. Null document ids and duplicate rows are preserved. Empty input produces an empty result.
    """
    build_blocks = partial(
        _build_blocks, vocabulary=vocabulary, characters=block_characters
    )
    raw_blocks = docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        build_blocks, _BLOCK_SCHEMA
    )
    blocks = materialize_bucketed(
        raw_blocks.withColumn("block", F.monotonically_increasing_id()), "block"
    )
    block_words = blocks.select(
        F.col("block").alias("asker"), F.posexplode("words").alias("slot", "word")
    )
    by_word = block_words.repartition("word").sortWithinPartitions("word")
    encoded_words = by_word.mapInArrow(
        partial(_encode_words, vocabulary=vocabulary),
        "asker long, slot int, ids binary",
    )
    # Restore block and slot order to improve shuffle compression.
    by_block = encoded_words.sortWithinPartitions("asker", "slot").groupBy("asker")
    cogrouped = blocks.drop("words").groupBy("block").cogroup(by_block)
    id_typecode = vocabulary.id_code
    return cogrouped.applyInArrow(
        lambda block, words: _reassemble_documents(block, words, id_typecode),
        "doc_id long, ids array<int>",
    )


def decode(encoded: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Replace each row's token ``ids`` with a binary ``decoded`` column.

    The ids are exploded and joined to the token table, which is broadcast since the vocabulary size is
    fixed. Tokens therefore keep their partition and order, and are concatenated in a single streaming pass.

    Null or empty ``ids`` decode to empty bytes, and a null or unknown id to U+FFFD. Duplicate rows are
    preserved. An existing ``decoded`` column is replaced. Empty input produces an empty result.
    """
    rows = encoded.drop("decoded").select(
        F.struct("*").withField("ids", F.lit(True)).alias("row"), "ids"
    )
    token_table = F.broadcast(vocabulary.token_table(encoded.sparkSession))
    offsets = range(_TOKENS_PER_ROW)

    def build_chunk(start: Column) -> Column:
        ids = {f"id{offset}": F.get("ids", start + offset) for offset in offsets}
        return make_struct(
            row=F.when(start == 0, F.col("row")),
            remaining=F.array_size("ids") - start,
            **ids,
        )

    starts = F.sequence(
        F.lit(0), F.greatest(F.array_size("ids") - 1, F.lit(0)), F.lit(_TOKENS_PER_ROW)
    )
    chunks = rows.select(F.inline(F.transform(starts, build_chunk)))
    token_bytes = []
    for offset in offsets:
        chunks = chunks.join(
            token_table.toDF(f"id{offset}", f"bytes{offset}"), f"id{offset}", "left"
        )
        fallback_bytes = F.when(F.col("remaining") > offset, _UNKNOWN_TOKEN).otherwise(
            b""
        )
        token_bytes.append(F.coalesce(f"bytes{offset}", fallback_bytes))
    decoded_chunks = chunks.select("row", F.concat(*token_bytes).alias("bytes"))
    schema = StructType(
        [decoded_chunks.schema["row"], StructField("decoded", BinaryType())]
    )
    decoded_docs = decoded_chunks.mapInArrow(
        lambda batches: _buffer_batches(_concat_document_bytes(batches)), schema
    )
    return decoded_docs.select("row.*", "decoded").drop("ids")


class _Block:
    """A block of documents, dictionary-encoded as indices into a shared list of distinct words."""

    def __init__(self) -> None:
        self.slots = defaultdict(count().__next__)
        self.positions = array("I")
        self.doc_ids = []
        self.lengths = []
        self.characters = 0

    def add(self, doc_id: int | None, words: Iterable[str], characters: int) -> None:
        start = len(self.positions)
        self.positions.extend(map(self.slots.__getitem__, words))
        self.doc_ids.append(doc_id)
        self.lengths.append(len(self.positions) - start)
        self.characters += characters

    def as_row(self) -> pa.RecordBatch:
        """Serialize to one row, with frequency-ranked slots in little-endian byte planes for compression."""
        positions = np.asarray(self.positions)
        words = pa.array(self.slots.keys(), pa.binary())
        word_counts = np.zeros(len(words), np.int64)
        np.add.at(word_counts, positions, 1)
        sort_keys = pa.table(
            {"rarity": -word_counts, "length": pc.binary_length(words), "word": words}
        )
        order = pc.sort_indices(
            sort_keys, [(name, "ascending") for name in sort_keys.column_names]
        )
        byte_planes = (
            np.argsort(order).astype("<u4")[positions].view(np.uint8).reshape(-1, 4).T
        )
        return pa.record_batch(
            {
                "doc_ids": pa.array([self.doc_ids], pa.list_(pa.int64())),
                "lengths": pa.array([self.lengths], pa.list_(pa.int32())),
                "words": pa.ListArray.from_arrays([0, len(words)], words.take(order)),
                "positions": pa.array(
                    [pa.compress(byte_planes.tobytes(), "zstd", asbytes=True)]
                ),
            }
        )


def _build_blocks(
    batches: Iterator[pa.RecordBatch], vocabulary: Vocabulary, characters: int
) -> Iterator[pa.RecordBatch]:
    block = _Block()
    for batch in batches:
        for doc_id, text in zip(batch["doc_id"].to_pylist(), each_text(batch["text"])):
            block.add(doc_id, vocabulary.words(text), len(text))
            if (
                block.characters >= characters
                or len(block.slots) + len(block.doc_ids) >= _BLOCK_ENTRIES
            ):
                yield block.as_row()
                block = _Block()
    if block.doc_ids:
        yield block.as_row()


def _encode_words(
    batches: Iterator[pa.RecordBatch], vocabulary: Vocabulary
) -> Iterator[pa.RecordBatch]:
    """Encode each distinct word of the sorted input once, and emit its ids for every block containing it."""
    # The input is sorted, so one cache entry covers a run of equal words that spans a batch boundary.
    get_packed_ids = lru_cache(maxsize=1)(vocabulary.packed_ids)
    for batch in batches:
        words = batch["word"].dictionary_encode()
        ids = pa.array(map(get_packed_ids, words.dictionary.to_pylist()), pa.binary())
        yield batch.select(["asker", "slot"]).append_column(
            "ids", ids.take(words.indices)
        )


def _reassemble_documents(
    block: pa.Table, encoded_words: pa.Table, id_typecode: str
) -> pa.Table:
    """Assemble each document's token ids from a single-row block and the packed ids of its slots."""
    lengths = block["lengths"][0].values.to_numpy()
    positions = pa.decompress(
        block["positions"][0].as_buffer(), 4 * lengths.sum(), "zstd"
    )
    byte_planes = np.frombuffer(positions, np.uint8).reshape(4, -1)
    packed_ids = encoded_words.sort_by("slot")["ids"].combine_chunks()
    ends = np.cumsum(lengths)
    documents = [
        np.frombuffer(
            _get_data_buffer(
                packed_ids.take(byte_planes[:, start:end].T.copy().view("<u4").ravel())
            ),
            id_typecode,
        )
        for start, end in zip(ends - lengths, ends)
    ]
    offsets = np.cumsum([0, *map(len, documents)], dtype=np.int32)
    ids = pa.ListArray.from_arrays(
        offsets, np.concatenate(documents, dtype=np.int32, casting="unsafe")
    )
    rows = pa.table({"doc_id": block["doc_ids"][0].values, "ids": ids})
    return pa.Table.from_batches(rows.to_batches(max_chunksize=1024))


def _get_data_buffer(values: pa.BinaryArray) -> memoryview:
    """Return a zero-copy view of the values' contiguous bytes. The array must not contain nulls."""
    _, offsets, data = values.buffers()
    bounds = np.frombuffer(
        offsets, np.int64 if pa.types.is_large_binary(values.type) else np.int32
    )
    return memoryview(data)[bounds[values.offset] : bounds[values.offset + len(values)]]


def _concat_document_bytes(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Concatenate consecutive ``bytes`` chunks per document. Only its first chunk has a non-null ``row``."""
    rows, texts = [], []
    for batch in batches:
        chunks = batch["bytes"]
        starts = pc.indices_nonzero(batch["row"].is_valid()).to_pylist()
        continuation, *new_texts = (
            _get_data_buffer(chunks[start:end])
            for start, end in pairwise([0, *starts, len(chunks)])
        )
        if texts:
            texts[-1] += continuation
        if starts:
            if texts:
                yield _build_decoded_batch(rows, texts)
            rows = batch["row"].take(starts)
            texts = list(map(bytearray, new_texts))
    if texts:
        yield _build_decoded_batch(rows, texts)


def _buffer_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Buffer output batches until the input is exhausted or the size limit is reached.

    Spark does not read output while it can still write input. Yielding early fills the task's socket
    buffers in both directions, which deadlocks on some kernels.
    """
    buffer, buffered_bytes = [], 0
    for batch in batches:
        buffer.append(batch)
        buffered_bytes += batch.nbytes
        if buffered_bytes >= _MAX_BUFFER_BYTES:
            yield from buffer
            buffer, buffered_bytes = [], 0
    yield from buffer


def _build_decoded_batch(rows: pa.Array, texts: list[bytearray]) -> pa.RecordBatch:
    return pa.record_batch({"row": rows, "decoded": pa.array(texts, pa.binary())})
