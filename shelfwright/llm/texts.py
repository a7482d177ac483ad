"""Shared text helpers for the operators: column expressions and executor-side utilities."""

from __future__ import annotations

import string
from collections.abc import Callable, Iterator
from itertools import islice

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

# ASCII whitespace: space, tab, line feed, vertical tab, form feed and carriage return.
ASCII_WHITESPACE = r"\x20\x09-\x0D"
CHUNK_LENGTH = 1 << 20
_ROW_BATCH_SIZE = 256


def text_or_empty(text: Column | str = "text") -> Column:
    """Return the text column with nulls replaced by empty strings."""
    return F.coalesce(text, F.lit(""))


def split_paragraphs(text: Column | str) -> Column:
    """Split text into lines, trim ASCII whitespace and drop empty lines."""
    lines = F.split(text_or_empty(text), "\n")
    return F.array_remove(
        F.transform(lines, lambda line: F.btrim(line, F.lit(string.whitespace))), ""
    )


def row_key() -> Column:
    """Build a row key that tolerates null or duplicate ids. Rows with the same id and text share a key."""
    return F.struct("doc_id", F.xxhash64(text_or_empty()).alias("text_hash"))


def each_bytes(texts: pa.Array) -> Iterator[bytes]:
    """Iterate over a batch of texts as UTF-8 bytes, treating nulls as empty."""
    return (text.as_py() or b"" for text in texts.cast(pa.large_binary()))


def each_text(texts: pa.Array) -> Iterator[str]:
    """Iterate over a batch of texts as strings. Nulls become empty and invalid UTF-8 becomes U+FFFD."""
    return (raw.decode(errors="replace") for raw in each_bytes(texts))


def make_text_udf(
    func: Callable, return_type: str, reader: Callable[[pa.Array], Iterator] = each_text
) -> Callable[..., Column]:
    """Wrap a function that takes a text and optional extra arguments as an Arrow UDF."""
    spark_type = DataType.fromDDL(return_type)
    arrow_type = to_arrow_type(spark_type)

    def process_batch(texts: pa.Array, *extra_args: pa.Array) -> pa.Array:
        results = map(
            func, reader(texts), *(values.to_pylist() for values in extra_args)
        )
        # Python objects use far more memory than Arrow values, so convert results in small batches.
        offsets = range(0, len(texts), _ROW_BATCH_SIZE)
        chunks = [
            pa.array(islice(results, _ROW_BATCH_SIZE), arrow_type) for _ in offsets
        ]
        return pa.chunked_array(chunks, arrow_type).combine_chunks()

    return F.arrow_udf(process_batch, spark_type)


def iter_chunks(text: str, max_length: int = CHUNK_LENGTH) -> Iterator[str]:
    """Yield the full text in chunks of at most ``max_length``, splitting after a space where possible.

    Counting chunk by chunk keeps working memory bounded for long documents.
    """
    start = 0
    while len(text) - start > max_length:
        end = text.rfind(" ", start, start + max_length) + 1 or start + max_length
        yield text[start:end]
        start = end
    yield text[start:]
