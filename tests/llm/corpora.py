"""Helpers for building small test corpora. All text is synthetic."""

from __future__ import annotations

import random
from collections.abc import Iterable, Sequence
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwright.definitions import build_standalone_query

DOCUMENT_SCHEMA = pa.schema(
    {
        "doc_id": "int64",
        "text": "string",
        "lang": "string",
        "source": "string",
        "n_chars": "int64",
    }
)
LABEL_SCHEMA = pa.schema({"doc_id": "int64", "quality": "int32", "toxic": "int32"})
FOOTER = "Subscribe to our weekly newsletter today"
# Column names that the operators use internally.
CONFLICTING_COLUMNS = (
    "at block certain component content copies copy document dropped findings fingerprint found guess hash "
    "holder ids keep_id kept key label length order rank row score size slot tags target weight word words"
).split()


def prose(seed: int, num_words: int, alphabet: str = "abcdefghijklmnop") -> str:
    """Generate deterministic random words from the given seed and alphabet."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(alphabet, k=rng.randint(2, 6))) for _ in range(num_words)
    )


def document(doc_id: int | None, text: str | None, lang="en", source="web") -> dict:
    n_chars = None if text is None else len(text)
    return {
        "doc_id": doc_id,
        "text": text,
        "lang": lang,
        "source": source,
        "n_chars": n_chars,
    }


def make_documents(texts: Iterable[str | None]) -> list[dict]:
    return [document(doc_id, text) for doc_id, text in enumerate(texts)]


def make_edge_case_documents() -> list[dict]:
    """Build rows with nulls in every column, blank and long texts, ties, duplicate rows and IDs, and extreme IDs."""
    shared_text = prose(1, 200)
    long_text = "\n".join(prose(100 + line, 80) for line in range(3000))
    return [
        document(0, None),
        document(1, ""),
        document(2, " \t\r\n\x0b\x0c ", source=None),
        document(3, shared_text),
        document(3, shared_text),
        document(4, shared_text, lang=None),
        document(5, shared_text.replace(" ", "  "), source="Éclair"),
        document(6, shared_text.upper() + " more", source="zoo"),
        document(7, f"{prose(2, 30)}\n{FOOTER}\n\n{FOOTER}", source=""),
        document(7, f"{prose(3, 30)}\n{FOOTER}"),
        document(8, f"  {FOOTER.upper()}\r\n{prose(4, 30)}\n", source="Zoo"),
        document(9, FOOTER, source=None),
        document(None, f"{FOOTER}\n{prose(5, 30)}"),
        document(None, prose(6, 30), lang=None, source=None),
        document(None, shared_text),
        document(
            10,
            "naïve 日本語 テキスト 😀😀 İstanbul ß\x00\x1c\x85 it's 12345",
            lang="ja",
        ),
        document(11, "12345 !!! 67"),
        document(12, "one two"),
        document(13, f"{long_text}\n{FOOTER}", source="books"),
        document(14, "ab" * 20_000),
        document(-(2**63), f"{prose(7, 10)}\n{FOOTER}"),
        document(2**63 - 1, prose(8, 10)),
    ]


def make_documents_df(
    spark: SparkSession, rows: Sequence[dict], num_partitions: int = 3
) -> DataFrame:
    return spark.createDataFrame(
        pa.Table.from_pylist(list(rows), DOCUMENT_SCHEMA)
    ).repartition(num_partitions)


def make_labels_df(
    spark: SparkSession, labels: Iterable[tuple[int | None, int | None]]
) -> DataFrame:
    rows = [{"doc_id": doc_id, "label": label} for doc_id, label in labels]
    return spark.createDataFrame(
        pa.Table.from_pylist(rows, pa.schema({"doc_id": "int64", "label": "int32"}))
    )


def with_conflicting_columns(docs: DataFrame) -> DataFrame:
    return docs.withColumns(
        {name: F.lit("kept as it is") for name in (*CONFLICTING_COLUMNS, "dotted.name")}
    )


def write_corpus(
    folder: Path, documents: Sequence[dict], labels: Sequence[dict] = ()
) -> str:
    pq.write_table(
        pa.Table.from_pylist(list(documents), DOCUMENT_SCHEMA),
        folder / "documents.parquet",
    )
    pq.write_table(
        pa.Table.from_pylist(list(labels), LABEL_SCHEMA), folder / "labels.parquet"
    )
    return str(folder)


def read_rows(folder: str, table: str = "documents") -> list[dict]:
    return pq.read_table(f"{folder}/{table}.parquet").to_pylist()


def run_reference_sql(folder: str, report_name: str) -> pa.Table:
    """Run a report's reference SQL in DuckDB against the documents in ``folder``."""
    connection = duckdb.connect()
    connection.execute(f"CREATE VIEW documents AS FROM '{folder}/documents.parquet'")
    return pa.table(connection.sql(build_standalone_query(report_name)))
