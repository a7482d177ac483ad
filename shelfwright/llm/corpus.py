"""Readers for the corpus tables, and settings shared by the corpus reports and pipeline."""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwright.llm.vocabulary import Vocabulary

SOURCE_WEIGHTS = (5.0, 2.0, 1.0)
SHINGLE_WORDS = 4
MAX_DIFFERING_BITS = 4
RANK_FILE = "byte_bpe_multi_50k.tiktoken"


def documents(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Read the documents table: ``doc_id``, ``text``, ``lang``, ``source`` and ``n_chars``."""
    return spark.read.parquet(f"{corpus_dir}/documents.parquet")


def labels(spark: SparkSession, corpus_dir: str, label_col: str) -> DataFrame:
    """Read ``doc_id`` and a 0/1 ``label`` from the labels table. ``label_col`` is ``quality`` or ``toxic``."""
    return spark.read.parquet(f"{corpus_dir}/labels.parquet").select(
        "doc_id", F.col(label_col).alias("label")
    )


def load_vocabulary(tokenizer_dir: str | None = None) -> Vocabulary:
    """Load the multilingual vocabulary from ``tokenizer_dir``, falling back to ``$TOKENIZER_DIR``."""
    directory = tokenizer_dir or os.environ.get("TOKENIZER_DIR")
    if not directory:
        raise ValueError(
            f"name the folder that holds {RANK_FILE}, or set TOKENIZER_DIR to it"
        )
    return Vocabulary.from_rank_file(Path(directory, RANK_FILE))
