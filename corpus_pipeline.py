"""Pipeline that turns raw documents into the token ids of a training mix.

Every stage takes the session, the previous stage's output and the corpus directory. Each result is
materialized as Parquet in shared storage, so losing an executor does not recompute earlier stages.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwright.llm import bpe, corpus, lines, mixing, simhash, toxicity
from shelfwright.llm.texts import text_or_empty
from shelfwright.operators.joins import null_safe_join
from shelfwright.session import build_session
from shelfwright.workspace import materialize


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter out toxic documents using a classifier fitted on the corpus labels. Null texts are kept."""
    return toxicity.remove_toxic_documents(
        docs,
        toxicity.fit_from_binary_labels(docs, corpus.labels(spark, sf_dir, "toxic")),
    )


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove boilerplate lines and recompute ``n_chars``. Documents that become empty are kept."""
    return lines.remove_repeated_lines(docs).withColumn(
        "n_chars", F.length("text").cast("long")
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the lowest-id document of each near-duplicate cluster. Null and blank texts form one cluster."""
    return simhash.remove_near_duplicates(
        docs, corpus.SHINGLE_WORDS, corpus.MAX_DIFFERING_BITS
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample to match the source weights. Each document appears zero to three times and keeps its id."""
    return mixing.resample_documents(
        docs, mixing.assign_cyclic_weights(docs, corpus.SOURCE_WEIGHTS)
    )


def tokenise(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each row's ``doc_id``, token ``ids``, ``n_tokens`` and whether decoding restores its text.

    A null text is treated as an empty string and produces no ids.
    """
    vocabulary = corpus.load_vocabulary()
    encoded = materialize(bpe.encode(docs, vocabulary))
    decoded = bpe.decode(encoded, vocabulary).select("doc_id", F.sha2("decoded", 256))
    mismatches = decoded.subtract(docs.select("doc_id", F.sha2(text_or_empty(), 256)))
    mismatched_ids = materialize(
        mismatches.selectExpr("doc_id", "true AS garbled").distinct()
    )
    return null_safe_join(encoded, mismatched_ids, ["doc_id"], "left").selectExpr(
        "doc_id",
        "ids",
        "bigint(size(ids)) AS n_tokens",
        "garbled IS NULL AS round_trips",
    )


STAGES = [
    ("toxicity", drop_toxic),
    ("line_dedup", drop_repeated_lines),
    ("near_dedup", drop_near_duplicates),
    ("mixing", mix_sources),
    ("byte_bpe", tokenise),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in a corpus directory. Empty input produces an empty result."""
    docs = corpus.documents(spark, sf_dir)
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs


def main() -> None:
    """Run the pipeline from the command line or through ``spark-submit``."""
    parser = argparse.ArgumentParser(description=__doc__)
    parser.add_argument(
        "corpus", help="folder with documents.parquet and labels.parquet"
    )
    parser.add_argument("tokens", help="new folder for the token ids")
    options = parser.parse_args()
    run(build_session(), options.corpus).write.parquet(options.tokens)


if __name__ == "__main__":
    main()
