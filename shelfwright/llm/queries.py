"""Reports over a corpus folder, each with one row per document.

Texts and token lists are reported as SHA-256 digests so that two runs can be compared cheaply. The
underlying operators return the full texts and lists.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwright.llm import (
    bpe,
    corpus,
    exact,
    language,
    licences,
    lines,
    mixing,
    quality,
    simhash,
    toxicity,
)
from shelfwright.llm.texts import text_or_empty

MIN_QUALITY_SCORE = 0.3


def stated_licences(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's declared licence, if any, and the supporting paragraphs."""
    docs = corpus.documents(spark, folder)
    return licences.scan_licences(docs, licences.fit_licence_model(docs))


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's sampled word count in a corpus-sized mix, with source weights cycling 5, 2, 1."""
    docs = corpus.documents(spark, folder)
    return mixing.compute_mix(
        docs, mixing.assign_cyclic_weights(docs, corpus.SOURCE_WEIGHTS)
    )


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's SimHash and the smallest id in its near-duplicate group."""
    docs = corpus.documents(spark, folder)
    groups = simhash.find_near_duplicates(
        docs, corpus.SHINGLE_WORDS, corpus.MAX_DIFFERING_BITS
    )
    return groups.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def toxicity_grades(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's expected severity, from 0 to 3, and whether it is toxic."""
    docs = corpus.documents(spark, folder)
    return toxicity.grade_toxicity(
        docs,
        toxicity.fit_from_binary_labels(docs, corpus.labels(spark, folder, "toxic")),
    )


def exact_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Map each document to the one retained among its exact duplicates, ignoring whitespace differences."""
    return exact.find_exact_duplicates(corpus.documents(spark, folder))


def token_digests(
    spark: SparkSession, folder: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's token count, with digests of its token ids and their decoded bytes."""
    vocabulary = corpus.load_vocabulary(tokenizer_dir)
    encoded = bpe.encode(corpus.documents(spark, folder), vocabulary).select(
        "*",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.btrim(F.to_json("ids"), F.lit("[]")), 256).alias("ids_sha256"),
    )
    decoded = bpe.decode(encoded, vocabulary)
    return decoded.withColumn("decoded_sha256", F.sha2("decoded", 256)).drop("decoded")


def predicted_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each document's language. A quarter of the documents are held out of training to measure accuracy."""
    docs = corpus.documents(spark, folder)
    held_out = _in_fold(2, of=4)
    predictions = language.identify_languages(
        docs, language.fit_language_model(docs.filter(~held_out))
    )
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score"
    )


def repeated_line_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Return the number of boilerplate lines removed from each document and a digest of the remaining text."""
    deduplicated = lines.deduplicate_lines(corpus.documents(spark, folder))
    return deduplicated.withColumn("kept_sha256", F.sha2(text_or_empty(), 256)).drop(
        "text"
    )


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each document's probability of high quality. A fifth of the labels are held out to measure accuracy."""
    docs = corpus.documents(spark, folder)
    held_out = _in_fold(0, of=5)
    # Exclude source and language from the metadata so that documents are not scored on their origin.
    length_bucket = [F.floor(F.log2("n_chars"))]
    model = quality.fit_quality_model(
        docs, corpus.labels(spark, folder, "quality").filter(~held_out), length_bucket
    )
    predicted = (F.col("score") >= MIN_QUALITY_SCORE).cast("int")
    scores = quality.score_quality(docs, model, length_bucket)
    return scores.select(
        "doc_id", held_out.alias("held_out"), "score", predicted.alias("predicted")
    )


def _in_fold(fold: int, of: int) -> Column:
    """Check whether ``doc_id`` hashes to ``fold`` among ``of`` deterministic folds. Null ids match no fold."""
    return (F.crc32(F.col("doc_id").cast("string").cast("binary")) % of).eqNullSafe(
        fold
    )
