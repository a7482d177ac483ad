"""Language identification by sparse multinomial logistic regression on TF-IDF character n-grams.

The weights are trained with FTRL-Proximal (follow-the-regularised-leader; McMahan and others, KDD 2013). Its
elastic-net penalty leaves most n-gram weights at exactly zero, which keeps the model sent to executors small.
Probabilities are then calibrated by temperature scaling on a holdout set.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwright.llm.probabilities import fit_calibration, softmax
from shelfwright.llm.samples import sample_balanced_by_label
from shelfwright.llm.texts import each_text, make_text_udf, iter_chunks
from shelfwright.llm.vectors import (
    SPARSE_VECTOR_SCHEMA,
    SparseVector,
    sum_vectors,
    to_sparse_vectors,
)

UNDETERMINED = "und"
MAX_NGRAM_LENGTH = 3
BUCKET_BITS = 18
_CALIBRATION_STRIDE = 5
_LETTER = regex.compile(r"\p{L}")
# 2^32 divided by the golden ratio, the standard constant for multiplicative hashing.
_HASH_MULTIPLIER = 0x9E3779B1


@dataclass(frozen=True)
class LanguageTrainingConfig:
    """Training hyperparameters. Weights use at most ``sample_size`` documents; the IDF uses all labelled ones."""

    sample_size: int = 3000
    epochs: int = 2
    learning_rate: float = 2.0
    smoothing: float = 0.05
    l1: float = 0.02
    l2: float = 0.01


@dataclass(frozen=True, eq=False)
class LanguageModel:
    """A fitted classifier. ``rows`` maps each hash bucket to a row of ``weights``, where row 0 is all zeros."""

    languages: Sequence[str]
    idf: np.ndarray
    rows: np.ndarray
    weights: np.ndarray
    temperature: float

    def predict(self, text: str) -> tuple[str, float]:
        """Return the most likely language of a text and its probability."""
        if not self.languages or not _LETTER.search(text):
            return UNDETERMINED, 0.0
        buckets, values = tf_idf(text, self.idf)
        probabilities = softmax(
            values @ self.weights.take(self.rows[buckets], axis=0) / self.temperature
        )
        return self.languages[probabilities.argmax()], float(probabilities.max())


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Predict each row's language from its text, returning ``doc_id``, ``lang_pred`` and the probability ``score``.

    Texts are scored without truncation. Null texts and texts without letters get ``und`` with score 0, as do all
    texts if the model had no training data. Ties are broken by language sort order. Duplicate rows
    get identical results, and empty input produces an empty result.
    """
    prediction = make_text_udf(model.predict, "lang_pred string, score double")("text")
    return docs.select("doc_id", prediction.alias("guess")).select("doc_id", "guess.*")


def fit_language_model(
    docs: DataFrame, config: LanguageTrainingConfig = LanguageTrainingConfig()
) -> LanguageModel:
    """Train on ``text`` and ``lang``, skipping rows where either is null or the text has no letters."""
    valid_df = docs.filter(
        F.col("lang").isNotNull() & F.col("text").rlike(_LETTER.pattern)
    )
    idf = compute_idf(valid_df)
    labels_df = valid_df.select("doc_id", F.col("lang").alias("label"))
    sample_df = sample_balanced_by_label(
        valid_df.select("doc_id", "text"), labels_df, config.sample_size
    )
    vector = make_text_udf(partial(tf_idf, idf=idf), SPARSE_VECTOR_SCHEMA)(
        "document.text"
    )
    examples = (
        sample_df.select("order", "label", vector.alias("vector"))
        .toArrow()
        .sort_by("order")
    )
    languages, labels = np.unique(examples["label"].to_numpy(), return_inverse=True)

    vectors = to_sparse_vectors(examples["vector"])
    is_holdout = _stratified_holdout_mask(labels, _CALIBRATION_STRIDE)
    train_examples = [
        (vectors[row], labels[row]) for row in np.flatnonzero(~is_holdout)
    ]
    bucket_to_row, weights = fit_ftrl(train_examples, len(languages), config)
    logits = [
        vectors[row].values @ weights[bucket_to_row[vectors[row].columns]]
        for row in np.flatnonzero(is_holdout)
    ]
    temperature, _ = fit_calibration(np.array(logits), labels[is_holdout])
    return LanguageModel(languages.tolist(), idf, bucket_to_row, weights, temperature)


def count_ngrams(text: str) -> SparseVector:
    """Count the lowercased text's character n-grams of length 1 to ``MAX_NGRAM_LENGTH`` per hash bucket."""
    return sum_vectors(map(_count_chunk_ngrams, iter_chunks(text)))


def tf_idf(text: str, idf: np.ndarray) -> SparseVector:
    """Compute a text's L2-normalised TF-IDF vector with log-scaled term frequencies."""
    buckets, counts = count_ngrams(text)
    values = (1 + np.log(counts, dtype=np.float32)) * idf[buckets]
    return SparseVector(buckets, values / np.linalg.norm(values))


def compute_idf(docs: DataFrame) -> np.ndarray:
    """Compute the smoothed IDF of every bucket over all of ``docs``, pre-aggregating within each partition."""
    doc_count_index = 1 << BUCKET_BITS

    def count_doc_frequencies(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(doc_count_index + 1, np.int64)
        for batch in batches:
            counts[doc_count_index] += batch.num_rows
            for text in each_text(batch["text"]):
                counts[count_ngrams(text).columns] += 1
        yield pa.record_batch(
            {"bucket": np.flatnonzero(counts), "documents": counts[counts > 0]}
        )

    partial_counts = docs.select("text").mapInArrow(
        count_doc_frequencies, "bucket long, documents long"
    )
    totals = (
        partial_counts.groupBy("bucket")
        .agg(F.sum("documents").alias("documents"))
        .toArrow()
    )
    counts = np.zeros(doc_count_index + 1)
    counts[totals["bucket"].to_numpy()] = totals["documents"].to_numpy()
    return (
        1 + np.log((1 + counts[doc_count_index]) / (1 + counts[:doc_count_index]))
    ).astype(np.float32)


def fit_ftrl(
    examples: Sequence[tuple[SparseVector, int]],
    num_classes: int,
    config: LanguageTrainingConfig,
) -> tuple[np.ndarray, np.ndarray]:
    """Fit softmax weights with online FTRL updates. Returns ``rows`` and ``weights`` for ``LanguageModel``."""
    seen = np.zeros(1 << BUCKET_BITS, bool)
    for vector, _ in examples:
        seen[vector.columns] = True
    bucket_to_row = _index_flags(seen)
    linear_terms, grad_sq_sums = np.zeros((2, seen.sum() + 1, num_classes), np.float32)

    def compute_weights(linear_term: np.ndarray, grad_norm: np.ndarray) -> np.ndarray:
        quadratic_term = (
            config.smoothing + grad_norm
        ) / config.learning_rate + config.l2
        return (linear_term.clip(-config.l1, config.l1) - linear_term) / quadratic_term

    for (buckets, values), label in list(examples) * config.epochs:
        rows = bucket_to_row[buckets]
        linear_term, grad_sq_sum = linear_terms.take(rows, axis=0), grad_sq_sums.take(
            rows, axis=0
        )
        grad_norm = np.sqrt(grad_sq_sum)
        current_weights = compute_weights(linear_term, grad_norm)
        error = softmax(values @ current_weights)
        error[label] -= 1
        gradient = np.outer(values, error)
        grad_sq_sums[rows] = grad_sq_sum = grad_sq_sum + gradient**2
        linear_terms[rows] = (
            linear_term
            + gradient
            - (np.sqrt(grad_sq_sum) - grad_norm)
            / config.learning_rate
            * current_weights
        )

    weights = compute_weights(linear_terms, np.sqrt(grad_sq_sums)).astype(float)
    is_nonzero = weights.any(axis=1)
    return _index_flags(is_nonzero)[bucket_to_row], np.vstack(
        [weights[:1], weights[is_nonzero]]
    )


def _count_chunk_ngrams(piece: str) -> SparseVector:
    code_points = np.frombuffer(f" {piece.lower()} ".encode("utf-32-le"), np.uint32)
    ngram_hashes = [code_points * _HASH_MULTIPLIER]
    for length in range(1, MAX_NGRAM_LENGTH):
        ngram_hashes.append(
            (ngram_hashes[-1][:-1] + code_points[length:]) * _HASH_MULTIPLIER
        )
    buckets, counts = np.unique(
        np.concatenate(ngram_hashes) >> 32 - BUCKET_BITS, return_counts=True
    )
    return SparseVector(buckets.view(np.int32), counts)


def _index_flags(flags: np.ndarray) -> np.ndarray:
    """Assign consecutive 1-based indices to true flags and 0 to the rest."""
    return (np.cumsum(flags) * flags).astype(np.int32)


def _stratified_holdout_mask(labels: np.ndarray, stride: int) -> np.ndarray:
    """Hold out every ``stride``-th example per class, so very small classes keep all their examples for training."""
    mask = np.zeros(len(labels), bool)
    for label in np.unique(labels):
        mask[np.flatnonzero(labels == label)[stride - 1 :: stride]] = True
    return mask
