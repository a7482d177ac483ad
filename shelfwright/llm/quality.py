"""Score document quality with a factorisation machine (Rendle, ICDM 2010).

A document's features are its hashed words, structural statistics and metadata. Each feature has a weight and
a short vector of latent factors, and each feature pair contributes the dot product of its factors. This lets
the model learn, for example, that many symbols are harmless in one kind of text but indicate spam in another.
Pairs are never enumerated: their total is half the difference between the factors' squared sum and sum of squares.
"""

from __future__ import annotations

import unicodedata
import zlib
from collections import Counter
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfwright.llm.probabilities import sigmoid
from shelfwright.llm.samples import sample_balanced_by_label
from shelfwright.llm.texts import make_text_udf, iter_chunks
from shelfwright.llm.vectors import (
    SPARSE_VECTOR_SCHEMA,
    SparseVector,
    sum_by_column,
    sum_vectors,
    to_sparse_vectors,
)

WORD_BUCKETS = 1 << 16
TAG_BUCKETS = 1 << 12
# Unicode categories whose character ratios are used as features: uppercase, lowercase and other letters,
# numbers, punctuation, symbols, separators and control characters.
UNICODE_CATEGORIES = ("Lu", "Ll", "Lo", "N", "P", "S", "Z", "C")
NUM_STATISTICS = len(UNICODE_CATEGORIES) + 6
NUM_KNOTS = 9
NUM_FEATURES = WORD_BUCKETS + TAG_BUCKETS + NUM_STATISTICS * NUM_KNOTS


@dataclass(frozen=True)
class QualityTrainingConfig:
    """Hyperparameters for AdaGrad training on at most ``sample_size`` labelled documents."""

    sample_size: int = 4000
    rank: int = 8
    epochs: int = 3
    learning_rate: float = 0.1
    l2: float = 1e-4
    seed: int = 0


@dataclass(eq=False)
class FactorisationMachine:
    """A factorisation machine with a global bias, plus a weight and a row of latent factors per feature."""

    bias: float
    weights: np.ndarray
    factors: np.ndarray

    def logit(self, vector: SparseVector) -> float:
        """Return the log odds of label 1, in time linear in the number of active features."""
        scaled = self.factors.take(vector.columns, axis=0) * vector.values[:, None]
        pairwise = (np.square(scaled.sum(axis=0)).sum() - np.square(scaled).sum()) / 2
        return float(
            self.bias + self.weights[vector.columns] @ vector.values + pairwise
        )

    def probability(self, text: str, tags: Sequence[str]) -> float:
        """Return the probability that a document has label 1."""
        return float(sigmoid(self.logit(features(text, tags))))


def score_quality(
    docs: DataFrame, model: FactorisationMachine, metadata: Sequence[Column] = ()
) -> DataFrame:
    """Return ``doc_id`` and ``score``, the probability of label 1, for each input row.

    ``metadata`` must match the expressions used to fit the model. Long texts are never truncated, and a null
    text is scored as empty. Null metadata values form their own category. Duplicate rows get the same score,
    and empty input gives an empty result.
    """
    score = make_text_udf(model.probability, "double")("text", _metadata_tags(metadata))
    return docs.select("doc_id", score.alias("score"))


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    metadata: Sequence[Column] = (),
    config: QualityTrainingConfig = QualityTrainingConfig(),
) -> FactorisationMachine:
    """Fit a model to 0/1 ``labels(doc_id, label)`` using the text and categorical ``metadata`` of ``docs``.

    Null labels are skipped, and a document with both labels is an example of each. With no labels, all scores are 0.5.
    """
    tagged_docs = docs.select("doc_id", "text", _metadata_tags(metadata).alias("tags"))
    sample = sample_balanced_by_label(tagged_docs, labels, config.sample_size)
    vector = make_text_udf(features, SPARSE_VECTOR_SCHEMA)(
        "document.text", "document.tags"
    )
    examples = (
        sample.select("order", "label", "weight", vector.alias("vector"))
        .toArrow()
        .sort_by("order")
    )
    targets = examples["label"].to_numpy()
    sample_weights = examples["weight"].to_numpy()
    return fit_factorisation_machine(
        to_sparse_vectors(examples["vector"]), targets, sample_weights, config
    )


def fit_factorisation_machine(
    vectors: Sequence[SparseVector],
    targets: np.ndarray,
    sample_weights: np.ndarray,
    config: QualityTrainingConfig,
) -> FactorisationMachine:
    """Minimise weighted log loss with per-example AdaGrad updates. Features unseen in training have no effect."""
    zero_factors = np.zeros((NUM_FEATURES, config.rank), np.float32)
    model = FactorisationMachine(0.0, np.zeros(NUM_FEATURES, np.float32), zero_factors)
    if not vectors:
        return model
    seen_features = np.unique(np.concatenate([vector.columns for vector in vectors]))
    model.factors[seen_features] = np.random.default_rng(config.seed).normal(
        0, 0.05, (len(seen_features), config.rank)
    )
    bias_accum, (weight_accum, factor_accum) = 1.0, np.full(
        (2, NUM_FEATURES), 0.01, np.float32
    )

    for vector, target, sample_weight in (
        list(zip(vectors, targets, sample_weights / sample_weights.mean()))
        * config.epochs
    ):
        indices, values = vector
        error = float(sample_weight * (sigmoid(model.logit(vector)) - target))
        factors = model.factors.take(indices, axis=0)
        weight_grad = error * values + config.l2 * model.weights[indices]
        other_factor_sums = values @ factors - factors * values[:, None]
        factor_grad = error * values[:, None] * other_factor_sums + config.l2 * factors
        bias_accum += error**2
        weight_accum[indices] += weight_grad**2
        factor_accum[indices] += np.einsum("ij,ij->i", factor_grad, factor_grad)
        model.bias -= config.learning_rate * error / bias_accum**0.5
        model.weights[indices] -= (
            config.learning_rate * weight_grad / np.sqrt(weight_accum[indices])
        )
        model.factors[indices] = factors - config.learning_rate * factor_grad / np.sqrt(
            factor_accum[indices, None]
        )
    return model


def features(text: str, tags: Sequence[str]) -> SparseVector:
    """Build a sparse vector of unit-norm hashed word features, metadata tags and structural statistics."""
    hashes, counts = sum_vectors(map(_count_words, iter_chunks(text)))
    tag_buckets = np.array(
        [WORD_BUCKETS + zlib.crc32(tag.encode()) % TAG_BUCKETS for tag in tags], int
    )
    # Interpolate each statistic between its two nearest knots so that its effect can be non-monotonic.
    positions = np.clip(_compute_text_statistics(text, counts), 0, 1 - 1e-9) * (
        NUM_KNOTS - 1
    )
    knots = (
        WORD_BUCKETS
        + TAG_BUCKETS
        + np.arange(NUM_STATISTICS) * NUM_KNOTS
        + positions.astype(int)
    )
    return sum_by_column(
        np.concatenate([hashes % WORD_BUCKETS, tag_buckets, knots, knots + 1]),
        np.concatenate(
            [
                np.sqrt(counts / counts.sum()),
                np.ones(len(tags)),
                1 - positions % 1,
                positions % 1,
            ]
        ),
    )


def _count_words(piece: str) -> SparseVector:
    hashes = np.fromiter(map(zlib.crc32, piece.encode().split()), np.uint32)
    return SparseVector(*np.unique(hashes.view(np.int32), return_counts=True))


def _count_characters(piece: str) -> SparseVector:
    return SparseVector(
        *np.unique(
            np.frombuffer(piece.encode("utf-32-le"), np.int32), return_counts=True
        )
    )


def _compute_text_statistics(text: str, word_counts: np.ndarray) -> np.ndarray:
    """Return statistics scaled to roughly [0, 1]. Square roots spread out small ratios, where texts differ most."""
    category_counts = Counter()
    for code_point, count in zip(
        *(
            array.tolist()
            for array in sum_vectors(map(_count_characters, iter_chunks(text)))
        )
    ):
        category = unicodedata.category(chr(code_point))
        category_counts[
            category if category in UNICODE_CATEGORIES else category[0]
        ] += count
    num_words = max(word_counts.sum(), 1)
    length = np.log1p(len(text)) / 12
    word_length = len(text) / num_words / 16
    line_length = np.log1p(num_words / (text.count("\n") + 1)) / 8
    type_token_ratio = len(word_counts) / num_words
    top_word_ratio = np.sqrt(word_counts.max(initial=0) / num_words)
    concentration = np.sqrt(np.square(word_counts / num_words).sum())
    char_ratios = np.sqrt(
        [category_counts[name] / max(len(text), 1) for name in UNICODE_CATEGORIES]
    )
    return np.array(
        [
            *char_ratios,
            length,
            word_length,
            line_length,
            type_token_ratio,
            top_word_ratio,
            concentration,
        ]
    )


def _metadata_tags(metadata: Sequence[Column]) -> Column:
    tags = (
        F.concat_ws("=", F.lit(str(index)), value.cast("string"))
        for index, value in enumerate(metadata)
    )
    return F.array(*tags).cast("array<string>")
