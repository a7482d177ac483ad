"""Toxicity grading with cumulative-link ordinal regression (McCullagh, 1980) on sparse word features.

Each text has a latent score, the weighted sum of its word and stem features. The probability that its grade
is at least k is the sigmoid of that score minus the k-th ascending threshold. All grades therefore share one
set of weights, and these probabilities sum to the expected severity. Grade 0 is non-toxic.

Weights are non-negative, so padding toxic text with benign words cannot lower its score.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Container, Mapping
from dataclasses import dataclass
from functools import cached_property

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfwright.llm.probabilities import sigmoid
from shelfwright.llm.samples import sample_balanced_by_label
from shelfwright.llm.texts import make_text_udf, iter_chunks
from shelfwright.workspace import set_aside

STEM_LENGTHS = (3, 5, 7)
STEM_MARK = "-"
# Assumes that training on a toxic document costs three times as much as dropping a non-toxic one.
MIN_PROBABILITY = 0.25
_WORD = re.compile(r"\w+")
_MIN_THRESHOLD_GAP = 0.05


@dataclass(frozen=True)
class ToxicityTrainingConfig:
    """Training settings. The model uses at most ``sample_size`` labelled documents and ``max_terms`` terms.

    A term is a candidate if its likelihood-ratio statistic for over-representation in toxic documents is at
    least ``min_evidence``. The elastic-net penalties ``l1`` and ``l2`` then drop redundant terms.
    """

    sample_size: int = 10_000
    max_terms: int = 2000
    min_evidence: float = 12.0
    l1: float = 0.1
    l2: float = 0.1
    steps: int = 400


@dataclass(frozen=True, eq=False)
class ToxicityModel:
    """A fitted model with term ``weights`` and ascending ``thresholds``, one for each grade above 0."""

    weights: Mapping[str, float]
    thresholds: np.ndarray

    @cached_property
    def _beginnings(self) -> frozenset[str]:
        return frozenset(term[: STEM_LENGTHS[0]] for term in self.weights)

    def predict(self, text: str) -> tuple[float, int, float]:
        """Return the text's expected severity, median grade and probability of a grade above 0."""
        counts = count_terms(text, self._beginnings)
        known_terms = counts.keys() & self.weights.keys()
        score = math.fsum(
            self.weights[term] * math.log1p(counts[term]) for term in known_terms
        )
        tail_probs = sigmoid(score - self.thresholds)
        return (
            float(tail_probs.sum()),
            int((tail_probs >= 0.5).sum()),
            float(tail_probs.max(initial=0)),
        )


def grade_toxicity(
    docs: DataFrame, model: ToxicityModel, min_probability: float = MIN_PROBABILITY
) -> DataFrame:
    """Return ``doc_id``, expected ``severity``, median ``grade``, ``probability`` and ``toxic`` for each row.

    A document is toxic if the probability of a grade above 0 is at least ``min_probability``. Texts are never
    truncated. Null and empty texts get the model's minimum severity. Duplicate rows get identical
    predictions, and empty input returns an empty result.
    """
    graded = docs.select("doc_id", _prediction_column(model).alias("found")).select(
        "doc_id", "found.*"
    )
    return graded.withColumn("toxic", F.col("probability") >= min_probability)


def remove_toxic_documents(
    docs: DataFrame, model: ToxicityModel, min_probability: float = MIN_PROBABILITY
) -> DataFrame:
    """Drop the rows of ``docs`` that ``grade_toxicity`` flags as toxic, leaving the rest unchanged."""
    return docs.filter(_prediction_column(model)["probability"] < min_probability)


def fit_from_ordinal_labels(
    docs: DataFrame,
    labels: DataFrame,
    config: ToxicityTrainingConfig = ToxicityTrainingConfig(),
) -> ToxicityModel:
    """Fit a model on ``labels(doc_id, label)``, where labels are ordinal grades starting at 0.

    Null labels are skipped. If no term separates toxic from non-toxic examples, every text gets severity 0.
    """
    matrix = _build_training_matrix(docs, labels, config)
    return matrix.model(*matrix.fit(matrix.labels, config))


def fit_from_binary_labels(
    docs: DataFrame,
    labels: DataFrame,
    levels: int = 3,
    config: ToxicityTrainingConfig = ToxicityTrainingConfig(),
) -> ToxicityModel:
    """Fit a model like ``fit_from_ordinal_labels``, but on binary labels: non-toxic (0) or toxic (1).

    An initial single-threshold fit scores the toxic examples. They are binned by score quantile into
    ``levels`` grades of roughly equal size, from mild to severe, and the model is refitted on those grades.
    """
    matrix = _build_training_matrix(docs, labels, config)
    grades = np.minimum(matrix.labels, 1)
    if (is_toxic := grades > 0).any():
        scores = matrix.scores(matrix.fit(grades, config)[0])[is_toxic]
        bin_edges = np.quantile(scores, np.arange(1, levels) / levels)
        grades[is_toxic] = (
            1 + np.unique(np.searchsorted(bin_edges, scores), return_inverse=True)[1]
        )
    return matrix.model(*matrix.fit(grades, config))


def count_terms(text: str, prefixes: Container[str] | None = None) -> Counter[str]:
    """Count lowercased words, plus the stems of longer words so that unseen inflections still match.

    If ``prefixes`` is given, words with any other prefix are skipped to avoid counting terms with no weight.
    """
    counts, prefix_length = Counter(), STEM_LENGTHS[0]
    for chunk in iter_chunks(text):
        words = _WORD.findall(chunk.lower())
        if prefixes is not None:
            words = [word for word in words if word[:prefix_length] in prefixes]
        counts.update(words)
        for length in STEM_LENGTHS:
            counts.update(
                [word[:length] + STEM_MARK for word in words if len(word) > length]
            )
    return counts


@dataclass(frozen=True, eq=False)
class _TrainingMatrix:
    """The training sample as a sparse matrix in COO format (``rows``, ``columns``, ``values``)."""

    terms: np.ndarray
    labels: np.ndarray
    importance: np.ndarray
    rows: np.ndarray
    columns: np.ndarray
    values: np.ndarray

    def scores(self, weights: np.ndarray) -> np.ndarray:
        """Compute the latent score of each example."""
        return np.bincount(
            self.rows, weights[self.columns] * self.values, len(self.labels)
        )

    def model(self, weights: np.ndarray, thresholds: np.ndarray) -> ToxicityModel:
        """Build a model from the terms with a positive weight."""
        term_weights = dict(zip(self.terms[weights > 0], weights[weights > 0].tolist()))
        return ToxicityModel(term_weights, thresholds if term_weights else np.empty(0))

    def fit(
        self, grades: np.ndarray, config: ToxicityTrainingConfig
    ) -> tuple[np.ndarray, np.ndarray]:
        """Fit weights and thresholds by penalised maximum likelihood, using Adam with lower bounds.

        The parameters are the weights, the first threshold, and the gaps that keep later thresholds ordered.
        """
        n_terms = len(self.terms)
        max_grade = grades.max(initial=0)
        bounds = np.concatenate(
            [
                np.zeros(n_terms),
                np.where(np.arange(max_grade), _MIN_THRESHOLD_GAP, -np.inf),
            ]
        )
        params = np.concatenate([np.zeros(n_terms), np.ones(max_grade)])
        first_moment, second_moment = np.zeros((2, len(params)))
        for step in range(1, config.steps + 1):
            gradient = self._gradient(
                params[:n_terms], np.cumsum(params[n_terms:]), grades
            )
            gradient[:n_terms] += config.l1 + config.l2 * params[:n_terms]
            first_moment += 0.1 * (gradient - first_moment)
            second_moment += 0.05 * (gradient**2 - second_moment)
            direction = (
                first_moment
                / (1 - 0.9**step)
                / (np.sqrt(second_moment / (1 - 0.95**step)) + 1e-9)
            )
            params = np.maximum(
                params - 0.2 * (1 - step / config.steps) * direction, bounds
            )
        return params[:n_terms], np.cumsum(params[n_terms:])

    def _gradient(
        self, weights: np.ndarray, thresholds: np.ndarray, grades: np.ndarray
    ) -> np.ndarray:
        """Compute the negative log-likelihood gradient, where P(grade = k) = P(grade >= k) - P(grade > k)."""
        scores = self.scores(weights)
        cutpoints = np.concatenate([[-np.inf], thresholds, [np.inf]])
        prob_below = sigmoid(cutpoints[grades] - scores)
        prob_above = sigmoid(scores - cutpoints[grades + 1])
        gap_term = (1 / np.expm1(np.diff(cutpoints)))[grades]
        score_grad = self.importance * (prob_above - prob_below)
        cutpoint_grad = np.bincount(
            grades, self.importance * (prob_below + gap_term), len(cutpoints)
        )
        cutpoint_grad -= np.bincount(
            grades + 1, self.importance * (prob_above + gap_term), len(cutpoints)
        )
        weight_grad = np.bincount(
            self.columns, score_grad[self.rows] * self.values, len(weights)
        )
        return np.concatenate(
            [weight_grad, np.cumsum(cutpoint_grad[-2:0:-1])[::-1]], dtype=float
        )


def _prediction_column(model: ToxicityModel) -> Column:
    return make_text_udf(
        model.predict, "severity double, grade int, probability double"
    )("text")


def _build_training_matrix(
    docs: DataFrame, labels: DataFrame, config: ToxicityTrainingConfig
) -> _TrainingMatrix:
    """Count the sample's terms on the executors and collect counts only for the significant terms."""
    sample = sample_balanced_by_label(
        docs.select("doc_id", "text"), labels, config.sample_size
    )
    counts = make_text_udf(_terms_and_counts, "term array<string>, count array<int>")(
        "document.text"
    )
    with set_aside(
        sample.select("order", "label", "weight", counts.alias("counts"))
    ) as counts_df:
        documents = counts_df.drop("counts").toArrow().sort_by("order")
        grades = documents["label"].to_numpy()
        weights = documents["weight"].to_numpy()
        doc_terms = counts_df.select(
            "order", "label", F.inline(F.arrays_zip("counts.term", "counts.count"))
        )
        vocab = _select_significant_terms(
            doc_terms, np.count_nonzero(grades) / max(len(grades), 1), config
        )
        entries = (
            doc_terms.join(F.broadcast(vocab), "term")
            .select("order", "term", "count")
            .toArrow()
        )
    entries = entries.sort_by([("term", "ascending"), ("order", "ascending")])
    terms = entries["term"].combine_chunks().dictionary_encode()
    return _TrainingMatrix(
        terms=terms.dictionary.to_numpy(zero_copy_only=False),
        labels=grades,
        importance=weights * len(weights) / max(weights.sum(), 1),
        rows=np.searchsorted(
            documents["order"].to_numpy(), entries["order"].to_numpy()
        ),
        columns=terms.indices.to_numpy().astype(np.intp),
        values=np.log1p(entries["count"].to_numpy()),
    )


def _terms_and_counts(text: str) -> tuple[list[str], list[int]]:
    counts = count_terms(text)
    return list(counts), list(counts.values())


def _select_significant_terms(
    doc_terms: DataFrame, toxic_rate: float, config: ToxicityTrainingConfig
) -> DataFrame:
    """Select the terms that are significantly over-represented in toxic documents, using a G-test."""
    toxic = F.col("label") > 0
    terms = doc_terms.groupBy("term").agg(
        F.count_if(toxic).alias("toxic"), F.count_if(~toxic).alias("harmless")
    )
    total = F.col("toxic") + F.col("harmless")

    def g_component(observed: Column, rate: float) -> Column:
        return F.when(
            observed > 0, 2 * observed * F.log(F.try_divide(observed, total * rate))
        ).otherwise(0.0)

    g_statistic = g_component(F.col("toxic"), toxic_rate) + g_component(
        F.col("harmless"), 1 - toxic_rate
    )
    significant = terms.filter(
        (F.col("toxic") > total * toxic_rate) & (g_statistic >= config.min_evidence)
    )
    return (
        significant.orderBy(g_statistic.desc(), "term")
        .limit(config.max_terms)
        .select("term")
    )
