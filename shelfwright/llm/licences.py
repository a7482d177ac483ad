"""Licence detection in document text.

Each paragraph is classified by multinomial logistic regression on word unigrams and bigrams. The intercept of
the ``unknown`` class and a temperature are calibrated on a holdout set. A predicted licence family is
confirmed only if the paragraph also contains most of one of that family's templates.

No labelled data is required. Positive examples are templates augmented with word dropout and corpus text;
negatives are corpus paragraphs and legal-sounding sentences. The model is trained with Spark ML, and its size
is determined by the templates. The scan uses only column expressions and requires no shuffle.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import regex
import xxhash
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import CountVectorizerModel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfwright.functions.arrays import nested_literal, let, make_struct
from shelfwright.functions.numbers import positive_hash
from shelfwright.llm.notices import HARD_NEGATIVES, TEMPLATES
from shelfwright.llm.probabilities import fit_calibration
from shelfwright.llm.texts import split_paragraphs
from shelfwright.workspace import set_aside

UNKNOWN = "unknown"
_WORD_SEPARATOR_PATTERN = r"[^\p{L}\p{N}]+"
_SPARK_HASH_SEED = 42
_CALIBRATION_STRIDE = 5


@dataclass(frozen=True)
class LicenceTrainingConfig:
    """Training hyperparameters: ``variants`` examples per template and at most ``prose_size`` corpus paragraphs."""

    prose_size: int = 1000
    variants: int = 30
    dropout_percent: int = 8
    penalty: float = 2e-4
    l1_share: float = 0.5
    iterations: int = 40


class NgramIndex:
    """A vocabulary that assigns integer ids to the word unigrams and bigrams in the given sentences."""

    def __init__(self, sentences: Sequence[str]) -> None:
        tokenized = [self.words_of(sentence) for sentence in sentences]
        self.words = {
            word: ngram_id
            for ngram_id, word in enumerate(sorted(set().union(*tokenized)))
        }
        bigrams = sorted({bigram for words in tokenized for bigram in pairwise(words)})
        self.pairs = {
            bigram: ngram_id for ngram_id, bigram in enumerate(bigrams, len(self.words))
        }

    def __len__(self) -> int:
        return len(self.words) + len(self.pairs)

    @staticmethod
    def words_of(sentence: str) -> list[str]:
        """Split a sentence into lowercase alphanumeric tokens."""
        return [
            word
            for word in regex.split(_WORD_SEPARATOR_PATTERN, sentence.lower())
            if word
        ]

    def pairs_of(self, sentence: str) -> list[int]:
        """Return the sorted, distinct bigram ids of an indexed sentence."""
        return sorted(
            {self.pairs[bigram] for bigram in pairwise(self.words_of(sentence))}
        )

    def found_in(self, paragraph: Column) -> Column:
        """Return the distinct ids of a paragraph's in-vocabulary unigrams and bigrams."""
        # Spark map lookups are linear scans, so hash the words into many small maps.
        buckets = [{} for _ in range(2 * len(self.words))]
        bigram_maps = [{} for _ in self.words]
        for word, ngram_id in self.words.items():
            spark_hash = xxhash.xxh64_intdigest(word.encode(), _SPARK_HASH_SEED) >> 1
            buckets[spark_hash % len(buckets)][word] = ngram_id
        for (word, next_word), ngram_id in self.pairs.items():
            bigram_maps[self.words[word]][next_word] = ngram_id

        def lookup_unigram(word: Column) -> Column:
            return nested_literal(buckets, "array<map<string, int>>")[
                positive_hash(word) % len(buckets)
            ][word]

        def lookup_ngrams(words: Column) -> Column:
            def lookup_bigram(first_id: Column, index: Column) -> Column:
                return nested_literal(bigram_maps, "array<map<string, int>>")[first_id][
                    F.get(words, index + 1)
                ]

            unigram_ids = F.transform(words, lookup_unigram)
            return let(
                unigram_ids, lambda ids: F.concat(ids, F.transform(ids, lookup_bigram))
            )

        return F.array_compact(
            F.array_distinct(
                let(F.split(F.lower(paragraph), _WORD_SEPARATOR_PATTERN), lookup_ngrams)
            )
        )


@dataclass(frozen=True, eq=False)
class LicenceModel:
    """Calibrated ``weights`` per n-gram and class. Class 0 is unknown, followed by the licence families in order."""

    templates: Mapping[str, Sequence[str]]
    grams: NgramIndex
    weights: np.ndarray
    intercepts: np.ndarray

    def likeliest(self, ngram_ids: Column) -> Column:
        """Predict the most likely class ``label`` and its ``probability`` from a paragraph's n-grams."""
        weights = nested_literal(self.weights.round(4).tolist(), "array<array<double>>")
        intercepts = nested_literal(self.intercepts.round(4).tolist(), "array<double>")

        def select_top_class(logits: Column) -> Column:
            def build_prediction(max_logit: Column) -> Column:
                exp_sum = F.aggregate(
                    logits,
                    F.lit(0.0),
                    lambda acc, logit: acc + F.exp(logit - max_logit),
                )
                return make_struct(
                    label=F.array_position(logits, max_logit) - 1,
                    probability=1 / exp_sum,
                )

            return let(F.array_max(logits), build_prediction)

        def add_ngram_weights(logits: Column, ngram_id: Column) -> Column:
            return F.zip_with(
                logits, weights[ngram_id], lambda logit, weight: logit + weight
            )

        return F.aggregate(ngram_ids, intercepts, add_ngram_weights, select_top_class)

    def likeness(self, ngram_ids: Column, label: Column) -> Column:
        """Return the class's best template containment: the fraction of a template's bigrams in ``ngram_ids``."""
        bigrams_by_class = [
            [],
            *(
                [self.grams.pairs_of(text) for text in texts]
                for texts in self.templates.values()
            ),
        ]
        template_bigrams = nested_literal(bigrams_by_class, "array<array<array<int>>>")[
            label
        ]
        return F.array_max(
            F.transform(
                template_bigrams,
                lambda bigrams: F.size(F.array_intersect(bigrams, ngram_ids))
                / F.size(bigrams),
            )
        )


def scan_licences(
    docs: DataFrame, model: LicenceModel, min_containment: float = 0.6
) -> DataFrame:
    """Detect licences, returning ``doc_id``, ``licence``, ``families`` and ``findings`` for each input row.

    A finding is a paragraph classified as a licence family. It holds the paragraph index, the ``family``, its
    ``probability``, the best template containment (``likeness``), and whether that meets ``min_containment``
    (``confirmed``). ``families`` lists the confirmed families. ``licence`` is the most likely of them, with ties
    going to the name that sorts last, or ``unknown`` if there are none, as for null and empty texts.

    Every paragraph is scanned regardless of text length. Duplicate rows get identical results, and empty input
    produces an empty result.
    """

    def classify_paragraph(paragraph: Column, index: Column) -> Column:
        def build_finding(ngram_ids: Column) -> Column:
            return let(
                model.likeliest(ngram_ids),
                lambda prediction: F.when(
                    prediction["label"] > 0,
                    make_struct(
                        paragraph=index,
                        family=F.lit([UNKNOWN, *model.templates])[prediction["label"]],
                        probability=prediction["probability"],
                        likeness=model.likeness(ngram_ids, prediction["label"]),
                    ),
                ),
            )

        return let(model.grams.found_in(paragraph), build_finding)

    predictions = F.array_compact(
        F.transform(split_paragraphs("text"), classify_paragraph)
    )
    findings = F.transform(
        predictions,
        lambda finding: finding.withField(
            "confirmed", finding["likeness"] >= min_containment
        ),
    )
    confirmed = F.filter("findings", lambda finding: finding["confirmed"])
    ranked = F.transform(
        confirmed,
        lambda finding: make_struct(
            probability=finding["probability"], family=finding["family"]
        ),
    )
    return docs.select("doc_id", findings.alias("findings")).select(
        "doc_id",
        F.coalesce(F.array_max(ranked)["family"], F.lit(UNKNOWN)).alias("licence"),
        F.sort_array(F.array_distinct(confirmed["family"])).alias("families"),
        "findings",
    )


def fit_licence_model(
    docs: DataFrame,
    templates: Mapping[str, Sequence[str]] = TEMPLATES,
    config: LicenceTrainingConfig = LicenceTrainingConfig(),
) -> LicenceModel:
    """Train a classifier to distinguish the licence families in ``templates`` from ordinary text in ``docs``.

    Each template must have at least two words. If ``docs`` is empty, only templates and hard negatives are used.
    """
    texts_by_class = [HARD_NEGATIVES, *templates.values()]
    notices = [
        (label, text) for label, texts in enumerate(texts_by_class) for text in texts
    ]
    ngram_index = NgramIndex([text for _, text in notices])
    examples_df = _build_training_examples(docs, notices, ngram_index, config)
    vocabulary = [str(ngram_id) for ngram_id in range(len(ngram_index))]
    vectorizer = CountVectorizerModel.from_vocabulary(
        vocabulary, inputCol="grams", outputCol="features"
    )
    estimator = LogisticRegression(
        family="multinomial",
        regParam=config.penalty,
        elasticNetParam=config.l1_share,
        maxIter=config.iterations,
        standardization=False,
    )
    is_holdout = F.col("draw") % _CALIBRATION_STRIDE == 0
    # The dataset is small. A single sorted partition fixes the summation order, making training deterministic.
    with set_aside(
        examples_df.repartition(1).sortWithinPartitions("draw", "label")
    ) as sorted_df:
        features_df = vectorizer.transform(sorted_df)
        model = estimator.fit(features_df.filter(~is_holdout))
        holdout_rows = (
            model.transform(features_df.filter(is_holdout))
            .select("rawPrediction", "label")
            .collect()
        )

    logits = np.array([row[0].toArray() for row in holdout_rows])
    labels = np.array([row[1] for row in holdout_rows])
    temperature, shift = fit_calibration(logits, labels, shifts=np.linspace(-3, 3, 13))
    intercepts = model.interceptVector.toArray() + shift * np.eye(len(templates) + 1)[0]
    weights = model.coefficientMatrix.toArray().T
    return LicenceModel(
        templates, ngram_index, weights / temperature, intercepts / temperature
    )


def _build_training_examples(
    docs: DataFrame,
    notices: Sequence[tuple[int, str]],
    ngram_index: NgramIndex,
    config: LicenceTrainingConfig,
) -> DataFrame:
    """Build ``label`` and ``grams`` for notices with word dropout, corpus paragraphs, and the two concatenated."""
    rows = [{"label": label, "text": text} for label, text in notices]
    notice_array = nested_literal(rows, "array<struct<label int, text string>>")
    paragraphs_df = _sample_paragraphs(docs, config.prose_size)
    # A paragraph with at least half of a template's bigrams may be a real notice, so don't use it as a negative.
    templates = nested_literal(
        [ngram_index.pairs_of(text) for label, text in notices if label],
        "array<array<int>>",
    )
    matches_template = let(
        ngram_index.found_in(F.col("prose")),
        lambda ngram_ids: F.exists(
            templates,
            lambda bigrams: 2 * F.size(F.array_intersect(bigrams, ngram_ids))
            >= F.size(bigrams),
        ),
    )
    in_context_df = paragraphs_df.filter(~matches_template).select(
        "*",
        F.explode(
            F.array(notice_array[F.col("draw") % len(notices)], F.lit(None))
        ).alias("notice"),
    )
    standalone_df = docs.sparkSession.range(len(notices) * config.variants).select(
        positive_hash("id").alias("draw"),
        notice_array[F.col("id") % len(notices)].alias("notice"),
    )
    retained_words = F.filter(
        F.split("notice.text", " "),
        lambda _, index: positive_hash("draw", index) % 100 >= config.dropout_percent,
    )
    return in_context_df.unionByName(standalone_df, allowMissingColumns=True).select(
        positive_hash("draw").alias("draw"),
        F.coalesce("notice.label", F.lit(0)).alias("label"),
        ngram_index.found_in(F.concat_ws(" ", "prose", retained_words))
        .cast("array<string>")
        .alias("grams"),
    )


def _sample_paragraphs(docs: DataFrame, sample_size: int) -> DataFrame:
    """Sample one paragraph from each of at most ``sample_size`` documents, selected by a hash of ``doc_id``."""
    sampled_ids = (
        docs.select("doc_id")
        .distinct()
        .orderBy(positive_hash("doc_id"))
        .limit(sample_size)
    )
    sampled_docs = docs.select("doc_id", "text").join(
        F.broadcast(sampled_ids), "doc_id"
    )
    sample_key = positive_hash("doc_id", F.lit("prose")).alias("draw")
    paragraphs_df = sampled_docs.select(
        sample_key, F.explode(split_paragraphs("text")).alias("prose")
    )
    return paragraphs_df.groupBy("draw").agg(
        F.min_by("prose", positive_hash("draw", "prose")).alias("prose")
    )
