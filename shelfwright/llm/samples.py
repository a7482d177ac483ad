"""Size-limited samples of labelled documents for training the classifiers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwright.functions.numbers import positive_hash
from shelfwright.llm.texts import text_or_empty
from shelfwright.operators.joins import broadcast_if_small
from shelfwright.workspace import materialize


def sample_balanced_by_label(
    docs: DataFrame, labels: DataFrame, size: int
) -> DataFrame:
    """Draw a roughly class-balanced sample of at most ``size`` documents listed in ``labels(doc_id, label)``.

    Rare classes are therefore included in full. Each row has the ``document`` as a struct, its ``label``, a
    ``weight`` that restores the original label distribution, and a random ``order``. The sample depends only
    on ids and labels. Null ids and labels are skipped, and duplicate rows count once.
    """
    valid_labels = labels.select("doc_id", "label").dropna().distinct()
    label_counts = broadcast_if_small(
        valid_labels.groupBy("label").agg(F.count("*").alias("total"))
    )
    candidates = valid_labels.join(label_counts, "label").withColumn(
        "order", positive_hash("doc_id", "label")
    )
    sampled = materialize(
        candidates.orderBy(
            F.col("order").cast("double") * F.col("total"), "order"
        ).limit(size)
    )
    weights = sampled.groupBy("label").agg(
        (F.max("total") / F.count("*")).alias("weight")
    )
    weighted = sampled.join(F.broadcast(weights), "label")
    documents = docs.withColumn("text", text_or_empty()).select(
        "doc_id", F.struct("*").alias("document")
    )
    sampled_docs = documents.join(F.broadcast(weighted), "doc_id")
    return sampled_docs.groupBy("order", "label", "weight").agg(
        F.min("document").alias("document")
    )
