"""Predict a product's macro category from its name."""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import HashingTF, IndexToString, StringIndexer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwright.catalog.snapshots import PLACEHOLDER_VARIANT_ID, null_if_unassigned
from shelfwright.operators.greatest import greatest_per_key
from shelfwright.workspace import checkpoint_dataframe

# Feature hashing keeps the model size fixed regardless of the number of brands.
_WORD_BUCKETS = 2**15
_TEST_SPLIT_BUCKETS = 5


def build_variant_dataset(loads: DataFrame) -> DataFrame:
    """Return each variant's latest name and category, and its ``split``: train, test or unlabelled."""
    valid = loads.filter(
        F.isnotnull("product_name") & (F.col("variant_id") != PLACEHOLDER_VARIANT_ID)
    )
    cleaned = valid.withColumn("macro_category", null_if_unassigned("macro_category"))
    latest = greatest_per_key(
        cleaned, ["variant_id"], ["load_date", "macro_category", "product_name"]
    )
    is_test = F.col("variant_id") % _TEST_SPLIT_BUCKETS == 0
    split = (
        F.when(F.isnull("macro_category"), "unlabelled")
        .when(is_test, "test")
        .otherwise("train")
    )
    return latest.select(
        "variant_id", "product_name", "macro_category", split.alias("split")
    )


def predict_categories(variants: DataFrame) -> DataFrame:
    """Add ``predicted_category`` to all variants, using naive Bayes fitted on the training split's names."""
    # Uppercase so that "ß" and "ss" match. Digits are dropped because they only indicate pack size.
    words = F.regexp_extract_all(F.upper("product_name"), F.lit(r"\p{L}+"), 0)
    examples = checkpoint_dataframe(variants.withColumn("words", words))
    train_df = examples.filter("split = 'train'")
    if train_df.isEmpty():
        return examples.select(
            *variants.columns, F.lit(None).cast("string").alias("predicted_category")
        )
    # Use light smoothing: a single word usually determines the category, even if it was seen only once.
    stages = [
        StringIndexer(inputCol="macro_category", outputCol="label"),
        HashingTF(
            inputCol="words",
            outputCol="features",
            numFeatures=_WORD_BUCKETS,
            binary=True,
        ),
        NaiveBayes(smoothing=0.002),
    ]
    indexer, hashing_tf, classifier = Pipeline(stages=stages).fit(train_df).stages
    decoder = IndexToString(
        inputCol="prediction", outputCol="predicted_category", labels=indexer.labels
    )
    predictions = decoder.transform(
        classifier.transform(hashing_tf.transform(examples))
    )
    return predictions.select(*variants.columns, "predicted_category")
