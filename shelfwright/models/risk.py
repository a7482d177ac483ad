"""Estimate the probability of a stockout in the next few days for each store and variant."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfwright.functions.numbers import clamp_non_negative
from shelfwright.operators.days import day_window
from shelfwright.workspace import checkpoint_dataframe

HORIZON_DAYS = 3
_SHELF_KEYS = ["variant_id", "inventory_location"]


def score_risk(store_days: DataFrame, start: date, end: date) -> DataFrame:
    """Return daily stockout risk and the outcome per in-stock store and variant, from ``start`` to ``end``.

    A logistic regression is trained on the days whose outcome was known before ``start``.
    """
    examples = checkpoint_dataframe(
        _build_examples(store_days).filter(F.col("date") <= end)
    )
    risk = _fit_risk_model(
        examples.filter(F.col("date") < start - timedelta(days=HORIZON_DAYS))
    )
    return examples.filter(F.col("date") >= start).select(
        "date",
        "inventory_location",
        "variant_id",
        "inventory_quantity",
        "ran_out",
        risk.alias("risk"),
    )


def _build_examples(store_days: DataFrame) -> DataFrame:
    """Build examples for in-stock days. Features use data through that day; labels use only later days."""
    history_window = day_window(_SHELF_KEYS, "date", Window.unboundedPreceding, 0)
    stock = F.col("inventory_quantity")
    is_stockout = F.col("inventory_quantity") <= 0
    history = store_days.withColumns(
        {
            "usual_sales": F.avg(clamp_non_negative("sku_sales_quantity")).over(
                history_window
            ),
            "usual_stock": F.avg(clamp_non_negative(stock)).over(history_window),
            "out_share": F.avg(is_stockout.cast("int")).over(history_window),
            "ran_out": F.count_if(is_stockout).over(
                day_window(_SHELF_KEYS, "date", 1, HORIZON_DAYS)
            )
            > 0,
        }
    )
    features = F.array(
        F.log(stock),
        1 / stock,
        F.log1p(clamp_non_negative("sku_sales_quantity")),
        F.log1p(clamp_non_negative("last_7_days_sku_sales")),
        F.log(F.col("usual_sales") + 0.02),
        F.log1p("usual_stock"),
        "out_share",
    )
    return history.filter(stock > 0).select(
        "date", *_SHELF_KEYS, stock, "ran_out", features.alias("features")
    )


def _fit_risk_model(examples: DataFrame) -> Column:
    """Fit a risk expression over ``features``, or return the smoothed base rate if a class is missing."""
    stockouts, total = examples.agg(F.count_if("ran_out"), F.count("*")).first()
    if stockouts in (0, total):
        return F.lit((stockouts + 1) / (total + 2))
    feature_vector = array_to_vector("features").alias("features")
    train_df = examples.select(feature_vector, F.expr("double(ran_out) AS label"))
    model = LogisticRegression(regParam=1e-4, tol=1e-4, maxIter=30).fit(train_df)
    terms = (
        float(weight) * F.col("features")[index]
        for index, weight in enumerate(model.coefficients)
    )
    return 1 / (1 + F.exp(-sum(terms, F.lit(model.intercept))))
