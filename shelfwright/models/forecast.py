"""Forecast next week's daily net sales per shop and variant.

Most series are too sparse to model individually, so one pooled regression learns to blend each series'
short-, medium- and long-term moving averages, scaled by the variant's day-of-week seasonality.
"""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfwright.functions.numbers import clamp_non_negative
from shelfwright.functions.times import DAYS_PER_WEEK
from shelfwright.workspace import checkpoint_dataframe

_SERIES_KEYS = ["schema_src", "variant_id"]
_MEAN_WINDOW_DAYS = {"week_mean": 7, "month_mean": 28, "year_mean": 364}
# Flat prior for a variant's day-of-week seasonality: a pseudocount of units added to each weekday.
_FLAT_PRIOR_UNITS = 10


def forecast_week(
    shop_sales: DataFrame, start: date, sales_from: date, training_weeks: int = 2
) -> DataFrame:
    """Forecast the seven days from ``start``, alongside actual sales and a previous-week baseline.

    Blend weights are fitted on the weeks just before ``start``. No data from ``start`` on leaks into a forecast.
    """
    start_dates = [
        start - timedelta(weeks=weeks_back) for weeks_back in range(training_weeks + 1)
    ]
    examples = checkpoint_dataframe(
        _build_examples(_build_histories(shop_sales, start_dates, sales_from))
    )
    weights = _fit_blend_weights(examples.filter(F.col("start") < start))
    blend = sum(
        weight * F.col(name) for name, weight in zip(_MEAN_WINDOW_DAYS, weights)
    )
    return examples.filter(F.col("start") == start).select(
        *_SERIES_KEYS,
        "date",
        "actual_quantity",
        "baseline_quantity",
        clamp_non_negative(blend).alias("forecast"),
    )


def _build_histories(
    shop_sales: DataFrame, start_dates: list[date], sales_from: date
) -> DataFrame:
    """Compute moving averages and a ``week`` map by day offset, per start date and series with prior data."""
    sales = (
        shop_sales.filter("variant_id IS NOT NULL")
        .repartition("variant_id")
        .withColumn("start", F.explode(F.lit(start_dates)))
        .withColumns(
            {
                "age": F.datediff("start", "local_order_date"),
                "sold": F.col("sku_sales_quantity"),
            }
        )
        .filter(F.col("age") > -DAYS_PER_WEEK)
    )

    def trailing_sales(days: int) -> Column:
        return F.expr(f"sum(if(age BETWEEN 1 AND {days}, sold, 0))")

    def daily_average(units: Column, days: int) -> Column:
        history_days = F.greatest(F.datediff("start", F.lit(sales_from)), F.lit(1))
        return clamp_non_negative(units) / F.least(history_days, F.lit(days))

    by_weekday = sales.groupBy(
        *_SERIES_KEYS, "start", F.expr(f"pmod(-age, {DAYS_PER_WEEK}) AS offset")
    ).agg(
        F.max("age").alias("age"),
        F.expr("sum(if(age <= 0, sold, 0)) AS actual"),
        F.expr("sum(if(age > 0, greatest(sold, 0), 0)) AS past"),
        trailing_sales(DAYS_PER_WEEK).alias("baseline"),
        *(trailing_sales(days).alias(name) for name, days in _MEAN_WINDOW_DAYS.items()),
    )
    series = by_weekday.groupBy(*_SERIES_KEYS, "start").agg(
        F.max("age").alias("age"),
        F.expr(
            "map_from_entries(collect_list((offset, (actual, baseline, past)))) AS week"
        ),
        *(
            daily_average(F.sum(name), days).alias(name)
            for name, days in _MEAN_WINDOW_DAYS.items()
        ),
    )
    return series.filter("age > 0")


def _build_examples(histories: DataFrame) -> DataFrame:
    """Explode histories to one row per forecast day and scale the averages by the variant's seasonality."""
    daily = histories.withColumn(
        "offset", F.explode(F.lit(list(range(DAYS_PER_WEEK))))
    ).selectExpr(
        *_SERIES_KEYS,
        "start",
        "date_add(start, offset) AS date",
        "coalesce(week[offset].actual, 0) AS actual_quantity",
        "coalesce(week[offset].baseline, 0) AS baseline_quantity",
        "coalesce(week[offset].past, 0) AS past",
        *_MEAN_WINDOW_DAYS,
    )
    weekday_units = F.sum("past").over(
        Window.partitionBy("variant_id", "start", "date")
    )
    avg_units = (
        F.sum("past").over(Window.partitionBy("variant_id", "start")) / DAYS_PER_WEEK
    )
    scaled = daily.withColumn(
        "rhythm", (weekday_units + _FLAT_PRIOR_UNITS) / (avg_units + _FLAT_PRIOR_UNITS)
    )
    return scaled.withColumns(
        {name: F.col(name) * F.col("rhythm") for name in _MEAN_WINDOW_DAYS}
    )


def _fit_blend_weights(examples: DataFrame) -> list[float]:
    """Fit a weight for each moving average, falling back to equal weights without usable training data."""
    if examples.filter("actual_quantity > 0 AND year_mean > 0").isEmpty():
        return [1 / len(_MEAN_WINDOW_DAYS)] * len(_MEAN_WINDOW_DAYS)
    # The variance of a count grows with its mean. Without sample weights, the best seller would dominate.
    train_df = examples.select(
        array_to_vector(F.array(*_MEAN_WINDOW_DAYS)).alias("features"),
        F.col("actual_quantity").alias("label"),
        (1 / (F.col("month_mean") + 0.2)).alias("weight"),
    )
    regression = LinearRegression(
        solver="normal", fitIntercept=False, regParam=1e-3, weightCol="weight"
    )
    model = regression.fit(train_df)
    # Round the weights so that the forecast does not depend on task completion order.
    return [round(float(weight), 6) for weight in model.coefficients]
