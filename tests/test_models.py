"""Tests for the models on held-out data, synthetic patterns and degenerate inputs."""

from __future__ import annotations

import math
from datetime import date

import numpy as np
import pytest
from pyspark.sql import functions as F

from shelfwright.models import assortment, categories, forecast, queries, segments
from shelfwright.registry import discover_reports
from shelfwright.workspace import map_concurrently
from tests.made_up import october
from tests.support import assert_same_rows, collect_sorted_rows, expected

STORE_DAY_COLUMNS = [
    "date",
    "inventory_location",
    "msa",
    "variant_id",
    "inventory_quantity",
    "sku_sales_quantity",
]


@pytest.mark.parametrize("tables", ["odd_folder", "empty_folder"])
def test_models_return_finite_values_on_edge_case_and_empty_tables(
    spark, request, tables
):
    folder = request.getfixturevalue(tables)
    models = [
        report
        for report in discover_reports().values()
        if report.__module__ == queries.__name__
    ]
    for rows in map_concurrently(
        spark, lambda model: model(spark, folder).collect(), models
    ):
        assert all(
            math.isfinite(value)
            for row in rows
            for value in row
            if isinstance(value, float)
        )


def test_forecast_beats_seasonal_naive_baseline(spark, medium_folder):
    result = queries.demand_forecast(spark, medium_folder).toArrow()
    oracle = expected(medium_folder)
    grid_sql = """
        SELECT schema_src, variant_id, date,
               sum(if(local_order_date = date, sku_sales_quantity, 0))::BIGINT AS actual_quantity,
               sum(if(local_order_date = date - 7, sku_sales_quantity, 0))::BIGINT AS baseline_quantity
        FROM (SELECT *, DATE '2020-11-09' + unnest(range(7))::INT AS date FROM daily_sku_sales)
        WHERE variant_id IS NOT NULL GROUP BY ALL HAVING min(local_order_date) < DATE '2020-11-09'
    """
    assert_same_rows(
        result.drop_columns("forecast"),
        oracle.query(grid_sql, uses=["daily_sku_sales"]),
    )
    min_forecast, rmse_ratio = oracle.row(
        """
        SELECT min(lowest), sum(ours) / sum(naive)
        FROM (SELECT min(forecast) AS lowest, sqrt(avg((forecast - actual_quantity) ** 2)) AS ours,
                     sqrt(avg((baseline_quantity - actual_quantity) ** 2)) AS naive
              FROM result GROUP BY schema_src, variant_id)
        """,
        result=result,
    )
    assert min_forecast >= 0
    assert rmse_ratio < 0.8


def test_forecast_has_no_data_leakage_from_forecast_week(spark, small_folder):
    start = date(2020, 11, 9)
    sales_df = spark.createDataFrame(expected(small_folder).table("daily_sku_sales"))
    forecasts = [
        forecast.forecast_week(input_df, start, date(2020, 9, 9)).drop(
            "actual_quantity"
        )
        for input_df in (sales_df, sales_df.where(F.col("local_order_date") < start))
    ]
    assert_same_rows(*forecasts)


def test_category_imputation_accuracy_on_held_out_variants(spark, medium_folder):
    result = queries.category_imputation(spark, medium_folder).toArrow()
    oracle = expected(medium_folder)
    latest_listings_sql = """
        SELECT DISTINCT ON (variant_id) variant_id, product_name, category AS macro_category,
               if(category IS NULL, 'unlabelled', if(variant_id % 5 = 0, 'test', 'train')) AS split
        FROM (SELECT *, nullif(macro_category, '0') AS category FROM catalog_loads)
        WHERE product_name IS NOT NULL AND variant_id != 1
        ORDER BY variant_id, load_date DESC, category DESC NULLS LAST, product_name DESC
    """
    assert_same_rows(
        result.drop_columns("predicted_category"), oracle.query(latest_listings_sql)
    )
    assert result["predicted_category"].null_count == 0
    accuracy_sql = "SELECT avg((predicted_category = macro_category)::INT) FROM result WHERE split = 'test'"
    assert oracle.row(accuracy_sql, result=result)[0] > 0.7


@pytest.mark.parametrize(
    ("scale", "least_rows", "least_accuracy"), [("sf0.01", 30, 0), ("sf0.1", 300, 0.8)]
)
def test_category_imputation_beats_majority_class_baseline(
    spark, data_folder, scale, least_rows, least_accuracy
):
    result = (
        queries.category_imputation(spark, f"{data_folder}/{scale}")
        .toArrow()
        .to_pandas()
    )
    train, test = (result[result.split == split] for split in ("train", "test"))
    baseline_accuracy = (
        test.macro_category == train.macro_category.mode().min()
    ).mean()
    assert len(test) >= least_rows
    assert (test.predicted_category == test.macro_category).mean() >= max(
        baseline_accuracy + 0.15, least_accuracy
    )


def test_category_prediction_ignores_case_and_test_labels(spark):
    rows = [
        (1, "Süße Brause", "Drinks", "train"),
        *[(variant_id, "Salted Nuts", "Snacks", "train") for variant_id in (2, 3)],
        (5, "SÜSSE", "Pets", "test"),
        (6, "", None, "unlabelled"),
    ]
    variants_df = spark.createDataFrame(
        rows, ["variant_id", "product_name", "macro_category", "split"]
    )
    predictions = dict(
        collect_sorted_rows(
            categories.predict_categories(variants_df),
            "variant_id",
            "predicted_category",
        )
    )
    assert (predictions[5], predictions[6]) == ("Drinks", "Snacks")
    single_class_df = categories.predict_categories(variants_df.where("variant_id > 1"))
    assert set(collect_sorted_rows(single_class_df, "predicted_category")) == {
        ("Snacks",)
    }


def test_segments_explain_variance_in_weekday_demand(spark, medium_folder):
    result = queries.demand_segments(spark, medium_folder).toArrow().to_pandas()
    result = result.set_index("variant_id").sort_index()
    sales = (
        expected(medium_folder)
        .table("daily_sku_sales")
        .drop_null()
        .to_pandas(date_as_object=False)
    )
    sales = sales[sales.sku_sales_quantity > 0]
    by_weekday = sales.groupby(["variant_id", sales.local_order_date.dt.weekday])
    units = by_weekday.sku_sales_quantity.sum().unstack(fill_value=0)
    units = units[units.sum(axis=1) >= 30]
    profiles = units.div(units.sum(axis=1), axis=0)
    distances = np.linalg.norm(
        profiles - profiles.groupby(result.segment).transform("mean"), axis=1
    )

    assert result.units_sold.to_dict() == units.sum(axis=1).to_dict()
    assert result.distance.to_numpy() == pytest.approx(distances)
    assert set(result.segment) == {0, 1, 2, 3}
    assert (distances**2).sum() < 0.7 * (
        (profiles - profiles.mean()) ** 2
    ).to_numpy().sum()


def test_assigns_one_segment_per_distinct_profile_when_fewer_than_k(spark):
    monday = [1.0] + [0.0] * 6
    sunday = [0.0] * 6 + [1.0]
    rows = [(1, 30, sunday), (2, 30, monday), (3, 60, sunday)]
    profiles_df = spark.createDataFrame(rows, ["variant_id", "units_sold", "profile"])
    assert collect_sorted_rows(segments.segment(profiles_df)) == [
        (1, 30, 1, 0),
        (2, 30, 0, 0),
        (3, 60, 1, 0),
    ]


def test_recommends_variants_sold_by_similar_stores(spark):
    beach_sales = {1: 9, 2: 8, 3: 0, 4: 1}
    office_sales = {1: 0, 2: 1, 3: 9, 4: 8}
    sunscreen, staplers, delisted = 5, 6, 7
    sales_by_store = {
        "new beach": beach_sales,
        "beach": {**beach_sales, sunscreen: 3, delisted: 2},
        "office": {**office_sales, staplers: 9},
        "closed": dict.fromkeys(beach_sales, 0),
    }
    rows = [
        (october(8), store, "MIA", variant, 5, units)
        for store, sales in sales_by_store.items()
        for variant, units in sales.items()
    ]
    listings_df = spark.createDataFrame(
        [(variant, "NYC") for variant in range(delisted)], ["variant_id", "msa"]
    )
    recommendations_df = assortment.recommend_variants(
        spark.createDataFrame(rows, STORE_DAY_COLUMNS), listings_df
    )
    columns = [
        "variant_id",
        "recommendation_rank",
        "carrying_stores",
        "listed_in_market",
    ]
    assert collect_sorted_rows(recommendations_df, "inventory_location", *columns) == [
        ("new beach", sunscreen, 1, 1, False)
    ]
