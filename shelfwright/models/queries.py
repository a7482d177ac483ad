"""Forecasting and recommendation queries over a source folder."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwright.models import assortment, categories, forecast, risk, segments
from shelfwright.plans.stages import Stages
from shelfwright.settings import DEFAULTS, Settings
from shelfwright.sources.shop import Sources

_REST_OF_WEEK = timedelta(days=6)


def demand_forecast(
    spark: SparkSession, folder: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Forecast daily net sales for the week ending on the report day, alongside actual sales."""
    sales = Stages.read(spark, folder, settings).shop_sales
    return forecast.forecast_week(
        sales, settings.report_day - _REST_OF_WEEK, settings.sales_from
    )


def stockout_risk(
    spark: SparkSession, folder: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Score three-day stockout risk per store and variant for the latest week with known outcomes."""
    end = settings.report_day - timedelta(days=risk.HORIZON_DAYS)
    return risk.score_risk(
        Stages.read(spark, folder, settings).store_days, end - _REST_OF_WEEK, end
    )


def category_imputation(spark: SparkSession, folder: str) -> DataFrame:
    """Predict every variant's macro category from its name, for imputing unassigned categories."""
    loads = Sources.read(spark, folder)["catalog_loads"]
    return categories.predict_categories(categories.build_variant_dataset(loads))


def demand_segments(
    spark: SparkSession, folder: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Cluster variants into four segments by weekday sales profile, for planning delivery days."""
    return segments.segment(
        segments.build_weekday_profiles(Stages.read(spark, folder, settings).shop_sales)
    )


def assortment_recommendations(
    spark: SparkSession, folder: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Recommend for each store the ten variants it has never carried that sell best at similar stores."""
    stages = Stages.read(spark, folder, settings)
    return assortment.recommend_variants(
        stages.store_days, stages.catalog_on(F.lit(settings.report_day))
    )
