"""Filters and lookups defined in the ``report_rules`` table. Names are always matched exactly."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


class Rules:
    """Applies report rules to other tables. Rules are unique per kind and name, so joins never duplicate rows."""

    def __init__(self, report_rules: DataFrame) -> None:
        self._rules = report_rules

    def without_excluded_locations(self, df: DataFrame) -> DataFrame:
        """Filter out rows whose ``inventory_location`` is a test, office or transit site."""
        excluded_df = self._of_kind("excluded_location", "inventory_location")
        return df.join(excluded_df, "inventory_location", "left_anti")

    def without_warehouses(self, df: DataFrame) -> DataFrame:
        """Filter out rows whose ``inventory_location`` is a warehouse, leaving the stores."""
        return df.join(
            self._of_kind("warehouse", "inventory_location"),
            "inventory_location",
            "left_anti",
        )

    def with_warehouse_flag(self, df: DataFrame) -> DataFrame:
        """Add ``is_warehouse`` for the ``inventory_location``."""
        return self._with_flag(df, "warehouse", "inventory_location", "is_warehouse")

    def with_market_rule_flag(self, df: DataFrame) -> DataFrame:
        """Add ``has_market_rule`` for the shop in ``schema_src``."""
        return self._with_flag(df, "shop_market", "schema_src", "has_market_rule")

    def with_location_market(self, df: DataFrame) -> DataFrame:
        """Add ``msa``: the market mapped to ``inventory_location``, defaulting to its first three characters."""
        markets_df = self._of_kind(
            "location_market", "inventory_location", "market AS msa"
        )
        joined_df = df.join(markets_df, "inventory_location", "left")
        return joined_df.withColumn(
            "msa", F.expr("coalesce(msa, substring(inventory_location, 1, 3))")
        )

    def with_shop_market(self, df: DataFrame, output_column: str = "msa") -> DataFrame:
        """Add the market of the shop in ``schema_src``, or null if the shop has no rule."""
        markets_df = self._of_kind(
            "shop_market", "schema_src", f"market AS {output_column}"
        )
        return df.join(markets_df, "schema_src", "left")

    def with_sales_location(self, orders_df: DataFrame) -> DataFrame:
        """Add ``customer_name``, ``sales_location_id`` and ``overridden`` to shop orders.

        Stores record walk-in sales under a point-of-sale account, and those orders have a wrong or missing location.
        """
        overrides_df = self._of_kind(
            "customer_location", "customer_name", "location_id AS till_location_id"
        )
        keyed_df = orders_df.selectExpr(
            "*", "customer__first_name || ' ' || customer__last_name AS customer_name"
        )
        return (
            keyed_df.join(overrides_df, "customer_name", "left")
            .selectExpr(
                "*",
                "coalesce(till_location_id, location_id) AS sales_location_id",
                "till_location_id IS NOT NULL AS overridden",
            )
            .drop("till_location_id")
        )

    def _with_flag(
        self, df: DataFrame, rule_kind: str, join_key: str, flag_column: str
    ) -> DataFrame:
        joined_df = df.join(
            self._of_kind(rule_kind, join_key, f"true AS {flag_column}"),
            join_key,
            "left",
        )
        return joined_df.withColumn(flag_column, F.isnotnull(flag_column))

    def _of_kind(self, rule_kind: str, join_key: str, *exprs: str) -> DataFrame:
        return self._rules.filter(F.col("rule_kind") == rule_kind).selectExpr(
            f"match_text AS {join_key}", *exprs
        )
