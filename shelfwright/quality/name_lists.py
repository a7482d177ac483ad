"""Validate the manually maintained name-matching rules against the names in the source data.

Rules match exactly, so a renamed site or an extra space silently stops a location or point-of-sale
account from matching its rule.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfwright.sources.rules import Rules
from shelfwright.sources.shop import Sources

_FINDING_COLUMNS = ["finding", "rule_kind", "match_text", "source_text", "source_rows"]


def audit_rules(sources: Sources) -> DataFrame:
    """Return one row per finding: ``unused_rule``, ``near_miss`` or, for unlisted sites, ``never_sells``."""
    rules = Rules(sources["report_rules"])
    levels = sources["inventory_levels"]
    orders = rules.with_sales_location(sources["shop_orders"])
    sites = _summarise_sites(sources["locations"], levels, orders)
    names_by_subject = {
        "site": sites.select("inventory_location", "source_rows"),
        "shop": levels.groupBy("schema_src").count(),
        "customer": orders.groupBy("customer_name").count(),
    }
    source_names = reduce(
        DataFrame.union,
        [df.select(F.lit(subject), "*") for subject, df in names_by_subject.items()],
    )
    rule_findings = _rule_findings(
        sources["report_rules"],
        source_names.toDF("subject", "source_text", "source_rows"),
    )
    sites_without_sales = rules.without_warehouses(
        rules.without_excluded_locations(sites.filter("NOT sells"))
    )
    site_findings = sites_without_sales.selectExpr(
        "*", "'never_sells' AS finding", "inventory_location AS source_text"
    )
    return rule_findings.unionByName(site_findings, allowMissingColumns=True).select(
        _FINDING_COLUMNS
    )


def _summarise_sites(
    locations: DataFrame, levels: DataFrame, orders: DataFrame
) -> DataFrame:
    """Count updates per location name in the stock feed, and set ``sells`` if any of its IDs has orders."""
    location_names = locations.dropna().selectExpr(
        "id AS location_id", "name AS inventory_location"
    )
    sales_locations = orders.selectExpr(
        "sales_location_id AS location_id", "true AS sells"
    ).distinct()
    return (
        location_names.distinct()
        .join(levels.groupBy("location_id").count(), "location_id", "left")
        .join(sales_locations, "location_id", "left")
        .groupBy("inventory_location")
        .agg(
            F.sum("count").alias("source_rows"),
            F.bool_or(F.isnotnull("sells")).alias("sells"),
        )
        .filter("source_rows > 0")
    )


def _rule_findings(report_rules: DataFrame, source_names: DataFrame) -> DataFrame:
    subject = F.expr(
        "decode(rule_kind, 'shop_market', 'shop', 'customer_location', 'customer', 'site')"
    )
    rule_keys = report_rules.select("rule_kind", "match_text")
    normalised_rules = rule_keys.withColumns(
        {"subject": subject, "loose": _normalise_text("match_text")}
    )
    normalised_matches = source_names.withColumn(
        "loose", _normalise_text("source_text")
    ).join(normalised_rules, ["subject", "loose"])
    unused_rules = rule_keys.join(
        normalised_matches.filter("source_text = match_text"),
        rule_keys.columns,
        "left_anti",
    )
    near_misses = normalised_matches.join(
        rule_keys.toDF("rule_kind", "source_text"),
        ["rule_kind", "source_text"],
        "left_anti",
    )
    return near_misses.withColumn("finding", F.lit("near_miss")).unionByName(
        unused_rules.selectExpr("*", "'unused_rule' AS finding", "0L AS source_rows"),
        allowMissingColumns=True,
    )


def _normalise_text(text_col: str) -> Column:
    return F.replace(F.lower(text_col), F.lit(" "))
