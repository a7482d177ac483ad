"""Tests that compare sketches and samples with exact results."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from shelfwright.quality.feed import find_frequent_items
from shelfwright.quality.queries import approx_busiest_items, approx_feed_lag
from shelfwright.sales.queries import approx_active_assortment
from shelfwright.scorecard.queries import approx_days_of_supply_quantiles
from shelfwright.stock.counting import sample_for_cycle_count
from shelfwright.stock.queries import cycle_count_sample
from tests.support import assert_same_rows, collect_sorted_rows, expected


@pytest.fixture(params=["medium_folder", "odd_folder", "empty_folder"])
def folder(request):
    return request.getfixturevalue(request.param)


def assert_ranks_within(
    folder,
    result,
    values_sql: str,
    group_keys: str,
    quantiles: dict[str, float],
    rank_error: float,
):
    """Assert that each estimate occurs in its group's ``value`` column, within ``rank_error`` of the target rank."""
    for name, quantile in quantiles.items():
        violations = expected(folder).query(
            f"""
            SELECT {group_keys} FROM result JOIN ({values_sql}) USING ({group_keys}) GROUP BY {group_keys}
            HAVING NOT bool_or(value = {name}) OR avg((value < {name})::INT) > {quantile + rank_error}
                OR avg((value <= {name})::INT) < {quantile - rank_error}
            """,
            result=result,
        )
        assert violations.to_pylist() == []


def test_feed_lag_quantiles(spark, folder):
    result = approx_feed_lag(spark, folder).toArrow()
    values_sql = """
        SELECT schema_src, utc_time::DATE AS utc_date,
               floor(epoch(min(synced_at) - utc_time))::BIGINT AS value
        FROM stamped_updates GROUP BY schema_src, inventory_item_id, location_id, updated_at, utc_time
    """
    exact_sql = f"""
        SELECT schema_src, utc_date, count(*) AS update_count, max(value) AS max_lag_seconds
        FROM ({values_sql}) GROUP BY ALL
    """
    assert_same_rows(
        result.select(range(4)),
        expected(folder).query(exact_sql, uses=["stamped_updates"]),
    )
    quantiles = {"p50": 0.5, "p95": 0.95, "p99": 0.99}
    assert_ranks_within(
        folder, result, values_sql, "schema_src, utc_date", quantiles, 0.002
    )


def test_active_assortment_is_within_five_percent(spark, folder):
    result = approx_active_assortment(spark, folder).toArrow()
    exact = expected(folder).table("active_assortment")
    assert_same_rows(result.select(range(3)), exact.select(range(3)))
    sort_keys = [("local_order_date", "ascending"), ("schema_src", "ascending")]
    for name in ("variant_count", "order_count"):
        exact_counts = exact.sort_by(sort_keys)[name].to_pylist()
        assert result.sort_by(sort_keys)[name].to_pylist() == pytest.approx(
            exact_counts, rel=0.05, abs=2
        )


def test_busiest_items_include_all_frequent_items_and_exclude_rare_ones(spark, folder):
    violations = expected(folder).query(
        """
        FROM (SELECT schema_src, inventory_item_id, count(*) AS updates,
                     sum(count(*)) OVER (PARTITION BY schema_src) AS total
              FROM inventory_levels GROUP BY 1, 2)
        FULL JOIN result USING (schema_src, inventory_item_id)
        WHERE if(update_count IS NULL, updates >= 0.01 * total,
                 shop_rows IS DISTINCT FROM total OR updates < 0.005 * total
                     OR abs(update_count - updates) > 0.005 * total)
        """,
        result=approx_busiest_items(spark, folder).toArrow(),
    )
    assert violations.to_pylist() == []


def test_finds_frequent_items_when_cardinality_exceeds_sketch_capacity(spark):
    item_expr = "CASE WHEN id % 100 = 0 THEN -1 WHEN id % 250 = 1 THEN -2 WHEN id % 4 = 2 THEN -3 ELSE id END"
    feed_df = spark.range(400_000).selectExpr(
        "'ny' AS schema_src", f"{item_expr} AS inventory_item_id"
    )
    estimated_counts = dict(
        collect_sorted_rows(
            find_frequent_items(feed_df), "inventory_item_id", "update_count"
        )
    )
    assert estimated_counts == pytest.approx({-1: 4_000, -3: 100_000}, abs=2_000)


def test_cycle_count_samples_five_percent_per_location(spark, folder):
    sample_sizes = expected(folder).query(
        """
        SELECT location_id, location_items, count(*) AS size, count(DISTINCT inventory_item_id) AS items
        FROM result JOIN current_stock USING (location_id, inventory_item_id)
        WHERE result.inventory_quantity IS NOT DISTINCT FROM current_stock.inventory_quantity GROUP BY ALL
        """,
        uses=["current_stock"],
        result=cycle_count_sample(spark, folder).toArrow(),
    )
    expected_sql = """
        SELECT location_id, count(*) AS location_items, (count(*) + 19) // 20 AS size, size AS items
        FROM current_stock GROUP BY location_id
    """
    assert_same_rows(sample_sizes, expected(folder).query(expected_sql))


def test_cycle_count_sample_is_uniform_deterministic_and_independent(spark):
    columns = [
        "id % 2 AS location_id",
        "id div 2 AS inventory_item_id",
        "0 AS inventory_quantity",
    ]
    stock_df = spark.range(20_000).selectExpr(*columns)
    sample_df = sample_for_cycle_count(stock_df, seed=1)
    assert collect_sorted_rows(sample_df) == collect_sorted_rows(
        sample_for_cycle_count(stock_df.orderBy(F.rand(4)), seed=1)
    )
    assert collect_sorted_rows(sample_df) != collect_sorted_rows(
        sample_for_cycle_count(stock_df, seed=2)
    )
    mean_item_id, distinct_count = sample_df.agg(
        F.avg("inventory_item_id"), F.count_distinct("inventory_item_id")
    ).first()
    assert 4_600 < mean_item_id < 5_400
    assert distinct_count > 940
