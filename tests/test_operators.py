"""Test sliced and skew-safe operators against their naive equivalents."""

from __future__ import annotations

from dataclasses import replace
from datetime import date, datetime, timedelta
from random import Random

import pyarrow as pa
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from shelfwright.functions.numbers import ceil_div, floor_div
from shelfwright.functions.times import (
    hour_start,
    timestamp_ntz_literal,
    seconds_between,
)
from shelfwright.operators.components import with_connected_component
from shelfwright.operators.days import with_trailing_totals, with_run_number
from shelfwright.operators.greatest import greatest_per_key
from shelfwright.operators.joins import (
    as_of_join,
    broadcast_if_small,
    skew_safe_left_join,
    null_safe_semi_join,
    null_safe_anti_join,
)
from shelfwright.operators.percentiles import exact_percentiles
from shelfwright.operators.series import SeriesSpec
from tests.made_up import october
from tests.support import assert_same_rows, collect_sorted_rows, initial_plan, to_spark


@pytest.fixture(scope="module")
def frame(spark):
    return lambda **columns: to_spark(spark, pa.table(columns))


@pytest.fixture(scope="module")
def series_rows(frame):
    """Return skewed data that includes a hot key, a null key and a single-row key."""
    rng = Random(3)
    keys = ["hot"] * 1500 + [None] * 200 + ["cold"] * 20 + ["single"]
    times = rng.sample(range(-5_000, 5_000), len(keys))
    return frame(
        key=keys,
        time=times,
        value=[rng.choice([None, None, None, -2, 0, 5]) for _ in keys],
    )


@pytest.fixture(params=["one slice", "coarse", "one row each", "sampled"])
def series(request, spark):
    slice_exprs = {
        "one slice": F.lit(0),
        "coarse": F.floor(F.col("time") / 300),
        "one row each": F.col("time"),
    }
    # Stop AQE from coalescing this small dataset into a single range partition.
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    yield SeriesSpec(["key"], ["time"], slice_exprs.get(request.param))
    spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")


@pytest.mark.parametrize("long_slices", [False, True])
def test_with_neighbours_matches_lag_and_lead(series_rows, series, long_slices):
    series = replace(series, long_slices=long_slices)
    window = Window.partitionBy("key").orderBy("time")
    neighbours = {
        "before": F.lag("value").over(window),
        "after": F.lead("time").over(window),
    }
    expected_df = series_rows.withColumns(neighbours)
    assert_same_rows(
        series.with_neighbours(series_rows, {"before": "value"}, {"after": "time"}),
        expected_df,
    )


def test_running_total_matches_window_sum(series_rows, series):
    key_window = Window.partitionBy("key")
    sums = {
        "so_far": F.sum("time").over(key_window.orderBy("time")),
        "total": F.sum("time").over(key_window),
    }
    expected_df = series_rows.withColumns(sums)
    actual_df = series.with_running_total(
        series_rows, "so_far", F.col("time"), total="total"
    )
    assert_same_rows(actual_df.select(expected_df.columns), expected_df)


def test_with_last_known_forward_fills_across_all_null_slices(series_rows, series):
    last_non_null = F.last("value", ignorenulls=True).over(
        Window.partitionBy("key").orderBy("time")
    )
    actual_df = series.with_last_known(series_rows, "known", F.col("value"))
    assert_same_rows(actual_df, series_rows.withColumn("known", last_non_null))


def test_gaps_only_forward_fills_null_rows_and_drops_non_null_rows(series_rows, series):
    last_non_null = F.last("value", ignorenulls=True).over(
        Window.partitionBy("key").orderBy("time")
    )
    actual_df = series.with_last_known(
        series_rows, "known", F.col("value"), gaps_only=True
    )
    assert_same_rows(
        actual_df,
        series_rows.withColumn("known", last_non_null).filter("value IS NULL"),
    )


def test_only_one_duplicate_row_gets_lead_value_from_next_slice(frame):
    df = frame(time=[1, 1, 1, 2])
    actual_df = SeriesSpec([], ["time"], F.col("time")).with_neighbours(
        df, following={"next": "time"}
    )
    assert collect_sorted_rows(actual_df) == [(1, 1), (1, 1), (1, 2), (2, None)]


def test_greatest_per_key_orders_nulls_lowest_and_strings_by_code_point(frame):
    df = frame(
        key=[1, 1, 1, None, None],
        text=[None, "￿", "😀", None, None],
        number=[9, 9, None, None, 0],
    )
    assert collect_sorted_rows(greatest_per_key(df, ["key"], ["text", "number"])) == [
        (None, None, 0),
        (1, "😀", None),
    ]


def test_as_of_join_matches_brute_force_lookup(frame):
    rng, start = Random(5), datetime(2020, 10, 4)
    times = [start + timedelta(minutes=7 * step) for step in range(60)]
    states = {
        (key, time): rng.randrange(100)
        for key in (1, 2)
        for time in rng.sample(times[5:], 8)
    }
    events = [
        (rng.choice([1, 1, 2, 3, None]), rng.choice([*times, None])) for _ in range(400)
    ]

    def get_state_as_of(key, time):
        latest_time = max(
            (
                ts
                for state_key, ts in states
                if state_key == key and time and ts <= time
            ),
            default=None,
        )
        return latest_time, states.get((key, latest_time))

    keys, event_times = zip(*events)
    state_times, levels = zip(*(get_state_as_of(*event) for event in events))
    history_df = frame(
        key=[key for key, _ in states],
        since=[ts for _, ts in states],
        level=list(states.values()),
    )
    joined_df = as_of_join(
        frame(key=keys, at=event_times), history_df, ["key"], "at", "since"
    )
    assert_same_rows(
        joined_df, frame(key=keys, at=event_times, since=state_times, level=levels)
    )


def test_skew_safe_left_join_matches_standard_left_join(frame):
    parents_df = frame(id=[1, 1, 2, None], name=list("abcd"))
    children_df = frame(id=[1, 1, 3, None], size=[4, 4, 5, 6])
    assert_same_rows(
        skew_safe_left_join(parents_df, children_df, "id"),
        parents_df.join(children_df, "id", "left"),
    )


def test_null_safe_joins_match_null_keys_without_duplicating_rows(frame):
    df = frame(a=[1, 1, None, 2], b=[None, 1, None, 2])
    keys_df = frame(a=[1, 1, None, 3], b=[None, None, None, 3])
    assert collect_sorted_rows(null_safe_semi_join(df, keys_df)) == [
        (None, None),
        (1, None),
    ]
    assert collect_sorted_rows(null_safe_anti_join(df, keys_df)) == [(1, 1), (2, 2)]


@pytest.mark.parametrize(("limit", "is_broadcast"), [(10, True), (9, False)])
def test_broadcasts_only_within_row_limit(spark, limit, is_broadcast):
    large_df = spark.range(200_000).selectExpr("id % 10 AS key")
    joined_df = large_df.join(
        broadcast_if_small(large_df.groupBy("key").count(), limit), "key"
    )
    assert ("BroadcastHashJoin" in initial_plan(joined_df)) == is_broadcast
    assert joined_df.count() == 200_000


def test_exact_percentiles_use_nearest_rank(frame):
    df = frame(key=[1] * 11 + [2], value=[*range(1, 10), 9, None, None])
    percentiles_df = exact_percentiles(
        df, ["key"], "value", {"p50": 50, "p51": 51, "p90": 90}
    )
    assert collect_sorted_rows(percentiles_df) == [
        (1, 10, 1, 5, 6, 9),
        (2, 0, 1, None, None, None),
    ]


def test_trailing_totals_span_period_boundaries(frame):
    rng, start = Random(9), date(1969, 11, 20)
    days = [start + timedelta(days=offset) for offset in range(120)]
    amounts = {day: rng.randint(-2, 9) for day in rng.sample(days, 50)}
    totals_df = with_trailing_totals(
        frame(key=[1] * 120 + [2, None], date=[*days, start, start]),
        frame(key=[1] * 50, date=list(amounts), amount=list(amounts.values())),
        ["key"],
        "amount",
        {"week": range(1, 8)},
    )
    expected_totals = [
        sum(amounts.get(day - timedelta(days=lag), 0) for lag in range(1, 8))
        for day in days
    ]
    assert collect_sorted_rows(totals_df) == [
        (None, start, 0),
        *zip([1] * 120, days, expected_totals),
        (2, start, 0),
    ]


def test_run_number_increments_on_date_gaps_and_value_changes(frame):
    days = [october(day) for day in (1, 2, 3, 4, 6, 7)]
    df = frame(key=[1] * 6, day=days, value=[None, None, 5, None, None, None])
    runs_df = with_run_number(df, ["key"], "day", "run", same=["value"])
    assert [run for _, run in collect_sorted_rows(runs_df, "day", "run")] == [
        1,
        1,
        2,
        3,
        4,
        4,
    ]


def test_connected_components_handle_long_chains_and_hubs(frame):
    chain = Random(7).sample(range(600), 600)
    src = [*chain[:-1], *[1000] * 300, 2000]
    dst = [*chain[1:], *range(1001, 1301), 2000]
    labelled_df = with_connected_component(
        frame(node=sorted({*src, *dst, 3000})), frame(a=src, b=dst)
    )
    components_df = labelled_df.groupBy("component").agg(
        F.min("node").alias("low"), F.max("node"), F.count("*")
    )
    singletons = [(2000, 2000, 1), (3000, 3000, 1)]
    assert collect_sorted_rows(components_df.drop("component")) == [
        (0, 599, 600),
        (1000, 1300, 301),
        *singletons,
    ]


def test_floor_div_and_ceil_div_round_negatives_correctly(frame):
    value = F.col("value")
    df = frame(value=[-5, -4, 5]).select(floor_div(value, 4), ceil_div(value, 4))
    assert collect_sorted_rows(df) == [(-2, -1), (-1, -1), (1, 2)]


def test_time_arithmetic_ignores_session_time_zone(spark):
    sydney_dst_gap_time = datetime(2020, 10, 4, 2, 30)
    time = timestamp_ntz_literal(sydney_dst_gap_time)
    one_ms_earlier = timestamp_ntz_literal(
        sydney_dst_gap_time - timedelta(milliseconds=1)
    )
    df = spark.range(1).select(
        hour_start(time),
        seconds_between(timestamp_ntz_literal(datetime(2020, 10, 4)), time),
        seconds_between(time, one_ms_earlier),
    )
    assert collect_sorted_rows(df) == [(datetime(2020, 10, 4, 2), 9_000, -1)]
