"""Operators for tables with a daily grain. Rows per key are bounded by the number of days of history."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from shelfwright.functions.times import DAYS_PER_WEEK

_PERIOD_DAYS = 28


def day_window(keys: Sequence[str], date_col: str, start: int, end: int) -> WindowSpec:
    """Build a per-key range window from ``start`` to ``end`` days after each row; negative means before."""
    return (
        Window.partitionBy(*keys)
        .orderBy(F.unix_date(date_col))
        .rangeBetween(start, end)
    )


def lag_one_week(value_col: str, keys: Sequence[str], date_col: str) -> Column:
    """Return the value for the same key exactly one week earlier, or null if there is no such row."""
    return F.max(value_col).over(
        day_window(keys, date_col, -DAYS_PER_WEEK, -DAYS_PER_WEEK)
    )


def explode_day_offsets(
    df: DataFrame, date_col: str, start: int, end: int, output_col: str = "date"
) -> DataFrame:
    """Explode each row into one row per date from ``start`` to ``end`` days later, stored in ``output_col``.

    Grouping by that column gives trailing totals, including for dates that have no input row.
    """
    offset_dates = F.array(
        *(F.date_add(date_col, offset) for offset in range(start, end + 1))
    )
    return df.withColumn(output_col, F.explode(offset_dates))


def with_trailing_totals(
    df: DataFrame,
    amounts: DataFrame,
    keys: Sequence[str],
    value_col: str,
    lookbacks: Mapping[str, range],
) -> DataFrame:
    """Add a per-key sum of ``amounts`` for each {column name: days before ``date``} entry in ``lookbacks``.

    ``amounts`` must be unique by keys and ``date``. To avoid a range join, values are looked up in one
    small map per key and four-week period, which also includes the last days of the previous period.
    """
    max_lookback = max(max(lags) for lags in lookbacks.values())

    def period_index(day_offset: int) -> Column:
        return F.expr(f"(unix_date(date) + {day_offset}) div {_PERIOD_DAYS}")

    period_maps = (
        amounts.withColumn(
            "_period",
            F.explode(F.sequence(period_index(0), period_index(max_lookback))),
        )
        .groupBy(*keys, "_period")
        .agg(
            F.map_from_entries(F.collect_list(F.struct("date", value_col))).alias(
                "_by_day"
            )
        )
    )
    total_exprs = [
        " + ".join(f"coalesce(_by_day[date - {lag}], 0)" for lag in lags)
        + f" AS {name}"
        for name, lags in lookbacks.items()
    ]
    joined = df.withColumn("_period", period_index(0)).join(
        period_maps, [*keys, "_period"], "left"
    )
    return joined.selectExpr(*df.columns, *total_exprs)


def with_run_number(
    df: DataFrame,
    keys: Sequence[str],
    date_col: str,
    run_col: str,
    same: Sequence[str] = (),
) -> DataFrame:
    """Number each key's runs from 1. A run is consecutive days with equal ``same`` columns (null-safe)."""
    window = Window.partitionBy(*keys).orderBy(date_col)
    expected = F.lag(F.struct(F.date_add(date_col, 1).alias(date_col), *same)).over(
        window
    )
    is_run_start = ~expected.eqNullSafe(F.struct(date_col, *same))
    return df.withColumn(run_col, is_run_start).withColumn(
        run_col, F.count_if(run_col).over(window).cast("int")
    )
