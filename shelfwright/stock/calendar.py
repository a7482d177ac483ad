"""The date dimension that defines the reporting period."""

from __future__ import annotations

from datetime import date
from functools import cached_property

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from shelfwright.functions.times import weekday_name

# The source calendar ends two days before today.
_SHIFT_DAYS = 2


def report_date() -> Column:
    """Return the report date for a source calendar row."""
    return F.date_add("date", _SHIFT_DAYS)


class Calendar:
    """The source calendar from a start date onward, shifted forward to include today."""

    def __init__(self, calendar_dates: DataFrame, start_date: date) -> None:
        # Dashboards rely on day_of_week_num being derived from the unshifted date, with Sunday = 0.
        self.days = calendar_dates.filter(F.col("date") >= start_date).select(
            report_date().alias("date"),
            (F.dayofweek("date") - 1).alias("day_of_week_num"),
            weekday_name(report_date()).alias("day_of_week"),
        )

    @cached_property
    def _span(self) -> Row:
        return self.days.agg(F.min("date"), F.max("date")).first()

    @property
    def first_day(self) -> Column:
        """The earliest date, as a literal."""
        return F.lit(self._span[0]).cast("date")

    @property
    def last_day(self) -> Column:
        """The latest date, as a literal."""
        return F.lit(self._span[1]).cast("date")

    def expand(self, df: DataFrame, start: Column, end: Column) -> DataFrame:
        """Explode each row into one per calendar day in ``[start, end]``, adding ``date`` and ``day_of_week``.

        Generating dates per row avoids a range join. Ranges are first clamped to the calendar, so an
        outlier year cannot inflate the row count. Empty and open-ended ranges produce no rows.
        """
        lower = F.greatest(start, self.first_day)
        upper = F.least(end, self.last_day)
        # Use epoch days, because a date sequence converts each element through the session time zone.
        epoch_days = F.when(
            (start <= end) & (lower <= upper),
            F.sequence(F.unix_date(lower), F.unix_date(upper)),
        )
        exploded_df = df.withColumn("date", F.explode(epoch_days)).withColumn(
            "date", F.date_from_unix_date("date")
        )
        return exploded_df.join(self.days.select("date", "day_of_week"), "date")
