"""Date and time settings for a pipeline run."""

from __future__ import annotations

from dataclasses import dataclass, replace
from datetime import date, datetime, timedelta

# The westernmost markets use US Pacific time, at most eight hours behind UTC.
WESTERNMOST_OFFSET = timedelta(hours=-8)


@dataclass(frozen=True)
class Settings:
    """Run settings. Jobs never read the system clock, so the same sources and settings give the same output.

    Attributes:
        as_of: Naive UTC datetime that the run treats as the current time.
        calendar_from: First source date of the reporting calendar, before its two-day shift.
        sales_from: First order date with complete sales data.
        trailing_from: First date with a full week of sales history.
    """

    as_of: datetime = datetime(2020, 11, 16, 4, 30)
    calendar_from: date = date(2020, 9, 7)
    sales_from: date = date(2020, 9, 9)
    trailing_from: date = date(2020, 9, 16)

    def __post_init__(self) -> None:
        if self.as_of.tzinfo is not None:
            raise ValueError("as_of must be a UTC time without a zone")

    @property
    def report_day(self) -> date:
        """The latest date that has started in every market."""
        return (self.as_of + WESTERNMOST_OFFSET).date()

    def days_earlier(self, days: int) -> Settings:
        """Return a copy with ``as_of`` moved back by ``days`` days."""
        return replace(self, as_of=self.as_of - timedelta(days=days))


DEFAULTS = Settings()
