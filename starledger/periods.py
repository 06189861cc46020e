"""The warehouse calendar and its daily, weekly and monthly periods.

Relative dates ("today", "last 7 days", "this week") are resolved against the calendar's last day,
never the system clock, so reports are reproducible.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starledger.functions.dates import date_literal

GRAINS = ("day", "week", "month")


@dataclass(frozen=True)
class DateRange:
    """An inclusive date range from ``first`` to ``last``."""

    first: date
    last: date

    def holds(self, column: str) -> Column:
        """Return a predicate that is true where the date in ``column`` is within the range."""
        return F.col(column).between(date_literal(self.first), date_literal(self.last))


@dataclass(frozen=True)
class Calendar:
    """A calendar of ``days`` consecutive days from ``start``. Rows outside it are not loaded."""

    start: date
    days: int

    def __post_init__(self) -> None:
        if self.days < 1:
            raise ValueError(f"A calendar needs at least one day, not {self.days}.")

    def through(self, end: date) -> Calendar:
        """Return a calendar with the same start date that ends on ``end``."""
        return Calendar(self.start, (end - self.start).days + 1)

    @property
    def end(self) -> date:
        return self.start + timedelta(days=self.days - 1)

    @property
    def span(self) -> DateRange:
        return DateRange(self.start, self.end)

    def trailing(self, days: int) -> DateRange:
        """Return the last ``days`` days, or the whole calendar if it is shorter."""
        return DateRange(self.end - timedelta(days=min(days, self.days) - 1), self.end)

    def days_ago(self, offset: int) -> DateRange:
        """Return the single-day range ``offset`` days before the end date.

        An offset that reaches past the start of the calendar matches no loaded rows.
        """
        day = self.end - timedelta(days=min(offset, self.days))
        return DateRange(day, day)

    def period_starts(self, grain: str) -> list[date]:
        """Return each period's start date. Weeks start on Monday, except possibly the first."""
        is_period_start = {
            "day": lambda day: True,
            "week": lambda day: day.weekday() == 0,
            "month": lambda day: day.day == 1,
        }[grain]
        later_days = (self.start + timedelta(days=n) for n in range(1, self.days))
        return [self.start, *filter(is_period_start, later_days)]

    def has_previous(self, grain: str) -> bool:
        """Return whether there is a period before the latest one."""
        return grain in GRAINS and len(self.period_starts(grain)) > 1

    def latest(self, grain: str, n_periods: int = 1) -> DateRange:
        """Return the date range of the last ``n_periods`` periods, including any partial period."""
        return DateRange(self.period_starts(grain)[-n_periods:][0], self.end)

    def period_start(self, grain: str, date_column: str) -> Column:
        """Return the start of the period containing ``date_column``, clamped to the calendar."""
        if grain == "day":
            return F.col(date_column)
        return F.greatest(F.trunc(date_column, grain), date_literal(self.start))

    def period_end(self, grain: str, date_column: str) -> Column:
        """Return the last day of the period containing ``date_column``, clamped to the calendar."""
        if grain == "day":
            return F.col(date_column)
        unclamped_end = (
            F.date_add(F.trunc(date_column, "week"), 6)
            if grain == "week"
            else F.last_day(date_column)
        )
        return F.least(unclamped_end, date_literal(self.end))

    def dates(self, spark: SparkSession) -> DataFrame:
        """Return a date spine with one ``full_date`` row per day."""
        day = F.date_add(date_literal(self.start), F.col("id").cast("int"))
        return spark.range(0, self.days, numPartitions=1).select(day.alias("full_date"))


# Reporting calendar used by the built-in jobs unless their inputs override it.
DEFAULT_CALENDAR = Calendar(date(2025, 1, 1), 534)
