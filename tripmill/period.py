"""Calendar date ranges."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date, timedelta

from pyspark.sql import Column

from tripmill.functions.clock import timestamp_ntz_literal
from tripmill.functions.columns import ColumnOrName, to_column


@dataclass(frozen=True)
class Period:
    """A date range from ``start`` (inclusive) to ``end`` (exclusive)."""

    start: date
    end: date

    def __post_init__(self) -> None:
        if self.end <= self.start:
            raise ValueError(
                f"a period must end after it starts, got {self.start} to {self.end}"
            )

    @property
    def last_day(self) -> date:
        """The last day included in the period."""
        return self.end - timedelta(days=1)

    def days(self) -> list[date]:
        """Return every day in the period, in order."""
        return [
            self.start + timedelta(days=n) for n in range((self.end - self.start).days)
        ]

    def months(self) -> list[date]:
        """Return the first day of every month that overlaps the period, in order."""
        return sorted({day.replace(day=1) for day in self.days()})

    def contains(self, time: ColumnOrName) -> Column:
        """Return whether a date or local timestamp is within the period; null for null input."""
        return (to_column(time) >= timestamp_ntz_literal(self.start)) & (
            to_column(time) < timestamp_ntz_literal(self.end)
        )


# The default date range for warehouse loads and reports. Jobs can override it.
REPORTING_PERIOD = Period(date(2019, 1, 1), date(2021, 1, 1))
