"""Date and time run parameters. This module never reads the system clock, so runs are reproducible."""

from dataclasses import dataclass
from datetime import date, datetime, time, timedelta
from typing import Self

TimeLike = str | date | datetime

DAY = timedelta(days=1)
WEEK = timedelta(days=7)

# Capacity weeks start at this offset from Monday 00:00.
WEEK_START_OFFSET = timedelta(hours=6)


def as_datetime(value: TimeLike) -> datetime:
    """Convert a datetime, date or ISO string to a naive datetime. Any time zone is dropped, as telemetry has none."""
    if isinstance(value, str):
        try:
            value = datetime.fromisoformat(value)
        except ValueError:
            raise ValueError(f"Not a date or time: {value!r}") from None
    if isinstance(value, datetime):
        return value.replace(tzinfo=None)
    if isinstance(value, date):
        return datetime.combine(value, time.min)
    raise ValueError(f"Not a date or time: {value!r}")


def as_date(value: TimeLike) -> date:
    """Convert a datetime, date or ISO string to a date."""
    return as_datetime(value).date()


@dataclass(frozen=True)
class Period:
    """A wall-clock time interval, inclusive of both ``start`` and ``end``."""

    start: datetime
    end: datetime

    def __post_init__(self) -> None:
        if self.end < self.start:
            raise ValueError(
                f"The period ends at {self.end}, before its start at {self.start}"
            )

    @classmethod
    def of(cls, start: TimeLike, end: TimeLike) -> Self:
        """Create a period from start and end run parameters."""
        return cls(as_datetime(start), as_datetime(end))


@dataclass(frozen=True)
class DayRange:
    """An inclusive date range from ``first`` to ``last``. A bound of None leaves that side unbounded."""

    first: date | None = None
    last: date | None = None

    def __post_init__(self) -> None:
        if self.first and self.last and self.last < self.first:
            raise ValueError(
                f"The range ends on {self.last}, before its start on {self.first}"
            )

    @classmethod
    def of(cls, first: TimeLike | None, last: TimeLike | None) -> Self:
        """Create a date range from two optional run parameters."""
        return cls(
            *(None if bound is None else as_date(bound) for bound in (first, last))
        )

    def as_period(self) -> Period:
        """Return the period from the start of the first day to the end of the last day."""
        return Period(
            as_datetime(self.first or date.min),
            datetime.combine(self.last or date.max, time.max),
        )

    def __contains__(self, day: date) -> bool:
        return (self.first or date.min) <= day <= (self.last or date.max)


def week_containing(timestamp: datetime) -> Period:
    """Return the latest capacity week that starts at or before ``timestamp``."""
    day = (timestamp - WEEK_START_OFFSET).date()
    start = as_datetime(day - day.weekday() * DAY) + WEEK_START_OFFSET
    return Period(start, start + WEEK)


def weeks_starting_between(first: TimeLike, last: TimeLike) -> list[Period]:
    """Return consecutive weeks, beginning at ``first``, that start on or before the date ``last``."""
    start = as_datetime(first)
    start_range = DayRange(start.date(), as_date(last))
    num_weeks = (start_range.last - start_range.first) // WEEK + 1
    return [Period(start + i * WEEK, start + (i + 1) * WEEK) for i in range(num_weeks)]
