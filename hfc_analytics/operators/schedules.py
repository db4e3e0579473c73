"""Selection of the scheduled job periods that are due and have data. A period is identified by its start date."""

from collections.abc import Callable, Collection
from dataclasses import dataclass
from datetime import date, datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hfc_analytics.operators.time_slices import (
    filter_by_day_ranges,
    collect_distinct_days,
)
from hfc_analytics.periods import (
    DAY,
    WEEK,
    WEEK_START_OFFSET,
    DayRange,
    Period,
    as_datetime,
)


@dataclass(frozen=True)
class Schedule:
    """A schedule whose periods start at intervals of ``every``, each due ``due_after`` from 00:00 on its start date."""

    every: timedelta
    due_after: timedelta

    def due_at(self, start: date) -> datetime:
        """Return the due time of the period that begins on ``start``."""
        return as_datetime(start) + self.due_after

    def outstanding(self, published: Collection[date], now: datetime) -> list[DayRange]:
        """Return the ranges of possible start dates for periods that are due by ``now`` and not ``published``."""
        last_due, gap_start, gaps = (now - self.due_after).date(), None, []
        for start in sorted(published):
            gaps.append((gap_start, min(start - self.every, last_due)))
            gap_start = start + self.every
        return [
            DayRange(first, last)
            for first, last in [*gaps, (gap_start, last_due)]
            if first is None or first <= last
        ]


HEALTH_SCHEDULE = Schedule(DAY, DAY + timedelta(hours=4))
CAPACITY_SCHEDULE = Schedule(WEEK, WEEK + WEEK_START_OFFSET)


def due_health_days(
    readings: DataFrame, published: Collection[date], now: datetime
) -> list[date]:
    """Return the unpublished days that are due and have readings. Published days are not read."""
    return collect_distinct_days(
        filter_by_day_ranges(readings, *HEALTH_SCHEDULE.outstanding(published, now)),
        "ptime",
    )


def due_capacity_weeks(
    samples_in: Callable[[Period], DataFrame],
    published: Collection[date],
    now: datetime,
) -> list[date]:
    """Return the Mondays of unpublished weeks that are due and have samples. A boundary sample is in both weeks."""

    def truncate_to_monday(offset: timedelta) -> Column:
        return F.trunc((F.col("start_time") - F.lit(offset)).cast("date"), "week")

    mondays = F.explode(
        F.array(
            truncate_to_monday(WEEK_START_OFFSET),
            truncate_to_monday(WEEK_START_OFFSET + timedelta.resolution),
        )
    )
    due_weeks = []
    for gap in CAPACITY_SCHEDULE.outstanding(published, now):
        samples = samples_in(
            Period(
                as_datetime(gap.first or date.min), CAPACITY_SCHEDULE.due_at(gap.last)
            )
        )
        due_weeks += (
            monday
            for monday in collect_distinct_days(
                samples.select(mondays.alias("monday")), "monday"
            )
            if monday in gap
        )
    return due_weeks
