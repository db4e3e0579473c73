"""Time-based filtering and snapshot selection.

When a filter depends on the data, such as the latest snapshot date, the value is collected first and used as a
literal. This enables partition and row group pruning, or predicate pushdown to a database.
"""

from collections.abc import Iterable, Mapping, Sequence
from datetime import date, datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hfc_analytics.functions.clock import to_calendar_date, timestamp_ntz_literal
from hfc_analytics.functions.values import any_of, all_not_null
from hfc_analytics.periods import DayRange, Period

WEEK_START = "week_start"

# Lookback windows tried in order when searching for the latest snapshot, before falling back to an unbounded search.
_LOOKBACK_DAYS = (0, 3, 31, 366)


def newest(df: DataFrame, time_column: str) -> date | datetime | None:
    """Return the maximum of a date or timestamp column, or None if there is none. This scans the whole column."""
    return df.agg(F.max(time_column)).first()[0]


def find_snapshot_days(
    df: DataFrame, as_of_days: Iterable[date]
) -> dict[date, date | None]:
    """Map each of ``as_of_days`` to the latest ``ptime`` on or before it, or None if there is none.

    The lookback widens only for unresolved dates, so normally only the snapshots themselves are read.
    """
    snapshot_days = dict.fromkeys(as_of_days)
    ptime = F.col("ptime")
    for lookback in (*_LOOKBACK_DAYS, None):
        if not (
            unresolved := [
                as_of for as_of, snapshot in snapshot_days.items() if snapshot is None
            ]
        ):
            break
        predicates = [
            (
                ptime <= as_of
                if lookback is None
                else ptime.between(F.date_sub(F.lit(as_of), lookback), as_of)
            )
            for as_of in unresolved
        ]
        latest_days = (
            df.filter(any_of(predicates))
            .agg(*(F.max(F.when(predicate, ptime)) for predicate in predicates))
            .first()
        )
        snapshot_days.update(zip(unresolved, latest_days, strict=True))
    return snapshot_days


def collect_distinct_days(df: DataFrame, time_column: str) -> list[date]:
    """Collect the sorted distinct dates in ``time_column``. The date span, not the row count, bounds the result size."""
    return sorted(
        day
        for (day,) in df.filter(all_not_null(time_column))
        .select(to_calendar_date(time_column))
        .distinct()
        .collect()
    )


def filter_by_day_ranges(df: DataFrame, *ranges: DayRange) -> DataFrame:
    """Return the rows whose ``ptime`` is in any of the ranges. Rows with a null ``ptime`` are excluded."""

    def is_in_range(day_range: DayRange) -> Column:
        start_condition = (
            F.col("ptime") >= day_range.first
            if day_range.first
            else all_not_null("ptime")
        )
        return (
            start_condition & (F.col("ptime") <= day_range.last)
            if day_range.last
            else start_condition
        )

    return df.filter(any_of(map(is_in_range, ranges)))


def filter_by_days(df: DataFrame, days: Sequence[date]) -> DataFrame:
    """Return the rows whose ``ptime`` is one of ``days``."""
    return df.filter(F.col("ptime").isin(list(days)))


def snapshot_as_of(df: DataFrame, day: date) -> DataFrame:
    """Return the latest daily snapshot on or before ``day``."""
    return df.filter(F.col("ptime") == find_snapshot_days(df, [day])[day])


def is_in_period(period: Period) -> Column:
    """Return a predicate for whether ``start_time`` is within the period, including both bounds."""
    return F.col("start_time").between(
        timestamp_ntz_literal(period.start), timestamp_ntz_literal(period.end)
    )


def samples_by_week(samples: DataFrame, weeks: Sequence[Period]) -> DataFrame:
    """Return each week's samples, labelled with ``week_start``. A sample on a boundary belongs to both weeks."""
    return _explode_by_week(samples, {week: is_in_period(week) for week in weeks})


def days_by_week(df: DataFrame, weeks: Sequence[Period]) -> DataFrame:
    """Return each week's daily rows from its start date through its end date, labelled with ``week_start``."""
    return _explode_by_week(
        df,
        {
            week: F.col("ptime").between(week.start.date(), week.end.date())
            for week in weeks
        },
    )


def snapshot_by_week(df: DataFrame, weeks: Sequence[Period]) -> DataFrame:
    """Return the latest snapshot on or before each week's end date, labelled with ``week_start``."""
    snapshot_days = find_snapshot_days(df, (week.end.date() for week in weeks))
    return _explode_by_week(
        df, {week: F.col("ptime") == snapshot_days[week.end.date()] for week in weeks}
    )


def _explode_by_week(
    df: DataFrame, week_predicates: Mapping[Period, Column]
) -> DataFrame:
    """Emit each row once for every week whose predicate it matches, in a single scan."""
    df = df.filter(any_of(week_predicates.values()))
    if len(week_predicates) == 1:
        (week,) = week_predicates
        return df.withColumn(WEEK_START, F.lit(week.start.date()))
    week_starts = F.array(
        *(
            F.when(predicate, week.start.date())
            for week, predicate in week_predicates.items()
        )
    )
    return df.withColumn(WEEK_START, F.explode(week_starts)).filter(
        all_not_null(WEEK_START)
    )
