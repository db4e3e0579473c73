"""Default job periods, derived from the latest data when the caller does not specify one."""

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from hfc_analytics.operators.time_slices import snapshot_as_of
from hfc_analytics.periods import (
    DAY,
    WEEK,
    Period,
    TimeLike,
    as_date,
    as_datetime,
    week_containing,
)
from hfc_analytics.schemas import READINGS, UP_SAMPLES, SourceTable
from hfc_analytics.sources.tables import Source, get_latest_time, read_table


def require_latest_time(
    spark: SparkSession, source: Source, table: SourceTable
) -> datetime:
    """Return the table's latest timestamp. Raises ``ValueError`` if there is none, since no period can be inferred."""
    if (latest_time := get_latest_time(spark, source, table)) is None:
        raise ValueError(
            f"Table {table.name} has no dated row to take a period from; name the period"
        )
    return as_datetime(latest_time)


def resolve_health_day(
    spark: SparkSession, source: Source, interval_end: TimeLike | None
) -> date:
    """Return the day before ``interval_end``, defaulting to the latest day with readings."""
    return (
        require_latest_time(spark, source, READINGS).date()
        if interval_end is None
        else as_date(interval_end) - DAY
    )


def resolve_capacity_week(
    spark: SparkSession,
    source: Source,
    start: TimeLike | None,
    end: TimeLike | None,
    table: SourceTable = UP_SAMPLES,
) -> Period:
    """Return the given period. A single bound implies one week; no bounds imply the table's last complete week."""
    if start is None and end is None:
        end = week_containing(require_latest_time(spark, source, table)).start
    start = as_datetime(end) - WEEK if start is None else as_datetime(start)
    return Period.of(start, start + WEEK if end is None else end)


def read_snapshot(
    spark: SparkSession,
    source: Source,
    table: SourceTable,
    as_of: TimeLike | None = None,
) -> DataFrame:
    """Read a daily table's latest snapshot, restricted to dates on or before ``as_of`` if given."""
    cutoff = get_latest_time(spark, source, table) if as_of is None else as_of
    df = read_table(spark, source, table)
    return df.limit(0) if cutoff is None else snapshot_as_of(df, as_date(cutoff))
