"""Date and time arithmetic on ``timestamp_ntz`` columns.

``date_trunc``, ``date_format`` and ``timestampdiff`` convert through the session time zone, which shifts timestamps
that fall in a daylight-saving gap. These expressions avoid that conversion.
"""

from datetime import datetime, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

HOUR = timedelta(hours=1)
_EPOCH = datetime(1970, 1, 1)


def timestamp_ntz_literal(value: datetime) -> Column:
    """Return ``value`` as a ``timestamp_ntz`` literal."""
    return F.lit(value.isoformat()).cast("timestamp_ntz")


def tumbling_window_start(time_col: str, duration: timedelta) -> Column:
    """Return the start of the tumbling window containing ``time_col``. Spark drops rows with a null timestamp."""
    return F.window(time_col, f"{duration // timedelta(seconds=1)} seconds")["start"]


def interval_since_epoch(timestamp: Column) -> Column:
    """Return the interval from the Unix epoch to ``timestamp``."""
    return timestamp - timestamp_ntz_literal(_EPOCH)


def whole_seconds(interval: Column) -> Column:
    """Convert an interval to whole seconds, rounding toward negative infinity."""
    return F.floor(interval.cast("decimal(18,6)")).cast("bigint")


def tumbling_window_index(timestamp: Column, duration: timedelta) -> Column:
    """Return the index of the tumbling window containing ``timestamp``. Adjacent windows have consecutive indices."""
    return F.floor(
        whole_seconds(interval_since_epoch(timestamp)) / duration.total_seconds()
    )


def to_calendar_date(time_col: str) -> Column:
    """Cast a timestamp or date column to a date."""
    return F.col(time_col).cast("date")


def is_weekend(time_col: str) -> Column:
    """Return whether a timestamp or date falls on a Saturday or Sunday."""
    return F.weekday(to_calendar_date(time_col)) >= 5


def format_iso_seconds(timestamp: Column) -> Column:
    """Format as ``2024-01-30T23:45:00Z``, truncated to seconds. The ``Z`` is appended without converting to UTC."""
    truncated = F.substring_index(timestamp.cast("string"), ".", 1)
    return F.concat(F.replace(truncated, F.lit(" "), F.lit("T")), F.lit("Z"))
