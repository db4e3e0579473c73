"""Tests for repeated loads of cleaned readings, text lines, sample versions and the modem registry."""

from hfc_analytics.filesystem import FileSystemPath
from hfc_analytics.periods import DayRange
from hfc_analytics.plans import subscribers, subscribers_sql
from hfc_analytics.schemas import FEED_LINES, READINGS
from tests.support import (
    assert_matches_sql,
    crash_at,
    jan,
)

# The malformed lines and lines with missing keys are synthetic test data.
INITIAL_LINES = [
    (1, jan(28, "10:01"), "h,c,m,10,2024-01-28 10:00:00"),
    (2, jan(28, "10:01"), "h,c,m,11,2024-01-28 10:00:00"),
    (3, jan(28, "10:02"), "h,c,m,oops,2024-01-28 10:00:00"),
    (4, jan(29, "10:01"), "h,,m,20,2024-01-29 10:00:00"),
    (5, jan(29, "10:01"), "h,c,m,21,2024-01-29 10:00:00"),
]
LATER_LINES = [
    (6, jan(29, "23:00"), ",c,m,,2024-01-28 10:00:00"),
    (7, jan(29, "23:00"), None),
]


def test_registry_merge_handles_failed_and_out_of_order_loads(
    spark, odd_source, tmp_path
):
    loads = [DayRange(jan(23)), DayRange(last=jan(26))]
    with crash_at(FileSystemPath, "create_text", call=2):
        subscribers.modem_registry_merge(
            spark, odd_source, loads=loads, output=tmp_path
        )
    registry_df = subscribers.modem_registry_merge(
        spark, odd_source, loads=loads, output=tmp_path
    )
    assert_matches_sql(registry_df, odd_source, subscribers_sql.MODEM_REGISTRY_MERGE)
