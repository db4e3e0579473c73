"""Tests that jobs infer their period from the latest data without scanning the full history."""

from datetime import date, datetime

import pyarrow.parquet as pq
import pytest

from hfc_analytics.periods import DAY, Period, week_containing
from hfc_analytics.plans import feed, health
from hfc_analytics.schemas import (
    DOWN_SAMPLES,
    NODE_MAP,
    PROFILES,
    READINGS,
    STATUS,
    UP_SAMPLES,
)
from hfc_analytics.sources.tables import get_latest_time, read_table
from tests.support import (
    append_rows,
    assert_rows_equal,
    list_data_files,
    jan,
    make_reading,
)

LAST_TIMESTAMP = datetime(2031, 3, 12, 9, 30)


def partition_samples_by_date(input_dir, output_dir):
    name = f"{DOWN_SAMPLES.name}.parquet"
    samples = pq.read_table(input_dir / name)
    samples_with_date = samples.append_column(
        "sample_date", samples["start_time"].cast("date32")
    )
    pq.write_to_dataset(samples_with_date, output_dir / name, ["sample_date"])


def history(source_dir, num_days, partition_profiles=False):
    """Write 50 samples and 50 speed profiles per day up to ``LAST_TIMESTAMP``, with one profile file or partition per day."""
    for timestamp in (
        LAST_TIMESTAMP - days_ago * DAY for days_ago in reversed(range(num_days))
    ):
        append_rows(
            source_dir / "flat",
            DOWN_SAMPLES,
            [("h", "c", f"m{i}", 5.0, timestamp) for i in range(50)],
        )
        append_rows(
            source_dir / "flat" if partition_profiles else source_dir,
            PROFILES,
            [(timestamp.date(), "c", "m", "a", timestamp.day, 1)] * 50,
        )
    partition_samples_by_date(source_dir / "flat", source_dir)
    if partition_profiles:
        name = f"{PROFILES.name}.parquet"
        pq.write_to_dataset(
            pq.read_table(source_dir / "flat" / name), source_dir / name, ["ptime"]
        )
    return str(source_dir)


@pytest.mark.parametrize("unit", ["ms", "us"])
@pytest.mark.parametrize("start", [LAST_TIMESTAMP, datetime(1970, 1, 1)])
def test_period_filter_keeps_matching_samples_for_each_timestamp_unit(
    spark, tmp_path, unit, start
):
    samples = [("h", "c", "m", 5.0, start + offset * DAY) for offset in range(-40, 40)]
    append_rows(tmp_path / "plain", DOWN_SAMPLES, samples)
    name = f"{DOWN_SAMPLES.name}.parquet"
    arrow_table = pq.read_table(tmp_path / "plain" / name)
    arrow_table = arrow_table.set_column(
        4, "START_TIME", arrow_table["start_time"].cast(f"timestamp[{unit}]")
    )
    pq.write_table(arrow_table, tmp_path / name, row_group_size=3)
    assert_rows_equal(
        read_table(spark, str(tmp_path), DOWN_SAMPLES, Period(start, start + 5 * DAY)),
        samples[40:46],
    )


def test_period_filter_handles_different_column_case_across_files(spark, tmp_path):
    for _ in range(2):
        append_rows(tmp_path, DOWN_SAMPLES, [("h", "c", "m", 5.0, LAST_TIMESTAMP)])
    file = max(list_data_files(tmp_path))
    pq.write_table(
        pq.read_table(file).rename_columns({"start_time": "Start_Time"}), file
    )
    assert (
        read_table(
            spark, str(tmp_path), DOWN_SAMPLES, Period(LAST_TIMESTAMP, LAST_TIMESTAMP)
        ).count()
        == 2
    )


def test_period_and_latest_sample_reads_prune_partitions(spark, tmp_path):
    timestamps = [
        jan(1, "12:00"),
        jan(9, "23:50"),
        jan(9, "23:59:59.999999"),
        jan(10, "00:00"),
        jan(10, "00:05"),
        None,
    ]
    append_rows(
        tmp_path / "flat",
        DOWN_SAMPLES,
        [("h", "c", "m", 5.0, timestamp) for timestamp in timestamps],
    )
    partition_samples_by_date(tmp_path / "flat", tmp_path)
    source = str(tmp_path)
    table_dir = tmp_path / f"{DOWN_SAMPLES.name}.parquet"
    (table_dir / "sample_date=2024-01-11").mkdir()
    assert read_table(spark, source, DOWN_SAMPLES).count() == len(timestamps)

    for day in range(2, 9):
        (table_dir / f"sample_date=2024-01-0{day}").mkdir()
    # Deliberately corrupt this partition so the test fails if it is read.
    min(table_dir.glob("sample_date=2024-01-01/*")).write_text("not Parquet")
    assert feed.downstream_feed_poll(spark, source).count() == 3
    assert (
        read_table(
            spark, source, DOWN_SAMPLES, Period(LAST_TIMESTAMP, LAST_TIMESTAMP)
        ).count()
        == 0
    )


def test_get_latest_time_handles_out_of_order_files_and_missing_statistics(
    spark, tmp_path
):
    for timestamp in (LAST_TIMESTAMP, *[LAST_TIMESTAMP - 400 * DAY] * 6, None):
        append_rows(tmp_path, DOWN_SAMPLES, [("h", "c", "m", 5.0, timestamp)])
    assert get_latest_time(spark, str(tmp_path), DOWN_SAMPLES) == LAST_TIMESTAMP

    name = f"{DOWN_SAMPLES.name}.parquet"
    (tmp_path / "no statistics").mkdir()
    pq.write_table(
        pq.read_table(tmp_path / name),
        tmp_path / "no statistics" / name,
        write_statistics=False,
    )
    assert (
        get_latest_time(spark, str(tmp_path / "no statistics"), DOWN_SAMPLES)
        == LAST_TIMESTAMP
    )


def test_job_raises_when_period_cannot_be_inferred(spark, empty_source):
    with pytest.raises(ValueError, match="name the period"):
        health.node_health_daily(spark, empty_source)


@pytest.mark.parametrize(
    ("moment", "monday"),
    [("2024-01-22T05:59:59", 15), ("2024-01-22T06:00", 22), ("2024-01-28T23:00", 22)],
)
def test_weeks_start_on_monday_at_6am(moment, monday):
    assert week_containing(datetime.fromisoformat(moment)).start == datetime(
        2024, 1, monday, 6
    )
