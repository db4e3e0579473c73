"""Tests for health job outputs, failure recovery and reruns."""

import pytest

from hfc_analytics.filesystem import FileSystemPath
from hfc_analytics.periods import DayRange
from hfc_analytics.plans import health, health_sql
from hfc_analytics.schemas import NODE_MAP, READINGS, STATUS
from hfc_analytics.sinks.parquet_tables import DayPartitionedTable
from tests.support import (
    append_rows,
    assert_matches_sql,
    assert_rows_equal,
    read_bulk_actions,
    crash_at,
    read_csv_records,
    list_data_files,
    jan,
    make_source,
    make_reading,
    make_recording_receiver,
    run_sql,
)


@pytest.fixture
def three_days(tmp_path):
    """Create a source with one healthy modem on one node, from 28 to 30 January."""
    days = [jan(28), jan(29), jan(30)]
    return make_source(
        tmp_path / "source",
        {
            READINGS: [make_reading("a", ptime=day) for day in days],
            STATUS: [(day, "c", "a", 96, 0) for day in days],
            NODE_MAP: [("c", "us1", "n")],
        },
    )


def test_daily_job_writes_and_sends_all_outputs(spark, odd_source, tmp_path):
    receiver = make_recording_receiver(tmp_path / "requests")
    options = {
        "interval_end": jan(31),
        "output": tmp_path,
        "index": "nodes",
        "receiver": receiver,
    }
    ranking = health.node_health_daily(spark, odd_source, **options).collect()
    day_dir = tmp_path / "2024-01-30"

    assert [
        int(row["attention_priority"]) for row in read_csv_records(day_dir / "ranking")
    ] == [*range(1, len(ranking) + 1)]
    assert read_csv_records(day_dir / "inconsistent_nodes")
    _, metrics = run_sql(
        odd_source, f"FROM ({health_sql.HEALTH_RUN_METRICS}) WHERE ptime = '2024-01-30'"
    )
    assert [tuple(row.values()) for row in read_csv_records(day_dir / "metrics")] == [
        tuple(map(str, row)) for row in metrics
    ]
    for name, sql in {
        "classified": health_sql.MODEM_CLASSIFICATION,
        "mapped": health_sql.MODEM_NODE_MAPPING,
    }.items():
        written_df = spark.read.parquet(f"{day_dir}/{name}_modems")
        assert_matches_sql(
            written_df, odd_source, f"FROM ({sql}) WHERE ptime = '2024-01-30'"
        )

    for pairs in (
        read_bulk_actions(day_dir / "bulk"),
        read_bulk_actions(tmp_path / "requests"),
    ):
        assert {metadata["_index"] for metadata, _ in pairs} == {"nodes"}
        assert len({metadata["_id"] for metadata, _ in pairs}) == len(ranking)
        assert {len(document) for _, document in pairs} == {13}
        assert_rows_equal(
            [
                (document["PTIME"], document["FIBER_NODE"], document["Health_Score"])
                for _, document in pairs
            ],
            [
                ("2024-01-30T12:00:00", row.fiber_node, row.health_score)
                for row in ranking
            ],
        )


def test_rerun_overwrites_day_even_when_result_is_empty(
    spark, three_days, empty_source, tmp_path
):
    options = {"interval_end": "2024-01-29T04:00:00-06:00", "output": tmp_path}
    health.node_health_daily(spark, three_days, **options)
    day_dir = tmp_path / "2024-01-28"
    assert len(read_bulk_actions(day_dir / "bulk")) == 1

    assert health.node_health_daily(spark, empty_source, **options).isEmpty()
    assert (
        read_bulk_actions(day_dir / "bulk")
        == read_csv_records(day_dir / "ranking")
        == read_csv_records(day_dir / "metrics")
        == []
    )


def test_resumed_backfill_skips_completed_days(spark, three_days, tmp_path):
    with crash_at(DayPartitionedTable, "replace_days", call=2):
        health.node_health_backfill(spark, three_days, output=tmp_path, days_per_step=2)
    completed_files = list_data_files(tmp_path / "node_rankings")
    assert {file.parent.name for file in completed_files} == {
        "ptime=2024-01-28",
        "ptime=2024-01-29",
    }

    resumed_df = health.node_health_backfill(
        spark, three_days, output=tmp_path, resume=True
    )
    assert_matches_sql(resumed_df, three_days, health_sql.NODE_HEALTH_BACKFILL)
    assert completed_files < list_data_files(tmp_path / "node_rankings")


def test_resumed_backfill_delivers_all_days(spark, three_days, tmp_path):
    options = {
        "output": tmp_path,
        "index": "nodes",
        "receiver": make_recording_receiver(tmp_path / "sent"),
    }
    with crash_at(health, "publish", call=2):
        health.node_health_backfill(spark, three_days, days_per_step=2, **options)
    health.node_health_backfill(spark, three_days, resume=True, **options)
    sent_actions = sorted(
        read_bulk_actions(tmp_path / "sent"), key=lambda pair: pair[1]["PTIME"]
    )
    assert [document["PTIME"] for _, document in sent_actions] == [
        f"2024-01-{day}T12:00:00" for day in (28, 29, 30)
    ]

    health.node_health_daily(spark, three_days, output=tmp_path, index="nodes")
    assert read_bulk_actions(tmp_path / "2024-01-30/bulk") == sent_actions[-1:]


def test_resumed_rerun_overwrites_stale_partitions(spark, three_days, tmp_path):
    health.node_health_backfill(spark, three_days, output=tmp_path)
    append_rows(
        three_days,
        READINGS,
        [make_reading("a", ptime=jan(day), cer_max=2.0) for day in (28, 29, 30)],
    )
    with crash_at(DayPartitionedTable, "replace_days", call=2):
        health.node_health_backfill(spark, three_days, output=tmp_path, days_per_step=2)
    resumed_df = health.node_health_backfill(
        spark, three_days, output=tmp_path, resume=True
    )
    assert_matches_sql(resumed_df, three_days, health_sql.NODE_HEALTH_BACKFILL)


def test_backfill_overwrites_only_requested_partitions(spark, three_days, tmp_path):
    health.node_health_backfill(spark, three_days, output=tmp_path)
    degraded_readings = [
        make_reading("a", ptime=jan(day), cer_max=2.0) for day in (28, 29)
    ]
    clone_readings = [make_reading("a", tx_max=float(i)) for i in range(9)]
    append_rows(three_days, READINGS, degraded_readings + clone_readings)

    ranking_df = health.node_health_backfill(
        spark, three_days, first_day="2024-01-29", last_day=jan(30), output=tmp_path
    )
    assert_rows_equal(
        ranking_df.select("ptime", "health_score"), [(jan(28), 100.0), (jan(29), 25.0)]
    )


def test_node_upsert_handles_out_of_order_and_overlapping_loads(
    spark, odd_source, tmp_path
):
    health.node_health_upsert(
        spark,
        odd_source,
        loads=[DayRange(jan(25)), DayRange(jan(20), jan(27))],
        output=tmp_path,
    )
    records_df = health.node_health_upsert(
        spark, odd_source, loads=[DayRange(last=jan(21))], output=tmp_path
    )
    assert_matches_sql(records_df, odd_source, health_sql.NODE_HEALTH_UPSERT)


def test_failed_load_leaves_node_records_unchanged(spark, three_days, tmp_path):
    with crash_at(FileSystemPath, "create_text", call=2):
        health.node_health_upsert(
            spark,
            three_days,
            loads=[DayRange(last=jan(28)), DayRange()],
            output=tmp_path,
        )
    records_df = health.node_health_upsert(spark, three_days, loads=[], output=tmp_path)
    assert_rows_equal(records_df, [("n", "c", jan(28), jan(28), 1, 1, 100.0, 1)])
