"""Streams must converge to the reference result regardless of arrival order, batching, duplicates and crashes."""

import shutil
import threading
import time
from datetime import timedelta

import pyarrow.parquet as pq
import pytest

from hfc_analytics.catalog import JOBS
from hfc_analytics.filesystem import FileSystemPath
from hfc_analytics.schemas import DOWN_SAMPLES, NODE_MAP, READINGS, STATUS, UP_SAMPLES
from hfc_analytics.sinks.parquet_tables import DayPartitionedTable
from hfc_analytics.streaming import congestion, feed, health
from hfc_analytics.streaming.distinct import DeduplicatedTable
from hfc_analytics.streaming.runner import StreamOptions
from tests.odd_network import generate_edge_case_network
from tests.support import (
    append_rows,
    assert_matches_sql,
    assert_rows_equal,
    read_bulk_actions,
    crash_at,
    list_data_files,
    jan,
    make_source,
    make_reading,
    make_recording_receiver,
    rows_moved,
    settings,
    get_reference_sql,
)

STREAMING_TABLES = (READINGS, UP_SAMPLES, DOWN_SAMPLES)

# The final write in each stream's micro-batch, as (class, method name, call number).
LAST_WRITES = {
    "downstream_feed_stream": (DeduplicatedTable, "add", 1),
    "hourly_peak_stream": (FileSystemPath, "create_text", 1),
    "latest_utilization_stream": (FileSystemPath, "create_text", 1),
    "hub_sliding_load_stream": (DeduplicatedTable, "add", 1),
    "congestion_alert_stream": (DeduplicatedTable, "add", 1),
    "two_way_congestion_stream": (DeduplicatedTable, "add", 2),
    "clone_alert_stream": (DayPartitionedTable, "append", 1),
    "node_health_stream": (DayPartitionedTable, "replace_days", 1),
}


@pytest.mark.parametrize("job", LAST_WRITES)
def test_stream_matches_reference_sql_despite_reordering_duplicates_and_crashes(
    spark, tmp_path, job
):
    network = generate_edge_case_network(seed=2)
    initial_rows = {
        table: rows[::3] if table in STREAMING_TABLES else rows
        for table, rows in network.items()
    }
    source = make_source(tmp_path / "source", initial_rows)

    def run_stream():
        return JOBS[job](
            spark, source, output=tmp_path, pace=StreamOptions(files_per_batch=1)
        )

    run_stream()
    for table in STREAMING_TABLES:
        append_rows(source, table, network[table][1::3] + network[table][::5])
        append_rows(source, table, network[table][2::3])
    with crash_at(*LAST_WRITES[job]):
        run_stream()
    with crash_at(*LAST_WRITES[job], after=True):
        run_stream()
    assert_matches_sql(run_stream(), source, get_reference_sql(job))


def test_late_sample_merges_two_alerts_across_midnight(spark, tmp_path):
    def append_and_run(*samples):
        append_rows(
            tmp_path,
            DOWN_SAMPLES,
            [("h", "c", "m", value, timestamp) for value, timestamp in samples],
        )
        return congestion.congestion_alert_stream(
            spark, str(tmp_path), output=tmp_path
        ).drop("cmts_id", "cable_mac")

    start, end = jan(10, "23:45"), jan(11, "00:25")
    assert_rows_equal(
        append_and_run((81.0, start), (82.0, end)),
        [(start, start, 1, 81.0), (end, end, 1, 82.0)],
    )
    assert_rows_equal(append_and_run((85.0, jan(11, "00:05"))), [(start, end, 3, 85.0)])
    assert_rows_equal(append_and_run((99.0, start)), [(start, end, 3, 99.0)])


def test_clone_alert_is_emitted_once_on_ninth_distinct_reading(spark, tmp_path):
    def append_and_count_alerts(tx_values):
        append_rows(
            tmp_path,
            READINGS,
            [make_reading("a", tx_max=float(tx)) for tx in tx_values],
        )
        return health.clone_alert_stream(spark, str(tmp_path), output=tmp_path).count()

    assert [
        append_and_count_alerts(tx_values)
        for tx_values in (range(5), range(8), [8], range(100))
    ] == [0, 0, 1, 1]


def test_late_readings_rewrite_only_their_date_partition(spark, tmp_path):
    source = make_source(
        tmp_path / "source",
        {
            STATUS: [(jan(day), "c", "a", 96, 0) for day in (29, 30)],
            NODE_MAP: [("c", "us1", "n1"), ("c", "us0", "n0")],
        },
    )

    def append_and_run(readings):
        append_rows(source, READINGS, readings)
        return health.node_health_stream(spark, source, output=tmp_path).select(
            "ptime", "fiber_node"
        )

    assert_rows_equal(
        append_and_run([make_reading("a", ptime=jan(29)), make_reading("a")]),
        [(jan(29), "n1"), (jan(30), "n1")],
    )
    original_files = list_data_files(tmp_path / "live_health/rankings/ptime=2024-01-29")
    assert_rows_equal(
        append_and_run([make_reading("a", channel_name="us0")]),
        [(jan(29), "n1"), (jan(30), "n0")],
    )
    assert_rows_equal(
        append_and_run([make_reading("a", tx_max=float(i)) for i in range(7)]),
        [(jan(29), "n1")],
    )
    assert (
        list_data_files(tmp_path / "live_health/rankings/ptime=2024-01-29")
        == original_files
    )


def test_future_timestamp_does_not_cause_feed_to_drop_older_samples(spark, tmp_path):
    def append_and_run(*days):
        samples = [
            ("h", "c", "m", float(day), jan(1, "12:00") + timedelta(days=day))
            for day in days
        ]
        append_rows(tmp_path, DOWN_SAMPLES, samples)
        documents_df = feed.downstream_feed_stream(
            spark, str(tmp_path), output=tmp_path
        )
        return sorted(row.scqam_utilization for row in documents_df.collect())

    assert append_and_run(30, 30, 400) == [30, 400]
    assert append_and_run(30, 31, 1) == [1, 30, 31, 400]


def make_feed_samples(day, domain_ids):
    return [
        ("h", "c", f"m{domain_id}", None if domain_id % 2 else -0.0, jan(day, "12:00"))
        for domain_id in domain_ids
    ]


def test_large_single_day_batch_is_written_by_multiple_tasks(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr("hfc_analytics.streaming.distinct.ROWS_PER_WRITER", 50)
    num_samples = 200 * spark.sparkContext.defaultParallelism
    append_rows(tmp_path, DOWN_SAMPLES, make_feed_samples(1, range(num_samples)))
    assert (
        feed.downstream_feed_stream(spark, str(tmp_path), output=tmp_path).count()
        == num_samples
    )
    assert (
        max(
            pq.read_metadata(file).num_rows
            for file in list_data_files(tmp_path / "downstream_feed/documents")
        )
        <= 100
    )


def test_feed_batch_does_not_read_previously_written_documents(spark, tmp_path):
    append_rows(
        tmp_path,
        DOWN_SAMPLES,
        make_feed_samples(27, range(1000)) + make_feed_samples(30, range(1000)),
    )
    feed.downstream_feed_stream(spark, str(tmp_path), output=tmp_path)
    positive_zero_duplicate = ("h", "c", "m0", 0.0, jan(30, "12:00"))
    append_rows(
        tmp_path,
        DOWN_SAMPLES,
        [*make_feed_samples(27, range(998, 1002)), positive_zero_duplicate],
    )
    with rows_moved(spark) as row_counts:
        documents_df = feed.downstream_feed_stream(
            spark, str(tmp_path), output=tmp_path
        )
    assert row_counts["read"] < 50 and row_counts["written"] == 2
    assert documents_df.count() == 2002


def test_feed_deduplicates_samples_after_state_expires_or_is_lost(spark, tmp_path):
    def run_stream(output_name, **options):
        return feed.downstream_feed_stream(
            spark, str(tmp_path), output=tmp_path / output_name, **options
        )

    make_source(tmp_path, {DOWN_SAMPLES: make_feed_samples(1, range(3))})
    for day, domain_ids in (
        (2, range(3)),
        (3, range(3)),
        (1, range(1, 5)),
        (1, range(6)),
    ):
        append_rows(tmp_path, DOWN_SAMPLES, make_feed_samples(day, domain_ids))
    short_ttl_options = {"memory_hours": 1e-6, "pace": StreamOptions(files_per_batch=1)}
    with crash_at(DeduplicatedTable, "add", call=4, after=True):
        run_stream("first", **short_ttl_options)
    assert_matches_sql(
        run_stream("first", **short_ttl_options),
        str(tmp_path),
        get_reference_sql("downstream_feed_stream"),
    )

    shutil.copytree(
        tmp_path / "first/downstream_feed/documents",
        tmp_path / "stateless/downstream_feed/documents",
    )
    assert run_stream("stateless").count() == 12


@pytest.mark.parametrize("asked", [None, 3])
def test_state_partitions_use_option_or_default_parallelism_and_preserve_session_conf(
    spark, tmp_path, asked
):
    append_rows(tmp_path, DOWN_SAMPLES, make_feed_samples(1, range(20)))
    with settings(spark, {"spark.sql.shuffle.partitions": "200"}):
        original_conf = spark.conf.getAll
        feed.downstream_feed_stream(
            spark,
            str(tmp_path),
            output=tmp_path,
            pace=StreamOptions(state_partitions=asked),
        )
        assert spark.conf.getAll == original_conf

    append_rows(tmp_path, DOWN_SAMPLES, make_feed_samples(1, range(21)))
    resumed_df = feed.downstream_feed_stream(
        spark, str(tmp_path), output=tmp_path, pace=StreamOptions(state_partitions=5)
    )
    assert resumed_df.count() == 21
    state_store_dirs = list(
        (tmp_path / "downstream_feed/progress/state/0").glob("[0-9]*")
    )
    assert len(state_store_dirs) == (asked or spark.sparkContext.defaultParallelism)


COUNTING_STREAMS = [
    "hub_sliding_load_stream",
    "congestion_alert_stream",
    "two_way_congestion_stream",
]


def append_high_utilization_samples(source, upstream_times, downstream_times):
    append_rows(
        source,
        UP_SAMPLES,
        [("h", "c", "m", 1, 90.0, timestamp) for timestamp in upstream_times],
    )
    append_rows(
        source,
        DOWN_SAMPLES,
        [("h", "c", "m", 95.0, timestamp) for timestamp in downstream_times],
    )


@pytest.mark.parametrize("job", COUNTING_STREAMS)
def test_evening_batch_does_not_reread_morning_samples(spark, tmp_path, job):
    source = make_source(tmp_path / "source", {})
    morning_times = [
        jan(30, "06:00") + timedelta(seconds=second) for second in range(3000)
    ]
    append_high_utilization_samples(source, morning_times[:1], morning_times)
    JOBS[job](spark, source, output=tmp_path)
    append_high_utilization_samples(
        source, [jan(30, "23:55")], [morning_times[7], jan(31, "00:05")]
    )
    with rows_moved(spark) as row_counts:
        result_df = JOBS[job](spark, source, output=tmp_path)
    assert row_counts["read"] < 100
    assert_matches_sql(result_df, source, get_reference_sql(job))


@pytest.mark.parametrize("job", COUNTING_STREAMS)
def test_sample_evicted_from_state_is_counted_once_and_combined_with_late_samples(
    spark, tmp_path, job
):
    source = make_source(tmp_path / "source", {})
    before_midnight = jan(1, "23:50")
    after_midnight = jan(2, "00:04")
    append_high_utilization_samples(source, [], [before_midnight])
    append_high_utilization_samples(source, [], [jan(5, "12:00")])
    append_high_utilization_samples(source, [], [jan(6, "12:00")])
    append_high_utilization_samples(
        source, [after_midnight, jan(5, "11:46")], [before_midnight, after_midnight]
    )
    result_df = JOBS[job](
        spark,
        source,
        output=tmp_path,
        memory_hours=1e-6,
        pace=StreamOptions(files_per_batch=1),
    )
    assert_matches_sql(result_df, source, get_reference_sql(job))


@pytest.mark.parametrize(
    "job", ["clone_alert_stream", "node_health_stream", "hourly_peak_stream"]
)
def test_small_batch_does_not_rewrite_all_rows_of_affected_days(spark, tmp_path, job):
    def make_fact_rows(ids):
        keys = [(day, i, f"c{i % 2}") for day in (27, 28, 29, 30) for i in ids]
        return {
            READINGS: [
                make_reading(f"a{i}", ptime=jan(day), cmts_id=cmts)
                for day, i, cmts in keys
            ],
            STATUS: [(jan(day), cmts, f"a{i}", 96, 0) for day, i, cmts in keys],
            UP_SAMPLES: [
                ("h", cmts, "m", i, 50.0, jan(day, "12:00")) for day, i, cmts in keys
            ],
        }

    node_map = [("c0", "us1", "n0"), ("c1", "us1", "n1")]
    source = make_source(
        tmp_path / "source", {**make_fact_rows(range(500)), NODE_MAP: node_map}
    )
    JOBS[job](spark, source, output=tmp_path)
    for table, rows in make_fact_rows([500]).items():
        append_rows(source, table, rows)
    with rows_moved(spark) as row_counts:
        result_df = JOBS[job](spark, source, output=tmp_path)
    assert 4 <= row_counts["written"] <= 20
    assert_matches_sql(result_df, source, get_reference_sql(job))


def test_late_sample_rewrites_only_affected_alert_partitions(spark, tmp_path):
    def append_and_run(samples):
        append_rows(
            tmp_path,
            DOWN_SAMPLES,
            [("h", "c", domain, 90.0, timestamp) for domain, timestamp in samples],
        )
        return congestion.congestion_alert_stream(spark, str(tmp_path), output=tmp_path)

    long_alert_samples = [
        ("long", jan(3, "12:00") + timedelta(minutes=20 * step)) for step in range(145)
    ]
    append_and_run(
        [*long_alert_samples, *(("short", jan(day, "12:00")) for day in range(1, 10))]
    )
    original_files = list_data_files(tmp_path / "congestion_alerts/alerts")
    alerts_df = append_and_run([("long", jan(3, "11:45")), ("short", jan(9, "18:00"))])

    new_files = list_data_files(tmp_path / "congestion_alerts/alerts") - original_files
    assert {file.parents[1].name for file in new_files} == {
        f"part=2024-01-0{day}" for day in (3, 5, 9)
    }
    assert_rows_equal(
        alerts_df.filter("cable_mac = 'long'"),
        [("c", "long", jan(3, "11:45"), jan(5, "12:00"), 146, 90.0)],
    )


def test_running_feed_sends_new_samples_until_stopped(spark, tmp_path):
    first_sample, second_sample = (
        ("h", "c", "m", value, jan(30, "12:00")) for value in (1.0, 2.0)
    )
    requests_dir = tmp_path / "requests"
    options = {
        "output": tmp_path,
        "pace": StreamOptions(poll_seconds=0.2),
        "receiver": make_recording_receiver(requests_dir),
    }

    def wait_for_batch(batch_id):
        deadline = time.monotonic() + 120
        while not (tmp_path / f"downstream_feed/progress/commits/{batch_id}").exists():
            assert time.monotonic() < deadline and stream_thread.is_alive()
            time.sleep(0.1)

    append_rows(tmp_path, DOWN_SAMPLES, [first_sample])
    stream_thread = threading.Thread(
        target=feed.downstream_feed_stream, args=(spark, str(tmp_path)), kwargs=options
    )
    stream_thread.start()
    try:
        wait_for_batch(0)
        append_rows(tmp_path, DOWN_SAMPLES, [first_sample, second_sample])
        wait_for_batch(1)
    finally:
        for query in spark.streams.active:
            query.stop()
        stream_thread.join()
    assert sorted(
        document["scqam_utilization"] for _, document in read_bulk_actions(requests_dir)
    ) == [1.0, 2.0]
