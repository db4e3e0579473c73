"""Tests for schedule catch-up, sample history downsampling and search index repair."""

import json
from collections import Counter

import pytest
from hfc_analytics.filesystem import FileSystemPath
from hfc_analytics.operators.index_repair import INDEXED_DOCUMENTS
from hfc_analytics.plans import catch_up, feed, retention
from hfc_analytics.schemas import (
    DOWN_SAMPLES,
    FEED_LINES,
    NODE_MAP,
    PLANT_MAP,
    READINGS,
    STATUS,
    UP_CHANNELS,
    UP_SAMPLES,
)
from tests.support import (
    INF,
    NAN,
    assert_rows_equal,
    read_bulk_actions,
    crash_at,
    read_csv_records,
    list_data_files,
    create_df,
    jan,
    make_source,
    make_reading,
    make_recording_receiver,
    count_parquet_rows,
)


@pytest.fixture
def network(tmp_path):
    """Create a source with four days of readings (no status on the 21st) and samples, one on a week boundary."""
    samples = [
        (1, 5.0, jan(15, "06:00")),
        (2, INF, jan(16, "12:00")),
        (1, 5.0, jan(30, "04:00")),
    ]
    return make_source(
        tmp_path / "source",
        {
            READINGS: [make_reading("a", ptime=jan(day)) for day in (20, 21, 29, 30)],
            STATUS: [(jan(day), "c", "a", 96, 0) for day in (20, 29, 30)],
            NODE_MAP: [("c", "us1", "n")],
            UP_SAMPLES: [("h", "c", "m", *sample) for sample in samples],
            UP_CHANNELS: [("c", "m", group, f"us{group}") for group in (1, 2)],
            PLANT_MAP: [
                ("c", f"us{group}", "n", "UP", jan(1, "00:00")) for group in (1, 2)
            ],
        },
    )


def test_each_due_period_is_published_once_despite_crash(spark, network, tmp_path):
    options = {
        "receiver": make_recording_receiver(tmp_path / "sent"),
        "output": tmp_path,
        "health_index": "nodes",
    }
    catch_up.publish_due_periods(spark, network, now=jan(22, "03:59"), **options)
    with crash_at(catch_up, "deliver", call=2, after=True):
        catch_up.publish_due_periods(spark, network, **options)
    catch_up.publish_due_periods(spark, network, **options)
    assert_rows_equal(
        catch_up.publish_due_periods(spark, network, **options),
        [
            ("health", jan(20), jan(21, "04:00"), 1, 1, 1, 0),
            ("health", jan(21), jan(22, "04:00"), 2, 0, 0, 0),
            ("health", jan(29), jan(30, "04:00"), 2, 1, 1, 0),
            ("capacity", jan(8), jan(15, "06:00"), 1, 1, 0, 0),
            ("capacity", jan(15), jan(22, "06:00"), 3, 1, 1, 1),
        ],
    )
    send_counts = Counter(
        tuple(metadata.values()) for metadata, _ in read_bulk_actions(tmp_path / "sent")
    )
    assert_rows_equal(
        [(index, count) for (index, _), count in send_counts.items()],
        [
            ("nodes", 1),
            ("nodes", 1),
            ("capacity_planning", 1),
            ("capacity_planning", 2),
        ],
    )


def test_downsampling_preserves_hourly_peaks_despite_late_rows_and_crash(
    spark, tmp_path
):
    def store_samples(load_id, *samples):
        source = make_source(
            tmp_path / load_id,
            {DOWN_SAMPLES: [("h", "c", None, *sample) for sample in samples]},
        )
        for _ in range(2):
            retention.store_sample_history(spark, source, load=load_id, output=tmp_path)

    def downsample():
        history_df = retention.thin_sample_history(
            spark, str(tmp_path), cutoff=jan(3), days_per_step=1
        )
        return history_df.select("scqam_utilization", "start_time", "stands_for")

    def read_report():
        return [
            tuple(row.values()) for row in read_csv_records(tmp_path / "thinned_days")
        ]

    recent_samples = [(NAN, jan(3, "00:00")), (NAN, jan(3, "00:00")), (1.0, None)]
    first_day_samples = [
        (NAN, jan(1, "10:00")),
        (7.0, jan(1, "10:45")),
        (7.0, jan(1, "10:30")),
        (-1.0, jan(1, "11:00")),
    ]
    store_samples(
        "first",
        *first_day_samples,
        (None, jan(2, "23:59")),
        (NAN, jan(2, "23:15")),
        *recent_samples,
    )
    with crash_at(FileSystemPath, "create_text", call=2):
        downsample()
    unaffected_rows = [
        (-1.0, jan(1, "11:00"), 1),
        (None, jan(2, "23:15"), 2),
        *((*sample, 1) for sample in recent_samples),
    ]
    assert_rows_equal(downsample(), [(7.0, jan(1, "10:30"), 3), *unaffected_rows])
    assert read_report() == [("2024-01-01", "4", "2"), ("2024-01-02", "2", "1")]
    assert count_parquet_rows(tmp_path / "sample_history") == 6

    unaffected_files = {
        file
        for file in list_data_files(tmp_path / "sample_history")
        if "part=2024-01-01" not in file.parts
    }
    store_samples("late", (7.0, jan(1, "10:15")))
    assert_rows_equal(downsample(), [(7.0, jan(1, "10:15"), 4), *unaffected_rows])
    assert read_report() == [("2024-01-01", "3", "2")]
    assert count_parquet_rows(tmp_path / "sample_history") == 6
    assert unaffected_files == {
        file
        for file in list_data_files(tmp_path / "sample_history")
        if "part=2024-01-01" not in file.parts
    }


def test_index_repair_resolves_all_discrepancies(spark, tmp_path):
    noon = jan(30, "12:00")
    values_by_domain = {"fine": "1", "missing": "2", "stale": "3", "surplus": ""}
    feed_lines = [
        "h,c,stale,9,2024-01-30 12:00:00",
        *(f"h,c,{domain},{value},{noon}" for domain, value in values_by_domain.items()),
    ]
    source = make_source(
        tmp_path / "source",
        {FEED_LINES: [(i, noon, line) for i, line in enumerate(feed_lines)]},
    )
    indexed_samples = [
        ("fine", 1.0),
        ("stale", 9.0),
        ("surplus", 4.0),
        ("surplus", None),
        ("surplus", None),
        (None, 5.0),
    ]
    index = {
        f"d{i}": ("h", "c", *sample, noon) for i, sample in enumerate(indexed_samples)
    }

    def repair_index():
        documents_df = create_df(
            spark,
            INDEXED_DOCUMENTS,
            [(doc_id, *fields) for doc_id, fields in index.items()],
        )
        problems_df = feed.repair_feed_index(
            spark, source, documents=documents_df, index="live", output=tmp_path
        )
        bulk_files = (tmp_path / "index_repair/bulk").glob("part-*")
        lines = (
            json.loads(line)
            for file in bulk_files
            for line in file.read_text().splitlines()
        )
        for action in lines:
            ((op_type, metadata),) = action.items()
            assert metadata["_index"] == "live"
            if op_type == "delete":
                del index[metadata["_id"]]
            else:
                document = next(lines)
                index[metadata["_id"]] = (
                    document["hub_id"],
                    *document["G_DSG"].split(),
                    document["scqam_utilization"],
                    noon,
                )
        return problems_df.select("cable_mac", "copies", "right_copies", "problem")

    assert_rows_equal(
        repair_index(),
        [
            ("missing", 0, 0, "missing"),
            ("stale", 1, 0, "stale"),
            ("surplus", 3, 2, "surplus"),
        ],
    )
    assert len(read_csv_records(tmp_path / "index_repair/problem_counts")) == 3
    assert len(index) == 5 and {"d0", "d3", "d5"} < index.keys()

    repaired_index = dict(index)
    added_id = next(
        doc_id for doc_id, fields in index.items() if fields[2] == "missing"
    )
    index[added_id] = ("another hub", *index[added_id][1:])
    assert_rows_equal(repair_index(), [("missing", 1, 0, "stale")])
    assert repair_index().isEmpty() and index == repaired_index
