"""Tests for downstream feed polling, bulk file export and bulk delivery."""

import io
import json
import urllib.error
from unittest.mock import patch

import pyarrow as pa
import pytest
from hfc_analytics.plans import feed
from hfc_analytics.schemas import DOWN_SAMPLES
from tests.support import (
    NAN,
    assert_rows_equal,
    read_bulk_actions,
    jan,
    make_source,
    make_recording_receiver,
)


def make_source_with_samples(tmp_path, count):
    samples = [("h", "c", f"m{i}", 50.0, jan(30, "12:00")) for i in range(count)]
    return make_source(tmp_path / "source", {DOWN_SAMPLES: samples})


def test_poll_window_bounds_are_inclusive(spark, tmp_path):
    samples = [
        ("h", "c", "m", NAN, jan(30, "12:00:00.9")),
        (None, "c", None, 7.5, jan(30, "11:46:00.9")),
        ("h", "c", "m", 1.0, jan(30, "11:46:00.8")),
    ]
    feed.downstream_feed_poll(
        spark,
        make_source(tmp_path, {DOWN_SAMPLES: samples}),
        output=tmp_path,
        index="live",
    )
    documents = [
        {
            "@timestamp": "2024-01-30T12:00:00Z",
            "hub_id": "h",
            "G_DSG": "c m",
            "scqam_utilization": None,
        },
        {
            "@timestamp": "2024-01-30T11:46:00Z",
            "hub_id": None,
            "G_DSG": None,
            "scqam_utilization": 7.5,
        },
    ]
    assert read_bulk_actions(tmp_path / "2024-01-30T120000/bulk") == [
        ({"_index": "live"}, document) for document in documents
    ]


def test_empty_table_writes_and_sends_nothing(spark, empty_source, tmp_path):
    receiver = make_recording_receiver(tmp_path / "requests")
    feed.downstream_feed_poll(
        spark, empty_source, output=tmp_path / "poll", receiver=receiver
    )
    assert feed.bulk_delivery(spark, empty_source, receiver=receiver).isEmpty()
    assert feed.bulk_action_export(spark, empty_source).isEmpty()
    assert list(tmp_path.rglob("*")) == [tmp_path / "requests"]


def test_field_values_cannot_inject_bulk_actions(spark, tmp_path):
    hubs = [
        '{"index":{"_index":"other"}}',
        '\n{"index":{"_index":',
        "{",
        "\r\u2028\x00\\",
    ]
    source = make_source(
        tmp_path,
        {DOWN_SAMPLES: [(hub, "c", "m", 1.0, jan(30, "12:00")) for hub in hubs]},
    )
    exported_df = feed.bulk_action_export(spark, source, index="history")
    assert_rows_equal(
        exported_df.select("index_name", "hub_id"), [("history", hub) for hub in hubs]
    )


def test_delivery_limits_batch_size_and_retries_failed_request(spark, tmp_path):
    requests_dir = tmp_path / "requests"
    receiver = make_recording_receiver(requests_dir, failures=1)
    report_df = feed.bulk_delivery(
        spark,
        make_source_with_samples(tmp_path, 1001),
        receiver=receiver,
        timeout=5,
        document_ids=True,
    )

    assert_rows_equal(report_df, [(jan(30), 1001, 1001, 0, 500)])
    assert sorted(
        file.read_bytes().count(b"\n") // 2 for file in requests_dir.glob("*-timeout-5")
    ) == [1, 500, 500, 500]
    assert (
        len({metadata["_id"] for metadata, _ in read_bulk_actions(requests_dir)})
        == 1001
    )


def test_delivery_raises_when_request_fails_twice(spark, tmp_path):
    with pytest.raises(Exception, match="search cluster is away"):
        feed.bulk_delivery(
            spark,
            make_source_with_samples(tmp_path, 1),
            receiver=make_recording_receiver(tmp_path / "sent", failures=2),
        )


def send_documents(sender, documents):
    actions = [
        '{"index":{}}' if document else '{"delete":{"_index":"live"}}'
        for document in documents
    ]
    with patch("time.sleep") as mock_sleep:
        (results,) = sender.send_batches(
            [pa.record_batch({"action": actions, "document": documents})]
        )
    statuses = [
        error and json.loads(error)["status"] for error in results["error"].to_pylist()
    ]
    return (
        statuses,
        results["request_size"].to_pylist(),
        [call.args[0] for call in mock_sleep.call_args_list],
    )
