"""Tests that only periods whose source data has changed are republished."""

import json
import time
import uuid

import pyarrow.parquet as pq
import pytest

from hfc_analytics.plans import catch_up, health
from hfc_analytics.schemas import (
    NODE_MAP,
    PLANT_MAP,
    READINGS,
    STATUS,
    UP_CHANNELS,
    UP_SAMPLES,
)
from tests.support import (
    append_rows,
    assert_rows_equal,
    crash_at,
    jan,
    make_source,
    make_reading,
)


class FakeSearchIndex:
    """Fake search index that logs bulk requests from all tasks and replays them to reconstruct its contents."""

    def __init__(self, log_dir):
        self._folder = log_dir
        self._seen = set()
        self.documents = {}
        log_dir.mkdir()

        def handle_bulk_request(body, timeout):
            (log_dir / f"{time.time_ns()}-{uuid.uuid4().hex}").write_bytes(body)
            op_types = [
                op_type
                for line in body.splitlines()
                for op_type in json.loads(line)
                if op_type in ("index", "delete")
            ]
            return {
                "items": [
                    {op_type: {"status": 404 if op_type == "delete" else 201}}
                    for op_type in op_types
                ]
            }

        self.receiver = handle_bulk_request

    def new_actions(self):
        op_types = []
        for request_file in sorted(set(self._folder.iterdir()) - self._seen):
            self._seen.add(request_file)
            lines = map(json.loads, request_file.read_text().splitlines())
            for action in lines:
                ((op_type, metadata),) = action.items()
                op_types.append(op_type)
                self.documents.pop(metadata["_id"], None)
                if op_type == "index":
                    self.documents[metadata["_id"]] = next(lines)
        return sorted(op_types)

    def held(self, *fields):
        self.new_actions()
        return sorted(
            tuple(map(document.get, fields))
            for document in self.documents.values()
            if fields[0] in document
        )


@pytest.fixture
def network(tmp_path):
    """Create a source with one modem on node ``n1`` for two days and two service groups sampled weekly for two weeks."""
    return make_source(
        tmp_path / "source",
        {
            READINGS: [make_reading("a", ptime=jan(day)) for day in (23, 24)],
            STATUS: [(jan(day), "c", "a", 96, 0) for day in (23, 24)],
            NODE_MAP: [("c", "us0", "n0"), ("c", "us1", "n1")],
            UP_SAMPLES: [
                ("h", "c", "m", group, 5.0, jan(day, "12:00"))
                for group in (1, 2)
                for day in (9, 16)
            ],
            UP_CHANNELS: [("c", "m", group, f"us{group}") for group in (1, 2)],
            PLANT_MAP: [
                ("c", f"us{group}", "n", "UP", jan(1, "00:00")) for group in (1, 2)
            ],
        },
    )


def test_catch_up_republishes_changed_day_and_deletes_stale_node(
    spark, network, tmp_path
):
    index = FakeSearchIndex(tmp_path / "index")
    options = {
        "receiver": index.receiver,
        "output": tmp_path,
        "now": jan(26),
        "revise": True,
    }
    catch_up.publish_due_periods(spark, network, **options)
    assert index.new_actions() == ["index"] * 6

    append_rows(
        network, READINGS, [make_reading("a", ptime=jan(23), channel_name="us0")]
    )
    ledger_df = catch_up.publish_due_periods(spark, network, **options)
    assert index.new_actions() == ["delete", "index"]
    assert index.held("PTIME", "FIBER_NODE") == [
        ("2024-01-23T12:00:00", "n0"),
        ("2024-01-24T12:00:00", "n1"),
    ]
    periods_df = ledger_df.select("period_start", "run_number", "documents")
    assert_rows_equal(
        periods_df, [(jan(23), 2, 1), (jan(24), 1, 1), (jan(8), 1, 2), (jan(15), 1, 2)]
    )


def test_backfill_with_revise_deletes_stale_documents_from_interrupted_run(
    spark, network, tmp_path
):
    index = FakeSearchIndex(tmp_path / "index")
    options = {"receiver": index.receiver, "output": tmp_path}
    health.node_health_backfill(spark, network, **options)
    append_rows(
        network, READINGS, [make_reading("a", ptime=jan(23), channel_name="us0")]
    )
    with crash_at(health, "publish", after=True):
        health.node_health_backfill(spark, network, revise=True, **options)
    assert index.held("FIBER_NODE") == [("n0",), ("n1",)]

    append_rows(
        network,
        READINGS,
        [make_reading("a", ptime=jan(23), tx_max=float(i)) for i in range(9)],
    )
    rankings_df = health.node_health_backfill(spark, network, revise=True, **options)
    assert_rows_equal(rankings_df.select("ptime", "fiber_node"), [(jan(24), "n1")])
    assert index.held("PTIME", "FIBER_NODE") == [("2024-01-24T12:00:00", "n1")]
    health.node_health_backfill(spark, network, revise=True, **options)
    assert index.new_actions() == []


def test_backfill_includes_file_arriving_at_start_of_run(
    spark, network, tmp_path, monkeypatch
):
    original_health_digests = health.health_digests

    def append_then_compute_digests(*args):
        append_rows(
            network, READINGS, [make_reading("a", ptime=jan(23), channel_name="us0")]
        )
        return original_health_digests(*args)

    monkeypatch.setattr(health, "health_digests", append_then_compute_digests)
    rankings_df = health.node_health_backfill(
        spark, network, output=tmp_path, revise=True
    )
    assert_rows_equal(
        rankings_df.select("ptime", "fiber_node"), [(jan(23), "n0"), (jan(24), "n1")]
    )
