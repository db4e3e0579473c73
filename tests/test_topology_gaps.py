"""Tests for inferring missing service group and fiber node mappings, with hand-computed expected results."""

from hfc_analytics.plans import audits, modem_health
from hfc_analytics.schemas import NODE_MAP, READINGS, STATUS, UP_CHANNELS
from hfc_analytics.sources.tables import OverlaySource
from tests.support import assert_rows_equal, jan, make_source, make_reading


def test_mappings_inferred_by_majority_vote_restore_unranked_modems(spark, tmp_path):
    channels_by_modem = {
        "a": "new us1 us2",
        "b": "new us1",
        "c": "new us3",
        "d": "tied us1",
        "e": "tied us3",
        "f": "alone",
    }
    readings = [
        make_reading(modem, channel_name=name)
        for modem, names in channels_by_modem.items()
        for name in names.split()
    ]
    readings += [
        make_reading("a", channel_name=name, ptime=jan(29)) for name in ("new", "us1")
    ]
    readings += [
        make_reading("f", ptime=jan(29)),
        make_reading("f", cmts_id="other", channel_name="us9"),
    ]
    readings += [
        make_reading("clone", channel_name=name, tx_max=float(tx))
        for name in ("alone", "us1")
        for tx in range(5)
    ]
    channel_rows = [
        ("c", "m", 1, "us1"),
        ("c", "m", 1, "us2"),
        ("c", "m", 2, "us3"),
        ("other", "m", 9, "us9"),
    ]
    channel_rows += [channel_rows[0], ("c", "m", None, "new")]
    node_rows = [("c", name, "n") for name in ("us1", "us2", "us3", "alone")] + [
        ("other", "us9", "x")
    ]
    status_rows = [(jan(30), "c", modem, 96, 0) for modem in channels_by_modem]
    source = make_source(
        tmp_path,
        {
            READINGS: readings,
            STATUS: status_rows,
            UP_CHANNELS: channel_rows,
            NODE_MAP: node_rows,
        },
    )

    assert_rows_equal(
        audits.topology_gap_repair(spark, source, output=tmp_path),
        [
            ("c", "new", "service_group", 3, "m", 1, None, 2, 1, True),
            ("c", "new", "fiber_node", 3, None, None, "n", 3, 0, True),
            ("c", "tied", "service_group", 2, "m", 1, None, 1, 1, False),
            ("c", "tied", "fiber_node", 2, None, None, "n", 2, 0, True),
            ("c", "alone", "service_group", 1, None, None, None, 0, 0, False),
        ],
    )
    repaired_df = spark.read.parquet(
        f"{tmp_path}/repaired_topology/{UP_CHANNELS.name}.parquet"
    )
    assert_rows_equal(
        repaired_df,
        [*((*row, False) for row in channel_rows), ("c", "m", 1, "new", True)],
    )

    sources = source, OverlaySource(source, f"{tmp_path}/repaired_topology")
    assert [
        modem_health.unranked_modems(spark, src).filter("reason = 'no_node'").count()
        for src in sources
    ] == [5, 0]
