"""Tests for the health rules, using hand-calculated expected results."""

from dataclasses import replace

import pytest

from hfc_analytics.operators import modems, nodes
from hfc_analytics.operators.readings import find_cloned_addresses, get_trusted_readings
from hfc_analytics.rules import DEFAULT_RULES
from hfc_analytics.schemas import NODE_MAP, READINGS, STATUS
from tests.support import NAN, assert_rows_equal, create_df, jan, make_reading


def status(cm_mac, online=96, resets=0, cmts="c"):
    return jan(30), cmts, cm_mac, online, resets


def classify_reading_rows(spark, readings, statuses):
    return modems.classify_readings(
        create_df(spark, READINGS, readings), create_df(spark, STATUS, statuses)
    )


def test_error_rate_thresholds_are_exclusive(spark):
    cases = [
        (0.25, 5.0, "Good"),
        (0.26, 0.0, "Warning"),
        (0.0, 5.01, "Warning"),
        (1.0, 50.0, "Warning"),
        (1.01, 0.0, "Critical"),
        (None, 50.01, "Critical"),
        (None, None, "Good"),
        (NAN, NAN, "Good"),
    ]
    readings = [
        make_reading(f"{cer} {ccer}", cer_max=cer, ccer_max=ccer)
        for cer, ccer, _ in cases
    ]
    daily_df = modems.summarize_modem_days(
        modems.summarize_addresses(create_df(spark, READINGS, readings))
    )
    assert_rows_equal(
        daily_df.select("cm_mac", "channel_status"),
        [(f"{cer} {ccer}", expected) for cer, ccer, expected in cases],
    )


def test_status_and_partial_service_override_readings(spark):
    readings = [
        make_reading("three resets"),
        make_reading("four resets"),
        make_reading("offline", cer_max=9.0, partial_service="partial(2)"),
        make_reading("unknown service"),
        make_reading("unknown service", partial_service=None),
        make_reading("unpolled"),
        make_reading("no status", cer_max=0.5),
    ]
    statuses = [
        status("three resets", resets=3),
        status("four resets", resets=4),
        status("offline", online=0, resets=9),
        status("unknown service"),
        status("unpolled", online=None, resets=4),
        status("no readings"),
    ]
    assert_rows_equal(
        modems.get_classification_details(
            classify_reading_rows(spark, readings, statuses)
        ).select("cm_mac", "cmts_id", "category"),
        [
            ("three resets", "c", "Good"),
            ("four resets", "c", "Critical"),
            ("offline", "c", "Offline"),
            ("unknown service", "c", "Critical"),
            ("unpolled", "c", "Critical"),
            ("no status", None, "Warning"),
        ],
    )


def test_modem_maps_to_all_nodes_of_min_channel_with_worst_category(spark):
    readings = [
        make_reading("a", channel_name="us2", cer_max=0.5),
        make_reading("a", channel_name="us10"),
        make_reading("b"),
    ]
    statuses = [
        status("a"),
        status("a", online=0, cmts="other"),
        status("b"),
        status("b", online=0),
    ]
    node_map = [
        ("c", "us10", "n1"),
        ("c", "us10", "n2"),
        ("c", "us2", "n3"),
        ("other", "us10", "n4"),
    ]
    mapped_df = modems.map_to_nodes(
        classify_reading_rows(spark, readings, statuses),
        create_df(spark, NODE_MAP, node_map),
    )
    assert_rows_equal(
        mapped_df.select("cm_mac", "fiber_node", "category"),
        [
            ("a", "n1", "Warning"),
            ("a", "n2", "Warning"),
            ("a", "n4", "Warning"),
            ("b", None, "Offline"),
        ],
    )


def test_node_health_scores_and_priorities(spark):
    metrics_by_code = {"g": (0.0, 96), "w": (0.5, 96), "c": (2.0, 96), "o": (0.0, 0)}
    codes_by_node = {
        "n1": "c" * 10,
        "n2": "cc",
        "n3": "gggggwwcco",
        "n4": "ggww",
        "n5": "ooooo",
        "n6": "ggg",
        "x": "g" * 20,
    }
    modem_rows = [
        (f"{node}-{i}", node, *metrics_by_code[code])
        for node, codes in codes_by_node.items()
        for i, code in enumerate(codes)
    ]
    classified_df = classify_reading_rows(
        spark,
        [
            make_reading(modem, channel_name=node, cer_max=cer)
            for modem, node, cer, _ in modem_rows
        ],
        [status(modem, online) for modem, _, _, online in modem_rows],
    )
    node_map_df = create_df(
        spark, NODE_MAP, [("c", node, node) for node in codes_by_node if node != "x"]
    )
    ranking_df = nodes.rank(classified_df, node_map_df)
    assert_rows_equal(
        ranking_df.select(
            "fiber_node", "node_size_amplified", "health_score", "attention_priority"
        ),
        [
            ("n1", 10.0, 25.0, 1),
            ("n2", 0.4, 49.0, 2),
            ("n3", 4.0, 74.0, 3),
            ("n4", 0.8, 81.5, 4),
            ("n5", 0.0, 100.0, 5),
            ("n6", 0.0, 100.0, 6),
        ],
    )
    high_penalty_df = nodes.score(
        nodes.count_modems(classified_df, node_map_df),
        replace(DEFAULT_RULES, critical_weight=500.0),
    )
    assert high_penalty_df.agg({"health_score": "min"}).first()[0] == 0


@pytest.mark.parametrize("limit", [8, 15, 16, 40])
def test_clone_detection_methods_agree_at_threshold(spark, limit):
    rules = replace(DEFAULT_RULES, max_daily_readings=limit)

    def make_distinct_readings(modem, count):
        return [make_reading(modem, tx_max=float(i)) for i in range(count)]

    duplicate_variants = [
        {"cer_max": None},
        {"cer_max": NAN},
        {"cer_max": None, "cable_mac": "other", "ccer_max": -0.0},
    ]
    rows = [
        *make_distinct_readings("at the limit", limit) * 3,
        *make_distinct_readings("repeats in disguise", limit - 1),
        *(
            make_reading("repeats in disguise", **overrides)
            for overrides in duplicate_variants
        ),
        *make_distinct_readings("one too many", limit + 1),
        *make_distinct_readings("moved null", limit - 1),
        make_reading("moved null", cer_max=None),
        make_reading("moved null", ccer_max=None),
        *make_distinct_readings("mass clone", 3000),
        *make_distinct_readings("mass copies", 1) * 3000,
        *make_distinct_readings(None, limit + 1),
    ]
    readings_df = create_df(spark, READINGS, rows).repartition(7)
    expected_valid = [
        ("at the limit", limit),
        ("repeats in disguise", limit),
        ("mass copies", 1),
    ]
    expected_clones = [
        ("one too many", limit + 1),
        ("moved null", limit + 1),
        ("mass clone", 3000),
    ]

    summary_df = modems.filter_valid_modems(
        modems.summarize_addresses(readings_df, rules), rules
    )
    assert_rows_equal(summary_df.select("cm_mac", "row_count"), expected_valid)
    overlapping_dfs = (
        create_df(spark, READINGS, batch)
        for batch in (rows[::2] + rows[::3], rows[1::2])
    )
    merged_df = modems.merge_addresses(
        *(modems.summarize_addresses(df, rules) for df in overlapping_dfs), rules
    )
    assert_rows_equal(modems.filter_valid_modems(merged_df, rules), summary_df)
    assert_rows_equal(
        get_trusted_readings(readings_df, rules).groupBy("cm_mac").count(),
        expected_valid,
    )
    assert_rows_equal(
        find_cloned_addresses(readings_df, rules).select("cm_mac", "row_count"),
        expected_clones,
    )
