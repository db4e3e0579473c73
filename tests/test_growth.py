"""Tests for the shuffle volume and task sizing of full-history jobs as tables grow."""

import re
from pathlib import Path

import pytest

from hfc_analytics import session
from hfc_analytics.operators import readings
from hfc_analytics.operators.joins import split_by_key_hashes
from hfc_analytics.schemas import PROFILES, READINGS, STATUS
from hfc_analytics.sources.tables import read_table
from tests.support import assert_rows_equal, create_df, make_reading, task_costs

PARTITION_STRATEGIES = [readings.by_address, readings.by_cmts]


@pytest.mark.parametrize("deal", PARTITION_STRATEGIES)
def test_repartitioned_readings_are_shuffled_about_once(spark, generated_source, deal):
    readings_df = read_table(spark, generated_source, READINGS)
    with task_costs(spark) as metrics:
        readings.get_trusted_readings(readings_df, deal=deal).write.format("noop").mode(
            "overwrite"
        ).save()
    assert sum(metrics["shuffled_rows"]) < 1.4 * readings_df.count()


@pytest.mark.parametrize("deal", PARTITION_STRATEGIES)
def test_partition_strategy_does_not_change_trusted_readings(spark, odd_source, deal):
    row_counts = {"at the limit": 8, "one too many": 9, "single": 1, None: 3}
    rows = [
        make_reading(address, tx_max=float(i))
        for address, count in row_counts.items()
        for i in range(count)
    ]
    rows += [
        make_reading("disguised", cer_max=value)
        for value in (0.0, -0.0, None, float("nan"))
    ]
    readings_df = read_table(spark, odd_source, READINGS).union(
        create_df(spark, READINGS, 2 * rows + 500 * [make_reading("copies")])
    )
    assert_rows_equal(
        readings.get_trusted_readings(readings_df, deal=deal),
        readings.get_trusted_readings(readings_df),
    )


def test_split_by_key_hashes_selects_all_rows_when_keys_exceed_limit(spark):
    df = create_df(spark, "key string", [("a",), ("b",), (None,)])
    keys_df = df.filter("key IS DISTINCT FROM 'b'")
    for max_keys, expected_splits in ((2, (keys_df, [("b",)])), (1, (df, []))):
        for split_df, expected in zip(
            split_by_key_hashes(df, keys_df, max_keys), expected_splits, strict=True
        ):
            assert_rows_equal(split_df, expected)


def test_overlapping_small_tasks_contexts_restore_config(spark):
    original_conf = spark.conf.getAll
    first = session.small_tasks(spark, 2**30)
    second = session.small_tasks(spark, 0)
    first.__enter__()
    with second:
        first.__exit__(None, None, None)
        assert spark.conf.get("spark.sql.shuffle.partitions") == "512"
    assert spark.conf.getAll == original_conf
