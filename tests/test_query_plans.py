"""Tests for physical plan properties that affect job scalability."""

import re

import pytest
from pyspark.sql import functions as F

from hfc_analytics.operators.joins import join_skewed_lookup
from hfc_analytics.operators.readings import get_trusted_readings
from hfc_analytics.schemas import MODEM_DAY_KEYS, NODE_MAP, READINGS, STATUS
from hfc_analytics.sources.tables import read_table
from tests.support import create_df, get_physical_plan, make_reading, settings

NO_BROADCAST_CONF = {"spark.sql.autoBroadcastJoinThreshold": "-1"}


def extract_shuffle_keys(plan: str) -> list[set[str]]:
    return [
        set(keys.split(", "))
        for keys in re.findall(r"Arguments: hashpartitioning\((.*), \d+\)", plan)
    ]


def test_readings_are_deduplicated_before_shuffle_by_modem_day(spark):
    trusted_df = get_trusted_readings(
        create_df(spark, READINGS, [make_reading("a")] * 1000)
    )
    dedup_keys, modem_day_keys = extract_shuffle_keys(get_physical_plan(trusted_df))
    assert dedup_keys > modem_day_keys == set(MODEM_DAY_KEYS)


def test_skewed_partition_is_split_when_joining_to_aggregate(spark):
    skew_conf = {
        **NO_BROADCAST_CONF,
        "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
        "spark.sql.shuffle.partitions": "40",
    }
    skewed_df = spark.range(60_000, numPartitions=8).select(
        "id", F.expr("if(id % 3 = 0, 0, id)").alias("key")
    )
    with settings(spark, skew_conf):
        totals_df = (
            join_skewed_lookup(
                skewed_df, skewed_df.groupBy("key").count(), ["key"], "left"
            )
            .groupBy("key")
            .sum("id", "count")
        )
        assert len(totals_df.collect()) == 40_001
        assert "skew=true" in get_physical_plan(totals_df)
