"""Tests comparing the generic operators with naive, non-scalable equivalents."""

import random
from datetime import date, timedelta
from types import SimpleNamespace

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from hfc_analytics.operators.joins import join_null_safe, join_skewed_lookup, prefilter
from hfc_analytics.operators.quantiles import exact_quantiles
from hfc_analytics.operators.ranking import add_row_number
from hfc_analytics.operators.records import RecordMergeSpec
from hfc_analytics.session import get_shared_folder
from tests.support import assert_rows_equal, create_df, settings

NO_COALESCE_CONF = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}


@pytest.mark.parametrize("within", [[], ["key"]])
def test_row_numbers_are_consecutive_across_partitions(spark, within):
    rng = random.Random(5)
    rows = [
        (rng.choice(["hot"] * 9 + ["a", "z", None]), rng.randrange(5), name)
        for name in range(600)
    ]
    df = create_df(spark, "key string, score bigint, name bigint", rows)
    order_by = [F.desc("score"), "name"]
    with settings(spark, NO_COALESCE_CONF):
        numbered_df = add_row_number(df, within, order_by, "number")
    assert_rows_equal(
        numbered_df,
        df.withColumn(
            "number",
            F.row_number().over(Window.partitionBy(*within).orderBy(*order_by)),
        ),
    )


def test_large_group_quantiles_match_in_memory_quantiles(spark):
    rng = random.Random(6)
    group_sizes = {"hot": 400, None: 51, "no second value": 60, "small": 7, "single": 1}
    rows = [
        (
            key,
            rng.choice([None, 30.0, 30.0, rng.random()]),
            None if key == "no second value" else rng.random(),
        )
        for key, size in group_sizes.items()
        for _ in range(size)
    ]
    df = create_df(spark, "key string, a double, b double", rows)
    quantiles = {
        "low": ("a", 0.1),
        "middle": ("a", 0.5),
        "high": ("b", 0.9),
        "top": ("b", 1.0),
    }
    with settings(spark, NO_COALESCE_CONF):
        assert_rows_equal(
            exact_quantiles(df, ["key"], quantiles, max_group_rows=50),
            exact_quantiles(df, ["key"], quantiles),
        )


def test_record_merge_counts_distinct_days_across_years(spark):
    merge_spec = RecordMergeSpec(["key"], "first", "last", "days", {"value": "bigint"})
    days = [date(1969, 1, 1) + timedelta(days=offset) for offset in range(900)]
    records_df = spark.createDataFrame([], merge_spec.schema)
    for value, load_days in enumerate((days[::2], days[::3], days[:400:5], days[::2])):
        daily_df = create_df(
            spark,
            "key string, ptime date, value bigint",
            [("k", day, value) for day in load_days],
        )
        records_df = merge_spec.combine(records_df, merge_spec.summarize(daily_df))
    distinct_days = {*days[::2], *days[::3], *days[:400:5]}
    assert_rows_equal(
        merge_spec.without_bookkeeping(records_df),
        [("k", days[0], max(distinct_days), len(distinct_days), 3)],
    )


def test_null_keys_match_only_in_null_safe_join(spark):
    df = create_df(spark, "key string", [("a",), ("",), (None,)])
    lookup_df = create_df(spark, "key string, value bigint", [("a", 1), (None, 2)])
    assert_rows_equal(
        join_null_safe(df, lookup_df, ["key"], "left"),
        [("a", 1), ("", None), (None, 2)],
    )
    assert_rows_equal(
        join_skewed_lookup(df, lookup_df, ["key"], "left"),
        [("a", 1), ("", None), (None, None)],
    )


def test_prefilter_is_skipped_when_keys_exceed_broadcast_limit(spark):
    df = create_df(spark, "key string", [("a" * 1000,), ("b",), (None,)])
    keys_df = df.filter("key IS DISTINCT FROM 'b'")
    assert_rows_equal(prefilter(df, keys_df), keys_df)
    assert_rows_equal(prefilter(df, keys_df, max_bytes=1000), df)


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_shared_folder_requires_checkpoint_dir_on_cluster(master):
    fake_spark = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master=master, getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(fake_spark)
