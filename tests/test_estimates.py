"""Tests comparing approximate aggregations with exact results."""

from bisect import bisect_left, bisect_right

import pytest
from pyspark.sql import functions as F

from hfc_analytics.operators import modem_census
from hfc_analytics.plans import load, subscribers
from hfc_analytics.plans.load_sql import SORTED_SAMPLES
from hfc_analytics.plans.subscribers_sql import ACTIVE_MODEMS
from tests.support import jan, run_sql


@pytest.fixture(params=["odd", "generated", "empty"])
def source(request):
    return request.getfixturevalue(f"{request.param}_source")


def test_incremental_sketches_estimate_active_modems_within_tolerance(
    spark, source, tmp_path
):
    subscribers.distinct_modems_approx(spark, source, last_day=jan(27), output=tmp_path)
    estimates = subscribers.distinct_modems_approx(
        spark, source, first_day=jan(26), output=tmp_path
    ).collect()
    exact_counts = {row[:3]: row[3:] for row in run_sql(source, ACTIVE_MODEMS)[1]}

    assert len(estimates) == len(exact_counts)
    for row in estimates:
        assert row[3:] == pytest.approx(exact_counts[row[:3]], rel=0.03, abs=1)


def test_sketch_stays_small_and_accurate_at_high_cardinality(spark):
    addresses_df = spark.range(500_000).select(
        F.col("id").cast("string").alias("cm_mac")
    )
    sketches_df = modem_census.build_daily_sketches(
        addresses_df.withColumns({"ptime": F.lit(jan(1)), "cmts_id": F.lit("c")})
    )
    assert len(sketches_df.first().sketch) < 17_000
    assert modem_census.estimate_active_modems(
        sketches_df
    ).first().modems_7d == pytest.approx(500_000, rel=0.03)


def test_percentiles_are_within_rank_error(spark, source):
    estimates = load.utilization_percentiles_approx(spark, source).collect()
    samples_by_key = {row[:3]: row[3] for row in run_sql(source, SORTED_SAMPLES)[1]}

    assert len(estimates) == len(samples_by_key)
    for row in estimates:
        values = samples_by_key[row[:3]]
        assert row.samples == len(values)
        for quantile, estimate in ((0.5, row.p50), (0.95, row.p95), (0.99, row.p99)):
            assert bisect_left(values, estimate) <= (quantile + 0.005) * len(values)
            assert bisect_right(values, estimate) >= (quantile - 0.005) * len(values)
