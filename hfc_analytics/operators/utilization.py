"""Hourly, daily and weekly peak aggregations of utilization samples.

Samples are partially aggregated within each task before any shuffle. The row count per series is then bounded by the
number of time buckets rather than the number of samples, so window functions partitioned by series are safe.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hfc_analytics.functions.clock import (
    HOUR,
    to_calendar_date,
    format_iso_seconds,
    tumbling_window_start,
)
from hfc_analytics.functions.values import (
    is_finite,
    is_number,
    nan_to_null,
    all_not_null,
)
from hfc_analytics.rules import CONGESTION_THRESHOLD

UTILIZATION_COLUMN = "scqam_utilization"


def filter_valid_samples(samples: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Keep samples with non-null ``keys`` and ``start_time``, and a utilization that is neither null nor NaN."""
    return samples.filter(
        all_not_null(*keys, "start_time") & is_number(UTILIZATION_COLUMN)
    )


def filter_finite_samples(samples: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Keep valid samples whose utilization is also finite, as required for model fitting."""
    return samples.filter(
        all_not_null(*keys, "start_time") & is_finite(UTILIZATION_COLUMN)
    )


def hot_samples(
    samples: DataFrame, keys: Sequence[str], threshold: float = CONGESTION_THRESHOLD
) -> DataFrame:
    """Return the keys, start time and utilization of valid samples above ``threshold``."""
    return (
        filter_valid_samples(samples, keys)
        .filter(F.col(UTILIZATION_COLUMN) > threshold)
        .select(*keys, "start_time", UTILIZATION_COLUMN)
    )


def union_directions(upstream: DataFrame, downstream: DataFrame) -> DataFrame:
    """Union upstream and downstream rows, adding a ``direction`` column. Downstream rows have a null ``sg_id``."""
    return upstream.withColumn("direction", F.lit("UP")).unionByName(
        downstream.withColumn("direction", F.lit("DOWN")), allowMissingColumns=True
    )


def _peak_utilization() -> Column:
    return F.max(nan_to_null(UTILIZATION_COLUMN)).alias("peak_util")


def hourly_peaks(samples: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute ``peak_util`` and ``last_sample_time`` per key and clock hour. Hours without samples are omitted."""
    grouped_by_hour = samples.groupBy(
        *keys, tumbling_window_start("start_time", HOUR).alias("hour_start")
    )
    return grouped_by_hour.agg(
        _peak_utilization(), F.max("start_time").alias("last_sample_time")
    )


def compute_daily_peaks(samples: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute ``peak_util`` per key and date (``ptime``). Dates without samples are omitted."""
    return samples.groupBy(*keys, to_calendar_date("start_time").alias("ptime")).agg(
        _peak_utilization()
    )


def summarize_peaks(
    samples: DataFrame,
    keys: Sequence[str],
    prefix: str,
    threshold: float = CONGESTION_THRESHOLD,
) -> DataFrame:
    """Aggregate hourly peaks per key: max, mean, count above ``threshold``, total count and latest sample time."""
    return (
        hourly_peaks(samples, keys)
        .groupBy(*keys)
        .agg(
            F.max("peak_util").alias(f"{prefix}_max_util"),
            F.avg("peak_util").alias(f"{prefix}_avg_util"),
            F.count_if(F.col("peak_util") > threshold).alias(f"{prefix}_above_thresh"),
            F.count("peak_util").alias(f"{prefix}_total_count"),
            format_iso_seconds(F.max("last_sample_time")).alias("iso_time_s"),
        )
    )
