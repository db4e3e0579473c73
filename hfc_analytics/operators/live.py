"""Incremental aggregation of utilization samples. Results do not depend on the order in which samples arrive."""

from collections.abc import Iterable
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hfc_analytics.functions.clock import (
    HOUR,
    to_calendar_date,
    interval_since_epoch,
    tumbling_window_index,
    tumbling_window_start,
    timestamp_ntz_literal,
)
from hfc_analytics.functions.values import any_of
from hfc_analytics.operators.utilization import UTILIZATION_COLUMN
from hfc_analytics.periods import DAY, as_datetime
from hfc_analytics.rules import CONGESTION_THRESHOLD, POLL_WINDOW
from hfc_analytics.schemas import (
    MAC_DOMAIN_KEYS,
    SERVICE_GROUP_KEYS,
    UPSTREAM_SERIES_KEYS,
)

# Maximum gap between a MAC domain's congested samples for them to belong to the same alert.
ALERT_GAP = timedelta(minutes=20)


def mark_congested(
    peaks: DataFrame, threshold: float = CONGESTION_THRESHOLD
) -> DataFrame:
    """Add an ``above_thresh`` flag to hourly peaks. The flag is false for null peaks."""
    return peaks.withColumn(
        "above_thresh", F.coalesce(F.col("peak_util") > threshold, F.lit(False))
    )


def merge_hourly_peaks(stored: DataFrame, incoming: DataFrame) -> DataFrame:
    """Merge stored and incoming upstream hourly peaks, including their congestion flags."""
    per_hour = stored.unionByName(incoming).groupBy(*UPSTREAM_SERIES_KEYS, "hour_start")
    return per_hour.agg(
        *(
            F.max(name).alias(name)
            for name in ("peak_util", "last_sample_time", "above_thresh")
        )
    )


def newest_samples(stored: DataFrame, incoming: DataFrame) -> DataFrame:
    """Return each MAC domain's latest sample time, with the maximum value and minimum non-null hub ID at that time."""
    latest_first = -interval_since_epoch(F.col("start_time"))
    return (
        stored.unionByName(incoming)
        .groupBy(*MAC_DOMAIN_KEYS)
        .agg(
            F.min_by(
                "hub_id", F.struct(latest_first, F.col("hub_id").isNull(), "hub_id")
            ).alias("hub_id"),
            F.max("start_time").alias("start_time"),
            F.max_by(
                UTILIZATION_COLUMN, F.struct("start_time", UTILIZATION_COLUMN)
            ).alias(UTILIZATION_COLUMN),
        )
    )


def mark_stale(
    latest_samples: DataFrame, max_lag: timedelta = POLL_WINDOW
) -> DataFrame:
    """Flag MAC domains as ``silent`` if their latest sample is more than ``max_lag`` behind the network's latest."""
    latest_time = latest_samples.agg(F.max("start_time")).scalar()
    return latest_samples.withColumn(
        "silent", F.col("start_time") + F.lit(max_lag) < latest_time
    )


def aggregate_sliding_load(
    samples: DataFrame, threshold: float = CONGESTION_THRESHOLD
) -> DataFrame:
    """Compute per-hub sample counts and total and peak utilization over one-hour windows sliding every 15 minutes.

    Returns partial aggregates for ``merge_sliding_load``. Samples are pre-aggregated into 15-minute buckets, so only
    the aggregates are replicated across their four windows.
    """
    quarter_hours = samples.groupBy(
        "hub_id",
        tumbling_window_start("start_time", timedelta(minutes=15)).alias("quarter"),
    ).agg(
        F.count("*").alias("samples"),
        F.count_if(F.col(UTILIZATION_COLUMN) > threshold).alias("above_thresh"),
        F.sum(UTILIZATION_COLUMN).alias("total_util"),
        F.max(UTILIZATION_COLUMN).alias("peak_util"),
    )
    return quarter_hours.withColumn(
        "window_start", F.window("quarter", "1 hour", "15 minutes")["start"]
    ).drop("quarter")


def merge_sliding_load(stored: DataFrame, pieces: DataFrame) -> DataFrame:
    """Merge partial aggregates into the stored windows. ``pieces`` must not include samples already counted."""
    return (
        stored.select(*pieces.columns)
        .union(pieces)
        .groupBy("hub_id", "window_start")
        .agg(
            *(
                F.sum(name).alias(name)
                for name in ("samples", "above_thresh", "total_util")
            ),
            F.max("peak_util").alias("peak_util"),
        )
        .withColumn("mean_util", F.col("total_util") / F.col("samples"))
    )


def build_alert_observations(congested_samples: DataFrame) -> DataFrame:
    """Emit two rows per congested sample: one with its utilization and one with null.

    After deduplication, the non-null rows give an alert's peak and the null rows count its distinct timestamps.
    """
    return congested_samples.withColumn(
        UTILIZATION_COLUMN, F.explode(F.array(UTILIZATION_COLUMN, F.lit(None)))
    )


def build_partial_alerts(
    new_observations: DataFrame, gap: timedelta = ALERT_GAP
) -> DataFrame:
    """Aggregate distinct observations by MAC domain and ``gap``-sized bucket into partial alerts for ``merge_alerts``."""
    partial_alerts = new_observations.groupBy(
        *MAC_DOMAIN_KEYS, tumbling_window_start("start_time", gap).alias("slot")
    ).agg(
        F.min("start_time").alias("first_time"),
        F.max("start_time").alias("last_time"),
        F.count_if(F.col(UTILIZATION_COLUMN).isNull()).alias("sample_times"),
        F.max(UTILIZATION_COLUMN).alias("peak_util"),
    )
    return partial_alerts.drop("slot")


def find_mergeable_alerts(
    stored: DataFrame,
    pieces: DataFrame,
    days: Iterable[date],
    gap: timedelta = ALERT_GAP,
) -> DataFrame:
    """Return stored alerts that would merge with the partial alerts in ``pieces``, which must fall within ``days``."""

    def is_within_gap(start: Column, end: Column) -> Column:
        return (F.col("first_time") <= end + F.lit(gap)) & (
            F.col("last_time") >= start - F.lit(gap)
        )

    # Literal bounds let the scan skip files with no alerts for these days.
    day_starts = map(as_datetime, days)
    candidates = stored.filter(
        any_of(
            is_within_gap(
                timestamp_ntz_literal(day_start), timestamp_ntz_literal(day_start + DAY)
            )
            for day_start in day_starts
        )
    )
    incoming = pieces.select(
        *(F.col(name).alias(f"new_{name}") for name in pieces.columns)
    )
    same_domain = [F.col(key) == F.col(f"new_{key}") for key in MAC_DOMAIN_KEYS]
    return candidates.join(
        incoming,
        [*same_domain, is_within_gap(F.col("new_first_time"), F.col("new_last_time"))],
        "left_semi",
    )


def merge_alerts(
    stored: DataFrame, pieces: DataFrame, gap: timedelta = ALERT_GAP
) -> DataFrame:
    """Merge each MAC domain's alerts that overlap or are at most ``gap`` apart."""
    domain_window = Window.partitionBy(*MAC_DOMAIN_KEYS).orderBy("first_time")
    merge_cutoff = F.max("last_time").over(
        domain_window.rowsBetween(Window.unboundedPreceding, -1)
    ) + F.lit(gap)
    return (
        stored.unionByName(pieces)
        .withColumn("opens_alert", F.col("first_time") > merge_cutoff)
        .withColumn("alert", F.count_if("opens_alert").over(domain_window))
        .groupBy(*MAC_DOMAIN_KEYS, "alert")
        .agg(
            F.min("first_time").alias("first_time"),
            F.max("last_time").alias("last_time"),
            F.sum("sample_times").alias("sample_times"),
            F.max("peak_util").alias("peak_util"),
        )
        .drop("alert")
    )


def get_hour_ranges_within_tolerance(
    samples: DataFrame, tolerance: timedelta = POLL_WINDOW
) -> DataFrame:
    """Return each day's first and last hour index within ``tolerance`` (at most one hour) of any sample."""
    sample_time = F.col("start_time")
    bounds = samples.select(
        F.explode(
            F.array(sample_time - F.lit(tolerance), sample_time + F.lit(tolerance))
        ).alias("end")
    )
    hour = tumbling_window_index(F.col("end"), HOUR)
    return bounds.groupBy(to_calendar_date("end").alias("day")).agg(
        F.min(hour).alias("first_hour"), F.max(hour).alias("last_hour")
    )


def join_upstream_downstream(
    congested_up: DataFrame,
    congested_down: DataFrame,
    tolerance: timedelta = POLL_WINDOW,
) -> DataFrame:
    """Join each MAC domain's congested upstream and downstream samples that are at most ``tolerance`` apart.

    The range join uses ``tolerance``-sized time buckets, so a sample is only compared with its own and adjacent buckets.
    """
    bucket = tumbling_window_index(F.col("start_time"), tolerance)
    upstream = congested_up.select(
        *SERVICE_GROUP_KEYS,
        F.col("start_time").alias("up_time"),
        F.col(UTILIZATION_COLUMN).alias("up_util"),
        bucket.alias("slot"),
    )
    downstream = congested_down.select(
        *MAC_DOMAIN_KEYS,
        F.col("start_time").alias("down_time"),
        F.col(UTILIZATION_COLUMN).alias("down_util"),
        F.explode(F.sequence(bucket - 1, bucket + 1)).alias("slot"),
    )
    within_tolerance = F.abs(F.col("up_time") - F.col("down_time")) <= F.lit(tolerance)
    return (
        upstream.join(downstream, [*MAC_DOMAIN_KEYS, "slot"])
        .filter(within_tolerance)
        .drop("slot")
    )
