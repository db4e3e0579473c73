"""Load pattern analysis: busy hours, network rollups, percentiles, forecasts, anomalies and data gaps."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hfc_analytics.functions.clock import (
    to_calendar_date,
    is_weekend,
    tumbling_window_start,
    whole_seconds,
)
from hfc_analytics.functions.values import is_number, all_not_null, snap_to_zero
from hfc_analytics.operators.utilization import (
    UTILIZATION_COLUMN,
    union_directions,
    compute_daily_peaks,
    filter_finite_samples,
    hourly_peaks,
    filter_valid_samples,
)
from hfc_analytics.rules import CONGESTION_THRESHOLD
from hfc_analytics.schemas import (
    MAC_DOMAIN_KEYS,
    SERVICE_GROUP_KEYS,
    UPSTREAM_SERIES_KEYS,
)


def _rollup_level(*hierarchy_columns: str) -> Column:
    """Return a row's rollup level name, given the hierarchy columns from finest to coarsest."""
    level_names = [
        F.when(F.grouping(column) == 0, column.removesuffix("_id"))
        for column in hierarchy_columns
    ]
    return F.coalesce(*level_names, F.lit("network")).alias("level")


def compute_busy_hours(downstream: DataFrame) -> DataFrame:
    """Compute the busiest and quietest hour of the day and the 95th percentile peak per MAC domain and day type."""
    group_keys = [*MAC_DOMAIN_KEYS, "day_type"]
    peaks = hourly_peaks(
        filter_valid_samples(downstream, MAC_DOMAIN_KEYS), MAC_DOMAIN_KEYS
    ).select(
        *MAC_DOMAIN_KEYS,
        F.when(is_weekend("hour_start"), "weekend")
        .otherwise("weekday")
        .alias("day_type"),
        F.hour("hour_start").cast("bigint").alias("hour"),
        "peak_util",
    )
    # Repartition by the grouping keys so the window and the aggregation share one shuffle.
    hour_window = Window.partitionBy(*group_keys, "hour")
    means = peaks.repartition(*group_keys).withColumn(
        "mean", F.avg("peak_util").over(hour_window)
    )
    return means.groupBy(*group_keys).agg(
        F.min_by("hour", F.struct(-F.col("mean"), "hour")).alias("busy_hour"),
        F.max("mean").alias("busy_mean"),
        F.min_by("hour", F.struct("mean", "hour")).alias("quiet_hour"),
        F.min("mean").alias("quiet_mean"),
        F.percentile("peak_util", 0.95).alias("p95_peak"),
    )


def roll_up(
    upstream: DataFrame, downstream: DataFrame, threshold: float = CONGESTION_THRESHOLD
) -> DataFrame:
    """Roll up hourly peaks into daily CMTS, hub and network statistics, including the mean from seven days earlier."""
    day_keys = ["direction", "sample_date"]
    peaks = hourly_peaks(
        filter_valid_samples(union_directions(upstream, downstream), []),
        ["direction", *UPSTREAM_SERIES_KEYS],
    )
    per_cmts = peaks.groupBy(
        "direction",
        to_calendar_date("hour_start").alias("sample_date"),
        "hub_id",
        "cmts_id",
    ).agg(
        F.count("*").alias("peaks"),
        F.count_if(F.col("peak_util") > threshold).alias("congested"),
        F.max("peak_util").alias("greatest"),
        F.sum("peak_util").alias("total"),
    )
    grouping_sets = [[*day_keys, "hub_id", "cmts_id"], [*day_keys, "hub_id"], day_keys]
    rollup = per_cmts.groupingSets(grouping_sets, *grouping_sets[0]).agg(
        _rollup_level("cmts_id", "hub_id"),
        F.sum("peaks").alias("peak_count"),
        F.sum("congested").alias("above_thresh"),
        F.max("greatest").alias("max_peak"),
        (F.sum("total") / F.sum("peaks")).alias("mean_peak"),
    )
    series_window = Window.partitionBy(
        "direction", "level", "hub_id", "cmts_id"
    ).orderBy(F.unix_date("sample_date"))
    return rollup.select(
        "direction",
        "level",
        *rollup.drop("direction", "level").columns,
        F.max("mean_peak")
        .over(series_window.rangeBetween(-7, -7))
        .alias("mean_peak_week_before"),
    )


def estimate_percentiles(
    upstream: DataFrame, downstream: DataFrame, relative_error: float = 0.001
) -> DataFrame:
    """Estimate p50, p95 and p99 utilization per direction, for each hub and for the network.

    Each task keeps a small sketch per hub. The rank error is at most ``relative_error`` times the sample count.
    """
    samples = union_directions(upstream, downstream).filter(
        is_number(UTILIZATION_COLUMN)
    )
    rollup = samples.groupingSets(
        [["direction", "hub_id"], ["direction"]], "direction", "hub_id"
    ).agg(
        _rollup_level("hub_id"),
        F.count("*").alias("samples"),
        F.percentile_approx(
            UTILIZATION_COLUMN, [0.5, 0.95, 0.99], round(1 / relative_error)
        ).alias("estimates"),
    )
    estimates = (
        F.col("estimates")[i].alias(name)
        for i, name in enumerate(("p50", "p95", "p99"))
    )
    return rollup.select("direction", "level", "hub_id", "samples", *estimates)


def forecast_days_to_threshold(
    upstream: DataFrame, threshold: float = CONGESTION_THRESHOLD, min_days: int = 7
) -> DataFrame:
    """Forecast the days until each service group reaches ``threshold``, using linear regression on its daily peaks."""
    day = F.unix_date("ptime")
    fits = (
        compute_daily_peaks(
            filter_finite_samples(upstream, SERVICE_GROUP_KEYS), SERVICE_GROUP_KEYS
        )
        .groupBy(*SERVICE_GROUP_KEYS)
        .agg(
            F.count("*").alias("days"),
            F.max("ptime").alias("last_day"),
            snap_to_zero(F.regr_slope("peak_util", day)).alias("slope_per_day"),
            F.avg("peak_util").alias("mean_peak"),
            (F.max(day) - F.avg(day)).alias("days_past_middle"),
        )
    )
    slope = F.col("slope_per_day")
    fitted_peak = F.col("mean_peak") + slope * F.col("days_past_middle")
    days_remaining = F.when(fitted_peak >= threshold, 0.0).when(
        slope > 0, (threshold - fitted_peak) / slope
    )
    return fits.filter(F.col("days") >= min_days).select(
        *SERVICE_GROUP_KEYS,
        "days",
        "last_day",
        slope,
        fitted_peak.alias("fitted_peak"),
        days_remaining.alias("days_to_threshold"),
    )


def detect_anomalous_hours(
    downstream: DataFrame, max_deviation: float = 6.0, min_peers: int = 5
) -> DataFrame:
    """Return hourly peaks far from the median of their peer group (same MAC domain, hour of day and day type).

    Deviation is measured in units of median absolute deviation (MAD), which is robust to the outliers themselves.
    The MAD is floored at one percentage point.
    """
    peer_window = Window.partitionBy(*MAC_DOMAIN_KEYS, "hour", "weekend")
    residual = F.col("peak_util") - F.col("usual_peak")
    scored = (
        hourly_peaks(
            filter_finite_samples(downstream, MAC_DOMAIN_KEYS), MAC_DOMAIN_KEYS
        )
        .withColumns(
            {"hour": F.hour("hour_start"), "weekend": is_weekend("hour_start")}
        )
        .withColumns(
            {
                "usual_peak": F.median("peak_util").over(peer_window),
                "peers": F.count("*").over(peer_window),
            }
        )
        .withColumn("spread", F.median(F.abs(residual)).over(peer_window))
        .withColumn("deviation", residual / F.greatest("spread", F.lit(1.0)))
    )
    anomalies = scored.filter(
        (F.col("peers") >= min_peers) & (F.abs("deviation") > max_deviation)
    )
    return anomalies.select(
        *MAC_DOMAIN_KEYS, "hour_start", "peak_util", "usual_peak", "spread", "deviation"
    )


def find_sample_gaps(
    downstream: DataFrame, min_gap: timedelta = timedelta(minutes=30)
) -> DataFrame:
    """Find gaps of at least ``min_gap`` in each MAC domain's samples, up to the network's latest sample.

    No such gap fits inside a ``min_gap``-sized bucket, so only each bucket's first and last timestamps are compared.
    """
    valid_samples = downstream.filter(all_not_null(*MAC_DOMAIN_KEYS, "start_time"))
    buckets = valid_samples.groupBy(
        *MAC_DOMAIN_KEYS, tumbling_window_start("start_time", min_gap).alias("slot")
    ).agg(
        F.min("start_time").alias("first_time"), F.max("start_time").alias("gap_start")
    )
    next_sample_time = F.lead("first_time").over(
        Window.partitionBy(*MAC_DOMAIN_KEYS).orderBy("slot")
    )
    gaps = buckets.withColumn("following", next_sample_time).withColumn(
        "gap_end",
        F.coalesce("following", valid_samples.agg(F.max("start_time")).scalar()),
    )
    duration = F.col("gap_end") - F.col("gap_start")
    return gaps.filter(duration >= min_gap).select(
        *MAC_DOMAIN_KEYS,
        "gap_start",
        "gap_end",
        whole_seconds(duration).alias("gap_seconds"),
        F.col("following").isNull().alias("still_open"),
    )
