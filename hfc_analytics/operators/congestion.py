"""Detect network congestion and find candidates for node splits, channel rebalancing and modem swaps."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hfc_analytics.functions.clock import HOUR, to_calendar_date, tumbling_window_index
from hfc_analytics.functions.ratings import GOOD, reading_severity
from hfc_analytics.functions.values import all_not_null, snap_to_zero
from hfc_analytics.operators.joins import join_skewed_lookup
from hfc_analytics.operators.ranking import add_row_number
from hfc_analytics.operators.runs import summarize_runs
from hfc_analytics.operators.service_groups import get_group_channels
from hfc_analytics.operators.utilization import (
    compute_daily_peaks,
    hot_samples,
    hourly_peaks,
    filter_valid_samples,
)
from hfc_analytics.rules import CONGESTION_THRESHOLD, DEFAULT_RULES, HealthRules
from hfc_analytics.schemas import (
    CHANNEL_KEYS,
    MAC_DOMAIN_KEYS,
    NODE_KEYS,
    SERVICE_GROUP_KEYS,
)


def congested_hours(
    up_samples: DataFrame, threshold: float = CONGESTION_THRESHOLD
) -> DataFrame:
    """Return the clock hours in which a service group's peak utilization exceeded ``threshold``, regardless of hub."""
    return hourly_peaks(
        hot_samples(up_samples, SERVICE_GROUP_KEYS, threshold), SERVICE_GROUP_KEYS
    )


def find_congestion_episodes(congested: DataFrame) -> DataFrame:
    """Aggregate each service group's consecutive congested hours into episodes."""
    return summarize_runs(
        congested,
        SERVICE_GROUP_KEYS,
        tumbling_window_index(F.col("hour_start"), HOUR),
        F.min("hour_start").alias("first_hour"),
        F.max("hour_start").alias("last_hour"),
        F.count("*").alias("hours"),
        F.max("peak_util").alias("max_peak"),
        F.avg("peak_util").alias("mean_peak"),
    )


def find_split_candidates(
    congested: DataFrame, topology: DataFrame, members: DataFrame, min_weeks: int = 3
) -> DataFrame:
    """Rank groups congested in at least ``min_weeks`` calendar weeks by congested hours, adding node and modem count."""
    totals = congested.groupBy(*SERVICE_GROUP_KEYS).agg(
        F.count_distinct(F.trunc(to_calendar_date("hour_start"), "week")).alias(
            "congested_weeks"
        ),
        F.count("*").alias("congested_hours"),
    )
    candidates = (
        totals.filter(F.col("congested_weeks") >= min_weeks)
        .join(
            topology.select(*SERVICE_GROUP_KEYS, "fiber_node"),
            SERVICE_GROUP_KEYS,
            "left",
        )
        .join(
            members.groupBy(*SERVICE_GROUP_KEYS).agg(
                F.count("cm_mac").alias("us_modem_count")
            ),
            SERVICE_GROUP_KEYS,
            "left",
        )
    )
    return add_row_number(
        candidates,
        [],
        [F.desc("congested_hours"), *SERVICE_GROUP_KEYS],
        "split_priority",
    )


def find_modem_swap_targets(
    congested: DataFrame,
    readings: DataFrame,
    attributes: DataFrame,
    up_channels: DataFrame,
) -> DataFrame:
    """Find a snapshot's DOCSIS 2.0 modems, which cannot bond channels, in service groups with any congestion."""
    legacy_modems = attributes.filter(F.col("base_capability") == "docsis20").select(
        F.col("macaddr").alias("cm_mac")
    )
    hour_counts = congested.groupBy(*SERVICE_GROUP_KEYS).agg(
        F.count("*").alias("congested_hours")
    )
    congested_channels = get_group_channels(up_channels).join(
        hour_counts, SERVICE_GROUP_KEYS
    )
    modem_channels = join_skewed_lookup(
        readings.select("cm_mac", *CHANNEL_KEYS), congested_channels, CHANNEL_KEYS
    )
    members = modem_channels.select(
        "cm_mac", *SERVICE_GROUP_KEYS, "congested_hours"
    ).distinct()
    targets = join_skewed_lookup(members, legacy_modems.distinct(), ["cm_mac"])
    return join_skewed_lookup(
        targets,
        targets.groupBy(*SERVICE_GROUP_KEYS).agg(F.count("*").alias("legacy_modems")),
        SERVICE_GROUP_KEYS,
    )


def compute_channel_imbalance(
    minislots: DataFrame, up_channels: DataFrame
) -> DataFrame:
    """Compute the load imbalance of each multi-channel service group. A channel's load is its mean daily peak."""
    channel_keys = [*MAC_DOMAIN_KEYS, "channel_name"]
    daily_peaks = (
        minislots.dropna()
        .groupBy(*channel_keys, "ptime")
        .agg(F.max("ms_utilization").alias("peak"))
    )
    channel_loads = daily_peaks.groupBy(*channel_keys).agg(F.avg("peak").alias("load"))
    group_stats = (
        channel_loads.join(get_group_channels(up_channels), channel_keys)
        .groupBy(*SERVICE_GROUP_KEYS)
        .agg(
            F.count("*").alias("channels"),
            F.min_by("channel_name", F.struct(-F.col("load"), "channel_name")).alias(
                "busiest_channel"
            ),
            F.min_by("channel_name", F.struct("load", "channel_name")).alias(
                "idlest_channel"
            ),
            F.max("load").alias("max_load"),
            F.min("load").alias("min_load"),
            F.avg("load").alias("mean_load"),
        )
    )
    imbalance = F.when(F.col("mean_load") > 0, F.col("max_load") / F.col("mean_load"))
    return group_stats.filter(F.col("channels") > 1).withColumn("imbalance", imbalance)


def compute_oversubscription(
    profiles: DataFrame, down_channels: DataFrame, down_samples: DataFrame
) -> DataFrame:
    """Compare each MAC domain's daily provisioned downstream bandwidth with its spectrum and peak utilization."""
    domain_day_keys = ["ptime", *MAC_DOMAIN_KEYS]
    per_modem = profiles.filter(all_not_null(*domain_day_keys, "cm_mac")).groupBy(
        *domain_day_keys, "cm_mac"
    )
    speeds = per_modem.agg(F.max("profile_max_bw_down").alias("speed"))
    provisioned = speeds.groupBy(*domain_day_keys).agg(
        F.count("*").alias("modems"), F.sum("speed").alias("sold_bps")
    )

    valid_channels = down_channels.filter(
        all_not_null("channel_name") & (F.col("width") > 0)
    )
    widths = valid_channels.groupBy(*MAC_DOMAIN_KEYS, "channel_name").agg(
        F.max("width").alias("width")
    )
    spectrum = widths.groupBy(*MAC_DOMAIN_KEYS).agg(F.sum("width").alias("spectrum_hz"))

    peaks = compute_daily_peaks(
        filter_valid_samples(down_samples, MAC_DOMAIN_KEYS), MAC_DOMAIN_KEYS
    )
    joined = provisioned.join(peaks, domain_day_keys, "left").join(
        spectrum, MAC_DOMAIN_KEYS, "left"
    )
    return joined.fillna(0, ["sold_bps", "spectrum_hz"]).select(
        *provisioned.columns,
        "spectrum_hz",
        F.try_divide("sold_bps", "spectrum_hz").alias("sold_bps_per_hz"),
        "peak_util"
    )


def correlate_errors_with_load(
    valid_readings: DataFrame,
    up_channels: DataFrame,
    up_samples: DataFrame,
    rules: HealthRules = DEFAULT_RULES,
    min_days: int = 3,
) -> DataFrame:
    """Correlate each service group's daily peak load with the daily fraction of its valid readings that have errors."""
    per_channel = valid_readings.groupBy("ptime", *CHANNEL_KEYS).agg(
        F.count("*").alias("readings"),
        F.count_if(reading_severity(rules) != GOOD).alias("errored"),
    )
    error_rates = (
        per_channel.join(get_group_channels(up_channels), CHANNEL_KEYS)
        .groupBy(*SERVICE_GROUP_KEYS, "ptime")
        .agg((F.sum("errored") / F.sum("readings")).alias("share"))
    )
    daily_stats = error_rates.join(
        compute_daily_peaks(
            filter_valid_samples(up_samples, SERVICE_GROUP_KEYS), SERVICE_GROUP_KEYS
        ),
        [*SERVICE_GROUP_KEYS, "ptime"],
    )
    has_variance = (F.min("peak_util") < F.max("peak_util")) & (
        F.min("share") < F.max("share")
    )
    pearson = F.try_divide(
        F.covar_pop("peak_util", "share"),
        F.stddev_pop("peak_util") * F.stddev_pop("share"),
    )
    return daily_stats.groupBy(*SERVICE_GROUP_KEYS).agg(
        F.count("*").alias("days"),
        F.avg("peak_util").alias("mean_peak"),
        F.avg("share").alias("mean_error_share"),
        F.when((F.count("*") >= min_days) & has_variance, snap_to_zero(pearson)).alias(
            "correlation"
        ),
    )


def join_health_with_load(
    ranking: DataFrame,
    node_map: DataFrame,
    up_channels: DataFrame,
    up_load: DataFrame,
    down_load: DataFrame,
) -> DataFrame:
    """Join a day's node ranking with the maximum ``summarize_peaks`` metrics across each node's service groups."""
    up_metrics = ["us_max_util", "us_above_thresh"]
    down_metrics = ["ds_max_util", "ds_above_thresh"]

    def build_max_aggs(metrics: list[str]) -> list[Column]:
        return [F.max(metric).alias(metric) for metric in metrics]

    node_groups = (
        node_map.distinct()
        .join(get_group_channels(up_channels), CHANNEL_KEYS)
        .select("fiber_node", *SERVICE_GROUP_KEYS)
    )
    node_load = (
        node_groups.distinct()
        .join(
            up_load.groupBy(*SERVICE_GROUP_KEYS).agg(*build_max_aggs(up_metrics)),
            SERVICE_GROUP_KEYS,
            "left",
        )
        .join(
            down_load.groupBy(*MAC_DOMAIN_KEYS).agg(*build_max_aggs(down_metrics)),
            MAC_DOMAIN_KEYS,
            "left",
        )
        .groupBy(*NODE_KEYS)
        .agg(
            F.count("*").alias("service_groups"),
            *build_max_aggs(up_metrics + down_metrics)
        )
    )
    node_health = ranking.select(
        *NODE_KEYS, "total_modems", "health_score", "attention_priority"
    )
    return node_health.join(node_load, NODE_KEYS, "left").fillna(0, ["service_groups"])
