"""Aggregates per service group and MAC domain: channels, fiber node, modems, provisioned speeds and mini-slot load.

Where a function takes ``extra_keys``, those fact columns, such as the week, are kept as additional grouping keys.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hfc_analytics.functions.values import nan_to_null, all_not_null
from hfc_analytics.operators.joins import join_null_safe, join_skewed_lookup
from hfc_analytics.operators.topology import get_upstream_links
from hfc_analytics.rules import SINGLE_CARRIER_WIDTH
from hfc_analytics.schemas import (
    CHANNEL_KEYS,
    MAC_DOMAIN_KEYS,
    NODE_KEYS,
    SERVICE_GROUP_KEYS,
)

# The base_capability values that capacity reports count separately.
DOCSIS_VERSIONS = ("docsis20", "docsis30", "docsis31")

_DOMAIN_CHANNEL = [*MAC_DOMAIN_KEYS, "channel_name"]


def get_group_channels(up_channels: DataFrame) -> DataFrame:
    """Return the distinct (service group, channel) pairs, excluding rows with nulls."""
    return up_channels.dropna().distinct()


def count_upstream_channels(up_channels: DataFrame) -> DataFrame:
    """Count each configured group's distinct channels as ``us_chcount``, which is null if any group key is null."""
    channel_count = F.when(
        all_not_null(*SERVICE_GROUP_KEYS), F.count_distinct("channel_name")
    )
    return up_channels.groupBy(*SERVICE_GROUP_KEYS).agg(
        channel_count.alias("us_chcount")
    )


def count_downstream_channels(
    down_channels: DataFrame, width: int = SINGLE_CARRIER_WIDTH
) -> DataFrame:
    """Count each MAC domain's non-null downstream channels of ``width`` as ``ds_chcount``, including duplicates."""
    per_domain = down_channels.filter(F.col("width") == width).groupBy(*MAC_DOMAIN_KEYS)
    return per_domain.agg(F.count("channel_name").alias("ds_chcount"))


def count_groups_per_domain(up_channels: DataFrame) -> DataFrame:
    """Count the service groups configured in each MAC domain as ``sg_size``."""
    return up_channels.groupBy(*MAC_DOMAIN_KEYS).agg(
        F.count_distinct("sg_id").alias("sg_size")
    )


def build_channel_inventory(
    up_channels: DataFrame, down_channels: DataFrame
) -> DataFrame:
    """Return each configured group's upstream channel count and its MAC domain's group and downstream channel counts."""
    groups = join_null_safe(
        count_upstream_channels(up_channels),
        count_groups_per_domain(up_channels),
        MAC_DOMAIN_KEYS,
    )
    return join_null_safe(
        groups, count_downstream_channels(down_channels), MAC_DOMAIN_KEYS, "left"
    )


def build_group_topology(up_channels: DataFrame, plant_map: DataFrame) -> DataFrame:
    """Return each group's minimum linked channel name and, independently, minimum node name, superseded or not.

    ``link_count`` is the number of (configuration row, plant record) pairs. It is computed by multiplying the two
    sides' counts, which avoids a many-to-many join.
    """
    config_counts = up_channels.groupBy(*SERVICE_GROUP_KEYS, "channel_name").agg(
        F.count("*").alias("listings")
    )
    per_channel = get_upstream_links(plant_map).groupBy(*CHANNEL_KEYS)
    link_counts = per_channel.agg(
        F.count("*").alias("links"), F.min("fiber_node").alias("fiber_node")
    )
    return (
        config_counts.join(link_counts, CHANNEL_KEYS)
        .groupBy(*SERVICE_GROUP_KEYS)
        .agg(
            F.min("channel_name").alias("ref_chan"),
            F.sum(F.col("listings") * F.col("links")).alias("link_count"),
            F.min("fiber_node").alias("fiber_node"),
        )
    )


def compute_channel_minislot_peaks(
    minislots: DataFrame, extra_keys: Sequence[str] = ()
) -> DataFrame:
    """Compute the peak mini-slot utilization of each upstream channel, including unconfigured channels."""
    peak = F.max(nan_to_null("ms_utilization")).alias("ms_utilization")
    return minislots.groupBy(*extra_keys, *_DOMAIN_CHANNEL).agg(peak)


def compute_group_minislot_peaks(
    channel_peaks: DataFrame, up_channels: DataFrame, extra_keys: Sequence[str] = ()
) -> DataFrame:
    """Compute the peak mini-slot utilization over the configured channels of each group with non-null keys."""
    configured = up_channels.filter(all_not_null(*SERVICE_GROUP_KEYS)).distinct()
    peaks = join_null_safe(channel_peaks, configured, _DOMAIN_CHANNEL)
    return peaks.groupBy(*extra_keys, *SERVICE_GROUP_KEYS).agg(
        F.max("ms_utilization").alias("ms_utilization")
    )


def compute_profile_mix(
    profiles: DataFrame, extra_keys: Sequence[str] = ()
) -> DataFrame:
    """Average the modems' maximum provisioned speeds and count the modems for each MAC domain in a snapshot."""
    modem_speeds = profiles.groupBy(*extra_keys, *MAC_DOMAIN_KEYS, "cm_mac").agg(
        F.max("profile_max_bw_down").alias("down"),
        F.max("profile_max_bw_up").alias("up"),
    )
    return modem_speeds.groupBy(*extra_keys, *MAC_DOMAIN_KEYS).agg(
        F.avg("down").alias("ds_mix_profile"),
        F.avg("up").alias("us_mix_profile"),
        F.count("*").alias("cm_count"),
    )


def get_group_members(
    readings: DataFrame, up_channels: DataFrame, extra_keys: Sequence[str] = ()
) -> DataFrame:
    """Return one row per MAC address in a snapshot and service group that contains one of its channels.

    The MAC domain comes from the reading, regardless of the channel's configured domain.
    """
    channel_groups = up_channels.select(*CHANNEL_KEYS, "sg_id").distinct()
    members = join_skewed_lookup(
        readings.filter(F.col("cable_mac") != ""), channel_groups, CHANNEL_KEYS
    )
    return members.select(*extra_keys, *SERVICE_GROUP_KEYS, "cm_mac").distinct()


def count_modems_per_group(
    readings: DataFrame,
    up_channels: DataFrame,
    attributes: DataFrame,
    extra_keys: Sequence[str] = (),
) -> DataFrame:
    """Count each group's modems in a snapshot, in total and by DOCSIS version, and its MAC domain's groups and modems.

    ``ds_modem_count`` is the sum over the domain's groups, so a modem in two of them counts twice.
    """
    version_flags = attributes.groupBy(F.col("macaddr").alias("cm_mac")).agg(
        *(
            F.bool_or(F.col("base_capability") == version).alias(version)
            for version in DOCSIS_VERSIONS
        )
    )
    counts = (
        join_skewed_lookup(
            get_group_members(readings, up_channels, extra_keys),
            version_flags,
            ["cm_mac"],
            "left",
        )
        .groupBy(*extra_keys, *SERVICE_GROUP_KEYS)
        .agg(
            F.count("cm_mac").alias("us_modem_count"),
            *(
                F.count_if(version).alias(f"{version}_cm_count")
                for version in DOCSIS_VERSIONS
            ),
        )
    )
    domain_modem_count = F.sum("us_modem_count").over(
        Window.partitionBy(*extra_keys, *MAC_DOMAIN_KEYS)
    )
    with_group_count = counts.join(
        count_groups_per_domain(up_channels), MAC_DOMAIN_KEYS, "left"
    )
    return with_group_count.select(
        *counts.columns, "sg_size", domain_modem_count.alias("ds_modem_count")
    )


def get_reference_channels(readings: DataFrame) -> DataFrame:
    """Return the minimum channel name as ``ref_chan`` for each MAC domain and address."""
    return readings.groupBy(*MAC_DOMAIN_KEYS, "cm_mac").agg(
        F.min("channel_name").alias("ref_chan")
    )


def count_modems_per_node(reference_channels: DataFrame, links: DataFrame) -> DataFrame:
    """Count each linked node's modems by their reference channels. Nodes without modems get zero counts.

    A channel can feed several nodes and does not identify which one serves a modem, so the modem counts in all of them.
    ``exclusive_modems`` counts the modems on channels that feed only this node.
    """
    channel_keys = ["cmts_id", "ref_chan"]
    links = links.dropna().distinct()
    flagged_links = join_skewed_lookup(
        links,
        links.groupBy(*channel_keys).agg((F.count("*") == 1).alias("exclusive")),
        channel_keys,
    )
    modem_links = join_skewed_lookup(
        reference_channels.select("cm_mac", *channel_keys), flagged_links, channel_keys
    ).unionByName(flagged_links, allowMissingColumns=True)
    members = modem_links.groupBy(*NODE_KEYS, "cm_mac").agg(
        F.bool_or("exclusive").alias("exclusive")
    )
    return members.groupBy(*NODE_KEYS).agg(
        F.count("cm_mac").alias("modems"),
        F.count_if(all_not_null("cm_mac") & F.col("exclusive")).alias(
            "exclusive_modems"
        ),
    )
