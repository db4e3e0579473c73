"""Root cause analysis of modem impairments, based on which other modems are affected on the same day.

A modem is affected on a channel (``suffers``) if it has errors there or is offline, or if it is in partial service or
resets excessively with no errors on any channel. A channel is degraded (``troubled``) when many of its modems are
affected. The root cause is then

* ``congestion`` if its service group was congested and the signal is clean, since errors without noise are collisions;
* ``node`` if most of a node's channels are degraded for another reason, such as damage to the shared plant;
* ``channel`` otherwise, such as ingress at one frequency.

An impaired modem that matches none of these is attributed to its own ``wiring``.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hfc_analytics.functions.clock import to_calendar_date
from hfc_analytics.functions.ratings import (
    GOOD,
    OFFLINE,
    category_name,
    in_partial_service,
    modem_severity,
    reading_severity,
)
from hfc_analytics.functions.values import finite_or_null, code_to_name, all_not_null
from hfc_analytics.operators.joins import join_null_safe, join_skewed_lookup
from hfc_analytics.operators.runs import label_runs
from hfc_analytics.operators.service_groups import get_group_channels
from hfc_analytics.rules import DEFAULT_RULES, HealthRules
from hfc_analytics.schemas import (
    CHANNEL_KEYS,
    MODEM_DAY_KEYS,
    NODE_KEYS,
    SERVICE_GROUP_KEYS,
)
from hfc_analytics.session import materialize

# Ordered from broadest to narrowest scope. When several causes apply to a modem, the broadest takes precedence.
CAUSES = ("node", "congestion", "channel", "wiring")

_CHANNEL_DAY_KEY = ["ptime", *CHANNEL_KEYS]
_FAULT_KEY = ["cause", "cmts_id", "element"]


@dataclass(frozen=True)
class FaultThresholds:
    """The minimum count and fraction of affected modems for a degraded channel, and the minimum SNR of a clean signal."""

    min_modems: int = 3
    min_share: float = 0.5
    clean_snr: float = 30.0


DEFAULT_FAULT_THRESHOLDS = FaultThresholds()


def rate_readings(
    valid_readings: DataFrame, status: DataFrame, rules: HealthRules = DEFAULT_RULES
) -> DataFrame:
    """Return the ``errored`` and ``suffers`` flags, ``snr`` and modem ``severity`` for each modem, day and channel."""
    modem_channels = valid_readings.groupBy(*MODEM_DAY_KEYS, *CHANNEL_KEYS).agg(
        F.max(reading_severity(rules)).alias("worst_reading"),
        F.bool_or(in_partial_service()).alias("in_partial_service"),
        F.min(finite_or_null("snr_min")).alias("snr"),
    )
    modem_day_window = Window.partitionBy(*MODEM_DAY_KEYS)
    # The maximum severity over all (channel, status row) pairs matches the modem's category in the health job.
    severity = F.max(F.max(modem_severity(rules))).over(modem_day_window)
    has_excess_resets = F.count_if(F.col("reset_counts") > rules.max_daily_resets) > 0
    grouped = modem_channels.join(
        status.drop("cmts_id").distinct().hint("merge"), MODEM_DAY_KEYS, "left"
    ).groupBy(*modem_channels.columns)
    rated = grouped.agg(
        severity.alias("severity"), has_excess_resets.alias("resetting")
    )

    has_errors = F.col("worst_reading") != GOOD
    has_unexplained_impairment = (
        F.col("in_partial_service") | F.col("resetting")
    ) & ~F.bool_or(has_errors).over(modem_day_window)
    is_affected = (
        has_errors | (F.col("severity") == OFFLINE) | has_unexplained_impairment
    )
    return rated.select(
        *MODEM_DAY_KEYS,
        *CHANNEL_KEYS,
        has_errors.alias("errored"),
        is_affected.alias("suffers"),
        "snr",
        "severity",
    )


def diagnose_channels(
    rated: DataFrame,
    node_map: DataFrame,
    up_channels: DataFrame,
    congested: DataFrame,
    thresholds: FaultThresholds,
) -> DataFrame:
    """Return channel-days that are ``troubled`` or on a faulty node, with any ``congested_group`` or ``faulty_node``."""
    affected_count = F.count_if("suffers")
    # Materialize once so that the node and channel diagnoses do not each shuffle all rated readings.
    channels = materialize(
        rated.filter(all_not_null(*CHANNEL_KEYS))
        .groupBy(*_CHANNEL_DAY_KEY)
        .agg(
            (
                (affected_count >= thresholds.min_modems)
                & (affected_count >= thresholds.min_share * F.count("*"))
            ).alias("troubled"),
            (
                2
                * F.count_if(F.col("errored") & (F.col("snr") >= thresholds.clean_snr))
                > affected_count
            ).alias("clean"),
        )
    ).hint("merge")
    congested_channels = (
        congested.select(
            *SERVICE_GROUP_KEYS, to_calendar_date("hour_start").alias("ptime")
        )
        .distinct()
        .join(get_group_channels(up_channels), SERVICE_GROUP_KEYS)
        .groupBy(*_CHANNEL_DAY_KEY)
        .agg(F.min(F.concat_ws(" ", "cable_mac", "sg_id")).alias("congested_group"))
    )
    channels = channels.join(congested_channels, _CHANNEL_DAY_KEY, "left").withColumn(
        "congested_group",
        F.when(F.col("troubled") & F.col("clean"), F.col("congested_group")),
    )

    node_channels = node_map.dropna().distinct()
    faulty_channel_count = F.count_if(
        F.col("troubled") & F.col("congested_group").isNull()
    )
    node_days = (
        channels.join(node_channels, CHANNEL_KEYS)
        .groupBy("ptime", *NODE_KEYS)
        .agg((2 * faulty_channel_count > F.count("*")).alias("faulty"))
    )
    faulty_node_channels = (
        node_days.filter("faulty")
        .join(node_channels, NODE_KEYS)
        .groupBy(*_CHANNEL_DAY_KEY)
    )
    diagnosed = channels.join(
        faulty_node_channels.agg(F.min("fiber_node").alias("faulty_node")),
        _CHANNEL_DAY_KEY,
        "left",
    )
    return diagnosed.filter(F.col("troubled") | all_not_null("faulty_node")).drop(
        "clean"
    )


def attribute_root_causes(rated: DataFrame, diagnosed: DataFrame) -> DataFrame:
    """Return each impaired modem-day with its category, root ``cause`` and the ``element`` to dispatch a crew to."""

    def build_cause_struct(cause: str, element_column: str) -> Column:
        return F.struct(
            F.lit(CAUSES.index(cause)).alias("width"),
            F.col(element_column).alias("element"),
        )

    affected_on_degraded_channel = F.col("troubled") & F.col("suffers")
    candidate_causes = join_skewed_lookup(
        rated.filter(F.col("severity") != GOOD), diagnosed, _CHANNEL_DAY_KEY, "left"
    ).withColumn(
        "explanation",
        F.when(all_not_null("faulty_node"), build_cause_struct("node", "faulty_node"))
        .when(
            affected_on_degraded_channel & all_not_null("congested_group"),
            build_cause_struct("congestion", "congested_group"),
        )
        .when(
            affected_on_degraded_channel, build_cause_struct("channel", "channel_name")
        )
        .otherwise(build_cause_struct("wiring", "cm_mac")),
    )
    broadest_cause = F.min(
        F.struct("explanation", F.col("cmts_id").isNull(), "cmts_id")
    )
    return (
        candidate_causes.groupBy(*MODEM_DAY_KEYS, "severity")
        .agg(broadest_cause.alias("widest"))
        .select(
            *MODEM_DAY_KEYS,
            category_name("severity").alias("category"),
            code_to_name(F.col("widest.explanation.width"), CAUSES).alias("cause"),
            "widest.cmts_id",
            "widest.explanation.element",
        )
    )


def group_into_incidents(attributed: DataFrame) -> DataFrame:
    """Add the ``incident_id`` and ``incident_start`` shared by all modems with the same fault on consecutive days.

    The ID is a hash of the fault key and start date, so it is stable for the duration of the incident.
    """
    fault_days = label_runs(
        attributed.select(*_FAULT_KEY, "ptime").distinct(),
        _FAULT_KEY,
        F.unix_date("ptime"),
    )
    with_start_date = fault_days.withColumn(
        "incident_start", F.min("ptime").over(Window.partitionBy(*_FAULT_KEY, "run"))
    )
    incident_key = F.concat_ws("/", "incident_start", *map(F.hex, _FAULT_KEY))
    incidents = with_start_date.select(
        *_FAULT_KEY, "ptime", F.md5(incident_key).alias("incident_id"), "incident_start"
    )
    return join_null_safe(attributed.hint("merge"), incidents, [*_FAULT_KEY, "ptime"])


def build_dispatch_list(incident_modems: DataFrame) -> DataFrame:
    """Return one row per incident with its cause, location, first and last day, and affected modem counts."""
    return incident_modems.groupBy("incident_id", *_FAULT_KEY, "incident_start").agg(
        F.max("ptime").alias("last_day"),
        F.count_distinct("cm_mac").alias("modems"),
        F.count("*").alias("modem_days"),
    )
