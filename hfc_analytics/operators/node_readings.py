"""Aggregate trusted readings per fiber node, mapping each reading to nodes by its own CMTS and channel."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hfc_analytics.functions.ratings import CRITICAL, reading_severity
from hfc_analytics.operators.joins import join_skewed_lookup
from hfc_analytics.operators.quantiles import exact_quantiles
from hfc_analytics.operators.topology import build_link_validity_intervals
from hfc_analytics.rules import DEFAULT_RULES, HealthRules
from hfc_analytics.schemas import CHANNEL_KEYS, NODE_KEYS
from hfc_analytics.session import materialize

_SIGNAL_QUANTILES = {
    "snr_p10": ("snr_min", 0.1),
    "snr_median": ("snr_min", 0.5),
    "tx_p90": ("tx_max", 0.9),
}


def _count_aggregates() -> list[Column]:
    return [F.count("*").alias("readings"), F.count_distinct("cm_mac").alias("modems")]


def compute_signal_levels(
    trusted_readings: DataFrame, node_map: DataFrame
) -> DataFrame:
    """Compute the p10 and median signal-to-noise ratio and the p90 transmit power per node and day."""
    node_day_keys = ["ptime", *NODE_KEYS]
    joined = join_skewed_lookup(
        trusted_readings, node_map.dropna().distinct(), CHANNEL_KEYS
    )
    node_readings = materialize(
        joined.select(*node_day_keys, "cm_mac", "snr_min", "tx_max")
    )
    counts = node_readings.groupBy(*node_day_keys).agg(*_count_aggregates())
    return counts.join(
        exact_quantiles(node_readings, node_day_keys, _SIGNAL_QUANTILES), node_day_keys
    )


def count_errors_as_of(
    trusted_readings: DataFrame,
    plant_map: DataFrame,
    rules: HealthRules = DEFAULT_RULES,
) -> DataFrame:
    """Count readings, modems and critical readings per node and day, using a point-in-time join to the plant map."""
    links = build_link_validity_intervals(plant_map).withColumnsRenamed(
        {key: f"link_{key}" for key in CHANNEL_KEYS}
    )
    same_channel = [F.col(key) == F.col(f"link_{key}") for key in CHANNEL_KEYS]
    is_after_start = F.col("valid_after").isNull() | (
        F.col("ptime") > F.col("valid_after")
    )
    rated = trusted_readings.select(
        "ptime",
        *CHANNEL_KEYS,
        "cm_mac",
        (reading_severity(rules) == CRITICAL).alias("critical"),
    )
    node_readings = rated.join(
        links,
        [*same_channel, is_after_start, F.col("ptime") <= F.col("valid_until")],
        "left",
    )
    node_days = node_readings.groupBy("ptime", "cmts_id", "fiber_node")
    return node_days.agg(
        *_count_aggregates(), F.count_if("critical").alias("critical_readings")
    )
