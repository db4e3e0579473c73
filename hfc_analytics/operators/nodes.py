"""Score fiber nodes by modem health and rank them by attention priority. Each day is processed independently."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hfc_analytics.functions.ratings import (
    CRITICAL,
    GOOD,
    OFFLINE,
    WARNING,
    count_categories,
)
from hfc_analytics.functions.values import clamp, all_not_null
from hfc_analytics.operators.joins import join_null_safe
from hfc_analytics.operators.modems import get_modem_channels
from hfc_analytics.operators.ranking import add_row_number
from hfc_analytics.rules import DEFAULT_RULES, HealthRules
from hfc_analytics.schemas import CHANNEL_KEYS, NODE_KEYS

COUNTS_SCHEMA = (
    "ptime date, fiber_node string, cmts_id string, good bigint, warning bigint, critical bigint, offline bigint, "
    "total_modems bigint"
)
RANKING_SCHEMA = (
    f"{COUNTS_SCHEMA}, critical_rate double, warning_rate double, node_size_amplified double, health_score double, "
    "attention_priority bigint"
)

_COUNT_COLUMNS = ("good", "warning", "critical", "offline")


def count_modems(classified: DataFrame, node_map: DataFrame) -> DataFrame:
    """Count modems per node and day by their worst category, with the overall count in ``total_modems``.

    A modem has one channel per CMTS, so counts are pre-aggregated by channel before joining to the node map.
    A channel that feeds two nodes counts toward both.
    """
    per_channel = (
        get_modem_channels(classified)
        .groupBy("ptime", *CHANNEL_KEYS)
        .agg(*count_categories(F.col("severity"), GOOD, WARNING, CRITICAL, OFFLINE))
    )
    links = node_map.filter(all_not_null(*NODE_KEYS)).distinct()
    per_node = join_null_safe(per_channel, links, CHANNEL_KEYS).groupBy(
        "ptime", *NODE_KEYS
    )
    counts = per_node.agg(*(F.sum(name).alias(name) for name in _COUNT_COLUMNS))
    return counts.withColumn("total_modems", sum(map(F.col, _COUNT_COLUMNS)))


def score(counts: DataFrame, rules: HealthRules = DEFAULT_RULES) -> DataFrame:
    """Add a ``health_score`` from 0 to 100 and its three penalty terms.

    The penalties are the critical rate, the warning rate, and the impaired modem count weighted by node size relative
    to the day's largest node, which prioritizes problems on large nodes. Offline modems incur no penalty.
    """
    max_node_sizes = counts.groupBy("ptime").agg(
        F.max("total_modems").alias("largest_node")
    )
    critical = F.col("critical")
    warning = F.col("warning")
    total = F.col("total_modems")
    penalties = {
        "critical_rate": critical / total,
        "warning_rate": warning / total,
        "node_size_amplified": (critical + warning) * (total / F.col("largest_node")),
    }
    raw_score = (
        100.0
        - rules.critical_weight * F.col("critical_rate")
        - rules.warning_weight * F.col("warning_rate")
        - rules.size_weight * (F.col("node_size_amplified") / total)
    )
    # The broadcast side has only one row per day.
    joined = counts.join(F.broadcast(max_node_sizes), "ptime")
    return (
        joined.withColumns(penalties)
        .withColumn("health_score", clamp(raw_score, 0.0, 100.0))
        .drop("largest_node")
    )


def rank_nodes(counts: DataFrame, rules: HealthRules = DEFAULT_RULES) -> DataFrame:
    """Score nodes and assign a daily ``attention_priority``: 1 for the lowest score, with ties broken by name."""
    return add_row_number(
        score(counts, rules),
        ["ptime"],
        ["health_score", *NODE_KEYS],
        "attention_priority",
    )


def rank(
    classified: DataFrame, node_map: DataFrame, rules: HealthRules = DEFAULT_RULES
) -> DataFrame:
    """Count classified modems per node and apply ``rank_nodes``."""
    return rank_nodes(count_modems(classified, node_map), rules)
