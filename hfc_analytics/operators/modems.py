"""Classify daily modem health from channel readings and map modems to fiber nodes."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hfc_analytics.functions.ratings import (
    category_name,
    in_partial_service,
    modem_severity,
    reading_severity,
)
from hfc_analytics.functions.values import all_not_null
from hfc_analytics.operators.joins import join_null_safe
from hfc_analytics.operators.readings import fingerprint_readings
from hfc_analytics.rules import DEFAULT_RULES, FULL_SERVICE, HealthRules
from hfc_analytics.schemas import CHANNEL_KEYS, MODEM_DAY_KEYS

# Aggregate function for each column of a MAC address's daily summary.
_SUMMARY_AGGREGATES = {
    "worst_reading": F.max,
    "in_partial_service": F.bool_or,
    "channel_name": F.min,
    "cer_max": F.max,
    "ccer_max": F.max,
    "snr_min": F.min,
    "tx_max": F.max,
}


def _theta_lg_nom_entries(rules: HealthRules) -> int:
    """Return the smallest theta sketch size (log2) that still counts exactly when an address exceeds the clone limit."""
    return max(4, rules.max_daily_readings.bit_length())


def _add_ratings(readings: DataFrame, rules: HealthRules) -> DataFrame:
    ratings = {
        "worst_reading": reading_severity(rules),
        "in_partial_service": in_partial_service(),
    }
    return fingerprint_readings(readings).withColumns(ratings)


def summarize_addresses(
    readings: DataFrame, rules: HealthRules = DEFAULT_RULES
) -> DataFrame:
    """Aggregate readings to one row per MAC address and day, including cloned and null addresses.

    Duplicates only affect the reading count, which only needs to be exact up to the clone limit. Instead of shuffling
    all readings to deduplicate them, each address stores their 64-bit ``fingerprints`` in a theta sketch, which is exact
    up to a size above the limit and then stops growing. Map-side aggregation reduces each address to one small row per
    task regardless of its reading count, and only those rows are shuffled.
    """
    rated = _add_ratings(readings, rules)
    fingerprints = F.theta_sketch_agg(
        "fingerprint", _theta_lg_nom_entries(rules)
    ).alias("fingerprints")
    return rated.groupBy(*MODEM_DAY_KEYS).agg(
        fingerprints,
        *(agg_fn(name).alias(name) for name, agg_fn in _SUMMARY_AGGREGATES.items()),
    )


def merge_addresses(
    stored: DataFrame, incoming: DataFrame, rules: HealthRules = DEFAULT_RULES
) -> DataFrame:
    """Merge two sets of address summaries using the columns of ``stored``. Readings present in both are counted once."""
    aggregates = (
        agg_fn(name).alias(name)
        for name, agg_fn in _SUMMARY_AGGREGATES.items()
        if name in stored.columns
    )
    fingerprints = F.theta_union_agg(
        "fingerprints", _theta_lg_nom_entries(rules)
    ).alias("fingerprints")
    return (
        stored.union(incoming.select(*stored.columns))
        .groupBy(*MODEM_DAY_KEYS)
        .agg(fingerprints, *aggregates)
    )


def distinct_reading_count() -> Column:
    """Return an address summary's distinct reading count: exact until past the clone limit, approximate far above it."""
    return F.theta_sketch_estimate("fingerprints")


def exceeds_reading_limit(rules: HealthRules) -> Column:
    """Check whether an address summary has too many readings for one modem, which marks a non-null address as cloned."""
    return distinct_reading_count() > rules.max_daily_readings


def filter_valid_modems(
    addresses: DataFrame, rules: HealthRules = DEFAULT_RULES
) -> DataFrame:
    """Drop the summaries of null and cloned MAC addresses, and add the distinct reading count as ``row_count``."""
    valid_modems = addresses.filter(
        all_not_null("cm_mac") & ~exceeds_reading_limit(rules)
    )
    return valid_modems.withColumn("row_count", distinct_reading_count()).drop(
        "fingerprints"
    )


def summarize_modem_days(
    addresses: DataFrame, rules: HealthRules = DEFAULT_RULES
) -> DataFrame:
    """Return each valid modem's daily worst channel status, partial service label, reference channel and transmit power."""
    return filter_valid_modems(addresses, rules).select(
        *MODEM_DAY_KEYS,
        category_name("worst_reading").alias("channel_status"),
        F.when(F.col("in_partial_service"), "Present")
        .otherwise(FULL_SERVICE)
        .alias("partial_service"),
        "channel_name",
        "tx_max",
    )


def classify_modems(
    addresses: DataFrame, status: DataFrame, rules: HealthRules = DEFAULT_RULES
) -> DataFrame:
    """Assign each valid modem a ``severity`` per distinct status row, or a single one if it has no status.

    Later steps take ``cmts_id`` from the status row, so a modem without status has no CMTS.
    """
    modems = filter_valid_modems(addresses, rules).join(
        status.distinct(), MODEM_DAY_KEYS, "left"
    )
    return modems.withColumn("severity", modem_severity(rules))


def classify_readings(
    readings: DataFrame, status: DataFrame, rules: HealthRules = DEFAULT_RULES
) -> DataFrame:
    """Summarize raw readings and apply ``classify_modems``."""
    return classify_modems(summarize_addresses(readings, rules), status, rules)


def build_address_days(
    readings: DataFrame, status: DataFrame, rules: HealthRules = DEFAULT_RULES
) -> DataFrame:
    """Return every MAC address and day in either table, once per distinct status row, or once if it has no status.

    This table feeds both the ranking and its reconciliation counts. Those must be exact for clones too, so unlike in
    ``summarize_addresses``, readings are deduplicated by fingerprint, which partitions evenly despite address skew.
    """
    health_aggregates = [
        _SUMMARY_AGGREGATES[name](name).alias(name)
        for name in ("worst_reading", "in_partial_service")
    ]
    by_fingerprint = _add_ratings(readings, rules).groupBy(
        *MODEM_DAY_KEYS, "channel_name", "fingerprint"
    )
    by_address_day = by_fingerprint.agg(
        F.count("*").alias("copies"), *health_aggregates
    ).groupBy(*MODEM_DAY_KEYS)
    counts = F.sum("copies").alias("stored_rows"), F.count("*").alias("row_count")
    addresses = by_address_day.agg(
        *counts, F.min("channel_name").alias("channel_name"), *health_aggregates
    )
    distinct_status = (
        status.filter(all_not_null("ptime"))
        .distinct()
        .withColumn("has_status", F.lit(True))
    )
    return addresses.join(distinct_status, MODEM_DAY_KEYS, "full").fillna(
        False, "has_status"
    )


def is_valid_modem(rules: HealthRules) -> Column:
    """Check whether a ``build_address_days`` row has a MAC address and readings, and is within the clone limit."""
    return all_not_null("cm_mac", "row_count") & (
        F.col("row_count") <= rules.max_daily_readings
    )


def classify_address_days(
    address_days: DataFrame, rules: HealthRules = DEFAULT_RULES
) -> DataFrame:
    """Classify the output of ``build_address_days`` in the same way as ``classify_modems``."""
    return address_days.filter(is_valid_modem(rules)).withColumn(
        "severity", modem_severity(rules)
    )


def get_classification_details(classified: DataFrame) -> DataFrame:
    """Return each classified modem's category and the underlying status metrics."""
    return classified.select(
        *MODEM_DAY_KEYS,
        "cmts_id",
        "online_count",
        "reset_counts",
        "channel_name",
        category_name("severity").alias("category"),
    )


def get_worst_daily_severity(classified: DataFrame) -> DataFrame:
    """Return the worst ``severity`` per modem and day."""
    return classified.groupBy(*MODEM_DAY_KEYS).agg(F.max("severity").alias("severity"))


def get_modem_channels(classified: DataFrame) -> DataFrame:
    """Return one row per modem, day and reporting CMTS, with its channel and its worst ``severity`` on any CMTS."""
    per_cmts = classified.groupBy(*MODEM_DAY_KEYS, *CHANNEL_KEYS).agg(
        F.max("severity").alias("severity")
    )
    return per_cmts.withColumn(
        "severity", F.max("severity").over(Window.partitionBy(*MODEM_DAY_KEYS))
    )


def map_to_nodes(classified: DataFrame, node_map: DataFrame) -> DataFrame:
    """Map each modem, with its worst category, to every node its channel feeds. Unmatched modems get a null node."""
    modem_nodes = join_null_safe(
        get_modem_channels(classified), node_map.distinct(), CHANNEL_KEYS, "left"
    )
    return modem_nodes.select(
        *MODEM_DAY_KEYS,
        "cmts_id",
        "fiber_node",
        "channel_name",
        category_name("severity").alias("category"),
    )


def explain_unranked(
    addresses: DataFrame,
    status: DataFrame,
    node_map: DataFrame,
    rules: HealthRules = DEFAULT_RULES,
) -> DataFrame:
    """Return the address-days excluded from all node scores, each with the first applicable ``reason``."""
    distinct_status = status.select(
        *MODEM_DAY_KEYS, "cmts_id", F.lit(True).alias("has_status")
    ).distinct()
    mapped_channels = (
        node_map.filter(all_not_null("cmts_id", "fiber_node"))
        .select(*CHANNEL_KEYS, F.lit(True).alias("has_node"))
        .distinct()
    )
    non_null_addresses = addresses.filter(all_not_null("cm_mac"))
    candidates = non_null_addresses.select(
        *MODEM_DAY_KEYS, "channel_name", exceeds_reading_limit(rules).alias("cloned")
    )
    joined = join_null_safe(
        candidates.join(distinct_status, MODEM_DAY_KEYS, "left"),
        mapped_channels,
        CHANNEL_KEYS,
        "left",
    )
    reason = (
        F.when(F.col("cloned"), "cloned")
        .when(F.count("has_status") == 0, "no_status")
        .when(F.count("has_node") == 0, "no_node")
    )
    with_reasons = joined.groupBy(*candidates.columns).agg(reason.alias("reason"))
    return with_reasons.filter(all_not_null("reason")).drop("cloned")


def compute_category_shares(classified: DataFrame) -> DataFrame:
    """Count classified rows by day and category for each CMTS and the network, with each category's share."""
    per_cmts = classified.groupBy("ptime", "cmts_id", "severity").count()
    grouping_sets = [["ptime", "cmts_id", "severity"], ["ptime", "severity"]]
    counts = per_cmts.groupingSets(grouping_sets, "ptime", "cmts_id", "severity").agg(
        F.when(F.grouping("cmts_id") == 1, "network").otherwise("cmts").alias("level"),
        F.sum("count").alias("row_count"),
    )
    partition_keys = ["level", "ptime", "cmts_id"]
    share = F.col("row_count") / F.sum("row_count").over(
        Window.partitionBy(*partition_keys)
    )
    return counts.select(
        *partition_keys,
        category_name("severity").alias("category"),
        "row_count",
        share.alias("share"),
    )
