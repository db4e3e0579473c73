"""Cleaning of modem channel readings: deduplication and removal of cloned MAC addresses.

The data can be heavily skewed: one cloned address, or even one duplicated reading, can account for a large share of
all rows. Operations keyed by address therefore reduce the data map-side before shuffling.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hfc_analytics.functions.ratings import (
    CRITICAL,
    GOOD,
    WARNING,
    count_categories,
    reading_severity,
)
from hfc_analytics.functions.values import nan_to_null, all_not_null
from hfc_analytics.operators.joins import join_skewed_lookup, split_by_key_hashes
from hfc_analytics.rules import DEFAULT_RULES, HealthRules
from hfc_analytics.schemas import CHANNEL_KEYS, MODEM_DAY_KEYS, READINGS


def normalize_readings(readings: DataFrame) -> DataFrame:
    """Normalize readings for deduplication: drop undated rows and ``cable_mac``, and replace NaN with null."""
    columns = [
        nan_to_null(name).alias(name) if data_type == "double" else name
        for name, data_type in READINGS.columns.items()
        if name != "cable_mac"
    ]
    return readings.filter(all_not_null("ptime")).select(*columns)


def fingerprint_readings(readings: DataFrame) -> DataFrame:
    """Normalize readings and add a 64-bit ``fingerprint`` that distinguishes them within an address and day."""
    normalized = normalize_readings(readings)
    value_columns = [
        F.col(name) for name in normalized.columns if name not in MODEM_DAY_KEYS
    ]
    # xxhash64 skips nulls, so also hash a null indicator for each column.
    return normalized.withColumn(
        "fingerprint",
        F.xxhash64(*value_columns, *(column.isNull() for column in value_columns)),
    )


def deduplicate_readings(readings: DataFrame) -> DataFrame:
    """Return the distinct normalized readings, excluding undated rows."""
    return normalize_readings(readings).distinct()


def by_address(readings: DataFrame) -> DataFrame:
    """Repartition readings so that grouping or joining by address and day needs no further shuffle."""
    return readings.repartition(*MODEM_DAY_KEYS)


def by_cmts(readings: DataFrame) -> DataFrame:
    """Range-partition readings to colocate most of each channel's daily rows and spread a large CMTS over many tasks."""
    return readings.repartitionByRange("ptime", "cmts_id", "cm_mac")


def _find_clone_candidates(readings: DataFrame, rules: HealthRules) -> DataFrame:
    """Return the address-days whose raw row count exceeds the daily reading limit for one modem."""
    return (
        readings.groupBy(*MODEM_DAY_KEYS)
        .count()
        .filter(F.col("count") > rules.max_daily_readings)
        .drop("count")
    )


def find_cloned_addresses(
    readings: DataFrame, rules: HealthRules = DEFAULT_RULES
) -> DataFrame:
    """Return the address-days whose distinct readings exceed the daily limit, with reading, CMTS and channel counts.

    Raw rows are counted first, which is much cheaper than deduplicating and rules out nearly every address.
    """
    with_mac = readings.filter(all_not_null("cm_mac"))
    candidates, _ = split_by_key_hashes(
        with_mac, _find_clone_candidates(with_mac, rules)
    )
    per_channel = (
        deduplicate_readings(candidates).groupBy(*MODEM_DAY_KEYS, *CHANNEL_KEYS).count()
    )
    daily_counts = per_channel.groupBy(*MODEM_DAY_KEYS).agg(
        F.sum("count").alias("row_count"),
        F.count_distinct("cmts_id").alias("cmts_count"),
        F.count_if(all_not_null(*CHANNEL_KEYS)).alias("channel_count"),
    )
    return daily_counts.filter(F.col("row_count") > rules.max_daily_readings)


def get_trusted_readings(
    readings: DataFrame,
    rules: HealthRules = DEFAULT_RULES,
    deal: Callable[[DataFrame], DataFrame] | None = None,
) -> DataFrame:
    """Return the distinct readings of addresses that are not cloned on that day, each with its ``rating``.

    By default this takes one scan and two shuffles. Passing a repartitioning function as ``deal`` takes more scans but
    only that one full shuffle: raw rows are counted first, and the few addresses over the limit are handled separately.
    """
    with_mac = readings.filter(all_not_null("cm_mac"))
    if deal is None:
        # Compute the rating before the second shuffle so the error ratio columns can be pruned from it.
        return _filter_within_reading_limit(
            deduplicate_readings(with_mac).withColumn(
                "rating", reading_severity(rules)
            ),
            rules,
        )
    candidates, non_candidates = split_by_key_hashes(
        with_mac, _find_clone_candidates(with_mac, rules)
    )
    trusted_readings = normalize_readings(non_candidates).unionByName(
        _filter_within_reading_limit(deduplicate_readings(candidates), rules)
    )
    return (
        deal(trusted_readings).distinct().withColumn("rating", reading_severity(rules))
    )


def _filter_within_reading_limit(
    distinct_readings: DataFrame, rules: HealthRules
) -> DataFrame:
    """Filter ``distinct_readings`` to the address-days within the daily reading limit for one modem.

    Deduplication runs first, as it is unaffected by address skew. One distinct reading over the limit is then enough
    to identify a clone. Spark applies the row number filter map-side before shuffling by address, so even a heavily
    cloned address shuffles at most limit + 1 readings per task.
    """
    ordered_window = Window.partitionBy(*MODEM_DAY_KEYS).orderBy("channel_name")
    full_day_window = ordered_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return (
        distinct_readings.withColumn("number", F.row_number().over(ordered_window))
        .filter(F.col("number") <= rules.max_daily_readings + 1)
        .withColumn("last_number", F.max("number").over(full_day_window))
        .filter(F.col("last_number") <= rules.max_daily_readings)
        .drop("number", "last_number")
    )


def remove_clones(readings: DataFrame, clones: DataFrame) -> DataFrame:
    """Deduplicate readings and drop the address-days in ``clones``. Readings with a null address are kept.

    The result is range-partitioned by day, ready for a partitioned write. For most rows this is the only shuffle:
    only clones and addresses with high row counts are anti-joined and deduplicated beforehand.
    """
    candidates, non_candidates = split_by_key_hashes(
        readings,
        _find_clone_candidates(readings, DEFAULT_RULES).union(
            clones.select(*MODEM_DAY_KEYS)
        ),
    )
    without_clones = normalize_readings(non_candidates).unionByName(
        deduplicate_readings(
            join_skewed_lookup(candidates, clones, MODEM_DAY_KEYS, "left_anti")
        )
    )
    # Any number of readings can have a null address, so salt them with a hash to split them across range partitions.
    salted = without_clones.withColumn(
        "tie_break", F.when(F.isnull("cm_mac"), F.hash(*without_clones.columns))
    )
    return (
        salted.repartitionByRange("ptime", "cmts_id", "cm_mac", "tie_break")
        .distinct()
        .drop("tie_break")
    )


def count_channel_ratings(trusted_readings: DataFrame) -> DataFrame:
    """Count trusted readings by rating, and distinct modems, for each upstream channel and day."""
    return trusted_readings.groupBy("ptime", *CHANNEL_KEYS).agg(
        *count_categories(F.col("rating"), GOOD, WARNING, CRITICAL),
        F.count_distinct("cm_mac").alias("modems")
    )
