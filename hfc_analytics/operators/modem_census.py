"""Estimate active modem counts and find heavy-hitter MAC addresses."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hfc_analytics.functions.values import all_not_null
from hfc_analytics.operators.joins import join_skewed_lookup

SKETCH_SCHEMA = "ptime date, cmts_id string, sketch binary"

# 2^14 registers: at most 16 KB per sketch, with a standard error below 1%.
_HLL_LG_CONFIG_K = 14


def build_daily_sketches(readings: DataFrame) -> DataFrame:
    """Build a HyperLogLog ``sketch`` of MAC addresses per CMTS and day. Sketches are mergeable across both."""
    # HLL sketches ignore empty strings, so hash the MAC address first.
    sketch = F.hll_sketch_agg(F.xxhash64("cm_mac"), _HLL_LG_CONFIG_K)
    return (
        readings.filter(all_not_null("ptime", "cmts_id", "cm_mac"))
        .groupBy("ptime", "cmts_id")
        .agg(sketch.alias("sketch"))
    )


def estimate_active_modems(sketches: DataFrame) -> DataFrame:
    """Estimate daily and trailing seven-day distinct MAC address counts, per CMTS and for the network."""
    network_sketches = sketches.groupBy("ptime").agg(
        F.hll_union_agg("sketch").alias("sketch"), F.lit("network").alias("level")
    )
    all_sketches = sketches.withColumn("level", F.lit("cmts")).unionByName(
        network_sketches, allowMissingColumns=True
    )
    exploded = all_sketches.withColumn("age", F.explode(F.lit(list(range(7)))))
    estimates = exploded.groupBy(
        "level", F.date_add("ptime", "age").alias("ptime"), "cmts_id"
    ).agg(
        F.max(F.when(F.col("age") == 0, F.hll_sketch_estimate("sketch"))).alias(
            "modems_day"
        ),
        F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("modems_7d"),
    )
    return estimates.filter(all_not_null("modems_day"))


def find_frequent_macs(readings: DataFrame, min_share: float = 0.02) -> DataFrame:
    """Return the MAC addresses that account for at least ``min_share`` of a CMTS's stored readings.

    Counts are exact because a frequent-items sketch would need about as many counters as a CMTS has addresses.
    """
    counts = (
        readings.filter(all_not_null("cmts_id", "cm_mac"))
        .groupBy("cmts_id", "cm_mac")
        .count()
    )
    totals = counts.groupBy("cmts_id").agg(F.sum("count").alias("cmts_rows"))
    frequent_macs = join_skewed_lookup(counts, totals, ["cmts_id"]).filter(
        F.col("count") / F.col("cmts_rows") >= min_share
    )
    return frequent_macs.withColumnRenamed("count", "estimated_rows")
