"""Analyze daily node rankings over time. Each node has one row per day, which bounds its window partition size."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hfc_analytics.operators.runs import summarize_day_runs
from hfc_analytics.schemas import NODE_KEYS


def compute_health_trend(rankings: DataFrame) -> DataFrame:
    """Compare each node's ranking with the previous calendar day and compute its seven-day rolling mean score."""
    node_window = Window.partitionBy(*NODE_KEYS).orderBy("day_number")
    previous_day_window = node_window.rangeBetween(-1, -1)
    week_window = node_window.rangeBetween(-6, 0)
    return rankings.withColumn("day_number", F.unix_date("ptime")).select(
        "ptime",
        *NODE_KEYS,
        "health_score",
        "attention_priority",
        F.max("health_score").over(previous_day_window).alias("previous_score"),
        (
            F.max("attention_priority").over(previous_day_window)
            - F.col("attention_priority")
        ).alias("priority_gain"),
        F.avg("health_score").over(week_window).alias("mean_score_7d"),
        F.count("*").over(week_window).alias("days_7d"),
    )


def rank_worst_nodes_per_cmts(scores: DataFrame, top_n: int = 3) -> DataFrame:
    """Return the ``top_n`` worst nodes per CMTS, ordered by critical modem-days, then warning modem-days, then name."""
    totals = scores.groupBy(*NODE_KEYS).agg(
        F.count("*").alias("days_ranked"),
        F.sum("critical").alias("critical_modem_days"),
        F.sum("warning").alias("warning_modem_days"),
        F.avg("health_score").alias("mean_score"),
    )
    worst_first = [
        F.desc("critical_modem_days"),
        F.desc("warning_modem_days"),
        "fiber_node",
    ]
    ranked = totals.withColumn(
        "place",
        F.row_number().over(Window.partitionBy("cmts_id").orderBy(*worst_first)),
    )
    worst_nodes = ranked.filter(F.col("place") <= top_n)
    return worst_nodes.select(
        "cmts_id", F.col("place").cast("bigint"), *totals.drop("cmts_id").columns
    )


def find_outages(counts: DataFrame) -> DataFrame:
    """Find runs of consecutive days on which more than half of a node's modems were offline."""
    return summarize_day_runs(
        counts.filter(2 * F.col("offline") > F.col("total_modems")),
        NODE_KEYS,
        F.sum("offline").alias("offline_modem_days"),
        F.max(F.col("offline") / F.col("total_modems")).alias("peak_offline_share"),
    )
