"""Track day-to-day changes in modem health, location and provisioned speed.

Per-modem windows hold at most one row per day, so heavily cloned MAC addresses do not cause skew.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hfc_analytics.functions.ratings import CRITICAL, category_name
from hfc_analytics.functions.values import all_not_null
from hfc_analytics.operators.joins import join_skewed_lookup
from hfc_analytics.operators.runs import summarize_day_runs
from hfc_analytics.schemas import MAC_DOMAIN_KEYS, MODEM_DAY_KEYS
from hfc_analytics.session import materialize


def next_day_value(column: Column | str) -> Column:
    """Return a modem's ``column`` value on the next calendar day, or null if it has no row for that day."""
    modem_window = Window.partitionBy("cm_mac").orderBy("ptime")
    return F.when(
        F.lead("ptime").over(modem_window) == F.date_add("ptime", 1),
        F.lead(column).over(modem_window),
    )


def find_critical_streaks(
    severities: DataFrame, last_day: Column, min_days: int = 3
) -> DataFrame:
    """Find each modem's streaks of at least ``min_days`` critical days; those ending on ``last_day`` are ``ongoing``."""
    streaks = summarize_day_runs(
        severities.filter(F.col("severity") == CRITICAL), ["cm_mac"]
    )
    return streaks.filter(F.col("days") >= min_days).withColumn(
        "ongoing", F.col("last_day") == last_day
    )


def count_category_transitions(severities: DataFrame, last_day: Column) -> DataFrame:
    """Count modems by next-day category transition, including to ``Absent``, for each day before ``last_day``."""
    transitions = severities.withColumn(
        "next_severity", next_day_value("severity")
    ).filter(F.col("ptime") < last_day)
    counts = transitions.groupBy("ptime", "severity", "next_severity").agg(
        F.count("*").alias("modems")
    )
    return counts.select(
        "ptime",
        category_name("severity").alias("from_category"),
        F.coalesce(category_name("next_severity"), F.lit("Absent")).alias(
            "to_category"
        ),
        "modems",
        (
            F.col("modems")
            / F.sum("modems").over(Window.partitionBy("ptime", "severity"))
        ).alias("share"),
    )


def build_location_intervals(profiles: DataFrame) -> DataFrame:
    """Build each modem's MAC domain history (SCD Type 2). ``valid_to`` is exclusive, and null for the latest interval.

    A modem seen in several domains on one day is assigned the one that sorts first. Missing days do not end an interval.
    """
    valid_profiles = profiles.filter(
        all_not_null(*MODEM_DAY_KEYS, "cmts_id") & (F.col("cable_mac") != "")
    )
    daily_locations = valid_profiles.groupBy(*MODEM_DAY_KEYS).agg(
        F.min(F.struct(*MAC_DOMAIN_KEYS)).alias("place")
    )
    modem_window = Window.partitionBy("cm_mac").orderBy("ptime")
    unbounded_window = modem_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    interval_starts = daily_locations.withColumns(
        {
            "moved": ~F.col("place").eqNullSafe(F.lag("place").over(modem_window)),
            "days_left": F.count("*").over(unbounded_window)
            - F.row_number().over(modem_window)
            + 1,
        }
    ).filter("moved")
    return interval_starts.select(
        "cm_mac",
        F.col("ptime").alias("valid_from"),
        F.lead("ptime").over(modem_window).alias("valid_to"),
        "place.*",
        (F.col("days_left") - F.lead("days_left", default=0).over(modem_window)).alias(
            "days_seen"
        ),
    )


def detect_speed_changes(profiles: DataFrame) -> DataFrame:
    """Return the days on which a modem's maximum provisioned downstream speed differs from its last known value."""
    provisioned = profiles.filter(
        all_not_null(*MODEM_DAY_KEYS) & (F.col("profile_max_bw_down") > 0)
    )
    modem_window = Window.partitionBy("cm_mac").orderBy("ptime")
    daily_speeds = (
        provisioned.groupBy(*MODEM_DAY_KEYS)
        .agg(F.max("profile_max_bw_down").alias("new_bps"))
        .select(
            "cm_mac",
            "ptime",
            F.lag("ptime").over(modem_window).alias("previous_day"),
            F.lag("new_bps").over(modem_window).alias("old_bps"),
            "new_bps",
        )
    )
    old, new = F.col("old_bps"), F.col("new_bps")
    return daily_speeds.filter(new != old).withColumn(
        "change_type", F.when(new > old, "upgrade").otherwise("downgrade")
    )


def compute_churn(profiles: DataFrame) -> DataFrame:
    """Count modems per CMTS and day: total, gained and lost since the previous day, and new to the network."""
    modem_days = profiles.select(*MODEM_DAY_KEYS, "cmts_id").dropna().distinct()
    intervals = materialize(summarize_day_runs(modem_days, ["cmts_id", "cm_mac"]))
    first_seen = intervals.groupBy("cm_mac").agg(F.min("first_day").alias("debut"))
    # Aggregate modems with the same date range into cohorts before exploding the ranges into days.
    cohorts = (
        join_skewed_lookup(intervals, first_seen, ["cm_mac"])
        .groupBy("cmts_id", "first_day", "last_day")
        .agg(
            F.count("*").alias("size"),
            F.count_if(F.col("first_day") == F.col("debut")).alias("new"),
        )
    )
    cohort_days = cohorts.withColumn(
        "ptime", F.explode(F.sequence("first_day", F.date_add("last_day", 1)))
    )

    day = F.col("ptime")
    is_gained = day == F.col("first_day")
    is_lost = day > F.col("last_day")

    def sum_if(condition: Column, column: str) -> Column:
        return F.sum(F.when(condition, F.col(column)).otherwise(0))

    counts = cohort_days.groupBy("ptime", "cmts_id").agg(
        sum_if(~is_lost, "size").alias("modems"),
        sum_if(is_gained, "size").alias("gained"),
        sum_if(is_lost, "size").alias("lost"),
        sum_if(is_gained, "new").alias("first_seen"),
    )
    return counts.filter(
        (day > intervals.agg(F.min("first_day")).scalar())
        & (day <= intervals.agg(F.max("last_day")).scalar())
    )


def summarize_daily_subscriptions(profiles: DataFrame) -> DataFrame:
    """Return the minimum CMTS ID, distinct CMTS count and maximum provisioned speeds per MAC address and day."""
    return (
        profiles.filter(all_not_null(*MODEM_DAY_KEYS))
        .groupBy(*MODEM_DAY_KEYS)
        .agg(
            F.min("cmts_id").alias("cmts_id"),
            F.count_distinct("cmts_id").alias("cmts_count"),
            F.max("profile_max_bw_down").alias("bw_down"),
            F.max("profile_max_bw_up").alias("bw_up"),
        )
    )


def get_modem_capabilities(attributes: DataFrame) -> DataFrame:
    """Return the maximum ``base_capability`` in the inventory for each MAC address."""
    return attributes.groupBy(F.col("macaddr").alias("cm_mac")).agg(
        F.max("base_capability").alias("base_capability")
    )
