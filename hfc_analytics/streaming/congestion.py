"""Streams that raise congestion alerts."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hfc_analytics.functions.clock import HOUR, to_calendar_date, tumbling_window_index
from hfc_analytics.functions.values import any_of
from hfc_analytics.operators import live
from hfc_analytics.operators.time_slices import collect_distinct_days
from hfc_analytics.operators.utilization import union_directions, hot_samples
from hfc_analytics.periods import DAY
from hfc_analytics.rules import CONGESTION_THRESHOLD
from hfc_analytics.schemas import (
    DOWN_SAMPLES,
    MAC_DOMAIN_KEYS,
    SERVICE_GROUP_KEYS,
    UP_SAMPLES,
)
from hfc_analytics.session import checkpoint, resolve_output_folder
from hfc_analytics.sinks.merge_table import MergeTable
from hfc_analytics.sources.tables import stream_table
from hfc_analytics.streaming.distinct import (
    DEDUP_WINDOW_HOURS,
    DeduplicatedTable,
    with_sample_date,
)
from hfc_analytics.streaming.runner import DEFAULT_STREAM_OPTIONS, StreamOptions

_SIGHTING_SCHEMA = "cmts_id string, cable_mac string, start_time timestamp_ntz, scqam_utilization double, sample_date date"
_HOT_SAMPLE_SCHEMA = f"direction string, sg_id bigint, hour bigint, {_SIGHTING_SCHEMA}"
_ALERT_SCHEMA = (
    "cmts_id string, cable_mac string, first_time timestamp_ntz, last_time timestamp_ntz, sample_times bigint, "
    "peak_util double"
)
_PAIR_SCHEMA = (
    "cmts_id string, cable_mac string, sg_id bigint, up_time timestamp_ntz, up_util double, "
    "down_time timestamp_ntz, down_util double, up_date date"
)


def congestion_alert_stream(
    spark: SparkSession,
    source: str,
    *,
    output: str | None = None,
    pace: StreamOptions = DEFAULT_STREAM_OPTIONS,
    threshold: float = CONGESTION_THRESHOLD,
    memory_hours: float = DEDUP_WINDOW_HOURS,
) -> DataFrame:
    """Open, extend and merge downstream congestion alerts in ``output/congestion_alerts`` as samples arrive.

    An alert is a session of a MAC domain's congested samples with gaps of at most 20 minutes, so a late sample can
    merge two alerts. Alerts are partitioned by end date, and a batch rewrites only the partitions for its own days and
    for the alerts that it extends. Spark's state store retains the last ``memory_hours`` of samples for deduplication.
    """
    folder = f"{resolve_output_folder(spark, output)}/congestion_alerts"
    observations = DeduplicatedTable(
        spark, f"{folder}/sightings", _SIGHTING_SCHEMA, "sample_date"
    )
    alerts = MergeTable(spark, f"{folder}/alerts", _ALERT_SCHEMA, split_by="last_time")

    def update_alerts(new_df: DataFrame, arrival_ms: int) -> None:
        if alerts.progress().get("arrived") == arrival_ms:
            return
        days = collect_distinct_days(new_df, "start_time")
        partial_alerts = checkpoint(live.build_partial_alerts(new_df))
        candidates = alerts.read(day for day in alerts.days() if days[0] - day <= DAY)
        affected_days = collect_distinct_days(
            live.find_mergeable_alerts(candidates, partial_alerts, days), "last_time"
        )
        alerts.merge(
            partial_alerts,
            live.merge_alerts,
            {"arrived": arrival_ms},
            {*days, *affected_days},
        )

    congested = hot_samples(
        stream_table(spark, source, DOWN_SAMPLES, pace.files_per_batch),
        MAC_DOMAIN_KEYS,
        threshold,
    )
    observations.fill(
        live.build_alert_observations(congested),
        with_sample_date,
        update_alerts,
        folder,
        pace,
        timedelta(hours=memory_hours),
    )
    return alerts.read()


def two_way_congestion_stream(
    spark: SparkSession,
    source: str,
    *,
    output: str | None = None,
    pace: StreamOptions = DEFAULT_STREAM_OPTIONS,
    threshold: float = CONGESTION_THRESHOLD,
    memory_hours: float = DEDUP_WINDOW_HOURS,
) -> DataFrame:
    """Detect when a MAC domain is congested in both directions within 14 minutes.

    Spark's state store retains the last ``memory_hours`` of congested samples. A batch's new samples are joined with
    each other and with stored samples from the hours within the join tolerance, so each pair is emitted once, when its
    second sample arrives. Pairs are appended to ``output/two_way_congestion/pairs``. Returns all pairs.
    """
    folder = f"{resolve_output_folder(spark, output)}/two_way_congestion"
    sample_table = DeduplicatedTable(
        spark, f"{folder}/hot_samples", _HOT_SAMPLE_SCHEMA, "sample_date"
    )
    pairs = DeduplicatedTable(spark, f"{folder}/pairs", _PAIR_SCHEMA, "up_date")
    is_up = F.col("direction") == "UP"

    def with_date_and_hour(new_df: DataFrame) -> DataFrame:
        # Data skipping works on integer columns but not on timestamp_ntz.
        return with_sample_date(new_df).withColumn(
            "hour", tumbling_window_index(F.col("start_time"), HOUR)
        )

    def append_pairs(new_df: DataFrame, arrival_ms: int) -> None:
        hour_ranges = live.get_hour_ranges_within_tolerance(new_df).collect()
        is_in_range = any_of(
            F.col("hour").between(first, last) for _, first, last in hour_ranges
        )
        stored_df = sample_table.read_before(
            (day for day, _, _ in hour_ranges), arrival_ms
        ).filter(is_in_range)
        new_pairs = live.join_upstream_downstream(
            new_df.filter(is_up), stored_df.unionByName(new_df).filter(~is_up)
        ).union(
            live.join_upstream_downstream(
                stored_df.filter(is_up), new_df.filter(~is_up)
            )
        )
        pairs.add(
            new_pairs.withColumn("up_date", to_calendar_date("up_time")), arrival_ms
        )

    up_df = hot_samples(
        stream_table(spark, source, UP_SAMPLES, pace.files_per_batch),
        SERVICE_GROUP_KEYS,
        threshold,
    )
    down_df = hot_samples(
        stream_table(spark, source, DOWN_SAMPLES, pace.files_per_batch),
        MAC_DOMAIN_KEYS,
        threshold,
    )
    sample_table.fill(
        union_directions(up_df, down_df),
        with_date_and_hour,
        append_pairs,
        folder,
        pace,
        timedelta(hours=memory_hours),
    )
    return pairs.read().drop("up_date")
