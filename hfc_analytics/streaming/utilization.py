"""Streams of utilization samples: hourly peaks, latest utilization and sliding-window load per hub."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession

from hfc_analytics.operators import live
from hfc_analytics.operators.time_slices import collect_distinct_days
from hfc_analytics.operators.utilization import hourly_peaks, filter_valid_samples
from hfc_analytics.rules import CONGESTION_THRESHOLD
from hfc_analytics.schemas import (
    DOWN_SAMPLES,
    DOWNSTREAM_SERIES_KEYS,
    MAC_DOMAIN_KEYS,
    UP_SAMPLES,
    UPSTREAM_SERIES_KEYS,
)
from hfc_analytics.session import checkpoint, resolve_output_folder
from hfc_analytics.sinks.merge_table import MergeTable, SummaryTable
from hfc_analytics.sources.tables import stream_table
from hfc_analytics.streaming.distinct import (
    DEDUP_WINDOW_HOURS,
    DeduplicatedTable,
    with_sample_date,
)
from hfc_analytics.streaming.runner import (
    DEFAULT_STREAM_OPTIONS,
    StreamOptions,
    run_stream,
)

_PEAK_SCHEMA = (
    "hub_id string, cmts_id string, cable_mac string, sg_id bigint, hour_start timestamp_ntz, peak_util double, "
    "last_sample_time timestamp_ntz, above_thresh boolean"
)
_BOARD_SCHEMA = "cmts_id string, cable_mac string, hub_id string, start_time timestamp_ntz, scqam_utilization double"
_WINDOW_SCHEMA = (
    "hub_id string, window_start timestamp_ntz, samples bigint, above_thresh bigint, mean_util double, "
    "peak_util double, total_util double"
)


def hourly_peak_stream(
    spark: SparkSession,
    source: str,
    *,
    output: str | None = None,
    pace: StreamOptions = DEFAULT_STREAM_OPTIONS,
    threshold: float = CONGESTION_THRESHOLD,
) -> DataFrame:
    """Incrementally update upstream hourly peaks in ``output/hourly_peaks``, correcting past hours for late samples.

    Each batch writes only its own peaks to a ``SummaryTable``. Duplicate peaks do not change the result.
    """
    folder = f"{resolve_output_folder(spark, output)}/hourly_peaks"
    peaks = SummaryTable(
        spark, f"{folder}/peaks", _PEAK_SCHEMA, "hour_start", live.merge_hourly_peaks
    )

    def process_batch(batch_df: DataFrame, _: int) -> None:
        new_peaks = checkpoint(
            live.mark_congested(hourly_peaks(batch_df, UPSTREAM_SERIES_KEYS), threshold)
        )
        peaks.add(new_peaks, collect_distinct_days(new_peaks, "hour_start"))

    run_stream(
        stream_table(spark, source, UP_SAMPLES, pace.files_per_batch),
        process_batch,
        folder,
        pace,
    )
    return peaks.current()


def latest_utilization_stream(
    spark: SparkSession,
    source: str,
    *,
    output: str | None = None,
    pace: StreamOptions = DEFAULT_STREAM_OPTIONS,
) -> DataFrame:
    """Upsert each MAC domain's latest downstream sample into ``output/live_board``, and flag stale domains."""
    folder = f"{resolve_output_folder(spark, output)}/live_board"
    latest_samples = MergeTable(spark, f"{folder}/board", _BOARD_SCHEMA)
    samples = filter_valid_samples(
        stream_table(spark, source, DOWN_SAMPLES, pace.files_per_batch), MAC_DOMAIN_KEYS
    )
    run_stream(
        samples,
        lambda batch_df, _: latest_samples.merge(batch_df, live.newest_samples),
        folder,
        pace,
    )
    return live.mark_stale(latest_samples.read())


def hub_sliding_load_stream(
    spark: SparkSession,
    source: str,
    *,
    output: str | None = None,
    pace: StreamOptions = DEFAULT_STREAM_OPTIONS,
    threshold: float = CONGESTION_THRESHOLD,
    memory_hours: float = DEDUP_WINDOW_HOURS,
) -> DataFrame:
    """Track each hub's downstream load in ``output/hub_load``, in one-hour windows that slide every 15 minutes.

    Resent samples are deduplicated however late they arrive. Spark's state store retains those that arrived in the last
    ``memory_hours``, and a batch reads stored samples only for days that have older arrivals.
    """
    folder = f"{resolve_output_folder(spark, output)}/hub_load"
    sample_table = DeduplicatedTable(
        spark,
        f"{folder}/counted_samples",
        f"{DOWN_SAMPLES.ddl}, sample_date date",
        "sample_date",
    )
    windows = MergeTable(
        spark, f"{folder}/windows", _WINDOW_SCHEMA, split_by="window_start"
    )

    def update_windows(new_df: DataFrame, arrival_ms: int) -> None:
        if windows.progress().get("arrived") != arrival_ms:
            windows.merge(
                live.aggregate_sliding_load(new_df, threshold),
                live.merge_sliding_load,
                {"arrived": arrival_ms},
            )

    samples = filter_valid_samples(
        stream_table(spark, source, DOWN_SAMPLES, pace.files_per_batch),
        DOWNSTREAM_SERIES_KEYS,
    )
    sample_table.fill(
        samples,
        with_sample_date,
        update_windows,
        folder,
        pace,
        timedelta(hours=memory_hours),
    )
    return windows.read().drop("total_util")
