"""Downsampling of old utilization samples to hourly peaks."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hfc_analytics.functions.clock import HOUR, tumbling_window_start
from hfc_analytics.functions.values import nan_to_null
from hfc_analytics.operators.utilization import UTILIZATION_COLUMN, union_directions
from hfc_analytics.schemas import UPSTREAM_SERIES_KEYS

HISTORY_SCHEMA = (
    "direction string, hub_id string, cmts_id string, cable_mac string, sg_id bigint, start_time timestamp_ntz, "
    "scqam_utilization double, stands_for bigint"
)


def to_sample_history(upstream: DataFrame, downstream: DataFrame) -> DataFrame:
    """Union upstream and downstream samples and initialize each row's sample count, ``stands_for``, to 1."""
    return union_directions(upstream, downstream).withColumn(
        "stands_for", F.lit(1).cast("bigint")
    )


def thin(history: DataFrame) -> DataFrame:
    """Downsample to the peak row per series and clock hour, taking the earliest on ties and summing ``stands_for``.

    An hour with no values keeps its earliest time. Incremental runs, even with late data, match a single full run.
    """
    series_keys = ["direction", *UPSTREAM_SERIES_KEYS]
    utilization = nan_to_null(UTILIZATION_COLUMN)
    peak = F.min(
        F.struct(
            utilization.isNull(),
            -utilization,
            "start_time",
            utilization.alias(UTILIZATION_COLUMN),
        )
    )
    per_hour = history.groupBy(
        *series_keys, tumbling_window_start("start_time", HOUR).alias("hour_start")
    )
    downsampled = per_hour.agg(
        peak.alias("peak"), F.sum("stands_for").alias("stands_for")
    )
    return downsampled.select(
        *series_keys, "peak.start_time", f"peak.{UTILIZATION_COLUMN}", "stands_for"
    )
