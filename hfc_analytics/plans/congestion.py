"""Reports on network congestion and options for mitigating it."""

from pyspark.sql import DataFrame, SparkSession

from hfc_analytics.operators import congestion, service_groups
from hfc_analytics.operators.readings import by_cmts, get_trusted_readings
from hfc_analytics.periods import TimeLike
from hfc_analytics.plans.defaults import read_snapshot
from hfc_analytics.rules import CONGESTION_THRESHOLD
from hfc_analytics.schemas import (
    ATTRIBUTES,
    DOWN_CHANNELS,
    DOWN_SAMPLES,
    MINISLOTS,
    PLANT_MAP,
    PROFILES,
    READINGS,
    UP_CHANNELS,
    UP_SAMPLES,
)
from hfc_analytics.session import materialize
from hfc_analytics.sources.tables import (
    Source,
    read_table,
    read_tables,
    size_tasks_for_tables,
)


def congestion_episodes(
    spark: SparkSession, source: Source, *, threshold: float = CONGESTION_THRESHOLD
) -> DataFrame:
    """Find all runs of consecutive congested hours for each upstream service group."""
    return congestion.find_congestion_episodes(
        congestion.congested_hours(read_table(spark, source, UP_SAMPLES), threshold)
    )


def node_split_candidates(
    spark: SparkSession,
    source: Source,
    *,
    min_weeks: int = 3,
    as_of: TimeLike | None = None,
    threshold: float = CONGESTION_THRESHOLD,
) -> DataFrame:
    """Rank service groups congested in at least ``min_weeks`` weeks, with the node to split and the affected modem count.

    Congestion is measured over the full history, and modems are counted in the latest snapshot on or before ``as_of``.
    """
    up_samples, up_channels, plant_map = read_tables(
        spark, source, UP_SAMPLES, UP_CHANNELS, PLANT_MAP
    )
    return congestion.find_split_candidates(
        congestion.congested_hours(up_samples, threshold),
        service_groups.build_group_topology(up_channels, plant_map),
        service_groups.get_group_members(
            read_snapshot(spark, source, READINGS, as_of), up_channels
        ),
        min_weeks,
    )


def legacy_modem_targets(
    spark: SparkSession, source: Source, *, threshold: float = CONGESTION_THRESHOLD
) -> DataFrame:
    """List the latest snapshot's DOCSIS 2.0 modems in congested service groups, as targets for a swap campaign."""
    up_samples, attributes, up_channels = read_tables(
        spark, source, UP_SAMPLES, ATTRIBUTES, UP_CHANNELS
    )
    congested_hours = congestion.congested_hours(up_samples, threshold)
    return congestion.find_modem_swap_targets(
        congested_hours, read_snapshot(spark, source, READINGS), attributes, up_channels
    )


def channel_load_imbalance(spark: SparkSession, source: Source) -> DataFrame:
    """Measure load imbalance across each service group's channels, since rebalancing can defer a node split."""
    return congestion.compute_channel_imbalance(
        *read_tables(spark, source, MINISLOTS, UP_CHANNELS)
    )


def downstream_oversubscription(spark: SparkSession, source: Source) -> DataFrame:
    """Compare provisioned bandwidth with downstream spectrum and peak utilization, per MAC domain and day."""
    return congestion.compute_oversubscription(
        *read_tables(spark, source, PROFILES, DOWN_CHANNELS, DOWN_SAMPLES)
    )


def load_error_correlation(spark: SparkSession, source: Source) -> DataFrame:
    """Compute the correlation between modem errors and load for each service group."""
    readings, up_channels, up_samples = read_tables(
        spark, source, READINGS, UP_CHANNELS, UP_SAMPLES
    )
    with size_tasks_for_tables(spark, source, READINGS):
        return materialize(
            congestion.correlate_errors_with_load(
                get_trusted_readings(readings, deal=by_cmts), up_channels, up_samples
            )
        )
