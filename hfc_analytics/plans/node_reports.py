"""Fiber node reports that complement the daily ranking."""

from pyspark.sql import DataFrame, SparkSession

from hfc_analytics.operators import node_history, node_readings, nodes
from hfc_analytics.operators.congestion import join_health_with_load
from hfc_analytics.operators.modems import classify_readings
from hfc_analytics.operators.readings import by_cmts, get_trusted_readings
from hfc_analytics.operators.service_groups import (
    count_modems_per_node,
    get_reference_channels,
)
from hfc_analytics.operators.time_slices import filter_by_days
from hfc_analytics.operators.topology import get_latest_links_per_cmts
from hfc_analytics.periods import TimeLike
from hfc_analytics.plans import defaults, extracts
from hfc_analytics.schemas import NODE_MAP, PLANT_MAP, READINGS, STATUS, UP_CHANNELS
from hfc_analytics.session import materialize
from hfc_analytics.sources.tables import (
    Source,
    read_table,
    read_tables,
    size_tasks_for_tables,
)


def _load_classified_and_node_map(
    spark: SparkSession, source: Source
) -> tuple[DataFrame, DataFrame]:
    readings, status, node_map = read_tables(spark, source, READINGS, STATUS, NODE_MAP)
    return classify_readings(readings, status), node_map


def node_health_trend(spark: SparkSession, source: Source) -> DataFrame:
    """Compute each node's health trend: the previous day's score, rank change and seven-day rolling mean."""
    return node_history.compute_health_trend(
        nodes.rank(*_load_classified_and_node_map(spark, source))
    )


def worst_nodes_per_cmts(
    spark: SparkSession, source: Source, *, places: int = 3
) -> DataFrame:
    """Return each CMTS's top ``places`` nodes by impaired modems over the full history, for its field crew."""
    return node_history.rank_worst_nodes_per_cmts(
        nodes.score(nodes.count_modems(*_load_classified_and_node_map(spark, source))),
        places,
    )


def node_outages(spark: SparkSession, source: Source) -> DataFrame:
    """Find periods when most of a node's modems were offline, which the health score does not penalize."""
    return node_history.find_outages(
        nodes.count_modems(*_load_classified_and_node_map(spark, source))
    )


def node_signal_levels(spark: SparkSession, source: Source) -> DataFrame:
    """Summarize each node's daily signal-to-noise ratio and transmit power, which the health score ignores."""
    readings, node_map = read_tables(spark, source, READINGS, NODE_MAP)
    with size_tasks_for_tables(spark, source, READINGS):
        return materialize(
            node_readings.compute_signal_levels(
                get_trusted_readings(readings, deal=by_cmts), node_map
            )
        )


def node_errors_as_of(spark: SparkSession, source: Source) -> DataFrame:
    """Attribute readings to their channel's physical node as of the reading date, regardless of later renames."""
    readings, plant_map = read_tables(spark, source, READINGS, PLANT_MAP)
    with size_tasks_for_tables(spark, source, READINGS):
        return materialize(
            node_readings.count_errors_as_of(
                get_trusted_readings(readings, deal=by_cmts), plant_map
            )
        )


def physical_node_modems(spark: SparkSession, source: Source) -> DataFrame:
    """Count the modems in the latest snapshot for each current physical node.

    Capacity reports, by contrast, list only one node per service group. A CMTS's current nodes come from its own
    latest refresh, even if it missed the latest network-wide refresh.
    """
    reference_channels = get_reference_channels(
        defaults.read_snapshot(spark, source, READINGS)
    )
    return count_modems_per_node(
        reference_channels,
        get_latest_links_per_cmts(read_table(spark, source, PLANT_MAP)),
    )


def node_health_with_load(
    spark: SparkSession,
    source: Source,
    *,
    interval_end: TimeLike | None = None,
    start: TimeLike | None = None,
    end: TimeLike | None = None,
) -> DataFrame:
    """Join each node's health with its service groups' load, to help choose between repair and a capacity upgrade.

    Health covers the day before ``interval_end``, and load covers the week from ``start`` to ``end``.
    They default to the latest day and the last complete week.
    """
    readings, status, node_map, up_channels = read_tables(
        spark, source, READINGS, STATUS, NODE_MAP, UP_CHANNELS
    )
    days = [defaults.resolve_health_day(spark, source, interval_end)]
    week = defaults.resolve_capacity_week(spark, source, start, end)
    ranking = nodes.rank(
        classify_readings(filter_by_days(readings, days), filter_by_days(status, days)),
        node_map,
    )
    up_load = extracts.upstream_utilization(
        spark, source, start=week.start, end=week.end
    )
    down_load = extracts.downstream_utilization(
        spark, source, start=week.start, end=week.end
    )
    return join_health_with_load(ranking, node_map, up_channels, up_load, down_load)
