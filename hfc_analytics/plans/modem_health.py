"""Modem-level stages of the health job and reports derived from them, over the full history."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hfc_analytics.operators import modem_history, modems
from hfc_analytics.operators.readings import (
    find_cloned_addresses,
    count_channel_ratings,
    get_trusted_readings,
)
from hfc_analytics.schemas import NODE_MAP, READINGS, STATUS
from hfc_analytics.session import checkpoint
from hfc_analytics.sources.tables import (
    Source,
    get_latest_time,
    read_table,
    read_tables,
    size_tasks_for_tables,
)


def cloned_modems(spark: SparkSession, source: Source) -> DataFrame:
    """List MAC addresses with more daily readings than one modem can produce, with their CMTS and channel counts."""
    return find_cloned_addresses(read_table(spark, source, READINGS))


def channel_status_counts(spark: SparkSession, source: Source) -> DataFrame:
    """Rate every reading by its error ratios and count the ratings per channel and day to identify noisy channels."""
    with size_tasks_for_tables(spark, source, READINGS):
        return checkpoint(
            count_channel_ratings(
                get_trusted_readings(read_table(spark, source, READINGS))
            )
        )


def modem_day_summary(spark: SparkSession, source: Source) -> DataFrame:
    """Aggregate readings to one row per modem and day: worst status, partial service, channel and transmit power."""
    return modems.summarize_modem_days(
        modems.summarize_addresses(read_table(spark, source, READINGS))
    )


def modem_classification(spark: SparkSession, source: Source) -> DataFrame:
    """Classify each modem per day as Good, Warning, Critical or Offline, once for each of its status rows."""
    return modems.get_classification_details(
        modems.classify_readings(*read_tables(spark, source, READINGS, STATUS))
    )


def modem_node_mapping(spark: SparkSession, source: Source) -> DataFrame:
    """Map each classified modem to its fiber nodes with its worst category, giving the rows behind each node score."""
    readings, status, node_map = read_tables(spark, source, READINGS, STATUS, NODE_MAP)
    return modems.map_to_nodes(modems.classify_readings(readings, status), node_map)


def unranked_modems(spark: SparkSession, source: Source) -> DataFrame:
    """List MAC addresses that have readings but are excluded from node scores: cloned, no status or no node."""
    readings, status, node_map = read_tables(spark, source, READINGS, STATUS, NODE_MAP)
    return modems.explain_unranked(
        modems.summarize_addresses(readings), status, node_map
    )


def category_histogram(spark: SparkSession, source: Source) -> DataFrame:
    """Compute daily modem category counts per CMTS and for the whole network."""
    return modems.compute_category_shares(
        modems.classify_readings(*read_tables(spark, source, READINGS, STATUS))
    )


def _load_daily_severities(
    spark: SparkSession, source: Source
) -> tuple[DataFrame, Column]:
    """Return each modem's worst severity per day and the latest day with readings."""
    readings, status = read_tables(spark, source, READINGS, STATUS)
    last_day = F.lit(get_latest_time(spark, source, READINGS)).cast("date")
    return (
        modems.get_worst_daily_severity(modems.classify_readings(readings, status)),
        last_day,
    )


def chronic_modems(
    spark: SparkSession, source: Source, *, min_days: int = 3
) -> DataFrame:
    """Find modems that are Critical for at least ``min_days`` consecutive days and need a field visit."""
    return modem_history.find_critical_streaks(
        *_load_daily_severities(spark, source), min_days
    )


def modem_category_transitions(spark: SparkSession, source: Source) -> DataFrame:
    """Count day-over-day modem category transitions to distinguish new faults from recoveries."""
    return modem_history.count_category_transitions(
        *_load_daily_severities(spark, source)
    )
