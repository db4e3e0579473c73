"""Streams of modem readings: clone alerts, and node rankings that are updated for late readings.

Neither stores raw readings. Their state is a ``SummaryTable`` of small summaries per address and day, to which each
batch appends its own. Merging is idempotent, so duplicate readings and replayed batches do not change the result.
"""

from collections.abc import Sequence
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from hfc_analytics.functions.values import all_not_null
from hfc_analytics.operators import modems, nodes
from hfc_analytics.operators.joins import join_skewed_lookup, prefilter
from hfc_analytics.operators.time_slices import collect_distinct_days, filter_by_days
from hfc_analytics.rules import DEFAULT_RULES, HealthRules
from hfc_analytics.schemas import MODEM_DAY_KEYS, NODE_MAP, READINGS, STATUS
from hfc_analytics.session import checkpoint, resolve_output_folder
from hfc_analytics.sinks.merge_table import MergeTable, SummaryTable
from hfc_analytics.sinks.parquet_tables import DayPartitionedTable
from hfc_analytics.sources.tables import read_tables, stream_table
from hfc_analytics.streaming.runner import (
    DEFAULT_STREAM_OPTIONS,
    StreamOptions,
    run_stream,
)

_CMTS_DAY = ["ptime", "cmts_id"]
_ALERT_SCHEMA = "ptime date, cm_mac string"
_FINGERPRINT_SCHEMA = f"{_ALERT_SCHEMA}, fingerprints binary"
_SUMMARY_SCHEMA = f"{_FINGERPRINT_SCHEMA}, worst_reading int, in_partial_service boolean, channel_name string"
_RANKING_SCHEMA = (
    f"{nodes.COUNTS_SCHEMA}, health_score double, attention_priority bigint"
)


def _read_readings_stream(
    spark: SparkSession, source: str, pace: StreamOptions
) -> DataFrame:
    return stream_table(spark, source, READINGS, pace.files_per_batch).filter(
        all_not_null(*MODEM_DAY_KEYS)
    )


def _get_address_state_table(
    spark: SparkSession, folder: str, schema: str, rules: HealthRules
) -> SummaryTable:
    return SummaryTable(
        spark,
        f"{folder}/addresses",
        schema,
        "ptime",
        partial(modems.merge_addresses, rules=rules),
    )


def _load_address_summaries(
    state_table: SummaryTable, days: Sequence[date], keys: DataFrame
) -> DataFrame:
    """Load the summaries for the address-days in ``keys``, prefiltered before any shuffle. Extra rows may remain."""
    stored_df = state_table.read(days)
    return (
        prefilter(stored_df, keys.select(*MODEM_DAY_KEYS))
        if state_table.days().intersection(days)
        else stored_df
    )


def _semi_join(rows: DataFrame, keys: DataFrame) -> DataFrame:
    return join_skewed_lookup(prefilter(rows, keys), keys, keys.columns, "left_semi")


def clone_alert_stream(
    spark: SparkSession,
    source: str,
    *,
    output: str | None = None,
    pace: StreamOptions = DEFAULT_STREAM_OPTIONS,
    rules: HealthRules = DEFAULT_RULES,
) -> DataFrame:
    """Raise one alert per MAC address and day, in the batch that first detects the address as cloned.

    Alerts are appended to ``output/clone_alerts/alerts``. Returns all alerts.
    """
    folder = f"{resolve_output_folder(spark, output)}/clone_alerts"
    state_table = _get_address_state_table(spark, folder, _FINGERPRINT_SCHEMA, rules)
    alerts = DayPartitionedTable(spark, f"{folder}/alerts", _ALERT_SCHEMA, "ptime")

    def process_batch(batch_df: DataFrame, _: int) -> None:
        new_df = checkpoint(
            modems.summarize_addresses(batch_df, rules).select(
                *MODEM_DAY_KEYS, "fingerprints"
            )
        )
        days = collect_distinct_days(new_df, "ptime")
        merged_df = modems.merge_addresses(
            _load_address_summaries(state_table, days, new_df), new_df, rules
        )
        alerts.append_missing(
            checkpoint(
                merged_df.filter(modems.exceeds_reading_limit(rules)).select(
                    *MODEM_DAY_KEYS
                )
            )
        )
        state_table.add(new_df, days)

    run_stream(_read_readings_stream(spark, source, pace), process_batch, folder, pace)
    return alerts.read()


def node_health_stream(
    spark: SparkSession,
    source: str,
    *,
    output: str | None = None,
    pace: StreamOptions = DEFAULT_STREAM_OPTIONS,
    rules: HealthRules = DEFAULT_RULES,
) -> DataFrame:
    """Incrementally update the daily node rankings in ``output/live_health/rankings`` as readings arrive.

    One late reading can reassign a modem to another node or identify it as a clone, changing every score for that day.
    A batch therefore recounts the modems of each CMTS that reports one of its addresses, using the current status and
    node map. It then reranks the affected days from the stored node counts, and leaves other days unchanged.
    Returns all rankings.
    """
    folder = f"{resolve_output_folder(spark, output)}/live_health"
    state_table = _get_address_state_table(spark, folder, _SUMMARY_SCHEMA, rules)
    counts = MergeTable(
        spark, f"{folder}/node_counts", nodes.COUNTS_SCHEMA, split_by="ptime"
    )
    rankings = DayPartitionedTable(
        spark, f"{folder}/rankings", _RANKING_SCHEMA, "ptime"
    )

    def process_batch(batch_df: DataFrame, _: int) -> None:
        new_df = checkpoint(modems.summarize_addresses(batch_df, rules))
        days = collect_distinct_days(new_df, "ptime")
        status, node_map = read_tables(spark, source, STATUS, NODE_MAP)
        status = filter_by_days(status, days)

        # Skip known clones: their new readings change no counts, and nearly every CMTS reports a widely cloned address.
        known_clones = (
            _load_address_summaries(state_table, days, new_df)
            .filter(modems.exceeds_reading_limit(rules))
            .select(*MODEM_DAY_KEYS)
        )
        updated_modems = new_df.select(*MODEM_DAY_KEYS).join(
            known_clones, MODEM_DAY_KEYS, "left_anti"
        )
        affected_cmts = checkpoint(
            _semi_join(status, updated_modems).select(*_CMTS_DAY).distinct()
        )
        modems_to_recount = checkpoint(
            _semi_join(status, affected_cmts).select(*MODEM_DAY_KEYS).distinct()
        )

        summaries = modems.merge_addresses(
            _load_address_summaries(state_table, days, modems_to_recount), new_df, rules
        )
        classified = modems.classify_modems(
            summaries, prefilter(status, modems_to_recount), rules
        )
        new_counts = join_skewed_lookup(
            nodes.count_modems(classified, node_map),
            affected_cmts,
            _CMTS_DAY,
            "left_semi",
        )
        counts.replace(
            join_skewed_lookup(
                counts.read(days), affected_cmts, _CMTS_DAY, "left_anti"
            ).unionByName(new_counts),
            days,
        )
        rankings.replace_days(nodes.rank_nodes(counts.read(days), rules), days)
        # Update the state last, so a replayed batch does not treat a newly detected clone as already processed.
        state_table.add(new_df, days)

    run_stream(_read_readings_stream(spark, source, pace), process_batch, folder, pace)
    return rankings.read()
