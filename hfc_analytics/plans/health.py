"""Node health jobs that score fiber nodes and rank them by attention priority."""

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from hfc_analytics.operators import modems, nodes, records
from hfc_analytics.operators.documents import HEALTH_LAYOUT, health_documents
from hfc_analytics.operators.health_metrics import compute_run_metrics
from hfc_analytics.operators.time_slices import (
    filter_by_day_ranges,
    collect_distinct_days,
    filter_by_days,
)
from hfc_analytics.operators.topology import inconsistent_nodes
from hfc_analytics.periods import DayRange, TimeLike
from hfc_analytics.plans import defaults
from hfc_analytics.plans.publishing import health_actions
from hfc_analytics.plans.revisions import health_digests
from hfc_analytics.rules import DEFAULT_RULES, HealthRules
from hfc_analytics.schemas import MODEM_DAY_KEYS, NODE_KEYS, NODE_MAP, READINGS, STATUS
from hfc_analytics.session import (
    checkpoint,
    materialize_bucketed,
    resolve_output_folder,
    run_concurrently,
)
from hfc_analytics.sinks.bulk_files import bulk_actions
from hfc_analytics.sinks.csv_files import write_csv
from hfc_analytics.sinks.merge_table import MergeTable
from hfc_analytics.sinks.parquet_tables import DayPartitionedTable, write_parquet
from hfc_analytics.sinks.progress import changed_steps, unfinished_steps
from hfc_analytics.sinks.receivers import Destination
from hfc_analytics.sinks.search_index import publish
from hfc_analytics.sinks.sent_documents import SentDocuments
from hfc_analytics.sources.tables import Source, read_table, read_tables

log = logging.getLogger(__name__)

NODE_RECORDS = records.RecordMergeSpec(
    keys=NODE_KEYS,
    first_day="first_day",
    last_day="last_day",
    day_count="days_ranked",
    latest={
        "total_modems": "bigint",
        "health_score": "double",
        "attention_priority": "bigint",
    },
)


def node_health_daily(
    spark: SparkSession,
    source: Source,
    *,
    interval_end: TimeLike | None = None,
    output: str | None = None,
    index: str = HEALTH_LAYOUT.default_index,
    receiver: Destination | None = None,
    rules: HealthRules = DEFAULT_RULES,
) -> DataFrame:
    """Score every fiber node for the day before ``interval_end`` and publish the priority ranking.

    Defaults to the latest day with readings. Under ``output/<day>``, the job writes ``classified_modems`` and
    ``mapped_modems`` (Parquet), ``ranking``, ``inconsistent_nodes`` and ``metrics`` (CSV), and the ``bulk`` files for
    ``index``, which are also sent to ``receiver``, if given. A rerun overwrites all outputs. Returns the documents.
    """
    day = defaults.resolve_health_day(spark, source, interval_end)
    folder = f"{resolve_output_folder(spark, output)}/{day}"
    readings, status, node_map = read_tables(spark, source, READINGS, STATUS, NODE_MAP)
    address_days = materialize_bucketed(
        modems.build_address_days(
            filter_by_days(readings, [day]), filter_by_days(status, [day]), rules
        ),
        MODEM_DAY_KEYS,
    )
    classified = modems.classify_address_days(address_days, rules)

    def publish_ranking() -> DataFrame:
        documents = health_documents(nodes.rank(classified, node_map, rules))
        run_concurrently(
            spark,
            lambda: write_csv(
                documents.orderBy("attention_priority"), f"{folder}/ranking"
            ),
            lambda: publish(
                bulk_actions(documents, HEALTH_LAYOUT, index, with_ids=True),
                folder,
                receiver,
            ),
        )
        return documents

    def report_metrics() -> None:
        metrics = write_csv(
            compute_run_metrics(address_days, node_map, rules), f"{folder}/metrics"
        ).first()
        log.info(
            "Node health for %s: %s",
            day,
            metrics.asDict() if metrics else "no readings",
        )

    documents, *_ = run_concurrently(
        spark,
        publish_ranking,
        report_metrics,
        lambda: write_parquet(
            modems.get_classification_details(classified), f"{folder}/classified_modems"
        ),
        lambda: write_parquet(
            modems.map_to_nodes(classified, node_map), f"{folder}/mapped_modems"
        ),
        lambda: write_csv(inconsistent_nodes(node_map), f"{folder}/inconsistent_nodes"),
    )
    return documents


def node_health_backfill(
    spark: SparkSession,
    source: Source,
    *,
    first_day: TimeLike | None = None,
    last_day: TimeLike | None = None,
    output: str | None = None,
    index: str = HEALTH_LAYOUT.default_index,
    receiver: Destination | None = None,
    resume: bool = False,
    revise: bool = False,
    days_per_step: int = 31,
    rules: HealthRules = DEFAULT_RULES,
) -> DataFrame:
    """Backfill the day-partitioned table ``output/node_rankings`` for a date range (all days by default).

    Days are processed in batches of ``days_per_step``, with one query plan per batch, and each day is written
    atomically. Each batch's documents are written as bulk files for ``index`` under ``output/health_published`` and
    sent to ``receiver``, if given. A rerun overwrites the days in its range; with ``resume``, it skips days that the
    previous run finished publishing.

    With ``revise``, the job skips days whose readings and status are unchanged since the last ``revise`` run, and
    deletes the documents of nodes that are no longer in a day's ranking. Returns the full table.
    """
    folder = resolve_output_folder(spark, output)
    day_range = DayRange.of(first_day, last_day)
    table = DayPartitionedTable(
        spark, f"{folder}/node_rankings", nodes.RANKING_SCHEMA, "ptime"
    )
    stored_days = [day for day in table.days() if day in day_range]
    sent_documents = SentDocuments(spark, f"{folder}/health_sent", index)
    if revise:
        digests = health_digests(spark, source, folder, stored_days, day_range)
        steps = changed_steps(
            spark, f"{folder}/node_rankings_digests", digests, days_per_step
        )
    else:
        target_days = [
            *collect_distinct_days(
                filter_by_day_ranges(read_table(spark, source, READINGS), day_range),
                "ptime",
            ),
            *stored_days,
        ]
        steps = unfinished_steps(
            spark,
            f"{folder}/node_rankings_progress",
            target_days,
            days_per_step,
            resume,
        )
    for days in steps:
        if revise:
            sent_documents.note(health_actions(table.read(days), index))
        # Read after computing the digests, so a file arriving in between is never marked processed without being read.
        readings, status, node_map = read_tables(
            spark, source, READINGS, STATUS, NODE_MAP
        )
        classified = modems.classify_readings(
            filter_by_days(readings, days), filter_by_days(status, days), rules
        )
        table.replace_days(nodes.rank(classified, node_map, rules), days)
        actions = health_actions(table.read(days), index)
        publish_folder = f"{folder}/health_published/{days[0]}_{days[-1]}"
        publish(
            sent_documents.with_deletions(actions, days) if revise else actions,
            publish_folder,
            receiver,
        )
        log.info("Ranked the nodes from %s to %s", days[0], days[-1])
    return table.read()


def node_health_upsert(
    spark: SparkSession,
    source: Source,
    *,
    loads: Sequence[DayRange] = (DayRange(),),
    output: str | None = None,
    rules: HealthRules = DEFAULT_RULES,
) -> DataFrame:
    """Upsert each load's daily rankings into ``output/node_records``, keeping one current health record per node.

    Loads may overlap, repeat or arrive out of order: an older day never overwrites a newer one, and no day is counted
    twice. A failed load leaves the table unchanged. Returns the records.
    """
    readings, status, node_map = read_tables(spark, source, READINGS, STATUS, NODE_MAP)
    table = MergeTable(
        spark,
        f"{resolve_output_folder(spark, output)}/node_records",
        NODE_RECORDS.schema,
    )
    classified = modems.classify_readings(
        filter_by_day_ranges(readings, *loads),
        filter_by_day_ranges(status, *loads),
        rules,
    )
    rankings = checkpoint(nodes.rank(classified, node_map, rules))
    for load in loads:
        table.merge(
            NODE_RECORDS.summarize(filter_by_day_ranges(rankings, load)),
            NODE_RECORDS.combine,
        )
    return NODE_RECORDS.without_bookkeeping(table.read())


def health_run_metrics(
    spark: SparkSession, source: Source, *, rules: HealthRules = DEFAULT_RULES
) -> DataFrame:
    """Compute daily health run metrics: rows read, clones removed, and modems missing a status or a node."""
    readings, status, node_map = read_tables(spark, source, READINGS, STATUS, NODE_MAP)
    return compute_run_metrics(
        modems.build_address_days(readings, status, rules), node_map, rules
    )
