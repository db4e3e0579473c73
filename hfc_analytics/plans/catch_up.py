"""Catch-up publishing of scheduled periods that are due, so that dashboards have no gaps."""

import logging
from collections.abc import Callable, Sequence
from datetime import date, datetime
from functools import partial
from itertools import batched

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hfc_analytics.filesystem import VersionedJsonStore
from hfc_analytics.operators import documents as shapes
from hfc_analytics.operators import modems, nodes, schedules
from hfc_analytics.operators.time_slices import WEEK_START, filter_by_days
from hfc_analytics.periods import (
    WEEK_START_OFFSET,
    Period,
    TimeLike,
    as_datetime,
    week_containing,
)
from hfc_analytics.plans.publishing import (
    capacity_actions,
    health_actions,
    read_wide_table,
)
from hfc_analytics.plans.revisions import capacity_digests, health_digests
from hfc_analytics.retries import RETRY_SECONDS, try_twice
from hfc_analytics.schemas import NODE_MAP, READINGS, STATUS, UP_SAMPLES
from hfc_analytics.session import checkpoint, resolve_output_folder
from hfc_analytics.sinks.csv_files import write_csv
from hfc_analytics.sinks.progress import changed_steps
from hfc_analytics.sinks.receivers import BulkSender, Destination
from hfc_analytics.sinks.search_index import deliver
from hfc_analytics.sinks.sent_documents import SentDocuments
from hfc_analytics.sources.tables import (
    Source,
    get_latest_time,
    read_table,
    read_tables,
)

log = logging.getLogger(__name__)

_LEDGER_SCHEMA = (
    "job string, period_start date, due_at timestamp_ntz, run_number bigint, documents bigint, modems bigint, "
    "dropped_rows bigint"
)
_SCHEDULES = {
    "health": schedules.HEALTH_SCHEDULE,
    "capacity": schedules.CAPACITY_SCHEDULE,
}

# Takes period start dates and a report folder; returns the bulk actions and the dropped row count per period.
_DocumentBuilder = Callable[[Sequence[date], str], tuple[DataFrame, dict[date, int]]]


def publish_due_periods(
    spark: SparkSession,
    source: Source,
    *,
    receiver: Destination,
    now: TimeLike | None = None,
    output: str | None = None,
    health_index: str = shapes.HEALTH_LAYOUT.default_index,
    capacity_index: str = shapes.CAPACITY_LAYOUT.default_index,
    periods_per_step: int = 16,
    retry_seconds: float = RETRY_SECONDS,
    revise: bool = False,
) -> DataFrame:
    """Publish all due health days and capacity weeks not yet published by a run with the same ``output``.

    A day is due at 04:00 the next day, and a week when it ends on Monday at 06:00. ``now`` defaults to the latest
    upstream sample time. Periods are processed in batches of ``periods_per_step``, and a failed batch is retried once
    after ``retry_seconds``. Periods are committed to the ledger in ``output/catch_up`` only after all their documents
    have been accepted or rejected, so an interrupted run resumes where it stopped. Documents have IDs, so resending is
    idempotent. Each batch's subfolder contains its ``rejected_documents`` and, for capacity, the ``rejected_rows``
    whose numeric values cannot be converted.

    With ``revise``, a period is republished if its source data has changed since the last ``revise`` run, and its
    obsolete documents are deleted. Change detection reads only new and rewritten files.

    Returns the full ledger: each period's run number and its counts of accepted documents, their modems and dropped rows.
    """
    folder = f"{resolve_output_folder(spark, output)}/catch_up"
    now = (
        get_latest_time(spark, source, UP_SAMPLES) if now is None else as_datetime(now)
    )

    def build_health_actions(
        days: Sequence[date], _: str
    ) -> tuple[DataFrame, dict[date, int]]:
        readings, status, node_map = read_tables(
            spark, source, READINGS, STATUS, NODE_MAP
        )
        classified_readings = modems.classify_readings(
            filter_by_days(readings, days), filter_by_days(status, days)
        )
        return (
            health_actions(nodes.rank(classified_readings, node_map), health_index),
            {},
        )

    def build_capacity_actions(
        week_starts: Sequence[date], report_folder: str
    ) -> tuple[DataFrame, dict[date, int]]:
        wide_table = checkpoint(
            read_wide_table(spark, source, _to_week_periods(week_starts))
        )
        dropped_counts = (
            write_csv(
                shapes.capacity_rejects(wide_table), f"{report_folder}/rejected_rows"
            )
            .groupBy(WEEK_START)
            .count()
        )
        return capacity_actions(
            shapes.capacity_documents(wide_table), capacity_index
        ), dict(dropped_counts.collect())

    def compute_week_digests(week_starts: Sequence[date]) -> dict[date, list]:
        return capacity_digests(spark, source, folder, _to_week_periods(week_starts))

    compute_day_digests = partial(health_digests, spark, source, folder)
    find_due_days = partial(
        schedules.due_health_days, read_table(spark, source, READINGS)
    )
    find_due_weeks = partial(
        schedules.due_capacity_weeks, partial(read_table, spark, source, UP_SAMPLES)
    )
    jobs = {
        "health": (
            find_due_days,
            compute_day_digests,
            build_health_actions,
            health_index,
        ),
        "capacity": (
            find_due_weeks,
            compute_week_digests,
            build_capacity_actions,
            capacity_index,
        ),
    }
    ledger_store = VersionedJsonStore(spark, f"{folder}/ledger")
    ledger = ledger_store.last({"runs": 0, **{job: {} for job in jobs}})
    ledger["runs"] += 1
    ledger_store.add(ledger)
    for job, (find_due, compute_digests, build, index) in jobs.items() if now else ():
        published_periods = list(map(date.fromisoformat, ledger[job]))
        due_periods = find_due(published_periods, now)
        sent = SentDocuments(spark, f"{folder}/{job}_sent", index)
        batches = batched(due_periods, periods_per_step)
        if revise:
            batches = changed_steps(
                spark,
                f"{folder}/{job}_digests",
                compute_digests([*published_periods, *due_periods]),
                periods_per_step,
            )
        for batch in batches:
            publish_batch = partial(
                _publish_periods,
                build,
                batch,
                f"{folder}/{job}/{batch[0]}_{batch[-1]}",
                sent,
                receiver,
            )
            counts_by_period = try_twice(
                publish_batch,
                retry_seconds,
                f"Publishing {job} from {batch[0]} to {batch[-1]}",
            )
            ledger[job] |= {
                start.isoformat(): [ledger["runs"], *counts]
                for start, counts in counts_by_period.items()
            }
            ledger_store.add(ledger)
            log.info("Published %s from %s to %s", job, batch[0], batch[-1])
    ledger_rows = [
        (job, *_get_start_and_due_time(job, start), *entry)
        for job in jobs
        for start, entry in ledger[job].items()
    ]
    return spark.createDataFrame(ledger_rows, _LEDGER_SCHEMA)


def _get_start_and_due_time(job: str, start: str) -> tuple[date, datetime]:
    return date.fromisoformat(start), _SCHEDULES[job].due_at(date.fromisoformat(start))


def _to_week_periods(week_starts: Sequence[date]) -> list[Period]:
    return [
        week_containing(as_datetime(week_start) + WEEK_START_OFFSET)
        for week_start in week_starts
    ]


def _publish_periods(
    build: _DocumentBuilder,
    starts: Sequence[date],
    folder: str,
    sent: SentDocuments,
    receiver: Destination,
) -> dict[date, tuple[int, ...]]:
    """Publish a batch and return the counts of accepted documents, their modems and dropped rows per period."""
    actions, dropped_counts = build(starts, folder)
    actions = sent.with_deletions(actions, starts)
    delivery_results = deliver(
        actions, BulkSender.to(receiver), folder, fail_on_rejection=False
    )
    accepted_results = delivery_results.filter(F.col("error").isNull())
    totals = accepted_results.groupBy("period_start").agg(
        F.count("*"), F.coalesce(F.sum("modems"), F.lit(0))
    )
    counts_by_period = {start: counts for start, *counts in totals.collect()}
    return {
        start: (*counts_by_period.get(start, (0, 0)), dropped_counts.get(start, 0))
        for start in starts
    }
