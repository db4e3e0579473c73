"""Jobs that append to the utilization sample history and downsample it to limit storage costs."""

from collections.abc import Sequence
from datetime import date
from itertools import batched

from pyspark.sql import DataFrame, SparkSession

from hfc_analytics.functions.clock import to_calendar_date
from hfc_analytics.operators.retention import HISTORY_SCHEMA, to_sample_history, thin
from hfc_analytics.periods import TimeLike, as_date
from hfc_analytics.schemas import DOWN_SAMPLES, UP_SAMPLES
from hfc_analytics.session import resolve_output_folder
from hfc_analytics.sinks.csv_files import write_csv
from hfc_analytics.sinks.merge_table import MergeTable
from hfc_analytics.sources.tables import Source, read_tables


def _get_history_table(spark: SparkSession, folder: str) -> MergeTable:
    return MergeTable(
        spark, f"{folder}/sample_history", HISTORY_SCHEMA, split_by="start_time"
    )


def _count_rows_per_day(history: MergeTable, days: Sequence[date]) -> dict[str, int]:
    return dict(
        history.read(days)
        .groupBy(to_calendar_date("start_time").cast("string"))
        .count()
        .collect()
    )


def store_sample_history(
    spark: SparkSession, source: Source, *, load: str, output: str | None = None
) -> DataFrame:
    """Append all upstream and downstream source samples to ``output/sample_history``, partitioned by day.

    ``load`` is the batch ID. The append is atomic and idempotent per ID. Returns the full history.
    """
    history = _get_history_table(spark, resolve_output_folder(spark, output))
    if load not in (committed_loads := history.progress().get("loads", [])):
        history.append(
            to_sample_history(*read_tables(spark, source, UP_SAMPLES, DOWN_SAMPLES)),
            {"loads": [*committed_loads, load]},
        )
    return history.read()


def thin_sample_history(
    spark: SparkSession, source: str, *, cutoff: TimeLike, days_per_step: int = 31
) -> DataFrame:
    """Downsample ``source/sample_history`` in place before ``cutoff``, keeping the peak sample per series and hour.

    Later days, undated rows and already downsampled days with no new rows are left unchanged. Each batch of
    ``days_per_step`` days commits atomically, so an interrupted run is safe to retry. Dropped rows are physically
    removed from the day's files. Row counts before and after are written to ``source/thinned_days`` (CSV) for each
    downsampled day. Returns the full history.
    """
    history, cutoff = _get_history_table(spark, source), as_date(cutoff)
    rows_before = history.progress().get("rows_before", {})
    for days in batched(
        sorted(day for day in history.unmerged_days() if day < cutoff), days_per_step
    ):
        rows_before = _count_rows_per_day(history, days) | rows_before
        history.compact(days, thin, {"rows_before": rows_before})

    # The counts are committed with the rows and cleared after the report, so a resumed run still reports every day.
    rows_after = _count_rows_per_day(
        history, list(map(date.fromisoformat, rows_before))
    )
    report = [
        (day, count_before, rows_after[day])
        for day, count_before in sorted(rows_before.items())
    ]
    schema = "sample_date string, rows_before bigint, rows_after bigint"
    write_csv(
        spark.createDataFrame(report, schema).coalesce(1), f"{source}/thinned_days"
    )
    history.note({"rows_before": {}})
    return history.read()
