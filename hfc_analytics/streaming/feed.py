"""Streaming downstream feed. Unlike the polling feed, it neither drops late samples nor duplicates resent ones."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession

from hfc_analytics.functions.values import finite_or_null, all_not_null
from hfc_analytics.operators.documents import DOWNSTREAM_LAYOUT, downstream_documents
from hfc_analytics.operators.utilization import UTILIZATION_COLUMN
from hfc_analytics.schemas import DOWN_SAMPLES
from hfc_analytics.session import resolve_output_folder
from hfc_analytics.sinks.bulk_files import bulk_actions
from hfc_analytics.sinks.receivers import BulkSender, Destination
from hfc_analytics.sinks.search_index import deliver
from hfc_analytics.sources.tables import stream_table
from hfc_analytics.streaming.distinct import DEDUP_WINDOW_HOURS, DeduplicatedTable
from hfc_analytics.streaming.runner import DEFAULT_STREAM_OPTIONS, StreamOptions

_PUBLISHED_SCHEMA = (
    f"doc_timestamp string, g_dsg string, {DOWN_SAMPLES.ddl}, sample_date date"
)


def _read_sample_stream(
    spark: SparkSession, source: str, pace: StreamOptions
) -> DataFrame:
    """Stream the samples that have a timestamp, normalizing NaN and infinities to null for deduplication."""
    samples = stream_table(spark, source, DOWN_SAMPLES, pace.files_per_batch).filter(
        all_not_null("start_time")
    )
    return samples.withColumn(UTILIZATION_COLUMN, finite_or_null(UTILIZATION_COLUMN))


def downstream_feed_stream(
    spark: SparkSession,
    source: str,
    *,
    output: str | None = None,
    pace: StreamOptions = DEFAULT_STREAM_OPTIONS,
    index: str = DOWNSTREAM_LAYOUT.default_index,
    receiver: Destination | None = None,
    memory_hours: float = DEDUP_WINDOW_HOURS,
) -> DataFrame:
    """Publish each distinct downstream sample exactly once, however late it is or however often it is resent.

    Documents are appended to ``output/downstream_feed/documents`` along with their source samples. Samples that
    arrived in the last ``memory_hours`` are kept in Spark's state store, so a batch reads earlier documents only for
    days with output older than that. Given a ``receiver``, new documents are first sent to ``index`` with ids, which
    makes batch replays idempotent there too. Returns all published documents.
    """
    folder = f"{resolve_output_folder(spark, output)}/downstream_feed"
    published = DeduplicatedTable(
        spark, f"{folder}/documents", _PUBLISHED_SCHEMA, "sample_date"
    )

    def send_documents(new_df: DataFrame, _: int) -> None:
        if receiver is not None:
            deliver(
                bulk_actions(new_df, DOWNSTREAM_LAYOUT, index, with_ids=True),
                BulkSender.to(receiver),
                folder,
            )

    samples = _read_sample_stream(spark, source, pace)
    published.fill(
        samples,
        downstream_documents,
        send_documents,
        folder,
        pace,
        timedelta(hours=memory_hours),
    )
    return published.read().select(*DOWNSTREAM_LAYOUT.fields.values())
