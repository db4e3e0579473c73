"""Downstream utilization feed jobs: 15-minute polling, full-history export and delivery, and index repair."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hfc_analytics.functions.values import all_not_null
from hfc_analytics.operators import feed_lines, index_repair
from hfc_analytics.operators.documents import (
    DOWNSTREAM_LAYOUT,
    downstream_documents,
    parse_downstream_actions,
)
from hfc_analytics.periods import Period
from hfc_analytics.rules import POLL_WINDOW
from hfc_analytics.schemas import DOWN_SAMPLES, FEED_LINES
from hfc_analytics.session import checkpoint, resolve_output_folder
from hfc_analytics.sinks.bulk_files import (
    bulk_actions,
    read_bulk_files,
    write_bulk_files,
)
from hfc_analytics.sinks.csv_files import write_csv
from hfc_analytics.sinks.parquet_tables import write_parquet
from hfc_analytics.sinks.receivers import BulkSender, Destination
from hfc_analytics.sinks.search_index import deliver, publish
from hfc_analytics.sources.tables import Source, get_latest_time, read_table


def downstream_feed_poll(
    spark: SparkSession,
    source: Source,
    *,
    output: str | None = None,
    index: str = DOWNSTREAM_LAYOUT.default_index,
    receiver: Destination | None = None,
    document_ids: bool = False,
) -> DataFrame:
    """Publish one document per stored downstream row in the 14-minute window ending at the latest sample.

    The ``bulk`` files for ``index`` are written under ``output/<latest time>`` and sent to ``receiver``, if given.
    With ``document_ids``, a window resent because the source has stalled overwrites its existing documents. Nothing
    is written for an empty table, and any error fails the poll. Returns the documents.
    """
    end = get_latest_time(spark, source, DOWN_SAMPLES)
    samples = read_table(
        spark, source, DOWN_SAMPLES, end and Period(end - POLL_WINDOW, end)
    )
    documents = checkpoint(
        downstream_documents(samples.filter(all_not_null("start_time")))
    )
    if end is not None:
        folder = f"{resolve_output_folder(spark, output)}/{end:%Y-%m-%dT%H%M%S}"
        publish(
            bulk_actions(documents, DOWNSTREAM_LAYOUT, index, with_ids=document_ids),
            folder,
            receiver,
        )
    return documents.select(*DOWNSTREAM_LAYOUT.fields.values())


def _read_history_documents(spark: SparkSession, source: Source) -> DataFrame:
    """Return the document and sample date for every downstream sample with a non-null ``start_time``."""
    return downstream_documents(
        read_table(spark, source, DOWN_SAMPLES).filter(all_not_null("start_time"))
    )


def bulk_action_export(
    spark: SparkSession,
    source: Source,
    *,
    output: str | None = None,
    index: str = DOWNSTREAM_LAYOUT.default_index,
) -> DataFrame:
    """Export the full downstream history to ``output/bulk_export`` as bulk files for rebuilding ``index``.

    A rerun overwrites the export. Returns the documents read back from the files.
    """
    path = f"{resolve_output_folder(spark, output)}/bulk_export"
    write_bulk_files(
        bulk_actions(_read_history_documents(spark, source), DOWNSTREAM_LAYOUT, index),
        path,
    )
    return parse_downstream_actions(read_bulk_files(spark, path))


def bulk_delivery(
    spark: SparkSession,
    source: Source,
    *,
    receiver: Destination,
    index: str = DOWNSTREAM_LAYOUT.default_index,
    output: str | None = None,
    request_size: int | None = None,
    max_request_bytes: int | None = None,
    timeout: float | None = None,
    busy_retries: int | None = None,
    document_ids: bool = False,
    fail_on_rejection: bool = False,
) -> DataFrame:
    """Send the full downstream history to a search index and return delivery counts per sample date.

    By default, a request holds up to 500 documents, with no byte limit and a 60-second timeout. A failed request is
    retried once before the run fails. When a busy index refuses documents, only those are retried, up to
    ``busy_retries`` times (none by default). Rejected documents are written with their errors to
    ``output/rejected_documents``. With ``document_ids``, resending overwrites documents instead of duplicating them.
    """
    history = _read_history_documents(spark, source)
    actions = bulk_actions(
        history, DOWNSTREAM_LAYOUT, index, with_ids=document_ids, keep=["sample_date"]
    )
    request_limits = {
        "request_size": request_size,
        "max_request_bytes": max_request_bytes,
    }
    sender = BulkSender.to(
        receiver, timeout=timeout, busy_retries=busy_retries, **request_limits
    )
    results = deliver(
        actions,
        sender,
        resolve_output_folder(spark, output),
        fail_on_rejection=fail_on_rejection,
    )
    return results.groupBy("sample_date").agg(
        F.count("*").alias("documents"),
        F.count_if(F.col("error").isNull()).alias("accepted"),
        F.count("error").alias("rejected"),
        F.max("request_size").alias("largest_request"),
    )


def repair_feed_index(
    spark: SparkSession,
    source: Source,
    *,
    documents: DataFrame | str,
    index: str,
    output: str | None = None,
) -> DataFrame:
    """Find missing, stale and duplicate documents in ``index`` caused by polling, and write bulk actions to fix them.

    ``documents`` is a DataFrame or Parquet folder of the indexed documents, each with its ``doc_id`` and the five
    sample fields. The source of truth is the latest version of each sample in the feed lines. Documents for other
    samples, or without a MAC domain, are ignored. Writes the ``bulk`` files, ``problems`` and ``problem_counts``
    (CSV) under ``output/index_repair``. Returns the discrepancies.
    """
    folder = f"{resolve_output_folder(spark, output)}/index_repair"
    indexed = (
        documents if isinstance(documents, DataFrame) else spark.read.parquet(documents)
    )
    indexed = index_repair.INDEXED_DOCUMENTS.conform(indexed)
    expected = feed_lines.get_latest_versions(
        feed_lines.extract_sample_versions(read_table(spark, source, FEED_LINES))
    )
    discrepancies = write_parquet(
        index_repair.find_discrepancies(expected, indexed), f"{folder}/problems"
    )
    write_bulk_files(
        index_repair.build_repair_actions(discrepancies, indexed, index),
        f"{folder}/bulk",
    )
    write_csv(
        discrepancies.groupBy("problem").agg(F.count("*").alias("samples")),
        f"{folder}/problem_counts",
    )
    return discrepancies.drop("kept_id")
