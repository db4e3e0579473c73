"""Reconcile the downstream search index with the source samples and build bulk actions to repair it.

Each indexed document contains its ``doc_id`` and the five sample fields.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hfc_analytics.functions.values import all_not_null
from hfc_analytics.operators.documents import DOWNSTREAM_LAYOUT, downstream_documents
from hfc_analytics.operators.feed_lines import SAMPLE_KEY
from hfc_analytics.operators.joins import join_skewed_lookup
from hfc_analytics.schemas import DOWN_SAMPLES, SourceTable
from hfc_analytics.sinks.bulk_files import bulk_actions, delete_actions, document_id

INDEXED_DOCUMENTS = SourceTable(
    "indexed_documents", f"doc_id string, {DOWN_SAMPLES.ddl}"
)

_VALUE_COLUMNS = ("hub_id", "scqam_utilization")


def find_discrepancies(samples: DataFrame, documents: DataFrame) -> DataFrame:
    """Return the source samples that are not indexed exactly once with the correct values.

    ``problem`` is ``missing`` if ``copies`` is 0, ``stale`` if ``right_copies`` is 0, and ``surplus`` otherwise.
    ``kept_id`` identifies the matching document to retain. Duplicate documents are pre-aggregated before the shuffle.
    """
    versions = documents.groupBy(*SAMPLE_KEY, _value_struct().alias("indexed"))
    versions = versions.agg(
        F.count("*").alias("copies"), F.min("doc_id").alias("doc_id")
    )
    expected = samples.select(*SAMPLE_KEY, *_VALUE_COLUMNS)
    values_match = F.col("indexed") == _value_struct()
    document_counts = (
        join_skewed_lookup(expected, versions, SAMPLE_KEY, "left")
        .groupBy(*expected.columns)
        .agg(
            F.coalesce(F.sum("copies"), F.lit(0)).alias("copies"),
            F.sum(F.when(values_match, F.col("copies")).otherwise(0)).alias(
                "right_copies"
            ),
            F.min(F.when(values_match, F.col("doc_id"))).alias("kept_id"),
        )
    )
    copies = F.col("copies")
    problem = (
        F.when(copies == 0, "missing")
        .when(F.col("right_copies") == 0, "stale")
        .when(copies > 1, "surplus")
    )
    return document_counts.withColumn("problem", problem).filter(
        all_not_null("problem")
    )


def build_repair_actions(
    discrepancies: DataFrame, documents: DataFrame, index: str
) -> DataFrame:
    """Build order-independent bulk actions that delete stale and duplicate documents and index the missing ones."""
    missing_docs = downstream_documents(
        discrepancies.filter(F.col("right_copies") == 0)
    )
    # A stale document with the same ID as its replacement is overwritten, so it must not also be deleted.
    retained_ids = discrepancies.select(
        *SAMPLE_KEY,
        F.coalesce("kept_id", document_id(DOWNSTREAM_LAYOUT)).alias("kept_id"),
    )
    docs_to_delete = join_skewed_lookup(documents, retained_ids, SAMPLE_KEY).filter(
        F.col("doc_id") != F.col("kept_id")
    )
    index_actions = bulk_actions(missing_docs, DOWNSTREAM_LAYOUT, index, with_ids=True)
    return index_actions.union(delete_actions(docs_to_delete, "doc_id", index))


def _value_struct() -> Column:
    return F.struct(*_VALUE_COLUMNS)
