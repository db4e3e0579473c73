"""Sample labelled documents for classifier training."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def sample_labelled_docs(
    docs: DataFrame, labels: DataFrame, label_col: str, max_ids: int
) -> DataFrame:
    """Sample up to ``max_ids`` labelled ids by hash and return their rows with a ``label`` column.

    Only the sampled ids are broadcast. Values of ``label_col`` other than 0 and 1 are ignored, as are ids with
    conflicting labels.
    """
    label = F.col(label_col).cast("int")
    valid_labels = labels.filter(
        F.col("doc_id").isNotNull() & F.col(label_col).isin(0, 1)
    )
    # Pre-filter by hash bucket so that only about max_ids rows need sorting.
    hash_bucket = F.pmod(
        F.xxhash64("doc_id"),
        F.lit(max(valid_labels.select("doc_id").distinct().count(), 1)),
    )
    consistent_label = F.when(F.min(label) == F.max(label), F.min(label))
    sampled_labels = (
        valid_labels.filter(hash_bucket < max_ids)
        .groupBy("doc_id")
        .agg(consistent_label.alias("label"))
        .dropna()
    )
    return docs.join(
        F.broadcast(sampled_labels.orderBy(hash_bucket, "doc_id").limit(max_ids)),
        "doc_id",
    )
