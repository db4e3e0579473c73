"""Row numbering and top-N selection for groups that are too large for one task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hfc_analytics.operators.joins import join_null_safe
from hfc_analytics.session import checkpoint

_TOP_N_BUCKETS = 256


def add_row_number(
    df: DataFrame,
    group_keys: Sequence[str],
    order_by: Sequence[Column | str],
    output_column: str,
) -> DataFrame:
    """Add ``output_column``, the 1-based row number within each group in the given order.

    ``row_number`` would sort a whole group in one task. Instead, the rows are range-partitioned, sorted and numbered
    within each partition. The window only runs over the per-partition row counts, to compute each partition's offset.
    """
    # Range partition boundaries are sampled, so checkpoint to keep them stable across both reads.
    sorted_df = checkpoint(
        df.orderBy(*group_keys, *order_by).withColumns(
            {
                "sort_slice": F.spark_partition_id(),
                "sort_position": F.monotonically_increasing_id(),
            }
        )
    )
    partition_keys = [*group_keys, "sort_slice"]
    partition_stats = sorted_df.groupBy(*partition_keys).agg(
        F.count("*").alias("piece_rows"), F.max("sort_position").alias("piece_end")
    )
    cumulative_count = F.sum("piece_rows").over(
        Window.partitionBy(*group_keys).orderBy("sort_slice")
    )
    offsets = partition_stats.select(
        *partition_keys, (cumulative_count - F.col("piece_end")).alias("sort_shift")
    )
    row_number = F.col("sort_position") + F.col("sort_shift")
    return join_null_safe(sorted_df, offsets, partition_keys).select(
        *df.columns, row_number.alias(output_column)
    )


def top_n_per_group(
    df: DataFrame, group_keys: Sequence[str], order_by: Sequence[Column | str], n: int
) -> DataFrame:
    """Return the first ``n`` rows of each group in the given order, with a 1-based ``rank``.

    Each task shuffles only its local top N per group. These are ranked within buckets first, so the task that does a
    group's final ranking receives a bounded number of rows regardless of the number of tasks.
    """

    def select_top_n(candidates: DataFrame, keys: Sequence[str]) -> DataFrame:
        rank = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
        return candidates.withColumn("rank", rank).filter(F.col("rank") <= n)

    bucketed_df = df.withColumn("heat", F.spark_partition_id() % _TOP_N_BUCKETS)
    return select_top_n(
        select_top_n(bucketed_df, [*group_keys, "heat"]).drop("heat", "rank"),
        group_keys,
    )
