"""Exact quantiles for groups of any size."""

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hfc_analytics.functions.values import all_not_null
from hfc_analytics.operators.joins import join_null_safe
from hfc_analytics.operators.ranking import add_row_number
from hfc_analytics.session import checkpoint

QuantileSpecs = Mapping[str, tuple[str, float]]


def exact_quantiles(
    df: DataFrame,
    keys: Sequence[str],
    specs: QuantileSpecs,
    max_group_rows: int = 500_000,
) -> DataFrame:
    """Return one row per group with the quantiles in ``specs``, which maps output names to (column, fraction).

    Quantiles ignore nulls and interpolate linearly. Spark's ``percentile`` holds a group's values in one task's
    memory, so it is only used for groups of up to ``max_group_rows``. Larger groups use a distributed sort. ``df``
    is read more than once.
    """
    percentile_exprs = [
        F.percentile(column, fraction).alias(name)
        for name, (column, fraction) in specs.items()
    ]
    large_group_keys = checkpoint(
        df.groupBy(*keys).count().filter(F.col("count") > max_group_rows).select(*keys)
    )
    if large_group_keys.isEmpty():
        return df.groupBy(*keys).agg(*percentile_exprs)

    large_group_rows = join_null_safe(df, large_group_keys, keys, "left_semi")
    columns = dict.fromkeys(column for column, _ in specs.values())
    column_quantiles = (
        _quantiles_by_sorting(large_group_rows, keys, column, specs)
        for column in columns
    )
    large_group_quantiles = reduce(
        lambda left, right: join_null_safe(left, right, keys, "left"),
        column_quantiles,
        large_group_keys,
    )
    return (
        join_null_safe(df, large_group_keys, keys, "left_anti")
        .groupBy(*keys)
        .agg(*percentile_exprs)
        .unionByName(large_group_quantiles)
    )


def _quantiles_by_sorting(
    df: DataFrame, keys: Sequence[str], column: str, specs: QuantileSpecs
) -> DataFrame:
    """Compute the requested quantiles of one column from the sorted positions of its values."""
    # Break ties with a full-row hash so the sort can split many equal values across partitions.
    values = df.filter(all_not_null(column)).select(
        *keys, column, F.hash(*df.columns).alias("tie_break")
    )
    numbered = add_row_number(values, keys, [column, "tie_break"], "position")
    group_sizes = numbered.groupBy(*keys).agg(F.count("*").alias("size"))

    def interpolate_quantile(fraction: float) -> Column:
        fractional_index = fraction * (F.col("size") - 1)
        lower_index = F.floor(fractional_index)
        upper_index = F.ceil(fractional_index)
        lower_value, upper_value = (
            F.max(F.when(F.col("position") == index + 1, F.col(column)))
            for index in (lower_index, upper_index)
        )
        return F.when(lower_value == upper_value, lower_value).otherwise(
            (upper_index - fractional_index) * lower_value
            + (fractional_index - lower_index) * upper_value
        )

    quantile_exprs = [
        interpolate_quantile(fraction).alias(name)
        for name, (source_column, fraction) in specs.items()
        if source_column == column
    ]
    return (
        join_null_safe(numbered, group_sizes, keys)
        .groupBy(*keys, "size")
        .agg(*quantile_exprs)
        .drop("size")
    )
