"""Runs of consecutive days or hours (gaps and islands)."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def label_runs(df: DataFrame, keys: Sequence[str], time_index: Column) -> DataFrame:
    """Add ``run``, an ID shared by rows with the same key and consecutive integer ``time_index`` values.

    ``df`` must have at most one row per key and time index, so the time span bounds the size of each window partition.
    """
    return df.withColumn(
        "run",
        time_index - F.row_number().over(Window.partitionBy(*keys).orderBy(time_index)),
    )


def summarize_runs(
    df: DataFrame, keys: Sequence[str], time_index: Column, *aggregates: Column
) -> DataFrame:
    """Compute the given aggregates for each key and maximal run of consecutive ``time_index`` values."""
    return (
        label_runs(df, keys, time_index)
        .groupBy(*keys, "run")
        .agg(*aggregates)
        .drop("run")
    )


def summarize_day_runs(
    df: DataFrame, keys: Sequence[str], *aggregates: Column
) -> DataFrame:
    """Summarize runs of consecutive ``ptime`` dates, adding each run's ``first_day``, ``last_day`` and ``days``."""
    date_aggregates = [
        F.min("ptime").alias("first_day"),
        F.max("ptime").alias("last_day"),
        F.count("*").alias("days"),
    ]
    return summarize_runs(df, keys, F.unix_date("ptime"), *date_aggregates, *aggregates)
