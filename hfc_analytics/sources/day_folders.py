"""Fact tables partitioned by day: ``ptime=<date>``, or ``sample_date=<date of start_time>`` for samples.

Spark cannot skip data using a ``timestamp_ntz`` filter, and doesn't know that ``sample_date`` is derived from that
timestamp. This module prunes partitions explicitly, so those of other days are neither read nor listed.
"""

import re
from collections.abc import Iterable, Iterator, Mapping
from dataclasses import dataclass
from datetime import date
from typing import Self

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from hfc_analytics.filesystem import FileSystemPath
from hfc_analytics.periods import Period
from hfc_analytics.schemas import SourceTable

_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"


@dataclass(frozen=True)
class DayPartitions:
    """The day partitions of the table at ``path``. ``names`` maps each partition folder name to its date."""

    spark: SparkSession
    table: SourceTable
    path: str
    names: Mapping[str, date]

    @classmethod
    def find(cls, spark: SparkSession, path: str, table: SourceTable) -> Self | None:
        """Discover the day partitions, or return None for any other layout. An empty folder is an empty table."""
        if not (table.is_dated and FileSystemPath(spark, path).exists()):
            return None
        pattern = re.compile(
            rf"{table.day_column}=(?:(\d{{4}}-\d\d-\d\d)|{_NULL_PARTITION})",
            re.IGNORECASE,
        )
        partition_dates = {}
        for name in FileSystemPath(spark, path).each_name():
            if (match := pattern.fullmatch(name)) and match[1]:
                partition_dates[name] = date.fromisoformat(match[1])
            elif not match and not name.startswith(("_", ".")):
                return None
        return cls(spark, table, path, partition_dates)

    def read(self, period: Period | None = None) -> DataFrame:
        """Read the partitions that overlap ``period``, or the whole table by default."""
        if period is None:
            return self._open([self.path])
        return self._read(
            name
            for name, day in self.names.items()
            if period.start.date() <= day <= period.end.date()
        )

    def newest_first(self) -> Iterator[DataFrame]:
        """Yield the latest day's partition, then exponentially larger batches of earlier days."""
        days = sorted(set(self.names.values()))
        batch_size = 1
        while days:
            days, batch_days, batch_size = (
                days[:-batch_size],
                days[-batch_size:],
                4 * batch_size,
            )
            yield self._read(
                name for name, day in self.names.items() if day in batch_days
            )

    def _read(self, partition_names: Iterable[str]) -> DataFrame:
        return self._open([f"{self.path}/{name}" for name in partition_names])

    def _open(self, paths: list[str]) -> DataFrame:
        try:
            return self.table.conform(
                self.spark.read.option("basePath", self.path).parquet(*paths)
            )
        except AnalysisException as error:
            # Empty partitions have no files to infer the schema from.
            if error.getCondition() != "UNABLE_TO_INFER_SCHEMA":
                raise
            return self.spark.read.schema(self.table.ddl).parquet()
