"""Source table readers. A source folder stores each table as ``<name>.parquet``, either a file or a directory."""

from contextlib import AbstractContextManager
from dataclasses import dataclass
from datetime import date, datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hfc_analytics.filesystem import FileSystemPath
from hfc_analytics.operators.time_slices import (
    filter_by_day_ranges,
    is_in_period,
    newest,
)
from hfc_analytics.periods import DayRange, Period
from hfc_analytics.schemas import SourceTable
from hfc_analytics.session import run_concurrently, small_tasks
from hfc_analytics.sources.database import Database, StoredTable
from hfc_analytics.sources.day_folders import DayPartitions
from hfc_analytics.sources.listings import list_files, modified_since
from hfc_analytics.sources.summaries import DatabaseSummaries


@dataclass(frozen=True)
class OverlaySource:
    """A source in which the configuration and topology tables in ``folder`` override those in ``base``."""

    base: str | Database
    folder: str


Source = str | Database | OverlaySource


def get_table_location(
    spark: SparkSession, source: Source, table: SourceTable
) -> str | Database:
    """Return a table's path, or the database that contains it."""
    if isinstance(source, OverlaySource):
        path = get_table_location(spark, source.folder, table)
        return (
            path
            if not table.is_dated and FileSystemPath(spark, path).exists()
            else get_table_location(spark, source.base, table)
        )
    return source if isinstance(source, Database) else f"{source}/{table.name}.parquet"


def get_database_summaries(
    spark: SparkSession, source: Source
) -> DatabaseSummaries | None:
    """Return database-side capacity summaries, or None unless the source is a database with aggregate pushdown."""
    base = source.base if isinstance(source, OverlaySource) else source
    return (
        DatabaseSummaries(spark, base)
        if isinstance(base, Database) and base.summarizes
        else None
    )


def read_table(
    spark: SparkSession,
    source: Source,
    table: SourceTable,
    period: Period | None = None,
) -> DataFrame:
    """Read a table's declared columns. Raises ``SchemaError`` if one is missing or of the wrong type.

    Sample tables are filtered to ``period``, with partition pruning if they are partitioned by day. Other tables
    ignore ``period``.
    """
    location = get_table_location(spark, source, table)
    period = period if "start_time" in table.columns else None
    if isinstance(location, Database):
        df = location.read(spark, table)
    elif partitions := DayPartitions.find(spark, location, table):
        df = partitions.read(period)
    else:
        df = table.conform(spark.read.parquet(location))
    return df.filter(is_in_period(period)) if period else df


def read_tables(
    spark: SparkSession,
    source: Source,
    *tables: SourceTable,
    period: Period | None = None,
) -> list[DataFrame]:
    """Read several tables, listing their files and validating their schemas concurrently before processing starts."""
    return run_concurrently(
        spark, *(partial(read_table, spark, source, table, period) for table in tables)
    )


def size_tasks_for_tables(
    spark: SparkSession, source: Source, *tables: SourceTable
) -> AbstractContextManager[None]:
    """Return a ``small_tasks`` context for a full scan of ``tables``, excluding database tables (size unknown)."""
    locations = (get_table_location(spark, source, table) for table in tables)
    return small_tasks(
        spark,
        sum(
            FileSystemPath(spark, loc).size()
            for loc in locations
            if isinstance(loc, str)
        ),
    )


def get_latest_time(
    spark: SparkSession, source: Source, table: SourceTable
) -> date | datetime | None:
    """Return a fact table's latest date or timestamp, or None if it has none.

    For a table partitioned by day, only the latest non-empty partition is read. For other daily tables, the most
    recently modified files give a lower bound, and Parquet statistics skip older data. Unpartitioned sample tables
    need a full scan of the time column.
    """
    location = get_table_location(spark, source, table)
    column = table.time_column
    if isinstance(location, Database):
        return StoredTable(spark, location, table).newest()
    if partitions := DayPartitions.find(spark, location, table):
        return next(
            filter(
                None, (newest(day_df, column) for day_df in partitions.newest_first())
            ),
            None,
        )
    raw_df = spark.read.parquet(location)
    if column == "ptime" and not FileSystemPath(spark, location).is_file():
        last_modified_ms = list_files(spark, location).agg(F.max("modified")).first()[0]
        lower_bound = newest(
            table.conform(raw_df.filter(modified_since(last_modified_ms))), column
        )
        return newest(
            filter_by_day_ranges(table.conform(raw_df), DayRange(lower_bound)), column
        )
    return newest(table.conform(raw_df), column)


def stream_table(
    spark: SparkSession,
    folder: str,
    table: SourceTable,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Stream a table's existing and incoming files with the declared schema, validating the existing files first."""
    path = f"{folder}/{table.name}.parquet"
    location = FileSystemPath(spark, path)
    if any(not name.startswith(("_", ".")) for name in location.names()):
        read_table(spark, folder, table)
    reader = spark.readStream.schema(table.ddl)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    # The file source requires a directory or a glob, so a single file is passed as a glob with one alternative.
    return reader.parquet(
        f"{folder}/{{{table.name}.parquet}}" if location.is_file() else path
    ).select(*table.columns)
