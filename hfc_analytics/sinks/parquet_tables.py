"""Plain Parquet tables that any engine can read, either unpartitioned or partitioned by day."""

import secrets
from collections.abc import Iterable, Iterator, Sequence
from contextlib import contextmanager
from datetime import date

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.types import StructType

from hfc_analytics.filesystem import FileSystemPath
from hfc_analytics.operators.joins import join_null_safe
from hfc_analytics.operators.time_slices import collect_distinct_days


def write_parquet(rows: DataFrame, path: str) -> DataFrame:
    """Overwrite the table at ``path`` with ``rows`` and return a DataFrame that reads it back."""
    rows.write.parquet(path, mode="overwrite")
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def _partitioned_writer(
    rows: DataFrame, folder_columns: Sequence[str], rebalance: bool = True
) -> DataFrameWriter:
    """Return a partitioned writer. Rebalancing gives small partitions one file and splits large ones across tasks."""
    return (
        rows.hint("rebalance", *folder_columns) if rebalance else rows
    ).write.partitionBy(*folder_columns)


def overwrite_partitions(
    rows: DataFrame,
    path: str,
    folder_columns: Sequence[str],
    partition_paths: Iterable[str],
    rebalance: bool = True,
) -> None:
    """Overwrite the partitions of ``path`` present in ``rows``, and truncate any ``partition_paths`` that get no rows.

    Spark stages the files and commits each partition only after all tasks have succeeded. Disable ``rebalance`` to
    avoid a shuffle if the rows are already partitioned by ``folder_columns``.
    """
    spark = rows.sparkSession
    files_before = {
        folder: FileSystemPath(spark, folder).names() for folder in partition_paths
    }
    writer = _partitioned_writer(rows, folder_columns, rebalance)
    writer.option("partitionOverwriteMode", "dynamic").parquet(path, mode="overwrite")
    for folder, files in files_before.items():
        # Every write generates new file names, so an unchanged listing means the partition received no rows.
        if not files:
            FileSystemPath(spark, folder).make_folder()
        elif files == FileSystemPath(spark, folder).names():
            write_parquet(rows.drop(*folder_columns).limit(0), folder)


@contextmanager
def staged(rows: DataFrame, path: str, folder_columns: Sequence[str]) -> Iterator[None]:
    """Write ``rows`` to a partitioned staging table at ``path``, and delete it when the block succeeds.

    The table is kept on failure, since it may be the only copy of the data.
    """
    _partitioned_writer(rows, folder_columns).option(
        "partitionOverwriteMode", "static"
    ).parquet(path, mode="overwrite")
    yield
    staging_path = rows.sparkSession._jvm.org.apache.hadoop.fs.Path(path)
    staging_path.getFileSystem(rows.sparkSession._jsc.hadoopConfiguration()).delete(
        staging_path, True
    )


class DayPartitionedTable:
    """A table with one ``<day_column>=<date>`` partition per day. Concurrent writers are not supported."""

    def __init__(
        self, spark: SparkSession, path: str, schema: StructType | str, day_column: str
    ) -> None:
        self._spark = spark
        self._path = path
        self._schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
        self._day_column = day_column

    def days(self) -> set[date]:
        """Return the dates of all existing partitions, including empty ones."""
        prefix = f"{self._day_column}="
        names = FileSystemPath(self._spark, self._path).names()
        return {
            date.fromisoformat(name.removeprefix(prefix))
            for name in names
            if name.startswith(prefix)
        }

    def read(self, days: Iterable[date] | None = None) -> DataFrame:
        """Read the partitions for ``days`` (all by default) without listing files in other partitions."""
        selected_days = self.days() if days is None else self.days().intersection(days)
        reader = self._spark.read.schema(self._schema)
        if selected_days:
            reader = reader.option("basePath", self._path)
        return reader.parquet(*map(self._folder, sorted(selected_days))).select(
            *self._schema.names
        )

    def replace_days(
        self, rows: DataFrame, days: Iterable[date], rebalance: bool = True
    ) -> None:
        """Overwrite the partitions present in ``rows``, and truncate any of ``days`` that get no rows."""
        partition_paths = map(self._folder, days)
        overwrite_partitions(
            rows.select(*self._schema.names),
            self._path,
            [self._day_column],
            partition_paths,
            rebalance,
        )

    def missing(
        self, rows: DataFrame, key_columns: Sequence[str] | None = None
    ) -> DataFrame:
        """Return the ``rows`` not yet in the table, matching on ``key_columns`` (all columns by default)."""
        if not self.days():
            return rows
        existing_df = self.read(collect_distinct_days(rows, self._day_column))
        return join_null_safe(
            rows, existing_df, key_columns or self._schema.names, "left_anti"
        )

    def append(self, rows: DataFrame) -> None:
        """Append ``rows`` to their day partitions."""
        writer = _partitioned_writer(
            rows.select(*self._schema.names), [self._day_column]
        )
        # Appends share a staging folder by default. A random attempt ID avoids committing files left by a killed job.
        isolated_writer = writer.option(
            "mapreduce.job.application.attempt.id", 1 + secrets.randbits(30)
        )
        isolated_writer.parquet(self._path, mode="append")

    def append_missing(
        self, rows: DataFrame, key_columns: Sequence[str] | None = None
    ) -> None:
        """Append the ``rows`` not yet in the table. Expects deduplicated input. Idempotent, even after a crash."""
        self.append(self.missing(rows, key_columns))

    def _folder(self, day: date) -> str:
        return f"{self._path}/{self._day_column}={day.isoformat()}"
