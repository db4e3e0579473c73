"""Streaming deduplication with bounded state, however late the duplicates arrive.

Spark's state store retains the last few days of rows. The watermark uses arrival time rather than event time, so no
row is ever dropped as late. Rows evicted from the state remain in the output, which is partitioned by day and batch.
New rows are checked against the output only if their day has partitions with expired state, and only against those.
"""

from collections.abc import Callable, Iterable
from datetime import date, timedelta
from math import ceil

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hfc_analytics.filesystem import VersionedJsonStore, FileSystemPath
from hfc_analytics.functions.clock import to_calendar_date
from hfc_analytics.operators.joins import join_null_safe
from hfc_analytics.sinks.parquet_tables import overwrite_partitions
from hfc_analytics.streaming.runner import StreamOptions, run_stream, get_state_settings

# Samples arrive up to three days late, so with this retention a batch rarely reads earlier output.
DEDUP_WINDOW_HOURS = 96.0

# Each write task sorts its rows by day, so a batch with more rows per task than this is repartitioned.
ROWS_PER_WRITER = 500_000

_ARRIVAL_COLUMN = "arrived"
_MILLISECOND = timedelta(milliseconds=1)
# Spark retains a row for twice the watermark delay. The margin above 0.5 allows for the clock being set back.
_WATERMARK_DELAY_FRACTION = 0.6


def with_sample_date(samples: DataFrame) -> DataFrame:
    """Add the ``sample_date`` partition column."""
    return samples.withColumn("sample_date", to_calendar_date("start_time"))


class DeduplicatedTable:
    """A table of a stream's distinct rows, partitioned as ``path/<day_column>=<date>/arrived=<milliseconds>``."""

    def __init__(
        self, spark: SparkSession, path: str, schema: str, day_column: str
    ) -> None:
        self._spark = spark
        self._path = path
        self._schema = schema
        self._day_column = day_column

    def read(self) -> DataFrame:
        """Read all rows written so far."""
        return self._open(
            [self._path] if FileSystemPath(self._spark, self._path).exists() else []
        )

    def read_before(self, days: Iterable[date], arrival_ms: int) -> DataFrame:
        """Read the rows for ``days`` that arrived before ``arrival_ms``. The result is stable across batch replays."""
        return self._open(self._arrived_before(days, arrival_ms))

    def fill(
        self,
        stream: DataFrame,
        transform: Callable[[DataFrame], DataFrame],
        on_new_rows: Callable[[DataFrame, int], object],
        folder: str,
        options: StreamOptions,
        retention: timedelta,
    ) -> None:
        """Deduplicate the stream into this table, with its checkpoint in ``folder`` and at least ``retention`` of state.

        ``transform`` adds the table's remaining columns to new rows. ``on_new_rows`` is called with those rows and the
        batch's arrival time before they are written. After a crash it may be called again with the same rows and time.
        """
        delay = f"{max(retention * _WATERMARK_DELAY_FRACTION // _MILLISECOND, 1)} milliseconds"
        # The state store compares keys bitwise, so add zero to normalize -0.0 to 0.0.
        normalized = stream.withColumns(
            {
                name: F.col(name) + 0.0
                for name, dtype in stream.dtypes
                if dtype == "double"
            }
        )
        watermarked = normalized.withColumn(
            _ARRIVAL_COLUMN, F.current_timestamp()
        ).withWatermark(_ARRIVAL_COLUMN, delay)
        # Stored inside the checkpoint, so if the state is ever lost, all earlier output is treated as expired.
        state_start = VersionedJsonStore(self._spark, f"{folder}/progress/began")

        def process_batch(batch_df: DataFrame, _: int) -> None:
            new_df = transform(batch_df.persist())
            try:
                counts_by_day = dict(new_df.groupBy(self._day_column).count().collect())
                if not counts_by_day:
                    return
                arrival_ms = batch_df.select(F.unix_millis(_ARRIVAL_COLUMN)).first()[0]
                if state_start.last(None) is None:
                    state_start.add(arrival_ms)
                if expired_paths := self._arrived_before(
                    counts_by_day,
                    max(
                        arrival_ms - retention // _MILLISECOND,
                        state_start.last(arrival_ms),
                    ),
                ):
                    new_df = join_null_safe(
                        new_df, self._open(expired_paths), stream.columns, "left_anti"
                    )
                on_new_rows(new_df.drop(_ARRIVAL_COLUMN), arrival_ms)
                self.add(new_df, arrival_ms, sum(counts_by_day.values()))
            finally:
                batch_df.unpersist()

        deduplicated = watermarked.dropDuplicatesWithinWatermark(stream.columns)
        run_stream(
            deduplicated,
            process_batch,
            folder,
            options,
            get_state_settings(self._spark, options),
        )

    def add(self, df: DataFrame, arrival_ms: int, max_rows: int = 0) -> None:
        """Write one batch idempotently. A replayed batch has the same arrival time, so it overwrites its partitions.

        Adaptive query execution does not apply to stateful streams, so a large batch is repartitioned based on
        ``max_rows``, an upper bound on its row count.
        """
        is_small = (
            max_rows <= ROWS_PER_WRITER * self._spark.sparkContext.defaultParallelism
        )
        if not is_small:
            df = df.repartitionByRange(
                ceil(max_rows / ROWS_PER_WRITER), self._day_column, *df.columns
            )
        output_df = df.withColumn(_ARRIVAL_COLUMN, F.lit(arrival_ms))
        overwrite_partitions(
            output_df,
            self._path,
            [self._day_column, _ARRIVAL_COLUMN],
            [],
            rebalance=is_small,
        )

    def _arrived_before(self, days: Iterable[date], cutoff_ms: int) -> list[str]:
        day_paths = (f"{self._path}/{self._day_column}={day}" for day in days)
        return [
            f"{day_path}/{name}"
            for day_path in day_paths
            for name in FileSystemPath(self._spark, day_path).names()
            if name.startswith(f"{_ARRIVAL_COLUMN}=")
            and int(name.partition("=")[2]) < cutoff_ms
        ]

    def _open(self, paths: list[str]) -> DataFrame:
        reader = self._spark.read.schema(self._schema)
        return (
            (reader.option("basePath", self._path) if paths else reader)
            .parquet(*paths)
            .drop(_ARRIVAL_COLUMN)
        )
