"""Helpers for configuring and running ``foreachBatch`` streaming queries."""

import threading
from collections.abc import Callable, Iterator, Mapping
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

# Unless the session overrides these, keep state off-heap in RocksDB and checkpoint only each batch's changes.
_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.noDataMicroBatches.enabled": "false",
}
_SHUFFLE_PARTITIONS = "spark.sql.shuffle.partitions"
_query_start_lock = threading.Lock()


@dataclass(frozen=True)
class StreamOptions:
    """Trigger, batch size and state partitioning options for a stream.

    By default the stream processes the available files and stops, which suits scheduled runs. With ``poll_seconds`` it
    polls for new files until it is stopped. ``files_per_batch`` limits the size of a batch.

    ``state_partitions`` is fixed permanently on a stateful stream's first run. Every batch commits each partition, so
    the default is one per core, or the session's shuffle partition count when dynamic allocation is enabled.
    """

    poll_seconds: float | None = None
    files_per_batch: int | None = None
    state_partitions: int | None = None


DEFAULT_STREAM_OPTIONS = StreamOptions()


def get_state_settings(spark: SparkSession, options: StreamOptions) -> dict[str, str]:
    """Return the session config overrides for a stateful stream."""
    settings = {
        name: value
        for name, value in _STATE_SETTINGS.items()
        if spark.conf.get(name, None) is None
    }
    dynamic_allocation = (
        spark.conf.get("spark.dynamicAllocation.enabled", "false").lower() == "true"
    )
    default_partitions = (
        spark.conf.get(_SHUFFLE_PARTITIONS)
        if dynamic_allocation
        else spark.sparkContext.defaultParallelism
    )
    return {
        **settings,
        _SHUFFLE_PARTITIONS: str(options.state_partitions or default_partitions),
    }


def run_stream(
    stream: DataFrame,
    process_batch: Callable[[DataFrame, int], None],
    folder: str,
    options: StreamOptions,
    settings: Mapping[str, str] | None = None,
) -> None:
    """Call ``process_batch`` with each micro-batch and its ID, storing the checkpoint under ``folder``.

    ``settings`` apply to this stream only.
    """
    writer = stream.writeStream.foreachBatch(process_batch).option(
        "checkpointLocation", f"{folder}/progress"
    )
    if options.poll_seconds is None:
        writer = writer.trigger(availableNow=True)
    else:
        writer = writer.trigger(processingTime=f"{options.poll_seconds} seconds")
    with _override_session_settings(stream.sparkSession, settings or {}):
        query = writer.start()
    try:
        query.awaitTermination()
    finally:
        query.stop()


@contextmanager
def _override_session_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily override session settings. A query copies them at startup, so they can be restored once it starts."""
    with _query_start_lock:
        original_settings = {name: spark.conf.get(name, None) for name in settings}
        try:
            for name, value in settings.items():
                spark.conf.set(name, value)
            yield
        finally:
            for name, value in original_settings.items():
                if value is None:
                    spark.conf.unset(name)
                else:
                    spark.conf.set(name, value)
