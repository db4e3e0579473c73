"""Helpers for Spark session setup, shared storage and concurrent actions."""

import tempfile
import threading
import uuid
from collections import Counter
from collections.abc import Callable, Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import ContextVar, copy_context
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"

# These settings affect only performance and housekeeping, not results.
SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

# Telemetry is 30 to 80 times larger in memory than on disk, far more than Spark's defaults assume.
_TASK_SIZE_SETTINGS = {
    "spark.sql.files.maxPartitionBytes": 2**22,
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": 2**23,
}
_STORED_BYTES_PER_PARTITION = 2**21
_SHUFFLE_PARTITIONS = "spark.sql.shuffle.partitions"

# Per-session count of active ``small_tasks`` contexts, and the original settings to restore.
_task_size_lock = threading.Lock()
_active_context_counts: Counter[SparkSession] = Counter()
_original_size_settings: dict[SparkSession, dict[str, str | None]] = {}

# The folder of the innermost active ``scratch_scope``.
_current_scratch_scope: ContextVar[str | None] = ContextVar(
    "scratch_scope", default=None
)


def build_session(settings: Mapping[str, str] | None = None) -> SparkSession:
    """Get or create a session. Set the master and cluster size through ``spark-submit`` or ``settings``."""
    return (
        SparkSession.builder.appName("hfc-analytics")
        .config(map={**SETTINGS, **(settings or {})})
        .getOrCreate()
    )


@contextmanager
def small_tasks(spark: SparkSession, stored_bytes: int) -> Iterator[None]:
    """Cap partition sizes and scale the shuffle partition count to ``stored_bytes`` of input to avoid spills.

    Applies to actions run inside the context. Contexts may overlap, and the last to exit restores the settings.
    """
    parse_bytes = spark._jvm.org.apache.spark.network.util.JavaUtils.byteStringAsBytes
    with _task_size_lock:
        overrides = {
            name: min(limit, parse_bytes(spark.conf.get(name)))
            for name, limit in _TASK_SIZE_SETTINGS.items()
        }
        num_partitions = int(spark.conf.get(_SHUFFLE_PARTITIONS))
        overrides[_SHUFFLE_PARTITIONS] = max(
            num_partitions, stored_bytes // _STORED_BYTES_PER_PARTITION
        )
        _original_size_settings.setdefault(
            spark, {name: spark.conf.get(name, None) for name in overrides}
        )
        for name, size in overrides.items():
            spark.conf.set(name, size)
        _active_context_counts[spark] += 1
    try:
        yield
    finally:
        with _task_size_lock:
            _active_context_counts[spark] -= 1
            if not _active_context_counts[spark]:
                del _active_context_counts[spark]
                for name, value in _original_size_settings.pop(spark).items():
                    if value is None:
                        spark.conf.unset(name)
                    else:
                        spark.conf.set(name, value)


def get_shared_folder(spark: SparkSession) -> str:
    """Return the folder shared by all executors. It must be configured unless Spark runs in local mode."""
    sc = spark.sparkContext
    folder = spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
    if not folder:
        if sc.master.partition("[")[0] != "local":
            raise RuntimeError(
                f"Set {SHARED_FOLDER_SETTING} to a folder that all executors can reach"
            )
        folder = tempfile.mkdtemp(prefix="hfc-analytics-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(folder)
    return folder.rstrip("/")


def new_shared_path(spark: SparkSession) -> str:
    """Return a unique path in the shared folder."""
    return f"{get_shared_folder(spark)}/run-{uuid.uuid4().hex}"


def create_scratch_folder(spark: SparkSession) -> str:
    """Create an empty folder in shared storage that is deleted when its ``scratch_scope`` or the application exits."""
    scope_folder = _current_scratch_scope.get()
    folder = (
        f"{scope_folder}/{uuid.uuid4().hex}" if scope_folder else new_shared_path(spark)
    )
    path = spark._jvm.org.apache.hadoop.fs.Path(folder)
    fs = path.getFileSystem(spark._jsc.hadoopConfiguration())
    fs.mkdirs(path)
    if not scope_folder:
        fs.deleteOnExit(path)
    return folder


@contextmanager
def _temporary_folder(spark: SparkSession) -> Iterator[str]:
    folder = create_scratch_folder(spark)
    try:
        yield folder
    finally:
        path = spark._jvm.org.apache.hadoop.fs.Path(folder)
        path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(path, True)


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """On exit, delete the scratch folders and tables created inside the context."""
    with _temporary_folder(spark) as folder:
        token = _current_scratch_scope.set(folder)
        try:
            yield
        finally:
            _current_scratch_scope.reset(token)


def resolve_output_folder(spark: SparkSession, output: str | None) -> str:
    """Return ``output`` if given, otherwise a new path in the shared folder."""
    return str(output).rstrip("/") if output else new_shared_path(spark)


def checkpoint(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``rows`` to the shared folder, so the data survives executor loss."""
    get_shared_folder(rows.sparkSession)
    return rows.checkpoint()


def materialize(rows: DataFrame) -> DataFrame:
    """Like ``checkpoint``, but write Parquet, which gives Spark accurate size statistics and column pruning.

    Iterative jobs need this. A checkpoint retains its plan's size estimate, and joins multiply those estimates on each
    iteration until computing them takes longer than the job. The table's folder comes from ``create_scratch_folder``.
    """
    return _write_table(rows, create_scratch_folder(rows.sparkSession))


def materialize_bucketed(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Like ``materialize``, but bucket the table so that grouping by ``keys`` needs no shuffle."""
    spark = rows.sparkSession
    table_name = f"scratch_{uuid.uuid4().hex}"
    num_buckets = spark.sparkContext.defaultParallelism
    writer = rows.repartition(num_buckets, *keys).write.bucketBy(
        num_buckets, list(keys)
    )
    writer.saveAsTable(
        table_name,
        "parquet",
        path=f"{create_scratch_folder(spark)}/rows",
        compression="zstd",
    )
    bucketed_df = spark.table(table_name)
    # Bucket metadata is only available through the catalog. The DataFrame keeps it after the drop, and the files remain.
    spark.sql(f"DROP TABLE {table_name}")
    return bucketed_df


def materialize_result(
    spark: SparkSession, compute: Callable[[], DataFrame]
) -> DataFrame:
    """Materialize the result of ``compute``, then delete its intermediate tables."""
    folder = create_scratch_folder(spark)
    with scratch_scope(spark):
        return _write_table(compute(), folder)


@contextmanager
def temporary_table(rows: DataFrame) -> Iterator[DataFrame]:
    """Like ``materialize``, but delete the table's folder on exit. The table must not be read afterwards."""
    with _temporary_folder(rows.sparkSession) as folder:
        yield _write_table(rows, folder)


def _write_table(rows: DataFrame, folder: str) -> DataFrame:
    path = f"{folder}/rows"
    rows.write.parquet(path, compression="zstd")
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run independent Spark actions concurrently and return their results in order.

    If any fail, the others still finish before the first exception is raised.
    """
    with ThreadPoolExecutor(max_workers=len(actions)) as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(action))
            for action in actions
        ]
        return [future.result() for future in futures]
