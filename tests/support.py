"""Helpers for building small source folders and for comparing results."""

import csv
import importlib.util
import inspect
import json
import math
import os
import re
import uuid
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from datetime import date, datetime
from itertools import count
from pathlib import Path
from unittest.mock import patch

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession

from hfc_analytics.catalog import JOBS
from hfc_analytics.schemas import DATABASE_TABLES, FEED_LINES, READINGS, SourceTable

ALL_TABLES = (*DATABASE_TABLES, FEED_LINES)
NAN, INF = math.nan, math.inf

_ARROW_TYPES = {
    "string": pa.string(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
}
_SPARK_TYPES = {"VARCHAR": "string", "TIMESTAMP": "timestamp_ntz"}


def get_sample_network_path(scale: str) -> str:
    """Return the path of the generated network dataset for a scale factor such as ``sf0.01``."""
    return str(Path(os.environ["TEST_DATA_DIR"]) / scale)


def jan(day: int, time: str | None = None) -> date | datetime:
    """Return a date in January 2024, or a datetime if ``time`` is given."""
    return (
        date(2024, 1, day)
        if time is None
        else datetime.fromisoformat(f"2024-01-{day:02d} {time}")
    )


def make_reading(cm_mac: str | None, **values: object) -> tuple:
    """Build a healthy reading for 30 January on channel ``us1`` of CMTS ``c``, with ``values`` as overrides."""
    defaults = (
        jan(30),
        "path",
        "c",
        "m",
        cm_mac,
        "us1",
        0.0,
        0.0,
        35.0,
        44.0,
        "none(0)",
    )
    return tuple((dict(zip(READINGS.columns, defaults, strict=True)) | values).values())


def _to_arrow_table(table: SourceTable, rows: Iterable[Sequence]) -> pa.Table:
    schema = pa.schema(
        {name: _ARROW_TYPES[dtype] for name, dtype in table.columns.items()}
    )
    return pa.Table.from_pylist(
        [dict(zip(schema.names, row, strict=True)) for row in rows], schema
    )


def create_df(
    spark: SparkSession, schema: SourceTable | str, rows: Iterable[Sequence]
) -> DataFrame:
    """Create a DataFrame using the schema of a source table or a DDL string."""
    table = SourceTable("", schema) if isinstance(schema, str) else schema
    return spark.createDataFrame(_to_arrow_table(table, rows), table.ddl)


def append_rows(
    folder: Path | str, table: SourceTable, rows: Iterable[Sequence]
) -> None:
    """Append rows to a table in a source folder as a new Parquet file."""
    table_folder = Path(folder) / f"{table.name}.parquet"
    table_folder.mkdir(parents=True, exist_ok=True)
    name = f"part-{len(os.listdir(table_folder)):03d}.parquet"
    # Write to a hidden file and rename it so a running stream never reads a partial file.
    pq.write_table(_to_arrow_table(table, rows), table_folder / f"_{name}")
    (table_folder / f"_{name}").rename(table_folder / name)


def make_source(
    folder: Path, rows_by_table: Mapping[SourceTable, Iterable[Sequence]]
) -> str:
    """Create a source folder with the given rows and return its path. All other tables are empty."""
    for table in ALL_TABLES:
        append_rows(folder, table, rows_by_table.get(table, ()))
    return str(folder)


def read_csv_records(folder: Path) -> list[dict[str, str]]:
    """Read the records of a CSV dataset in file order, without using Spark."""
    records = []
    for path in sorted(folder.glob("part-*")):
        with path.open(newline="", encoding="utf-8") as file:
            records += csv.DictReader(file)
    return records


def read_bulk_actions(folder: Path) -> list[tuple[dict, dict]]:
    """Read (action metadata, document) pairs from a folder of bulk files, failing if any file is malformed."""
    pairs = []
    for path in sorted(folder.glob("part-*")):
        *lines, trailing_bytes = path.read_bytes().split(b"\n")
        assert not trailing_bytes
        parsed = [json.loads(line) for line in lines]
        pairs += [
            (action["index"], document)
            for action, document in zip(parsed[::2], parsed[1::2], strict=True)
        ]
    return pairs


def list_data_files(folder: Path) -> set[Path]:
    """List data files recursively. Spark file names are unique, so an unchanged set means nothing was rewritten."""
    return set(folder.rglob("part-*"))


def count_parquet_rows(folder: Path) -> int:
    """Count the rows in all Parquet files under a folder, including rows that are not visible to readers."""
    return sum(pq.read_metadata(file).num_rows for file in list_data_files(folder))


def make_recording_receiver(
    folder: Path, failures: int = 0, status: int = 201
) -> Callable[[bytes, float], dict]:
    """Create a fake receiver that records each request as a bulk file.

    The first ``failures`` requests raise ``ConnectionError``. Later ones return ``status`` for every document.
    """
    folder.mkdir(parents=True, exist_ok=True)

    def receive(body: bytes, timeout: float) -> dict:
        (folder / f"part-{uuid.uuid4().hex}-timeout-{timeout:g}").write_bytes(body)
        if len(os.listdir(folder)) <= failures:
            raise ConnectionError("The search cluster is away")
        return {"items": [{"index": {"status": status}}] * (body.count(b"\n") // 2)}

    return receive


@contextmanager
def crash_at(
    owner: object, method: str, call: int = 1, after: bool = False
) -> Iterator[None]:
    """Inject a failure before (or ``after``) the given call of a method and assert that the block raises it."""
    original = getattr(owner, method)
    call_counter = count(1)

    def failing_wrapper(*args: object, **kwargs: object) -> object:
        if next(call_counter) != call:
            return original(*args, **kwargs)
        if after:
            original(*args, **kwargs)
        raise RuntimeError("crash for the test")

    with patch.object(owner, method, failing_wrapper), pytest.raises(
        Exception, match="crash for the test"
    ):
        yield


@contextmanager
def settings(spark: SparkSession, values: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override Spark session config, restoring the original values on exit."""
    original_conf = {name: spark.conf.get(name) for name in values}
    try:
        for name, value in values.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in original_conf.items():
            spark.conf.set(name, value)


def get_physical_plan(df: DataFrame) -> str:
    """Return the formatted physical plan with expression IDs removed."""
    plan = df.sparkSession._jvm.PythonSQLUtils.explainString(
        df._jdf.queryExecution(), "formatted"
    )
    return re.sub(r"#\d+L?", "", plan)


@contextmanager
def rows_moved(spark: SparkSession) -> Iterator[dict[str, int]]:
    """Yield a dict that on exit holds the number of records the block's tasks ``read`` from and have ``written`` to files."""
    sc, io_metrics = spark.sparkContext._jsc.sc(), {}
    first_stage_id = sc.dagScheduler().nextStageId()
    yield io_metrics
    sc.listenerBus().waitUntilEmpty()
    stage_ids = range(first_stage_id, sc.dagScheduler().nextStageId())
    tracked_stage_ids = filter(
        spark.sparkContext.statusTracker().getStageInfo, stage_ids
    )
    stages = list(map(sc.statusStore().lastStageAttempt, tracked_stage_ids))
    io_metrics["read"] = sum(stage.inputRecords() for stage in stages)
    io_metrics["written"] = sum(stage.outputRecords() for stage in stages)


@contextmanager
def task_costs(spark: SparkSession) -> Iterator[dict[str, list[int]]]:
    """Yield a dict that on exit holds per-task metrics: peak ``memory``, ``shuffled_bytes`` and ``shuffled_rows``."""
    sc = spark.sparkContext._jsc.sc()
    task_metrics = {"memory": [], "shuffled_bytes": [], "shuffled_rows": []}
    first_stage_id = sc.dagScheduler().nextStageId()
    yield task_metrics
    sc.listenerBus().waitUntilEmpty()
    for stage_id in range(first_stage_id, sc.dagScheduler().nextStageId()):
        tasks = sc.statusStore().taskList(stage_id, 0, 2**20)
        for metrics in (tasks.apply(i).taskMetrics() for i in range(tasks.size())):
            if metrics.isDefined():
                task_metrics["memory"].append(metrics.get().peakExecutionMemory())
                task_metrics["shuffled_bytes"].append(
                    metrics.get().shuffleWriteMetrics().bytesWritten()
                )
                task_metrics["shuffled_rows"].append(
                    metrics.get().shuffleWriteMetrics().recordsWritten()
                )


def get_reference_sql(job: str) -> str | None:
    """Return the reference SQL for a job, or None if it has no SQL equivalent."""
    module = f"{JOBS[job].__module__}_sql"
    return (
        getattr(importlib.import_module(module), job.upper(), None)
        if importlib.util.find_spec(module)
        else None
    )


def run_sql(source: str, sql: str) -> tuple[list[tuple[str, str]], list[tuple]]:
    """Run a DuckDB query on a source folder and return its (column name, Spark type) pairs and rows."""
    with duckdb.connect() as conn:
        for table in ALL_TABLES:
            path = Path(source) / f"{table.name}.parquet"
            files = f"{path}/*.parquet" if path.is_dir() else path
            conn.execute(f"CREATE TABLE {table.name} AS FROM read_parquet('{files}')")
        result = conn.sql(sql)
        dtypes = [
            _SPARK_TYPES.get(str(dtype), str(dtype).lower()) for dtype in result.types
        ]
        return list(zip(result.columns, dtypes, strict=True)), result.fetchall()


def _row_sort_key(row: Sequence) -> tuple:
    """Return a sort key with non-float values first, so floating-point error cannot misalign rows."""
    exact_key = ["" if isinstance(value, float) else repr(value) for value in row]
    float_key = [
        (math.isnan(value), 0 if math.isnan(value) else value)
        for value in row
        if isinstance(value, float)
    ]
    return exact_key, float_key


def _values_equal(left: object, right: object) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return (
            math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-12)
            or math.isnan(left)
            and math.isnan(right)
        )
    return left == right


def assert_rows_equal(
    actual: DataFrame | Iterable[Sequence], expected: DataFrame | Iterable[Sequence]
) -> None:
    """Assert that both inputs contain the same rows, including duplicates, in any order."""
    actual, expected = (
        sorted(
            map(tuple, data.collect() if isinstance(data, DataFrame) else data),
            key=_row_sort_key,
        )
        for data in (actual, expected)
    )
    for actual_row, expected_row in zip(actual, expected, strict=False):
        assert len(actual_row) == len(expected_row) and all(
            map(_values_equal, actual_row, expected_row)
        ), f"{actual_row} is not {expected_row}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"


def assert_matches_sql(actual: DataFrame, source: str, sql: str) -> None:
    """Assert that a DataFrame has the same columns, types and rows as the query run on a source folder."""
    columns, rows = run_sql(source, sql)
    assert actual.dtypes == columns, f"{actual.dtypes} is not {columns}"
    assert_rows_equal(actual, rows)
