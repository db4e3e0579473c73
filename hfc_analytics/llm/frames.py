"""Helpers for applying NumPy functions to a DataFrame's texts and joining the results back to the source rows."""

import pickle
import zlib
from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import pairwise
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast, cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from hfc_analytics.llm.arrays import counts_to_offsets, is_run_start
from hfc_analytics.llm.bitmaps import HashBitmap

# Ids can be null or duplicated, so rows are identified by a composite key of id and text hash.
ROW_KEY = ("doc_id", "text_hash")

# Intermediate arrays are many times larger than the input text. At this chunk size they still fit in the CPU cache.
CHUNK_BYTES = 2**19
_ROW_BYTES = 128

Columns = Sequence[Any]


def text_bytes() -> Column:
    """Return the ``text`` column as UTF-8 bytes, replacing nulls with empty bytes."""
    return F.coalesce(F.col("text").cast("binary"), F.lit(b"")).alias("text")


def row_key() -> list[Column]:
    """Return the expressions that compute a document's ``ROW_KEY`` columns."""
    return [
        F.col("doc_id").cast("long").alias("doc_id"),
        F.xxhash64(F.col("text").cast("string")).alias("text_hash"),
    ]


def unique_column_name(df: DataFrame, name: str) -> str:
    """Append underscores to ``name`` until it does not collide with a column of ``df``."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name


def join_on_row_key(
    docs: DataFrame, results: DataFrame, how: str = "left"
) -> DataFrame:
    """Join ``results`` to ``docs`` on ``ROW_KEY``. Non-key result columns replace document columns of the same name."""
    key_col = unique_column_name(docs, "row_key")
    value_cols = results.drop(*ROW_KEY).columns
    keyed_results = results.select(F.struct(*ROW_KEY).alias(key_col), *value_cols)
    return (
        docs.drop(*value_cols)
        .join(keyed_results, F.struct(*row_key()) == F.col(key_col), how)
        .drop(key_col)
    )


def might_match_row_keys(keys_df: DataFrame) -> Column:
    """Return a predicate matching every document whose ``ROW_KEY`` is in ``keys_df``, with few false positives."""
    return HashBitmap.of(keys_df, F.xxhash64(*ROW_KEY)).may_hold(F.xxhash64(*row_key()))


def exclude_by_row_key(docs: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Return the documents whose ``ROW_KEY`` is not in ``keys_df``. Nearly all retained rows skip the shuffle."""
    is_candidate = might_match_row_keys(keys_df)
    return docs.where(~is_candidate).union(
        join_on_row_key(docs.where(is_candidate), keys_df.select(*ROW_KEY), "left_anti")
    )


def fetch_texts(docs: DataFrame, requests: DataFrame) -> DataFrame:
    """Return the ``text`` bytes for each ``ROW_KEY`` in ``requests``, followed by the request's non-key columns.

    Deduplication and the join use the same key, so the requested texts are shuffled once and few others are shuffled.
    """
    join_key = F.struct(*ROW_KEY).alias("row_key")
    texts = (
        docs.where(might_match_row_keys(requests))
        .select(*row_key(), text_bytes())
        .select(join_key, "text")
    )
    keyed_requests = requests.select(join_key, *requests.drop(*ROW_KEY).columns)
    return (
        texts.dropDuplicates(["row_key"])
        .join(keyed_requests, "row_key")
        .drop("row_key")
    )


def add_text_columns(
    docs: DataFrame, func: Callable[..., Columns], schema: str, *extra_cols: Column
) -> DataFrame:
    """Add the columns in ``schema``, computed by ``func`` from a list of UTF-8 texts and arrays of ``extra_cols``.

    Only these inputs are sent to Python, so the other columns can have any name and type.
    """
    spark_schema = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(spark_schema)

    def compute(*columns: pa.Array) -> pa.Array:
        parts = [
            _to_record_batch(func(*chunk), arrow_schema).to_struct_array()
            for chunk in _iter_chunks(*columns)
        ]
        return pa.chunked_array(parts, pa.struct(arrow_schema)).combine_chunks()

    # Mark the UDF nondeterministic so a downstream filter on a new column does not evaluate it a second time.
    computed = F.arrow_udf(compute, spark_schema).asNondeterministic()(
        text_bytes(), *extra_cols
    )
    temp_col = unique_column_name(docs, "computed")
    return (
        docs.withColumn(temp_col, computed)
        .withColumns({field: F.col(temp_col)[field] for field in spark_schema.names})
        .drop(temp_col)
    )


def map_partitions(
    df: DataFrame, func: Callable[[Iterator[tuple]], Iterable[Columns]], schema: str
) -> DataFrame:
    """Apply ``func`` to each partition of ``df``, whose first column must be non-null binary.

    ``func`` receives the partition in small chunks, each holding the first column as a list of bytes and every other
    column as an Arrow array. It may yield any number of column batches matching ``schema``.
    """
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def compute(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for columns in func(
            chunk for batch in batches for chunk in _iter_chunks(*batch.columns)
        ):
            yield _to_record_batch(columns, arrow_schema)

    return df.mapInArrow(compute, schema)


def map_chunks(df: DataFrame, func: Callable[..., Columns], schema: str) -> DataFrame:
    """Like ``map_partitions``, but apply ``func`` to each chunk independently."""
    return map_partitions(df, lambda chunks: (func(*chunk) for chunk in chunks), schema)


def share(spark: SparkSession, value: Any) -> Broadcast:
    """Broadcast an object of bounded size together with its code. Each Python worker deserializes it once."""
    return spark.sparkContext.broadcast(_PickleByValue(value))


def pack(value: Any) -> bytes:
    """Serialize and compress an object with its code, so a task can return it for ``broadcast_serialized``."""
    return zlib.compress(cloudpickle.dumps(value), 1)


def broadcast_serialized(spark: SparkSession, payload: bytes) -> Broadcast:
    """Like ``share``, but for the output of ``pack``. The payload is deserialized only on the Python workers."""
    return spark.sparkContext.broadcast(
        _CallOnUnpickle(pickle.loads, _CallOnUnpickle(zlib.decompress, payload))
    )


class _CallOnUnpickle:
    """Wrapper that unpickles to ``func(arg)``."""

    def __init__(self, func: Callable[[Any], Any], arg: Any) -> None:
        self._call = func, (arg,)

    def __reduce__(self) -> tuple:
        return self._call


class _PickleByValue:
    """Wrapper that serializes with cloudpickle and unpickles to the wrapped value.

    Broadcasts use standard pickle, which serializes classes by reference rather than by value.
    """

    def __init__(self, value: Any) -> None:
        self._value = value

    def __reduce__(self) -> tuple:
        return pickle.loads, (cloudpickle.dumps(self._value),)


def _iter_chunks(texts: pa.Array, *extra_cols: pa.Array) -> Iterator[tuple]:
    byte_offsets = counts_to_offsets(pc.binary_length(texts).to_numpy() + _ROW_BYTES)[
        :-1
    ]
    for start, end in pairwise(
        [*np.flatnonzero(is_run_start(byte_offsets // CHUNK_BYTES)), len(texts)]
    ):
        yield texts[start:end].to_pylist(), *(
            column[start:end] for column in extra_cols
        )


def _to_record_batch(columns: Columns, schema: pa.Schema) -> pa.RecordBatch:
    arrays = [
        (
            column.cast(field.type)
            if isinstance(column, pa.Array)
            else pa.array(column, field.type)
        )
        for column, field in zip(columns, schema, strict=True)
    ]
    return pa.RecordBatch.from_arrays(arrays, schema=schema)
