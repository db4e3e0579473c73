"""Search a full table for any number of queries by processing the queries in size-bounded blocks."""

from collections.abc import Callable, Iterator
from contextlib import ExitStack
from functools import partial
from typing import Any

import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hfc_analytics.llm.frames import share
from hfc_analytics.session import materialize, create_scratch_folder, scratch_scope

BroadcastFn = Callable[[Any], Broadcast]


def search_in_blocks(
    queries_df: DataFrame,
    weight: Column,
    max_weight: int,
    search_fn: Callable[[pa.Table, BroadcastFn], DataFrame],
    schema: str,
) -> DataFrame:
    """Run ``search_fn`` on each block of ``queries_df`` and return the combined results with the given ``schema``.

    The total ``weight`` of each block, excluding its heaviest row, is verified to be at most ``max_weight``.
    ``search_fn`` also receives a broadcast function. Its broadcasts are destroyed once the block's result is written.
    """
    spark = queries_df.sparkSession
    results_dir = create_scratch_folder(spark)
    with scratch_scope(spark):
        for block_id, block in enumerate(_blocks(queries_df, weight, max_weight)):
            with ExitStack() as cleanup_stack:
                result_df = search_fn(
                    block, partial(_broadcast_with_cleanup, spark, cleanup_stack)
                )
                result_df.write.parquet(f"{results_dir}/{block_id}", compression="zstd")
    return spark.read.schema(schema).parquet(results_dir, recursiveFileLookup=True)


def _broadcast_with_cleanup(
    spark: SparkSession, end: ExitStack, value: Any
) -> Broadcast:
    broadcast = share(spark, value)
    end.callback(broadcast.destroy)
    return broadcast


def _blocks(
    queries_df: DataFrame, weight: Column, max_weight: int
) -> Iterator[pa.Table]:
    spark = queries_df.sparkSession
    hashed_df = materialize(
        queries_df.withColumn("draw", F.xxhash64(F.monotonically_increasing_id()))
    )

    def get_max_block_load(block_key: Column) -> int | None:
        loads_df = hashed_df.groupBy(block_key).agg(
            (F.sum(weight) - F.max(weight)).alias("load")
        )
        return loads_df.agg(F.max("load")).first()[0]

    num_blocks = 1
    while (
        max_load := get_max_block_load(F.pmod("draw", F.lit(num_blocks)))
    ) and max_load > max_weight:
        num_blocks *= -(-max_load // max_weight)
    if num_blocks == 1:
        yield from [hashed_df.drop("draw").toArrow()] if max_load is not None else []
        return

    # Partition by block so that each block can be read without scanning the others.
    path = f"{create_scratch_folder(spark)}/blocks"
    assigned_df = hashed_df.withColumn("block", F.pmod("draw", F.lit(num_blocks))).drop(
        "draw"
    )
    assigned_df.hint("rebalance", "block").write.partitionBy("block").parquet(path)
    for (block_id,) in assigned_df.select("block").distinct().collect():
        yield spark.read.schema(queries_df.schema).parquet(
            f"{path}/block={block_id}"
        ).toArrow()
