"""Detect benchmark contamination: documents containing exact or approximate matches of benchmark passages."""

from collections.abc import Iterator, Sequence
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hfc_analytics.llm.frames import (
    ROW_KEY,
    Columns,
    add_text_columns,
    join_on_row_key,
    pack,
    row_key,
    share,
    broadcast_serialized,
    unique_column_name,
)
from hfc_analytics.llm.gram_filter import SECTION, MatchConfig, PassageIndex
from hfc_analytics.operators.ranking import add_row_number
from hfc_analytics.session import materialize, create_scratch_folder

_MATCHES = "benchmark_matches"


def flag_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    matching: MatchConfig = MatchConfig(),
    *,
    block_sections: int = 8192,
) -> DataFrame:
    """Add a ``contaminated`` flag for texts that contain a ``benchmark`` passage within the allowed edit distance.

    ``benchmark`` needs ``item_id`` and ``text`` columns. Case, punctuation and whitespace don't count as edits. Also
    adds ``benchmark_matches``, a sorted array with one entry per matching passage: its ``item_id``, its passage number
    within the item, the minimum number of ``edits``, and the ``start`` and ``end`` character offsets in the text. Ties
    are broken by earliest position.

    Null or empty texts and benchmark items never match. Items are deduplicated, and those with a null ID are still
    searched. The benchmark is indexed on the executors and broadcast in blocks of ``block_sections`` sections. By
    default, a block holds 2 MB of items in an 80 MB index. The corpus is scanned once per block, and documents are
    not shuffled if there is only one block.
    """
    items_df = benchmark.select(F.col("item_id").cast("long"), "text").distinct()
    split_df = add_text_columns(
        items_df,
        lambda texts: [list(map(matching.sections, texts))],
        f"sections array<{SECTION}>",
    )
    sections_df = materialize(
        split_df.select("item_id", F.explode("sections").alias("section"))
    )
    index_broadcasts = _broadcast_block_indexes(sections_df, matching, block_sections)

    flagged_df = _match(docs, next(index_broadcasts))
    keyed_df = docs.select(*row_key(), "text")
    extra_match_dfs = []
    for index_broadcast in index_broadcasts:
        extra_match_dfs.append(
            materialize(
                _match(keyed_df, index_broadcast).select(
                    *ROW_KEY, F.explode(_MATCHES).alias("match")
                )
            )
        )
        index_broadcast.destroy()
    if extra_match_dfs:
        temp_col = unique_column_name(flagged_df, "further_matches")
        aggregated_df = (
            reduce(DataFrame.union, extra_match_dfs)
            .groupBy(*ROW_KEY)
            .agg(F.collect_set("match").alias(temp_col))
        )
        flagged_df = join_on_row_key(flagged_df, aggregated_df).withColumn(
            _MATCHES, F.coalesce(F.concat(_MATCHES, temp_col), _MATCHES)
        )
        flagged_df = flagged_df.drop(temp_col)
    return flagged_df.withColumns(
        {_MATCHES: F.sort_array(_MATCHES), "contaminated": F.array_size(_MATCHES) > 0}
    )


def _broadcast_block_indexes(
    sections_df: DataFrame, matching: MatchConfig, block_sections: int
) -> Iterator[Broadcast]:
    """Build each block's index on an executor, then broadcast the indexes one at a time. Always yields at least one."""
    spark = sections_df.sparkSession
    num_sections = sections_df.count()
    if not num_sections:
        yield share(spark, (matching, PassageIndex([], matching), []))
        return

    def build_index(block: pa.Table) -> pa.Table:
        index = PassageIndex(block["section"].to_pylist(), matching)
        item_ids = block["item_id"].to_pylist()
        return pa.table(
            {"block": block["block"][:1], "packed": [pack((matching, index, item_ids))]}
        )

    numbered_df = add_row_number(
        sections_df, [], ["item_id", "section.content"], "number"
    )
    by_block = numbered_df.withColumn(
        "block", F.expr(f"(number - 1) div {block_sections}")
    ).groupBy("block")
    indexes_df = by_block.applyInArrow(build_index, "block long, packed binary")
    # Partition by block so that each block can be read without scanning the others.
    path = f"{create_scratch_folder(spark)}/indexes"
    indexes_df.write.partitionBy("block").parquet(path)
    for block_id in range((num_sections - 1) // block_sections + 1):
        yield broadcast_serialized(
            spark,
            spark.read.schema("packed binary")
            .parquet(f"{path}/block={block_id}")
            .first()
            .packed,
        )


def _match(docs: DataFrame, index_broadcast: Broadcast) -> DataFrame:
    schema = f"{_MATCHES} array<struct<item_id: long, passage: int, edits: int, start: long, end: long>>"
    return add_text_columns(
        docs, lambda texts: _find_best_matches(texts, *index_broadcast.value), schema
    )


def _find_best_matches(
    texts: list[bytes],
    matching: MatchConfig,
    index: PassageIndex,
    item_ids: Sequence[int],
) -> Columns:
    codes, source_offsets, text_starts = matching.normalise(texts, index.reach)
    text_ends = np.append(text_starts[1:], source_offsets[-1] + 1) - index.reach
    best_matches: list[dict[int, dict]] = [{} for _ in texts]
    for passage, edits, start, end in sorted(index.search(codes)):
        # A match at a text boundary may use some of its edits to extend into the padding between texts.
        text_idx = np.searchsorted(text_ends, source_offsets[start], side="right")
        if passage not in best_matches[text_idx]:
            low, high = text_starts[text_idx], text_ends[text_idx]
            span = [
                min(max(offset, low), high) - low
                for offset in (source_offsets[start], source_offsets[end - 1] + 1)
            ]
            passage_key = {
                "item_id": item_ids[index.sections[passage]],
                "passage": index.numbers[passage],
            }
            best_matches[text_idx][passage] = {
                **passage_key,
                "edits": edits,
                "start": span[0],
                "end": span[1],
            }
    return [[list(matches.values()) for matches in best_matches]]
