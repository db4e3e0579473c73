"""Deduplicate runs of lines across a corpus using sliding windows."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hfc_analytics.llm.frames import (
    ROW_KEY,
    join_on_row_key,
    might_match_row_keys,
    row_key,
    unique_column_name,
)
from hfc_analytics.operators.joins import join_skewed_lookup
from hfc_analytics.session import materialize

# Use two hashes, since a single 64-bit hash would have collisions in a large corpus.
_WINDOW_KEY = ["forward_hash", "backward_hash"]


def remove_repeated_lines(docs: DataFrame, *, window_lines: int = 3) -> DataFrame:
    """Remove from ``text`` every line in a window of ``window_lines`` lines that duplicates an earlier window.

    Lines are split on newlines and trimmed for comparison. Blank lines are preserved and excluded from windows, so a
    window can span them. Windows overlap and are all computed from the input text. Occurrences are ordered by
    ``doc_id`` (nulls last), then text hash, then line number.

    Adds ``n_lines`` (non-blank lines in the input) and ``n_removed_lines``. Null texts and texts shorter than a window
    are unchanged. Rows with the same id and text count as one document and are not deduplicated against each other.
    """
    windows = materialize(_build_line_windows(docs, window_lines))
    sort_key = F.struct(F.col("doc_id").isNull(), *ROW_KEY, F.col("lines")[0])
    # Partial aggregation shuffles one row per window per task, even for hot keys, and AQE handles skew in the join.
    window_stats = windows.groupBy(*_WINDOW_KEY).agg(
        F.min(sort_key).alias("first_place"), F.count("*").alias("occurrences")
    )
    duplicates = join_skewed_lookup(
        windows, window_stats.filter(F.col("occurrences") > 1), _WINDOW_KEY
    ).filter(sort_key > F.col("first_place"))
    lines_to_remove = duplicates.select(
        *ROW_KEY, F.explode("lines").alias("line")
    ).groupBy(*ROW_KEY)
    lines_to_remove = lines_to_remove.agg(
        F.sort_array(F.collect_set("line")).alias("lines")
    )

    mask_column = unique_column_name(docs, "is_removed")
    docs_with_mask = join_on_row_key(
        docs,
        lines_to_remove.select(
            *ROW_KEY, _to_line_mask(F.col("lines")).alias(mask_column)
        ),
    )
    retained_lines = F.zip_with(
        _split_lines(),
        mask_column,
        lambda line, is_removed: F.when(is_removed, None).otherwise(line),
    )
    columns = {
        "text": F.coalesce(
            F.when(F.col(mask_column).isNotNull(), F.array_join(retained_lines, "\n")),
            "text",
        ),
        "n_lines": _array_size_or_zero(
            F.filter(_split_lines(), lambda line: _trim_line(line) != "")
        ),
        "n_removed_lines": _array_size_or_zero(F.array_remove(mask_column, False)),
    }
    return docs_with_mask.withColumns(columns).drop(mask_column)


def get_original_texts(docs: DataFrame, originals: DataFrame) -> DataFrame:
    """Return the ``ROW_KEY`` of each document that had lines removed, with its full ``text`` from ``originals``.

    Skips null ids, ids with multiple distinct texts in either table, and documents with a line not in the original.
    """
    tables = [
        df.select(*row_key(), "text").filter(F.col("doc_id").isNotNull())
        for df in (docs, originals)
    ]
    unique_hash = F.when(F.min("text_hash") == F.max("text_hash"), F.min("text_hash"))
    current_hashes, original_hashes = (
        df.groupBy("doc_id").agg(unique_hash) for df in tables
    )
    changed = (
        current_hashes.toDF("doc_id", "now")
        .join(original_hashes.toDF("doc_id", "before"), "doc_id")
        .filter("now != before")
    )
    is_candidate = might_match_row_keys(
        changed.select("doc_id", F.explode(F.array("now", "before")).alias("text_hash"))
    )

    unique_text = F.when(F.min("text_hash") == F.max("text_hash"), F.min("text"))
    current_texts, original_texts = (
        df.filter(is_candidate).groupBy("doc_id").agg(unique_text.alias("text"))
        for df in tables
    )
    text_pairs = current_texts.join(
        original_texts.withColumnRenamed("text", "whole"), "doc_id"
    ).filter(F.col("text") != F.col("whole"))
    is_line_subset = (
        F.array_size(F.array_except(_split_lines(), F.split("whole", "\n"))) == 0
    )
    return text_pairs.filter(is_line_subset).select(
        *row_key(), F.col("whole").alias("text")
    )


def _build_line_windows(docs: DataFrame, window_lines: int) -> DataFrame:
    """Return one row per sliding window, with its hashes and its line numbers in ``lines``."""
    numbered_lines = F.transform(
        _split_lines(),
        lambda line, index: F.struct(
            index.alias("number"), _trim_line(line).alias("content")
        ),
    )
    non_blank_lines = docs.select(
        *row_key(),
        F.filter(numbered_lines, lambda line: line["content"] != "").alias("lines"),
    )
    n_windows = F.greatest(F.array_size("lines") - window_lines + 1, F.lit(0))
    column_names = [f"line_{offset}" for offset in range(window_lines)]
    shifted_lines = (
        F.slice("lines", offset + 1, n_windows).alias(name)
        for offset, name in enumerate(column_names)
    )
    contents = [F.col(name)["content"] for name in column_names]
    return non_blank_lines.select(
        *ROW_KEY, F.inline(F.arrays_zip(*shifted_lines))
    ).select(
        *ROW_KEY,
        F.xxhash64(*contents).alias("forward_hash"),
        F.xxhash64(F.lit("backward"), *reversed(contents)).alias("backward_hash"),
        F.array(*(F.col(name)["number"] for name in column_names)).alias("lines"),
    )


def _to_line_mask(line_numbers: Column) -> Column:
    """Convert ascending line numbers to a boolean mask that ends at the last listed line."""
    previous_numbers = F.slice(
        F.array_prepend(line_numbers, -1), 1, F.array_size(line_numbers)
    )
    gaps = F.zip_with(
        line_numbers, previous_numbers, lambda current, previous: current - previous - 1
    )
    return F.flatten(
        F.transform(
            gaps, lambda gap: F.array_append(F.array_repeat(F.lit(False), gap), True)
        )
    )


def _split_lines() -> Column:
    return F.split("text", "\n")


def _trim_line(line: Column) -> Column:
    return F.btrim(line, F.lit(" \t\r\v\f"))


def _array_size_or_zero(array: Column) -> Column:
    return F.coalesce(F.array_size(array), F.lit(0)).cast("long")
