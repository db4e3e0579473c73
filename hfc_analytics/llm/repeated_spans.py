"""Exact substring deduplication using a suffix array built in independent partitions.

A window is a substring of ``min_bytes`` bytes. Its anchor is its minimizer: the n-gram in it with the smallest hash.
Identical windows have identical anchors, so suffixes with different anchors never need to be compared. Consecutive
windows usually share an anchor and are grouped into one segment. Suffixes are thus bucketed by anchor at a few rows per
kilobyte, and each task sorts complete buckets until identical windows are adjacent.

The same algorithm finds repeated word sequences by using word hashes as symbols instead of bytes.
"""

from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hfc_analytics.llm.arrays import (
    GOLDEN_GAMMA,
    read_uint64_windows,
    counts_to_offsets,
    is_run_start,
    concat_ranges,
    counts_to_row_indices,
)
from hfc_analytics.llm.bitmaps import HashBitmap
from hfc_analytics.llm.frames import (
    ROW_KEY,
    Columns,
    add_text_columns,
    join_on_row_key,
    map_chunks,
    map_partitions,
    might_match_row_keys,
    row_key,
    unique_column_name,
    text_bytes,
    fetch_texts,
)
from hfc_analytics.llm.suffix_buckets import sort_suffixes
from hfc_analytics.llm.words import KEEP_CASE, Words
from hfc_analytics.operators.joins import join_skewed_lookup
from hfc_analytics.session import materialize, materialize_result

# Maximum windows per subsegment in each round of splitting oversized buckets. At stride 1, none remain oversized.
_STRIDES = (64, 8, 1)
_SCAN_WINDOWS = 2**15
_SEGMENT_COLUMNS = ["bucket", "segment", "anchor", "content"]
_SPANS_TYPE = "array<struct<start: long, end: long>>"


@dataclass(frozen=True)
class _WindowConfig:
    """Minimum match length and symbol type (bytes or words). All positions and sizes are measured in symbols."""

    size: int
    of_words: bool = False

    @property
    def width(self) -> int:
        """Number of bytes per symbol."""
        return 8 if self.of_words else 1

    def spell(self, texts: list[bytes]) -> list[bytes]:
        """Encode each text as a sequence of symbols: raw bytes or word hashes."""
        if not self.of_words:
            return texts
        words = Words.of(texts, KEEP_CASE)
        return [
            words.hashes[start:end].tobytes() for start, end in pairwise(words.offsets)
        ]


def remove_repeated_spans(
    docs: DataFrame,
    *,
    min_bytes: int = 400,
    passage_words: int | None = None,
    max_bucket_segments: int = 1000,
) -> DataFrame:
    """Remove every substring of at least ``min_bytes`` UTF-8 bytes that occurs more than once in the corpus.

    All occurrences are removed, including the first. They may overlap or be in the same document, but never cross
    document boundaries, and all are matched against the original input. Every row counts as an occurrence, so duplicate
    rows match each other. Null text is treated as empty, and text shorter than ``min_bytes`` is left unchanged.

    Adds ``removed_spans`` (maximal spans as ``start`` and ``end`` byte offsets), ``kept_bytes`` and ``kept_text``, in
    which partially removed characters become U+FFFD. Buckets with more than ``max_bucket_segments`` distinct segments
    are split before sorting, which bounds task memory without affecting the result.

    A long sequence of short words can repeat without reaching ``min_bytes``. Setting ``passage_words`` adds
    ``repeated_passages``: the byte offsets of the maximal spans covered by repeated sequences of that many words. Words
    are split on any ASCII whitespace and are case-sensitive. These passages are only reported and don't affect removal.
    """

    def compute_hits(window: _WindowConfig, name: str) -> DataFrame:
        matches = materialize_result(
            docs.sparkSession, partial(_find_hits, docs, window, max_bucket_segments)
        )
        return matches.withColumnRenamed("hits", name)

    hit_cols = [unique_column_name(docs, "hits")]
    empty_spans = F.array().cast(_SPANS_TYPE)
    hits = compute_hits(_WindowConfig(min_bytes), hit_cols[0])
    remove_fn = _remove_spans
    schema = f"removed_spans {_SPANS_TYPE}, kept_bytes binary"
    defaults = {"removed_spans": empty_spans, "kept_bytes": text_bytes()}
    if passage_words is not None:
        hit_cols.append(unique_column_name(docs, "word_hits"))
        all_hits = hits.unionByName(
            compute_hits(_WindowConfig(passage_words, of_words=True), hit_cols[1]),
            allowMissingColumns=True,
        )
        hits = all_hits.groupBy(*ROW_KEY).agg(
            *(F.first(name, ignorenulls=True).alias(name) for name in hit_cols)
        )
        remove_fn = _remove_and_locate_spans
        schema = f"{schema}, repeated_passages {_SPANS_TYPE}"
        defaults["repeated_passages"] = empty_spans

    is_candidate = might_match_row_keys(hits)
    cleaned = add_text_columns(
        join_on_row_key(docs.filter(is_candidate), hits),
        remove_fn,
        schema,
        *map(F.col, hit_cols),
    ).drop(*hit_cols)
    unchanged = docs.filter(~is_candidate).withColumns(defaults)
    return cleaned.union(unchanged).withColumn(
        "kept_text", F.make_valid_utf8(F.col("kept_bytes").cast("string"))
    )


def _find_hits(
    docs: DataFrame, window: _WindowConfig, max_bucket_segments: int
) -> DataFrame:
    """Return the ``ROW_KEY`` of each text containing repeated windows, with the runs of those windows as ``hits``."""
    shared_segments = materialize_result(
        docs.sparkSession, partial(_find_shared_segments, docs, window)
    )
    strides = [stride for stride in _STRIDES if stride <= window.size]
    runs = _find_repeated_runs(
        _deduplicate_segments(docs, shared_segments, window),
        window,
        max_bucket_segments,
        strides,
    )
    hit = F.struct(
        "starts", "first", (F.col("windows") + window.size - 1).alias("size")
    )
    return (
        join_skewed_lookup(shared_segments, runs, ["segment"])
        .groupBy(*ROW_KEY)
        .agg(F.collect_set(hit).alias("hits"))
    )


def _find_shared_segments(docs: DataFrame, window: _WindowConfig) -> DataFrame:
    """Return segments whose anchor occurs more than once. The rest cannot match and are pruned to avoid shuffling."""
    schema = "doc_id long, text_hash long, bucket long, segment binary, anchor int, size int, starts array<int>"
    segments = materialize(
        map_chunks(
            docs.select(text_bytes(), *row_key()),
            partial(_extract_segments, window),
            schema,
        )
    )
    anchor_counts = segments.groupBy("bucket").agg(
        F.sum(F.array_size("starts")).alias("copies")
    )
    shared_buckets = materialize(
        anchor_counts.filter(F.col("copies") > 1).select("bucket")
    )
    bucket_hash = F.xxhash64("bucket")
    candidates = segments.filter(
        HashBitmap.of(shared_buckets, bucket_hash).may_hold(bucket_hash)
    )
    return join_skewed_lookup(candidates, shared_buckets, ["bucket"], "left_semi")


def _deduplicate_segments(
    docs: DataFrame, occurrences: DataFrame, window: _WindowConfig
) -> DataFrame:
    """Return one row per segment, with its occurrence count as ``copies`` and the ``content`` of one occurrence."""
    source = F.struct(*ROW_KEY, F.col("starts")[0].alias("start"))
    distinct = occurrences.groupBy("bucket", "segment", "anchor", "size").agg(
        F.sum(F.array_size("starts")).alias("copies"), F.min(source).alias("source")
    )
    request = F.struct("bucket", "segment", "anchor", "size", "copies", "source.start")
    requests = distinct.groupBy("source.doc_id", "source.text_hash").agg(
        F.collect_list(request).alias("requests")
    )
    requests_with_text = fetch_texts(docs, materialize(requests))
    schema = "bucket long, segment binary, anchor int, copies long, content binary"
    return materialize(
        map_chunks(
            requests_with_text, partial(_extract_segment_contents, window), schema
        )
    )


def _find_repeated_runs(
    segments: DataFrame,
    window: _WindowConfig,
    max_segments: int,
    strides: Sequence[int],
) -> DataFrame:
    """Return the runs of repeated windows in each ``segment``, as a start (``first``) and a length (``windows``)."""
    if not strides:
        return _sort_buckets(segments, window)
    bucket_sizes = segments.groupBy("bucket").count()
    # Materialize so Spark knows this table is small and can join it without shuffling the segment contents.
    oversized = materialize(
        bucket_sizes.filter(F.col("count") > max_segments)
        .select("bucket")
        .hint("rebalance")
    )
    if oversized.isEmpty():
        return _sort_buckets(segments, window)

    subsegments = materialize(
        _split_segments(
            join_skewed_lookup(segments, oversized, ["bucket"], "left_semi"),
            window,
            strides[0],
        )
    )
    distinct = materialize(
        subsegments.groupBy(*_SEGMENT_COLUMNS).agg(F.sum("copies").alias("copies"))
    )
    runs = _find_repeated_runs(distinct, window, max_segments, strides[1:])
    parent_runs = join_skewed_lookup(
        subsegments.select("parent", "skipped", "segment"), runs, ["segment"]
    ).select(
        F.col("parent").alias("segment"),
        (F.col("skipped") + F.col("first")).alias("first"),
        "windows",
    )
    return _sort_buckets(
        join_skewed_lookup(segments, oversized, ["bucket"], "left_anti"), window
    ).unionByName(parent_runs)


def _split_segments(
    segments: DataFrame, window: _WindowConfig, stride: int
) -> DataFrame:
    """Split segments into subsegments with finer buckets, based on the distance from window start to anchor.

    Windows in the same ``stride``-wide distance range share a core of ``size - stride + 1`` symbols around the
    anchor. Identical windows have identical cores, so they are still assigned to the same bucket.
    """
    size, width = window.size, window.width
    anchor = F.col("anchor")
    min_distance = F.col("step") * stride
    last_window = (F.length("content") / width).cast("int") - size
    steps = F.sequence(
        F.floor((anchor - last_window) / stride).cast("int"),
        F.floor(anchor / stride).cast("int"),
    )
    first = F.greatest(anchor - min_distance - stride + 1, F.lit(0))
    last = F.least(anchor - min_distance, last_window)
    core = F.substring(
        "content", (anchor - min_distance) * width + 1, (size - stride + 1) * width
    )
    content = F.substring("content", first * width + 1, (last - first + size) * width)
    return segments.withColumn("step", F.explode(steps)).select(
        F.col("segment").alias("parent"),
        first.alias("skipped"),
        F.xxhash64("step", core).alias("bucket"),
        F.unhex(F.md5(content)).alias("segment"),
        (anchor - first).alias("anchor"),
        content.alias("content"),
        "copies",
    )


def _sort_buckets(segments: DataFrame, window: _WindowConfig) -> DataFrame:
    def find_partition_runs(chunks: Iterable[tuple]) -> Iterator[Columns]:
        buffer, last_bucket = [], None
        for contents, *columns in chunks:
            buckets, segment_ids, copies = (column.to_pylist() for column in columns)
            rows = list(zip(contents, segment_ids, copies, strict=True))
            n_carryover = buckets.count(last_bucket)
            buffer += rows[:n_carryover]
            if n_carryover < len(rows):
                if buffer:
                    yield _find_runs_in_buckets(*zip(*buffer, strict=True), window)
                buffer = rows[n_carryover:]
                last_bucket = buckets[-1]
        if buffer:
            yield _find_runs_in_buckets(*zip(*buffer, strict=True), window)

    partitioned = segments.select("content", "bucket", "segment", "copies").repartition(
        "bucket"
    )
    return map_partitions(
        partitioned.sortWithinPartitions("bucket"),
        find_partition_runs,
        "segment binary, first int, windows int",
    )


def _find_runs_in_buckets(
    contents: Sequence[bytes],
    segment_ids: Sequence[bytes],
    copies: Sequence[int],
    window: _WindowConfig,
) -> Columns:
    """Suffix-sort complete buckets to find repeated runs. A window repeats if its final bucket has 2+ occurrences."""
    _, pointers = sort_suffixes(b"".join(contents), window.size, window.width)
    offsets = counts_to_offsets([len(content) // window.width for content in contents])
    window_counts = np.diff(offsets) - window.size + 1
    segment_idx = counts_to_row_indices(window_counts)
    positions = concat_ranges(offsets[:-1], window_counts)
    buckets = pointers[positions]
    is_repeated = np.bincount(buckets, np.array(copies)[segment_idx])[buckets] > 1
    segment_idx = segment_idx[is_repeated]
    positions = positions[is_repeated]
    run_starts = np.flatnonzero(
        is_run_start(segment_idx) | is_run_start(positions - np.arange(len(positions)))
    )
    segments = pa.array(segment_ids).take(segment_idx[run_starts])
    return (
        segments,
        positions[run_starts] - offsets[segment_idx[run_starts]],
        np.diff(run_starts, append=len(positions)),
    )


def _find_anchors(
    data: bytes, window: _WindowConfig
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the window offsets in ``data`` where the anchor changes, with each new anchor's position and hash."""
    size, width = window.size, window.width
    ngram_size = 1 << max(size // 4, 1).bit_length() - 1
    ngrams_per_window = size - ngram_size + 1
    block_results = []
    for block_start in range(0, len(data) // width - size + 1, _SCAN_WINDOWS):
        block = read_uint64_windows(
            data[block_start * width : (block_start + _SCAN_WINDOWS + size - 1) * width]
        )[::width]
        span_len = min(ngram_size, 8 // width)
        hashes = (
            block[: len(block) - span_len + 1] >> np.uint64(64 - 8 * span_len * width)
        ) * GOLDEN_GAMMA
        while span_len < ngram_size:
            left = hashes[:-span_len]
            hashes = (
                (left ^ (left >> 29)) * GOLDEN_GAMMA + hashes[span_len:]
            ) * GOLDEN_GAMMA
            span_len *= 2
        # Pack the position into the low bits so the sliding minimum also gives the argmin, taking the leftmost on ties.
        minima = (hashes >> 32 << 32) | np.arange(len(hashes), dtype=np.uint64)
        span_len = 1
        while span_len < ngrams_per_window:
            shift = min(span_len, ngrams_per_window - span_len)
            minima = np.minimum(minima[:-shift], minima[shift:])
            span_len = span_len + shift
        run_starts = np.flatnonzero(is_run_start(minima))
        anchors = minima[run_starts].astype(np.uint32).astype(np.int64)
        block_results.append(
            (
                run_starts + block_start,
                anchors + block_start,
                hashes[anchors].view(np.int64),
            )
        )
    run_starts, anchors, hashes = map(np.concatenate, zip(*block_results, strict=True))
    is_new_anchor = is_run_start(anchors)
    return run_starts[is_new_anchor], anchors[is_new_anchor], hashes[is_new_anchor]


def _extract_segments(
    window: _WindowConfig, texts: list[bytes], doc_ids: pa.Array, text_hashes: pa.Array
) -> Columns:
    """Return one row per distinct segment of each text, identified by a 128-bit hash, with all its start offsets."""
    size = window.size
    width = window.width
    encoded = window.spell(texts)
    data = b"".join(encoded).ljust(size * width)
    offsets = counts_to_offsets([len(text) // width for text in encoded])
    run_starts, anchors, buckets = _find_anchors(data, window)
    # The texts were concatenated for the scan, so exclude windows that cross a document boundary.
    lower_bounds = offsets[:-1]
    upper_bounds = offsets[1:] - size + 1
    first_runs = np.searchsorted(run_starts, lower_bounds, side="right") - 1
    run_counts = np.where(
        upper_bounds > lower_bounds,
        np.searchsorted(run_starts, upper_bounds) - first_runs,
        0,
    )
    doc_idx = counts_to_row_indices(run_counts)
    runs = concat_ranges(first_runs, run_counts)
    starts = np.maximum(run_starts[runs], lower_bounds[doc_idx])
    ends = (
        np.minimum(
            np.append(run_starts[1:], len(data) // width)[runs], upper_bounds[doc_idx]
        )
        + size
        - 1
    )

    groups: dict[tuple[int, bytes], list[int]] = {}
    for i, (doc, start, end) in enumerate(
        zip(doc_idx.tolist(), starts.tolist(), ends.tolist(), strict=True)
    ):
        groups.setdefault(
            (doc, xxhash.xxh3_128_digest(data[start * width : end * width])), []
        ).append(i)
    occurrences = pa.array(list(groups.values()), pa.list_(pa.int64()))
    occurrence_idx = occurrences.values.to_numpy()
    first_idx = occurrence_idx[occurrences.offsets.to_numpy()[:-1]]
    return (
        doc_ids.take(doc_idx[first_idx]),
        text_hashes.take(doc_idx[first_idx]),
        buckets[runs[first_idx]],
        [segment_id for _, segment_id in groups],
        anchors[runs[first_idx]] - starts[first_idx],
        (ends - starts)[first_idx],
        pa.ListArray.from_arrays(
            occurrences.offsets, (starts - lower_bounds[doc_idx])[occurrence_idx]
        ),
    )


def _extract_segment_contents(
    window: _WindowConfig, texts: list[bytes], requests: pa.ListArray
) -> Columns:
    width, encoded = window.width, window.spell(texts)
    segments = requests.flatten()
    doc_idx = counts_to_row_indices(requests.value_lengths().to_numpy())
    slices = zip(
        doc_idx.tolist(),
        segments.field("start").to_pylist(),
        segments.field("size").to_pylist(),
        strict=True,
    )
    contents = [
        encoded[doc][start * width : (start + size) * width]
        for doc, start, size in slices
    ]
    return *map(segments.field, ("bucket", "segment", "anchor", "copies")), contents


def _merge_hits(hits: list[dict] | None) -> list[tuple[int, int]]:
    """Merge one text's overlapping or adjacent hits into maximal ``(start, end)`` spans."""
    spans = []
    for start, size in sorted(
        (offset + hit["first"], hit["size"])
        for hit in hits or ()
        for offset in hit["starts"]
    ):
        if spans and start <= spans[-1][1]:
            spans[-1] = spans[-1][0], max(spans[-1][1], start + size)
        else:
            spans.append((start, start + size))
    return spans


def _remove_spans(texts: list[bytes], hits: pa.ListArray) -> Columns:
    """Return each text's merged hit spans and the bytes that remain after removing them."""
    all_spans = list(map(_merge_hits, hits.to_pylist()))
    cleaned_texts = []
    for text, spans in zip(texts, all_spans, strict=True):
        gaps = pairwise([(0, 0), *spans, (len(text), len(text))])
        cleaned_texts.append(b"".join(text[start:end] for (_, start), (end, _) in gaps))
    return all_spans, cleaned_texts


def _remove_and_locate_spans(
    texts: list[bytes], hits: pa.ListArray, word_hits: pa.ListArray
) -> Columns:
    """Return the ``_remove_spans`` columns, followed by the merged ``word_hits`` spans as byte offsets."""
    words = Words.of(texts, KEEP_CASE)
    # Word offsets refer to a concatenated buffer in which each text is preceded by a space.
    text_starts = np.repeat(
        counts_to_offsets([len(text) + 1 for text in texts])[:-1] + 1, words.counts
    )
    starts = words.starts - text_starts
    ends = words.ends - text_starts
    passages = [
        [
            (starts[offset + start], ends[offset + end - 1])
            for start, end in _merge_hits(doc_hits)
        ]
        for offset, doc_hits in zip(
            words.offsets[:-1], word_hits.to_pylist(), strict=True
        )
    ]
    return *_remove_spans(texts, hits), passages
