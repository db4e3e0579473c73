"""Write a corpus as packed token id matrices, with the metadata needed to mask cross-document attention."""

from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hfc_analytics.llm.arrays import (
    list_column,
    counts_to_offsets,
    concat_ranges,
    row_sums,
)
from hfc_analytics.llm.frames import Columns, map_partitions, share, text_bytes
from hfc_analytics.llm.tokens import Encoder, id_column

_SCHEMA = (
    "n_tokens int, cu_seqlens array<int>, doc_ids array<long>, doc_starts array<long>, "
    "id_bytes int, input_ids binary, position_ids binary"
)
_TOKENS_PER_BATCH = 2**20


class CapacityTree:
    """Segment tree over remaining bin capacities that finds the best-fit bin for an item in O(log capacity)."""

    def __init__(self, capacity: int) -> None:
        self._leaves = 1 << capacity.bit_length()
        self._most_free = [0] * (2 * self._leaves)
        self._bins: list[list[int]] = [[] for _ in range(capacity + 1)]

    def put(self, bin_id: int, remaining: int) -> None:
        """Insert bin ``bin_id`` with the given remaining capacity."""
        self._bins[remaining].append(bin_id)
        self._update(remaining)

    def take(self, length: int) -> tuple[int, int] | None:
        """Pop the fullest bin that fits ``length`` and return its id and remaining capacity, or None if none fits."""
        if self._most_free[1] < length:
            return None
        node = 1
        while node < self._leaves:
            node = 2 * node + (self._most_free[2 * node] < length)
        remaining = node - self._leaves
        bin_id = self._bins[remaining].pop()
        self._update(remaining)
        return bin_id, remaining

    def _update(self, remaining: int) -> None:
        node = self._leaves + remaining
        self._most_free[node] = remaining if self._bins[remaining] else 0
        while node := node // 2:
            self._most_free[node] = max(
                self._most_free[2 * node], self._most_free[2 * node + 1]
            )


def best_fit_decreasing(lengths: np.ndarray, capacity: int) -> np.ndarray:
    """Return each item's zero-based bin id. Items are assigned longest first, each to the fullest bin that fits."""
    tree = CapacityTree(capacity)
    bins = np.empty(len(lengths), np.int64)
    n_bins = 0
    order = np.argsort(-lengths, kind="stable")
    for item, length in zip(order.tolist(), lengths[order].tolist(), strict=True):
        bin_id, remaining = tree.take(length) or (n_bins, capacity)
        tree.put(bin_id, remaining - length)
        bins[item], n_bins = bin_id, max(n_bins, bin_id + 1)
    return bins


@dataclass(frozen=True)
class _SequencePacker:
    """Packs a stream of texts into fixed-length sequences, buffering about ``buffer_tokens`` tokens at a time."""

    encoder: Encoder
    capacity: int
    pad_id: int
    id_type: np.dtype
    buffer_tokens: int

    def pack(
        self, batches: Iterable[tuple[list[bytes], pa.Array]]
    ) -> Iterator[Columns]:
        buffer, n_tokens = [], 0
        for texts, doc_ids in batches:
            chunks = self.encoder.cut(texts, self.capacity)
            buffer.append(
                (
                    chunks.ids.astype(self.id_type),
                    chunks.start,
                    chunks.length,
                    doc_ids.take(chunks.text),
                )
            )
            n_tokens += len(chunks.ids)
            if n_tokens >= self.buffer_tokens:
                yield from self._sequences(buffer)
                buffer, n_tokens = [], 0
        if buffer:
            yield from self._sequences(buffer)

    def _sequences(self, buffer: Sequence[tuple]) -> Iterator[Columns]:
        *numpy_columns, doc_ids = zip(*buffer, strict=True)
        (ids, starts, lengths), doc_ids = map(
            np.concatenate, numpy_columns
        ), pa.concat_arrays(doc_ids)
        bins = best_fit_decreasing(lengths, self.capacity)
        token_offsets = counts_to_offsets(lengths)
        order = np.lexsort((-lengths, bins))
        bin_offsets = counts_to_offsets(np.bincount(bins))

        batch_size = max(_TOKENS_PER_BATCH // self.capacity, 1)
        for first_bin in range(0, len(bin_offsets) - 1, batch_size):
            bounds = bin_offsets[first_bin : first_bin + batch_size + 1]
            chunk_indices = order[bounds[0] : bounds[-1]]
            offsets = bounds - bounds[0]
            sizes = lengths[chunk_indices]
            n_chunks = np.diff(offsets)
            n_tokens = row_sums(sizes, offsets)
            ends = counts_to_offsets(sizes)
            cu_seqlens = ends[concat_ranges(offsets[:-1], n_chunks + 1)] - np.repeat(
                ends[offsets[:-1]], n_chunks + 1
            )
            yield (
                n_tokens,
                list_column(cu_seqlens, counts_to_offsets(n_chunks + 1)),
                list_column(doc_ids.take(chunk_indices), offsets),
                list_column(starts[chunk_indices], offsets),
                np.full(len(n_tokens), self.id_type.itemsize),
                self._matrix(
                    ids[concat_ranges(token_offsets[chunk_indices], sizes)],
                    n_tokens,
                    self.pad_id,
                ),
                self._matrix(concat_ranges(0, sizes), n_tokens, 0),
            )

    def _matrix(
        self, values: np.ndarray, lengths: np.ndarray, pad_value: int
    ) -> pa.Array:
        matrix = np.full((len(lengths), self.capacity), pad_value, self.id_type)
        matrix[np.arange(self.capacity) < lengths[:, None]] = values
        return id_column(matrix.ravel(), np.full(len(lengths), self.capacity))


def write_token_matrices(
    docs: DataFrame,
    encoder: Encoder,
    capacity: int,
    path: str,
    *,
    pad_id: int = 0,
    shard_bytes: int = 2**24,
    mode: str = "errorifexists",
) -> DataFrame:
    """Pack documents into ``capacity``-token sequences, write them to ``path`` with save ``mode`` and return them.

    Only documents longer than a sequence are split, and no tokens are lost (Ding et al., 2024). Texts are repartitioned
    round-robin into shards of about ``shard_bytes``, so each shard has the corpus's length distribution regardless of
    input order or skew. Each shard is packed by best-fit decreasing into one Parquet file, with one row per sequence:

    - ``sequence_id``: unique but not consecutive; ``n_tokens``: the number of non-padding tokens.
    - ``input_ids``: ``capacity`` little-endian unsigned integers of ``id_bytes`` bytes each, padded with ``pad_id``.
    - ``position_ids``: same encoding. Positions reset to 0 for each segment and are 0 in the padding.
    - ``cu_seqlens``: cumulative segment lengths, starting with 0.
    - ``doc_ids``, ``doc_starts``: each segment's document id and token offset within that document.

    A null or empty text yields a segment containing only the EOS token. Rows with null or duplicate ids are each
    packed. Ties between bins go to the most recently used one. Other input columns are dropped.
    """
    spark = docs.sparkSession
    texts = docs.select(text_bytes(), F.col("doc_id").cast("long"))
    total_bytes = texts.agg(F.sum(F.length("text") + 1)).first()[0] or 1
    id_type = np.dtype(
        "<u2" if max(encoder.largest_id, pad_id, capacity - 1) < 2**16 else "<u4"
    )
    packer_bc = share(
        spark,
        _SequencePacker(encoder, capacity, pad_id, id_type, buffer_tokens=shard_bytes),
    )

    shards = texts.repartition(-(-total_bytes // shard_bytes))
    sequences = map_partitions(
        shards, lambda batches: packer_bc.value.pack(batches), _SCHEMA
    )
    sequences = sequences.select(
        F.monotonically_increasing_id().alias("sequence_id"), "*"
    )
    sequences.write.parquet(path, mode=mode, compression="zstd")
    return spark.read.schema(sequences.schema).parquet(path)


def sequences_to_matrix(sequences: pa.Table, column: str = "input_ids") -> np.ndarray:
    """Decode ``input_ids`` or ``position_ids`` of written sequences (e.g. one Parquet file) into a training matrix."""
    if not sequences.num_rows:
        return np.empty((0, 0), np.uint16)
    id_type = f"<u{sequences['id_bytes'][0].as_py()}"
    return np.frombuffer(b"".join(sequences[column].to_pylist()), id_type).reshape(
        sequences.num_rows, -1
    )
