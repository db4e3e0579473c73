"""Word vectors by random indexing (Kanerva, Kristoferson and Holst, 2000), pooled into one vector per document."""

import string
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import batched

import numpy as np
import pandas as pd
import pyarrow as pa
import zstandard
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hfc_analytics.llm.arrays import (
    GOLDEN_GAMMA,
    list_column,
    mix64,
    counts_to_offsets,
    is_run_start,
    row_sums,
    counts_to_row_indices,
)
from hfc_analytics.llm.frames import (
    ROW_KEY,
    Columns,
    add_text_columns,
    map_partitions,
    row_key,
    share,
    text_bytes,
)
from hfc_analytics.llm.vocabulary import is_among_most_frequent
from hfc_analytics.llm.words import KEEP_CASE, LETTERS_AND_DIGITS, Words
from hfc_analytics.session import materialize, materialize_result

CONTEXT_SIZE = 32
INDEX_SIZE = 128
# Context vectors are scaled to this L2 norm and quantized to integers.
CONTEXT_LENGTH = 127
POOLED_SIZE = INDEX_SIZE + 5 + CONTEXT_SIZE + 1

_NON_ZEROS = 4
_WORDS_AT_ONCE = 2**13
_CHUNKS_PER_TALLY, _MAX_TALLIED_WORDS = 8, 400_000
_TEXT_BYTES_PER_BUCKET = 2**23

_CHARACTER_KINDS = (
    string.ascii_uppercase,
    string.digits,
    ".,;:",
    "!?",
    "\"'()-",
    "#$%&*+/<=>@[\\]^_`{|}~",
)


@dataclass(frozen=True)
class WordVectors:
    """Word vectors with three components, each of approximately unit norm.

    The index vector is sparse, ternary and derived from the word's hash, so distinct words are nearly orthogonal. The
    shape vector is the index vector of the word shape: the character classes of its first two and last two bytes. It
    lets words absent from the labelled data share features with words of the same shape. The context vector sums the
    index vectors of all the word's neighbours in the corpus, ignoring case and punctuation, so words used in similar
    contexts get similar vectors.

    Every word in the corpus has its own context vector. Vectors of the most ``frequent`` words are broadcast and the
    rest are joined from the ``rare`` table, so frequent words never become hot join keys.
    """

    frequent: Broadcast
    rare: DataFrame

    @classmethod
    def fit(cls, docs: DataFrame, *, max_broadcast_words: int = 2**18) -> "WordVectors":
        """Build context vectors for all words. The broadcast limit (10 MB by default) does not affect results."""
        texts = docs.select(text_bytes())
        n_buckets = (
            texts.agg(F.sum(F.length("text"))).first()[0] or 0
        ) // _TEXT_BYTES_PER_BUCKET + 1
        partial_sums = map_partitions(
            texts, partial(_sum_contexts, n_buckets), "bucket long, packed binary"
        )
        vectors = materialize(
            partial_sums.groupBy("bucket").applyInArrow(
                _merge_partial_sums, "word long, count long, context binary"
            )
        )
        is_frequent = is_among_most_frequent(
            vectors, F.col("count"), max_broadcast_words
        )
        words, contexts = vectors.where(is_frequent).drop("count").toArrow().columns
        frequent = pd.Index(words.to_numpy()), _to_context_matrix(
            contexts.combine_chunks()
        )
        return cls(
            share(docs.sparkSession, frequent),
            vectors.where(~is_frequent).drop("count"),
        )

    def pool(self, docs: DataFrame) -> DataFrame:
        """Return each row's ``ROW_KEY`` and pooled ``features``, serialized as ``POOLED_SIZE`` float32 values.

        The features are the mean shape vector, the cohesion of index and shape vectors over all word pairs and then
        over adjacent pairs only, the uncertainty of the means, the mean context vector, and the cohesion of context
        vectors. Cohesion is the mean pairwise dot product of word vectors. It is high for repetitive text and, unlike
        the norm of the mean, is not inflated for short text. For a text with no words, every feature except the
        uncertainty is zero. Out-of-vocabulary words have a zero context vector.
        """

        def compute_features() -> DataFrame:
            keyed = docs.select(
                *row_key(), F.monotonically_increasing_id().alias("row"), "text"
            )
            pool_frequent = partial(_pool_frequent, self.frequent)
            partials = materialize(
                add_text_columns(
                    keyed, pool_frequent, "text binary, pending array<long>"
                )
            )
            matched = (
                partials.select("row", F.explode("pending").alias("word"))
                .join(self.rare, "word")
                .drop("word")
            )
            rare_contexts = (
                matched.repartition("row")
                .groupBy("row")
                .agg(F.collect_list("context").alias("found"))
            )
            joined = partials.drop("pending").join(rare_contexts, "row", "left")
            return add_text_columns(
                joined, _pool_rare, "features binary", F.col("found")
            ).select(*ROW_KEY, "features")

        return materialize_result(docs.sparkSession, compute_features)


def index_vectors(
    hashes: np.ndarray, size: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the dimension and sign of each non-zero entry. Entries use disjoint blocks, so they cannot cancel out."""
    block_size = size // _NON_ZEROS
    hash_bytes = hashes.view(np.uint8).reshape(-1, 8)
    for block_idx in range(_NON_ZEROS):
        hash_byte = hash_bytes[:, block_idx].astype(np.int64)
        yield block_idx * block_size + (hash_byte & block_size - 1), 1 - 2 * (
            hash_byte >> 7
        )


def _sum_contexts(n_buckets: int, chunks: Iterable[tuple]) -> Iterator[Columns]:
    """Yield map-side partial sums, aggregating millions of occurrences before emitting rows, regardless of skew."""
    width = 1 + CONTEXT_SIZE
    empty_state = vocab, sums = np.empty(0, np.uint64), np.empty(0, np.int32)
    for batch in batched(chunks, _CHUNKS_PER_TALLY):
        words = Words.of(
            [text for (texts,) in batch for text in texts], LETTERS_AND_DIGITS
        )
        word_ids, vocab = pd.factorize(np.concatenate((vocab, words.hashes)))
        row_offsets = word_ids[len(sums) // width :] * width
        same_doc = np.diff(counts_to_row_indices(words.counts)) == 0
        sums = np.pad(sums, (0, len(vocab) * width - len(sums)))
        np.add.at(sums, row_offsets, np.int32(1))
        for dims, signs in index_vectors(words.hashes, CONTEXT_SIZE):
            # Reverse the next word's vector to distinguish right context from left context.
            np.add.at(
                sums,
                row_offsets[1:] + 1 + dims[:-1],
                (signs[:-1] * same_doc).astype(np.int32),
            )
            np.add.at(
                sums,
                row_offsets[:-1] + CONTEXT_SIZE - dims[1:],
                (signs[1:] * same_doc).astype(np.int32),
            )
        if len(vocab) >= _MAX_TALLIED_WORDS or sums[::width].max(initial=0) >= 2**29:
            yield from _partition_by_bucket(vocab, sums.reshape(-1, width), n_buckets)
            vocab, sums = empty_state
    yield from _partition_by_bucket(vocab, sums.reshape(-1, width), n_buckets)


def _partition_by_bucket(
    words: np.ndarray, sums: np.ndarray, n_buckets: int
) -> Iterator[Columns]:
    """Serialize words, counts and sums per bucket. Most sums are small, so they compress better as byte planes."""
    buckets = (words >> 32).view(np.int64) % n_buckets
    order = np.argsort(buckets)
    starts = np.flatnonzero(is_run_start(buckets[order]))
    payloads = []
    for bucket_rows in np.split(order, starts)[1:]:
        byte_planes = (
            (sums[bucket_rows] + 128).astype("<i4").view(np.uint8).reshape(-1, 4).T
        )
        payloads.append(
            zstandard.compress(words[bucket_rows].tobytes() + byte_planes.tobytes(), 1)
        )
    yield buckets[order[starts]], payloads


def _merge_partial_sums(bucket: pa.Table) -> pa.Table:
    """Merge one bucket's partial sums into word counts and normalised, quantized context vectors."""
    width, hashes, partials = 1 + CONTEXT_SIZE, [], []
    for payload in map(zstandard.decompress, bucket["packed"].to_pylist()):
        hashes.append(np.frombuffer(payload, np.int64, len(payload) // (8 + 4 * width)))
        byte_planes = np.frombuffer(
            payload, np.uint8, offset=hashes[-1].nbytes
        ).reshape(4, -1)
        partials.append(
            np.column_stack(byte_planes).view("<i4").reshape(-1, width) - 128
        )
    word_ids, vocab = pd.factorize(np.concatenate(hashes))
    sums = np.zeros((len(vocab), width), np.int64)
    for rows, values in zip(
        np.split(word_ids, np.cumsum(list(map(len, partials)))[:-1]),
        partials,
        strict=True,
    ):
        sums[rows] += values
    norms = np.maximum(np.linalg.norm(sums[:, 1:], axis=1, keepdims=True), 1)
    contexts = np.rint(CONTEXT_LENGTH * sums[:, 1:] / norms).astype(np.int8)
    packed = pa.FixedSizeBinaryArray.from_buffers(
        pa.binary(CONTEXT_SIZE), len(vocab), [None, pa.py_buffer(contexts)]
    )
    return pa.table(
        {"word": vocab, "count": sums[:, 0], "context": packed.cast(pa.binary())}
    )


def _to_context_matrix(contexts: pa.Array) -> np.ndarray:
    packed = contexts.cast(pa.binary(CONTEXT_SIZE))
    return np.frombuffer(
        packed.buffers()[1] or b"", np.int8, len(packed) * CONTEXT_SIZE
    ).reshape(-1, CONTEXT_SIZE)


def _pool_frequent(frequent: Broadcast, texts: list[bytes]) -> Columns:
    """Return each text's partial aggregate (sparse features, word count, frequent-word sums) and rare-word hashes."""
    (vocab, contexts), words = frequent.value, Words.of(texts, LETTERS_AND_DIGITS)
    hashes = words.hashes.view(np.int64)
    rows = vocab.get_indexer(hashes)
    sums = _sum_vectors(
        contexts[rows[rows >= 0]], counts_to_offsets(rows >= 0)[words.offsets]
    )
    partials = np.column_stack(
        [_pool_sparse(texts).astype(np.float32), words.counts, sums]
    ).astype(np.float64)
    return [row.tobytes() for row in partials], list_column(
        hashes[rows < 0], counts_to_offsets(rows < 0)[words.offsets]
    )


def _pool_rare(begun: list[bytes], found: pa.ListArray) -> Columns:
    partials = np.frombuffer(b"".join(begun)).reshape(len(begun), -1)
    sparse_features, counts, sums = np.split(
        partials, [-CONTEXT_SIZE - 2, -CONTEXT_SIZE - 1], axis=1
    )
    sums = sums + _sum_vectors(
        _to_context_matrix(found.flatten()),
        counts_to_offsets(found.value_lengths().fill_null(0).to_numpy()),
    )
    sums, sum_squares = sums[:, :-1] / CONTEXT_LENGTH, sums[:, -1:] / CONTEXT_LENGTH**2
    features = np.hstack(
        [
            sparse_features,
            sums / np.maximum(counts, 1),
            _cohesion(sums, sum_squares, counts),
        ]
    )
    return [[row.tobytes() for row in features.astype(np.float32)]]


def _sum_vectors(vectors: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum the context vectors of each text, with the sum of their squared norms in the last column."""
    sums = np.zeros((len(offsets) - 1, CONTEXT_SIZE + 1), np.int64)
    for start in range(0, len(vectors), _WORDS_AT_ONCE):
        batch = vectors[start : start + _WORDS_AT_ONCE].astype(np.int32)
        batch_offsets = np.clip(offsets - start, 0, len(batch))
        sums[:, :-1] += row_sums(batch, batch_offsets)
        sums[:, -1] += row_sums(np.einsum("ij,ij->i", batch, batch), batch_offsets)
    return sums


def _cohesion(
    sums: np.ndarray, sum_squares: np.ndarray, counts: np.ndarray
) -> np.ndarray:
    pairwise_dot_sums = np.square(sums).sum(axis=1, keepdims=True) - sum_squares
    return np.sqrt(
        np.maximum(pairwise_dot_sums, 0) / np.maximum(counts * (counts - 1), 1)
    )


def _pool_sparse(texts: list[bytes]) -> np.ndarray:
    """Compute the index and shape vector features, which need no lookup table."""
    words = Words.of(texts, KEEP_CASE)
    counts = words.counts[:, None]
    seeds = (words.hashes, _hash_word_shapes(words))
    index_sums, shape_sums = (_sum_index_vectors(hashes, words) for hashes in seeds)
    cohesion = (_cohesion(sums, counts, counts) for sums in (index_sums, shape_sums))
    adjacent_cohesion = np.column_stack(
        [_sum_neighbour_products(hashes, words) for hashes in seeds]
    ) / (counts + 1)
    return np.hstack(
        [
            shape_sums / np.maximum(counts, 1),
            *cohesion,
            adjacent_cohesion,
            1 / np.sqrt(counts + 1),
        ]
    )


def _hash_word_shapes(words: Words) -> np.ndarray:
    char_classes = np.zeros(256, np.uint64)
    for class_id, characters in enumerate(_CHARACTER_KINDS, 1):
        char_classes[list(characters.encode())] = class_id
    first, last = words.starts, words.ends - 1
    shapes = np.ones(len(first), np.uint64)
    for positions in (
        first,
        np.minimum(first + 1, last),
        np.maximum(last - 1, first),
        last,
    ):
        shapes = shapes << 3 | char_classes.take(words.data[positions])
    return mix64(shapes * GOLDEN_GAMMA)


def _sum_index_vectors(hashes: np.ndarray, words: Words) -> np.ndarray:
    """Sum the unit-norm index vectors of each text."""
    row_offsets = counts_to_row_indices(words.counts) * INDEX_SIZE
    size = len(words.counts) * INDEX_SIZE
    sums = sum(
        np.bincount(row_offsets + dims, signs, size)
        for dims, signs in index_vectors(hashes, INDEX_SIZE)
    )
    return sums.reshape(-1, INDEX_SIZE) / np.sqrt(_NON_ZEROS)


def _sum_neighbour_products(hashes: np.ndarray, words: Words) -> np.ndarray:
    """Sum the dot products of adjacent words' unit-norm index vectors for each text."""
    doc_idx = counts_to_row_indices(words.counts)
    entries = index_vectors(hashes, INDEX_SIZE)
    dot_products = sum(
        (dims[1:] == dims[:-1]) * signs[1:] * signs[:-1] for dims, signs in entries
    )
    return (
        np.bincount(
            doc_idx[1:], dot_products * (doc_idx[1:] == doc_idx[:-1]), len(words.counts)
        )
        / _NON_ZEROS
    )
