"""Encode texts as token IDs using a vocabulary that may be too large for one machine."""

from dataclasses import dataclass
from itertools import pairwise
from math import isqrt

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hfc_analytics.llm.arrays import list_column, counts_to_offsets
from hfc_analytics.llm.bitmaps import HashBitmap
from hfc_analytics.llm.frames import Columns, add_text_columns, share
from hfc_analytics.llm.words import Words
from hfc_analytics.operators.ranking import add_row_number
from hfc_analytics.session import materialize, temporary_table

UNKNOWN, BOUNDARY, FIRST_WORD = 0, 1, 2
# No word maps to BOUNDARY, so its ID can be reused as a placeholder for words pending the rare-word join.
_PENDING_TOKEN = BOUNDARY
_TOKEN_DTYPE = np.dtype("<u4")
_MAX_SIZE = isqrt(2**63)


@dataclass(frozen=True)
class Vocabulary:
    """A mapping from words to token IDs below ``size``, with reserved IDs for unknown words and text boundaries.

    The most frequent words are broadcast. The rest are looked up by joining the ``rare`` table. A bitmap of their
    hashes filters out most unknown words before the join; a false positive only costs an extra lookup.
    """

    size: int
    frequent: Broadcast
    rare: DataFrame
    rare_bitmap: HashBitmap

    @classmethod
    def of(cls, word_counts: DataFrame, max_broadcast_words: int) -> "Vocabulary":
        """Build a vocabulary from distinct ``word`` hashes, assigning token IDs by descending ``count``."""
        spark = word_counts.sparkSession
        token = F.col("token")
        ranked = add_row_number(word_counts, [], [F.desc("count"), "word"], "rank")
        tokens = materialize(
            ranked.select("word", (F.col("rank") + (FIRST_WORD - 1)).alias("token"))
        )
        if (size := tokens.count() + FIRST_WORD) > _MAX_SIZE:
            raise OverflowError(f"Pairs of {size} tokens cannot be numbered in 64 bits")
        is_frequent = token < FIRST_WORD + max_broadcast_words
        frequent = pd.Index(
            tokens.where(is_frequent).toArrow().sort_by("token")["word"].to_numpy()
        )
        rare = tokens.where(~is_frequent)
        return cls(
            size, share(spark, frequent), rare, HashBitmap.of(rare, F.col("word"))
        )

    def encode(self, docs: DataFrame) -> DataFrame:
        """Replace the ``text`` column with packed token IDs, which can be read with ``unpack_tokens``."""
        frequent, bitmap = self.frequent, self.rare_bitmap

        def encode_frequent_words(texts: list[bytes]) -> Columns:
            words = Words.of(texts)
            hashes = words.hashes.view(np.int64)
            tokens = frequent.value.get_indexer(hashes) + FIRST_WORD
            is_unmatched = tokens < FIRST_WORD
            tokens[is_unmatched] = np.where(
                bitmap.marks(hashes[is_unmatched]), _PENDING_TOKEN, UNKNOWN
            )
            is_pending = tokens == _PENDING_TOKEN
            return _pack_tokens(tokens, words.offsets), list_column(
                hashes[is_pending], counts_to_offsets(is_pending)[words.offsets]
            )

        partially_encoded = add_text_columns(
            docs, encode_frequent_words, "text binary, pending array<long>"
        )
        with temporary_table(
            partially_encoded.withColumn("row", F.monotonically_increasing_id())
        ) as indexed_docs:
            rare_matches = indexed_docs.select(
                "row", F.posexplode("pending").alias("place", "word")
            ).join(self.rare, "word")
            packed_match = F.shiftleft(F.col("place").cast("long"), 32) + F.col("token")
            joined = indexed_docs.join(
                rare_matches.groupBy("row").agg(
                    F.collect_list(packed_match).alias("found")
                ),
                "row",
                "left",
            )
            encoded = add_text_columns(
                joined, _encode_rare_words, "text binary", F.col("found")
            )
            return materialize(encoded.select(docs.columns))


def is_among_most_frequent(df: DataFrame, count: Column, limit: int) -> Column:
    """Return a predicate for at most ``limit`` of the most frequent rows, keeping whole count buckets about 10% wide."""
    log_bucket = F.floor(8 * F.log2(count))
    total = 0
    for bucket_id, bucket_size in sorted(
        df.groupBy(log_bucket).count().collect(), reverse=True
    ):
        if (total := total + bucket_size) > limit:
            return log_bucket > bucket_id
    return F.lit(True)


def unpack_tokens(encoded: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Unpack encoded texts into a flat array of token IDs and per-text offsets."""
    tokens = np.frombuffer(b"".join(encoded), _TOKEN_DTYPE).astype(np.int64)
    return tokens, counts_to_offsets(
        [len(text) // _TOKEN_DTYPE.itemsize for text in encoded]
    )


def _pack_tokens(tokens: np.ndarray, offsets: np.ndarray) -> list[bytes]:
    packed = tokens.astype(_TOKEN_DTYPE)
    return [packed[start:end].tobytes() for start, end in pairwise(offsets)]


def _encode_rare_words(encoded: list[bytes], found: pa.ListArray) -> Columns:
    """Replace pending tokens with their rare-word IDs, or ``UNKNOWN`` if the join found no match.

    ``found`` holds ``position << 32 | token`` for each match, where ``position`` indexes the text's pending words.
    """
    tokens, offsets = unpack_tokens(encoded)
    pending_indices = np.flatnonzero(tokens == _PENDING_TOKEN)
    positions, rare_tokens = np.divmod(found.flatten().to_numpy(), 2**32)
    pending_offsets = np.repeat(
        np.searchsorted(pending_indices, offsets[:-1]),
        found.value_lengths().fill_null(0).to_numpy(),
    )
    tokens[pending_indices] = UNKNOWN
    tokens[pending_indices[pending_offsets + positions]] = rare_tokens
    return [_pack_tokens(tokens, offsets)]
