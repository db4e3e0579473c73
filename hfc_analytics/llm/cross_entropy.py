"""Score documents by the cross-entropy difference of two matched bigram models (Moore and Lewis, 2010)."""

from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import reduce
from itertools import batched

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hfc_analytics.llm.arrays import (
    list_column,
    mix64,
    counts_to_offsets,
    is_run_start,
    row_sums,
)
from hfc_analytics.llm.bitmaps import HashBitmap
from hfc_analytics.llm.frames import (
    Columns,
    add_text_columns,
    map_partitions,
    share,
    text_bytes,
)
from hfc_analytics.llm.vocabulary import (
    BOUNDARY,
    FIRST_WORD,
    Vocabulary,
    is_among_most_frequent,
    unpack_tokens,
)
from hfc_analytics.llm.words import Words
from hfc_analytics.session import materialize, materialize_result, temporary_table

# Texts are assigned to folds by hash. Each fold has a target model trained only on the other folds.
_TARGETS = ("target_0", "target_1")
_MODELS = (*_TARGETS, "background")
_WORD_COUNTS = "word long, count long"
_PACKED_COUNTS = "bucket long, packed binary"
# Losses are fixed-point integers in units of this many bits, so sums are compact and order-independent.
_LOSS_UNIT = 2.0**-30
_CHUNKS_PER_TALLY = 16
_MAX_TALLIED_KEYS = 3_000_000
_ENCODED_BYTES_PER_BUCKET = 2**22
_NO_COUNTS = (np.empty(0, np.int64), np.empty(0, np.int64))


@dataclass(frozen=True)
class MatchedModels:
    """Target and background language models with the same vocabulary, n-gram order and smoothing.

    A text is never scored by a target model trained on it or on a duplicate of it, and the vocabulary is independent
    of the target corpus. A text therefore gets exactly the same score whether or not it is in the target corpus.

    A text's loss is a sum of terms, one per token and one per bigram. The most frequent terms are broadcast and the
    rest are joined from the ``rare`` table, so the models are exact at any scale and frequent terms cannot skew the
    join. Most bigrams are too rare to have a term at all, and a bitmap filters them out before the join.
    """

    vocabulary: Vocabulary
    frequent: Broadcast
    rare: DataFrame
    background: DataFrame
    encoded_background: DataFrame

    @classmethod
    def fit(
        cls,
        target: DataFrame,
        background: DataFrame,
        *,
        min_word_count: int = 2,
        discount: float = 1.0,
        max_broadcast_words: int = 2**16,
        max_broadcast_bigrams: int = 2**20,
    ) -> "MatchedModels":
        """Fit the models on all bigrams in both tables' ``text``, splitting on whitespace and lowercasing A-Z.

        The vocabulary contains the words that occur at least ``min_word_count`` times in the background corpus. Both
        models map all other words to a single unknown token. ``discount``, in (0, 1], is subtracted from every count;
        at 1, a background document gains nothing from a bigram that occurs only once. An empty table yields a uniform
        model. The ``max_broadcast_*`` limits set how many words and terms are broadcast instead of joined, and do not
        affect scores.
        """
        count = F.col("count")
        word_counts = _count_keys_per_partition(
            background, _hash_words, _iter_count_batches, _WORD_COUNTS
        )
        word_counts = word_counts.groupBy("word").agg(F.sum(count).alias("count"))
        with temporary_table(
            word_counts.where(count >= min_word_count)
        ) as vocab_counts:
            vocabulary = Vocabulary.of(vocab_counts, max_broadcast_words)

        id_cols = [name for name in background.columns if name.lower() == "doc_id"]
        encoded_background = vocabulary.encode(
            background.select(*id_cols, _fold_column(), "text")
        )

        def count_bigrams() -> DataFrame:
            encoded_target = vocabulary.encode(target.select(_fold_column(), "text"))
            training_splits = (
                encoded_target.where(F.col("fold") != fold)
                for fold in range(len(_TARGETS))
            )
            return _count_bigrams(
                [*training_splits, encoded_background], vocabulary.size
            )

        def compute_terms() -> DataFrame:
            return _compute_loss_terms(
                materialize_result(target.sparkSession, count_bigrams),
                vocabulary.size,
                discount,
            )

        terms = materialize_result(target.sparkSession, compute_terms)
        is_frequent = is_among_most_frequent(terms, count, max_broadcast_bigrams)
        keys, *losses = (
            column.to_numpy()
            for column in terms.where(is_frequent).drop("count").toArrow().columns
        )
        frequent = share(target.sparkSession, (pd.Index(keys), np.column_stack(losses)))
        return cls(
            vocabulary,
            frequent,
            terms.where(~is_frequent).drop("count"),
            background,
            encoded_background,
        )

    def score(self, docs: DataFrame) -> DataFrame:
        """Return ``n_tokens``, ``target_loss``, ``background_loss`` and ``score`` for each ``doc_id``.

        Losses are in bits per token. The score is ``target_loss - background_loss``, so lower means more similar to
        the target corpus. Tokens are the words plus an end-of-text marker. A document with no words has no tokens, and
        its losses and score are 0. Rows with the same id, including a null id, are scored together as one document.
        Other columns are dropped.
        """
        size = self.vocabulary.size
        frequent = self.frequent
        bitmap = HashBitmap.of(self.rare, F.col("term"))

        def sum_frequent_losses(texts: list[bytes]) -> Columns:
            (terms, offsets), (index, losses) = (
                _extract_terms(texts, size),
                frequent.value,
            )
            positions = index.get_indexer(terms)
            sums = row_sums(
                losses.take(positions[positions >= 0], axis=0),
                counts_to_offsets(positions >= 0)[offsets],
            )
            return np.diff(offsets) // 2, *sums.T

        def extract_rare_terms(texts: list[bytes]) -> Columns:
            terms, offsets = _extract_terms(texts, size)
            is_rare = (frequent.value[0].get_indexer(terms) < 0) & bitmap.marks(terms)
            return [list_column(terms[is_rare], counts_to_offsets(is_rare)[offsets])]

        encoded = self.encoded_background
        if docs is not self.background:
            encoded = self.vocabulary.encode(
                docs.select("doc_id", _fold_column(), "text")
            )
        # Read the tokens twice, because storing the rare-term lists would take more disk than the tokens do.
        frequent_losses = add_text_columns(
            encoded,
            sum_frequent_losses,
            ", ".join(f"{name} long" for name in ("n_tokens", *_MODELS)),
        )
        rare_terms = add_text_columns(encoded, extract_rare_terms, "rare array<long>")
        rare_losses = rare_terms.select(
            "doc_id", "fold", F.explode("rare").alias("term")
        ).join(self.rare, "term")
        partial_losses = frequent_losses.drop("text").unionByName(
            rare_losses.drop("term").withColumn("n_tokens", F.lit(0))
        )

        held_out_loss = F.coalesce(
            *(
                F.when(F.col("fold") == fold, F.col(name))
                for fold, name in enumerate(_TARGETS)
            )
        )
        n_tokens = F.sum("n_tokens")
        sums = {
            "target_loss": F.sum(held_out_loss),
            "background_loss": F.sum("background"),
        }
        losses = (
            (total * _LOSS_UNIT / F.greatest(n_tokens, F.lit(1))).alias(name)
            for name, total in sums.items()
        )
        scored = partial_losses.groupBy("doc_id").agg(
            n_tokens.alias("n_tokens"), *losses
        )
        return scored.withColumn(
            "score", F.col("target_loss") - F.col("background_loss")
        )


def _fold_column() -> Column:
    return (F.crc32(text_bytes()) % len(_TARGETS)).cast("byte").alias("fold")


def _hash_words(texts: list[bytes]) -> np.ndarray:
    return Words.of(texts).hashes.view(np.int64)


def _extract_bigrams(encoded: list[bytes], size: int) -> tuple[np.ndarray, np.ndarray]:
    """Return ``context * size + token`` for every word and the end of each non-empty text, with per-text offsets."""
    words, offsets = unpack_tokens(encoded)
    has_words = np.diff(offsets) > 0
    contexts = np.insert(words, offsets[:-1][has_words], BOUNDARY)
    tokens = np.insert(words, offsets[1:][has_words], BOUNDARY)
    return contexts * size + tokens, offsets + counts_to_offsets(has_words)


def _extract_terms(encoded: list[bytes], size: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each bigram key followed by its second token's key, ``-1 - token``, with per-text offsets."""
    bigrams, offsets = _extract_bigrams(encoded, size)
    return np.column_stack([bigrams, -1 - bigrams % size]).ravel(), 2 * offsets


def _count_bigrams(tables: Sequence[DataFrame], size: int) -> DataFrame:
    """Count each ``bigram`` in the encoded tables, returning one count column per model.

    Partial counts are hash-partitioned into buckets and shuffled as packed binary, which is far cheaper than one row
    per count. The number of buckets scales with the input size, so each bucket can be aggregated in memory.
    """
    texts = reduce(DataFrame.union, (table.select("text") for table in tables))
    n_buckets = (
        texts.agg(F.sum(F.length("text"))).first()[0] or 0
    ) // _ENCODED_BYTES_PER_BUCKET + 1

    def pack_into_buckets(keys: np.ndarray, counts: np.ndarray) -> Iterator[Columns]:
        buckets = (mix64(keys.view(np.uint64)) % n_buckets).astype(
            np.min_scalar_type(n_buckets)
        )
        order = np.argsort(buckets, kind="stable")
        starts = np.flatnonzero(is_run_start(buckets[order]))
        # Delta-encode the sorted keys for better compression.
        parts = (
            np.stack([np.diff(keys[idx], prepend=0), counts[idx]])
            for idx in np.split(order, starts)[1:]
        )
        yield buckets[order[starts]].astype(np.int64), [
            part.tobytes() for part in parts
        ]

    def aggregate_bucket(bucket: pa.Table) -> pa.Table:
        parts = [
            np.frombuffer(packed, np.int64).reshape(2, -1)
            for packed in bucket["packed"].to_pylist()
        ]
        bigrams, inverse = np.unique(
            np.concatenate([np.cumsum(deltas) for deltas, _ in parts]),
            return_inverse=True,
        )
        model_ids = np.repeat(
            bucket["model"].to_numpy(), [part.shape[1] for part in parts]
        )
        sums = np.zeros((len(_MODELS), len(bigrams)), np.int64)
        np.add.at(
            sums.ravel(),
            model_ids * len(bigrams) + inverse,
            np.concatenate([counts for _, counts in parts]),
        )
        return pa.table([bigrams, *sums], ["bigram", *_MODELS])

    partial_counts = (
        _count_keys_per_partition(
            docs,
            lambda texts: _extract_bigrams(texts, size)[0],
            pack_into_buckets,
            _PACKED_COUNTS,
        )
        for docs in tables
    )
    bucketed = reduce(
        DataFrame.union,
        (
            counts.withColumn("model", F.lit(model_id))
            for model_id, counts in enumerate(partial_counts)
        ),
    )
    return bucketed.groupBy("bucket").applyInArrow(
        aggregate_bucket, ", ".join(f"{name} long" for name in ("bigram", *_MODELS))
    )


def _count_keys_per_partition(
    docs: DataFrame,
    extract_keys: Callable[[list[bytes]], np.ndarray],
    emit: Callable[..., Iterator[Columns]],
    schema: str,
) -> DataFrame:
    """Compute partial key counts map-side, aggregating millions of occurrences per task before emitting any rows."""

    def count_partition(chunks: Iterable[tuple]) -> Iterator[Columns]:
        acc = _NO_COUNTS
        for keys in batched(
            (extract_keys(texts) for (texts,) in chunks), _CHUNKS_PER_TALLY
        ):
            acc = _merge_counts(
                acc, np.unique(np.concatenate(keys), return_counts=True)
            )
            if len(acc[0]) >= _MAX_TALLIED_KEYS:
                yield from emit(*acc)
                acc = _NO_COUNTS
        yield from emit(*acc)

    return map_partitions(docs.select(text_bytes()), count_partition, schema)


def _merge_counts(acc: Columns, batch: Columns) -> Columns:
    """Merge two (sorted keys, counts) pairs. Mutates ``acc`` to avoid copies, so callers must not reuse it."""
    (keys, counts), (batch_keys, batch_counts) = acc, batch
    if not len(keys):
        return batch
    idx = keys.searchsorted(batch_keys)
    is_new = keys.take(idx, mode="clip") != batch_keys
    counts[idx[~is_new]] += batch_counts[~is_new]
    return np.insert(keys, idx[is_new], batch_keys[is_new]), np.insert(
        counts, idx[is_new], batch_counts[is_new]
    )


def _iter_count_batches(
    keys: np.ndarray, counts: np.ndarray, rows: int = 2**16
) -> Iterator[Columns]:
    for start in range(0, len(keys), rows):
        yield keys[start : start + rows], counts[start : start + rows]


def _compute_loss_terms(counts: DataFrame, size: int, discount: float) -> DataFrame:
    """Return each ``term`` with its ``count`` and its loss contribution under each model.

    With absolute discounting, p(token | context) = max(count - discount, 0) / total + backoff * unigram, where the
    total and the backoff weight depend on the context. A bigram's loss is therefore the loss of an unseen bigram minus
    a gain for its count. Texts start and end with the boundary token, so every token occurs equally often as a context,
    and the unseen-bigram losses reduce to one term per token, computed from its backoff weight and unigram probability.
    """
    context = F.expr(f"bigram div {size}")
    token = F.col("bigram") % size
    special_tokens = counts.sparkSession.range(FIRST_WORD, numPartitions=1).select(
        "id", *(F.lit(0) for _ in _MODELS)
    )
    by_context = (
        counts.select(context.alias("token"), *_MODELS)
        .union(special_tokens)
        .groupBy("token")
    )
    token_stats = materialize(
        by_context.agg(
            *(F.sum(name).alias(f"{name}_total") for name in _MODELS),
            *(
                F.count_if(F.col(name) > 0).alias(f"{name}_followers")
                for name in _MODELS
            ),
        )
    )
    totals, n_successors = (
        {name: F.col(f"{name}_{stat}") for name in _MODELS}
        for stat in ("total", "followers")
    )
    corpus_totals = token_stats.agg(
        *(F.sum(totals[name]).alias(name) for name in _MODELS)
    ).first()

    def unigram_prob(name: str) -> Column:
        return (totals[name] + 1) / (corpus_totals[name] + size)

    def token_factor(name: str) -> Column:
        return F.when(
            totals[name] > 0, discount * n_successors[name] / totals[name]
        ).otherwise(1) * unigram_prob(name)

    def bigram_factor(name: str) -> Column:
        discounted_count = F.greatest(F.col(name) - discount, F.lit(0))
        return 1 + discounted_count / (
            discount * F.greatest(n_successors[name], F.lit(1)) * unigram_prob(name)
        )

    def select_terms(
        rows: DataFrame, term: Column, count: Column, factor: Callable[[str], Column]
    ) -> DataFrame:
        losses = (
            F.rint(-F.log2(factor(name)) / _LOSS_UNIT).cast("long").alias(name)
            for name in _MODELS
        )
        return rows.select(term.alias("term"), count.alias("count"), *losses)

    bigram_stats = counts.where(F.greatest(*_MODELS) > discount)
    for join_key, stat_cols in ((context, n_successors), (token, totals)):
        bigram_stats = bigram_stats.withColumn("token", join_key).join(
            token_stats.select("token", *stat_cols.values()), "token"
        )
    token_terms = select_terms(
        token_stats, -1 - F.col("token"), sum(totals.values()), token_factor
    )
    return token_terms.union(
        select_terms(
            bigram_stats, F.col("bigram"), sum(map(F.col, _MODELS)), bigram_factor
        )
    )
