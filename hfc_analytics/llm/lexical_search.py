"""Batch top-k keyword search over a corpus, ranked by BM25.

The index is partitioned by document, so document texts and postings are never shuffled and frequent terms cause no
skew. Queries are broadcast to the segments, and each task returns only its local top-k documents.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hfc_analytics.llm.arrays import list_column, counts_to_row_indices
from hfc_analytics.llm.blocks import BroadcastFn, search_in_blocks
from hfc_analytics.llm.frames import (
    Columns,
    add_text_columns,
    map_partitions,
    share,
    text_bytes,
)
from hfc_analytics.llm.leaders import TopK
from hfc_analytics.llm.max_score import Bm25, ImpactLists, QueryBlock, StoredPairs
from hfc_analytics.llm.postings import (
    COUNT,
    SEGMENT_SCHEMA,
    TERM,
    Postings,
    build_segments,
    read_segments,
)
from hfc_analytics.llm.words import LETTERS_AND_DIGITS, Words
from hfc_analytics.operators.ranking import top_n_per_group
from hfc_analytics.session import create_scratch_folder, scratch_scope

# Readers load a whole row group into memory, so write one row group per segment.
_ROW_GROUP_OPTIONS = {"parquet.block.size": 2**20, "parquet.page.size.row.check.min": 1}

_PAIR_COLUMNS = ("pair_keys", "pair_maxima")
_PAIRED_SCHEMA = ", ".join(
    [SEGMENT_SCHEMA, *(f"{name} binary" for name in _PAIR_COLUMNS)]
)
_QUERY_PAIRS_SCHEMA = "terms array<long>, weights array<long>, uses long"
_BLOCK_SIZE = 2**19


@dataclass(frozen=True)
class LexicalIndex:
    """An inverted index over ``n_documents`` documents with at least one term and ``n_terms`` total term occurrences.

    A term is a run of ASCII letters, digits and non-ASCII characters, with A-Z lowercased.
    """

    segments: DataFrame
    n_documents: int
    n_terms: int

    @classmethod
    def build(
        cls, docs: DataFrame, path: str | None = None, *, segment_terms: int = 2**22
    ) -> "LexicalIndex":
        """Build the index and write it to the new directory ``path``, or to a scratch directory by default.

        Each row is a document, so duplicate rows are counted and returned separately. Rows with a null or empty text
        are skipped, as are rows with a null id, which results could not identify. ``segment_terms`` limits memory per
        task and does not affect results.
        """
        path = path or f"{create_scratch_folder(docs.sparkSession)}/segments"
        valid_docs = docs.select(text_bytes(), F.col("doc_id").cast("long")).where(
            F.col("doc_id").isNotNull()
        )
        segments = map_partitions(
            valid_docs, partial(build_segments, segment_terms), SEGMENT_SCHEMA
        )
        segments.write.options(**_ROW_GROUP_OPTIONS).parquet(path, compression="zstd")
        return cls.read(docs.sparkSession, path)

    @classmethod
    def read(cls, spark: SparkSession, path: str) -> "LexicalIndex":
        """Load an index written to ``path`` by ``build`` or ``with_pairs``."""
        segments = spark.read.schema(_PAIRED_SCHEMA).parquet(path)
        return cls(
            segments,
            *(
                total or 0
                for total in segments.agg(
                    F.sum("n_documents"), F.sum("n_terms")
                ).first()
            ),
        )

    def with_pairs(
        self,
        query_log: DataFrame,
        path: str | None = None,
        scoring: Bm25 = Bm25(),
        *,
        max_pairs: int = 2**17,
    ) -> "LexicalIndex":
        """Copy the index to a new or scratch directory, adding precomputed maximum impacts for term pairs.

        Stores the ``max_pairs`` most frequent pairs in ``query_log``, at 16 bytes per pair per segment. Other pairs
        are intersected at query time, as are all pairs when searching with a different ``scoring``. The log therefore
        does not affect results and may be empty.
        """
        spark = self.segments.sparkSession
        path = path or f"{create_scratch_folder(spark)}/segments"
        with scratch_scope(spark):
            list_pairs = partial(self._list_pairs, scoring)
            query_pairs = search_in_blocks(
                _build_queries(query_log),
                F.array_size("terms"),
                _BLOCK_SIZE,
                list_pairs,
                _QUERY_PAIRS_SCHEMA,
            )
            pair_counts = query_pairs.groupBy("terms", "weights").agg(
                F.sum("uses").alias("uses")
            )
            top_pairs = (
                pair_counts.orderBy(F.desc("uses"), "terms").limit(max_pairs).toArrow()
            )
        hashes, weights = (
            top_pairs[name].combine_chunks().flatten().to_numpy()
            for name in ("terms", "weights")
        )
        vocabulary, first_indices, term_ids = np.unique(
            hashes, return_index=True, return_inverse=True
        )
        shared = share(
            spark,
            QueryBlock.of(
                pd.Index(vocabulary),
                weights[first_indices],
                term_ids,
                np.full(len(top_pairs), 2),
            ),
        )

        add_maxima = partial(
            _add_pair_maxima, shared, scoring, (self.n_documents, self.n_terms)
        )
        segments_with_pairs = map_partitions(
            self.segments.drop(*_PAIR_COLUMNS), add_maxima, _PAIRED_SCHEMA
        )
        segments_with_pairs.write.options(**_ROW_GROUP_OPTIONS).parquet(
            path, compression="zstd"
        )
        shared.destroy()
        return self.read(spark, path)

    def search(
        self,
        items: DataFrame,
        count: int,
        scoring: Bm25 = Bm25(),
        *,
        block_size: int = _BLOCK_SIZE,
    ) -> DataFrame:
        """Return the exact top ``count`` documents for each item's ``text`` as ``item_id, rank, doc_id, score``.

        Query terms are deduplicated. Only positive scores are returned, so an item with no indexed terms yields no
        rows. Ties are broken by ascending ``doc_id``. Rows with the same ``item_id``, including null, form one query.
        Other columns are dropped. Queries are broadcast in blocks of ``block_size`` terms plus result slots (about
        20 MB by default), and the index is scanned for each block.
        """
        search_block = partial(self._search_block, count, scoring)
        schema = "item_id long, rank int, doc_id long, score long"
        return search_in_blocks(
            _build_queries(items),
            F.array_size("terms") + count,
            block_size,
            search_block,
            schema,
        )

    def _search_block(
        self, count: int, scoring: Bm25, queries: pa.Table, broadcast: BroadcastFn
    ) -> DataFrame:
        shared = broadcast(
            (
                self._weigh(scoring, queries, broadcast),
                queries["item_id"].combine_chunks(),
            )
        )
        search_partition = partial(
            _search_segments, shared, count, scoring, (self.n_documents, self.n_terms)
        )
        segments = self.segments.select(*Postings._fields, *_PAIR_COLUMNS)
        candidates = map_partitions(
            segments, search_partition, "item_id long, doc_id long, score long"
        )
        return top_n_per_group(
            candidates, ["item_id"], [F.desc("score"), "doc_id"], count
        )

    def _list_pairs(
        self, scoring: Bm25, queries: pa.Table, broadcast: BroadcastFn
    ) -> DataFrame:
        """Return a block's term pairs with their weights and query counts, excluding self-pairs."""
        block = self._weigh(scoring, queries, broadcast)
        is_pair = block.pairs[0] != block.pairs[1]
        term_ids = block.pairs.T[is_pair].ravel()
        query_counts = np.bincount(block.pair_numbers)[is_pair]
        offsets = 2 * np.arange(len(query_counts) + 1)
        pair_columns = (
            list_column(values[term_ids], offsets)
            for values in (block.vocabulary.to_numpy(), block.weights)
        )
        return self.segments.sparkSession.createDataFrame(
            pa.table([*pair_columns, query_counts], ["terms", "weights", "uses"])
        )

    def _weigh(
        self, scoring: Bm25, queries: pa.Table, broadcast: BroadcastFn
    ) -> QueryBlock:
        """Build an IDF-weighted query block. Ties are broken by hash, so a query has the same pairs in any block."""
        term_lists = queries["terms"].combine_chunks()
        term_ids, hashes = pd.factorize(term_lists.flatten().to_numpy(), sort=True)
        vocabulary = pd.Index(hashes)
        weights = scoring.weights(
            self._document_counts(broadcast(vocabulary), len(vocabulary)),
            self.n_documents,
        )
        return QueryBlock.of(
            vocabulary, weights, term_ids, term_lists.value_lengths().to_numpy()
        )

    def _document_counts(
        self, vocabulary: Broadcast, vocabulary_size: int
    ) -> np.ndarray:
        """Return the corpus-wide document frequency of each term in a block's vocabulary."""
        term_dictionaries = self.segments.select("terms", "sizes")
        partial_counts = map_partitions(
            term_dictionaries, partial(_count_terms, vocabulary), "term long, n long"
        )
        term_ids, sums = (
            column.to_numpy()
            for column in partial_counts.groupBy("term").sum("n").toArrow().columns
        )
        counts = np.zeros(vocabulary_size, np.int64)
        counts[term_ids] = sums
        return counts


def _build_queries(items: DataFrame) -> DataFrame:
    tokenised = add_text_columns(
        items.select(F.col("item_id").cast("long"), "text"),
        _extract_terms,
        "terms array<long>",
    )
    terms_by_item = tokenised.select(
        "item_id", F.explode("terms").alias("term")
    ).groupBy("item_id")
    return terms_by_item.agg(F.collect_set("term").alias("terms"))


def _extract_terms(texts: list[bytes]) -> Columns:
    words = Words.of(texts, LETTERS_AND_DIGITS)
    return [list_column(words.hashes.view(np.int64), words.offsets)]


def _count_terms(vocabulary: Broadcast, chunks: Iterable[tuple]) -> Iterator[Columns]:
    counts = np.zeros(len(vocabulary.value), np.int64)
    for hashes, sizes in chunks:
        term_ids = vocabulary.value.get_indexer(np.frombuffer(b"".join(hashes), TERM))
        np.add.at(
            counts,
            term_ids[term_ids >= 0],
            np.frombuffer(b"".join(sizes.to_pylist()), COUNT)[term_ids >= 0],
        )
    yield np.flatnonzero(counts), counts[counts > 0]


def _add_pair_maxima(
    shared: Broadcast, scoring: Bm25, totals: tuple[int, int], chunks: Iterable[tuple]
) -> Iterator[Columns]:
    """Append pair keys and maximum impacts to each segment. Each query in the broadcast block must be one term pair."""
    block = shared.value
    pair_ids = block.pair_numbers[::2]
    keys = block.pair_keys(scoring)[pair_ids].astype(TERM).tobytes()
    for chunk in chunks:
        maxima = []
        for postings in read_segments([chunk[: len(Postings._fields)]]):
            impact_lists = ImpactLists(
                postings, block, scoring, scoring.dampers(postings.lengths, *totals)
            )
            maxima.append(impact_lists.pair_maxima[pair_ids].astype(TERM).tobytes())
        yield *chunk, [keys] * len(maxima), maxima


def _read_segments_with_pairs(
    chunks: Iterable[tuple], query_pair_keys: pd.Index
) -> Iterator[tuple[Postings, StoredPairs]]:
    """Yield each segment's postings and its precomputed pairs that match ``query_pair_keys``."""
    for *columns, all_keys, all_maxima in chunks:
        for postings, *buffers in zip(
            read_segments([columns]), all_keys, all_maxima, strict=True
        ):
            keys, maxima = (
                np.frombuffer(value.as_py() or b"", TERM) for value in buffers
            )
            pair_ids = query_pair_keys.get_indexer(keys)
            yield postings, StoredPairs(pair_ids[pair_ids >= 0], maxima[pair_ids >= 0])


def _search_segments(
    shared: Broadcast,
    count: int,
    scoring: Bm25,
    totals: tuple[int, int],
    chunks: Iterable[tuple],
) -> Iterator[Columns]:
    """Yield a partition's top-k documents per query, carrying score thresholds over from one segment to the next."""
    block, item_ids = shared.value
    top_k = TopK(len(item_ids), count)
    for postings, stored_pairs in _read_segments_with_pairs(
        chunks, pd.Index(block.pair_keys(scoring))
    ):
        impact_lists = ImpactLists(
            postings,
            block,
            scoring,
            scoring.dampers(postings.lengths, *totals),
            stored_pairs,
        )
        doc_ids, hits = postings.doc_ids.to_numpy(), []
        for (term_ids, pair_ids), threshold in zip(
            block, top_k.thresholds.tolist(), strict=True
        ):
            doc_indices, scores = impact_lists.search(
                term_ids,
                impact_lists.bounds(term_ids, pair_ids),
                count,
                max(threshold, 1),
            )
            top_indices = np.lexsort((doc_ids[doc_indices], -scores))[:count]
            hits.append((doc_ids[doc_indices[top_indices]], scores[top_indices]))
        top_k.offer(
            counts_to_row_indices([len(ids) for ids, _ in hits]),
            *map(np.concatenate, zip(*hits, strict=True)),
        )
    query_indices, ids, scores = top_k.rows()
    yield item_ids.take(query_indices), ids, scores
