"""Top-k retrieval within an index segment using MaxScore (Turtle and Flood, 1995) with term-pair upper bounds.

A term's impact is its contribution to a document's score. MaxScore scans full posting lists only while the remaining
terms alone could put a document in the top k. After that it only looks up existing candidates, pruning each one as
soon as its upper bound falls below the score threshold.

Standard MaxScore bounds the remaining terms by the sum of their maximum impacts, as if one document attained them all.
This variant first intersects pairs of posting lists to find their maximum combined impact on any document. That is
often only slightly higher than either term's own maximum, so full scans stop earlier. These pair maxima can be
precomputed and stored in the segment.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pandas as pd

from hfc_analytics.llm.arrays import (
    mix64,
    counts_to_offsets,
    is_run_start,
    concat_ranges,
    counts_to_row_indices,
)
from hfc_analytics.llm.postings import Postings

_LOOKUP_BATCH_SIZE = 2**20


@dataclass(frozen=True)
class Bm25:
    """Fixed-point BM25, so scores and ties are independent of summation order. k1 is in tenths and b in percent."""

    k1: int = 20
    b: int = 50

    def weights(self, doc_frequencies: np.ndarray, n_documents: int) -> np.ndarray:
        """Return each term's inverse document frequency (IDF), scaled by 1000."""
        return np.floor(
            1000 * np.log((2 * n_documents + 2) / (2 * doc_frequencies + 1))
        ).astype(np.int64)

    def dampers(
        self, doc_lengths: np.ndarray, n_documents: int, n_terms: int
    ) -> np.ndarray:
        """Return each document's length norm: the term frequency at half saturation, scaled by 1000."""
        # The intermediate product can overflow 64 bits in a large corpus, although the quotient fits.
        relative_lengths = (
            doc_lengths.astype(object) * (self.b * n_documents) // n_terms
        )
        return self.k1 * (100 - self.b + relative_lengths.astype(np.int64))

    def impacts(
        self,
        weights: np.ndarray,
        term_frequencies: np.ndarray,
        length_norms: np.ndarray,
    ) -> np.ndarray:
        """Return each posting's score contribution, given its IDF weight, term frequency and length norm."""
        return weights * (
            10**9 * term_frequencies // (1000 * term_frequencies + length_norms)
        )


@dataclass(frozen=True)
class QueryBlock:
    """A batch of queries, flattened into ``sequence`` and delimited by ``offsets``, each sorted by descending weight.

    Term ids index into ``vocabulary`` and ``weights``. Each term is paired with the next in its query, and the last
    with itself. ``pairs`` holds the distinct pairs, and ``pair_numbers`` maps each ``sequence`` position to its pair.
    """

    vocabulary: pd.Index
    weights: np.ndarray
    sequence: np.ndarray
    offsets: np.ndarray
    pairs: np.ndarray
    pair_numbers: np.ndarray

    @classmethod
    def of(
        cls,
        vocabulary: pd.Index,
        weights: np.ndarray,
        term_ids: np.ndarray,
        query_lengths: np.ndarray,
    ) -> "QueryBlock":
        """Build a block by sorting and pairing each query's terms. Every query must have at least one term."""
        sequence = term_ids[
            np.lexsort(
                (term_ids, -weights[term_ids], counts_to_row_indices(query_lengths))
            )
        ]
        offsets = counts_to_offsets(query_lengths)
        next_terms = np.roll(sequence, -1)
        next_terms[offsets[1:] - 1] = sequence[offsets[1:] - 1]
        packed_pairs, pair_ids = np.unique(
            sequence << 32 | next_terms, return_inverse=True
        )
        return cls(
            vocabulary,
            weights,
            sequence,
            offsets,
            np.stack(np.divmod(packed_pairs, 2**32)),
            pair_ids,
        )

    def pair_keys(self, scoring: Bm25) -> np.ndarray:
        """Return each pair's lookup key. The hash includes the scoring parameters because the bound depends on them."""
        rare_hashes, common_hashes = self.vocabulary.to_numpy().view(np.uint64)[
            self.pairs
        ]
        return mix64(
            mix64(rare_hashes ^ np.uint64(scoring.k1 << 32 | scoring.b)) + common_hashes
        ).view(np.int64)

    def __iter__(self) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Iterate over the term ids and pair ids of each query."""
        return (
            (self.sequence[start:end], self.pair_numbers[start:end])
            for start, end in pairwise(self.offsets)
        )


class StoredPairs(NamedTuple):
    """A segment's precomputed pair ``maxima``, with ``numbers`` holding each pair's id in the query block."""

    numbers: np.ndarray = np.zeros(0, np.int64)
    maxima: np.ndarray = np.zeros(0, np.int64)


class ImpactLists:
    """A segment's scored posting lists for a query block, with the maximum impact of each term and term pair.

    Everything is computed before the block's queries run. Only pairs missing from ``stored_pairs`` are intersected.
    """

    def __init__(
        self,
        postings: Postings,
        block: QueryBlock,
        scoring: Bm25,
        length_norms: np.ndarray,
        stored_pairs: StoredPairs = StoredPairs(),
    ) -> None:
        term_ids = block.vocabulary.get_indexer(postings.terms)
        starts, sizes = np.zeros((2, len(block.vocabulary)), np.int64)
        matched = np.flatnonzero(term_ids >= 0)
        starts[term_ids[matched]], sizes[term_ids[matched]] = (
            counts_to_offsets(postings.sizes)[matched],
            postings.sizes[matched],
        )
        posting_indices = concat_ranges(starts, sizes)
        posting_terms = counts_to_row_indices(sizes)

        self._n_documents = len(length_norms)
        self._offsets = counts_to_offsets(sizes)
        self._documents = postings.documents[posting_indices].astype(np.int64)
        term_frequencies = postings.frequencies[posting_indices].astype(np.int64)
        self._impacts = scoring.impacts(
            block.weights[posting_terms],
            term_frequencies,
            length_norms[self._documents],
        )
        self.term_maxima = np.zeros(len(sizes), np.int64)
        np.maximum.at(self.term_maxima, posting_terms, self._impacts)

        self.pair_maxima = self.term_maxima[block.pairs[0]]
        is_missing = block.pairs[0] != block.pairs[1]
        self.pair_maxima[stored_pairs.numbers], is_missing[stored_pairs.numbers] = (
            stored_pairs.maxima,
            False,
        )
        if is_missing.any():
            self.pair_maxima[is_missing] = self._intersect(
                posting_terms << 32 | self._documents, *block.pairs[:, is_missing]
            )

    def bounds(self, term_ids: np.ndarray, pair_ids: np.ndarray) -> list[int]:
        """Return a score upper bound for each suffix of a query's terms, followed by a zero.

        Any split of a suffix into adjacent pairs and single terms gives a valid bound; the tightest is returned.
        """
        term_maxima = self.term_maxima[term_ids].tolist()
        pair_maxima = self.pair_maxima[pair_ids].tolist()
        upper_bounds = [0, 0]
        for term_max, pair_max in zip(
            reversed(term_maxima), reversed(pair_maxima), strict=True
        ):
            upper_bounds.append(
                min(upper_bounds[-1] + term_max, upper_bounds[-2] + pair_max)
            )
        return upper_bounds[:0:-1]

    def search(
        self, term_ids: np.ndarray, upper_bounds: list[int], count: int, min_score: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return documents and scores for a superset of the top ``count`` that reach ``min_score``, including ties."""
        accumulators = np.zeros(self._n_documents, np.int64)
        threshold = min_score
        n_essential = 0
        while upper_bounds[n_essential] >= threshold:
            doc_indices, impacts = self._list(term_ids[n_essential])
            accumulators[doc_indices] += impacts
            if (
                len(doc_indices)
                and len(top_scores := accumulators[accumulators > threshold]) >= count
            ):
                threshold = np.partition(top_scores, -count)[-count]
            n_essential += 1

        candidates = np.flatnonzero(
            accumulators >= threshold - upper_bounds[n_essential]
        )
        scores = accumulators[candidates]
        for term_id, remaining_bound in zip(
            term_ids[n_essential:], upper_bounds[n_essential + 1 :], strict=True
        ):
            if not len(candidates):
                break
            doc_indices, impacts = self._list(term_id)
            if len(doc_indices):
                positions = doc_indices[:-1].searchsorted(candidates)
                scores += impacts[positions] * (doc_indices[positions] == candidates)
            is_competitive = scores >= threshold - remaining_bound
            candidates = candidates[is_competitive]
            scores = scores[is_competitive]
        return candidates, scores

    def _list(self, term_id: int) -> tuple[np.ndarray, np.ndarray]:
        posting_slice = slice(self._offsets[term_id], self._offsets[term_id + 1])
        return self._documents[posting_slice], self._impacts[posting_slice]

    def _intersect(
        self, posting_keys: np.ndarray, rare_terms: np.ndarray, common_terms: np.ndarray
    ) -> np.ndarray:
        """Return each pair's maximum combined impact over the documents that contain one or both of its terms."""
        maxima = np.maximum(
            self.term_maxima[rare_terms], self.term_maxima[common_terms]
        )
        sizes = np.diff(self._offsets)[rare_terms]
        batch_starts = np.flatnonzero(
            is_run_start(counts_to_offsets(sizes)[:-1] // _LOOKUP_BATCH_SIZE)
        )
        for start, end in pairwise([*batch_starts, len(sizes)]):
            pair_indices = start + counts_to_row_indices(sizes[start:end])
            rare_indices = concat_ranges(
                self._offsets[rare_terms[start:end]], sizes[start:end]
            )
            probe_keys = (
                common_terms[pair_indices] << 32 | self._documents[rare_indices]
            )
            common_indices = posting_keys[:-1].searchsorted(probe_keys)
            in_both = posting_keys[common_indices] == probe_keys
            np.maximum.at(
                maxima,
                pair_indices[in_both],
                self._impacts[rare_indices[in_both]]
                + self._impacts[common_indices[in_both]],
            )
        return maxima
