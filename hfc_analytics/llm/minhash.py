"""Word shingle sets and their MinHash signatures, using one-permutation hashing with optimal densification."""

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import pairwise

import numpy as np

from hfc_analytics.llm.arrays import (
    GOLDEN_GAMMA,
    mix64,
    counts_to_offsets,
    is_run_start,
    concat_ranges,
    counts_to_row_indices,
    window_hashes,
)
from hfc_analytics.llm.words import Words

_PROBE_BATCH_SIZE = 2**19


@dataclass(frozen=True)
class ShingleSets:
    """Distinct shingles for a batch of texts, stored as 64-bit hashes in ascending order within each text."""

    hashes: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: Sequence[bytes], width: int) -> "ShingleSets":
        """Build shingles of ``width`` words, lowercasing ASCII letters.

        A text with fewer words yields a single shingle, and a text with no words yields none.
        """
        words = Words.of(texts)
        # Zero-pad each text so that shingles never cross text boundaries and short texts still fill one shingle.
        padded_offsets = counts_to_offsets(words.counts + width - 1)
        padded = np.zeros(padded_offsets[-1], np.uint64)
        padded[concat_ranges(padded_offsets[:-1], words.counts)] = words.hashes
        counts = np.maximum(words.counts - width + 1, words.counts > 0)
        hashes = window_hashes(padded, width)[
            concat_ranges(padded_offsets[:-1], counts)
        ]
        offsets = counts_to_offsets(counts)
        for start, end in pairwise(offsets.tolist()):
            hashes[start:end].sort()
        distinct_mask = is_run_start(hashes)
        distinct_mask[offsets[:-1][counts > 0]] = True
        return cls(hashes[distinct_mask], counts_to_offsets(distinct_mask)[offsets])

    @property
    def sizes(self) -> np.ndarray:
        """The number of shingles in each set."""
        return np.diff(self.offsets)

    def each(self) -> list[np.ndarray]:
        """Return one array of shingle hashes per set."""
        return [
            self.hashes[start:end] for start, end in pairwise(self.offsets.tolist())
        ]


def compute_signatures(shingle_sets: ShingleSets, n_bins: int) -> np.ndarray:
    """Return a MinHash signature of ``n_bins`` values for each set. Empty sets get all zeros.

    The hash range is split into bins, and each bin keeps its minimum hash (Li, Owen and Zhang, 2012). Each empty bin
    follows its own random probe sequence, shared by all sets, and copies the first non-empty bin (Shrivastava, 2017).
    The probability that two signatures match in a bin then equals the Jaccard similarity of their sets.
    """
    cells = counts_to_row_indices(shingle_sets.sizes) * n_bins + _hashes_to_bins(
        shingle_sets.hashes, n_bins
    )
    is_min = is_run_start(cells)
    signatures = np.zeros(len(shingle_sets.sizes) * n_bins, np.uint64)
    is_filled = np.zeros(len(shingle_sets.sizes) * n_bins, bool)
    signatures[cells[is_min]], is_filled[cells[is_min]] = (
        shingle_sets.hashes[is_min],
        True,
    )

    empty_cells = np.flatnonzero(~is_filled & np.repeat(shingle_sets.sizes > 0, n_bins))
    n_probed = 0
    while len(empty_cells):
        n_attempts = max(min(n_probed + 2, _PROBE_BATCH_SIZE // len(empty_cells)), 1)
        seeds = np.arange(
            n_probed * n_bins, (n_probed + n_attempts) * n_bins, dtype=np.uint64
        ).reshape(n_attempts, n_bins)
        empty_bins = empty_cells % n_bins
        probes = (
            _hashes_to_bins(mix64((seeds + 1) * GOLDEN_GAMMA), n_bins).T[empty_bins]
            + (empty_cells - empty_bins)[:, None]
        )
        source_cells = probes[
            np.arange(len(empty_cells)), is_filled[probes].argmax(axis=1)
        ]
        has_source = is_filled[source_cells]
        signatures[empty_cells[has_source]] = signatures[source_cells[has_source]]
        empty_cells = empty_cells[~has_source]
        n_probed = n_probed + n_attempts
    return signatures.reshape(-1, n_bins)


def compute_lsh_buckets(
    shingle_sets: ShingleSets, n_bands: int, rows_per_band: int
) -> np.ndarray:
    """Return one LSH bucket per set and band, hashed from the band index and its ``rows_per_band`` MinHash values."""
    signatures = compute_signatures(shingle_sets, n_bands * rows_per_band).reshape(
        -1, rows_per_band, n_bands
    )
    buckets = np.arange(n_bands, dtype=np.uint64)
    for row in range(rows_per_band):
        buckets = mix64(buckets * GOLDEN_GAMMA + signatures[:, row])
    return buckets.view(np.int64)


def compute_parity_bitmaps(
    shingle_sets: ShingleSets, width: int | None = None
) -> tuple[np.ndarray, np.ndarray]:
    """Return a parity bitmap for each set, as a flat array of 64-bit words and its offsets.

    Each bitmap has ``width`` words. By default, the width is a power of two that gives 4 to 8 bits per shingle.

    Each shingle flips one bit, so the Hamming distance between two bitmaps is a lower bound on the size of their sets'
    symmetric difference (Sandes, Teodoro and Melo, 2020). XORing a bitmap's halves gives the set's half-width bitmap.
    """
    widths = 1 << np.ceil(np.log2(np.maximum(shingle_sets.sizes / 16, 1))).astype(
        np.int64
    )
    widths = widths if width is None else np.full_like(widths, width)
    offsets = counts_to_offsets(widths)
    set_indices = counts_to_row_indices(shingle_sets.sizes)
    words = np.zeros(offsets[-1], np.uint64)
    word_indices = (shingle_sets.hashes >> 6).view(np.int64) & (widths[set_indices] - 1)
    np.bitwise_xor.at(
        words,
        offsets[set_indices] + word_indices,
        np.uint64(1) << (shingle_sets.hashes & 63),
    )
    return words.view(np.int64), offsets


def _hashes_to_bins(hashes: np.ndarray, n_bins: int) -> np.ndarray:
    """Map each hash to a bin index. The mapping is monotonic, so sorted hashes give sorted bins."""
    return ((hashes >> 32) * np.uint64(n_bins) >> 32).view(np.int64)
