"""Inner product bounds from per-segment means and standard deviations (Hwang, Han and Ahn, 2012).

For a segment of n components, x . y = n (mean(x) mean(y) + r std(x) std(y)), where the correlation r lies in [-1, 1].
Summing over segments gives lower and upper bounds on the full inner product from two statistics per segment. Shorter
segments give tighter bounds but cost more, so finer levels only evaluate the pairs that coarser levels did not prune.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from hfc_analytics.llm.arrays import (
    list_column,
    counts_to_offsets,
    concat_ranges,
    counts_to_row_indices,
)

# While more than this fraction of pairs remains, a dense matrix product is cheaper than gathering their rows.
_SPARSE_FRACTION = 1 / 16
_EXACT_DOUBLE_LIMIT = 2.0**52
_MAX_NORM = 2.0**31


def summary_schema(widths: Sequence[int]) -> str:
    """Return the DDL schema of the ``summarize`` output for the given segment widths."""
    levels = (
        f"means_{width} array<float>, deviations_{width} array<float>"
        for width in widths
    )
    return ", ".join(["components array<int>, norm double", *levels])


def summarize(
    vectors: pa.ListArray, scale: float, widths: Sequence[int]
) -> list[pa.Array]:
    """Quantize finite vectors to ``floor(x * scale)`` and return them with their norms and segment statistics.

    The last segment is zero-padded. Raises ``OverflowError`` if a vector's inner products could overflow 64 bits.
    """
    sizes = vectors.value_lengths().to_numpy()
    values = np.floor(vectors.flatten().to_numpy().astype(np.float64) * scale)
    norms = np.sqrt(
        np.bincount(counts_to_row_indices(sizes), np.square(values), len(sizes))
    )
    if (norms >= _MAX_NORM).any():
        raise OverflowError(
            f"At a scale of {scale}, some vector is too long for 64-bit inner products"
        )
    columns = [
        list_column(values.astype(np.int32), counts_to_offsets(sizes)),
        pa.array(norms),
    ]
    for width in widths:
        offsets = counts_to_offsets(-(-sizes // width))
        segments = np.zeros((offsets[-1], width))
        segments.ravel()[concat_ranges(offsets[:-1] * width, sizes)] = values
        columns += [
            list_column(stat(segments, axis=1).astype(np.float32), offsets)
            for stat in (np.mean, np.std)
        ]
    return columns


@dataclass(frozen=True)
class Summarized:
    """Vector summaries, one row per vector. ``levels`` holds (width, means, standard deviations) per segment width."""

    components: np.ndarray
    norms: np.ndarray
    levels: Sequence[tuple[int, np.ndarray, np.ndarray]]

    @classmethod
    def of(cls, batch: pa.RecordBatch, widths: Sequence[int], dim: int) -> "Summarized":
        """Build from a ``summary_schema`` batch, truncating or zero-padding to match vectors of dimension ``dim``."""
        levels = [
            (
                width,
                *(
                    _matrix(batch[f"{stat}_{width}"], -(-dim // width))
                    for stat in ("means", "deviations")
                ),
            )
            for width in widths
        ]
        return cls(
            _matrix(batch["components"], dim),
            batch["norm"].to_numpy().astype(np.float32),
            levels,
        )


class Pairs:
    """Candidate pairs of ``left`` and ``right`` vectors, stored as a dense mask and, once sparse, as index arrays."""

    def __init__(
        self, left: Summarized, right: Summarized, candidate_mask: np.ndarray
    ) -> None:
        self._left = left
        self._right = right
        self._is_open = candidate_mask
        self._lefts, self._rights = np.ogrid[: len(left.norms), : len(right.norms)]

    def __len__(self) -> int:
        return np.count_nonzero(self._is_open)

    def filter(self, lower: np.ndarray, upper: np.ndarray) -> None:
        """Prune, level by level, pairs whose inner product cannot fall within their left vector's bounds."""
        lower = lower.astype(np.float32)
        upper = upper.astype(np.float32)
        for (width, *left), (_, *right) in zip(
            self._left.levels, self._right.levels, strict=True
        ):
            estimates, margins = (
                self._products(width * lhs, rhs)
                for lhs, rhs in zip(left, right, strict=True)
            )
            # Rounding error must never prune a pair; it is less than this fraction of the product of the norms.
            tolerance = (left[0].shape[1] + 8) * np.finfo(np.float32).eps
            margins += (
                tolerance
                * self._left.norms[self._lefts]
                * self._right.norms[self._rights]
            )
            self._keep(
                (estimates + margins >= lower[self._lefts])
                & (estimates - margins <= upper[self._lefts])
            )

    def score(
        self, lower: np.ndarray, upper: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the left index, right index and exact inner product of each candidate pair within the bounds."""
        max_product = float(self._left.norms.max(initial=0)) * float(
            self._right.norms.max(initial=0)
        )
        dtype = np.float64 if max_product < _EXACT_DOUBLE_LIMIT else np.int64
        scores = self._products(
            self._left.components.astype(dtype), self._right.components.astype(dtype)
        )
        in_bounds = (scores >= lower.astype(dtype)[self._lefts]) & (
            scores <= upper.astype(dtype)[self._lefts]
        )
        matches = np.nonzero(self._is_open & in_bounds)
        left_indices, right_indices = np.broadcast_arrays(self._lefts, self._rights)
        return (
            left_indices[matches],
            right_indices[matches],
            scores[matches].astype(np.int64),
        )

    def _products(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        if self._is_open.ndim == 2:
            return left @ right.T
        return np.einsum("ij,ij->i", left[self._lefts], right[self._rights])

    def _keep(self, mask: np.ndarray) -> None:
        self._is_open = self._is_open & mask
        if (
            self._is_open.ndim == 1
            or len(self) <= _SPARSE_FRACTION * self._is_open.size
        ):
            self._lefts, self._rights = (
                rows[self._is_open]
                for rows in np.broadcast_arrays(self._lefts, self._rights)
            )
            self._is_open = np.ones(len(self._lefts), bool)


def _matrix(lists: pa.ListArray, width: int) -> np.ndarray:
    """Convert a list array to a matrix, truncating or zero-padding each row to ``width`` values."""
    sizes = lists.value_lengths().to_numpy()
    values = lists.flatten().to_numpy()
    if (sizes == width).all():
        return values.reshape(len(sizes), width)
    matrix = np.zeros((len(sizes), width), values.dtype)
    matrix[np.arange(width) < sizes[:, None]] = values[
        concat_ranges(counts_to_offsets(sizes)[:-1], np.minimum(sizes, width))
    ]
    return matrix
