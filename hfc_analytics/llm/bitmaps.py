"""Bitmap prefilter that lets most non-matching rows skip a join."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_CELLS = 2**20


@dataclass(frozen=True)
class HashBitmap:
    """An 8 MB broadcast bitmap for approximate membership tests on any number of 64-bit hashes.

    Like a Bloom filter, it has no false negatives. The false positive rate is about one in seven at ten million
    hashes, and the subsequent join removes those false positives.
    """

    cells: Broadcast

    @classmethod
    def of(cls, rows: DataFrame, hashes: Column) -> "HashBitmap":
        """Build and broadcast a bitmap from the ``hashes`` of all ``rows``."""
        cell_index = F.shiftright("hash", 6).bitwiseAND(_CELLS - 1)
        by_cell = rows.select(hashes.alias("hash")).groupBy(cell_index)
        cell_masks = by_cell.agg(
            F.bit_or(F.expr("shiftleft(1L, int(hash & 63))"))
        ).toArrow()
        cells = np.zeros(_CELLS, np.int64)
        cells[cell_masks[0].to_numpy()] = cell_masks[1].to_numpy()
        return cls(rows.sparkSession.sparkContext.broadcast(cells))

    def marks(self, hashes: np.ndarray) -> np.ndarray:
        """Return a boolean mask of the signed ``hashes`` that may be in the bitmap."""
        cells = self.cells.value
        return (cells.take((hashes >> 6) & (len(cells) - 1)) >> (hashes & 63)) & 1 == 1

    def may_hold(self, hashes: Column) -> Column:
        """Apply ``marks`` to a hash column, which must not contain nulls."""

        def might_contain(values: pa.Array) -> pa.Array:
            return pa.array(self.marks(values.to_numpy()))

        return F.arrow_udf(might_contain, "boolean")(hashes)
