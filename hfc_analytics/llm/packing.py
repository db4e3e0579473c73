"""Sequence packing: fit document pieces into few fixed-size sequences using one corpus-wide bin-packing plan."""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hfc_analytics.llm.arrays import counts_to_offsets
from hfc_analytics.llm.frames import share, unique_column_name
from hfc_analytics.llm.packing_plan import Run, plan_bins
from hfc_analytics.operators.ranking import add_row_number
from hfc_analytics.session import materialize


class _PlanSlots:
    """The slots of a packing plan, sorted by length so that the n-th shortest piece maps to the n-th slot."""

    def __init__(self, runs: Sequence[Run]) -> None:
        blocks, first_bin = [], 0
        for run in runs:
            offset = 0
            for length, copies in run.contents:
                blocks.append((length, first_bin, offset, copies, run.bins))
                offset += length * copies
            first_bin += run.bins
        self._blocks = np.array(sorted(blocks), np.int64).reshape(-1, 5)
        self._first_ranks = counts_to_offsets(self._blocks[:, 3] * self._blocks[:, 4])

    def find(self, ranks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the sequence id and the offset within that sequence for each zero-based rank."""
        block_indices = np.searchsorted(self._first_ranks, ranks, side="right") - 1
        length, first_bin, offset, copies, _ = self._blocks[block_indices].T
        bin_indices, copy_indices = np.divmod(
            ranks - self._first_ranks[block_indices], copies
        )
        return first_bin + bin_indices, offset + copy_indices * length


def pack_pieces(
    pieces: DataFrame,
    capacity: int,
    *,
    large_shares: Sequence[float] = (2 / 5, 1 / 3, 1 / 4),
    groups: int = 256,
) -> DataFrame:
    """Assign each row a zero-based ``sequence_id`` and an ``offset``, with no gaps between pieces and no overflow.

    ``pieces`` needs a ``doc_id`` and a ``length`` from 1 to ``capacity``, as produced by ``tokens.tokenize``; any other
    length raises ``ValueError``. Only the length histogram, at most ``capacity`` rows, is collected to the driver. It
    is packed by linear grouping once per value in ``large_shares`` (the large-item threshold as a fraction of the
    capacity), and the plan with the fewest bins is used. A range-partitioned sort then ranks the pieces, which avoids
    skew even when most have the same length, and each rank maps to a slot.

    Pieces of equal length are assigned in ``doc_id`` order, nulls first. Duplicate rows each get their own slot.
    """
    spark = pieces.sparkSession
    row_id_col = unique_column_name(pieces, "row")
    indexed = materialize(
        pieces.drop("sequence_id", "offset").withColumn(
            row_id_col, F.monotonically_increasing_id()
        )
    )

    length = F.col("length").cast("long")
    histogram = dict(
        indexed.groupBy(F.when(length.between(1, capacity), length)).count().collect()
    )
    if None in histogram:
        raise ValueError(
            f"{histogram[None]} pieces have no length from 1 to {capacity}"
        )
    plans = (
        plan_bins(histogram, capacity, large_share, groups)
        for large_share in large_shares
    )
    slots = share(
        spark, _PlanSlots(min(plans, key=lambda runs: sum(run.bins for run in runs)))
    )

    @F.arrow_udf("sequence_id long, offset long")
    def lookup_slots(ranks: pa.Array) -> pa.Array:
        return pa.StructArray.from_arrays(
            slots.value.find(ranks.to_numpy() - 1), ["sequence_id", "offset"]
        )

    ranked = add_row_number(
        indexed.select("length", "doc_id", row_id_col),
        [],
        ["length", "doc_id", row_id_col],
        "rank",
    )
    assignments = ranked.select(row_id_col, lookup_slots("rank").alias("place")).select(
        row_id_col, "place.*"
    )
    return indexed.join(assignments, row_id_col).drop(row_id_col)
