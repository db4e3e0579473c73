"""Mine (anchor, same-label positive, different-label hard negative) triplets for contrastive training.

Vectors are stored with their segment summaries and scanned in place. Anchors are broadcast in blocks, with one scan
for positives and one for negatives, and each task returns only its top-k rows. Labels are never used as a shuffle key.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hfc_analytics.llm.blocks import BroadcastFn, search_in_blocks
from hfc_analytics.llm.leaders import NO_SCORE, TopK
from hfc_analytics.llm.segment_summaries import (
    Pairs,
    Summarized,
    summarize,
    summary_schema,
)
from hfc_analytics.operators.ranking import top_n_per_group
from hfc_analytics.session import temporary_table

_TRIPLET_SCHEMA = "anchor_id long, positive_id long, rank int, negative_id long, positive_score long, negative_score long"
_MAX_SCORE = np.iinfo(np.int64).max

# Tiles are sized so that the score bounds for their anchors and rows fit in the CPU cache.
_TILE_ANCHORS, _TILE_ROWS = 128, 1024


@dataclass(frozen=True)
class MiningConfig:
    """Mining parameters, including the number of ``positives`` per anchor and ``negatives`` per positive.

    A negative must score at least ``min_percent`` of the positive's score, but no higher than the positive, since it
    might then be mislabelled. Scores are inner products of the vectors scaled by ``scale`` and floored to integers.
    ``segment_widths`` sets the pruning levels, from coarse to fine, and does not affect results.
    """

    positives: int = 5
    negatives: int = 5
    min_percent: int = 80
    scale: float = 256
    segment_widths: tuple[int, ...] = (64, 16, 4)


def mine_hard_negatives(
    vectors: DataFrame,
    is_anchor: Column,
    mining: MiningConfig = MiningConfig(),
    *,
    block_components: int = 2**21,
) -> DataFrame:
    """Mine exact triplets for the rows matching ``is_anchor``, using ``vec_id``, ``label`` and ``embedding``.

    An anchor's positives are the highest-scoring other rows with the same integer label. Each positive's negatives
    are the highest-scoring rows with a different label within its score range, ordered by ``rank``. Ties are broken by
    the smaller id. A positive with no negatives, such as one that scores below 0, produces no rows.

    Rows with a null id, label or vector, or with a null or non-finite component, are ignored. Shorter vectors are
    treated as zero-padded. Duplicate rows count as one anchor but as separate candidates, and a row with the anchor's
    id is never its positive. Other columns are dropped, and empty input yields no rows.

    Anchors are broadcast in blocks of ``block_components`` (about 15 MB by default), and the vectors are scanned twice
    per block.
    """
    components = F.col("embedding").cast("array<double>")
    # NaN sorts above every number, so the maximum absolute value detects both NaN and infinity.
    max_abs = F.greatest(F.array_max(components), -F.array_min(components), F.lit(0.0))
    is_valid = (
        F.array_size(F.array_compact(components)) == F.array_size(components)
    ) & (max_abs < float("inf"))
    key_cols = [F.col(name).cast("long") for name in ("vec_id", "label")]
    valid_vectors = vectors.filter(is_valid).select(
        *key_cols, is_anchor.alias("is_anchor"), components.alias("embedding")
    )

    def summarize_batches(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for *keys, embeddings in (batch.columns for batch in batches):
            columns = [
                *keys,
                *summarize(embeddings, mining.scale, mining.segment_widths),
            ]
            yield pa.record_batch(
                columns, [field.split()[0] for field in schema.split(", ")]
            )

    schema = f"vec_id long, label long, is_anchor boolean, {summary_schema(mining.segment_widths)}"
    with temporary_table(
        valid_vectors.dropna(subset=["vec_id", "label"]).mapInArrow(
            summarize_batches, schema
        )
    ) as stored:
        anchors = stored.filter("is_anchor").distinct()
        weight = F.array_size("components") + mining.positives * mining.negatives
        return search_in_blocks(
            anchors,
            weight,
            block_components,
            partial(_mine_block, stored, mining),
            _TRIPLET_SCHEMA,
        )


def _mine_block(
    stored: DataFrame, mining: MiningConfig, block: pa.Table, share: BroadcastFn
) -> DataFrame:
    anchors = share(
        _AnchorBlock(block.combine_chunks().to_batches()[0], mining.segment_widths)
    )

    def find_top_k(bounds: _SearchBounds) -> DataFrame:
        candidates = stored.mapInArrow(
            partial(_scan_top_k, anchors, share(bounds)),
            "search long, vec_id long, score long",
        )
        return top_n_per_group(
            candidates, ["search"], [F.desc("score"), "vec_id"], bounds.count
        )

    unbounded = np.full((len(block), 1), _MAX_SCORE)
    positives = find_top_k(
        _SearchBounds(-unbounded, unbounded, mining.positives, same_label=True)
    ).toArrow()
    idx = positives["search"].to_numpy(), positives["rank"].to_numpy() - 1
    positive_ids, min_scores, max_scores = (
        np.full((len(block), mining.positives), fill_value)
        for fill_value in (0, _MAX_SCORE, NO_SCORE)
    )
    positive_ids[idx], max_scores[idx] = (
        positives["vec_id"].to_numpy(),
        positives["score"].to_numpy(),
    )
    min_scores[idx] = -(-max_scores[idx].astype(object) * mining.min_percent // 100)

    negatives = find_top_k(
        _SearchBounds(min_scores, max_scores, mining.negatives, same_label=False)
    )
    searches = share(
        (
            np.repeat(block["vec_id"].to_numpy(), mining.positives),
            positive_ids.ravel(),
            max_scores.ravel(),
        )
    )
    return negatives.mapInArrow(partial(_build_triplets, searches), _TRIPLET_SCHEMA)


class _AnchorBlock:
    """A block of anchors split into tiles, each a (row slice, ids, labels, vectors) tuple."""

    def __init__(self, block: pa.RecordBatch, widths: tuple[int, ...]) -> None:
        self.widths = widths
        self.size = int(block["components"].value_lengths().to_numpy().max())
        tile_slices = (
            slice(start, start + _TILE_ANCHORS)
            for start in range(0, len(block), _TILE_ANCHORS)
        )
        self.tiles = [(tile, *self.unpack(block[tile])) for tile in tile_slices]

    def unpack(
        self, batch: pa.RecordBatch
    ) -> tuple[np.ndarray, np.ndarray, Summarized]:
        """Return a stored batch's ids, labels and vectors, limited to the largest anchor dimension."""
        return (
            batch["vec_id"].to_numpy(),
            batch["label"].to_numpy(),
            Summarized.of(batch, self.widths, self.size),
        )


@dataclass(frozen=True)
class _SearchBounds:
    """Score bounds with one row per anchor and one column per search. Each search returns the top ``count`` rows."""

    lows: np.ndarray
    highs: np.ndarray
    count: int
    same_label: bool


def _scan_top_k(
    shared_anchors: Broadcast, shared: Broadcast, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield a partition's top-k rows per search. As results accumulate, lower bounds rise and prune more pairs."""
    anchors = shared_anchors.value
    bounds = shared.value
    top_k = TopK(bounds.lows.size, bounds.count)
    searches_per_anchor = bounds.lows.shape[1]
    tiles = (
        batch[start : start + _TILE_ROWS]
        for batch in batches
        for start in range(0, len(batch), _TILE_ROWS)
    )
    for ids, labels, vectors in map(anchors.unpack, tiles):
        for tile, anchor_ids, anchor_labels, anchor_vectors in anchors.tiles:
            min_scores = np.maximum(
                bounds.lows[tile],
                top_k.thresholds.reshape(-1, searches_per_anchor)[tile],
            )
            max_scores = bounds.highs[tile]
            labels_match = anchor_labels[:, None] == labels
            eligible = (
                labels_match & (anchor_ids[:, None] != ids)
                if bounds.same_label
                else ~labels_match
            )
            pairs = Pairs(anchor_vectors, vectors, eligible)
            score_range = (min_scores.min(axis=1), max_scores.max(axis=1))
            pairs.filter(*score_range)
            anchor_idx, row_idx, scores = pairs.score(*score_range)
            pair_idx, search_idx = np.nonzero(
                (scores[:, None] >= min_scores[anchor_idx])
                & (scores[:, None] <= max_scores[anchor_idx])
            )
            top_k.offer(
                (tile.start + anchor_idx[pair_idx]) * searches_per_anchor + search_idx,
                ids[row_idx[pair_idx]],
                scores[pair_idx],
            )
    yield pa.record_batch(list(top_k.rows()), ["search", "vec_id", "score"])


def _build_triplets(
    searches: Broadcast, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        anchor_ids, positive_ids, positive_scores = (
            column[batch["search"].to_numpy()] for column in searches.value
        )
        yield pa.record_batch(
            {
                "anchor_id": anchor_ids,
                "positive_id": positive_ids,
                "rank": batch["rank"],
                "negative_id": batch["vec_id"],
                "positive_score": positive_scores,
                "negative_score": batch["score"],
            }
        )
