"""Tests for hard-negative mining, checked against all-pairs scoring. All vectors built here are synthetic."""

import math
import random
from operator import mul

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from hfc_analytics.llm import queries
from hfc_analytics.llm.hard_negatives import MiningConfig, mine_hard_negatives
from hfc_analytics.llm.segment_summaries import (
    Pairs,
    Summarized,
    summarize,
    summary_schema,
)
from tests.llm.corpus import get_sample_corpus_path, read_sample_rows, sort_rows

SCHEMA = "vec_id long, label int, embedding array<double>"


def brute_force_triplets(rows, anchor_interval):
    def is_valid(vec_id, label, vector):
        return None not in (vec_id, label, vector) and all(
            x is not None and math.isfinite(x) for x in vector
        )

    rows = [
        (row[0], row[1], tuple(math.floor(256 * x) for x in row[2]))
        for row in rows
        if is_valid(*row)
    ]
    triplets = []
    for anchor_id, anchor_label, anchor_vector in {
        row for row in rows if row[0] % anchor_interval == 0
    }:
        scored = [
            (sum(map(mul, anchor_vector, vector)), vec_id, label)
            for vec_id, label, vector in rows
        ]
        scored.sort(key=lambda row: (-row[0], row[1]))
        for positive_score, positive_id, _ in [
            row for row in scored if row[2] == anchor_label and row[1] != anchor_id
        ][:5]:
            negatives = [
                row
                for row in scored
                if row[2] != anchor_label
                and 80 * positive_score <= 100 * row[0] <= 100 * positive_score
            ]
            triplets += [
                (anchor_id, positive_id, rank, row[1], positive_score, row[0])
                for rank, row in enumerate(negatives[:5], 1)
            ]
    return sort_rows(triplets)


def build_all_pairs(left_vectors, right_vectors, widths):
    def build_summaries(vectors):
        column_names = [
            field.split()[0] for field in summary_schema(widths).split(", ")
        ]
        batch = pa.record_batch(
            summarize(pa.array(vectors, pa.list_(pa.float64())), 1, widths),
            column_names,
        )
        return Summarized.of(batch, widths, max(map(len, left_vectors)))

    return Pairs(
        build_summaries(left_vectors),
        build_summaries(right_vectors),
        np.ones((len(left_vectors), len(right_vectors)), bool),
    )


components = st.integers(-3, 3) | st.integers(-(2**28), 2**28)
vector_lists = st.lists(st.lists(components, max_size=20), min_size=1, max_size=25)


@given(vector_lists, vector_lists)
def test_pruning_keeps_pairs_exactly_at_score_thresholds(left_vectors, right_vectors):
    dot_products = np.array(
        [
            [sum(map(mul, left, right)) for right in right_vectors]
            for left in left_vectors
        ],
        np.int64,
    )
    pairs = build_all_pairs(left_vectors, right_vectors, (8, 2, 1))
    thresholds = dot_products[:, 0]
    pairs.filter(thresholds, thresholds)
    *pair_indices, scores = pairs.score(thresholds, thresholds)
    assert np.array_equal(pair_indices, np.nonzero(dot_products == thresholds[:, None]))
    assert np.array_equal(scores, thresholds[pair_indices[0]])


def test_finer_segments_prune_more_pairs_of_smooth_vectors():
    smooth_vectors = np.random.default_rng(1).normal(size=(400, 8)).repeat(8, axis=1)
    vectors = np.rint(
        smooth_vectors / np.linalg.norm(smooth_vectors, axis=1, keepdims=True) * 256
    ).tolist()
    candidate_counts = []
    for widths in ((64,), (64, 16), (64, 16, 4)):
        pairs = build_all_pairs(vectors[:10], vectors, widths)
        pairs.filter(np.full(10, 56_000), np.full(10, 70_000))
        candidate_counts.append(len(pairs))
    assert (
        4000 > candidate_counts[0] > candidate_counts[1] > candidate_counts[2]
        and candidate_counts[2] < 40
    )


@pytest.mark.parametrize(
    "widths, block_components", [((64, 16, 4), 2**21), ((4, 2, 1), 3000)]
)
def test_triplets_match_brute_force_with_edge_cases_ties_and_skew(
    spark, widths, block_components
):
    rng = random.Random(2)
    rows = [
        (vec_id, vec_id % 3, [rng.randint(-4, 4) / 8 for _ in range(6)])
        for vec_id in range(-20, 900)
    ]
    rows += [
        (vec_id, 1, [0.5, 0.25, 0.0, 0.0, -0.5, 0.1]) for vec_id in range(900, 1400)
    ]
    rows += [
        (2000, None, [1.0]),
        (2010, 1, None),
        (None, 1, [9.0] * 6),
        (2020, 2, [1.0, None]),
        (2030, 0, []),
    ]
    rows += [
        (2040 + offset, 2, [1.0, non_finite])
        for offset, non_finite in enumerate([math.nan, math.inf, -math.inf])
    ]
    rows += [
        (2050, 0, [0.5]),
        (2060, 0, [0.3] * 70),
        (2070, 7, [0.5] * 6),
        (2080, 8, [1.0]),
        (2081, 8, [-1.0]),
    ]
    rows += [*rows[20:60], (0, 2, [0.25] * 6), (2090, 0, [3e6] * 6)]
    rng.shuffle(rows)
    conflicting_columns = {
        name: F.lit("x")
        for name in ("score", "rank", "is_anchor", "norm", "components")
    }
    vectors_df = (
        spark.createDataFrame(rows, SCHEMA)
        .coalesce(1 if widths[0] == 64 else 3)
        .withColumns(conflicting_columns)
    )
    config = MiningConfig(segment_widths=widths)
    is_anchor = F.col("vec_id") % 10 == 0
    result_df = mine_hard_negatives(
        vectors_df, is_anchor, config, block_components=block_components
    )
    assert sort_rows(result_df.collect()) == brute_force_triplets(rows, 10) != []


@pytest.mark.parametrize(
    "rows", [[], [(1, 1, [1.0])], [(0, 1, [1.0])], [(0, 1, []), (1, 1, [])]]
)
def test_too_few_rows_yield_no_triplets(spark, rows):
    result_df = queries.mine_triplets(spark.createDataFrame(rows, SCHEMA))
    assert result_df.collect() == []
    assert result_df.columns == [
        "anchor_id",
        "positive_id",
        "rank",
        "negative_id",
        "positive_score",
        "negative_score",
    ]


def test_summarize_raises_if_dot_product_could_overflow():
    with pytest.raises(OverflowError):
        summarize(pa.array([[1e30]]), 256, (4,))


def test_sample_embedding_triplets_match_brute_force(spark):
    expected = brute_force_triplets(
        read_sample_rows("embeddings", "vec_id", "label", "embedding"), 100
    )
    assert (
        sort_rows(
            queries.hard_negative_triplets(spark, get_sample_corpus_path()).collect()
        )
        == expected
        != []
    )
