"""Tests for near-duplicate grouping, checked against all-pairs comparison."""

import random
from itertools import combinations

import numpy as np
import pytest

from hfc_analytics.llm import near_duplicates, queries
from hfc_analytics.llm.minhash import (
    ShingleSets,
    compute_lsh_buckets,
    compute_parity_bitmaps,
    compute_signatures,
)
from hfc_analytics.llm.near_duplicates import (
    SimilarityConfig,
    drop_near_duplicates,
    group_near_duplicates,
)
from tests.llm.corpus import (
    EDGE_CASE_DOCUMENTS,
    create_documents_df,
    generate_text,
    get_sample_corpus_path,
    read_sample_rows,
    sort_rows,
    tokenize_words,
)


def shingles(text):
    words = tokenize_words(text)
    return {
        tuple(words[start : start + 5])
        for start in range(max(len(words) - 4, bool(words)))
    }


def brute_force_duplicate_groups(documents, is_candidate=lambda left, right: True):
    shingle_sets = [set(map(hash, shingles(text))) for _, text in documents]
    groups = [{i} for i in range(len(shingle_sets))]
    for left, right in combinations(range(len(shingle_sets)), 2):
        overlap = len(shingle_sets[left] & shingle_sets[right])
        if (
            overlap
            and 100 * overlap >= 75 * len(shingle_sets[left] | shingle_sets[right])
            and is_candidate(left, right)
        ):
            for i in (merged := groups[left] | groups[right]):
                groups[i] = merged
    for (doc_id, _), doc_shingles, group in zip(
        documents, shingle_sets, groups, strict=True
    ):
        min_doc_id = min(
            (documents[i][0] for i in group if documents[i][0] is not None),
            default=None,
        )
        yield doc_id, len(doc_shingles), min_doc_id, doc_id == min_doc_id


def collect_duplicate_groups(spark, documents, config=SimilarityConfig()):
    return sort_rows(
        group_near_duplicates(create_documents_df(spark, documents), config)
        .drop("text_hash")
        .collect()
    )


def edited(text, num_edits, rng):
    words = text.split()
    for pos in rng.sample(range(len(words)), num_edits):
        words[pos] = str(rng.random())
    return " ".join(words)


@pytest.mark.parametrize("words", [12, 60, 2000])
def test_minhash_signatures_estimate_jaccard_similarity(words):
    texts = [
        " ".join(generate_text(seed, words).split()[start:]).encode()
        for seed in range(150)
        for start in (0, words // 4)
    ]
    signatures = compute_signatures(ShingleSets.of(texts, 5), 128)
    assert signatures.all()
    assert np.mean(signatures[0::2] == signatures[1::2]) == pytest.approx(
        1 - words // 4 / (words - 4), abs=0.015
    )


def test_bitmap_hamming_distance_is_tight_lower_bound_on_symmetric_difference():
    rng = random.Random(0)
    for num_words in range(20, 400, 7):
        texts = [
            generate_text(num_words, num_words),
            edited(
                generate_text(num_words, num_words + num_words // 10),
                num_words // 50,
                rng,
            ),
        ]
        bitmaps, offsets = compute_parity_bitmaps(
            ShingleSets.of([text.encode() for text in texts], 5)
        )
        hamming_distance = np.bitwise_count(
            np.bitwise_xor.reduce(bitmaps.view(np.uint64).reshape(-1, offsets[1]))
        ).sum()
        symmetric_diff_size = len(shingles(texts[0]) ^ shingles(texts[1]))
        assert 0.7 * symmetric_diff_size - 2 <= hamming_distance <= symmetric_diff_size


@pytest.mark.parametrize("max_task_links", [0, 1000])
def test_handles_edge_cases_transitive_matches_and_threshold_boundary(
    spark, monkeypatch, max_task_links
):
    monkeypatch.setattr(near_duplicates, "_MAX_TASK_LINKS", max_task_links)
    words = generate_text(1, 400).split()
    other_words = generate_text(2, 200).split()
    chained_docs = [
        (50 - step, " ".join(words[10 * step : 10 * step + 104])) for step in range(12)
    ]
    boundary_docs = [
        (60, " ".join(other_words[:104])),
        (61, " ".join(other_words[:79])),
        (62, " ".join(other_words[26:104])),
    ]
    mixed_case_and_short_docs = [
        (70, generate_text(1001, 90).replace("a", "A")),
        (71, "a b"),
        (72, "a b c"),
    ]
    documents = [
        *EDGE_CASE_DOCUMENTS,
        *chained_docs,
        *boundary_docs,
        *mixed_case_and_short_docs,
    ]
    assert collect_duplicate_groups(spark, documents) == sort_rows(
        brute_force_duplicate_groups(documents)
    )


def test_distinguishes_near_duplicates_from_partial_overlaps(spark):
    rng = random.Random(0)
    base_text = generate_text(1, 150)
    passage = generate_text(2, 100)
    texts = [base_text] * 100 + [
        edited(base_text, rng.randint(1, 7), rng) for _ in range(150)
    ]
    texts += [
        f"{passage} {generate_text(seed, rng.randint(10, 90))}"
        for seed in range(10, 200)
    ]
    documents = list(enumerate(rng.sample(texts, len(texts))))
    assert collect_duplicate_groups(spark, documents) == sort_rows(
        brute_force_duplicate_groups(documents)
    )


@pytest.mark.parametrize("rare_shingle", [0, 12, 64])
def test_finds_duplicate_pairs_when_neither_document_matches_bucket_hub(
    spark, monkeypatch, rare_shingle
):
    monkeypatch.setattr(near_duplicates, "_HUB_GROWTH", 4)
    monkeypatch.setattr(near_duplicates, "_SLICE_MEMBERS", 3)
    monkeypatch.setattr(near_duplicates, "_RARE_SHINGLE", rare_shingle)
    rng = random.Random(0)
    blocks = [generate_text(seed, 40) for seed in range(9)]
    documents = [
        (doc_id, " ".join(sorted(rng.sample(blocks, rng.randint(2, 6)))))
        for doc_id in range(45)
    ]
    buckets = compute_lsh_buckets(
        ShingleSets.of([text.encode() for _, text in documents], 5), 1, 1
    )[:, 0]
    expected = brute_force_duplicate_groups(
        documents, lambda left, right: buckets[left] == buckets[right]
    )
    assert collect_duplicate_groups(
        spark, documents, SimilarityConfig(bands=1, rows=1)
    ) == sort_rows(expected)


def test_candidate_pairs_scale_linearly_for_templated_pages_below_threshold(
    spark, monkeypatch
):
    template = generate_text(1, 80)
    original_possible_edges = near_duplicates._possible_edges
    pair_counts = []

    def spy_possible_edges(pairs_df, config):
        pair_counts[-1] += pairs_df.count()
        return original_possible_edges(pairs_df, config)

    monkeypatch.setattr(near_duplicates, "_possible_edges", spy_possible_edges)
    for num_pages in (1000, 4000):
        pair_counts.append(0)
        # Each page shares its header with one page and its footer with another, so it has no unique shingles.
        pages = [
            f"{generate_text(page // 2 + 9, 30)} {template} {generate_text((page + 1) // 2 + 9000, 30)}"
            for page in range(num_pages)
        ]
        assert collect_duplicate_groups(spark, enumerate(pages)) == sort_rows(
            (page, 136, page, True) for page in range(num_pages)
        )
    assert 0 < pair_counts[1] < 5 * pair_counts[0] < 50_000


def test_dedup_keeps_exactly_one_row_per_group(spark):
    text_a, text_b, text_c = (generate_text(seed, 80) for seed in range(3))
    documents = [
        (2, text_a),
        (1, text_a),
        (1, text_a),
        (None, text_a),
        (None, text_b),
        (None, text_b),
        (3, ""),
        (4, ""),
    ]
    deduped_rows = drop_near_duplicates(
        create_documents_df(spark, [*documents, (5, text_c), (5, f"{text_c} more")])
    ).collect()
    assert sort_rows(
        (row.doc_id, row.text.removesuffix(" more")) for row in deduped_rows
    ) == sort_rows([(1, text_a), (None, text_b), (3, ""), (4, ""), (5, text_c)])


def test_sample_corpus_groups_match_brute_force(spark):
    expected = brute_force_duplicate_groups(
        read_sample_rows("documents", "doc_id", "text")
    )
    assert sort_rows(
        queries.near_duplicate_groups(spark, get_sample_corpus_path()).collect()
    ) == sort_rows(expected)
