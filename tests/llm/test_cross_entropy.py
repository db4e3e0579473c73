"""Tests for cross-entropy difference scoring, checked against dictionary-based bigram models."""

import math
import zlib
from collections import Counter, defaultdict
from itertools import pairwise
from statistics import median

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from hfc_analytics.llm import bitmaps, cross_entropy, queries
from hfc_analytics.llm.cross_entropy import MatchedModels
from tests.llm.corpus import (
    EDGE_CASE_DOCUMENTS,
    create_documents_df,
    generate_text,
    get_sample_corpus_path,
    read_sample_rows,
    tokenize_words,
)


def brute_force_cross_entropy(target, background, eval_docs, discount):
    word_counts = Counter(
        word for _, text in background for word in tokenize_words(text)
    )
    vocabulary = {word for word, count in word_counts.items() if count > 1}

    def extract_bigrams(text):
        tokens = [
            word if word in vocabulary else "unknown" for word in tokenize_words(text)
        ]
        return list(pairwise(["edge", *tokens, "edge"])) if tokens else []

    def fit_model(documents):
        bigram_counts = Counter(
            bigram for _, text in documents for bigram in extract_bigrams(text)
        )
        distinct_successors = Counter(context for context, _ in bigram_counts)
        context_counts = Counter(context for context, _ in bigram_counts.elements())
        unigram_counts = Counter(token for _, token in bigram_counts.elements())
        smoothed_total = bigram_counts.total() + len(vocabulary) + 2

        def compute_loss(context, token):
            probability = (unigram_counts[token] + 1) / smoothed_total
            if context_counts[context]:
                discounted_count = max(bigram_counts[context, token] - discount, 0)
                probability = (
                    discounted_count
                    + discount * distinct_successors[context] * probability
                ) / context_counts[context]
            return -math.log2(probability)

        return compute_loss

    def get_fold(text):
        return zlib.crc32((text or "").encode()) % 2

    out_of_fold_models = [
        fit_model(row for row in target if get_fold(row[1]) != fold) for fold in (0, 1)
    ]
    background_model = fit_model(background)
    losses_by_id = defaultdict(list)
    for doc_id, text in eval_docs:
        target_model = out_of_fold_models[get_fold(text)]
        losses_by_id[doc_id] += [
            (target_model(*bigram), background_model(*bigram))
            for bigram in extract_bigrams(text)
        ]
    for doc_id, losses in losses_by_id.items():
        target_loss, background_loss = (
            sum(pair[i] for pair in losses) / max(len(losses), 1) for i in (0, 1)
        )
        yield doc_id, pytest.approx(
            (len(losses), target_loss, background_loss, target_loss - background_loss)
        )


@pytest.mark.parametrize(
    ("discount", "broadcast"), [(1.0, 10**6), (0.7, 200), (1.0, 0)]
)
def test_scores_match_brute_force_for_any_bigram_broadcast_limit(
    spark, discount, broadcast
):
    sample = read_sample_rows("documents", "doc_id", "text")
    target = sample[:60] + EDGE_CASE_DOCUMENTS[:11]
    background = sample[:150] + EDGE_CASE_DOCUMENTS
    eval_docs = sample[:200] + EDGE_CASE_DOCUMENTS
    options = {"discount": discount, "max_broadcast_bigrams": broadcast}
    models = MatchedModels.fit(
        create_documents_df(spark, target),
        create_documents_df(spark, background),
        **options
    )
    assert len(models.frequent.value[0]) <= broadcast
    actual = {
        row.doc_id: row[1:]
        for row in models.score(create_documents_df(spark, eval_docs)).collect()
    }
    assert actual == dict(
        brute_force_cross_entropy(target, background, eval_docs, discount)
    )


def test_vocabulary_includes_all_repeated_words_in_large_corpus(spark):
    docs = [(doc_id, generate_text(doc_id, 2000)) for doc_id in range(45)] * 2
    target = docs[:20] + [
        (doc_id, generate_text(doc_id, 500)) for doc_id in range(40, 50)
    ]
    assert len({word for _, text in docs for word in tokenize_words(text)}) > 2**16
    background_df = create_documents_df(spark, docs)
    rows = (
        MatchedModels.fit(create_documents_df(spark, target), background_df)
        .score(background_df)
        .collect()
    )
    assert {row.doc_id: row[1:] for row in rows} == dict(
        brute_force_cross_entropy(target, docs, docs, 1.0)
    )


@pytest.mark.parametrize("broadcast", [0, 5])
def test_scores_match_brute_force_with_low_word_broadcast_limit(
    spark, monkeypatch, broadcast
):
    # A saturated bitmap yields false positives, so many out-of-vocabulary words also reach the join.
    monkeypatch.setattr(bitmaps, "_CELLS", 16)
    monkeypatch.setattr(cross_entropy, "_ENCODED_BYTES_PER_BUCKET", 2**15)
    sample = read_sample_rows("documents", "doc_id", "text")
    target = sample[:60] + EDGE_CASE_DOCUMENTS[:11]
    background = sample[30:150] + EDGE_CASE_DOCUMENTS
    eval_docs = sample[:200] + EDGE_CASE_DOCUMENTS
    options = {
        "discount": 0.7,
        "max_broadcast_words": broadcast,
        "max_broadcast_bigrams": 50,
    }
    models = MatchedModels.fit(
        create_documents_df(spark, target),
        create_documents_df(spark, background),
        **options
    )
    assert len(models.vocabulary.frequent.value) == broadcast
    actual = {
        row.doc_id: row[1:]
        for row in models.score(create_documents_df(spark, eval_docs)).collect()
    }
    assert actual == dict(brute_force_cross_entropy(target, background, eval_docs, 0.7))


@given(st.lists(st.integers(-9, 9)), st.lists(st.integers(-9, 9)))
def test_merge_counts_sums_by_key(left_keys, right_keys):
    *partial_counts, expected = (
        np.unique(np.array(keys, int), return_counts=True)
        for keys in (left_keys, right_keys, left_keys + right_keys)
    )
    assert np.array_equal(cross_entropy._merge_counts(*partial_counts), expected)


def test_empty_target_yields_uniform_model(spark):
    docs_df = create_documents_df(spark, [(1, "a b c")])
    assert MatchedModels.fit(create_documents_df(spark, []), docs_df).score(
        docs_df
    ).first().target_loss == pytest.approx(1)


def test_target_membership_does_not_leak_into_document_score(spark):
    sample = read_sample_rows("documents", "doc_id", "text")[:80]
    held_out_ids = {
        doc_id for doc_id, text in sample[:20] if zlib.crc32(text.encode()) % 2
    }
    conflicting_columns = dict.fromkeys(
        ["fold", "row", "term", "score", "background", "pending"],
        F.lit("from the caller"),
    )
    docs_df = create_documents_df(spark, sample).withColumns(conflicting_columns)
    baseline_scores, held_out_scores = (
        dict(
            MatchedModels.fit(docs_df.filter(in_target), docs_df)
            .score(docs_df)
            .select("doc_id", "score")
            .collect()
        )
        for in_target in (
            F.col("doc_id") < 40,
            (F.col("doc_id") < 40) & ~F.col("doc_id").isin(held_out_ids),
        )
    )
    assert (
        held_out_ids
        and all(
            baseline_scores[doc_id] == held_out_scores[doc_id]
            for doc_id in held_out_ids
        )
        and baseline_scores != held_out_scores
    )


def test_low_quality_sample_documents_score_worse_than_high_quality_and_unlabelled(
    spark,
):
    labels = dict(read_sample_rows("labels", "doc_id", "quality"))
    scores_by_label = defaultdict(list)
    for row in queries.cross_entropy_scores(spark, get_sample_corpus_path()).collect():
        scores_by_label[labels.get(row.doc_id)].append(row.score)
    high_quality, unlabelled, low_quality = (
        median(scores_by_label[label]) for label in (1, None, 0)
    )
    assert abs(unlabelled - high_quality) < (low_quality - high_quality) / 5
