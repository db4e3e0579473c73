"""Tests for BM25 ranked search, checked against exhaustive scoring. All texts built here are synthetic."""

import math
import random
import re
from collections import Counter, defaultdict
from dataclasses import replace

import duckdb
import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from hfc_analytics.llm import queries
from hfc_analytics.llm.lexical_search import LexicalIndex
from hfc_analytics.llm.lexical_search_sql import RANKED_SEARCH_SQL
from hfc_analytics.llm.max_score import Bm25, ImpactLists, QueryBlock
from hfc_analytics.llm.postings import COUNT, TERM, Postings, build_segments
from hfc_analytics.llm.words import LETTERS_AND_DIGITS, Words
from tests.llm.corpus import (
    EDGE_CASE_DOCUMENTS,
    create_documents_df,
    generate_text,
    get_sample_corpus_path,
    sort_rows,
)

ITEM_SCHEMA = "item_id long, text string"


def tokenize_terms(text):
    return re.findall(rb"[0-9a-z\x80-\xff]+", (text or "").encode().lower())


def brute_force_search(documents, items, top_k):
    doc_term_counts = [
        (doc_id, Counter(tokenize_terms(text)))
        for doc_id, text in documents
        if doc_id is not None and tokenize_terms(text)
    ]
    n_documents = len(doc_term_counts)
    n_terms = sum(terms.total() for _, terms in doc_term_counts)
    doc_freqs = Counter(term for _, terms in doc_term_counts for term in terms)
    terms_by_query = defaultdict(set)
    results = []
    for item_id, text in items:
        terms_by_query[item_id].update(tokenize_terms(text))

    def score_term(term, terms):
        idf = math.floor(
            1000 * math.log((2 * n_documents + 2) / (2 * doc_freqs[term] + 1))
        )
        length_norm = 50 + 50 * terms.total() * n_documents // n_terms
        return idf * (10**9 * terms[term] // (1000 * terms[term] + 20 * length_norm))

    for item_id, query_terms in terms_by_query.items():
        scored = [
            (
                -sum(score_term(term, terms) for term in query_terms & terms.keys()),
                doc_id,
            )
            for doc_id, terms in doc_term_counts
        ]
        top_hits = sorted(entry for entry in scored if entry[0])[:top_k]
        results += [
            (item_id, rank, doc_id, -score)
            for rank, (score, doc_id) in enumerate(top_hits, 1)
        ]
    return results


def build_single_segment(texts, query):
    """Index all texts in one segment and return its impact lists with the query's terms and term pairs."""
    chunk = [text.encode() for text in texts], pa.array(range(len(texts)), pa.int64())
    [([terms], *counts, doc_ids, [n_documents], [n_terms])] = build_segments(
        2**30, [chunk]
    )
    postings = Postings(
        np.frombuffer(terms, TERM),
        *(np.frombuffer(buffer, COUNT) for [buffer] in counts),
        doc_ids.values,
    )
    vocabulary = pd.Index(
        np.unique(Words.of([query.encode()], LETTERS_AND_DIGITS).hashes.view(np.int64))
    )
    doc_freqs = (
        pd.Series(postings.sizes.astype(int), postings.terms)
        .reindex(vocabulary, fill_value=0)
        .to_numpy()
    )
    weights = Bm25().weights(doc_freqs, n_documents)
    term_ids = np.arange(len(vocabulary))
    block = QueryBlock.of(vocabulary, weights, term_ids, np.array([len(term_ids)]))
    impact_lists = ImpactLists(
        postings,
        block,
        Bm25(),
        Bm25().dampers(postings.lengths, n_documents, int(n_terms)),
    )
    return impact_lists, *next(iter(block))


short_texts = st.lists(st.sampled_from("aaaabbbccdefgh"), min_size=1, max_size=12).map(
    " ".join
)


@given(st.lists(short_texts, min_size=1, max_size=30), short_texts, st.integers(1, 6))
def test_pruning_preserves_top_k_documents(texts, query, top_k):
    impact_lists, terms, pairs = build_single_segment(texts, query)
    documents, scores = impact_lists.search(
        terms, impact_lists.bounds(terms, pairs), top_k, 1
    )
    expected = brute_force_search(enumerate(texts), [(0, query)], top_k)
    assert sorted(zip(-scores, documents, strict=True))[:top_k] == [
        (-score, doc_id) for _, _, doc_id, score in expected
    ]


def test_pair_bounds_skip_more_posting_lists_than_per_term_bounds():
    texts = ["rare x", *(f"{word} x" for word in ["left", "right"] * 4), *["x x"] * 200]
    impact_lists, terms, pairs = build_single_segment(texts, "rare left right")
    term_bounds = [*np.cumsum(impact_lists.term_maxima[terms][::-1])[::-1], 0]
    pair_bounds = impact_lists.bounds(terms, pairs)
    assert (
        pair_bounds[1]
        == term_bounds[1] // 2
        < impact_lists.term_maxima[terms[0]]
        < term_bounds[1]
    )

    impact_lists, terms, pairs = build_single_segment(
        [*texts, "left right"], "rare left right"
    )
    assert (
        impact_lists.bounds(terms, pairs)[1]
        == impact_lists.term_maxima[terms[1:]].sum()
    )


@pytest.mark.parametrize("segment_terms, block_size", [(2**22, 2**19), (1, 150)])
def test_ranking_matches_brute_force_with_edge_cases_ties_and_any_partitioning(
    spark, segment_terms, block_size
):
    rng = random.Random(1)
    words = generate_text(1, 60).split()
    texts = [
        " ".join(rng.choices(words, range(1, 61), k=rng.randint(1, 40))) + " Every"
        for _ in range(150)
    ]
    documents = [*enumerate([*texts, *[texts[0]] * 70]), *EDGE_CASE_DOCUMENTS]
    rng.shuffle(documents)
    items = [
        *enumerate(texts[:12]),
        (20, None),
        (21, ""),
        (22, "?!"),
        (23, "unheard"),
        (24, "EVERY every one"),
    ]
    items += [
        (None, "ünïcödé Ünïcödé,漢字_5"),
        (None, "it's"),
        (25, texts[1]),
        (25, texts[2]),
        (26, generate_text(1003, 9)),
    ]
    conflicting_columns = {
        name: F.lit(None).cast("int")
        for name in ("score", "rank", "terms", "term", "draw")
    }
    index = LexicalIndex.build(
        create_documents_df(spark, documents).withColumns(conflicting_columns),
        segment_terms=segment_terms,
    )
    result_df = index.search(
        spark.createDataFrame(items, ITEM_SCHEMA).withColumns(conflicting_columns),
        7,
        block_size=block_size,
    )
    assert sort_rows(result_df.collect()) == sort_rows(
        brute_force_search(documents, items, 7)
    )


@pytest.fixture(scope="module")
def small_corpus(spark):
    rng = random.Random(2)
    words = generate_text(2, 40).split()
    texts = [
        " ".join(rng.choices(words, range(1, 41), k=rng.randint(1, 30)))
        for _ in range(400)
    ]
    documents = [*enumerate(texts), *EDGE_CASE_DOCUMENTS]
    items = [*enumerate(texts[:15]), (20, None), (21, "unheard of")]
    expected = sort_rows(brute_force_search(documents, items, 3))
    return (
        LexicalIndex.build(create_documents_df(spark, documents)),
        spark.createDataFrame(items, ITEM_SCHEMA),
        expected,
    )


def test_search_uses_precomputed_pair_bounds(spark, tmp_path, small_corpus):
    index, items_df, expected = small_corpus
    index.with_pairs(items_df, str(tmp_path / "paired"))
    pair_index = LexicalIndex.read(spark, str(tmp_path / "paired"))
    assert sort_rows(pair_index.search(items_df, 3).collect()) == expected

    # Zeroing the stored bounds drops documents, which shows that search reads them instead of recomputing them.
    zeros = F.unhex(F.repeat(F.lit("00"), F.length("pair_maxima")))
    corrupted_index = replace(
        pair_index, segments=pair_index.segments.withColumn("pair_maxima", zeros)
    )
    assert sort_rows(corrupted_index.search(items_df, 3).collect()) != expected


@pytest.mark.parametrize("options", [{"max_pairs": 10}, {"scoring": Bm25(k1=900)}])
def test_results_are_independent_of_pair_limit_and_pair_scoring_config(
    small_corpus, options
):
    index, items_df, expected = small_corpus
    assert (
        sort_rows(index.with_pairs(items_df, **options).search(items_df, 3).collect())
        == expected
    )


@pytest.mark.parametrize("log", [[], [(1, "single")]])
def test_query_log_without_term_pairs_does_not_affect_results(spark, small_corpus, log):
    index, items_df, expected = small_corpus
    assert (
        sort_rows(
            index.with_pairs(spark.createDataFrame(log, ITEM_SCHEMA))
            .search(items_df, 3)
            .collect()
        )
        == expected
    )


def test_empty_index_with_pair_bounds_returns_no_results(spark):
    items_df = spark.createDataFrame([(1, "a b")], ITEM_SCHEMA)
    assert (
        LexicalIndex.build(create_documents_df(spark, []))
        .with_pairs(items_df)
        .search(items_df, 3)
        .collect()
        == []
    )


def test_term_in_every_document_of_large_corpus_returns_no_results(spark):
    index = LexicalIndex.build(
        create_documents_df(spark, enumerate(["the"] * 600 + ["the end"]))
    )
    result_df = index.search(
        spark.createDataFrame([(1, "the"), (2, "the end")], ITEM_SCHEMA), 5
    )
    assert [row[:3] for row in result_df.collect()] == [(2, 1, 600)]


def test_saved_index_is_searchable_and_empty_inputs_return_no_results(spark, tmp_path):
    items_df = spark.createDataFrame([(1, "b")], ITEM_SCHEMA)
    assert (
        LexicalIndex.build(create_documents_df(spark, [])).search(items_df, 3).collect()
        == []
    )
    LexicalIndex.build(
        create_documents_df(spark, [(1, "a"), (2, "b")]), str(tmp_path / "index")
    )
    index = LexicalIndex.read(spark, str(tmp_path / "index"))
    assert sort_rows(index.search(items_df, 3).collect()) == [(1, 1, 2, 693 * 333_333)]
    assert index.search(items_df.limit(0), 3).dtypes == index.search(items_df, 3).dtypes


def test_sample_corpus_ranking_matches_reference_sql(spark):
    with duckdb.connect() as conn:
        for table in ("documents", "benchmark"):
            conn.read_parquet(
                f"{get_sample_corpus_path()}/{table}.parquet"
            ).create_view(table)
        expected = conn.sql(RANKED_SEARCH_SQL).fetchall()
    result_df = queries.ranked_search(spark, get_sample_corpus_path())
    assert result_df.dtypes == [
        ("item_id", "bigint"),
        ("rank", "int"),
        ("doc_id", "bigint"),
        ("score", "bigint"),
    ]
    assert sort_rows(result_df.collect()) == sort_rows(expected) != []
