"""Tests for repeated span removal, checked against a brute-force count of all sliding windows."""

import hashlib
import random
import re
from collections import Counter

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from hfc_analytics.llm import queries
from hfc_analytics.llm.repeated_spans import remove_repeated_spans
from hfc_analytics.llm.suffix_buckets import sort_suffixes
from tests.llm.corpus import (
    EDGE_CASE_DOCUMENTS,
    create_documents_df,
    generate_text,
    get_sample_corpus_path,
    read_sample_rows,
    sort_rows,
)
from tests.support import settings, task_costs


def brute_force_span_removal(documents, min_bytes):
    texts = [(text or "").encode() for _, text in documents]
    counts = Counter(
        hash(text[i : i + min_bytes])
        for text in texts
        for i in range(len(text) - min_bytes + 1)
    )
    for (doc_id, _), text in zip(documents, texts, strict=True):
        removed_mask = np.zeros(len(text), bool)
        for i in range(len(text) - min_bytes + 1):
            if counts[hash(text[i : i + min_bytes])] > 1:
                removed_mask[i : i + min_bytes] = True
        spans = (
            np.flatnonzero(np.diff(removed_mask, prepend=False, append=False))
            .reshape(-1, 2)
            .tolist()
        )
        yield doc_id, spans, np.frombuffer(text, np.uint8)[~removed_mask].tobytes()


def assert_spans_match_brute_force(spark, documents, min_bytes, **options):
    rows = remove_repeated_spans(
        create_documents_df(spark, documents), min_bytes=min_bytes, **options
    ).collect()
    actual = (
        (row.doc_id, list(map(list, row.removed_spans)), bytes(row.kept_bytes))
        for row in rows
    )
    assert sort_rows(actual) == sort_rows(
        brute_force_span_removal(documents, min_bytes)
    )


def brute_force_passage_removal(documents, passage_words):
    match_lists = [
        list(re.finditer(rb"[^\x20\x09-\x0d]+", (text or "").encode()))
        for _, text in documents
    ]
    word_lists = [[match[0] for match in matches] for matches in match_lists]
    counts = Counter(
        tuple(words[i : i + passage_words])
        for words in word_lists
        for i in range(len(words) - passage_words + 1)
    )
    for matches, words in zip(match_lists, word_lists, strict=True):
        repeated_mask = np.zeros(len(words), bool)
        for i in range(len(words) - passage_words + 1):
            if counts[tuple(words[i : i + passage_words])] > 1:
                repeated_mask[i : i + passage_words] = True
        runs = np.flatnonzero(
            np.diff(repeated_mask, prepend=False, append=False)
        ).reshape(-1, 2)
        yield [[matches[start].start(), matches[end - 1].end()] for start, end in runs]


def assert_passages_match_brute_force(spark, documents, passage_words, **options):
    rows = remove_repeated_spans(
        create_documents_df(spark, documents), passage_words=passage_words, **options
    ).collect()
    actual = (
        (
            row.doc_id,
            list(map(list, row.removed_spans)),
            bytes(row.kept_bytes),
            list(map(list, row.repeated_passages)),
        )
        for row in rows
    )
    expected = zip(
        brute_force_span_removal(documents, 400),
        brute_force_passage_removal(documents, passage_words),
        strict=True,
    )
    assert sort_rows(actual) == sort_rows(
        (*removal, passages) for removal, passages in expected
    )


@given(
    st.lists(st.sampled_from(b"\0ab"), max_size=200).map(bytes),
    st.integers(1, 3),
    st.integers(1, 70),
)
def test_sort_suffixes_sorts_to_exact_depth(pattern, repeats, depth):
    data = pattern * repeats
    prefixes = [data[i : i + depth].ljust(depth, b"\0") for i in range(len(data))]
    suffix_array, bucket_pointers = sort_suffixes(data, depth)
    assert [prefixes[i] for i in suffix_array] == (sorted_prefixes := sorted(prefixes))
    assert bucket_pointers.tolist() == [
        sorted_prefixes.index(prefix) for prefix in prefixes
    ]


@given(
    st.lists(st.sampled_from([0, 1, 2**63]), max_size=80),
    st.integers(1, 3),
    st.integers(1, 70),
)
def test_sort_suffixes_supports_multibyte_symbols(pattern, repeats, depth):
    data = np.array(pattern * repeats, ">u8").tobytes()
    prefixes = [
        data[i : i + 8 * depth].ljust(8 * depth, b"\0") for i in range(0, len(data), 8)
    ]
    suffix_array, bucket_pointers = sort_suffixes(data, depth, 8)
    assert [prefixes[i] for i in suffix_array] == (sorted_prefixes := sorted(prefixes))
    assert bucket_pointers.tolist() == [
        sorted_prefixes.index(prefix) for prefix in prefixes
    ]


def test_spans_match_brute_force_for_edge_cases_and_boundary_lengths(spark):
    passage = generate_text(1, 200).encode("ascii", "ignore").decode()
    other_passage = generate_text(2, 200).encode("ascii", "ignore").decode()
    documents = [
        *EDGE_CASE_DOCUMENTS,
        (1, f"<{passage[:400]}>"),
        (2, f"({passage[:400]})"),
        (3, f"<{passage[500:899]}>"),
        (4, f"({passage[500:899]})"),
        (5, other_passage[:250]),
        (6, other_passage[250:500]),
        (7, other_passage[:500]),
        (8, "ab" * 201),
        (9, "y" * 400),
        (10, f"é{generate_text(3, 90)}é"),
        (11, f"©{generate_text(3, 90)}ü"),
        (12, generate_text(1006, 90_000)[30_000:70_000]),
    ]
    assert_spans_match_brute_force(spark, documents, 400)


@pytest.mark.parametrize("size", [3, 21])
def test_spans_match_brute_force_for_binary_alphabet(spark, size):
    rng = random.Random(size)
    documents = [
        (doc_id, "".join(rng.choices("ab", k=rng.randint(0, 150))))
        for doc_id in range(60)
    ]
    assert_spans_match_brute_force(spark, documents, size)


def test_splitting_skewed_buckets_preserves_results(spark):
    passage = generate_text(1, 60)
    rng = random.Random(0)
    documents = [
        (
            doc_id,
            generate_text(doc_id, 30)
            + passage[rng.randint(0, 150) : rng.randint(250, 450)]
            + generate_text(doc_id + 100, 30),
        )
        for doc_id in range(2, 42)
    ]
    assert_spans_match_brute_force(spark, documents, 200, max_bucket_segments=2)


def test_skewed_bucket_does_not_reshuffle_other_segments(spark):
    rng = random.Random(0)
    passage = rng.randbytes(150).hex()
    texts = [rng.randbytes(2000).hex() for _ in range(500)]
    texts_with_passage = [
        rng.randbytes(200).hex() + passage + rng.randbytes(200).hex() for _ in range(30)
    ]
    docs_df = create_documents_df(
        spark, list(enumerate(2 * texts + texts_with_passage))
    )

    def measure_shuffle_bytes(max_bucket_segments):
        with settings(
            spark, {"spark.sql.autoBroadcastJoinThreshold": "8k"}
        ), task_costs(spark) as task_metrics:
            remove_repeated_spans(docs_df, max_bucket_segments=max_bucket_segments)
        return sum(task_metrics["shuffled_bytes"])

    assert (
        (baseline_bytes := measure_shuffle_bytes(1000))
        < measure_shuffle_bytes(10)
        < 1.2 * baseline_bytes
    )


def test_partial_utf8_character_is_replaced_in_kept_text(spark):
    result_df = remove_repeated_spans(
        create_documents_df(spark, [(1, "abcdé!"), (2, "abcdü?")]), min_bytes=4
    ).select("kept_text")
    assert sort_rows(result_df.collect()) == [("�!",), ("�?",)]


def test_sample_corpus_digests_match_brute_force(spark):
    documents = read_sample_rows("documents", "doc_id", "text")
    expected = [
        (
            doc_id,
            len(text.encode()),
            len(text.encode()) - len(kept_bytes),
            len(spans),
            hashlib.sha256(kept_bytes).hexdigest(),
        )
        for (_, text), (doc_id, spans, kept_bytes) in zip(
            documents, brute_force_span_removal(documents, 400), strict=True
        )
    ]
    rows = queries.repeated_span_removal(spark, get_sample_corpus_path()).collect()
    assert sort_rows(row[:5] for row in rows) == sort_rows(expected)
    assert all(
        sum(end - start for start, end in row.removed_spans) == row.n_removed
        for row in rows
    )


def test_repeated_passage_below_min_bytes_is_reported_but_not_removed(spark, tmp_path):
    passage = " ".join(f"é{i}" for i in range(50))
    short_passage = " ".join(f"b{i}" for i in range(49))
    texts = [
        f"ñ {passage} z",
        passage.replace(" ", "\r\n"),
        passage.upper(),
        f"a {short_passage} b",
        f"c {short_passage} d",
        None,
    ]
    create_documents_df(spark, enumerate(texts)).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    rows = (
        queries.repeated_span_removal(spark, str(tmp_path)).orderBy("doc_id").collect()
    )
    n_bytes = len(passage.encode())
    assert [(row.n_removed, row.kept_text) for row in rows] == [
        (0, text or "") for text in texts
    ]
    assert [
        (row.has_repeated_passage, row.n_passage_bytes, row.repeated_passages)
        for row in rows
    ] == [
        (True, n_bytes, [(3, 3 + n_bytes)]),
        (True, n_bytes + 49, [(0, n_bytes + 49)]),
        *4 * [(False, 0, [])],
    ]


def test_passages_match_brute_force_for_edge_cases(spark):
    passage_documents = [
        (1, generate_text(1006, 90_000)[200_000:260_000]),
        (2, "a " * 51),
        (3, "b " * 50),
        (4, f"{generate_text(1, 50)} c " * 2),
    ]
    assert_passages_match_brute_force(
        spark, [*EDGE_CASE_DOCUMENTS, *passage_documents], 50
    )


def test_passages_match_brute_force_for_two_word_vocabulary_in_skewed_buckets(spark):
    rng = random.Random(0)
    documents = [
        (doc_id, " ".join(rng.choices(["a", "bé"], k=rng.randint(0, 90))))
        for doc_id in range(60)
    ]
    assert_passages_match_brute_force(spark, documents, 16, max_bucket_segments=2)
