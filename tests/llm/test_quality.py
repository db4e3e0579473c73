"""Tests for the trained quality classifier and the rule cascade."""

import math
import re
import zlib
from collections import Counter, defaultdict
from itertools import pairwise
from operator import mul

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from hfc_analytics.llm import queries, random_indexing
from hfc_analytics.llm.network import Network, fit_temperature
from hfc_analytics.llm.quality_classifier import QualityClassifier
from hfc_analytics.llm.quality_rules import (
    RULES,
    TextMetrics,
    Rule,
    apply_rules,
    profile_rules,
    run_cascade,
)
from hfc_analytics.llm.random_indexing import CONTEXT_SIZE, WordVectors
from hfc_analytics.llm.words import Words
from tests.llm.corpus import (
    EDGE_CASE_DOCUMENTS,
    create_documents_df,
    generate_text,
    get_sample_corpus_path,
    read_sample_rows,
    sort_rows,
)

METRIC_COLUMNS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


def compute_quality_metrics(text):
    word_pattern = re.compile(r"[^\x20\x09-\x0d]+")
    words = word_pattern.findall(text)
    lines = [line for line in text.split("\n") if word_pattern.search(line)]
    ngrams = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
    counts = Counter(ngrams)
    repeated_positions = {
        i + offset
        for i, ngram in enumerate(ngrams)
        if counts[ngram] > 1
        for offset in range(5)
    }
    n_symbols = len(re.findall("[#*$%&|<>]", text))
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def compute_index_entries(word):
    hash_bytes = int(Words.of([word]).hashes[0]).to_bytes(8, "little")
    return [
        (8 * i + hash_bytes[i] % 8, 1 if hash_bytes[i] < 128 else -1) for i in range(4)
    ]


def collect_pooled_features(spark, vectors, texts):
    rows = vectors.pool(create_documents_df(spark, enumerate(texts))).collect()
    return [np.frombuffer(row.features, np.float32) for row in sorted(rows)]


def passes_quality_rules(text):
    n_words, word_chars, n_symbols, _, n_repeat_words = compute_quality_metrics(text)
    words = re.findall(r"[^\x20\x09-\x0d]+", text)
    lines = [line.encode() for line in text.split("\n") if line.strip(" \t\v\f\r")]
    repeated_bytes = sum(
        len(line) * (count - 1) for line, count in Counter(lines).items()
    )
    n_alpha_words = sum(
        bool(re.search(r"[A-Za-z]|[^\x00-\x7f]", word)) for word in words
    )
    n_uppercase_words = sum(
        bool(re.search("[A-Z]", word)) and not re.search("[a-z]", word)
        for word in words
    )
    return (
        n_words >= max(10, 5 * n_repeat_words, 10 * n_symbols, 2 * n_uppercase_words)
        and 10 * repeated_bytes <= 3 * len(text.encode())
        and 2 * n_words <= word_chars <= 15 * n_words
        and 10 * n_alpha_words >= 6 * n_words
    )


def test_holdout_predictions_are_accurate_and_calibrated(spark):
    labels = dict(read_sample_rows("labels", "doc_id", "quality"))
    rows = queries.quality_scores(spark, get_sample_corpus_path()).collect()
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 5 == 0) for row in rows
    )
    assert all(row.predicted == (row.score >= 0.3) for row in rows)
    holdout = [
        (row, labels[row.doc_id])
        for row in rows
        if row.held_out and row.doc_id in labels
    ]
    assert np.mean([row.predicted == label for row, label in holdout]) >= 0.97
    assert np.mean([(row.score - label) ** 2 for row, label in holdout]) < 0.02


def test_holdout_labels_do_not_affect_scores(spark):
    docs_df, labels_df = (
        queries.read_corpus_table(spark, get_sample_corpus_path(), name)
        for name in ("documents", "labels")
    )
    flipped_df = labels_df.withColumn(
        "quality", F.col("quality").bitwiseXOR(queries.is_holdout().cast("int"))
    )
    baseline_scores_df, flipped_scores_df = (
        queries.classify_quality(docs_df, df).select("doc_id", "score")
        for df in (labels_df, flipped_df)
    )
    assert dict(baseline_scores_df.collect()) == dict(flipped_scores_df.collect())


def test_classifier_handles_edge_case_documents_and_invalid_labels(spark):
    documents = [
        (doc_id, generate_text(doc_id, 40) if doc_id % 2 else "BUY $$$ " * doc_id)
        for doc_id in range(40)
    ]
    documents += EDGE_CASE_DOCUMENTS
    invalid_labels = [(None, 1), (31, None), (32, 7), (33, 0), (33, 1), (77, 0)]
    labels = [(doc_id, doc_id % 2) for doc_id in range(30)] * 2 + invalid_labels
    docs_df = create_documents_df(spark, documents)
    labels_df = spark.createDataFrame(labels, "doc_id long, quality int")
    classifier = QualityClassifier.fit(docs_df, labels_df, max_training_rows=25)
    rows = classifier.score(docs_df).collect()
    assert len(rows) == len(documents) and all(0 <= row.score <= 1 for row in rows)
    assert (
        len({round(row.score, 9) for row in rows if not (row.text or "").strip()}) == 1
    )
    assert all(
        (row.score > 0.5) == row.doc_id % 2
        for row in rows
        if row.doc_id in range(30, 40)
    )


def test_words_with_same_neighbours_get_same_context_vector(spark):
    texts = [f"the {animal} ran far" for animal in ("cat", "dog")] + [
        "we eat bread daily"
    ]
    vectors = WordVectors.fit(create_documents_df(spark, enumerate(texts)))
    cat, dog, bread = (
        row[-CONTEXT_SIZE - 1 : -1]
        for row in collect_pooled_features(spark, vectors, ["cat", "dog", "bread"])
    )
    assert (
        np.array_equal(cat, dog)
        and cat @ dog == pytest.approx(1, abs=0.02)
        and cat @ bread < 0.6
    )


@pytest.mark.parametrize("max_broadcast_words", [0, 50])
def test_context_vectors_match_reference_whether_broadcast_or_joined(
    spark, monkeypatch, max_broadcast_words
):
    monkeypatch.setattr(random_indexing, "_TEXT_BYTES_PER_BUCKET", 20_000)
    texts = [
        *(text for (text,) in read_sample_rows("documents", "text")[:40]),
        None,
        "",
        "alone",
        "a, A! " * 400,
    ]
    word_lists = [
        re.findall(rb"[0-9a-z\x80-\xff]+", (text or "").encode().lower())
        for text in texts
    ]
    context_sums = defaultdict(lambda: [0] * CONTEXT_SIZE)
    for left, right in (pair for words in word_lists for pair in pairwise(words)):
        for dim, sign in compute_index_entries(left):
            context_sums[right][dim] += sign
        for dim, sign in compute_index_entries(right):
            context_sums[left][-1 - dim] += sign

    def compute_expected_features(words):
        vectors = [
            [
                round(127 * x / max(math.hypot(*context_sums[word]), 1)) / 127
                for x in context_sums[word]
            ]
            for word in words
        ]
        vector_sum = [
            sum(vector[dim] for vector in vectors) for dim in range(CONTEXT_SIZE)
        ]
        n_words = max(len(words), 1)
        pairwise_dot_sum = sum(map(mul, vector_sum, vector_sum)) - sum(
            x * x for vector in vectors for x in vector
        )
        return [
            *(x / n_words for x in vector_sum),
            math.sqrt(max(pairwise_dot_sum, 0) / max(n_words * (n_words - 1), 1)),
        ]

    vectors = WordVectors.fit(
        create_documents_df(spark, enumerate(texts)),
        max_broadcast_words=max_broadcast_words,
    )
    assert len(vectors.frequent.value[0]) <= max_broadcast_words
    actual = [
        row[-CONTEXT_SIZE - 1 :]
        for row in collect_pooled_features(spark, vectors, [*texts, "unheard of"])
    ]
    assert np.allclose(
        actual,
        list(map(compute_expected_features, [*word_lists, [b"unheard", b"of"]])),
        atol=1e-5,
    )


def test_forward_pass_applies_two_layers_and_temperature_scaling():
    rng = np.random.default_rng(0)
    (
        feature_means,
        inputs,
        hidden_weights,
        hidden_biases,
        output_weights,
        output_bias,
    ) = (rng.normal(size=size) for size in (3, 3, (3, 4), 4, 4, 1))
    hidden = [
        max(sum(map(mul, inputs - feature_means, column)) + bias, 0)
        for column, bias in zip(hidden_weights.T, hidden_biases)
    ]
    network = Network(
        feature_means,
        (hidden_weights, hidden_biases, output_weights, output_bias),
        temperature=2.5,
    )
    logit = sum(map(mul, hidden, output_weights)) + output_bias[0]
    assert network.probabilities(inputs[None]) == pytest.approx(
        [1 / (1 + math.exp(-logit / 2.5))]
    )


def test_network_learns_nonlinear_decision_boundary():
    points = np.random.default_rng(0).uniform(-1, 1, (3000, 2))
    labels = (points[:, 0] * points[:, 1] > 0).astype(int)
    network = Network.fit(points[:2000], labels[:2000])
    assert np.mean((network.probabilities(points[2000:]) > 0.5) == labels[2000:]) > 0.97


@pytest.mark.parametrize(
    ("labels", "expected"), [([], 0.5), ([1, 1, 1], 0.8), ([0], 1 / 3)]
)
def test_network_predicts_smoothed_prior_when_a_class_is_missing(labels, expected):
    network = Network.fit(np.ones((len(labels), 3)), np.array(labels, int))
    assert network.probabilities(np.eye(3)) == pytest.approx([expected] * 3)


def test_temperature_scaling_corrects_overconfidence():
    rng = np.random.default_rng(0)
    logits = rng.normal(0, 2, 20_000)
    labels = (rng.random(len(logits)) < 1 / (1 + np.exp(-logits))).astype(int)
    assert fit_temperature(3 * logits, labels) == pytest.approx(3, rel=0.05)


@given(
    st.lists(st.sampled_from(["a ", "a ", "b ", *"é#\n\r\x1c\xa0🙂"]), max_size=60).map(
        "".join
    )
)
def test_text_metrics_match_reference(text):
    assert tuple(
        getattr(TextMetrics(2 * text.encode()), name) for name in METRIC_COLUMNS
    ) == compute_quality_metrics(2 * text)


def test_rules_are_ordered_by_rejections_per_unit_cost(spark):
    rules = [
        Rule("slow and strict", lambda metrics: sum(range(300_000)) > 0),
        Rule("quick and lax", lambda metrics: False),
        Rule("slow and lax", lambda metrics: sum(range(300_000)) < 0),
        Rule("quick and strict", lambda metrics: True),
    ]
    profiles = profile_rules(
        create_documents_df(spark, [(doc_id, "text") for doc_id in range(60)]), rules
    )
    names = [profile.rule.name for profile in profiles]
    assert (
        names.index("quick and strict")
        < names.index("slow and strict")
        < names.index("slow and lax")
    )
    assert names[-1] == "slow and lax"
    assert {(profile.seen, profile.rejected) for profile in profiles} == {
        (60, 0),
        (60, 60),
    }


def make_numbered_words(prefix, count):
    return " ".join(f"{prefix}{i}" for i in range(count)) + " "


@pytest.mark.parametrize(
    ("rule", "just_passes", "just_fails"),
    [
        ("too_few_words", make_numbered_words("a", 10), make_numbered_words("a", 9)),
        (
            "repeated_passages",
            make_numbered_words("a", 5) * 2 + make_numbered_words("b", 40),
            make_numbered_words("a", 5) * 2 + make_numbered_words("b", 39),
        ),
        (
            "repeated_lines",
            make_numbered_words("a", 9) + f"\n{'x' * 21}" * 2,
            make_numbered_words("a", 9) + f"\n{'x' * 22}" * 2,
        ),
        (
            "too_many_symbols",
            make_numbered_words("a", 9) + "b#",
            make_numbered_words("a", 9) + "b##",
        ),
        (
            "odd_word_length",
            make_numbered_words("a" * 14, 10),
            make_numbered_words("a" * 15, 10),
        ),
        (
            "odd_word_length",
            make_numbered_words("a", 9) + "bb",
            make_numbered_words("a", 9) + "b",
        ),
        (
            "too_few_letter_words",
            make_numbered_words("a", 6) + make_numbered_words("1", 4),
            make_numbered_words("a", 5) + make_numbered_words("1", 5),
        ),
        (
            "mostly_capitals",
            make_numbered_words("A", 5) + make_numbered_words("b", 5),
            make_numbered_words("A", 6) + make_numbered_words("b", 4),
        ),
    ],
)
def test_each_rule_at_its_threshold(rule, just_passes, just_fails):
    for text, expected_failures in ((just_passes, []), (just_fails, [rule])):
        assert [
            quality_rule.name
            for quality_rule in RULES
            if quality_rule.rejects(TextMetrics(text.encode()))
        ] == expected_failures


def test_tied_rules_keep_input_order(spark):
    assert (
        tuple(
            profile.rule
            for profile in profile_rules(create_documents_df(spark, []), RULES[::-1])
        )
        == RULES[::-1]
    )


def test_rules_short_circuit_on_first_rejection(spark):
    rules = [Rule("empty", lambda metrics: not metrics.n_words)]
    rules.append(
        Rule("long words", lambda metrics: metrics.word_chars / metrics.n_words > 3)
    )
    result_df = apply_rules(
        create_documents_df(spark, [(1, None), (2, "lengthy"), (3, "ok")]), rules
    ).drop("text")
    assert sort_rows(result_df.collect()) == [
        (1, "empty", False),
        (2, "long words", False),
        (3, None, True),
    ]


def test_cascade_matches_evaluating_all_rules(spark):
    documents = EDGE_CASE_DOCUMENTS + read_sample_rows("documents", "doc_id", "text")
    result_df = run_cascade(
        create_documents_df(spark, documents), report=METRIC_COLUMNS, sample_rows=100
    ).select("doc_id", *METRIC_COLUMNS, "kept")
    assert sort_rows(result_df.collect()) == sort_rows(
        (doc_id, *compute_quality_metrics(text or ""), passes_quality_rules(text or ""))
        for doc_id, text in documents
    )


def test_rules_reject_low_quality_sample_documents_with_few_false_positives(spark):
    labels = dict(read_sample_rows("labels", "doc_id", "quality"))
    rows = queries.quality_rule_verdicts(spark, get_sample_corpus_path()).collect()
    metrics = {
        doc_id: compute_quality_metrics(text)
        for doc_id, text in read_sample_rows("documents", "doc_id", "text")
    }
    expected_base_failed = {
        doc_id: n_words < 10 or 5 * n_repeat_words > n_words
        for doc_id, (n_words, *_, n_repeat_words) in metrics.items()
    }
    assert {row.doc_id: row.base_failed for row in rows} == expected_base_failed
    assert not any(
        row.kept for row in rows if row.base_failed or labels.get(row.doc_id) == 0
    )
    assert (
        np.mean(
            [
                row.kept
                for row in rows
                if labels.get(row.doc_id) == 1 and not row.base_failed
            ]
        )
        > 0.99
    )
