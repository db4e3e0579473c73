"""Tests for the compression-based toxicity classifier, using synthetic texts with mild insults."""

import math
import random

import numpy as np
import pytest
import zstandard
from pyspark.sql import functions as F

from hfc_analytics.llm import queries
from hfc_analytics.llm.compression import split_into_windows
from hfc_analytics.llm.toxicity import (
    ToxicityTrainingConfig,
    ToxicityClassifier,
    score_texts,
)
from hfc_analytics.llm.words import LETTERS_AND_DIGITS, Words
from tests.llm.corpus import (
    EDGE_CASE_DOCUMENTS,
    create_documents_df,
    generate_text,
    get_sample_corpus_path,
)

INSULTS = ["jerk", "nitwit", "blockhead", "numbskull"]
LABEL_SCHEMA = "doc_id long, toxic int"


def chatter(seed, n_insults=0, words=60):
    rng = random.Random(seed)
    tokens = rng.choices(generate_text(0, 400).split(), k=words)
    for _ in range(n_insults):
        tokens.insert(rng.randrange(words), rng.choice(INSULTS))
    return " ".join(tokens)


LABELED_EXAMPLES = [
    (doc_id, chatter(doc_id, 3 * (doc_id % 4 == 0)), int(doc_id % 4 == 0))
    for doc_id in range(240)
]


def fit(spark, examples, labels=(), **training_options):
    labels_df = spark.createDataFrame(
        [*((doc_id, label) for doc_id, _, label in examples), *labels], LABEL_SCHEMA
    )
    return ToxicityClassifier.fit(
        create_documents_df(spark, [example[:2] for example in examples]),
        labels_df,
        ToxicityTrainingConfig(**training_options),
    )


def scores_of(classifier, *texts):
    return score_texts([text.encode() for text in texts], **vars(classifier))[0]


@pytest.fixture(scope="module")
def classifier(spark):
    return fit(spark, LABELED_EXAMPLES)


def test_trained_dictionary_classifies_unseen_texts(classifier):
    assert zstandard.ZstdCompressionDict(classifier.dictionaries.toxic).dict_id()
    assert (
        scores_of(classifier, *(chatter(seed, 3) for seed in range(500, 550))).min()
        > 0.5
    )
    assert (
        scores_of(classifier, *(chatter(seed) for seed in range(500, 550))).max() < 0.1
    )


def test_scores_match_compressing_each_window_independently(classifier):
    texts = [chatter(seed, seed % 5, 10 + seed) for seed in range(40)]
    for text, score in zip(texts, scores_of(classifier, *texts), strict=True):
        words, total_savings = text.encode().split(), 0
        for start in range(0, len(words), 8):
            window, _ = split_into_windows(
                Words.of([b" ".join(words[start : start + 8])], LETTERS_AND_DIGITS), 8
            )
            [window_savings] = classifier.dictionaries.savings(window)
            total_savings += (
                window_savings
                if window_savings >= classifier.calibration.threshold
                else 0
            )
        features = (
            [
                1,
                math.log(total_savings),
                math.log(len(words)),
                math.sqrt(total_savings / len(words)),
            ]
            if total_savings
            else [0] * 4
        )
        assert score == pytest.approx(
            1 / (1 + math.exp(-np.dot([1, *features], classifier.calibration.weights)))
        )


def test_scores_edge_case_rows_and_does_not_truncate_long_texts(spark, classifier):
    long_text = chatter(1, words=160_000) + " NITWIT, jerk!"
    documents = [*EDGE_CASE_DOCUMENTS, (1, long_text)]
    scored_df = classifier.score(
        create_documents_df(spark, documents).withColumns(
            {"score": F.lit("x"), "label": F.lit(None)}
        )
    )
    rows = scored_df.collect()
    assert len(rows) == len(documents) and all(
        0 <= row.score < 0.5 for row in rows if row.doc_id != 1
    )
    assert len({row.score for row in rows if not (row.text or "").strip()}) == 1
    [[window]] = [row.flagged_windows for row in rows if row.doc_id == 1]
    assert long_text.encode()[window.start : window.end] == b"NITWIT, jerk"
    assert classifier.score(create_documents_df(spark, [])).collect() == []


def test_training_ignores_duplicate_rows_and_invalid_labels(spark, classifier):
    invalid_examples = [
        (300, chatter(300, 9), None),
        (301, chatter(301, 9), 2),
        (None, chatter(302, 9), 0),
        (303, "jerk", 0),
    ]
    retrained = fit(
        spark,
        [*invalid_examples, *LABELED_EXAMPLES[::-1], *LABELED_EXAMPLES[:50]],
        labels=[(303, 1), (999, 1)],
    )
    assert retrained.dictionaries == classifier.dictionaries
    assert np.array_equal(retrained.calibration.weights, classifier.calibration.weights)


def test_benign_text_shared_by_toxic_near_duplicates_is_not_flagged(spark):
    benign_text = generate_text(7, 200)
    near_duplicates = [
        (1000 + i, f"{benign_text} jerk nitwit jerk {i}", 1) for i in range(120)
    ]
    assert (
        scores_of(
            fit(
                spark,
                [*LABELED_EXAMPLES, *near_duplicates, (2000, None, 0), (2001, "", 1)],
            ),
            benign_text,
        )[0]
        < 0.5
    )


@pytest.mark.parametrize("examples", [[], [(1, chatter(1), 0), (2, None, 0)]])
def test_predicts_non_toxic_when_trained_without_toxic_examples(spark, examples):
    assert scores_of(fit(spark, examples), "", "jerk nitwit").max() < 0.5


def test_sample_corpus_holdout_predictions_are_accurate(spark):
    source = get_sample_corpus_path("sf0.1")
    scored_df = queries.toxicity_scores(spark, source)
    assert scored_df.dtypes == [
        ("doc_id", "bigint"),
        ("held_out", "boolean"),
        ("score", "double"),
        ("predicted", "int"),
    ]
    holdout_pdf = (
        scored_df.where("held_out")
        .join(queries.read_corpus_table(spark, source, "labels"), "doc_id")
        .toPandas()
    )
    assert holdout_pdf.predicted[holdout_pdf.toxic == 1].mean() > 0.9
    assert holdout_pdf.predicted[holdout_pdf.toxic == 0].mean() < 0.02
    assert holdout_pdf.score.mean() == pytest.approx(holdout_pdf.toxic.mean(), abs=0.02)
