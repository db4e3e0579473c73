"""Compression-based toxicity detection: toxic windows compress better with a toxic dictionary than a non-toxic one."""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial
from itertools import pairwise, product

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hfc_analytics.llm.arrays import (
    list_column,
    counts_to_offsets,
    row_sums,
    counts_to_row_indices,
)
from hfc_analytics.llm.compression import (
    WORD_BYTES,
    DictionaryPair,
    split_into_windows,
    train_dictionary,
)
from hfc_analytics.llm.frames import (
    Columns,
    add_text_columns,
    map_chunks,
    share,
    text_bytes,
)
from hfc_analytics.llm.labels import sample_labelled_docs
from hfc_analytics.llm.minhash import ShingleSets, compute_lsh_buckets
from hfc_analytics.llm.words import LETTERS_AND_DIGITS, Words
from hfc_analytics.operators.ranking import top_n_per_group
from hfc_analytics.session import materialize, scratch_scope

# Dictionary pair ``i`` is trained with fold ``i`` held out, so the last pair is trained on all folds.
_FOLDS = 4
_MODELS, _LABELS = range(_FOLDS + 1), (0, 1)
_THRESHOLDS = np.arange(1, WORD_BYTES + 1)
_LSH_BANDS = 8


@dataclass(frozen=True)
class ToxicityTrainingConfig:
    """Settings for dictionary training and window size.

    At most ``max_training_rows`` labelled documents are sampled by a hash of their id. Most words in a toxic document
    are harmless and would fill both dictionaries with the same content. Each class's text is therefore filtered to
    words at least ``min_ratio`` times as frequent as in the other class, with a G statistic of at least
    ``min_evidence``. If they do not all fit in ``dictionary_bytes``, those with the highest G statistic are kept.
    """

    max_training_rows: int = 30_000
    dictionary_bytes: int = 2**17
    window_words: int = 8
    min_ratio: float = 16.0
    min_evidence: float = 12.0


@dataclass(frozen=True)
class Calibration:
    """Minimum bytes the toxic dictionary must save to flag a window, and logistic regression weights for scoring."""

    threshold: int
    weights: np.ndarray

    @classmethod
    def fit(
        cls, savings: np.ndarray, n_words: np.ndarray, labels: np.ndarray
    ) -> "Calibration":
        """Fit the threshold and weights that minimize cross-entropy. ``savings`` has a column per candidate threshold.

        Unless both classes are present, all texts get the same score: below 0.5 with no positives, otherwise above.
        """
        if (n_positive := labels.sum()) in (0, len(labels)):
            weights = np.zeros(
                _build_calibration_features(savings[:, 0], n_words).shape[1]
            )
            weights[0] = np.log(len(labels) + 2) * (1 if n_positive else -1)
            return cls(int(_THRESHOLDS[-1]), weights)
        fits = [
            _fit_logistic_regression(
                _build_calibration_features(column, n_words), labels
            )
            for column in savings.T
        ]
        best = np.argmin([loss for loss, _ in fits])
        return cls(int(_THRESHOLDS[best]), fits[best][1])

    def probabilities(self, savings: np.ndarray, n_words: np.ndarray) -> np.ndarray:
        """Return each text's toxicity probability from the bytes saved in its flagged windows and its word count."""
        return _sigmoid(_build_calibration_features(savings, n_words) @ self.weights)


@dataclass(frozen=True)
class ToxicityClassifier:
    """Scores texts by the calibrated difference in compressed size between two Zstandard dictionaries."""

    dictionaries: DictionaryPair
    calibration: Calibration
    window_words: int

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        config: ToxicityTrainingConfig = ToxicityTrainingConfig(),
    ) -> "ToxicityClassifier":
        """Train on the labelled subset of ``docs``. ``labels`` has the columns ``doc_id`` and ``toxic``.

        Calibration uses only out-of-fold savings. Labels other than 0 and 1, labels without a matching document and
        ids with conflicting labels are ignored. Duplicate rows count once, as do exact duplicates and almost all
        near-duplicates with the same label.
        """
        spark = docs.sparkSession
        with scratch_scope(spark):
            sample = sample_labelled_docs(
                docs.select("doc_id", "text"), labels, "toxic", config.max_training_rows
            )
            examples = _deduplicate_examples(sample, config)
            models = _train_dictionaries(examples, config)
            get_savings = partial(
                _compute_out_of_fold_savings, share(spark, models), config.window_words
            )
            rows = map_chunks(
                examples.select("text", "fold", "label"),
                get_savings,
                "figures array<long>",
            ).toArrow()
        stats = (
            rows["figures"]
            .combine_chunks()
            .flatten()
            .to_numpy()
            .reshape(-1, len(_THRESHOLDS) + 2)
        )
        stats = stats[np.lexsort(stats.T)]
        return cls(
            models[-1],
            Calibration.fit(stats[:, 2:], stats[:, 1], stats[:, 0]),
            config.window_words,
        )

    def score(self, docs: DataFrame) -> DataFrame:
        """Add ``score``, the probability of label 1 based only on the full text, and ``flagged_windows``.

        Each window has ``start`` and ``end`` UTF-8 byte offsets and the number of bytes ``saved``. All texts without
        flagged windows, including null and empty texts, get the same score. No shuffle is required.
        """
        model_bc = share(
            docs.sparkSession, (self.dictionaries, self.calibration, self.window_words)
        )
        schema = "score double, flagged_windows array<struct<start: long, end: long, saved: long>>"
        return add_text_columns(
            docs, lambda texts: score_texts(texts, *model_bc.value), schema
        )


def score_texts(
    texts: list[bytes],
    dictionaries: DictionaryPair,
    calibration: Calibration,
    window_words: int,
) -> Columns:
    """Compute the columns added by ``ToxicityClassifier.score`` for a batch of texts."""
    words = Words.of(texts, LETTERS_AND_DIGITS)
    windows, offsets = split_into_windows(words, window_words)
    savings = dictionaries.savings(windows)
    is_flagged = savings >= calibration.threshold
    scores = calibration.probabilities(
        row_sums(savings * is_flagged, offsets), words.counts
    )

    flagged = np.flatnonzero(is_flagged)
    text_indices = counts_to_row_indices(np.diff(offsets))[is_flagged]
    first_words = (
        words.offsets[text_indices] + (flagged - offsets[text_indices]) * window_words
    )
    last_words = (
        np.minimum(first_words + window_words, words.offsets[text_indices + 1]) - 1
    )
    text_starts = counts_to_offsets([len(text) + 1 for text in texts])[text_indices] + 1
    fields = [
        words.starts[first_words] - text_starts,
        words.ends[last_words] - text_starts,
        savings[flagged],
    ]
    spans = pa.StructArray.from_arrays(fields, ["start", "end", "saved"])
    return scores, list_column(spans, counts_to_offsets(is_flagged)[offsets])


def _deduplicate_examples(
    sample: DataFrame, config: ToxicityTrainingConfig
) -> DataFrame:
    """Keep examples with the smallest key in all their MinHash buckets, adding ``fold`` and a distinct word count.

    Without deduplication, one toxic text with thousands of variants would make all of its words look toxic.
    """

    def compute_buckets_and_counts(texts: list[bytes]) -> Columns:
        buckets = compute_lsh_buckets(ShingleSets.of(texts, 5), _LSH_BANDS, 2)
        n_distinct = np.diff(_distinct_word_hashes(texts)[1])
        return (
            list_column(buckets.ravel(), np.arange(len(texts) + 1) * _LSH_BANDS),
            n_distinct,
        )

    row_key = F.struct(
        F.xxhash64("text").alias("hash"), F.monotonically_increasing_id().alias("row")
    )
    keyed = sample.select(text_bytes(), "label", row_key.alias("name"))
    rows = materialize(
        add_text_columns(
            keyed, compute_buckets_and_counts, "buckets array<long>, n_distinct long"
        )
    )
    bucket_members = rows.select("name", "label", F.explode("buckets").alias("bucket"))
    min_keys = bucket_members.groupBy("label", "bucket").agg(
        F.min("name").alias("name")
    )
    selected_keys = (
        min_keys.groupBy("name")
        .count()
        .where(F.col("count") == _LSH_BANDS)
        .select("name")
    )
    selected_keys = materialize(
        selected_keys.orderBy("name").limit(config.max_training_rows)
    )
    return rows.join(F.broadcast(selected_keys), "name").withColumn(
        "fold", F.pmod("name.hash", F.lit(_FOLDS))
    )


def _train_dictionaries(
    examples: DataFrame, config: ToxicityTrainingConfig
) -> list[DictionaryPair]:
    """Train all dictionary pairs. Each dictionary is trained in a Spark task on its class's discriminative words."""
    vocabs = (
        _select_discriminative_words(examples, config)
        .toArrow()
        .to_pandas()
        .groupby(["model", "label"])["word"]
    )
    vocabs_bc = share(
        examples.sparkSession, {key: pd.Index(words) for key, words in vocabs}
    )
    schema = "model int, label int, content binary"

    def train(samples: pa.Table) -> pa.Table:
        content = train_dictionary(
            samples["content"].to_pylist(), config.dictionary_bytes
        )
        return pa.table(
            {
                "model": samples["model"][:1],
                "label": samples["label"][:1],
                "content": [content],
            }
        )

    filtered = map_chunks(
        examples.select("text", "fold", "label"),
        partial(_filter_to_discriminative_words, vocabs_bc),
        schema,
    )
    trained = filtered.groupBy("model", "label").applyInArrow(train, schema).collect()
    contents = {(model, label): bytes(content) for model, label, content in trained}
    fallback = train_dictionary([], config.dictionary_bytes)
    return [
        DictionaryPair(*(contents.get((model, label), fallback) for label in _LABELS))
        for model in _MODELS
    ]


def _select_discriminative_words(
    examples: DataFrame, config: ToxicityTrainingConfig
) -> DataFrame:
    """Select discriminative words for each ``model`` and ``label`` using a G-test on document frequencies."""

    def is_training_row(model: int, label: int) -> Column:
        return (F.col("fold") != model) & (F.col("label") == label)

    keys = list(product(_MODELS, _LABELS))
    sums = examples.agg(
        *(F.sum(F.when(is_training_row(*key), F.col("n_distinct"))) for key in keys)
    ).first()
    totals = {key: (total or 0) + 1 for key, total in zip(keys, sums, strict=True)}

    def build_stats(model: int, label: int) -> Column:
        return F.struct(
            F.lit(model).alias("model"),
            F.lit(label).alias("label"),
            F.count_if(is_training_row(model, label)).alias("own"),
            F.count_if(is_training_row(model, 1 - label)).alias("other"),
            F.lit(totals[model, label] / (totals[model, 0] + totals[model, 1])).alias(
                "expected"
            ),
        )

    hashed = add_text_columns(
        examples,
        lambda texts: [list_column(*_distinct_word_hashes(texts))],
        "words array<long>",
    )
    by_word = hashed.select("fold", "label", F.explode("words").alias("word")).groupBy(
        "word"
    )
    counts = by_word.agg(
        F.count("*").alias("count"),
        F.array(*(build_stats(*key) for key in keys)).alias("cells"),
    )
    word_stats = counts.where(F.col("count") > 1).select("word", F.inline("cells"))

    n_class = F.col("own")
    n_other = F.col("other")
    expected = F.col("expected")
    terms = ((n_class, expected), (n_other, 1 - expected))
    g_stat = 2 * sum(
        F.coalesce(count * F.ln(count / (n_class + n_other) / prob), F.lit(0.0))
        for count, prob in terms
    )
    frequent = word_stats.where(
        (n_class > 1)
        & (n_class / expected >= config.min_ratio * n_other / (1 - expected))
    )
    significant = frequent.withColumn("evidence", g_stat).where(
        F.col("evidence") >= config.min_evidence
    )
    max_words = config.dictionary_bytes // WORD_BYTES
    return top_n_per_group(
        significant, ["model", "label"], [F.desc("evidence"), "word"], max_words
    ).select("model", "label", "word")


def _distinct_word_hashes(texts: Sequence[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's distinct word hashes in order of first occurrence, with per-text offsets."""
    words = Words.of(texts, LETTERS_AND_DIGITS)
    distinct = [
        pd.unique(words.hashes[start:end]) for start, end in pairwise(words.offsets)
    ]
    return np.concatenate(distinct).view(np.int64), counts_to_offsets(
        list(map(len, distinct))
    )


def _filter_to_discriminative_words(
    telling: Broadcast, texts: list[bytes], folds: pa.Array, labels: pa.Array
) -> Columns:
    """Return each text's discriminative words, encoded like a window, once per dictionary trained on that text."""
    words, offsets = _distinct_word_hashes(texts)
    samples = []
    for (model, label), vocab in telling.value.items():
        in_vocab = vocab.get_indexer(words) >= 0
        hashes, bounds = (
            words[in_vocab].astype("<i8"),
            counts_to_offsets(in_vocab)[offsets],
        )
        rows = np.flatnonzero(
            (folds.to_numpy() != model)
            & (labels.to_numpy() == label)
            & (np.diff(bounds) > 0)
        )
        samples += [
            (model, label, hashes[bounds[row] : bounds[row + 1]].tobytes())
            for row in rows
        ]
    return list(zip(*samples, strict=True)) or [[], [], []]


def _compute_out_of_fold_savings(
    models: Broadcast,
    window_words: int,
    texts: list[bytes],
    folds: pa.Array,
    labels: pa.Array,
) -> Columns:
    """Return each text's label, word count and out-of-fold bytes saved in flagged windows at every threshold."""
    words = Words.of(texts, LETTERS_AND_DIGITS)
    windows, offsets = split_into_windows(words, window_words)
    spans = zip(folds.to_pylist(), pairwise(offsets), strict=True)
    savings = np.concatenate(
        [models.value[fold].savings(windows[start:end]) for fold, (start, end) in spans]
    )[:, None]
    stats = np.column_stack(
        [
            labels.to_numpy(),
            words.counts,
            row_sums(savings * (savings >= _THRESHOLDS), offsets),
        ]
    )
    return [list_column(stats.ravel(), np.arange(len(texts) + 1) * stats.shape[1])]


def _build_calibration_features(savings: np.ndarray, n_words: np.ndarray) -> np.ndarray:
    """Build the calibration features. Length is included because longer texts have more flagged windows by chance."""
    n_bytes = np.maximum(savings, 1)
    length = np.maximum(n_words, 1)
    features = np.column_stack(
        [
            np.ones(len(savings)),
            np.log(n_bytes),
            np.log(length),
            np.sqrt(n_bytes / length),
        ]
    )
    return np.column_stack([np.ones(len(savings)), features * (savings > 0)[:, None]])


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -logits))


def _fit_logistic_regression(
    features: np.ndarray, labels: np.ndarray, l2: float = 0.1, max_iter: int = 30
) -> tuple[float, np.ndarray]:
    """Fit logistic regression by Newton's method with backtracking line search. Return the loss and weights."""

    def compute_loss(weights: np.ndarray) -> float:
        logits = features @ weights
        return (
            np.sum(np.logaddexp(0, logits) - labels * logits)
            + l2 * weights @ weights / 2
        )

    weights = np.zeros(features.shape[1])
    for _ in range(max_iter):
        probs = _sigmoid(features @ weights)
        hessian = (features.T * (probs * (1 - probs))) @ features + l2 * np.eye(
            len(weights)
        )
        step = np.linalg.solve(hessian, features.T @ (probs - labels) + l2 * weights)
        loss = compute_loss(weights)
        while compute_loss(weights - step) > loss + 1e-9:
            step /= 2
        weights -= step
        if np.abs(step).max() < 1e-6:
            break
    return compute_loss(weights), weights
