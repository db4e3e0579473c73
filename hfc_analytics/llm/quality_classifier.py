"""A supervised document quality classifier for selecting training data."""

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hfc_analytics.llm.frames import ROW_KEY, Columns, add_text_columns, join_on_row_key
from hfc_analytics.llm.labels import sample_labelled_docs
from hfc_analytics.llm.network import Network, TrainingConfig
from hfc_analytics.llm.random_indexing import POOLED_SIZE, WordVectors


@dataclass(frozen=True)
class QualityClassifier:
    """A small calibrated network that scores documents from their pooled random-indexing word vectors."""

    vectors: WordVectors
    network: Network
    corpus: DataFrame
    pooled_corpus: DataFrame

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        *,
        max_training_rows: int = 30_000,
        training: TrainingConfig = TrainingConfig(),
    ) -> "QualityClassifier":
        """Fit word vectors on all ``docs`` and train the network on ``labels`` (columns ``doc_id`` and ``quality``).

        Training uses at most ``max_training_rows`` labelled documents, sampled by a hash of their id. Only their ids
        are broadcast and only their pooled vectors are collected. Labels other than 0 and 1, labels with no matching
        document and ids with conflicting labels are ignored. Duplicate labels and documents count once.
        """
        vectors = WordVectors.fit(docs)
        pooled = vectors.pool(docs)
        examples = sample_labelled_docs(
            pooled, labels, "quality", max_training_rows
        ).distinct()
        sample = (
            examples.orderBy(F.xxhash64(*ROW_KEY)).limit(max_training_rows).toArrow()
        )
        features = [
            _to_feature_matrix(chunk.to_pylist()) for chunk in sample["features"].chunks
        ]
        network = Network.fit(
            np.concatenate([_to_feature_matrix([]), *features]),
            sample["label"].to_numpy(),
            training,
        )
        return cls(vectors, network, docs, pooled)

    def scores(self, docs: DataFrame) -> DataFrame:
        """Return each row's ``doc_id``, ``text_hash`` and ``score``, the probability of label 1 given only the text.

        All texts without words get the same score. No text is shuffled.
        """
        network = self.network
        pooled = self.pooled_corpus if docs is self.corpus else self.vectors.pool(docs)

        def predict_probabilities(features: list[bytes]) -> Columns:
            return [network.probabilities(_to_feature_matrix(features))]

        return add_text_columns(
            pooled.toDF(*ROW_KEY, "text"), predict_probabilities, "score double"
        ).drop("text")

    def score(self, docs: DataFrame) -> DataFrame:
        """Add the ``score`` column to ``docs``. This requires a join on the row key."""
        return join_on_row_key(
            docs, self.scores(docs).groupBy(*ROW_KEY).agg(F.max("score").alias("score"))
        )


def _to_feature_matrix(features: list[bytes]) -> np.ndarray:
    return np.frombuffer(b"".join(features), np.float32).reshape(-1, POOLED_SIZE)
