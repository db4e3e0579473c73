"""A two-layer neural network for binary classification, calibrated with temperature scaling (Guo et al., 2017)."""

from collections.abc import Sequence
from dataclasses import dataclass, replace

import numpy as np

_CALIBRATION_SHARE = 5
_TEMPERATURES = np.geomspace(0.05, 20, 241)


@dataclass(frozen=True)
class TrainingConfig:
    """Hidden layer size and Adam hyperparameters."""

    hidden_units: int = 64
    steps: int = 3000
    batch_rows: int = 128
    learning_rate: float = 0.01
    weight_decay: float = 2e-5
    seed: int = 0


@dataclass(frozen=True)
class Network:
    """A binary classifier with mean-centred inputs, one ReLU hidden layer and a sigmoid output."""

    centre: np.ndarray
    parameters: Sequence[np.ndarray]
    temperature: float = 1.0

    @classmethod
    def fit(
        cls,
        features: np.ndarray,
        labels: np.ndarray,
        training: TrainingConfig = TrainingConfig(),
    ) -> "Network":
        """Train the weights on 80% of each class and fit the temperature on the held-out 20%.

        If either class is missing, return a constant model that predicts the Laplace-smoothed positive rate, which is
        0.5 for empty input.
        """
        n_features = features.shape[1]
        n_positive = labels.sum()
        if n_positive in (0, len(labels)):
            odds = np.array([(n_positive + 1) / (len(labels) - n_positive + 1)])
            return cls(
                np.zeros(n_features),
                (np.zeros((n_features, 1)), np.zeros(1), np.zeros(1), np.log(odds)),
            )

        is_holdout = (
            np.where(labels == 1, np.cumsum(labels), np.cumsum(1 - labels))
            % _CALIBRATION_SHARE
            == 0
        )
        feature_means = features.mean(axis=0, where=~is_holdout[:, None])
        network = cls(
            feature_means,
            _train_with_adam(
                features, feature_means, labels, np.flatnonzero(~is_holdout), training
            ),
        )
        return replace(
            network,
            temperature=fit_temperature(
                network.logits(features[is_holdout]), labels[is_holdout]
            ),
        )

    def logits(self, features: np.ndarray) -> np.ndarray:
        """Return the uncalibrated logits."""
        return _forward(self.parameters, features - self.centre)[1]

    def probabilities(self, features: np.ndarray) -> np.ndarray:
        """Return the calibrated probability of label 1."""
        return _sigmoid(self.logits(features) / self.temperature)


def fit_temperature(logits: np.ndarray, labels: np.ndarray) -> float:
    """Return the temperature that minimises cross-entropy, or 1 for empty input.

    Uses Platt's target smoothing, since perfectly classified data would otherwise drive the temperature to zero.
    """
    if not len(labels):
        return 1.0
    n_positive = labels.sum()
    targets = np.where(
        labels == 1,
        (n_positive + 1) / (n_positive + 2),
        1 / (len(labels) - n_positive + 2),
    )

    def loss(temperature: float) -> float:
        return np.mean(
            np.logaddexp(0, logits / temperature) - targets * logits / temperature
        )

    return float(min(_TEMPERATURES, key=loss))


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -logits))


def _forward(
    parameters: Sequence[np.ndarray], inputs: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    hidden_weights, hidden_bias, output_weights, output_bias = parameters
    hidden = np.maximum(inputs @ hidden_weights + hidden_bias, 0)
    return hidden, hidden @ output_weights + output_bias


def _train_with_adam(
    inputs: np.ndarray,
    feature_means: np.ndarray,
    labels: np.ndarray,
    train_indices: np.ndarray,
    training: TrainingConfig,
) -> list[np.ndarray]:
    """Minimise cross-entropy over ``train_indices`` with Adam, decaying the learning rate linearly to zero.

    Only mini-batches are copied, never the full input.
    """
    rng = np.random.default_rng(training.seed)
    n_hidden = training.hidden_units
    parameters = [
        rng.normal(0, 0.1, (inputs.shape[1], n_hidden)),
        np.zeros(n_hidden),
        rng.normal(0, 0.1, n_hidden),
    ]
    parameters.append(np.zeros(1))
    first_moments, second_moments = (
        [np.zeros_like(parameter) for parameter in parameters] for _ in range(2)
    )
    for step in range(1, training.steps + 1):
        batch_indices = train_indices[
            rng.integers(len(train_indices), size=training.batch_rows)
        ]
        batch_inputs = (inputs[batch_indices] - feature_means).astype(np.float64)
        hidden, logits = _forward(parameters, batch_inputs)
        logit_grads = (_sigmoid(logits) - labels[batch_indices]) / len(batch_indices)
        hidden_grads = np.outer(logit_grads, parameters[2]) * (hidden > 0)
        gradients = (
            batch_inputs.T @ hidden_grads,
            hidden_grads.sum(axis=0),
            hidden.T @ logit_grads,
            logit_grads.sum(keepdims=True),
        )
        step_size = (
            training.learning_rate
            * (1 - step / training.steps)
            * np.sqrt(1 - 0.999**step)
            / (1 - 0.9**step)
        )
        for parameter, gradient, first_moment, second_moment in zip(
            parameters, gradients, first_moments, second_moments, strict=True
        ):
            gradient += training.weight_decay * parameter
            first_moment += 0.1 * (gradient - first_moment)
            second_moment += 0.001 * (np.square(gradient) - second_moment)
            parameter -= step_size * first_moment / (np.sqrt(second_moment) + 1e-8)
    return parameters
