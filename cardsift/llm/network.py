"""A two-layer MLP for binary classification, with temperature-scaled probabilities."""

from __future__ import annotations

from dataclasses import dataclass, replace

import numpy as np

HIDDEN_UNITS = 32
_TRAINING_STEPS = 1200
_BATCH_SIZE = 128
_LEARNING_RATE = 0.005
_WEIGHT_DECAY = 0.002
# Group-lasso penalty on each input's weights, which suppresses features that only fit noise.
_INPUT_PENALTY = 0.002
# Clip standardized inputs to this many standard deviations, so outliers get reasonable scores.
_INPUT_CLIP = 6.0
# Every nth row is held out from training to calibrate the temperature.
_CALIBRATION_STRIDE = 5
_TEMPERATURES = np.geomspace(0.25, 16, 181)


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return 0.5 * (1 + np.tanh(logits / 2))


@dataclass(frozen=True)
class MLPClassifier:
    """An MLP with standardized inputs, a ReLU hidden layer and a logit divided by ``temperature``."""

    centre: np.ndarray
    scale: np.ndarray
    layers: list[np.ndarray]
    temperature: float = 1.0

    def _forward(
        self, features: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        hidden_weights, hidden_bias, output_weights, output_bias = self.layers
        inputs = np.clip(
            (features - self.centre) / self.scale, -_INPUT_CLIP, _INPUT_CLIP
        )
        hidden = np.maximum(inputs @ hidden_weights + hidden_bias, 0)
        return inputs, hidden, hidden @ output_weights + output_bias

    def probabilities(self, features: np.ndarray) -> np.ndarray:
        """Return the probability of the positive class for each row."""
        return _sigmoid(self._forward(features)[2] / self.temperature)

    def gradients(self, features: np.ndarray, targets: np.ndarray) -> list[np.ndarray]:
        """Return the gradient of the regularized mean log loss for each array in ``layers``."""
        hidden_weights, _, output_weights, _ = self.layers
        inputs, hidden, logits = self._forward(features)
        logit_grads = (_sigmoid(logits) - targets) / len(targets)
        hidden_grads = np.outer(logit_grads, output_weights) * (hidden > 0)
        group_norms = np.linalg.norm(hidden_weights, axis=1, keepdims=True)
        return [
            inputs.T @ hidden_grads
            + _INPUT_PENALTY * hidden_weights / (group_norms + 1e-3),
            hidden_grads.sum(axis=0),
            hidden.T @ logit_grads + _WEIGHT_DECAY * output_weights,
            logit_grads.sum(keepdims=True),
        ]

    def calibrated(self, features: np.ndarray, labels: np.ndarray) -> MLPClassifier:
        """Return the model with the temperature that minimizes log loss on these held-out rows.

        Labels are smoothed by class size (Platt, 1999), so that a small, perfectly classified
        sample does not produce overconfident probabilities.
        """
        if not len(labels):
            return self
        n_positive = labels.sum()
        targets = np.where(
            labels, 1 - 1 / (n_positive + 2), 1 / (len(labels) - n_positive + 2)
        )
        scaled_logits = self._forward(features)[2] / _TEMPERATURES[:, None]
        losses = (np.logaddexp(0, scaled_logits) - targets * scaled_logits).mean(axis=1)
        return replace(self, temperature=float(_TEMPERATURES[losses.argmin()]))


def fit_mlp(features: np.ndarray, labels: np.ndarray, seed: int = 0) -> MLPClassifier:
    """Train with Adam and calibrate on a holdout. With no rows, the model always predicts 0.5."""
    rng = np.random.default_rng(seed)
    n_features = features.shape[1]
    hidden_weights = rng.normal(0, n_features**-0.5, (n_features, HIDDEN_UNITS))
    layers = [
        hidden_weights,
        np.zeros(HIDDEN_UNITS),
        np.zeros(HIDDEN_UNITS),
        np.zeros(1),
    ]
    if not len(labels):
        return MLPClassifier(np.zeros(n_features), np.ones(n_features), layers)

    features = features.astype(np.float64)
    model = MLPClassifier(features.mean(axis=0), features.std(axis=0) + 1e-6, layers)
    is_holdout = np.arange(1, len(labels) + 1) % _CALIBRATION_STRIDE == 0
    batches = rng.choice(np.flatnonzero(~is_holdout), (_TRAINING_STEPS, _BATCH_SIZE))
    moments = [np.zeros((2, *layer.shape)) for layer in layers]
    for step, batch in enumerate(batches, 1):
        step_size = (
            _LEARNING_RATE
            * (1 - step / _TRAINING_STEPS)
            * np.sqrt(1 - 0.999**step)
            / (1 - 0.9**step)
        )
        gradients = model.gradients(features[batch], labels[batch])
        for layer, gradient, (first_moment, second_moment) in zip(
            layers, gradients, moments
        ):
            first_moment += 0.1 * (gradient - first_moment)
            second_moment += 0.001 * (gradient**2 - second_moment)
            layer -= step_size * first_moment / (np.sqrt(second_moment) + 1e-8)
    return model.calibrated(features[is_holdout], labels[is_holdout])
