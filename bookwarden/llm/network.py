"""A two-layer neural network for binary classification, calibrated with temperature scaling (Guo et al., 2017)."""

from __future__ import annotations

from dataclasses import dataclass, replace

import numpy as np

_STEPS = 2500
_BATCH = 128
_LEARNING_RATE = 0.01
_WEIGHT_DECAY = 1e-3
_CALIBRATION_STRIDE = 5


def sigmoid(values: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * values)


@dataclass(frozen=True)
class Network:
    """A feed-forward network with standardised inputs, one ReLU hidden layer and a single output."""

    centre: np.ndarray
    spread: np.ndarray
    hidden_weights: np.ndarray
    hidden_bias: np.ndarray
    output_weights: np.ndarray
    output_bias: np.ndarray
    temperature: float = 1.0

    def hidden(self, inputs: np.ndarray) -> np.ndarray:
        return np.maximum(
            (inputs - self.centre) / self.spread @ self.hidden_weights
            + self.hidden_bias,
            0,
        )

    def logits(self, inputs: np.ndarray) -> np.ndarray:
        return self.hidden(inputs) @ self.output_weights + self.output_bias

    def probabilities(self, inputs: np.ndarray) -> np.ndarray:
        return sigmoid(self.logits(inputs) / self.temperature)


def fit_network(
    inputs: np.ndarray, labels: np.ndarray, n_hidden: int = 32, seed: int = 0
) -> Network:
    """Train the network, holding out every fifth row to calibrate the temperature.

    If fewer than two classes are present, return a constant model that predicts the smoothed positive rate.
    """
    n_features = inputs.shape[1]
    if len(set(labels)) < 2:
        log_odds = np.log([(labels.sum() + 1) / (len(labels) - labels.sum() + 1)])
        return Network(
            np.zeros(n_features),
            np.ones(n_features),
            np.zeros((n_features, 0)),
            np.zeros(0),
            np.zeros(0),
            log_odds,
        )
    is_holdout = np.arange(1, len(labels) + 1) % _CALIBRATION_STRIDE == 0
    network = _train(
        inputs[~is_holdout].astype(float),
        labels[~is_holdout],
        n_hidden,
        np.random.default_rng(seed),
    )
    return replace(
        network,
        temperature=fit_temperature(
            network.logits(inputs[is_holdout]), labels[is_holdout]
        ),
    )


def fit_temperature(logits: np.ndarray, labels: np.ndarray) -> float:
    """Return the temperature that minimises log loss, lightly regularised towards 1 to handle small samples."""
    candidates = np.exp(np.linspace(-3, 3, 241))
    margins = np.where(labels == 1, logits, -logits)
    losses = [
        np.logaddexp(0, -margins / temperature).sum() + np.log(temperature) ** 2
        for temperature in candidates
    ]
    return float(candidates[np.argmin(losses)])


def _train(
    inputs: np.ndarray, labels: np.ndarray, n_hidden: int, rng: np.random.Generator
) -> Network:
    """Minimise log loss with Adam on random mini-batches, using linear learning rate decay."""
    n_features = inputs.shape[1]
    params = [
        rng.normal(0, n_features**-0.5, (n_features, n_hidden)),
        np.zeros(n_hidden),
        rng.normal(0, 0.1, n_hidden),
        np.zeros(1),
    ]
    network = Network(inputs.mean(axis=0), inputs.std(axis=0) + 1e-6, *params)
    moments = [(np.zeros_like(param), np.zeros_like(param)) for param in params]
    for step in range(1, _STEPS + 1):
        batch = rng.integers(len(labels), size=_BATCH)
        hidden = network.hidden(inputs[batch])
        error = (
            sigmoid(hidden @ network.output_weights + network.output_bias)
            - labels[batch]
        ) / _BATCH
        hidden_error = np.outer(error, network.output_weights) * (hidden > 0)
        standardised = (inputs[batch] - network.centre) / network.spread
        gradients = [
            standardised.T @ hidden_error,
            hidden_error.sum(axis=0),
            hidden.T @ error,
            error.sum(keepdims=True),
        ]
        step_size = (
            _LEARNING_RATE
            * (1 - step / _STEPS)
            * np.sqrt(1 - 0.999**step)
            / (1 - 0.9**step)
        )
        for param, gradient, (first_moment, second_moment) in zip(
            params, gradients, moments
        ):
            gradient += _WEIGHT_DECAY * param
            first_moment += 0.1 * (gradient - first_moment)
            second_moment += 0.001 * (gradient**2 - second_moment)
            param -= step_size * first_moment / (np.sqrt(second_moment) + 1e-8)
    return network
