"""Lightweight NumPy optimisers for fitting classifiers on bounded samples."""

from __future__ import annotations

import numpy as np

NEWTON_STEPS = 50
# Decay rates of Adam's first and second moment estimates (beta1 and beta2).
MEAN_DECAY, SQUARE_DECAY = 0.9, 0.999


def sigmoid(logits: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * logits)


def softmax(logits: np.ndarray) -> np.ndarray:
    exp_logits = np.exp(logits - logits.max(axis=-1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=-1, keepdims=True)


def fit_logistic(
    features: np.ndarray,
    labels: np.ndarray,
    prior: np.ndarray,
    l2: float,
    counts: np.ndarray | float = 1.0,
) -> np.ndarray:
    """Fit a logistic regression with Newton's method and return its weights.

    The weights are regularised towards ``prior`` with strength ``l2``, and equal ``prior`` if there is no data.
    """

    def loss(weights: np.ndarray) -> float:
        logits = features @ weights
        return np.sum(
            counts * (np.logaddexp(0, logits) - labels * logits)
        ) + l2 / 2 * np.sum((weights - prior) ** 2)

    weights = prior.astype(np.float64)
    for _ in range(NEWTON_STEPS):
        probs = sigmoid(features @ weights)
        gradient = features.T @ (counts * (probs - labels)) + l2 * (weights - prior)
        hessian = (
            features.T * (counts * probs * (1 - probs))
        ) @ features + l2 * np.eye(len(prior))
        step = np.linalg.solve(hessian, gradient)
        current_loss = loss(weights)
        while np.abs(step).max() > 1e-6 and loss(weights - step) > current_loss:
            step /= 2
        if np.abs(step).max() <= 1e-6:
            break
        weights = weights - step
    return weights


class Adam:
    """The Adam optimiser (Kingma and Ba, 2015). Updates ``weights`` in place."""

    def __init__(self, weights: list[np.ndarray]):
        self._weights, self._steps = weights, 0
        self._means = [np.zeros_like(array) for array in weights]
        self._squares = [np.zeros_like(array) for array in weights]

    def step(self, gradients: list[np.ndarray], learning_rate: float) -> None:
        self._steps += 1
        corrected_rate = (
            learning_rate
            * (1 - SQUARE_DECAY**self._steps) ** 0.5
            / (1 - MEAN_DECAY**self._steps)
        )
        for weights, gradient, mean, mean_square in zip(
            self._weights, gradients, self._means, self._squares
        ):
            mean += (1 - MEAN_DECAY) * (gradient - mean)
            mean_square += (1 - SQUARE_DECAY) * (gradient * gradient - mean_square)
            weights -= corrected_rate * mean / (np.sqrt(mean_square) + 1e-8)
