"""A convolutional network over byte windows: embedding, filters of several widths, max pooling and softmax."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from nearmark.llm.learning import Adam, softmax

WINDOWS_PER_BATCH = 64
LEARNING_RATE = 0.02


@dataclass(frozen=True)
class NetworkShape:
    """Window size in bytes, embedding dimension, filter widths and number of filters per width."""

    window: int = 96
    embedding: int = 8
    widths: tuple[int, ...] = (2, 3, 5)
    filters: int = 16


class ByteNetwork:
    """A byte-level CNN. All filters share one matrix sized for the widest; a mask keeps unused weights at zero."""

    def __init__(self, shape: NetworkShape, num_classes: int, rng: np.random.Generator):
        fan_ins = np.repeat(shape.widths, shape.filters) * shape.embedding
        self._mask = np.arange(fan_ins.max())[:, None] < fan_ins
        embedding = rng.normal(size=(256, shape.embedding))
        kernels = rng.normal(size=self._mask.shape) * self._mask / np.sqrt(fan_ins)
        layers = (
            embedding,
            kernels,
            np.zeros(len(fan_ins)),
            np.zeros((len(fan_ins), num_classes)),
            np.zeros(num_classes),
        )
        self.weights = [layer.astype(np.float32) for layer in layers]

    def _convolve(
        self, windows: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the byte n-grams, their embeddings and the filter activations, indexed by position and window."""
        embedding, kernels = self.weights[:2]
        ngrams = sliding_window_view(
            windows.T, len(kernels) // embedding.shape[1], axis=0
        )
        patches = embedding.take(ngrams, axis=0).reshape(-1, len(kernels))
        return (
            ngrams,
            patches.reshape(*ngrams.shape[:2], -1),
            (patches @ kernels).reshape(*ngrams.shape[:2], -1),
        )

    def _classify(self, pooled: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        conv_bias, output_weights, output_bias = self.weights[2:]
        hidden = np.maximum(pooled + conv_bias, 0)
        return hidden, softmax(hidden @ output_weights + output_bias)

    def probabilities(self, windows: np.ndarray) -> np.ndarray:
        """Return the class probabilities for each row of a non-empty byte matrix."""
        starts = range(0, len(windows), WINDOWS_PER_BATCH)
        pooled = [
            self._convolve(windows[start : start + WINDOWS_PER_BATCH])[2].max(axis=0)
            for start in starts
        ]
        return self._classify(np.concatenate(pooled))[1]

    def gradients(self, windows: np.ndarray, labels: np.ndarray) -> list[np.ndarray]:
        """Compute the gradient of the mean cross-entropy loss with respect to each array in ``weights``."""
        embedding, kernels, _, output_weights, _ = self.weights
        ngrams, patches, activations = self._convolve(windows)
        hidden, grad_logits = self._classify(activations.max(axis=0))
        grad_logits[np.arange(len(labels)), labels] -= 1
        grad_logits /= len(labels)
        grad_pooled = (grad_logits @ output_weights.T) * (hidden > 0)
        max_indices = activations.argmax(axis=0), np.arange(len(windows))[:, None]
        grad_kernels = (
            np.einsum("wfp,wf->pf", patches[max_indices], grad_pooled) * self._mask
        )
        flat_indices = ngrams[max_indices].astype(np.intp)[..., None] * embedding.shape[
            1
        ] + np.arange(embedding.shape[1])
        grad_embedding = np.bincount(
            flat_indices.ravel(),
            (grad_pooled[..., None] * kernels.T).ravel(),
            embedding.size,
        )
        head_grads = [
            grad_pooled.sum(axis=0),
            hidden.T @ grad_logits,
            grad_logits.sum(axis=0),
        ]
        return [grad_embedding.reshape(embedding.shape), grad_kernels, *head_grads]

    def train(
        self,
        windows: np.ndarray,
        labels: np.ndarray,
        steps: int,
        rng: np.random.Generator,
    ) -> None:
        optimizer = Adam(self.weights)
        for step in range(steps):
            batch_indices = rng.integers(len(windows), size=WINDOWS_PER_BATCH)
            optimizer.step(
                self.gradients(windows[batch_indices], labels[batch_indices]),
                LEARNING_RATE * (1 - step / steps),
            )
