"""Multinomial logistic regression on sparse rows, with follow-the-regularised-leader training and temperature scaling."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np

# A row's unique feature indices and their values.
SparseRow = tuple[np.ndarray, np.ndarray]


@dataclass(frozen=True)
class Ftrl:
    """FTRL-Proximal with elastic net regularisation.

    A weight stays at exactly zero until the magnitude of its accumulated gradient exceeds ``l1``.
    """

    rate: float = 0.5
    smoothing: float = 0.02
    l1: float = 0.02
    l2: float = 0.02
    epochs: int = 2

    def fit(
        self,
        rows: Sequence[SparseRow],
        labels: Sequence[int],
        n_features: int,
        n_classes: int,
    ) -> np.ndarray:
        """Fit and return a ``(n_features, n_classes)`` weight matrix, using per-coordinate learning rates."""
        linear_accum, squared_accum = np.zeros((2, n_features, n_classes), np.float32)
        rng = np.random.default_rng(0)
        for _ in range(self.epochs):
            for row_index in rng.permutation(len(rows)):
                features, values = rows[row_index]
                old_squared = squared_accum[features]
                weights = self._leader(linear_accum[features], old_squared)
                error = softmax(values @ weights)
                error[labels[row_index]] -= 1
                gradient = np.outer(values, error)
                squared_accum[features] = new_squared = old_squared + gradient**2
                linear_accum[features] += (
                    gradient
                    - (np.sqrt(new_squared) - np.sqrt(old_squared))
                    / self.rate
                    * weights
                )
        return self._leader(linear_accum, squared_accum)

    def _leader(
        self, linear_accum: np.ndarray, squared_accum: np.ndarray
    ) -> np.ndarray:
        soft_thresholded = linear_accum - np.clip(linear_accum, -self.l1, self.l1)
        return -soft_thresholded / (
            (self.smoothing + np.sqrt(squared_accum)) / self.rate + self.l2
        )


def softmax(logits: np.ndarray) -> np.ndarray:
    exp_logits = np.exp(logits - logits.max(axis=-1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=-1, keepdims=True)


def fit_temperature(logits: np.ndarray, labels: np.ndarray) -> float:
    """Return the softmax temperature that minimises log loss on held-out rows, or 1 if there are none.

    Labels are smoothed with one uniform pseudo-observation, so the result is finite even if every prediction is correct.
    """
    n_samples, n_classes = logits.shape
    if not n_samples:
        return 1.0
    targets = (n_samples * np.eye(n_classes)[labels] + 1 / n_classes) / (n_samples + 1)
    low, high = 1e-2, 1e2
    # Bisection works because the loss is convex in the inverse temperature, so its slope changes sign once.
    for _ in range(40):
        temperature = (low * high) ** 0.5
        is_overconfident = (
            (softmax(logits / temperature) - targets) * logits
        ).sum() > 0
        low, high = (temperature, high) if is_overconfident else (low, temperature)
    return temperature
