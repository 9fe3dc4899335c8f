"""A linear-chain conditional random field (CRF) with binary labels."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np


@dataclass(frozen=True)
class ChainCrf:
    """Binary linear-chain CRF.

    The score of a label sequence is the sum of ``features @ weights`` for each item labeled true, plus
    ``transitions[a, b]`` for each transition from label a to label b.
    """

    weights: np.ndarray
    transitions: np.ndarray

    def decode(self, features: np.ndarray, offsets: Sequence[int]) -> np.ndarray:
        """Return the Viterbi labels of each sequence. Consecutive ``offsets`` delimit its rows in ``features``."""
        scores = (features @ self.weights).tolist()
        labels = []
        for start, end in zip(offsets, offsets[1:]):
            if start < end:
                labels += self._viterbi(scores[start:end])
        return np.array(labels, bool)

    def _viterbi(self, scores: list[float]) -> list[bool]:
        (false_to_false, false_to_true), (true_to_false, true_to_true) = (
            self.transitions.tolist()
        )
        best_false = 0.0
        best_true = scores[0]
        backpointers = []
        for score in scores[1:]:
            to_false = best_false + false_to_false, best_true + true_to_false
            to_true = best_false + false_to_true, best_true + true_to_true
            backpointers.append((to_false[1] >= to_false[0], to_true[1] >= to_true[0]))
            best_false = max(to_false)
            best_true = max(to_true) + score
        path = [best_true >= best_false]
        for backpointer in reversed(backpointers):
            path.append(backpointer[path[-1]])
        return path[::-1]

    def fitted(
        self,
        features: np.ndarray,
        labels: np.ndarray,
        l2_penalty: float = 1.0,
        num_steps: int = 100,
    ) -> ChainCrf:
        """Return the MAP estimate for the labeled sequences, using a Gaussian prior centered on this model.

        ``features`` has shape (sequences, length, features) and ``labels`` has shape (sequences, length). The optimizer
        is resilient propagation (Rprop): each parameter has its own step size, which grows until its gradient changes
        sign.
        """
        prior_mean = np.concatenate([self.weights, self.transitions.ravel()])
        model = self
        params = prior_mean
        step_sizes = np.full(len(prior_mean), 0.1)
        prev_sign = np.zeros(len(prior_mean))
        for _ in range(num_steps):
            grad_sign = np.sign(
                model.gradient(features, labels) - l2_penalty * (params - prior_mean)
            )
            step_sizes *= np.select(
                [grad_sign * prev_sign > 0, grad_sign * prev_sign < 0], [1.2, 0.5], 1.0
            )
            prev_sign = np.where(grad_sign * prev_sign < 0, 0.0, grad_sign)
            params = params + step_sizes * prev_sign
            model = ChainCrf(params[:-4], params[-4:].reshape(2, 2))
        return model

    def gradient(self, features: np.ndarray, labels: np.ndarray) -> np.ndarray:
        """Return the log-likelihood gradient (observed minus expected counts) for the weights, then the transitions."""
        scores = (features @ self.weights)[..., None] * np.array([0.0, 1.0])
        forward = scores.copy()
        backward = np.zeros_like(scores)
        length = scores.shape[1]
        for t in range(1, length):
            forward[:, t] += np.logaddexp.reduce(
                forward[:, t - 1, :, None] + self.transitions, axis=1
            )
        for t in range(length - 1, 0, -1):
            suffix_scores = scores[:, t] + backward[:, t]
            backward[:, t - 1] = np.logaddexp.reduce(
                suffix_scores[:, None, :] + self.transitions, axis=2
            )
        forward -= np.logaddexp.reduce(forward[:, -1], axis=1)[:, None, None]
        pair_marginals = np.exp(
            forward[:, :-1, :, None]
            + self.transitions
            + (scores + backward)[:, 1:, None, :]
        )
        weight_grad = np.tensordot(
            labels - np.exp(forward + backward)[..., 1], features, 2
        )
        observed_transitions = np.bincount(
            (2 * labels[:, :-1] + labels[:, 1:]).ravel(), minlength=4
        )
        return np.concatenate(
            [
                weight_grad,
                observed_transitions - pair_marginals.sum(axis=(0, 1)).ravel(),
            ]
        )
