"""A linear-chain conditional random field with two labels, 0 for bad and 1 for good.

Based on Lafferty, McCallum and Pereira, "Conditional Random Fields" (2001). Chains are concatenated
into one array, so each forward-backward step is vectorised across all of them.
"""

from __future__ import annotations

from collections import deque
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np

from tallymark.llm.batches import lengths_to_offsets

_MAX_ITERATIONS = 120
_GRADIENT_TOLERANCE = 1e-5
_LBFGS_HISTORY_SIZE = 20
_MIN_STEP_SIZE = 1e-9


class ChainLayout:
    """Indices into a flat array of concatenated chains. All chain lengths must be positive."""

    def __init__(self, lengths: np.ndarray):
        offsets = lengths_to_offsets(lengths)
        self.starts = offsets[:-1]
        self.n_items = int(offsets[-1])
        positions = np.arange(self.n_items) - np.repeat(self.starts, lengths)
        # Indices of items that have a predecessor; `steps` groups them by position in the chain.
        self.later = np.flatnonzero(positions)
        by_position = np.argsort(positions, kind="stable")
        self.steps = np.split(by_position, np.cumsum(np.bincount(positions))[:-1])[1:]


@dataclass(frozen=True)
class ChainCrf:
    """A binary linear-chain CRF.

    `weights` has one column each for the features of the current, previous and next item.
    `transitions[a, b]` is the score of a transition from label `a` to label `b`.
    """

    weights: np.ndarray
    bias: float
    transitions: np.ndarray

    @classmethod
    def from_vector(cls, params: np.ndarray) -> ChainCrf:
        return cls(
            params[5:].reshape(-1, 3), float(params[4]), params[:4].reshape(2, 2)
        )

    @classmethod
    def fit(
        cls, features: np.ndarray, labels: np.ndarray, chains: ChainLayout, l2: float
    ) -> ChainCrf:
        """Maximise the L2-regularised conditional likelihood. Empty input gives zero weights."""

        def regularised_loss(params: np.ndarray) -> tuple[float, np.ndarray]:
            loss, gradient = cls.from_vector(params).loss(features, labels, chains)
            scale = 1 / chains.n_items
            return (loss + l2 * params @ params / 2) * scale, (
                gradient + l2 * params
            ) * scale

        initial_params = np.zeros(5 + 3 * features.shape[1])
        return cls.from_vector(
            _minimise_lbfgs(regularised_loss, initial_params)
            if chains.n_items
            else initial_params
        )

    def evidence(self, features: np.ndarray, chains: ChainLayout) -> np.ndarray:
        """Return each item's emission score for label 1, from its own and adjacent features."""
        own_scores, predecessor_scores, successor_scores = (features @ self.weights).T
        emissions = own_scores + self.bias
        emissions[chains.later] += predecessor_scores[chains.later - 1]
        emissions[chains.later - 1] += successor_scores[chains.later]
        return emissions

    def marginals(self, features: np.ndarray, chains: ChainLayout) -> np.ndarray:
        """Return each item's marginal probability of label 1, given its whole chain."""
        forward, backward = self._forward_backward(
            self.evidence(features, chains), chains
        )
        return _sigmoid(forward + backward)

    def loss(
        self, features: np.ndarray, labels: np.ndarray, chains: ChainLayout
    ) -> tuple[float, np.ndarray]:
        """Return the negative log-likelihood and its gradient, in `from_vector` parameter order."""
        curr_idx = chains.later
        prev_idx = chains.later - 1
        emissions = self.evidence(features, chains)
        forward, backward = self._forward_backward(emissions, chains)

        log_normalisers = np.logaddexp(
            self.transitions[0, 0], self.transitions[1, 0] + forward[prev_idx]
        )
        ends = np.append(chains.starts[1:], chains.n_items) - 1
        log_partition = log_normalisers.sum() + np.logaddexp(0, forward[ends]).sum()
        observed_counts = np.bincount(
            2 * labels[prev_idx] + labels[curr_idx], minlength=4
        )
        loss = (
            log_partition
            - emissions @ labels
            - self.transitions.ravel() @ observed_counts
        )

        prev_logits = forward[prev_idx]
        curr_logits = (emissions + backward)[curr_idx]
        pair_scores = np.stack(
            [
                np.zeros(len(curr_idx)),
                curr_logits,
                prev_logits,
                prev_logits + curr_logits,
            ]
        )
        pair_scores += self.transitions.reshape(4, 1)
        pair_scores = np.exp(pair_scores - pair_scores.max(axis=0))
        expected_counts = (pair_scores / pair_scores.sum(axis=0)).sum(axis=1)

        residuals = np.zeros((chains.n_items, 3))
        residuals[:, 0] = _sigmoid(forward + backward) - labels
        residuals[prev_idx, 1], residuals[curr_idx, 2] = (
            residuals[curr_idx, 0],
            residuals[prev_idx, 0],
        )
        gradients = [
            expected_counts - observed_counts,
            [residuals[:, 0].sum()],
            (features.T @ residuals).ravel(),
        ]
        return loss, np.concatenate(gradients)

    def _forward_backward(
        self, emissions: np.ndarray, chains: ChainLayout
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the forward and backward messages as log-odds of label 1.

        Only the forward message includes the item's own emission score.
        """

        def compute_message(logits: np.ndarray, transitions: np.ndarray) -> np.ndarray:
            positive_score = np.logaddexp(transitions[0, 1], transitions[1, 1] + logits)
            return positive_score - np.logaddexp(
                transitions[0, 0], transitions[1, 0] + logits
            )

        forward = emissions.copy()
        backward = np.zeros(chains.n_items)
        for idx in chains.steps:
            forward[idx] += compute_message(forward[idx - 1], self.transitions)
        for idx in reversed(chains.steps):
            backward[idx - 1] = compute_message(
                emissions[idx] + backward[idx], self.transitions.T
            )
        return forward, backward


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(logits / 2)) / 2


def _minimise_lbfgs(
    objective: Callable[[np.ndarray], tuple[float, np.ndarray]], params: np.ndarray
) -> np.ndarray:
    """Minimise a convex objective using L-BFGS with a backtracking line search."""
    value, gradient = objective(params)
    history: deque[tuple[np.ndarray, np.ndarray]] = deque(maxlen=_LBFGS_HISTORY_SIZE)
    for _ in range(_MAX_ITERATIONS):
        if np.abs(gradient).max() < _GRADIENT_TOLERANCE:
            break
        step = -_apply_inverse_hessian(gradient, history)
        while (trial := objective(params + step))[0] > value + 1e-4 * gradient @ step:
            step /= 2
            if np.abs(step).max() < _MIN_STEP_SIZE:
                return params
        history.append((step, trial[1] - gradient))
        params, (value, gradient) = params + step, trial
    return params


def _apply_inverse_hessian(gradient: np.ndarray, history: deque) -> np.ndarray:
    direction, alphas = gradient.copy(), []
    for step, grad_diff in reversed(history):
        alphas.append(step @ direction / (step @ grad_diff))
        direction -= alphas[-1] * grad_diff
    if history:
        step, grad_diff = history[-1]
        direction *= step @ grad_diff / (grad_diff @ grad_diff)
    for (step, grad_diff), alpha in zip(history, reversed(alphas), strict=True):
        direction += step * (alpha - grad_diff @ direction / (step @ grad_diff))
    return direction
