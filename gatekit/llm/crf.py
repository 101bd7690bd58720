"""A linear-chain conditional random field over two labels, bad (0) and good (1).

Sequences are processed in batches, as a ragged array with one feature row per item.
"""

from __future__ import annotations

from collections import deque
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np


@dataclass(frozen=True)
class ChainCrf:
    """A CRF that scores labels as ``features @ weights`` per good item, plus ``transitions``."""

    weights: np.ndarray
    transitions: np.ndarray

    def marginals(self, features: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return the marginal probability that each item is good, given its full sequence."""
        return ForwardBackward(self, features, offsets).good()

    @classmethod
    def fit(
        cls,
        features: np.ndarray,
        labels: np.ndarray,
        offsets: np.ndarray,
        sample_weights: np.ndarray,
        l2_penalty: float = 1.0,
    ) -> ChainCrf:
        """Fit the model by maximizing the L2-regularized log-likelihood of ``labels``.

        ``sample_weights`` holds one weight per sequence. The regularization term is ``l2_penalty``
        times half the squared norm of the parameters.
        """
        item_weights = np.repeat(sample_weights, np.diff(offsets))
        non_initial = np.setdiff1d(np.arange(len(labels)), offsets)
        transition_counts = np.bincount(
            2 * labels[non_initial - 1] + labels[non_initial],
            item_weights[non_initial],
            minlength=4,
        )

        def build_model(params: np.ndarray) -> ChainCrf:
            return cls(params[:-4], params[-4:].reshape(2, 2))

        def loss_and_gradient(params: np.ndarray) -> tuple[float, np.ndarray]:
            lattice = ForwardBackward(build_model(params), features, offsets)
            loss = (
                item_weights @ (lattice.log_scale - labels * lattice.emission)
                - transition_counts @ params[-4:]
            )
            errors = (item_weights * (lattice.good() - labels)).astype(features.dtype)
            gradient = np.append(
                errors @ features,
                lattice.steps_into(non_initial) @ item_weights[non_initial]
                - transition_counts,
            )
            return (
                loss + l2_penalty / 2 * params @ params,
                gradient + l2_penalty * params,
            )

        return build_model(
            _minimise(loss_and_gradient, np.zeros(features.shape[1] + 4))
        )


class ForwardBackward:
    """Batched forward-backward inference. With two labels, each message is the log odds of good.

    Summing ``log_scale`` over a sequence gives its log partition function.
    """

    def __init__(self, model: ChainCrf, features: np.ndarray, offsets: np.ndarray):
        self._transitions = (bad_to_bad, bad_to_good), (good_to_bad, good_to_good) = (
            model.transitions
        )
        self.emission = emission = (
            features @ model.weights.astype(features.dtype)
        ).astype(float)
        lengths = np.diff(offsets)
        starts = offsets[:-1][np.argsort(-lengths, kind="stable")]
        batch_sizes = len(lengths) - np.cumsum(np.bincount(lengths))
        indices_by_step = [
            starts[:count] + step for step, count in enumerate(batch_sizes[:-1])
        ][1:]

        self._forward = emission.copy()
        bad_scores = np.zeros(len(emission))
        for indices in indices_by_step:
            prev_logits = self._forward[indices - 1]
            into_bad = np.logaddexp(bad_to_bad, prev_logits + good_to_bad)
            self._forward[indices] += (
                np.logaddexp(bad_to_good, prev_logits + good_to_good) - into_bad
            )
            bad_scores[indices] = into_bad - np.logaddexp(0, prev_logits)
        self.log_scale = bad_scores + np.logaddexp(0, self._forward)

        self._backward = np.zeros(len(emission))
        for indices in reversed(indices_by_step):
            next_logits = emission[indices] + self._backward[indices]
            from_good = np.logaddexp(good_to_bad, next_logits + good_to_good)
            self._backward[indices - 1] = from_good - np.logaddexp(
                bad_to_bad, next_logits + bad_to_good
            )

    def good(self) -> np.ndarray:
        """Return the marginal probability that each item is good."""
        return _sigmoid(self._forward + self._backward)

    def steps_into(self, indices: np.ndarray) -> np.ndarray:
        """Return the four transition marginals into ``indices``, which cannot start a sequence."""
        p_good = self.good()[indices]
        marginals = np.stack([1 - p_good, p_good])
        transition_logits = (self._transitions[1] - self._transitions[0])[:, None]
        p_prev_good = _sigmoid(self._forward[indices - 1] + transition_logits)
        return np.concatenate([marginals * (1 - p_prev_good), marginals * p_prev_good])


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(logits / 2)


def _minimise(
    objective: Callable[[np.ndarray], tuple[float, np.ndarray]],
    params: np.ndarray,
    max_iterations: int = 100,
    tolerance: float = 1e-6,
) -> np.ndarray:
    """Run L-BFGS with backtracking on a strictly convex objective returning (loss, gradient)."""
    loss, gradient = objective(params)
    history: deque[tuple[np.ndarray, np.ndarray]] = deque(maxlen=20)
    for _ in range(max_iterations):
        step = -_inverse_hessian_times(gradient, history)
        while -gradient @ step > tolerance * max(loss, 1):
            new_loss, new_gradient = objective(params + step)
            if new_loss <= loss + 1e-4 * gradient @ step:
                break
            step /= 2
        else:
            break
        history.append((step, new_gradient - gradient))
        params = params + step
        loss = new_loss
        gradient = new_gradient
    return params


def _inverse_hessian_times(
    vector: np.ndarray, history: deque[tuple[np.ndarray, np.ndarray]]
) -> np.ndarray:
    if not history:
        return vector / max(np.linalg.norm(vector), 1)
    alphas = []
    for step, grad_diff in reversed(history):
        alphas.append(step @ vector / (step @ grad_diff))
        vector = vector - alphas[-1] * grad_diff
    step, grad_diff = history[-1]
    vector = vector * (step @ grad_diff) / (grad_diff @ grad_diff)
    for (step, grad_diff), alpha in zip(history, reversed(alphas)):
        vector = vector + step * (alpha - grad_diff @ vector / (step @ grad_diff))
    return vector
