"""An n-gram model as a weighted automaton with failure arcs (Allauzen, Mohri and Roark, 2003).

Each state is a context of preceding words, with an arc for every word that followed it in training.
Any other word takes the failure arc, which backs off to the context without its oldest word.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd

# Label of the end-of-document token.
END = 0

_ROOT = 0
_LANE_LENGTH = 128


@dataclass(frozen=True)
class Smoothing:
    """Jelinek-Mercer interpolation down to an additively smoothed unigram model.

    A context seen ``c`` times has interpolation weight ``trust * c / (c + half_count)``, and the
    remaining weight goes to the next shorter context. ``added`` is the pseudocount for every word
    and for the out-of-vocabulary class.
    """

    trust: float = 0.5
    half_count: float = 5.0
    added: float = 0.1

    def unigram(self, counts: np.ndarray, tokens: int, distinct: int) -> np.ndarray:
        """Return smoothed probabilities for word ``counts`` out of ``tokens`` training tokens."""
        return (counts + self.added) / (tokens + self.added * (distinct + 1))


@dataclass(frozen=True)
class NgramStats:
    """Statistics for one n-gram order: the n-gram ending at each token, and each n-gram's count."""

    at_token: np.ndarray
    counts: np.ndarray

    def places(self) -> np.ndarray:
        """Return the end position of one occurrence of each n-gram."""
        positions = np.empty(len(self.counts), np.int32)
        positions[self.at_token] = np.arange(len(self.at_token), dtype=np.int32)
        return positions


class BackoffAutomaton:
    """The subset of a model reachable from ``labels``, a sequence of complete documents.

    ``ngrams`` has one entry per order, starting at 1, and ``unigram_probs`` holds the probabilities
    for the first entry. Weights are base-10 logarithms.
    """

    def __init__(
        self,
        labels: np.ndarray,
        ngrams: Sequence[NgramStats],
        unigram_probs: np.ndarray,
        smoothing: Smoothing,
    ):
        self._memory = len(ngrams) - 1
        self._alphabet = np.int64(labels.max()) + 1
        is_end = labels == END
        num_docs = ngrams[0].counts[ngrams[0].at_token[-1]]

        # For each context length, compute the state after each token. Each length has one extra
        # state that represents the start of a document.
        next_states = [np.full(len(labels), _ROOT, np.int32)]
        context_counts = np.zeros(1)
        self._failure = np.array([_ROOT], np.int32)
        for contexts in ngrams[:-1]:
            states = len(context_counts) + np.where(
                is_end, len(contexts.counts), contexts.at_token
            )
            backoff_states = next_states[-1][np.append(contexts.places(), -1)]
            context_counts = np.concatenate(
                [context_counts, contexts.counts, [num_docs]]
            )
            self._failure = np.concatenate([self._failure, backoff_states])
            next_states.append(states)
        mass_per_count = smoothing.trust / (context_counts + smoothing.half_count)
        backoff_mass = 1 - mass_per_count * context_counts
        self._failure_weight = np.log10(backoff_mass)

        arcs, probs = [], unigram_probs
        for context_len, stats in enumerate(ngrams):
            positions = stats.places()
            source = next_states[context_len][positions - 1]
            if context_len:
                backoff_probs = probs[ngrams[context_len - 1].at_token[positions]]
                probs = (
                    mass_per_count[source] * stats.counts
                    + backoff_mass[source] * backoff_probs
                )
            target = np.where(
                is_end, next_states[-1], next_states[min(context_len + 1, self._memory)]
            )[positions]
            has_arc = (stats.counts > 0) | (source == _ROOT)
            keys = source[has_arc] * self._alphabet + labels[positions[has_arc]]
            arcs.append((keys, np.log10(probs[has_arc]), target[has_arc]))
        keys, self._weight, self._target = map(np.concatenate, zip(*arcs))
        self._arcs = pd.Index(keys)

    def traverse(self, labels: np.ndarray) -> np.ndarray:
        """Consume the labels from left to right and return the log probability of each.

        The state depends only on the last few labels, so the input is split into vectorized lanes.
        Each lane starts that many labels early to reach the correct initial state.
        """
        num_lanes = -(-len(labels) // _LANE_LENGTH)
        padding = self._memory, num_lanes * _LANE_LENGTH - len(labels)
        padded_labels = np.pad(labels, padding, constant_values=END)
        states = np.full(num_lanes, _ROOT)
        weights = np.zeros((self._memory + _LANE_LENGTH, num_lanes))
        for step, step_weights in enumerate(weights):
            self._advance(
                states, padded_labels[step::_LANE_LENGTH][:num_lanes], step_weights
            )
        return weights[self._memory :].T.ravel()[: len(labels)]

    def _advance(
        self, states: np.ndarray, labels: np.ndarray, step_weights: np.ndarray
    ) -> None:
        """Advance each lane by one label in place, following failure arcs until an arc matches."""
        pending = np.arange(len(states))
        for _ in range(self._memory + 1):
            arcs = self._arcs.get_indexer(
                states[pending] * self._alphabet + labels[pending]
            )
            has_arc = arcs >= 0
            matched = pending[has_arc]
            pending = pending[~has_arc]
            step_weights[matched] += self._weight[arcs[has_arc]]
            states[matched] = self._target[arcs[has_arc]]
            step_weights[pending] += self._failure_weight[states[pending]]
            states[pending] = self._failure[states[pending]]
