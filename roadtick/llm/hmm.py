"""Scaled forward-backward recursions for a hidden Markov model, batched over sequences.

Follows Rabiner, "A Tutorial on Hidden Markov Models" (1989). Sequences are sorted by descending
length, so the active ones at each step form a prefix and advance in a single matrix product.
"""

from collections.abc import Iterator
from typing import NamedTuple, Self

import numpy as np

# Probability mass initially reserved for self-transitions. Sticky states specialise on runs of
# similar text within a few iterations, whereas uniform transitions leave states alike for dozens.
_SELF_TRANSITION_BIAS = 0.9

# Pseudocount per symbol, distributed across states in proportion to their occupancy.
_EMISSION_PRIOR = 1.0
_TRANSITION_PRIOR = 0.1


class Hmm(NamedTuple):
    """HMM parameters: ``start[i]``, ``transitions[i, j]`` (i to j) and ``emissions[symbol, i]``."""

    start: np.ndarray
    transitions: np.ndarray
    emissions: np.ndarray

    @classmethod
    def guess(cls, frequencies: np.ndarray, num_states: int, seed: int) -> Self:
        """Initialise a model whose emissions are random perturbations of symbol ``frequencies``."""
        noise = np.random.default_rng(seed).gamma(
            1.0, size=(len(frequencies), num_states)
        )
        return cls(
            np.full(num_states, 1 / num_states),
            _SELF_TRANSITION_BIAS * np.eye(num_states)
            + (1 - _SELF_TRANSITION_BIAS) / num_states,
            _normalise(frequencies[:, None] * _normalise(noise, axis=1), axis=0),
        )

    @classmethod
    def from_counts(cls, counts: np.ndarray, frequencies: np.ndarray) -> Self:
        """Estimate a model from ``expected_counts``, smoothed to avoid zero probabilities."""
        start_counts, transition_counts, emission_counts = np.split(
            counts, [1, 1 + counts.shape[1]]
        )
        occupancy = _normalise(emission_counts.sum(axis=0) + 1, axis=0)
        state_given_symbol = _normalise(
            emission_counts + _EMISSION_PRIOR * occupancy, axis=1
        )
        return cls(
            _normalise(start_counts[0] + _TRANSITION_PRIOR, axis=0),
            _normalise(transition_counts + _TRANSITION_PRIOR, axis=1),
            _normalise(frequencies[:, None] * state_given_symbol, axis=0),
        )

    def log10_likelihoods(self, symbols: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Return the marginal log10 likelihood of each sequence concatenated in ``symbols``."""
        order = np.argsort(-lengths, kind="stable")
        totals = np.zeros(len(lengths))
        for _, _, scale in self._forward(_iter_time_steps(symbols, lengths)):
            totals[: len(scale)] += np.log10(scale)
        return totals[np.argsort(order)]

    def expected_counts(self, symbols: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Return stacked Baum-Welch counts: one row of starts, then transitions, then emissions."""
        steps = list(_iter_time_steps(symbols, lengths))
        forward = list(self._forward(steps))
        transition_counts = np.zeros(self.transitions.shape)
        backward_message = np.empty((0, len(self.start)), self.start.dtype)
        for state_probs, emission_probs, scale in reversed(forward):
            num_active = len(backward_message)
            transition_counts += state_probs[:num_active].T @ backward_message
            beta = backward_message @ self.transitions.T
            state_probs[:num_active] *= beta
            emission_probs[:num_active] *= beta
            backward_message = emission_probs / scale[:, None]

        observations = np.concatenate(steps).astype(np.intp)
        posteriors = np.concatenate([state_probs for state_probs, _, _ in forward])
        emission_counts = [
            np.bincount(observations, weights, len(self.emissions))
            for weights in posteriors.T
        ]
        start_counts = forward[0][0].sum(axis=0)
        return np.vstack(
            [
                start_counts,
                transition_counts * self.transitions,
                np.column_stack(emission_counts),
            ]
        )

    def _forward(self, steps) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Yield each step's filtered state probabilities, emission probabilities and scale."""
        ones = np.ones_like(self.start)
        predicted = self.start[None]
        for symbols in steps:
            emission_probs = self.emissions.take(symbols, axis=0)
            state_probs = emission_probs * predicted[: len(symbols)]
            scale = state_probs @ ones
            state_probs /= scale[:, None]
            predicted = state_probs @ self.transitions
            yield state_probs, emission_probs, scale


def _iter_time_steps(symbols: np.ndarray, lengths: np.ndarray) -> Iterator[np.ndarray]:
    """Yield the symbols of all active sequences at each time step, longest sequence first."""
    order = np.argsort(-lengths, kind="stable")
    offsets = (np.cumsum(lengths) - lengths)[order]
    active_counts = np.searchsorted(-lengths[order], -np.arange(lengths.max(initial=0)))
    return (
        symbols[position:].take(offsets[:count])
        for position, count in enumerate(active_counts)
    )


def _normalise(weights: np.ndarray, axis: int) -> np.ndarray:
    return weights / weights.sum(axis=axis, keepdims=True)
