"""A bidirectional gated recurrent unit (GRU) network that labels each byte in a text window.

The cell follows Cho et al., "Learning Phrase Representations using RNN Encoder-Decoder" (2014).
Arrays have shape (step, direction, unit, window), so a single numpy call advances both directions
for a batch of windows. The cell has no bias terms other than the byte embeddings. Padding has a
zero embedding and therefore leaves the initial state unchanged, so no masking is needed.
"""

from collections.abc import Iterator
from typing import NamedTuple, Self

import numpy as np

PADDING = 256

_EMBEDDING_SIZE = 8
_BATCH_WINDOWS = 64
_LEARNING_RATE = 0.02
_MAX_GRADIENT_NORM = 1.0
_MOMENTUM, _SQUARE_MOMENTUM = 0.9, 0.99

# Fraction of training windows to truncate, so that the network also learns short texts.
_TRUNCATED_FRACTION = 0.25


class _StepCache(NamedTuple):
    state: np.ndarray
    update: np.ndarray
    reset: np.ndarray
    recalled: np.ndarray
    candidate: np.ndarray


class ByteGru(NamedTuple):
    """Byte-level GRU weights. Gates are stacked in the order update, reset, candidate."""

    embedding: np.ndarray
    from_input: np.ndarray
    from_state: np.ndarray
    to_label: np.ndarray

    @classmethod
    def untrained(cls, num_labels: int, units: int, rng: np.random.Generator) -> Self:
        """Initialise small random weights, with ``units`` hidden units per direction."""

        def sample_normal(scale: float, *shape: int) -> np.ndarray:
            return rng.normal(0, scale, shape).astype(np.float32)

        embedding = sample_normal(0.5, PADDING + 1, _EMBEDDING_SIZE)
        embedding[PADDING] = 0
        return cls(
            embedding,
            sample_normal(0.5 * _EMBEDDING_SIZE**-0.5, 2, 3 * units, _EMBEDDING_SIZE),
            sample_normal(0.5 * units**-0.5, 2, 3 * units, units),
            sample_normal(units**-0.5, 2, num_labels, units),
        )

    def probabilities(self, windows: np.ndarray) -> np.ndarray:
        """Return probabilities of shape (step, label, window), given one window per row."""
        batch_size, num_steps = windows.shape
        logits = np.empty(
            (num_steps, 2, self.to_label.shape[1], batch_size), self.embedding.dtype
        )
        for step_logits, step in zip(logits, self._run(_stack_bidirectional(windows))):
            np.matmul(self.to_label, step.state, out=step_logits)
        return _softmax(logits[:, 0] + logits[::-1, 1])

    def gradient(self, windows: np.ndarray, labels: np.ndarray) -> Self:
        """Compute the gradient of mean per-byte cross-entropy by backpropagation through time."""
        symbols = _stack_bidirectional(windows)
        steps = list(self._run(symbols))
        states = np.stack(
            [np.zeros_like(steps[0].state), *(step.state for step in steps)]
        )
        logits = self.to_label @ states[1:]

        errors = _softmax(logits[:, 0] + logits[::-1, 1])
        errors[:, labels, np.arange(len(labels))] -= 1
        is_text = windows.T != PADDING
        errors *= is_text[:, None] / is_text.sum()
        d_logits = np.stack([errors, errors[::-1]], axis=1)
        d_states = self.to_label.mT @ d_logits

        d_input_proj = np.empty(
            (len(steps), 2, self.from_state.shape[1], len(labels)), states.dtype
        )
        d_state_proj = np.empty_like(d_input_proj)
        d_recurrent = 0
        for t, step in reversed(list(enumerate(steps))):
            d_state = d_states[t] + d_recurrent
            d_candidate_output = d_state * step.update
            d_candidate = d_candidate_output * (1 - step.candidate**2)
            d_update = (
                d_candidate_output
                * (step.candidate - states[t])
                * 2
                * (1 - step.update)
            )
            d_gated = d_candidate * step.reset
            d_reset = d_gated * step.recalled * 2 * (1 - step.reset)
            np.concatenate(
                [d_update, d_reset, d_candidate], axis=1, out=d_input_proj[t]
            )
            np.concatenate([d_update, d_reset, d_gated], axis=1, out=d_state_proj[t])
            d_recurrent = (
                d_state - d_candidate_output + self.from_state.mT @ d_state_proj[t]
            )

        d_inputs = (d_input_proj.mT @ self.from_input).reshape(symbols.size, -1)
        d_embedding = np.column_stack(
            [np.bincount(symbols.ravel(), column, PADDING + 1) for column in d_inputs.T]
        ).astype(states.dtype)
        d_embedding[PADDING] = 0
        return ByteGru(
            d_embedding,
            (d_input_proj @ self.embedding.take(symbols, axis=0)).sum(axis=0),
            (d_state_proj @ states[:-1].mT).sum(axis=0),
            (d_logits @ states[1:].mT).sum(axis=0),
        )

    def _run(self, symbols: np.ndarray) -> Iterator[_StepCache]:
        units = self.from_state.shape[2]
        state = np.zeros((2, units, symbols.shape[2]), self.embedding.dtype)
        for step_symbols in symbols:
            input_proj = self.from_input @ self.embedding.take(step_symbols, axis=0).mT
            state_proj = self.from_state @ state

            # (1 + tanh x) / 2 equals sigmoid(2x) and is much faster in numpy.
            gates = input_proj[:, : 2 * units] + state_proj[:, : 2 * units]
            np.tanh(gates, out=gates)
            gates += 1
            gates *= 0.5
            update = gates[:, :units]
            reset = gates[:, units:]
            state_proj = state_proj[:, 2 * units :]

            candidate = reset * state_proj
            candidate += input_proj[:, 2 * units :]
            np.tanh(candidate, out=candidate)
            delta = candidate - state
            delta *= update
            state = np.add(state, delta, out=delta)
            yield _StepCache(state, update, reset, state_proj, candidate)


def train(
    windows: np.ndarray, labels: np.ndarray, units: int, steps: int, seed: int
) -> ByteGru:
    """Train a network with Adam and class-balanced sampling. ``labels`` are zero-based."""
    rng = np.random.default_rng(seed)
    class_counts = np.bincount(labels)
    sampling_probs = 1 / (len(class_counts) * class_counts[labels])
    network = ByteGru.untrained(len(class_counts), units, rng)
    first_moments, second_moments = (
        [np.zeros_like(weights) for weights in network] for _ in range(2)
    )

    batches = rng.choice(len(labels), (steps, _BATCH_WINDOWS), p=sampling_probs)
    for step, batch in enumerate(batches, start=1):
        grads = network.gradient(_randomly_truncate(windows[batch], rng), labels[batch])
        norm = np.sqrt(sum(np.square(grad).sum() for grad in grads))
        clip_factor = _MAX_GRADIENT_NORM / max(norm, _MAX_GRADIENT_NORM)
        learning_rate = _LEARNING_RATE * min(1, 2 * (1 - (step - 1) / steps))
        learning_rate *= (1 - _SQUARE_MOMENTUM**step) ** 0.5 / (1 - _MOMENTUM**step)
        for weights, grad, first_moment, second_moment in zip(
            network, grads, first_moments, second_moments
        ):
            first_moment += (1 - _MOMENTUM) * (clip_factor * grad - first_moment)
            second_moment += (1 - _SQUARE_MOMENTUM) * (
                np.square(clip_factor * grad) - second_moment
            )
            weights -= learning_rate * first_moment / (np.sqrt(second_moment) + 1e-8)
    return network


def _randomly_truncate(windows: np.ndarray, rng: np.random.Generator) -> np.ndarray:
    batch_size, width = windows.shape
    is_truncated = rng.random(batch_size) < _TRUNCATED_FRACTION
    lengths = np.where(is_truncated, rng.integers(1, width + 1, batch_size), width)
    return np.where(np.arange(width) < lengths[:, None], windows, PADDING)


def _stack_bidirectional(windows: np.ndarray) -> np.ndarray:
    return np.stack([windows.T, windows.T[::-1]], axis=1).astype(np.intp, order="C")


def _softmax(logits: np.ndarray) -> np.ndarray:
    logits -= logits.max(axis=1, keepdims=True)
    np.exp(logits, out=logits)
    logits /= logits.sum(axis=1, keepdims=True)
    return logits
