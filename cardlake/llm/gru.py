"""A bidirectional GRU that classifies every byte of a window, with training implemented in NumPy.

Both directions are computed in the same array operations: the ``direction`` axis is 0 for forward and 1 for backward.
Gates are stacked as update, reset and candidate (Cho et al., 2014).
"""

from __future__ import annotations

from collections.abc import Callable
from typing import NamedTuple

import numpy as np

from cardlake.llm.arrays import run_starts

# Padding symbol for window positions past the end of the text.
PAD = 256
_VOCAB_SIZE = 257


class Weights(NamedTuple):
    inputs: np.ndarray  # (gate, direction * symbol, unit)
    recurrent: np.ndarray  # (gate, direction, unit, unit)
    outputs: np.ndarray  # (direction, label, unit)
    bias: np.ndarray  # (label,)

    @classmethod
    def random(cls, units: int, n_labels: int, rng: np.random.Generator) -> Weights:
        def normal(scale: float, *shape: int) -> np.ndarray:
            return rng.normal(0, scale, shape).astype(np.float32)

        inputs = normal(0.1, 3, 2 * _VOCAB_SIZE, units)
        # Bias the update gates toward the previous state so that early gradients propagate across several bytes.
        inputs[0] += 1
        return cls(
            inputs,
            normal(units**-0.5, 3, 2, units, units),
            normal(0.1, 2, n_labels, units),
            normal(0, n_labels),
        )


def _bidirectional_indices(windows: np.ndarray) -> np.ndarray:
    """Return row indices into ``Weights.inputs``, with shape (time, direction, window)."""
    return np.stack([windows.T, windows.T[::-1] + _VOCAB_SIZE], axis=1).astype(np.intp)


def _compute_hidden_states(
    weights: Weights, indices: np.ndarray, cache: list | None = None
) -> np.ndarray:
    """Return the initial hidden state and the state after each byte.

    If ``cache`` is given, the activations needed for backpropagation are appended to it.
    """
    states = np.zeros(
        (len(indices) + 1, *indices.shape[1:], weights.inputs.shape[-1]),
        weights.inputs.dtype,
    )
    for step_indices, (h_prev, h_next) in zip(
        indices, zip(states[:-1], states[1:], strict=True), strict=True
    ):
        gates = weights.inputs.take(step_indices, axis=1)
        hidden_proj = h_prev @ weights.recurrent
        sigmoid_gates, candidate = gates[:2], gates[2]
        # Compute sigmoid(2x) in place as 0.5 * tanh(x) + 0.5.
        sigmoid_gates += hidden_proj[:2]
        np.tanh(sigmoid_gates, out=sigmoid_gates)
        sigmoid_gates *= 0.5
        sigmoid_gates += 0.5
        candidate += sigmoid_gates[1] * hidden_proj[2]
        np.tanh(candidate, out=candidate)
        np.subtract(h_prev, candidate, out=h_next)
        h_next *= sigmoid_gates[0]
        h_next += candidate
        if cache is not None:
            cache.append((gates, hidden_proj[2]))
    return states


def _softmax(weights: Weights, states: np.ndarray) -> np.ndarray:
    scores = weights.outputs @ states[1:].swapaxes(-1, -2)
    scores = scores[:, 0] + scores[::-1, 1] + weights.bias[:, None]
    scores = np.exp(scores - scores.max(axis=1, keepdims=True))
    return scores / scores.sum(axis=1, keepdims=True)


def predict_position_probabilities(weights: Weights, windows: np.ndarray) -> np.ndarray:
    """Return label probabilities with shape (position, label, window)."""
    return _softmax(
        weights, _compute_hidden_states(weights, _bidirectional_indices(windows))
    )


def loss_and_gradients(
    weights: Weights, windows: np.ndarray, labels: np.ndarray
) -> tuple[float, Weights]:
    """Return the mean cross-entropy loss and its gradients, using backpropagation through time.

    Every non-padding position is scored against the label of its window.
    """
    indices = _bidirectional_indices(windows)
    cache = []
    states = _compute_hidden_states(weights, indices, cache)
    errors = _softmax(weights, states)
    loss_weights = ((windows.T != PAD) / (windows != PAD).sum()).astype(errors.dtype)
    loss = -(
        loss_weights * np.log(errors[:, labels, np.arange(len(labels))] + 1e-30)
    ).sum()
    errors[:, labels, np.arange(len(labels))] -= 1
    errors *= loss_weights[:, None]
    errors = np.stack([errors, errors[::-1]], axis=1)

    d_output_states = errors.swapaxes(-1, -2) @ weights.outputs
    d_gates = np.empty((3, *d_output_states.shape), errors.dtype)
    d_hidden_proj = np.empty_like(d_gates)
    d_next_state = 0
    for t in reversed(range(len(cache))):
        (update, reset, candidate), hidden_proj = cache[t]
        d_state = d_next_state + d_output_states[t]
        d_candidate = d_state * (1 - update) * (1 - candidate**2)
        d_gates[0, t] = d_hidden_proj[0, t] = (
            2 * d_state * (states[t] - candidate) * update * (1 - update)
        )
        d_gates[1, t] = d_hidden_proj[1, t] = (
            2 * d_candidate * hidden_proj * reset * (1 - reset)
        )
        d_gates[2, t], d_hidden_proj[2, t] = d_candidate, d_candidate * reset
        d_next_state = d_state * update + (
            d_hidden_proj[:, t] @ weights.recurrent.swapaxes(-1, -2)
        ).sum(axis=0)

    order = np.argsort(indices, axis=None, kind="stable")
    starts = run_starts(sorted_indices := indices.ravel()[order])
    d_inputs = np.zeros_like(weights.inputs)
    d_inputs[:, sorted_indices[starts]] = np.add.reduceat(
        d_gates.reshape(3, len(order), -1)[:, order], starts, axis=1
    )
    d_recurrent = (states[:-1].swapaxes(-1, -2) @ d_hidden_proj).sum(axis=1)
    return float(loss), Weights(
        d_inputs,
        d_recurrent,
        (errors @ states[1:]).sum(axis=0),
        errors[:, 0].sum(axis=(0, 2)),
    )


def train(
    weights: Weights,
    next_batch: Callable[[], tuple[np.ndarray, np.ndarray]],
    steps: int,
    rate: float,
) -> Weights:
    """Train ``weights`` in place with Adam on ``steps`` batches, decaying the learning rate linearly toward zero."""
    first_moments, second_moments = (
        [np.zeros_like(weight) for weight in weights] for _ in range(2)
    )
    for step in range(1, steps + 1):
        _, gradients = loss_and_gradients(weights, *next_batch())
        clip_scale = 1 / max(
            1.0, sum(float((gradient**2).sum()) for gradient in gradients) ** 0.5
        )
        step_size = (
            rate * (1 - step / (steps + 1)) * (1 - 0.99**step) ** 0.5 / (1 - 0.9**step)
        )
        for weight, gradient, m, v in zip(
            weights, gradients, first_moments, second_moments, strict=True
        ):
            m += 0.1 * (clip_scale * gradient - m)
            v += 0.01 * ((clip_scale * gradient) ** 2 - v)
            weight -= step_size * m / (np.sqrt(v) + 1e-6)
    return weights
