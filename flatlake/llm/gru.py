"""A bidirectional gated recurrent unit (GRU) network that predicts class probabilities per byte.

The cell follows Cho et al. (2014), but replaces tanh with x / sqrt(1 + x^2), which has the same
shape and is several times faster. Inputs are byte sequences padded to a fixed length with
``PADDING``. Both directions are computed in the same arrays, along an axis of length two.
"""

from collections.abc import Iterable
from typing import NamedTuple

import numpy as np

# This byte never occurs in UTF-8. It saturates the update gate, leaving the hidden state unchanged.
PADDING = 0xFF

_RESET, _KEEP, _CANDIDATE = range(3)
_DIRECTION_OFFSETS = np.array([[0], [256]])


class Weights(NamedTuple):
    inputs: np.ndarray  # axes: (gate, direction * 256 + byte, unit)
    recurrent: np.ndarray  # axes: (gate, direction, unit, unit)
    outputs: np.ndarray  # axes: (direction, class, unit)
    bias: np.ndarray  # axes: (class, 1)

    @classmethod
    def random(
        cls, hidden_size: int, num_classes: int, rng: np.random.Generator
    ) -> "Weights":
        inputs = rng.normal(0, 0.3, (3, 512, hidden_size))
        inputs[_KEEP] += np.linspace(-1, 2, hidden_size)
        inputs[_KEEP, PADDING::256] = 1e9
        recurrent = rng.normal(0, hidden_size**-0.5, (3, 2, hidden_size, hidden_size))
        outputs = rng.normal(0, hidden_size**-0.5, (2, num_classes, hidden_size))
        params = inputs, recurrent, outputs, np.zeros((num_classes, 1))
        return cls(*(param.astype(np.float32) for param in params))


def _to_input_indices(sequences: np.ndarray) -> np.ndarray:
    """Return row indices into ``Weights.inputs``, with axes (step, direction, sequence)."""
    return np.stack([sequences.T, sequences.T[::-1]], axis=1) + _DIRECTION_OFFSETS


def _activate_in_place(values: np.ndarray) -> None:
    scale = np.square(values)
    scale += 1
    values /= np.sqrt(scale, out=scale)


def _activation_derivative(activations: np.ndarray) -> np.ndarray:
    """Compute the derivative of ``_activate_in_place`` from its output values."""
    complement = np.maximum(1 - np.square(activations), 0)
    return complement * np.sqrt(complement)


def _forward_step(
    weights: Weights, indices: np.ndarray, state: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Return the next hidden state, the gate activations, and the candidate's recurrent term."""
    gates = weights.inputs.take(indices, axis=1)
    recurrent_terms = state @ weights.recurrent
    reset_and_update = gates[:_CANDIDATE]
    reset_and_update += recurrent_terms[:_CANDIDATE]
    _activate_in_place(reset_and_update)
    reset_and_update += 1
    reset_and_update *= 0.5
    candidate = gates[_CANDIDATE]
    candidate += gates[_RESET] * recurrent_terms[_CANDIDATE]
    _activate_in_place(candidate)
    return (
        candidate + gates[_KEEP] * (state - candidate),
        gates,
        recurrent_terms[_CANDIDATE],
    )


def predict_positions(
    weights: Weights, sequences: np.ndarray, cache: list | None = None
) -> np.ndarray:
    """Return class probabilities with axes (position, class, sequence).

    If ``cache`` is given, append the activations that ``compute_gradients`` needs to it.
    """
    _, num_classes, hidden_size = weights.outputs.shape
    state = np.zeros((2, len(sequences), hidden_size), weights.inputs.dtype)
    direction_logits = np.empty(
        (sequences.shape[1], 2, num_classes, len(sequences)), state.dtype
    )
    for step, indices in enumerate(_to_input_indices(sequences)):
        prev_state = state
        state, gates, recurrent_term = _forward_step(weights, indices, prev_state)
        np.matmul(weights.outputs, state.swapaxes(1, 2), out=direction_logits[step])
        if cache is not None:
            cache.append((prev_state, state, gates, recurrent_term))
    scores = direction_logits[:, 0] + direction_logits[::-1, 1] + weights.bias
    scores -= scores.max(axis=1, keepdims=True)
    np.exp(scores, out=scores)
    scores /= scores.sum(axis=1, keepdims=True)
    return scores


def compute_gradients(
    weights: Weights, sequences: np.ndarray, labels: np.ndarray
) -> Weights:
    """Backpropagate the mean per-byte cross-entropy through time, given one label per sequence."""
    cache = []
    logit_grads = predict_positions(weights, sequences, cache)
    logit_grads[:, labels, np.arange(len(sequences))] -= 1
    is_text = sequences.T != PADDING
    logit_grads *= is_text[:, None] / is_text.sum()
    direction_grads = np.stack([logit_grads, logit_grads[::-1]], axis=1)

    prev_states, states, gates, recurrent_terms = (
        np.stack(values) for values in zip(*cache)
    )
    reset, update, candidate = gates.swapaxes(0, 1)
    # Derivatives of each step's hidden state with respect to each gate's input and recurrent terms.
    d_candidate = (1 - update) * _activation_derivative(candidate)
    d_reset = d_candidate * recurrent_terms * _activation_derivative(2 * reset - 1) / 2
    d_update = (prev_states - candidate) * _activation_derivative(2 * update - 1) / 2
    input_grads = np.stack([d_reset, d_update, d_candidate], axis=1)
    recurrent_grads = np.stack([d_reset, d_update, d_candidate * reset], axis=1)

    state_grads = direction_grads.swapaxes(2, 3) @ weights.outputs
    recurrent_t = weights.recurrent.swapaxes(2, 3).copy()
    upstream_grad = 0
    for step in reversed(range(len(cache))):
        state_grads[step] += upstream_grad
        recurrent_grads[step] *= state_grads[step]
        upstream_grad = state_grads[step] * update[step] + (
            recurrent_grads[step] @ recurrent_t
        ).sum(axis=0)
    input_grads *= state_grads[:, None]

    indices = _to_input_indices(sequences).ravel()
    flat_grads = input_grads.transpose(1, 4, 0, 2, 3).reshape(-1, len(indices))
    sums = np.array(
        [np.bincount(indices, grads, 512) for grads in flat_grads], input_grads.dtype
    )
    return Weights(
        inputs=sums.reshape(3, -1, 512).swapaxes(1, 2),
        recurrent=(prev_states.swapaxes(2, 3)[:, None] @ recurrent_grads).sum(axis=0),
        outputs=(direction_grads @ states).sum(axis=0),
        bias=logit_grads.sum(axis=(0, 2))[:, None],
    )


def train(
    weights: Weights,
    batches: Iterable[tuple[np.ndarray, np.ndarray]],
    rates: np.ndarray,
) -> None:
    """Update ``weights`` in place with Adam, using one (sequences, labels) batch per learning rate."""
    first_moments = [np.zeros_like(param) for param in weights]
    second_moments = [np.zeros_like(param) for param in weights]
    for step, (learning_rate, batch) in enumerate(zip(rates, batches), start=1):
        for param, grad, m, v in zip(
            weights, compute_gradients(weights, *batch), first_moments, second_moments
        ):
            m += 0.1 * (grad - m)
            v += 0.01 * (grad**2 - v)
            denominator = np.sqrt(v / (1 - 0.99**step)) + 1e-7
            param -= learning_rate * m / (1 - 0.9**step) / denominator
