"""A bidirectional GRU that classifies each byte of short segments.

The cell follows Cho et al., "Learning Phrase Representations using RNN Encoder-Decoder", 2014, but
replaces tanh and sigmoid with softsign, ``x / (1 + |x|)``, which is several times faster in NumPy.
Segments are batched as the columns of a token matrix, so each time step processes all of them.
"""

from __future__ import annotations

from collections.abc import Iterable
from typing import NamedTuple

import numpy as np

# Pads a segment after the end of its text. Padded positions are excluded from scoring.
PAD_TOKEN = 256


class Weights(NamedTuple):
    """GRU parameters, indexed by direction first. Gate order is update, reset, candidate."""

    inputs: np.ndarray  # direction, gate, token, unit
    recurrent: np.ndarray  # direction, gate, unit, unit
    outputs: np.ndarray  # direction, class, unit
    bias: np.ndarray  # class


def init_weights(num_classes: int, units: int, rng: np.random.Generator) -> Weights:
    """Initialize small random weights with ``units`` hidden units per direction."""

    def sample_normal(scale: float, *shape: int) -> np.ndarray:
        return rng.normal(0, scale, shape).astype(np.float32)

    return Weights(
        sample_normal(0.1, 2, 3, PAD_TOKEN + 1, units),
        sample_normal(units**-0.5, 2, 3, units, units),
        sample_normal(units**-0.5, 2, num_classes, units),
        sample_normal(0, num_classes),
    )


def probabilities(weights: Weights, tokens: np.ndarray) -> np.ndarray:
    """Return (class, position, segment) probabilities for a (position, segment) token matrix."""
    return _classify(
        weights, [_forward_pass(weights, direction, tokens) for direction in (0, 1)]
    )


def compute_gradients(
    weights: Weights, tokens: np.ndarray, labels: np.ndarray
) -> Weights:
    """Compute gradients of the mean cross-entropy loss, giving each token its segment's label."""
    tapes: tuple[list, list] = ([], [])
    states = [
        _forward_pass(weights, direction, tokens, tapes[direction])
        for direction in (0, 1)
    ]
    d_logits = _classify(weights, states)
    d_logits[labels, :, np.arange(len(labels))] -= 1
    loss_mask = tokens != PAD_TOKEN
    d_logits *= loss_mask / loss_mask.sum()

    grads = Weights(*map(np.zeros_like, weights))
    grads.bias[:] = d_logits.sum(axis=(1, 2))
    for direction in (0, 1):
        grads.outputs[direction] = np.tensordot(d_logits, states[direction])
        d_states = np.tensordot(d_logits, weights.outputs[direction], (0, 0))
        grads.inputs[direction], grads.recurrent[direction] = _backprop_through_time(
            weights.recurrent[direction],
            _reverse_if_backward(tokens, direction),
            _reverse_if_backward(d_states, direction),
            tapes[direction],
        )
    return grads


def fit(
    weights: Weights,
    batches: Iterable[tuple[np.ndarray, np.ndarray]],
    learning_rates: Iterable[float],
) -> Weights:
    """Run one Adam step per (tokens, labels) batch, using the corresponding learning rate."""
    weights = Weights(*map(np.copy, weights))
    first_moments, second_moments = (
        Weights(*map(np.zeros_like, weights)) for _ in range(2)
    )
    for step, (lr, batch) in enumerate(zip(learning_rates, batches), 1):
        grads = compute_gradients(weights, *batch)
        clip_scale = 1 / max(1, np.sqrt(sum(np.square(grad).sum() for grad in grads)))
        for param, grad, m, v in zip(weights, grads, first_moments, second_moments):
            m += 0.1 * (clip_scale * grad - m)
            v += 0.01 * (np.square(clip_scale * grad) - v)
            param -= lr * m / (1 - 0.9**step) / (np.sqrt(v / (1 - 0.99**step)) + 1e-8)
    return weights


def _reverse_if_backward(sequence: np.ndarray, direction: int) -> np.ndarray:
    return sequence[::-1] if direction else sequence


def _softsign(values: np.ndarray) -> np.ndarray:
    scale = np.abs(values)
    scale += 1
    return np.divide(values, scale, out=values)


def _forward_pass(
    weights: Weights, direction: int, tokens: np.ndarray, tape: list | None = None
) -> np.ndarray:
    """Return one direction's hidden states. ``tape`` records activations for backpropagation."""
    inputs = weights.inputs[direction]
    recurrent = weights.recurrent[direction]
    states = np.empty((*tokens.shape, inputs.shape[-1]), inputs.dtype)
    prev_state = np.zeros_like(states[0])
    for token, state in zip(
        _reverse_if_backward(tokens, direction), _reverse_if_backward(states, direction)
    ):
        input_proj = inputs.take(token, axis=1)
        hidden_proj = prev_state @ recurrent
        gates, candidate = input_proj[:2], input_proj[2]
        gates += hidden_proj[:2]
        _softsign(gates)
        gates += 1
        gates *= 0.5
        candidate += gates[1] * hidden_proj[2]
        np.subtract(_softsign(candidate), prev_state, out=state)
        state *= gates[0]
        state += prev_state
        if tape is not None:
            tape.append((prev_state, gates, candidate, hidden_proj[2]))
        prev_state = state
    return states


def _classify(weights: Weights, states: list[np.ndarray]) -> np.ndarray:
    *shape, units = states[0].shape
    scores = weights.outputs[0] @ states[0].reshape(-1, units).T
    scores += weights.outputs[1] @ states[1].reshape(-1, units).T
    scores += weights.bias[:, None]
    scores -= scores.max(axis=0)
    np.exp(scores, out=scores)
    scores /= scores.sum(axis=0)
    return scores.reshape(-1, *shape)


def _backprop_through_time(
    recurrent: np.ndarray, tokens: np.ndarray, d_states: np.ndarray, tape: list
) -> tuple[np.ndarray, np.ndarray]:
    """Backpropagate hidden state gradients to one direction's input and recurrent weights."""
    units = d_states.shape[-1]
    d_input_proj = np.empty((3, *d_states.shape), d_states.dtype)
    d_recurrent = np.zeros_like(recurrent)
    d_prev_state = np.zeros_like(d_states[0])
    for t in reversed(range(len(tape))):
        prev_state, gates, candidate, hidden_proj = tape[t]
        d_state = d_states[t] + d_prev_state
        d_gates = d_input_proj[:, t]
        d_gates[2] = d_state * gates[0] * np.square(1 - np.abs(candidate))
        d_gates[0] = d_state * (candidate - prev_state)
        d_gates[1] = d_gates[2] * hidden_proj
        d_gates[:2] *= 2 * np.square(np.minimum(gates, 1 - gates))
        d_hidden_proj = d_gates.copy()
        d_hidden_proj[2] *= gates[1]
        d_recurrent += prev_state.T @ d_hidden_proj
        d_prev_state = d_state * (1 - gates[0]) + (
            d_hidden_proj @ recurrent.swapaxes(1, 2)
        ).sum(axis=0)
    flat_indices = (
        tokens.astype(np.intp)[..., None] * units + np.arange(units)
    ).ravel()
    d_inputs = [
        np.bincount(flat_indices, d_gate.ravel(), (PAD_TOKEN + 1) * units)
        for d_gate in d_input_proj
    ]
    return np.reshape(d_inputs, (3, PAD_TOKEN + 1, units)), d_recurrent
