"""A small bidirectional GRU that classifies each byte of a window.

Activations use softsign, x / (1 + |x|), which costs a fifth as much as tanh and sigmoid.
"""

from __future__ import annotations

from collections.abc import Iterable
from typing import NamedTuple

import numpy as np

# Pads a window past the end of its text. It leaves the hidden state unchanged, so it does not affect results.
PADDING = 256
_VOCAB_SIZE = 257
_GATE_SATURATION = 1e20


class Network(NamedTuple):
    """GRU weights. The gate axis holds the update gate, the reset gate and the candidate state."""

    inputs: np.ndarray  # (gate, direction * symbol, unit)
    recurrent: np.ndarray  # (gate, direction, unit, unit)
    outputs: np.ndarray  # (direction, class, unit)
    bias: np.ndarray  # (class, 1)

    @classmethod
    def random(cls, n_units: int, n_classes: int, rng: np.random.Generator) -> Network:
        """Create a randomly initialized network with ``n_units`` hidden units per direction."""
        inputs = rng.normal(0, 0.3, (3, 2 * _VOCAB_SIZE, n_units))
        inputs[0] += 1
        inputs[0, PADDING::_VOCAB_SIZE] = _GATE_SATURATION
        recurrent = rng.normal(0, 0.5 / np.sqrt(n_units), (3, 2, n_units, n_units))
        outputs = rng.normal(0, 1 / np.sqrt(n_units), (2, n_classes, n_units))
        return cls(
            *(
                param.astype(np.float32)
                for param in (inputs, recurrent, outputs, np.zeros((n_classes, 1)))
            )
        )

    def probabilities(self, windows: np.ndarray) -> np.ndarray:
        """Map symbols of shape (position, window) to probabilities of shape (position, class, window)."""
        state = self._blank_state(windows)
        logits = np.empty(
            (len(windows), 2, len(self.bias), windows.shape[1]), state.dtype
        )
        for position, symbols in enumerate(_stack_bidirectional(windows)):
            state = self._step(symbols, state)[0]
            np.matmul(self.outputs, state.swapaxes(1, 2), out=logits[position])
        return _softmax(logits[:, 0] + logits[::-1, 1] + self.bias)

    def gradients(
        self, windows: np.ndarray, labels: np.ndarray
    ) -> tuple[float, Network]:
        """Return the mean per-byte cross-entropy against window labels and its gradients (backprop through time)."""
        symbols = _stack_bidirectional(windows)
        states = [self._blank_state(windows)]
        activations = []
        for step_symbols in symbols:
            state, *gates = self._step(step_symbols, states[-1])
            states.append(state)
            activations.append(gates)
        states = np.stack(states)
        logits = self.outputs @ states[1:].swapaxes(2, 3)
        probs = _softmax(logits[:, 0] + logits[::-1, 1] + self.bias)

        is_byte = (windows != PADDING)[:, None]
        loss_weights = (is_byte / is_byte.sum()).astype(probs.dtype)
        one_hot = np.arange(len(self.bias))[:, None] == labels
        loss = -(np.log(np.maximum(probs, 1e-30)) * one_hot * loss_weights).sum()
        d_scores = (probs - one_hot) * loss_weights
        d_logits = np.stack([d_scores, d_scores[::-1]], axis=1)
        d_states = d_logits.swapaxes(2, 3) @ self.outputs

        d_inputs = np.zeros_like(self.inputs)
        d_recurrent = np.zeros_like(self.recurrent)
        flat_indices = np.arange(self.inputs.size).reshape(self.inputs.shape)
        d_state = np.zeros_like(states[0])
        for position in reversed(range(len(windows))):
            gates, candidate, hidden_proj = activations[position]
            (update, reset), prev_state = gates, states[position]
            d_state = d_state + d_states[position]
            d_candidate = d_state * (1 - update) * (1 - np.abs(candidate)) ** 2
            d_gates = np.stack(
                [
                    d_state * (prev_state - candidate),
                    d_candidate * hidden_proj,
                    d_candidate,
                ]
            )
            d_gates[:2] *= 2 * np.minimum(gates, 1 - gates) ** 2
            np.add.at(
                d_inputs.reshape(-1),
                flat_indices.take(symbols[position], axis=1).ravel(),
                d_gates.ravel(),
            )
            d_gates[2] *= reset
            d_recurrent += prev_state.swapaxes(1, 2) @ d_gates
            d_state = d_state * update + (d_gates @ self.recurrent.swapaxes(2, 3)).sum(
                axis=0
            )
        d_inputs[:, PADDING::_VOCAB_SIZE] = 0
        d_outputs = (d_logits @ states[1:]).sum(axis=0)
        return float(loss), Network(
            d_inputs, d_recurrent, d_outputs, d_scores.sum(axis=(0, 2))[:, None]
        )

    def _blank_state(self, windows: np.ndarray) -> np.ndarray:
        return np.zeros((2, windows.shape[1], self.inputs.shape[2]), self.inputs.dtype)

    def _step(self, symbols: np.ndarray, state: np.ndarray) -> tuple[np.ndarray, ...]:
        """Advance every window one time step in both directions. Uses in-place operations, as this is the hot path."""
        input_proj = self.inputs.take(symbols, axis=1)
        hidden_proj = state @ self.recurrent
        gates, candidate = input_proj[:2], input_proj[2]
        gates += hidden_proj[:2]
        _softsign(gates)
        gates += 1
        gates *= 0.5
        candidate += gates[1] * hidden_proj[2]
        _softsign(candidate)
        state = state - candidate
        state *= gates[0]
        state += candidate
        return state, gates, candidate, hidden_proj[2]


def train(
    network: Network,
    batches: Iterable[tuple[np.ndarray, np.ndarray]],
    lr_schedule: Iterable[float],
) -> Network:
    """Run one Adam step per batch of windows and labels, clipping gradients to a global norm of 1."""
    network = Network(*(param.copy() for param in network))
    first_moments, second_moments = (
        [np.zeros_like(param) for param in network] for _ in range(2)
    )
    for step, (lr, batch) in enumerate(zip(lr_schedule, batches), start=1):
        _, gradients = network.gradients(*batch)
        clip_divisor = max(
            1.0, sum(float((grad**2).sum()) for grad in gradients) ** 0.5
        )
        for param, gradient, first_moment, second_moment in zip(
            network, gradients, first_moments, second_moments
        ):
            first_moment += 0.1 * (gradient / clip_divisor - first_moment)
            second_moment += 0.01 * ((gradient / clip_divisor) ** 2 - second_moment)
            param -= (
                lr
                * first_moment
                / (1 - 0.9**step)
                / (np.sqrt(second_moment / (1 - 0.99**step)) + 1e-8)
            )
    return network


def _stack_bidirectional(windows: np.ndarray) -> np.ndarray:
    return np.stack([windows, windows[::-1] + _VOCAB_SIZE], axis=1).astype(np.intp)


def _softsign(values: np.ndarray) -> None:
    scale = np.abs(values)
    scale += 1
    values /= scale


def _softmax(scores: np.ndarray) -> np.ndarray:
    scores -= scores.max(axis=1, keepdims=True)
    np.exp(scores, out=scores)
    scores /= scores.sum(axis=1, keepdims=True)
    return scores
