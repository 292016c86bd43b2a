"""NumPy inference and training for a bidirectional GRU (Cho et al., 2014) with attention pooling.

Sequences are laid out as ``(step, feature, window)``, so that each gate is a contiguous slice. Weights with a leading
axis of 2 hold the forward and the backward direction.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

Weights = dict[str, np.ndarray]


class ForwardPass(NamedTuple):
    """One logit per window, plus the activations cached for backpropagation."""

    logits: np.ndarray
    inputs: np.ndarray
    states: np.ndarray
    gates: list[tuple[np.ndarray, ...]]
    attention: np.ndarray
    values: np.ndarray


def initial_weights(
    input_size: int, hidden_size: int, rng: np.random.Generator
) -> Weights:
    shapes = {
        "input": (2, 3 * hidden_size, input_size),
        "recurrent": (2, 3 * hidden_size, hidden_size),
        "heads": (2, 2, hidden_size),
    }
    weights = {
        name: rng.normal(0, shape[-1] ** -0.5, shape) for name, shape in shapes.items()
    }
    weights |= {"bias": np.zeros((2, 3 * hidden_size, 1)), "prior": np.zeros(1)}
    return {name: value.astype(np.float32) for name, value in weights.items()}


def sigmoid(values: np.ndarray) -> np.ndarray:
    result = np.tanh(values * 0.5)
    result *= 0.5
    result += 0.5
    return result


def forward(
    weights: Weights, inputs: np.ndarray, mask: np.ndarray, training: bool = False
) -> ForwardPass:
    """Run the GRU over each window in both directions and attention-pool the steps where ``mask`` is true."""
    num_steps, _, num_windows = inputs.shape
    hidden_size = weights["recurrent"].shape[-1]
    stacked_inputs = np.stack([inputs, inputs[::-1]], axis=1)
    states = np.zeros((num_steps + 1, 2, hidden_size, num_windows), inputs.dtype)
    gates = []
    for step in range(num_steps):
        input_proj = weights["input"] @ stacked_inputs[step]
        hidden_proj = weights["recurrent"] @ states[step]
        input_proj += weights["bias"]
        gate_values = sigmoid(
            input_proj[:, :-hidden_size] + hidden_proj[:, :-hidden_size]
        )
        update = gate_values[:, :hidden_size]
        reset = gate_values[:, hidden_size:]
        candidate = np.tanh(
            input_proj[:, -hidden_size:] + reset * hidden_proj[:, -hidden_size:]
        )
        np.add(candidate, update * (states[step] - candidate), out=states[step + 1])
        if training:
            gates.append((update, reset, candidate, hidden_proj[:, -hidden_size:]))

    # The output layer is linear, so applying it to each step and then pooling equals pooling the states first.
    heads = weights["heads"] @ states[1:]
    scores, values = (heads[:, 0] + heads[::-1, 1]).swapaxes(0, 1)
    scores = np.where(mask, scores, -1e9)
    attention = np.exp(scores - scores.max(axis=0))
    attention /= attention.sum(axis=0)
    return ForwardPass(
        (attention * values).sum(axis=0) + weights["prior"],
        stacked_inputs,
        states,
        gates,
        attention,
        values,
    )


def backward(
    weights: Weights, cache: ForwardPass, grad_logits: np.ndarray
) -> tuple[Weights, np.ndarray]:
    """Return the weight and input gradients. ``cache`` must come from a forward pass with ``training=True``."""
    hidden_size = weights["recurrent"].shape[-1]
    grad_values = cache.attention * grad_logits
    grad_steps = np.stack(
        [grad_values * (cache.values - (cache.logits - weights["prior"])), grad_values],
        axis=1,
    )
    grad_heads = np.stack([grad_steps, grad_steps[::-1]], axis=1)
    grad_states = weights["heads"].mT @ grad_heads

    grad_input_proj = np.empty(
        (*grad_states.shape[:2], 3 * hidden_size, len(grad_logits)), grad_states.dtype
    )
    grad_hidden_proj = np.empty_like(grad_input_proj)
    grad_from_next_step = 0
    for step, (update, reset, candidate, candidate_hidden_proj) in reversed(
        list(enumerate(cache.gates))
    ):
        grad_state = grad_states[step] + grad_from_next_step
        grad_candidate = grad_state * (1 - update) * (1 - candidate * candidate)
        grad_update = (
            grad_state * (cache.states[step] - candidate) * update * (1 - update)
        )
        grad_reset = grad_candidate * candidate_hidden_proj * reset * (1 - reset)
        np.concatenate(
            [grad_update, grad_reset, grad_candidate], axis=1, out=grad_input_proj[step]
        )
        np.concatenate(
            [grad_update, grad_reset, grad_candidate * reset],
            axis=1,
            out=grad_hidden_proj[step],
        )
        grad_from_next_step = (
            grad_state * update + weights["recurrent"].mT @ grad_hidden_proj[step]
        )

    gradients = {
        "input": (grad_input_proj @ cache.inputs.mT).sum(axis=0),
        "recurrent": (grad_hidden_proj @ cache.states[:-1].mT).sum(axis=0),
        "heads": (grad_heads @ cache.states[1:].mT).sum(axis=0),
        "bias": grad_input_proj.sum(axis=0).sum(axis=-1, keepdims=True),
        "prior": grad_logits.sum(keepdims=True),
    }
    grad_inputs = weights["input"].mT @ grad_input_proj
    return gradients, grad_inputs[:, 0] + grad_inputs[::-1, 1]


class Adam:
    """Adam optimiser (Kingma and Ba, 2015) with in-place updates and a learning rate per weight array."""

    def __init__(self, weights: Weights, learning_rates: dict[str, float]) -> None:
        self._weights = weights
        self._rates = learning_rates
        self._steps = 0
        self._moments = {
            name: np.zeros((2, *value.shape), value.dtype)
            for name, value in weights.items()
        }

    def step(self, gradients: Weights, lr_scale: float = 1.0) -> None:
        self._steps += 1
        bias_correction = (1 - 0.999**self._steps) ** 0.5 / (1 - 0.9**self._steps)
        for name, gradient in gradients.items():
            first_moment, second_moment = self._moments[name]
            first_moment += 0.1 * (gradient - first_moment)
            second_moment += 0.001 * (gradient * gradient - second_moment)
            self._weights[name] -= (
                lr_scale
                * self._rates[name]
                * bias_correction
                * first_moment
                / (np.sqrt(second_moment) + 1e-6)
            )
