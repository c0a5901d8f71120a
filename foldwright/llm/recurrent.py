"""A bidirectional gated recurrent unit (GRU) network with attention pooling, in NumPy.

Inputs have shape (steps, features, windows). With windows on the last axis, each gate is one
contiguous block, and a step over thousands of windows takes only a few array operations. Both
directions run together along a leading axis, with the backward direction on the reversed input.
"""

from typing import NamedTuple

import numpy as np

Weights = dict[str, np.ndarray]


class ForwardCache(NamedTuple):
    """Activations cached by the forward pass for :func:`compute_gradients`."""

    inputs: np.ndarray
    steps: list[tuple[np.ndarray, ...]]
    outputs: np.ndarray
    attention: np.ndarray
    readings: np.ndarray


def sigmoid(values: np.ndarray) -> np.ndarray:
    """Compute the logistic function, using tanh to avoid overflow."""
    return 0.5 + 0.5 * np.tanh(0.5 * values)


def init_weights(
    input_size: int, hidden_size: int, rng: np.random.Generator
) -> Weights:
    """Create random initial weights. Rows are ordered: reset gate, update gate, candidate."""

    def sample_normal(*shape: int) -> np.ndarray:
        return rng.normal(0, shape[-1] ** -0.5, shape).astype(np.float32)

    readout = sample_normal(2 * hidden_size)
    return {
        "input": sample_normal(2, 3 * hidden_size, input_size),
        "recurrent": sample_normal(2, 3 * hidden_size, hidden_size) / 2,
        "gate_bias": np.zeros((2, 3 * hidden_size, 1), np.float32),
        # Copy the readout so attention initially focuses on steps that would raise the score.
        "attention": readout.copy(),
        "readout": readout,
        "bias": np.zeros(1, np.float32),
    }


def forward(
    weights: Weights, inputs: np.ndarray, mask: np.ndarray, traced: bool = False
) -> tuple[np.ndarray, ForwardCache]:
    """Compute each window's logit. Attention skips padding, where ``mask`` (steps, windows) is 0."""
    seq_len, _, n_windows = inputs.shape
    hidden_size = weights["recurrent"].shape[2]
    stacked_inputs = np.stack([inputs, inputs[::-1]], axis=1)
    outputs = np.empty((seq_len, 2 * hidden_size, n_windows), inputs.dtype)
    state = np.zeros((2, hidden_size, n_windows), inputs.dtype)
    step_cache = []
    for step in range(seq_len):
        input_proj = weights["input"] @ stacked_inputs[step] + weights["gate_bias"]
        hidden_proj = weights["recurrent"] @ state
        gates = sigmoid(input_proj[:, :-hidden_size] + hidden_proj[:, :-hidden_size])
        reset = gates[:, :hidden_size]
        update = gates[:, hidden_size:]
        recurrent_term = hidden_proj[:, -hidden_size:]
        candidate = np.tanh(input_proj[:, -hidden_size:] + reset * recurrent_term)
        if traced:
            step_cache.append((state, reset, update, recurrent_term, candidate))
        state = candidate + update * (state - candidate)
        outputs[step, :hidden_size], outputs[-1 - step, hidden_size:] = state

    scores = np.where(mask, weights["attention"] @ outputs, -1e9)
    attention = np.exp(scores - scores.max(axis=0))
    attention /= attention.sum(axis=0)
    step_logits = weights["readout"] @ outputs
    logits = (attention * step_logits).sum(axis=0) + weights["bias"]
    return logits, ForwardCache(
        stacked_inputs, step_cache, outputs, attention, step_logits
    )


def compute_gradients(
    weights: Weights, cache: ForwardCache, d_logits: np.ndarray
) -> tuple[Weights, np.ndarray]:
    """Compute the weight and input gradients by backpropagation through time."""
    hidden_size = weights["recurrent"].shape[2]
    d_step_logits = cache.attention * d_logits
    d_scores = d_step_logits * (
        cache.readings - (cache.attention * cache.readings).sum(axis=0)
    )
    d_outputs = (
        weights["readout"][:, None] * d_step_logits[:, None]
        + weights["attention"][:, None] * d_scores[:, None]
    )
    d_states = np.stack(
        [d_outputs[:, :hidden_size], d_outputs[::-1, hidden_size:]], axis=1
    )

    d_input_proj = np.empty(
        (len(cache.steps), 2, 3 * hidden_size, len(d_logits)), cache.inputs.dtype
    )
    d_recurrent = np.zeros_like(weights["recurrent"])
    d_prev_state = 0
    for step in reversed(range(len(cache.steps))):
        prev_state, reset, update, recurrent_term, candidate = cache.steps[step]
        d_state = d_states[step] + d_prev_state
        d_candidate = d_state * (1 - update) * (1 - candidate**2)
        d_reset = d_candidate * recurrent_term * reset * (1 - reset)
        d_update = d_state * (prev_state - candidate) * update * (1 - update)
        np.concatenate([d_reset, d_update, d_candidate], axis=1, out=d_input_proj[step])
        d_hidden_proj = np.concatenate([d_reset, d_update, d_candidate * reset], axis=1)
        d_recurrent += d_hidden_proj @ prev_state.mT
        d_prev_state = d_state * update + weights["recurrent"].mT @ d_hidden_proj

    d_stacked_inputs = weights["input"].mT @ d_input_proj
    return {
        "input": (d_input_proj @ cache.inputs.mT).sum(axis=0),
        "recurrent": d_recurrent,
        "gate_bias": d_input_proj.sum(axis=(0, 3))[..., None],
        "attention": np.einsum("tw,thw->h", d_scores, cache.outputs),
        "readout": np.einsum("tw,thw->h", d_step_logits, cache.outputs),
        "bias": d_logits.sum(keepdims=True),
    }, d_stacked_inputs[:, 0] + d_stacked_inputs[::-1, 1]


class Adam:
    """Adam optimiser that updates the given weights in place."""

    def __init__(self, weights: Weights):
        self._weights, self._steps = weights, 0
        self._means = {name: np.zeros_like(value) for name, value in weights.items()}
        self._squares = {name: np.zeros_like(value) for name, value in weights.items()}

    def step(self, grads: Weights, rate: float) -> None:
        """Apply one update using the given gradients and learning rate."""
        self._steps += 1
        rate *= (1 - 0.999**self._steps) ** 0.5 / (1 - 0.9**self._steps)
        for name, grad in grads.items():
            self._means[name] += 0.1 * (grad - self._means[name])
            self._squares[name] += 0.001 * (grad**2 - self._squares[name])
            self._weights[name] -= (
                rate * self._means[name] / (np.sqrt(self._squares[name]) + 1e-6)
            )
