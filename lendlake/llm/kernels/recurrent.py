"""Forward and backward passes of a bidirectional GRU (Cho et al., EMNLP 2014) with attention pooling.

Inputs have shape (step, window, feature). Internal arrays have shape (step, direction, feature, window), so that
both directions are computed together and each gate is a contiguous slice.
"""

from collections.abc import Callable

import numpy as np

Weights = dict[str, np.ndarray]


def init_weights(
    input_size: int, hidden_size: int, rng: np.random.Generator
) -> Weights:
    """Initialize random weights that preserve the input variance. The gate order is update, reset, candidate."""
    shapes = {
        "input": (2, 3 * hidden_size, input_size),
        "recurrent": (2, 3 * hidden_size, hidden_size),
        "keys": (hidden_size, 2 * hidden_size),
        "query": (hidden_size,),
        "output": (2 * hidden_size,),
    }
    weights = {
        name: rng.normal(0, shape[-1] ** -0.5, shape) for name, shape in shapes.items()
    }
    weights |= {
        "gate_bias": np.zeros((2, 3 * hidden_size, 1)),
        "output_bias": np.zeros(1),
    }
    return {name: values.astype(np.float32) for name, values in weights.items()}


def sigmoid(values: np.ndarray) -> np.ndarray:
    """Compute the logistic function, using tanh to avoid overflow."""
    return 0.5 + 0.5 * np.tanh(0.5 * values)


def forward(
    weights: Weights, inputs: np.ndarray, attention_mask: np.ndarray
) -> tuple[np.ndarray, Callable[[np.ndarray], tuple[Weights, np.ndarray]]]:
    """Return one logit per window and a backward function that maps logit gradients to weight and input gradients.

    Only steps where ``attention_mask`` is true receive attention. Each window must have at least one such step.
    """
    num_steps, num_windows, _ = inputs.shape
    hidden_size = weights["recurrent"].shape[2]
    input_proj = _flip_backward_direction(
        weights["input"] @ inputs.transpose(0, 2, 1)[:, None]
    )
    input_proj += weights["gate_bias"]
    states = np.zeros((num_steps + 1, 2, hidden_size, num_windows), inputs.dtype)
    cache = []
    for step in range(num_steps):
        hidden_proj = weights["recurrent"] @ states[step]
        gates = sigmoid(
            input_proj[step, :, : 2 * hidden_size] + hidden_proj[:, : 2 * hidden_size]
        )
        update, reset, candidate_proj = (
            gates[:, :hidden_size],
            gates[:, hidden_size:],
            hidden_proj[:, 2 * hidden_size :],
        )
        candidate = np.tanh(
            input_proj[step, :, 2 * hidden_size :] + reset * candidate_proj
        )
        states[step + 1] = candidate + update * (states[step] - candidate)
        cache.append((update, reset, candidate_proj, candidate))

    outputs = _flip_backward_direction(states[1:]).reshape(
        num_steps, 2 * hidden_size, num_windows
    )
    keys = np.tanh(weights["keys"] @ outputs)
    scores = np.where(attention_mask, weights["query"] @ keys, -np.inf)
    attention = np.exp(scores - scores.max(axis=0))
    attention /= attention.sum(axis=0)
    # The output layer is linear, so it can be applied before attention pooling.
    step_logits = weights["output"] @ outputs
    pooled = (attention * step_logits).sum(axis=0)

    def backward(d_logits: np.ndarray) -> tuple[Weights, np.ndarray]:
        d_step_logits = (attention * d_logits)[:, None]
        d_scores = d_step_logits * (step_logits - pooled)[:, None]
        d_keys = weights["query"][:, None] * d_scores * (1 - keys**2)
        d_outputs = (
            weights["output"][:, None] * d_step_logits + weights["keys"].T @ d_keys
        )
        d_states = _flip_backward_direction(
            d_outputs.reshape(num_steps, 2, hidden_size, num_windows)
        )

        d_input_proj = np.empty_like(input_proj)
        d_hidden_proj = np.empty_like(input_proj)
        d_state = 0
        for step, (update, reset, candidate_proj, candidate) in reversed(
            list(enumerate(cache))
        ):
            d_state = d_state + d_states[step]
            d_candidate = d_state * (1 - update) * (1 - candidate**2)
            d_update = d_state * (states[step] - candidate) * update * (1 - update)
            d_reset = d_candidate * candidate_proj * reset * (1 - reset)
            d_input_proj[step] = np.concatenate(
                [d_update, d_reset, d_candidate], axis=1
            )
            d_hidden_proj[step] = np.concatenate(
                [d_update, d_reset, d_candidate * reset], axis=1
            )
            d_state = (
                d_state * update
                + weights["recurrent"].swapaxes(1, 2) @ d_hidden_proj[step]
            )

        d_input_proj = _flip_backward_direction(d_input_proj)
        gradients = {
            "input": (d_input_proj @ inputs[:, None]).sum(axis=0),
            "recurrent": (d_hidden_proj @ states[:-1].swapaxes(2, 3)).sum(axis=0),
            "keys": (d_keys @ outputs.swapaxes(1, 2)).sum(axis=0),
            "query": (keys * d_scores).sum(axis=(0, 2)),
            "output": (outputs * d_step_logits).sum(axis=(0, 2)),
            "gate_bias": d_input_proj.sum(axis=(0, 3))[:, :, None],
            "output_bias": d_logits.sum(keepdims=True),
        }
        return gradients, (d_input_proj.swapaxes(2, 3) @ weights["input"]).sum(axis=1)

    return pooled + weights["output_bias"], backward


def _flip_backward_direction(values: np.ndarray) -> np.ndarray:
    """Reverse the step axis of the backward direction, converting between text order and processing order."""
    return np.stack([values[:, 0], values[::-1, 1]], axis=1)
