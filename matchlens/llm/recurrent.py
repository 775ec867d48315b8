"""A bidirectional GRU with attention pooling that outputs one logit per window of input vectors.

The cell follows Cho et al. (2014), and the pooling follows Yang et al., "Hierarchical Attention Networks" (2016).
Arrays are laid out as (step, direction, feature, window), so each operation covers both directions and all windows.
"""

from typing import NamedTuple

import numpy as np

Weights = dict[str, np.ndarray]


class ForwardCache(NamedTuple):
    """The logits of a forward pass and the activations needed for backpropagation."""

    logits: np.ndarray
    inputs: np.ndarray
    cells: list[tuple[np.ndarray, ...]]
    states: np.ndarray
    keys: np.ndarray
    attention: np.ndarray
    pooled: np.ndarray


def init_weights(rng: np.random.Generator, n_features: int, n_hidden: int) -> Weights:
    """Initialise random weights for ``n_features`` input features, one of which should be constant to act as a bias."""
    shapes = {
        "input": (2, 3 * n_hidden, n_features),
        "recurrent": (2, 3 * n_hidden, n_hidden),
        "key": (n_hidden, 2 * n_hidden),
        "query": (n_hidden,),
        "output": (2 * n_hidden,),
    }
    weights = {
        name: rng.normal(0, 0.5 * shape[-1] ** -0.5, shape)
        for name, shape in shapes.items()
    }
    return {
        name: array.astype(np.float32)
        for name, array in (weights | {"bias": np.zeros(1)}).items()
    }


def sigmoid(values: np.ndarray) -> np.ndarray:
    """Compute the logistic function, using tanh to avoid overflow."""
    result = np.tanh(0.5 * values)
    result += 1
    result *= 0.5
    return result


def forward(
    weights: Weights, inputs: np.ndarray, attention_mask: np.ndarray
) -> ForwardCache:
    """Run the forward pass on ``inputs`` of shape (step, window, feature).

    Only steps where ``attention_mask`` is true receive attention.
    """
    n_steps, n_windows, _ = inputs.shape
    n_hidden = weights["recurrent"].shape[-1]
    state = np.zeros((2, n_hidden, n_windows), inputs.dtype)
    input_proj = np.empty((2, 3 * n_hidden, n_windows), inputs.dtype)
    states = np.empty((n_steps, 2 * n_hidden, n_windows), inputs.dtype)
    cells = []
    for step in range(n_steps):
        np.matmul(weights["input"][0], inputs[step].T, out=input_proj[0])
        np.matmul(weights["input"][1], inputs[-1 - step].T, out=input_proj[1])
        hidden_proj = weights["recurrent"] @ state
        gates = sigmoid(input_proj[:, :-n_hidden] + hidden_proj[:, :-n_hidden])
        reset = gates[:, :n_hidden]
        update = gates[:, n_hidden:]
        candidate = np.tanh(
            input_proj[:, -n_hidden:] + reset * hidden_proj[:, -n_hidden:]
        )
        cells.append((state, reset, update, candidate, hidden_proj[:, -n_hidden:]))
        state = candidate + update * (state - candidate)
        states[step, :n_hidden], states[-1 - step, n_hidden:] = state

    keys = np.tanh(weights["key"] @ states)
    scores = np.where(attention_mask, weights["query"] @ keys, -1e4)
    attention = np.exp(scores - scores.max(axis=0))
    attention /= attention.sum(axis=0)
    pooled = np.einsum("sw,sfw->fw", attention, states)
    return ForwardCache(
        weights["output"] @ pooled + weights["bias"],
        inputs,
        cells,
        states,
        keys,
        attention,
        pooled,
    )


def backward(
    weights: Weights, cache: ForwardCache, d_logits: np.ndarray
) -> tuple[Weights, np.ndarray]:
    """Backpropagate ``d_logits`` and return the loss gradients with respect to the weights and the inputs."""
    n_hidden = weights["recurrent"].shape[-1]
    d_pooled = weights["output"][:, None] * d_logits
    d_attention = np.einsum("fw,sfw->sw", d_pooled, cache.states)
    d_scores = cache.attention * (
        d_attention - (cache.attention * d_attention).sum(axis=0)
    )
    d_keys = weights["query"][:, None] * d_scores[:, None] * (1 - cache.keys**2)
    d_states = cache.attention[:, None] * d_pooled + weights["key"].T @ d_keys
    gradients = {
        "input": np.zeros_like(weights["input"]),
        "recurrent": np.zeros_like(weights["recurrent"]),
        "key": (d_keys @ cache.states.mT).sum(axis=0),
        "query": np.einsum("sw,skw->k", d_scores, cache.keys),
        "output": cache.pooled @ d_logits,
        "bias": d_logits.sum(keepdims=True),
    }

    d_inputs, d_state = np.zeros_like(cache.inputs), 0
    for step, (state, reset, update, candidate, hidden_proj) in reversed(
        list(enumerate(cache.cells))
    ):
        d_state = d_state + np.stack(
            [d_states[step, :n_hidden], d_states[-1 - step, n_hidden:]]
        )
        d_candidate = d_state * (1 - update) * (1 - candidate**2)
        d_reset = d_candidate * hidden_proj * reset * (1 - reset)
        d_update = d_state * (state - candidate) * update * (1 - update)
        d_input_proj = np.concatenate([d_reset, d_update, d_candidate], axis=1)
        d_hidden_proj = np.concatenate([d_reset, d_update, d_candidate * reset], axis=1)
        for direction, input_step in enumerate((step, -1 - step)):
            gradients["input"][direction] += (
                d_input_proj[direction] @ cache.inputs[input_step]
            )
            d_inputs[input_step] += (
                d_input_proj[direction].T @ weights["input"][direction]
            )
        gradients["recurrent"] += d_hidden_proj @ state.mT
        d_state = d_state * update + weights["recurrent"].mT @ d_hidden_proj
    return gradients, d_inputs


class Adam:
    """The Adam optimiser (Kingma and Ba, 2015) with decoupled weight decay. Updates the weights in place."""

    def __init__(self, weights: Weights, learning_rate: float, decay: float = 0.0):
        self._weights = weights
        self._rate = learning_rate
        self._decay = decay
        self._steps = 0
        self._moments = {
            name: np.zeros((2, *array.shape), array.dtype)
            for name, array in weights.items()
        }

    def step(self, gradients: Weights, lr_scale: float = 1.0) -> None:
        """Apply one gradient update, with the learning rate multiplied by ``lr_scale``."""
        self._steps += 1
        step_size = (
            lr_scale
            * self._rate
            * (1 - 0.999**self._steps) ** 0.5
            / (1 - 0.9**self._steps)
        )
        for name, (first_moment, second_moment) in self._moments.items():
            first_moment += 0.1 * (gradients[name] - first_moment)
            second_moment += 0.001 * (gradients[name] ** 2 - second_moment)
            self._weights[name] *= 1 - lr_scale * self._rate * self._decay
            self._weights[name] -= (
                step_size * first_moment / (np.sqrt(second_moment) + 1e-8)
            )
