"""A bidirectional gated recurrent unit (GRU) network for byte-level sequence labelling."""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np


class Network(NamedTuple):
    """Model weights. Gate order: update, reset, candidate. Direction order: forward, backward."""

    inputs: np.ndarray  # gate, direction * 256 + byte, unit
    recurrent: np.ndarray  # gate, direction, unit, unit
    outputs: np.ndarray  # direction, class, unit
    bias: np.ndarray  # class, 1


class _Step(NamedTuple):
    """Activations for one time step. Each array has shape (direction, sequence, unit)."""

    before: np.ndarray
    update: np.ndarray
    reset: np.ndarray
    recalled: np.ndarray
    proposal: np.ndarray
    after: np.ndarray


def init_network(
    num_classes: int, hidden_size: int, rng: np.random.Generator
) -> Network:
    def init_weights(scale: float, *shape: int) -> np.ndarray:
        return rng.normal(0, scale, shape).astype(np.float32)

    return Network(
        inputs=init_weights(0.3, 3, 512, hidden_size),
        recurrent=init_weights(hidden_size**-0.5, 3, 2, hidden_size, hidden_size),
        outputs=init_weights(hidden_size**-0.5, 2, num_classes, hidden_size),
        bias=np.zeros((num_classes, 1), np.float32),
    )


def _embedding_indices(sequences: np.ndarray) -> np.ndarray:
    """Return row indices into ``Network.inputs``, with shape (time step, direction, sequence)."""
    forward = sequences.T.astype(np.intp, order="C")
    return np.stack([forward, forward[::-1] + 256], axis=1)


def _steps(network: Network, indices: np.ndarray) -> Iterator[_Step]:
    state = np.zeros(
        (*indices.shape[1:], network.inputs.shape[-1]), network.inputs.dtype
    )
    for step_idx in indices:
        preacts = network.inputs.take(step_idx, axis=1)
        hidden_proj = state @ network.recurrent
        # Compute the sigmoids in place using tanh, which is several times faster than exp.
        gates, candidate = preacts[:2], preacts[2]
        gates += hidden_proj[:2]
        np.tanh(gates, out=gates)
        gates += 1
        gates *= 0.5
        update, reset = gates
        candidate += reset * hidden_proj[2]
        np.tanh(candidate, out=candidate)
        next_state = state - candidate
        next_state *= update
        next_state += candidate
        yield _Step(state, update, reset, hidden_proj[2], candidate, next_state)
        state = next_state


def _softmax(network: Network, steps: Iterator[_Step]) -> np.ndarray:
    logits = np.stack([network.outputs @ step.after.mT for step in steps])
    probs = logits[:, 0] + logits[::-1, 1] + network.bias
    probs -= probs.max(axis=1, keepdims=True)
    np.exp(probs, out=probs)
    probs /= probs.sum(axis=1, keepdims=True)
    return probs


def predict_probabilities(network: Network, sequences: np.ndarray) -> np.ndarray:
    """Return probabilities of shape (position, class, sequence) for equal-length rows of bytes."""
    return _softmax(network, _steps(network, _embedding_indices(sequences)))


def compute_gradients(
    network: Network, sequences: np.ndarray, labels: np.ndarray
) -> Network:
    """Compute gradients of the mean cross-entropy loss using backpropagation through time.

    ``labels`` has the same shape as ``sequences``, with one label per position.
    """
    indices = _embedding_indices(sequences)
    steps = list(_steps(network, indices))
    one_hot = labels.T[:, None, :] == np.arange(len(network.bias))[:, None]
    d_logits = (_softmax(network, iter(steps)) - one_hot) / labels.size
    d_step_logits = np.stack([d_logits, d_logits[::-1]], axis=1)

    d_outputs = np.zeros_like(network.outputs)
    d_recurrent = np.zeros_like(network.recurrent)
    d_preacts = np.empty((3, len(steps), *steps[0].after.shape), network.inputs.dtype)
    d_state = np.zeros_like(steps[0].after)
    for t, step in reversed(list(enumerate(steps))):
        d_outputs += d_step_logits[t] @ step.after
        d_state += d_step_logits[t].mT @ network.outputs
        d_candidate = d_state * (1 - step.update) * (1 - step.proposal**2)
        d_update = (
            d_state
            * (step.before - step.proposal)
            * 2
            * step.update
            * (1 - step.update)
        )
        d_reset = d_candidate * step.recalled * 2 * step.reset * (1 - step.reset)
        d_preacts[:, t] = d_update, d_reset, d_candidate
        d_hidden_proj = np.stack([d_update, d_reset, d_candidate * step.reset])
        d_recurrent += step.before.mT @ d_hidden_proj
        d_state = d_state * step.update + (d_hidden_proj @ network.recurrent.mT).sum(
            axis=0
        )

    by_unit = d_preacts.reshape(3, indices.size, -1).mT
    d_inputs = [
        [np.bincount(indices.ravel(), unit, 512) for unit in gate] for gate in by_unit
    ]
    return Network(
        np.array(d_inputs).mT,
        d_recurrent,
        d_outputs,
        d_logits.sum(axis=(0, 2))[:, None],
    )


def train(
    network: Network,
    batches: Iterator[tuple[np.ndarray, np.ndarray]],
    num_steps: int,
    learning_rate: float = 0.03,
) -> None:
    """Train the network in place with Adam on ``num_steps`` batches of sequences and labels."""
    first_moments = [np.zeros_like(weights) for weights in network]
    second_moments = [np.zeros_like(weights) for weights in network]
    for step, batch in zip(range(1, num_steps + 1), batches):
        step_size = learning_rate * min(1, 2 * (1 - step / (num_steps + 1)))
        grads = compute_gradients(network, *batch)
        for weights, grad, m, v in zip(network, grads, first_moments, second_moments):
            m += 0.1 * (grad - m)
            v += 0.01 * (grad**2 - v)
            denom = np.sqrt(v / (1 - 0.99**step)) + 1e-8
            weights -= step_size * m / (1 - 0.9**step) / denom
