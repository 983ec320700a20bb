"""A bidirectional LSTM for sequence labelling, and its training loop.

Sequences are concatenated along the rows of one array. Each timestep processes both directions of all sequences,
sorted by descending length, so finished sequences leave the batch and no padding is needed.
"""

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np

from tollbook.llm.batches import counts_to_offsets
from tollbook.llm.logistic import sigmoid

_DIRECTIONS = np.array([[0], [1]])
_LEARNING_RATE = 0.01
_WEIGHT_DECAY = 0.1
_ADAM_BETAS = (0.9, 0.99)


class Labeller(NamedTuple):
    """Model weights. The recurrent layer's weights have one slice per direction, with the four gates concatenated."""

    embedding: np.ndarray
    from_input: np.ndarray
    from_state: np.ndarray
    gate_bias: np.ndarray
    readout: np.ndarray
    readout_bias: np.ndarray

    @classmethod
    def untrained(cls, num_features: int, width: int = 32, seed: int = 0) -> "Labeller":
        rng = np.random.default_rng(seed)
        gate_bias = np.zeros((2, 1, 4 * width))
        gate_bias[..., width : 2 * width] = 1
        recurrent = rng.normal(0, width**-0.5, (2, 2, width, 4 * width))
        embedding = rng.normal(0, 0.02, (num_features, width))
        readout = rng.normal(0, 0.1, 3 * width)
        weights = embedding, *recurrent, gate_bias, readout, [0]
        return cls(*(np.asarray(values, np.float32) for values in weights))

    def embed(self, vectors: np.ndarray) -> np.ndarray:
        """Project feature vectors to low-dimensional embeddings for the recurrent layer."""
        return np.tanh(vectors @ self.embedding)

    def log_odds(self, embeddings: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Return the log-odds of the positive class at every timestep of sequences with the given lengths."""
        return self._context(embeddings, lengths) @ self.readout + self.readout_bias

    def gradient(
        self, vectors: np.ndarray, lengths: np.ndarray, labels: np.ndarray
    ) -> "Labeller":
        """Compute the gradient of the mean cross-entropy for each weight, using backpropagation through time."""
        embeddings, tape = self.embed(vectors), []
        context = self._context(embeddings, lengths, tape)
        d_logits = (sigmoid(context @ self.readout + self.readout_bias) - labels) / len(
            labels
        )
        d_embeddings, *d_outputs = np.split(np.outer(d_logits, self.readout), 3, axis=1)
        d_outputs = np.stack(d_outputs)

        d_gates = np.zeros(
            (*d_outputs.shape[:2], self.gate_bias.shape[-1]), embeddings.dtype
        )
        prev_hidden_states = np.zeros_like(d_outputs)
        d_hidden_next, d_cell_next = np.zeros(
            (2, 2, len(lengths), embeddings.shape[1]), embeddings.dtype
        )
        for (
            rows,
            prev_hidden,
            prev_cell,
            (in_gate, forget_gate, out_gate, candidate),
            tanh_cell,
        ) in reversed(tape):
            num_active = rows.shape[1]
            d_hidden = d_hidden_next[:, :num_active] + d_outputs[_DIRECTIONS, rows]
            d_cell = d_cell_next[:, :num_active] + d_hidden * out_gate * (
                1 - tanh_cell**2
            )
            d_gate_parts = [
                d_cell * candidate * in_gate * (1 - in_gate),
                d_cell * prev_cell * forget_gate * (1 - forget_gate),
                d_hidden * tanh_cell * out_gate * (1 - out_gate),
                d_cell * in_gate * (1 - candidate**2),
            ]
            d_gates[_DIRECTIONS, rows] = d_step_gates = np.concatenate(
                d_gate_parts, axis=2
            )
            prev_hidden_states[_DIRECTIONS, rows] = prev_hidden
            d_hidden_next[:, :num_active], d_cell_next[:, :num_active] = (
                d_step_gates @ self.from_state.mT,
                d_cell * forget_gate,
            )

        d_embeddings = d_embeddings + (d_gates @ self.from_input.mT).sum(axis=0)
        return Labeller(
            vectors.T @ (d_embeddings * (1 - embeddings**2)),
            embeddings.T @ d_gates,
            prev_hidden_states.mT @ d_gates,
            d_gates.sum(axis=1, keepdims=True),
            context.T @ d_logits,
            d_logits.sum(keepdims=True),
        )

    def _context(
        self, embeddings: np.ndarray, lengths: np.ndarray, tape: list | None = None
    ) -> np.ndarray:
        """Concatenate each input with both directions' hidden states. `tape` records activations for backpropagation."""
        width = embeddings.shape[1]
        hidden_states = np.zeros((2, *embeddings.shape), embeddings.dtype)
        hidden, cell = np.zeros((2, 2, len(lengths), width), embeddings.dtype)
        for rows in _timestep_indices(lengths):
            hidden = hidden[:, : rows.shape[1]]
            cell = cell[:, : rows.shape[1]]
            preactivations = (
                embeddings[rows] @ self.from_input
                + hidden @ self.from_state
                + self.gate_bias
            )
            gates = sigmoid(preactivations[..., : 3 * width])
            candidate = np.tanh(preactivations[..., 3 * width :])
            in_gate = gates[..., :width]
            forget_gate = gates[..., width : 2 * width]
            out_gate = gates[..., 2 * width :]
            next_cell = forget_gate * cell + in_gate * candidate
            tanh_cell = np.tanh(next_cell)
            if tape is not None:
                tape.append(
                    (
                        rows,
                        hidden,
                        cell,
                        (in_gate, forget_gate, out_gate, candidate),
                        tanh_cell,
                    )
                )
            hidden, cell = out_gate * tanh_cell, next_cell
            hidden_states[_DIRECTIONS, rows] = hidden
        return np.hstack([embeddings, *hidden_states])


def train(
    labeller: Labeller,
    batches: Iterable[tuple[np.ndarray, np.ndarray, np.ndarray]],
    steps: int,
) -> Labeller:
    """Run `steps` AdamW updates with a decaying learning rate, one per batch of (vectors, lengths, labels)."""
    labeller = Labeller(*(weights.copy() for weights in labeller))
    first_moments, second_moments = (
        [np.zeros_like(weights) for weights in labeller] for _ in range(2)
    )
    beta1, beta2 = _ADAM_BETAS
    for step, batch in zip(range(1, steps + 1), batches, strict=False):
        learning_rate = _LEARNING_RATE * min(1, 2 * (steps + 1 - step) / steps)
        for weights, grad, m, v in zip(
            labeller,
            labeller.gradient(*batch),
            first_moments,
            second_moments,
            strict=True,
        ):
            m += (1 - beta1) * (grad - m)
            v += (1 - beta2) * (grad**2 - v)
            weights -= learning_rate * (
                m / (1 - beta1**step) / (np.sqrt(v / (1 - beta2**step)) + 1e-5)
            )
            weights *= 1 - learning_rate * _WEIGHT_DECAY
    return labeller


def _timestep_indices(lengths: np.ndarray) -> Iterator[np.ndarray]:
    """Yield the forward and backward row indices of the sequences still active at each timestep."""
    order = np.argsort(-lengths, kind="stable")
    offsets = counts_to_offsets(lengths)
    start_rows = np.stack([offsets[:-1][order], offsets[1:][order] - 1])
    for step, num_active in enumerate(
        np.searchsorted(-lengths[order], -np.arange(lengths.max(initial=0)))
    ):
        yield start_rows[:, :num_active] + step * (1 - 2 * _DIRECTIONS)
