"""A bidirectional GRU that classifies every byte of a window, trained with backpropagation through time.

Windows are processed in batches. Arrays have shape (position, direction, feature, window), so that each
time step is a few operations on long contiguous rows. The backward direction stores its positions in reverse.
"""

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np

from forecourt.shipping import register_module_by_value

register_module_by_value(__name__)

# Pads the last window of a text. This byte never occurs in UTF-8.
PADDING = 0xFF

_BATCH_WINDOWS = 96
_LEARNING_RATE = 0.03
_TRUNCATED_FRACTION = 0.2


class ByteGru(NamedTuple):
    """Model weights. ``entry`` and ``recurrent`` stack the rows for the reset gate, update gate and candidate state."""

    embedding: np.ndarray
    entry: np.ndarray
    recurrent: np.ndarray
    readout: np.ndarray
    readout_bias: np.ndarray

    @classmethod
    def untrained(
        cls, n_classes: int, n_hidden: int, n_features: int, rng: np.random.Generator
    ) -> "ByteGru":
        def init_weights(*shape: int) -> np.ndarray:
            return rng.normal(0, 0.5 / np.sqrt(shape[-1]), shape).astype(np.float32)

        embedding = init_weights(256, n_features)
        input_weights = init_weights(2, 3 * n_hidden, n_features)
        # A feature shared by all bytes acts as the bias. It initially biases the update gate towards keeping the state.
        embedding[:, 0], input_weights[:, n_hidden : 2 * n_hidden, 0] = 1.0, 0.75
        # Zero the padding embedding so that the backward hidden state is still zero when it reaches the text.
        embedding[PADDING] = 0
        bias = np.zeros((n_classes, 1), np.float32)
        return cls(
            embedding,
            input_weights,
            init_weights(2, 3 * n_hidden, n_hidden),
            init_weights(2, n_classes, n_hidden),
            bias,
        )

    def label(self, windows: np.ndarray) -> np.ndarray:
        """Return probabilities of shape (position, class, window) for rows of bytes. Padded positions are 0."""
        return self._classify(self._recur(self._embed(windows)), windows)

    def gradients(self, windows: np.ndarray, labels: np.ndarray) -> "ByteGru":
        """Compute gradients of the per-byte cross-entropy against each window's label, weighting windows equally."""
        n_hidden, tape = self.recurrent.shape[-1], []
        inputs = self._embed(windows)
        states = self._recur(inputs, tape)
        non_padding_mask = windows.T != PADDING
        d_logits = self._classify(states, windows)
        d_logits[:, labels, np.arange(len(windows))] -= non_padding_mask
        d_logits /= np.maximum(non_padding_mask.sum(axis=0), 1) * len(windows)
        d_outputs = _stack_bidirectional(d_logits)
        d_states = self.readout.mT @ d_outputs

        d_x_proj = np.empty((len(inputs), 2, 3 * n_hidden, len(windows)), states.dtype)
        d_h_proj = np.empty_like(d_x_proj)
        d_carry = np.zeros_like(states[0])
        for step, (gates, candidate_h_proj, candidate) in reversed(
            list(enumerate(tape))
        ):
            reset = gates[:, :n_hidden]
            update = gates[:, n_hidden:]
            d_state = d_states[step] + d_carry
            d_candidate = d_state * (1 - update) * (1 - candidate**2)
            d_gates = np.concatenate(
                [d_candidate * candidate_h_proj, d_state * (states[step] - candidate)],
                axis=1,
            )
            d_x_proj[step, :, : 2 * n_hidden] = d_h_proj[step, :, : 2 * n_hidden] = (
                d_gates * 2 * gates * (1 - gates)
            )
            d_x_proj[step, :, 2 * n_hidden :], d_h_proj[step, :, 2 * n_hidden :] = (
                d_candidate,
                d_candidate * reset,
            )
            d_carry = d_state * update + self.recurrent.mT @ d_h_proj[step]

        d_inputs = d_x_proj.mT @ self.entry
        d_embedding = np.zeros_like(self.embedding)
        np.add.at(d_embedding, windows.T, d_inputs[:, 0] + d_inputs[::-1, 1])
        d_embedding[PADDING] = 0
        return ByteGru(
            d_embedding,
            (d_x_proj @ inputs.mT).sum(axis=0),
            (d_h_proj @ states[:-1].mT).sum(axis=0),
            (d_outputs @ states[1:].mT).sum(axis=0),
            d_logits.sum(axis=(0, 2))[:, None],
        )

    def _embed(self, windows: np.ndarray) -> np.ndarray:
        return self.embedding.take(_stack_bidirectional(windows.T), axis=0).mT

    def _recur(self, inputs: np.ndarray, tape: list | None = None) -> np.ndarray:
        """Return the initial and per-step hidden states. ``tape`` records activations for the backward pass."""
        n_hidden = self.recurrent.shape[-1]
        states = np.empty(
            (len(inputs) + 1, 2, n_hidden, inputs.shape[-1]), inputs.dtype
        )
        states[0] = 0
        for features, prev_state, next_state in zip(inputs, states, states[1:]):
            x_proj = self.entry @ features
            h_proj = self.recurrent @ prev_state
            # (1 + tanh x) / 2 equals sigmoid(2x) and is faster to compute.
            gates = x_proj[:, : 2 * n_hidden] + h_proj[:, : 2 * n_hidden]
            np.tanh(gates, out=gates)
            gates += 1
            gates *= 0.5
            candidate = gates[:, :n_hidden] * h_proj[:, 2 * n_hidden :]
            candidate += x_proj[:, 2 * n_hidden :]
            np.tanh(candidate, out=candidate)
            np.subtract(prev_state, candidate, out=next_state)
            next_state *= gates[:, n_hidden:]
            next_state += candidate
            if tape is not None:
                tape.append((gates, h_proj[:, 2 * n_hidden :], candidate))
        return states

    def _classify(self, states: np.ndarray, windows: np.ndarray) -> np.ndarray:
        direction_logits = self.readout @ states[1:]
        scores = direction_logits[:, 0] + direction_logits[::-1, 1]
        scores += self.readout_bias
        scores -= scores.max(axis=1, keepdims=True)
        np.exp(scores, out=scores)
        scores *= (windows.T != PADDING)[:, None] / scores.sum(axis=1, keepdims=True)
        return scores


def split_into_windows(
    texts: Sequence[bytes], width: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the ASCII-lowercased texts as padded windows of ``width`` bytes, and each text's first window index."""
    window_counts = [max(1, -(-len(text) // width)) for text in texts]
    padded = (
        text.lower().ljust(count * width, bytes([PADDING]))
        for text, count in zip(texts, window_counts)
    )
    return (
        np.frombuffer(b"".join(padded), np.uint8).reshape(-1, width),
        np.cumsum([0, *window_counts])[:-1],
    )


def train(
    windows: np.ndarray, labels: np.ndarray, n_hidden: int, n_steps: int, seed: int
) -> ByteGru:
    """Train a model with Adam. Some windows are randomly truncated so that it also learns to classify short texts."""
    rng = np.random.default_rng(seed)
    model = ByteGru.untrained(
        int(labels.max()) + 1, n_hidden, max(8, n_hidden // 2), rng
    )
    first_moments, second_moments = (
        [np.zeros_like(weights) for weights in model] for _ in range(2)
    )
    width = windows.shape[1]
    for step in range(1, n_steps + 1):
        indices = rng.integers(len(windows), size=_BATCH_WINDOWS)
        is_truncated = rng.random(_BATCH_WINDOWS) < _TRUNCATED_FRACTION
        lengths = np.where(
            is_truncated, width ** rng.uniform(0.3, 1, _BATCH_WINDOWS), width
        )
        batch = np.where(np.arange(width) < lengths[:, None], windows[indices], PADDING)
        learning_rate = _LEARNING_RATE * min(1.0, 2 * (n_steps + 1 - step) / n_steps)
        for weights, gradient, m, v in zip(
            model,
            model.gradients(batch, labels[indices]),
            first_moments,
            second_moments,
        ):
            m += 0.1 * (gradient - m)
            v += 0.01 * (gradient**2 - v)
            weights -= (
                learning_rate
                * (m / (1 - 0.9**step))
                / (np.sqrt(v / (1 - 0.99**step)) + 1e-7)
            )
    return model


def _stack_bidirectional(sequence: np.ndarray) -> np.ndarray:
    return np.stack([sequence, sequence[::-1]], axis=1)
