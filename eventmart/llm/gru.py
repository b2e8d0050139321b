"""A NumPy implementation of a bidirectional GRU that classifies every byte of a window.

The cell follows Cho et al. (2014). Arrays have the two directions on their first axis and the batch of windows on
their last, so one time step of both directions over hundreds of windows takes only a few matrix operations.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

from eventmart.llm.learning import Weights, init_weight_matrix, softmax

# Token that pads a window past the end of its text. It zeroes the gates, leaving the hidden state unchanged.
PADDING = 256


@dataclass(frozen=True)
class ByteGru:
    """Byte-level bidirectional GRU. Input ``windows`` have shape (positions, windows) and hold bytes or ``PADDING``."""

    weights: Weights

    @classmethod
    def untrained(
        cls, labels: int, hidden: int, features: int, random: np.random.Generator
    ) -> ByteGru:
        """Initialise a network with ``hidden`` units per direction and byte embeddings of size ``features``."""
        input_size = hidden + features + 1
        weights = {
            "embedding": 0.5
            * random.standard_normal((features, PADDING + 1), np.float32),
            "gates": 0.5 * init_weight_matrix(random, 2, 2 * hidden, input_size),
            "candidate": init_weight_matrix(random, 2, hidden, input_size),
            "output": init_weight_matrix(random, 2, labels, hidden),
            "bias": np.zeros((labels, 1), np.float32),
        }
        # A negative update gate bias preserves long-range information from the start of training.
        weights["gates"][:, :hidden, -1] = -1
        return cls(weights)

    def label_positions(self, windows: np.ndarray) -> np.ndarray:
        """Return probabilities of shape (positions, labels, windows), with zeros at padded positions."""
        logits = np.stack(
            [self.weights["output"] @ state for *_, state in self._steps(windows)]
        )
        return self._probabilities(logits, windows)

    def gradients(self, windows: np.ndarray, labels: np.ndarray) -> Weights:
        """Compute the gradients of the mean cross-entropy over unpadded positions by backpropagation through time."""
        weights = self.weights
        hidden = self.weights["output"].shape[-1]
        steps = [(inputs.copy(), *rest) for inputs, *rest in self._steps(windows)]
        inputs, gates, candidates, states = map(np.stack, zip(*steps))
        prev_states = inputs[:, :, :hidden]
        update = gates[:, :, :hidden]
        reset = gates[:, :, hidden:]

        valid_mask = windows != PADDING
        errors = self._probabilities(weights["output"] @ states, windows)
        errors[:, labels, np.arange(len(labels))] -= valid_mask
        errors /= int(valid_mask.sum())
        d_logits = np.stack([errors, errors[::-1]], axis=1)
        d_states = weights["output"].swapaxes(1, 2) @ d_logits

        # Start from the local derivatives; the loop multiplies in the upstream gradients from later steps.
        d_candidates = update * (1 - np.square(candidates))
        d_gates = (
            2
            * gates
            * (1 - gates)
            * np.concatenate([candidates - prev_states, prev_states], axis=2)
        )
        w_gates_t = weights["gates"].swapaxes(1, 2)
        w_candidate_t = weights["candidate"].swapaxes(1, 2)
        d_state = np.zeros_like(states[0])
        for step in reversed(range(len(windows))):
            d_state += d_states[step]
            d_candidates[step] *= d_state
            d_reset_state = w_candidate_t[:, -hidden:] @ d_candidates[step]
            d_gates[step, :, :hidden] *= d_state
            d_gates[step, :, hidden:] *= d_reset_state
            d_state += (
                d_reset_state * reset[step]
                - d_state * update[step]
                + w_gates_t[:, :hidden] @ d_gates[step]
            )

        d_embeddings = (
            w_gates_t[:, hidden:-1] @ d_gates
            + w_candidate_t[:, : -hidden - 1] @ d_candidates
        )
        d_embeddings = (d_embeddings[:, 0] + d_embeddings[::-1, 1]).swapaxes(0, 1)
        return {
            "embedding": np.stack(
                [
                    np.bincount(windows.ravel(), row.ravel(), PADDING + 1)
                    for row in d_embeddings
                ]
            ),
            "gates": (d_gates @ inputs[:, :, :-hidden].swapaxes(2, 3)).sum(axis=0),
            "candidate": (d_candidates @ inputs[:, :, hidden:].swapaxes(2, 3)).sum(
                axis=0
            ),
            "output": (d_logits @ states.swapaxes(2, 3)).sum(axis=0),
            "bias": errors.sum(axis=(0, 2))[:, None],
        }

    def _steps(self, windows: np.ndarray) -> Iterator[tuple[np.ndarray, ...]]:
        """Yield each time step's inputs, gates, candidate and new state. The second direction runs in reverse.

        The input rows are the previous state, the byte embedding, a constant 1 and the reset-gated state. The gates
        use all but the last part and the candidate all but the first. The input buffer is reused between steps.
        """
        weights = self.weights
        hidden = self.weights["output"].shape[-1]
        embeddings = weights["embedding"].take(windows, axis=1)
        gate_scales = (
            0.5
            * (np.stack([windows, windows[::-1]], axis=1) != PADDING).astype(
                embeddings.dtype
            )[:, :, None]
        )
        inputs = np.ones(
            (2, 2 * hidden + len(embeddings) + 1, windows.shape[1]), embeddings.dtype
        )
        state = np.zeros_like(inputs[:, :hidden])
        for step, gate_scale in enumerate(gate_scales):
            inputs[:, :hidden] = state
            inputs[0, hidden : -hidden - 1] = embeddings[:, step]
            inputs[1, hidden : -hidden - 1] = embeddings[:, -1 - step]
            # (tanh + 1) / 2 is a sigmoid, and is much faster than computing one with exp.
            gates = weights["gates"] @ inputs[:, :-hidden]
            np.tanh(gates, out=gates)
            gates += 1
            gates *= gate_scale
            np.multiply(gates[:, hidden:], state, out=inputs[:, -hidden:])
            candidate = weights["candidate"] @ inputs[:, hidden:]
            np.tanh(candidate, out=candidate)
            delta = candidate - state
            delta *= gates[:, :hidden]
            state = np.add(delta, state, out=delta)
            yield inputs, gates, candidate, state

    def _probabilities(self, logits: np.ndarray, windows: np.ndarray) -> np.ndarray:
        probabilities = softmax(
            logits[:, 0] + logits[::-1, 1] + self.weights["bias"], axis=1
        )
        probabilities *= (windows != PADDING).astype(logits.dtype)[:, None]
        return probabilities
