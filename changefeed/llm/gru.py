"""A bidirectional GRU for sequence labeling over windows of bytes (Cho et al., 2014).

Windows are batched as the columns of a matrix, so each time step processes all of them. The gates use hard sigmoids,
which are much cheaper than logistic sigmoids.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

# Pads a window past the end of its text. Its input weights are zero, so the reverse hidden state stays zero on padding.
PADDING = 256

_UPDATE, _RESET, _CANDIDATE = range(3)
_DIRECTIONS = (slice(None), slice(None, None, -1))


class _Step(NamedTuple):
    before: np.ndarray
    gates: np.ndarray
    recalled: np.ndarray
    candidate: np.ndarray
    after: np.ndarray


class Network(NamedTuple):
    """The GRU weights or their gradients. The first axis of every array except ``bias`` is the direction."""

    inputs: np.ndarray
    recurrent: np.ndarray
    output: np.ndarray
    bias: np.ndarray

    @classmethod
    def random(
        cls, hidden_size: int, num_classes: int, rng: np.random.Generator
    ) -> Network:
        """Return a randomly initialized network with its gates biased to be partly open."""
        inputs = (
            rng.normal(0, 0.1, (2, 3, PADDING + 1, hidden_size))
            + np.array([0.3, 0.7, 0.0])[:, None, None]
        )
        inputs[:, :, PADDING] = 0
        recurrent = rng.normal(
            0, 0.3 / hidden_size**0.5, (2, 3, hidden_size, hidden_size)
        )
        output = rng.normal(0, 2 / hidden_size**0.5, (2, num_classes, hidden_size))
        return cls(
            *(
                weights.astype(np.float32)
                for weights in (inputs, recurrent, output, np.zeros((num_classes, 1)))
            )
        )

    def label(self, windows: np.ndarray) -> np.ndarray:
        """Return probabilities indexed by (position, class, window), with zeros at padded positions."""
        logits = self.bias
        for direction, order in enumerate(_DIRECTIONS):
            steps = self._read(direction, windows[order])
            logits = (
                logits
                + np.stack([self.output[direction] @ step.after.T for step in steps])[
                    order
                ]
            )
        return _probabilities(logits, windows)

    def gradients(self, windows: np.ndarray, labels: np.ndarray) -> Network:
        """Backpropagate the mean cross-entropy of all unpadded positions through time, given one label per window."""
        tapes = [
            list(self._read(direction, windows[order]))
            for direction, order in enumerate(_DIRECTIONS)
        ]
        states = np.stack(
            [
                np.stack([step.after for step in tape])[order]
                for tape, order in zip(tapes, _DIRECTIONS)
            ]
        )
        is_text = windows != PADDING
        d_logits = _probabilities(
            self.bias + (self.output[:, None] @ states.swapaxes(2, 3)).sum(axis=0),
            windows,
        )
        d_logits[:, labels, np.arange(len(labels))] -= is_text
        d_logits /= int(is_text.sum())

        d_inputs = np.zeros_like(self.inputs)
        d_recurrent = np.zeros_like(self.recurrent)
        for direction, order in enumerate(_DIRECTIONS):
            d_outputs = (d_logits.swapaxes(1, 2) @ self.output[direction])[order]
            d_input_projs, d_recurrent[direction] = self._unwind(
                direction, tapes[direction], d_outputs
            )
            symbols = windows[order].ravel()
            sort_indices = symbols.argsort(kind="stable")
            unique_symbols, starts = np.unique(symbols[sort_indices], return_index=True)
            d_inputs[direction][:, unique_symbols] = np.add.reduceat(
                d_input_projs[:, sort_indices], starts, axis=1
            )
        d_inputs[:, :, PADDING] = 0
        return Network(
            d_inputs,
            d_recurrent,
            (d_logits @ states).sum(axis=1),
            d_logits.sum(axis=(0, 2))[:, None],
        )

    def _read(self, direction: int, windows: np.ndarray) -> Iterator[_Step]:
        inputs = self.inputs[direction]
        recurrent = self.recurrent[direction]
        state = np.zeros((windows.shape[1], recurrent.shape[1]), recurrent.dtype)
        for symbols in windows:
            input_proj = inputs.take(symbols, axis=1)
            hidden_proj = state @ recurrent
            gates = (input_proj[:_CANDIDATE] + hidden_proj[:_CANDIDATE]).clip(0, 1)
            candidate = np.tanh(
                input_proj[_CANDIDATE] + gates[_RESET] * hidden_proj[_CANDIDATE]
            )
            step = _Step(
                state,
                gates,
                hidden_proj[_CANDIDATE],
                candidate,
                state + gates[_UPDATE] * (candidate - state),
            )
            yield step
            state = step.after

    def _unwind(
        self, direction: int, tape: list[_Step], d_outputs: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return one direction's gradients for the input projection at each position and for the recurrent weights."""
        recurrent_transposed = self.recurrent[direction].swapaxes(1, 2).copy()
        d_input_projs = []
        d_recurrent = np.zeros_like(recurrent_transposed)
        d_state_next = 0
        for step, d_output in zip(tape[::-1], d_outputs[::-1]):
            d_state = d_output + d_state_next
            d_candidate = d_state * step.gates[_UPDATE] * (1 - step.candidate**2)
            d_input_proj = np.array(
                [
                    d_state * (step.candidate - step.before),
                    d_candidate * step.recalled,
                    d_candidate,
                ]
            )
            d_input_proj[:_CANDIDATE] *= (step.gates > 0) & (step.gates < 1)
            d_input_projs.append(d_input_proj)
            d_hidden_proj = d_input_proj.copy()
            d_hidden_proj[_CANDIDATE] *= step.gates[_RESET]
            d_recurrent += step.before.T @ d_hidden_proj
            d_state_next = d_state * (1 - step.gates[_UPDATE]) + (
                d_hidden_proj @ recurrent_transposed
            ).sum(axis=0)
        return np.concatenate(d_input_projs[::-1], axis=1), d_recurrent


def _probabilities(logits: np.ndarray, windows: np.ndarray) -> np.ndarray:
    exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
    return exp_logits * (
        (windows != PADDING)[:, None] / exp_logits.sum(axis=1, keepdims=True)
    )
