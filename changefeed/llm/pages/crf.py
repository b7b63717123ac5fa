"""A linear-chain conditional random field with binary labels (Lafferty, McCallum and Pereira, 2001)."""

from __future__ import annotations

from collections.abc import Collection, Mapping, Sequence
from dataclasses import dataclass
from itertools import repeat
from math import fsum

import numpy as np

from changefeed.llm.adam import optimize
from changefeed.llm.workers import positions_in_runs

Chain = Sequence[Collection[str]]


@dataclass(frozen=True)
class Crf:
    """A binary linear-chain CRF.

    A label sequence's score sums the feature ``weights`` of items labelled true and ``transitions[previous][label]``.
    """

    weights: Mapping[str, float]
    transitions: Sequence[Sequence[float]]

    def decode(self, chain: Chain) -> list[bool]:
        """Return the best label sequence by Viterbi decoding. Unknown features have zero weight; ties go to false."""
        emission_scores = [
            fsum(map(self.weights.get, features, repeat(0.0))) for features in chain
        ]
        if not emission_scores:
            return []
        (stay_false, to_true), (to_false, stay_true) = self.transitions
        false_score, true_score = 0.0, emission_scores[0]
        backpointers = []
        for emission in emission_scores[1:]:
            backpointers.append(
                (
                    true_score + to_false > false_score + stay_false,
                    true_score + stay_true > false_score + to_true,
                )
            )
            false_score, true_score = max(
                false_score + stay_false, true_score + to_false
            ), emission + max(false_score + to_true, true_score + stay_true)
        labels = [true_score > false_score]
        for backpointer in reversed(backpointers):
            labels.append(backpointer[labels[-1]])
        return labels[::-1]


def fit_crf(
    chains: Sequence[Chain],
    labels: Sequence[Sequence[bool]],
    l2_penalty: float = 0.3,
    steps: int = 120,
) -> Crf:
    """Fit a CRF by maximising the log-likelihood minus ``l2_penalty`` times half the sum of squared weights."""
    items = [sorted(features) for chain in chains for features in chain]
    feature_names = sorted({name for features in items for name in features})
    feature_to_id = {name: i for i, name in enumerate(feature_names)}
    feature_ids = np.array(
        [feature_to_id[name] for features in items for name in features], np.intp
    )
    item_indices, _ = positions_in_runs(
        np.array([len(features) for features in items], np.intp)
    )
    _, positions = positions_in_runs(
        np.array([len(chain) for chain in chains], np.intp)
    )
    targets = np.array([label for chain in labels for label in chain], np.intp)
    successors = np.flatnonzero(positions)
    observed_transitions = np.bincount(
        2 * targets[successors - 1] + targets[successors], minlength=4
    ).reshape(2, 2)
    weights = np.zeros(len(feature_names))
    transitions = np.zeros((2, 2))

    def compute_gradients() -> list[np.ndarray]:
        probs, expected_transitions = marginals(
            np.bincount(item_indices, weights[feature_ids], len(items)),
            transitions,
            positions,
        )
        weight_grad = np.bincount(
            feature_ids, (probs - targets)[item_indices], len(feature_names)
        )
        return [
            weight_grad + l2_penalty * weights,
            expected_transitions - observed_transitions + l2_penalty * transitions,
        ]

    if items:
        optimize([weights, transitions], compute_gradients, steps, rate=0.3)
    return Crf(dict(zip(feature_names, weights.tolist())), transitions.tolist())


def marginals(
    emission_scores: np.ndarray, transitions: np.ndarray, positions: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Compute each item's probability of being true and the expected transition counts, using forward-backward.

    The chains are concatenated, with ``positions`` giving each item's index in its chain. Each step is vectorized
    across chains.
    """
    scores = np.stack([np.zeros_like(emission_scores), emission_scores], axis=1)
    emissions = np.exp(scores - scores.max(axis=1, keepdims=True))
    exp_transitions = np.exp(transitions)
    indices_by_position = np.split(
        np.argsort(positions, kind="stable"), np.cumsum(np.bincount(positions))[:-1]
    )
    forward = emissions.copy()
    backward = np.ones_like(emissions)
    for indices in indices_by_position[1:]:
        forward[indices] = _normalise_rows(
            forward[indices - 1] @ exp_transitions * emissions[indices]
        )
    for indices in indices_by_position[:0:-1]:
        backward[indices - 1] = _normalise_rows(
            (emissions[indices] * backward[indices]) @ exp_transitions.T
        )
    successors = np.flatnonzero(positions)
    pair_scores = (
        forward[successors - 1, :, None]
        * exp_transitions
        * (emissions * backward)[successors, None, :]
    )
    return _normalise_rows(forward * backward)[:, 1], _normalise_rows(
        pair_scores.reshape(-1, 4)
    ).sum(axis=0).reshape(2, 2)


def _normalise_rows(rows: np.ndarray) -> np.ndarray:
    return rows / rows.sum(axis=1, keepdims=True)
