"""A linear-chain conditional random field, vectorized over batches of sequences.

See Lafferty, McCallum and Pereira, "Conditional random fields" (2001).
"""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np

from rosterflow.llm.batches import sizes_to_offsets
from rosterflow.llm.fitting import minimize


@dataclass(frozen=True)
class Lockstep:
    """A packed-sequence layout that orders tokens by position, then by descending sequence length.

    Sequences that continue to the next position always come first, so no padding is needed.
    """

    order: np.ndarray
    offsets: list[int]

    @classmethod
    def of(cls, is_sequence_start: np.ndarray) -> "Lockstep":
        """Build the layout for the tokens of concatenated sequences."""
        starts = np.flatnonzero(is_sequence_start)
        lengths = np.diff(starts, append=len(is_sequence_start))
        ranks = np.argsort(np.argsort(-lengths, kind="stable"))
        positions = np.arange(len(is_sequence_start)) - np.repeat(starts, lengths)
        offsets = sizes_to_offsets(np.bincount(positions))
        order = np.empty(len(positions), np.int64)
        order[offsets[positions] + np.repeat(ranks, lengths)] = np.arange(
            len(positions)
        )
        return cls(order, offsets.tolist())

    def steps(self) -> Iterator[tuple[slice, slice]]:
        """Yield slices of the previous and current tokens for each position after the first."""
        for (prev_start, _), (start, end) in pairwise(pairwise(self.offsets)):
            yield slice(prev_start, prev_start + end - start), slice(start, end)


@dataclass(frozen=True)
class LinearChainCRF:
    """A CRF with ``weights[feature, label]`` and ``transitions[previous label, label]``."""

    weights: np.ndarray
    transitions: np.ndarray

    def viterbi(
        self, features: np.ndarray, is_sequence_start: np.ndarray
    ) -> np.ndarray:
        """Return the most likely labels of all sequences. ``features`` has one column per token."""
        layout = Lockstep.of(is_sequence_start)
        scores = np.ascontiguousarray(
            _label_scores(self.weights, features, layout.order).T
        )
        steps = list(layout.steps())
        for prev, curr in steps:
            scores[:, curr] += (
                scores[:, None, prev] + self.transitions[:, :, None]
            ).max(axis=0)
            # Only score differences matter, so normalize to keep precision on very long sequences.
            scores[:, curr] -= scores[0, curr].copy()
        path = scores.argmax(axis=0)
        for prev, curr in reversed(steps):
            path[prev] = (scores[:, prev] + self.transitions[:, path[curr]]).argmax(
                axis=0
            )
        labels = np.empty_like(path)
        labels[layout.order] = path
        return labels


def fit_crf(
    features: np.ndarray,
    is_sequence_start: np.ndarray,
    labels: np.ndarray,
    shape: tuple[int, int],
    l2_penalty: float = 0.1,
    max_steps: int = 60,
) -> LinearChainCRF:
    """Fit a CRF by L2-regularized maximum likelihood. ``shape`` is ``(n_features, n_labels)``."""
    (n_features, n_labels), layout = shape, Lockstep.of(is_sequence_start)

    def build_model(params: np.ndarray) -> LinearChainCRF:
        return LinearChainCRF(*np.split(params.reshape(-1, n_labels), [n_features]))

    def loss(params: np.ndarray) -> tuple[float, np.ndarray]:
        nll, gradient = negative_log_likelihood(
            build_model(params), features, layout, labels
        )
        return (
            nll + l2_penalty * np.square(params).sum() / 2,
            gradient + l2_penalty * params,
        )

    best_params = minimize(
        loss, np.zeros((n_features + n_labels) * n_labels), max_steps
    )
    return build_model(best_params.astype(np.float32))


def negative_log_likelihood(
    model: LinearChainCRF, features: np.ndarray, layout: Lockstep, labels: np.ndarray
) -> tuple[float, np.ndarray]:
    """Compute the loss and gradient (weights first) with the scaled forward-backward algorithm."""
    scores = _label_scores(model.weights, features, layout.order)
    scores -= scores.max(axis=1, keepdims=True)
    targets = np.eye(scores.shape[1])[labels[layout.order]]
    potentials = np.exp(scores)
    exp_transitions = np.exp(model.transitions)
    steps = list(layout.steps())

    scales = potentials.sum(axis=1, keepdims=True)
    forward = potentials / scales
    for prev, curr in steps:
        unscaled = forward[prev] @ exp_transitions * potentials[curr]
        scales[curr] = unscaled.sum(axis=1, keepdims=True)
        forward[curr] = unscaled / scales[curr]

    backward = np.ones_like(forward)
    expected = np.zeros_like(exp_transitions)
    observed = np.zeros_like(exp_transitions)
    for prev, curr in reversed(steps):
        weighted_backward = potentials[curr] * backward[curr] / scales[curr]
        backward[prev] = weighted_backward @ exp_transitions.T
        expected += forward[prev].T @ weighted_backward * exp_transitions
        observed += targets[prev].T @ targets[curr]

    nll = (
        np.log(scales).sum()
        - (scores * targets).sum()
        - (model.transitions * observed).sum()
    )
    active_features = features[:, layout.order].ravel()
    weight_gradients = [
        np.bincount(active_features, np.tile(errors, len(features)), len(model.weights))
        for errors in (forward * backward - targets).T
    ]
    return nll, np.append(np.transpose(weight_gradients), expected - observed)


def _label_scores(
    weights: np.ndarray, features: np.ndarray, order: np.ndarray
) -> np.ndarray:
    scores = np.zeros((len(order), weights.shape[1]), weights.dtype)
    for template in features:
        scores += weights.take(template[order], axis=0)
    return scores
