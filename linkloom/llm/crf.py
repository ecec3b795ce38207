"""A linear-chain conditional random field with binary labels (Lafferty et al., 2001).

An item's features give the emission score of label 1 relative to label 0. Each transition between
adjacent items has one of a few types, and each type has its own 2x2 matrix of label-pair scores.
"""

from collections import deque
from collections.abc import Callable, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

_TOLERANCE = 1e-5
_LBFGS_HISTORY_SIZE = 12


@dataclass(frozen=True)
class ChainModel:
    """Feature weights, and transition scores indexed by type, previous label and next label."""

    weights: dict[str, float]
    transitions: list[list[list[float]]]

    def decode(
        self, features: Sequence[Sequence[str]], transition_types: Sequence[int]
    ) -> list[bool]:
        """Return the most likely label sequence using Viterbi decoding. Ties resolve to label 0."""
        score_0 = score_1 = 0.0
        backpointers = []
        for names, transition_type in zip(features, transition_types):
            from_0, from_1 = (
                self.transitions[transition_type] if backpointers else ((0, 0), (0, 0))
            )
            to_0 = (score_0 + from_0[0], score_1 + from_1[0])
            to_1 = (score_0 + from_0[1], score_1 + from_1[1])
            backpointers.append((to_0[1] > to_0[0], to_1[1] > to_1[0]))
            score_0 = max(to_0)
            score_1 = max(to_1) + sum(self.weights.get(name, 0) for name in names)
        labels, label = [], score_1 > score_0
        for backpointer in reversed(backpointers):
            labels.append(label)
            label = backpointer[label]
        return labels[::-1]


def fit_chain_model(
    sequences: pa.Table, step_kinds: int, ridge: float = 1.0
) -> ChainModel:
    """Fit an L2-regularised CRF to sequences of `features`, `steps` and `labels`."""
    if not len(sequences):
        return ChainModel({}, np.zeros((step_kinds, 2, 2)).tolist())
    loss = ChainLoss(sequences, step_kinds, ridge)
    weights, transitions = loss.unpack(_minimise_lbfgs(loss, np.zeros(loss.size)))
    return ChainModel(dict(zip(loss.names, weights.tolist())), transitions.tolist())


class ChainLoss:
    """Negative log likelihood and gradient, using forward-backward vectorised across sequences."""

    def __init__(self, sequences: pa.Table, step_kinds: int, ridge: float):
        def flatten_column(column: str) -> pa.Array:
            return sequences[column].combine_chunks().flatten()

        encoded_features = flatten_column("features").flatten().dictionary_encode()
        self.names = encoded_features.dictionary.to_pylist()
        self.size = len(self.names) + 4 * step_kinds
        self._ridge = ridge
        self._features = encoded_features.indices.to_numpy().astype(np.intp)
        self._owners = pc.list_parent_indices(flatten_column("features")).to_numpy()
        self._steps = flatten_column("steps").to_numpy()
        self._labels = flatten_column("labels").cast(pa.int8()).to_numpy()
        lengths = pc.list_value_length(sequences["labels"]).to_numpy()
        self._lasts = lengths.cumsum() - 1
        self._chains = np.repeat(np.arange(len(lengths)), lengths)
        starts = self._lasts + 1 - lengths
        # Item indices grouped by position in their sequence, starting from the second position.
        self._by_place = [
            starts[lengths > pos] + pos for pos in range(1, lengths.max())
        ]
        self._later = np.setdiff1d(np.arange(len(self._labels)), starts)

    def unpack(self, parameters: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Split the parameter vector into feature weights and transition scores."""
        return parameters[: len(self.names)], parameters[len(self.names) :].reshape(
            -1, 2, 2
        )

    def __call__(self, parameters: np.ndarray) -> tuple[float, np.ndarray]:
        weights, transitions = self.unpack(parameters)
        labels, non_initial = self._labels, self._later
        emissions = np.zeros((len(labels), 2))
        emissions[:, 1] = np.bincount(
            self._owners, weights[self._features], len(labels)
        )
        log_potentials = transitions[self._steps] + emissions[:, None, :]

        forward = emissions.copy()
        backward = np.zeros_like(emissions)
        for indices in self._by_place:
            path_scores = forward[indices - 1, :, None] + log_potentials[indices]
            forward[indices] = np.logaddexp(path_scores[:, 0], path_scores[:, 1])
        for indices in reversed(self._by_place):
            path_scores = log_potentials[indices] + backward[indices, None, :]
            backward[indices - 1] = np.logaddexp(
                path_scores[:, :, 0], path_scores[:, :, 1]
            )
        log_partition = np.logaddexp(*forward[self._lasts].T)
        backward -= log_partition[self._chains, None]

        residuals = np.exp(forward[:, 1] + backward[:, 1]) - labels
        pair_residuals = np.exp(
            forward[non_initial - 1, :, None]
            + log_potentials[non_initial]
            + backward[non_initial, None]
        )
        pair_residuals[
            np.arange(len(non_initial)), labels[non_initial - 1], labels[non_initial]
        ] -= 1
        transition_indices = (4 * self._steps[non_initial, None] + np.arange(4)).ravel()
        gradient = np.r_[
            np.bincount(self._features, residuals[self._owners], len(weights)),
            np.bincount(transition_indices, pair_residuals.ravel(), transitions.size),
        ]
        gold_transitions = transitions[
            self._steps[non_initial], labels[non_initial - 1], labels[non_initial]
        ]
        loss = log_partition.sum() - emissions[:, 1] @ labels - gold_transitions.sum()
        return (
            loss + self._ridge / 2 * parameters @ parameters,
            gradient + self._ridge * parameters,
        )


def _minimise_lbfgs(
    loss: Callable[[np.ndarray], tuple[float, np.ndarray]], x: np.ndarray
) -> np.ndarray:
    """Minimise a strictly convex loss with L-BFGS until the improvement is within tolerance."""
    history: deque[tuple[np.ndarray, np.ndarray]] = deque(maxlen=_LBFGS_HISTORY_SIZE)
    value, gradient = loss(x)
    while True:
        step, alphas = -gradient, []
        for delta_x, delta_grad in reversed(history):
            alphas.append(delta_x @ step / (delta_x @ delta_grad))
            step = step - alphas[-1] * delta_grad
        if history:
            delta_x, delta_grad = history[-1]
            step *= delta_x @ delta_grad / (delta_grad @ delta_grad)
        else:
            step /= max(np.linalg.norm(step), 1)
        for (delta_x, delta_grad), alpha in zip(history, reversed(alphas)):
            step += (alpha - delta_grad @ step / (delta_x @ delta_grad)) * delta_x

        while (trial := loss(x + step))[0] > value + 1e-4 * gradient @ step:
            step /= 2
        if value - trial[0] <= _TOLERANCE * max(value, 1):
            return x + step
        history.append((step, trial[1] - gradient))
        x, (value, gradient) = x + step, trial
