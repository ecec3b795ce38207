"""A generative model of noisy, correlated votes on a latent binary label.

Conditioned on the label, each voter depends on one other voter. The dependencies form the tree with
maximum conditional mutual information (Chow and Liu, 1968), so correlated voters are not
double-counted. Expectation-maximisation jointly fits the tree and the vote probabilities from the
document count of each vote pattern.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, get, lit

from linkloom.llm.columns import logistic, total
from linkloom.llm.training import collect_matrix, probability

NEGATIVE, ABSTAIN, POSITIVE = _VOTES = range(3)

_UNLABELLED = -1
_TOLERANCE = 1e-8


@dataclass(frozen=True)
class LabelModel:
    """The class prior and the class-conditional probabilities of single votes and vote pairs."""

    voters: Sequence[str]
    prior: np.ndarray  # Indexed by label
    singles: np.ndarray  # Indexed by (label, voter, vote)
    pairs: dict[
        tuple[int, int], np.ndarray
    ]  # Per dependent pair, indexed by (label, vote, vote)

    def posterior(self) -> Column:
        """Return the posterior probability of label 1, using the columns named in `voters`."""
        log_odds_terms = [lit(float(np.log(self.prior[1] / self.prior[0])))]
        for voter_indices, log_factor in self._factors():
            flat_index = lit(0)
            for voter_index in voter_indices:
                flat_index = flat_index * len(_VOTES) + col(self.voters[voter_index])
            log_odds_terms.append(
                get(lit((log_factor[1] - log_factor[0]).ravel().tolist()), flat_index)
            )
        return logistic(total(log_odds_terms))

    def accuracies(self) -> dict[str, float]:
        """Return each voter's estimated accuracy, excluding abstentions."""
        joint = self.prior[:, None, None] * self.singles
        correct = joint[0, :, NEGATIVE] + joint[1, :, POSITIVE]
        incorrect = joint[1, :, NEGATIVE] + joint[0, :, POSITIVE]
        return dict(zip(self.voters, (correct / (correct + incorrect)).tolist()))

    def correlations(self) -> dict[tuple[str, str], float]:
        """Return each dependent voter pair's mutual information given the label, in nats."""
        return {
            (self.voters[i], self.voters[j]): float(
                self.prior @ _mutual_information(joint)
            )
            for (i, j), joint in self.pairs.items()
        }

    def log_joint(self, votes: np.ndarray) -> np.ndarray:
        """Return log P(label, votes), indexed by label and row of `votes`."""
        terms = (
            log_factor[(slice(None), *votes[:, voter_indices].T)]
            for voter_indices, log_factor in self._factors()
        )
        return np.log(self.prior)[:, None] + sum(terms)

    def _factors(self) -> list[tuple[list[int], np.ndarray]]:
        unary_factors = [
            ([voter], np.log(self.singles[:, voter]))
            for voter in range(len(self.voters))
        ]
        return unary_factors + [
            (list(pair), _pointwise_mutual_information(joint))
            for pair, joint in self.pairs.items()
        ]


def fit_label_model(votes_df: DataFrame, voters: Sequence[str]) -> LabelModel:
    """Fit a model on all rows of a DataFrame with one column per voter and a nullable `label`.

    A large number of unlabelled rows can bias the classes towards an unrelated split of the corpus.
    They are therefore repeatedly down-weighted by a factor of ten, and the first model with the
    fewest errors on the labelled rows is selected (Nigam et al., 2000).
    """
    patterns = collect_matrix(
        votes_df.fillna(_UNLABELLED, "label").groupBy(*voters, "label").count()
    )
    votes = patterns[:, :-2].astype(int)
    labels = patterns[:, -2].astype(int)
    counts = patterns[:, -1]
    is_labelled = labels != _UNLABELLED

    models = [_maximise_likelihood(voters, votes, labels, counts)]
    weights = counts
    while (
        is_labelled.any()
        and weights[~is_labelled].sum() > counts[is_labelled].sum() / 10
    ):
        weights = np.where(is_labelled, counts, weights / 10)
        models.append(_maximise_likelihood(voters, votes, labels, weights))

    def count_errors(model: LabelModel) -> float:
        return counts[is_labelled] @ (
            model.log_joint(votes[is_labelled]).argmax(axis=0) != labels[is_labelled]
        )

    return min(models, key=count_errors)


def _maximise_likelihood(
    voters: Sequence[str], votes: np.ndarray, labels: np.ndarray, weights: np.ndarray
) -> LabelModel:
    label_mask = np.where(labels == np.array([[1], [0]]), -np.inf, 0)
    majority_vote = (votes == POSITIVE).sum(axis=1) > (votes == NEGATIVE).sum(axis=1)
    posterior = np.where(labels == _UNLABELLED, majority_vote, labels)
    best_log_likelihood = -np.inf
    while True:
        model = _estimate_parameters(
            voters, votes, weights * np.array([1 - posterior, posterior])
        )
        log_joint = model.log_joint(votes) + label_mask
        log_likelihood = weights @ np.logaddexp(*log_joint) / max(weights.sum(), 1)
        if log_likelihood < best_log_likelihood + _TOLERANCE:
            return model
        posterior = probability(log_joint[1] - log_joint[0])
        best_log_likelihood = log_likelihood


def _estimate_parameters(
    voters: Sequence[str], votes: np.ndarray, soft_counts: np.ndarray
) -> LabelModel:
    """Run the M-step on per-class soft counts, smoothing each class with one average row."""
    shape = (len(voters), len(_VOTES))
    one_hot = np.eye(len(_VOTES))[votes].reshape(len(votes), np.prod(shape))
    mean_row = (soft_counts.sum(axis=0) @ one_hot + 1 / len(_VOTES)) / (
        soft_counts.sum() + 1
    )
    class_sizes = soft_counts.sum(axis=1) + 1
    marginals = ((soft_counts @ one_hot + mean_row) / class_sizes[:, None]).reshape(
        2, *shape
    )
    pair_counts = np.array(
        [
            (one_hot.T * weights) @ one_hot + np.outer(mean_row, mean_row)
            for weights in soft_counts
        ]
    )
    joints = (
        (pair_counts / class_sizes[:, None, None])
        .reshape(2, *shape, *shape)
        .transpose(1, 3, 0, 2, 4)
    )
    prior = class_sizes / class_sizes.sum()
    tree = _maximum_spanning_tree(_mutual_information(joints) @ prior)
    return LabelModel(voters, prior, marginals, {pair: joints[pair] for pair in tree})


def _pointwise_mutual_information(joint: np.ndarray) -> np.ndarray:
    """Return log(P(a, b) / (P(a) * P(b))) for each pair of votes."""
    return np.log(
        joint / joint.sum(axis=-1, keepdims=True) / joint.sum(axis=-2, keepdims=True)
    )


def _mutual_information(joint: np.ndarray) -> np.ndarray:
    return (joint * _pointwise_mutual_information(joint)).sum(axis=(-2, -1))


def _maximum_spanning_tree(weights: np.ndarray) -> list[tuple[int, int]]:
    visited, edges = [0], []
    while unvisited := [node for node in range(len(weights)) if node not in visited]:
        edges.append(
            max(((a, b) for a in visited for b in unvisited), key=weights.__getitem__)
        )
        visited.append(edges[-1][1])
    return edges
