"""Score document quality with a sparse rule ensemble.

Shallow gradient-boosted trees are trained on text statistics. Each path from the root to a node
defines a conjunctive rule, and lasso regularisation selects a small subset of these rules. The
model compiles to a Spark column expression, so scoring needs no Python UDF or shuffle (Friedman
and Popescu, "Predictive learning via rule ensembles", 2008).
"""

from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from functools import reduce
from operator import and_
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import broadcast, col, lit, when, xxhash64

from linkloom.llm.columns import logistic, text_or_empty, total, unique_column_name
from linkloom.llm.text_statistics import text_counts, text_measures
from linkloom.llm.training import (
    collect_matrix,
    sample_labels,
    fit_lasso_logistic,
    probability,
)

# Favour recall: dropping a good document costs more than keeping a borderline one, which
# downstream filters can still remove.
KEEP_THRESHOLD = 0.3

_LEARNING_RATE = 0.15
_MIN_LEAF_ROWS = 3


class Condition(NamedTuple):
    """A predicate on one feature: `measure > threshold` or `measure <= threshold`."""

    measure: str
    above: bool
    threshold: float

    def __str__(self) -> str:
        return f"{self.measure} {'>' if self.above else '<='} {self.threshold:.4g}"


Rule = tuple[Condition, ...]


@dataclass(frozen=True)
class RuleEnsemble:
    """Models the log odds of good quality as an intercept plus the weights of matching rules."""

    intercept: float
    weights: Mapping[Rule, float]

    def score(self, counts: Column) -> Column:
        """Return the probability of good quality for a `text_counts` column."""
        features = text_measures(counts)
        terms = [
            when(_evaluate_rule(r, features), w).otherwise(0.0)
            for r, w in self.weights.items()
        ]
        return logistic(total([lit(self.intercept), *terms]))

    def __str__(self) -> str:
        ranked = sorted(self.weights.items(), key=lambda item: -abs(item[1]))
        lines = (
            f"{weight:+.2f} if {' and '.join(map(str, rule))}"
            for rule, weight in ranked
        )
        return "\n".join([f"{self.intercept:+.2f}", *lines])


def fit_rule_ensemble(
    documents: DataFrame,
    labels: DataFrame,
    max_rows: int = 20_000,
    num_trees: int = 30,
    max_depth: int = 3,
    l1_penalty: float = 1e-4,
    seed: int = 0,
) -> RuleEnsemble:
    """Fit a rule ensemble on the `text` of up to `max_rows` labelled documents.

    A `label` of 1 means good quality. Examples are deduplicated, and null or conflicting labels are
    ignored. With no labelled documents the model always scores 0.5, and with a single class it
    always predicts that class.
    """
    labelled_df = documents.select("doc_id", text_or_empty().alias("text")).join(
        broadcast(sample_labels(labels, max_rows)), "doc_id"
    )
    train_df = labelled_df.select(
        "label", text_counts(col("text")).alias("counts")
    ).distinct()
    # Reapply the limit, since duplicate ids could push the joined sample above `max_rows`.
    train_df = train_df.orderBy(xxhash64("counts", "label")).limit(max_rows)
    feature_cols = text_measures(col("counts"))
    matrix = collect_matrix(
        train_df.select("label", *(c.alias(name) for name, c in feature_cols.items()))
    )
    if not len(matrix):
        return RuleEnsemble(0.0, {})

    targets = matrix[:, 0]
    features = dict(zip(feature_cols, matrix[:, 1:].T))
    candidates = _generate_tree_rules(
        features, targets, num_trees, max_depth, np.random.default_rng(seed)
    )
    # Deduplicate rules that match the same examples, keeping the shortest.
    rules_by_mask: dict[bytes, Rule] = {}
    for rule in sorted(candidates, key=len):
        rules_by_mask.setdefault(
            np.packbits(_evaluate_rule(rule, features)).tobytes(), rule
        )
    rules = list(rules_by_mask.values())
    matches = np.array([_evaluate_rule(rule, features) for rule in rules]).reshape(
        len(rules), len(targets)
    )
    intercept, weights = fit_lasso_logistic(matches.T, targets, l1_penalty)
    return RuleEnsemble(
        intercept, {rule: float(w) for rule, w in zip(rules, weights) if w}
    )


def score_quality(
    documents: DataFrame, model: RuleEnsemble, threshold: float = KEEP_THRESHOLD
) -> DataFrame:
    """Add a quality `score` for each full `text`, and `predicted` (1 if `score >= threshold`).

    All rows are preserved, including duplicates, and null text is scored as an empty string.
    Existing `score` and `predicted` columns are overwritten; other columns pass through.
    """
    counts_col = unique_column_name(documents, "counts")
    return (
        documents.withColumn(counts_col, text_counts(text_or_empty()))
        .withColumn("score", model.score(col(counts_col)))
        .withColumn("predicted", (col("score") >= threshold).cast("int"))
        .drop(counts_col)
    )


def filter_by_quality_score(
    documents: DataFrame, model: RuleEnsemble, threshold: float = KEEP_THRESHOLD
) -> DataFrame:
    """Return the rows for which `score_quality` predicts 1, with their columns unchanged."""
    counts_col = unique_column_name(documents, "counts")
    counts_df = documents.withColumn(counts_col, text_counts(text_or_empty()))
    return counts_df.where(model.score(col(counts_col)) >= threshold).drop(counts_col)


def _evaluate_rule(
    rule: Rule, features: Mapping[str, Column | np.ndarray]
) -> Column | np.ndarray:
    predicates = (
        features[name] > cutoff if above else features[name] <= cutoff
        for name, above, cutoff in rule
    )
    return reduce(and_, predicates)


def _generate_tree_rules(
    features: dict[str, np.ndarray],
    targets: np.ndarray,
    num_trees: int,
    max_depth: int,
    rng: np.random.Generator,
) -> Iterator[Rule]:
    """Fit gradient-boosted trees and yield the path to each non-root node as a rule.

    Each tree uses a random half of the features.
    """
    log_odds = np.zeros(len(targets))
    for _ in range(num_trees):
        probs = probability(log_odds)
        residuals = targets - probs
        feature_subset = rng.choice(
            list(features), len(features) // 2, replace=False
        ).tolist()
        stack: list[tuple[Rule, np.ndarray]] = [((), np.arange(len(targets)))]
        while stack:
            path, rows = stack.pop()
            gain = 0.0
            if len(path) < max_depth and np.ptp(targets[rows]):
                splits = (
                    (*_find_best_split(features[f][rows], residuals[rows]), f)
                    for f in feature_subset
                )
                gain, cutoff, name = max(splits)
            if gain <= 0:
                hessian = np.sum(probs[rows] * (1 - probs[rows]))
                log_odds[rows] += _LEARNING_RATE * residuals[rows].sum() / (hessian + 1)
                continue
            for above in (False, True):
                rule = (*path, Condition(name, above, cutoff))
                stack.append((rule, rows[(features[name][rows] > cutoff) == above]))
                yield rule


def _find_best_split(values: np.ndarray, residuals: np.ndarray) -> tuple[float, float]:
    """Return the gain and cutoff of the split that most reduces the squared error.

    The cutoff is the midpoint between two adjacent sorted values.
    """
    order = np.argsort(values, kind="stable")
    values = values[order]
    left_sums = np.cumsum(residuals[order] - residuals.mean())[:-1]
    n_left = np.arange(1, len(values))
    n_right = len(values) - n_left
    is_valid = (np.diff(values) > 0) & (np.minimum(n_left, n_right) >= _MIN_LEAF_ROWS)
    gains = is_valid * left_sums**2 * (1 / n_left + 1 / n_right)
    best_idx = gains.argmax()
    return float(gains[best_idx]), float(values[best_idx : best_idx + 2].mean())
