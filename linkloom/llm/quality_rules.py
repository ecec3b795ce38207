"""Classify document quality without labels, using weak supervision from voting rules.

Each rule votes good, votes bad or abstains. Expectation-maximisation (EM) estimates each rule's
accuracy on good and bad documents from rule agreement across the corpus (Dawid and Skene, 1979).
Documents are then filtered on their posterior probability, so a single unreliable rule cannot
reject a document as it would if every rule had to pass. Executors run only built-in expressions.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, get, lit, md5, unhex, when

from linkloom.llm.columns import logistic, text_or_empty, total, unique_column_name
from linkloom.llm.text_statistics import text_counts, text_measures
from linkloom.llm.training import probability
from linkloom.sources.scratch import materialize

GOOD, ABSTAIN, BAD = 1, 0, -1

# Hard limits: documents with too few words, or too high a percentage of words in repeated
# passages, are rejected regardless of the votes.
MIN_WORDS = 10
MAX_REPEATED_PERCENT = 20

# Prior for each rule: the pseudo-count of votes per class, and the assumed accuracy on good and
# bad documents respectively.
_PRIOR_VOTES = 20
_PRIOR_ACCURACY = (0.99, 0.5)

_TOLERANCE = 1e-6


@dataclass(frozen=True)
class VotingRule:
    """Votes good if a feature is in the `usual` range and bad if outside the `tolerable` range.

    Abstains for values in between, and for texts with fewer than `least_words` words.
    """

    measure: str
    usual: tuple[float, float]
    tolerable: tuple[float, float]
    least_words: int = 1

    def vote(self, features: dict[str, Column]) -> Column:
        """Return a column with this rule's vote: `GOOD`, `BAD` or `ABSTAIN`."""
        value = features[self.measure]
        return (
            when(features["words"] < self.least_words, ABSTAIN)
            .when(value.between(*self.usual), GOOD)
            .when(value.between(*self.tolerable), ABSTAIN)
            .otherwise(BAD)
        )


RULES = (
    VotingRule("symbols_per_word", usual=(0, 0.02), tolerable=(0, 0.1)),
    VotingRule("exclamations_per_word", usual=(0, 0.05), tolerable=(0, 0.3)),
    VotingRule("capital_share", usual=(0, 0.15), tolerable=(0, 0.4)),
    VotingRule("non_letter_share", usual=(0, 0.1), tolerable=(0, 0.25), least_words=40),
    VotingRule("bare_word_share", usual=(0, 0.1), tolerable=(0, 0.3), least_words=25),
    VotingRule("word_length", usual=(3, 8), tolerable=(2, 12), least_words=25),
    VotingRule("echo_word_share", usual=(0, 0.1), tolerable=(0, 0.3)),
    VotingRule("word_variety", usual=(0.7, 1), tolerable=(0.55, 1), least_words=10),
    VotingRule("repeat_word_share", usual=(0, 0.1), tolerable=(0, 0.2), least_words=10),
    VotingRule("duplicate_line_share", usual=(0, 0.2), tolerable=(0, 0.5)),
)


@dataclass(frozen=True)
class VoteModel:
    """The prior probability of good quality and the per-class accuracy of each rule."""

    rules: Sequence[VotingRule]
    good_share: float
    accuracy_on_good: Sequence[float]
    accuracy_on_bad: Sequence[float]

    def evidence(self) -> tuple[float, np.ndarray, np.ndarray]:
        """Return the prior log odds and per-rule log-likelihood ratios for good and bad votes."""
        sensitivity = np.array(self.accuracy_on_good)
        specificity = np.array(self.accuracy_on_bad)
        prior = math.log(self.good_share / (1 - self.good_share))
        return (
            prior,
            np.log(sensitivity / (1 - specificity)),
            np.log((1 - sensitivity) / specificity),
        )

    def posterior(self, counts: Column) -> Column:
        """Return the posterior probability of good quality for a `text_counts` column."""
        features = text_measures(counts)
        prior, good_llrs, bad_llrs = self.evidence()
        terms = [
            get(lit([bad_llr, 0.0, good_llr]), rule.vote(features) - BAD)
            for rule, good_llr, bad_llr in zip(
                self.rules, good_llrs.tolist(), bad_llrs.tolist()
            )
        ]
        return logistic(total([lit(prior), *terms]))


def with_counts(documents: DataFrame) -> DataFrame:
    """Add or replace `counts` with the `text_counts` of each full `text`, treating null as empty."""
    return documents.withColumn("counts", text_counts(text_or_empty()))


def classify_by_votes(
    counts_df: DataFrame, rules: Sequence[VotingRule] = RULES, threshold: float = 0.5
) -> DataFrame:
    """Fit a vote model on the output of `with_counts` and classify each row.

    Adds `quality_probability`, `base_failed` (too short or too repetitive, regardless of votes) and
    `kept` (not `base_failed`, with a probability of at least `threshold`). The input is
    materialized once for both fitting and scoring, so drop unneeded columns first.

    All rows are preserved, and each duplicate contributes to the fit. Texts with no words are
    marked `base_failed`. Existing columns with these three names are overwritten; other columns
    pass through. Empty input returns an empty result.
    """
    counts_df = materialize(counts_df)
    return counts_df.withColumns(
        _build_verdict_columns(counts_df, "counts", rules, threshold)
    )


def filter_by_votes(
    documents: DataFrame, rules: Sequence[VotingRule] = RULES, threshold: float = 0.5
) -> DataFrame:
    """Return the documents that `classify_by_votes` keeps, with their columns unchanged.

    Only counts and digests are materialized. An anti join on the digest removes rejected texts.
    """
    digest = unhex(md5(text_or_empty()))
    digest_col = unique_column_name(documents, "rejected")
    counts_df = with_counts(documents).select(digest.alias(digest_col), "counts")
    classified_df = classify_by_votes(counts_df, rules, threshold)
    rejected_df = materialize(
        classified_df.where("NOT kept").select(digest_col).distinct()
    )
    return documents.join(rejected_df, digest == col(digest_col), "left_anti")


def fit_vote_model(
    counts_df: DataFrame, rules: Sequence[VotingRule] = RULES
) -> VoteModel:
    """Estimate rule accuracies from all rows, running EM until the posteriors converge.

    EM needs only the frequency of each vote pattern, so Spark aggregates these and at most
    `3 ** len(rules)` rows are collected to the driver.
    """
    features = text_measures(col("counts"))
    vote_cols = (rule.vote(features).alias(f"vote_{i}") for i, rule in enumerate(rules))
    patterns = sorted(counts_df.groupBy(*vote_cols).count().collect())
    patterns = np.array(patterns, dtype=float).reshape(len(patterns), len(rules) + 1)
    good_votes = patterns[:, :-1] == GOOD
    bad_votes = patterns[:, :-1] == BAD
    doc_counts = patterns[:, -1]

    def estimate_accuracy(
        weights: np.ndarray, is_correct: np.ndarray, prior_accuracy: float
    ) -> np.ndarray:
        total_votes = weights @ (good_votes | bad_votes)
        return (weights @ is_correct + _PRIOR_VOTES * prior_accuracy) / (
            total_votes + _PRIOR_VOTES
        )

    # Initialise patterns with no bad votes as good, which also resolves the label symmetry.
    p_good = 1.0 - bad_votes.any(axis=1)
    while True:
        sensitivity = estimate_accuracy(
            doc_counts * p_good, good_votes, _PRIOR_ACCURACY[0]
        )
        specificity = estimate_accuracy(
            doc_counts * (1 - p_good), bad_votes, _PRIOR_ACCURACY[1]
        )
        # Clamp at chance level: a rule may be uninformative, but its votes are never inverted.
        specificity = np.maximum(specificity, 1 - sensitivity)
        good_share = float((doc_counts @ p_good + 1) / (doc_counts.sum() + 2))
        model = VoteModel(rules, good_share, sensitivity.tolist(), specificity.tolist())
        prior, good_llrs, bad_llrs = model.evidence()
        p_good, prev_p_good = (
            probability(prior + good_votes @ good_llrs + bad_votes @ bad_llrs),
            p_good,
        )
        if np.all(abs(p_good - prev_p_good) < _TOLERANCE):
            return model


def _build_verdict_columns(
    counts_df: DataFrame, counts_col: str, rules: Sequence[VotingRule], threshold: float
) -> dict[str, Column]:
    counts = col(counts_col)
    p_good = fit_vote_model(counts_df.select(counts.alias("counts")), rules).posterior(
        counts
    )
    n_words = counts["n_words"]
    n_repeat_words = counts["n_repeat_words"]
    base_failed = (n_words < MIN_WORDS) | (
        100 * n_repeat_words > MAX_REPEATED_PERCENT * n_words
    )
    is_kept = ~base_failed & (p_good >= threshold)
    return {"quality_probability": p_good, "base_failed": base_failed, "kept": is_kept}
