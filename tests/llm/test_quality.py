"""Test text statistics against brute force, and both quality filters on unseen documents."""

import re
import zlib
from collections import Counter
from random import Random

import numpy as np
import pytest
from pyspark.sql.functions import col, lit, pmod, xxhash64

from linkloom.llm import queries
from linkloom.llm.quality_rules import (
    VotingRule,
    fit_vote_model,
    with_counts,
)
from linkloom.llm.training import bounded_sample, fit_lasso_logistic, probability
from tests.llm.support import (
    held_out_accuracy,
    read_table_rows,
)
from tests.support import to_multiset

LABELS_SCHEMA = "doc_id BIGINT, label INT"
BASE_COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


def counts_by_brute_force(text):
    words = re.findall("[^ \t-\r]+", text)
    lines = [line for line in text.split("\n") if re.search("[^ \t-\r]", line)]
    ngrams = [tuple(words[start : start + 5]) for start in range(len(words) - 4)]
    ngram_counts = Counter(ngrams)
    repeated = {
        i + offset
        for i, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for offset in range(5)
    }
    n_symbols = sum(char in "#*$%&|<>" for char in text)
    return (
        len(words),
        len("".join(words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated),
    )


def test_lasso_satisfies_optimality_conditions():
    rng = np.random.default_rng(0)
    features = rng.random((2_000, 12)) < 0.5
    targets = (
        rng.random(2_000) < probability(3.0 * features[:, 0] - 2 * features[:, 1])
    ) * 1.0
    intercept, weights = fit_lasso_logistic(features, targets, penalty=0.02)
    gradient = (
        (probability(intercept + features @ weights) - targets)
        @ features
        / len(targets)
    )
    assert np.flatnonzero(weights).tolist() == [0, 1]
    assert (
        gradient[:2] == pytest.approx([-0.02, 0.02], abs=1e-3)
        and abs(gradient[2:]).max() < 0.02
    )


def test_sample_is_bounded_and_independent_of_partitioning(spark):
    sample_a, sample_b = (
        to_multiset(bounded_sample(spark.range(0, 9_000, 1, n), "id", 300))
        for n in (1, 7)
    )
    assert sample_a == sample_b and 250 < len(sample_a) <= 300


def test_classifier_meets_held_out_accuracy_target(spark, medium_archive):
    rows = queries.quality_scores(spark, medium_archive).collect()
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 5 == 0) for row in rows
    )
    assert held_out_accuracy(rows, medium_archive, "quality") >= 0.97


def test_vote_model_recovers_rule_accuracies_without_labels(spark):
    accuracies = {
        "n_symbols": 0.95,
        "n_exclamations": 0.85,
        "n_stops": 0.75,
        "n_echo_words": 0.6,
    }
    is_good = col("id") % 10 < 7
    counts = col("counts")
    for seed, (name, accuracy) in enumerate(accuracies.items()):
        is_correct = pmod(xxhash64("id", lit(seed)), lit(100)) < 100 * accuracy
        counts = counts.withField(name, (is_good != is_correct).cast("long"))
    counts_df = with_counts(spark.range(20_000).withColumn("text", lit("word")))
    metrics = (
        "symbols_per_word",
        "exclamations_per_word",
        "stops_per_word",
        "echo_word_share",
    )
    rules = [VotingRule(metric, (0, 0), (0, 0)) for metric in metrics]
    model = fit_vote_model(counts_df.withColumn("counts", counts), rules)
    assert model.good_share == pytest.approx(0.7, abs=0.03)
    for estimates in (model.accuracy_on_good, model.accuracy_on_bad):
        assert estimates == pytest.approx(list(accuracies.values()), abs=0.03)


def test_rule_verdicts_match_unseen_labels(spark, medium_archive):
    verdicts = queries.quality_rule_verdicts(spark, medium_archive)
    rows = {row.doc_id: row for row in verdicts.collect()}
    for document in read_table_rows(medium_archive, "documents"):
        row = rows[document["doc_id"]]
        assert row[1:6] == counts_by_brute_force(document["text"])
        assert row.base_failed == (
            row.n_words < 10 or 5 * row.n_repeat_words > row.n_words
        )
    for label in read_table_rows(medium_archive, "labels"):
        row = rows[label["doc_id"]]
        assert row.kept == (label["quality"] == 1 and not row.base_failed)
