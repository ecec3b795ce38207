"""Tests for toxicity term matching and classification. All abusive text is synthetic."""

import re
from random import Random

import numpy as np
import pytest
from pyspark.sql.functions import array, lit
from linkloom.llm.queries import toxicity_scores
from linkloom.llm.toxic_voters import (
    count_hits,
    normalize_words,
    parse_terms,
    word_count,
)
from tests.llm.support import (
    held_out_accuracy,
    prose,
)

LABELS_SCHEMA = "doc_id BIGINT, label INT"

KNOWN_INSULTS = ["idiot", "Moron", "scum", "loser", "STUPID", "worthless"]
FOREIGN_INSULTS = [f"zyxq{suffix}" for suffix in ("a", "en", "é", "os", "ung")]


def abusive_text(seed, insults):
    rng = Random(seed)
    words = prose(seed, 60 + seed % 200).split()
    for _ in range(2 + len(words) // 40):
        words.insert(rng.randrange(len(words)), rng.choice(insults))
    return " ".join(words)


def test_terms_match_prefixes_or_whole_words(spark):
    normalized = normalize_words(lit("IDIOTS, an antiidiot; dumb dumb dumbbell!"))
    counts = [
        count_hits(normalized, lexicon) for lexicon in (parse_terms("idiot* dumb"), ())
    ]
    assert spark.range(1).select(array(word_count(normalized), *counts)).first()[0] == [
        6,
        3,
        0,
    ]


def test_classifier_meets_held_out_accuracy_threshold(spark, medium_archive):
    rows = toxicity_scores(spark, medium_archive).collect()
    assert held_out_accuracy(rows, medium_archive, "toxic") >= 0.97
