"""Test the grouped prefix join against a brute-force all-pairs comparison."""

from fractions import Fraction
from itertools import combinations
from random import Random

import pytest
from linkloom.llm.queries import NEAR_DUPLICATE_CLASSES_SQL, near_duplicate_classes
from tests.brute_force import connected_components
from tests.llm.support import prose
from tests.support import to_multiset, run_sql


def shingles(text, width):
    words = (text or "").encode().lower().split()
    starts = range(max(len(words) - width + 1, bool(words)))
    return frozenset(tuple(words[start : start + width]) for start in starts)


def links_by_brute_force(sets, threshold):
    pairs = (
        (a, b) for a, b in combinations(range(len(sets)), 2) if sets[a] and sets[b]
    )
    similarities = {
        (a, b): Fraction(len(sets[a] & sets[b]), len(sets[a] | sets[b]))
        for a, b in pairs
    }
    return {
        pair: jaccard
        for pair, jaccard in similarities.items()
        if jaccard >= Fraction(str(threshold))
    }


def apply_random_edits(words, rng, num_edits):
    words = list(words)
    for _ in range(num_edits):
        pos = rng.randrange(len(words))
        words[pos : pos + rng.randint(0, 1)] = [
            f"w{rng.randrange(10**6)}"
        ] * rng.randint(0, 1)
    return words


def near_duplicate_texts():
    """Generate variants, edit chains and suffixes near the threshold, plus short "a"/"b" texts."""
    rng, texts = Random(4), []
    for seed in range(6):
        mutated = base = prose(seed, 30 + 25 * seed).split()
        for step in range(16):
            mutated = apply_random_edits(mutated, rng, 1)
            texts += [apply_random_edits(base, rng, step % 4), mutated, base[step:]]
    texts += [rng.choices("abAB", k=rng.randrange(14)) for _ in range(80)]
    joined_texts = [rng.choice([" ", "\t", " \r\n"]).join(words) for words in texts]
    return [*joined_texts, "É", "é", "a\u00a0b"]


def test_near_duplicate_classes_match_reference_sql(spark, medium_archive):
    expected = run_sql(medium_archive, NEAR_DUPLICATE_CLASSES_SQL)
    actual = near_duplicate_classes(spark, medium_archive).toArrow()
    assert actual.column_names == expected.column_names and to_multiset(
        actual
    ) == to_multiset(expected)
