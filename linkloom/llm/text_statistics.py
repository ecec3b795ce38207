"""Text counts and ratios for quality filtering, computed with built-in expressions and no shuffle.

Words are split on ASCII whitespace, and lines on line feeds.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_distinct,
    array_join,
    array_remove,
    get,
    greatest,
    least,
    length,
    lit,
    regexp_count,
    regexp_replace,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
)

from linkloom.llm.columns import bind, compute_once

REPEAT_WINDOW = 5
DIVERSITY_WINDOW = 25

_WHITESPACE = r"\x20\x09-\x0D"


def text_counts(text: Column) -> Column:
    """Return a struct of counts over a full, non-null text, for use in `withColumn` or `select`.

    - `n_words`: total words.
    - `word_chars`: code points in words.
    - `n_fresh_words`: distinct words summed over non-overlapping 25-word windows, so the ratio to
      `n_words` does not fall with text length.
    - `n_echo_words`: words equal to the previous word.
    - `n_bare_words`: words with no letters.
    - `n_repeat_words`: words covered by a duplicate 5-gram, including its first occurrence.
    - `n_lines`: non-blank lines.
    - `n_dup_lines`: non-blank lines that duplicate an earlier line.
    - `n_symbols`, `n_capitals`, `n_digits`, `n_exclamations`, `n_stops` and `n_non_letters`:
      characters of each class within words.
    """
    parts = struct(
        array_remove(split(text, f"[{_WHITESPACE}]"), "").alias("words"),
        F.filter(split(text, "\n"), lambda line: line.rlike(f"[^{_WHITESPACE}]")).alias(
            "lines"
        ),
        # Stripping lowercase letters and whitespace leaves about 1/30 of typical prose, which
        # keeps each character count cheap.
        regexp_replace(text, rf"[\p{{Ll}}{_WHITESPACE}]+", "").alias("marks"),
    )

    def build_counts(parsed: Column) -> Column:
        words, lines = parsed["words"], parsed["lines"]

        def count_chars(pattern: str) -> Column:
            return regexp_count(parsed["marks"], lit(pattern))

        non_alpha_word_pattern = (
            rf"(?<![^{_WHITESPACE}])[^\p{{L}}{_WHITESPACE}]++(?![^{_WHITESPACE}])"
        )
        count_cols = {
            "n_words": size(words),
            "n_fresh_words": _count_distinct_words_by_window(words),
            "word_chars": length(array_join(words, "")),
            "n_echo_words": size(
                F.filter(words, lambda word, i: word == get(words, i - 1))
            ),
            "n_bare_words": regexp_count(text, lit(non_alpha_word_pattern)),
            "n_repeat_words": bind(_sliding_windows(words), _count_words_in_repeats),
            "n_lines": size(lines),
            "n_dup_lines": size(lines) - size(array_distinct(lines)),
            "n_symbols": count_chars("[#*$%&|<>]"),
            "n_capitals": count_chars(r"\p{Lu}"),
            "n_digits": count_chars(r"\p{Nd}"),
            "n_exclamations": count_chars("!"),
            "n_stops": count_chars("[.,;:?]"),
            "n_non_letters": count_chars(r"[^\p{L}\p{M}]"),
        }
        return struct(
            *(col.cast("long").alias(name) for name, col in count_cols.items())
        )

    return compute_once(bind(parts, build_counts))


def text_measures(counts: Column) -> dict[str, Column]:
    """Derive word count and ratio features from `text_counts`. All are 0 if there are no words."""

    def ratio(numerator: str, denominator: str) -> Column:
        return counts[numerator] / greatest(counts[denominator], lit(1))

    return {
        "words": counts["n_words"].cast("double"),
        "word_length": ratio("word_chars", "n_words"),
        "words_per_line": ratio("n_words", "n_lines"),
        "word_variety": ratio("n_fresh_words", "n_words"),
        "echo_word_share": ratio("n_echo_words", "n_words"),
        "bare_word_share": ratio("n_bare_words", "n_words"),
        "repeat_word_share": ratio("n_repeat_words", "n_words"),
        "duplicate_line_share": ratio("n_dup_lines", "n_lines"),
        "symbols_per_word": ratio("n_symbols", "n_words"),
        "exclamations_per_word": ratio("n_exclamations", "n_words"),
        "stops_per_word": ratio("n_stops", "n_words"),
        "capital_share": ratio("n_capitals", "word_chars"),
        "digit_share": ratio("n_digits", "word_chars"),
        "non_letter_share": ratio("n_non_letters", "word_chars"),
    }


def _count_distinct_words_by_window(words: Column) -> Column:
    def add_distinct_count(acc: Column, start: Column) -> Column:
        return acc + size(array_distinct(F.slice(words, start, DIVERSITY_WINDOW)))

    starts = sequence(lit(1), size(words) + 1, lit(DIVERSITY_WINDOW))
    return aggregate(starts, lit(0), add_distinct_count)


def _sliding_windows(words: Column) -> Column:
    start_words = F.slice(words, 1, greatest(size(words) - (REPEAT_WINDOW - 1), lit(0)))
    return transform(
        start_words, lambda _, i: array_join(F.slice(words, i + 1, REPEAT_WINDOW), " ")
    )


def _count_words_in_repeats(windows: Column) -> Column:
    """Count the words covered by windows that occur more than once.

    Sorting makes duplicate windows adjacent. Each one's width is capped at the start of the next
    duplicate window in the text, so overlapping words are counted once.
    """

    def find_duplicate_starts(sorted_windows: Column) -> Column:
        def is_duplicate(entry: Column, i: Column) -> Column:
            prev_window, next_window = (
                get(sorted_windows, i + step)["window"] for step in (-1, 1)
            )
            return (entry["window"] == prev_window) | (entry["window"] == next_window)

        return sort_array(F.filter(sorted_windows, is_duplicate)["start"])

    def count_covered_words(starts: Column) -> Column:
        widths = transform(
            starts,
            lambda start, i: least(get(starts, i + 1) - start, lit(REPEAT_WINDOW)),
        )
        return aggregate(widths, lit(0), lambda acc, width: acc + width)

    indexed_windows = transform(
        windows, lambda w, i: struct(w.alias("window"), i.alias("start"))
    )
    all_distinct = size(array_distinct(windows)) == size(windows)
    duplicate_starts = bind(sort_array(indexed_windows), find_duplicate_starts)
    return when(all_distinct, 0).otherwise(bind(duplicate_starts, count_covered_words))
