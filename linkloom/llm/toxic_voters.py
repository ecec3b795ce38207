"""Lexicon and regex labelling functions for toxicity, as Spark column expressions.

They operate on *normalized* text: lower-case words delimited by single spaces. A *term* is matched
as a word prefix, so a term with a trailing space matches a whole word only.
"""

from collections.abc import Iterable, Mapping, Sequence
from itertools import groupby

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    concat,
    greatest,
    lit,
    lower,
    octet_length,
    regexp_count,
    regexp_extract_all,
    regexp_replace,
    replace,
    size,
    split,
    trim,
    when,
)

from linkloom.llm.label_model import ABSTAIN, NEGATIVE, POSITIVE

Lexicons = Mapping[str, Sequence[str]]

# Dense abuse requires at least MIN_HITS hits, and at least one hit per WORDS_PER_HIT words.
MIN_HITS = 2
WORDS_PER_HIT = 100


def parse_terms(word_list: str) -> tuple[str, ...]:
    """Parse whitespace-separated words into terms. A trailing `*` marks a prefix match."""
    return tuple(
        word[:-1] if word.endswith("*") else f"{word} " for word in word_list.split()
    )


# Common abusive words, grouped by category.
LEXICONS: Lexicons = {
    "stupidity": parse_terms(
        "idiot* moron* stupid* imbecil* dumb dumbass* cretin* dimwit* halfwit*"
    ),
    "contempt": parse_terms(
        "loser losers pathetic worthless clown clowns coward* jerk jerks lowlife*"
    ),
    "disgust": parse_terms(
        "scum scumbag* trash disgusting filth filthy vermin subhuman* repulsive"
    ),
    "obscenity": parse_terms(
        "fuck* motherfuck* shit shitty bullshit bitch* asshole* bastard* wanker*"
    ),
    "foreign": parse_terms(
        "arschloch* dummkopf abschaum connard* salaud* abruti* pendej* gilipollas"
    ),
}

# Patterns for phrases that attack or threaten the reader, matched against normalized text.
PHRASES = {
    "address": " you (?:are |re )?(?:such |so )?(?:an? )?(?:idiot|moron|loser|stupid|pathetic)",
    "threat": " (?:kill|hurt|strangle|stab) (?:you|yourself) ",
    "dismissal": " (?:shut up|drop dead|go to hell|nobody likes you|i hate you) ",
    "masking": " (?:f ck|f u c k|sh1t|b1tch|b tch|1diot|id1ot|m0ron|stup1d|l0ser)",
}


def normalize_words(text: Column) -> Column:
    """Reduce text to lower-case alphanumeric words, with one space before and after each."""
    padded = concat(lit(" "), lower(text), lit(" "))
    return regexp_replace(padded, r"[^\p{L}\p{M}\p{N}]+", " ")


def word_count(normalized: Column) -> Column:
    """Count the words in normalized text."""
    return octet_length(normalized) - octet_length(replace(normalized, lit(" "))) - 1


def all_terms(lexicons: Iterable[Sequence[str]]) -> tuple[str, ...]:
    """Return the sorted, distinct terms of the given lexicons."""
    return tuple(sorted({term for lexicon in lexicons for term in lexicon}))


def term_pattern(lexicon: Sequence[str]) -> str:
    """Build a regex that matches any term in the lexicon, for use at the start of a word.

    The pattern is structured as a trie, so matching cost barely grows with the number of terms.
    """
    if "" in lexicon:
        return ""
    branches = (
        rf"\x{{{ord(letter):x}}}" + term_pattern([term[1:] for term in group])
        for letter, group in groupby(sorted(lexicon), key=lambda term: term[0])
    )
    return f"(?:{'|'.join(branches)})" if lexicon else "(?!)"


def matching_words(normalized: Column, lexicon: Sequence[str]) -> Column:
    """Filter normalized text to the words that match the lexicon, so later counts are cheap."""
    matches = regexp_extract_all(
        normalized, lit(f" (?={term_pattern(lexicon)})[^ ]+"), 0
    )
    return concat(array_join(matches, ""), lit(" "))


def count_hits(normalized: Column, lexicon: Sequence[str]) -> Column:
    """Count the words that match the lexicon."""
    return regexp_count(normalized, lit(f" (?={term_pattern(lexicon)})"))


def hit_threshold(num_words: Column) -> Column:
    """Return the minimum hit count for dense abuse in a text of `num_words` words."""
    return greatest(num_words / WORDS_PER_HIT, lit(float(MIN_HITS)))


def votes(
    normalized: Column, matches: Column, min_hits: Column, lexicons: Lexicons
) -> dict[str, Column]:
    """Return a vote per labelling function. `matches` is `matching_words` over all lexicons."""

    def toxic_if(condition: Column) -> Column:
        return when(condition, POSITIVE).otherwise(ABSTAIN)

    hits = word_count(matches)
    return {
        **{
            name: toxic_if(count_hits(matches, terms) >= min_hits / 2)
            for name, terms in lexicons.items()
        },
        **{
            name: toxic_if(normalized.rlike(pattern))
            for name, pattern in PHRASES.items()
        },
        "varied_abuse": toxic_if(size(array_distinct(split(trim(matches), " "))) >= 3),
        "dense_abuse": when(hits == 0, NEGATIVE).otherwise(toxic_if(hits >= min_hits)),
    }
