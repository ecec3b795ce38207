"""Recognise licences by the digest of their canonical form, with built-in expressions only.

Copies of a licence differ in case, layout, punctuation, list numbers, copyright lines and a few
spellings. The canonical form drops all of that, so that a copy is found by an equi-join on its
digest and a changed word is never overlooked. The entire text is looked up, and so is each
paragraph and each line, which finds the notices within other documents. A licence of several
paragraphs is recognised only as an entire text.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_remove,
    col,
    collect_set,
    concat,
    lit,
    lower,
    posexplode,
    regexp_replace,
    replace,
    sha2,
    size,
    sort_array,
    split,
    when,
    xxhash64,
)

from linkloom.llm.columns import bind, text_or_empty
from linkloom.llm.license_catalogue import built_in_digests, built_in_licenses

# Spellings that mean the same in a licence, as they read without spaces and punctuation.
EQUIVALENT_SPELLINGS = {
    "licenc": "licens",
    "acknowledgement": "acknowledgment",
    "analys": "analyz",
    "authoris": "authoriz",
    "behaviour": "behavior",
    "centre": "center",
    "copyrightowner": "copyrightholder",
    "favour": "favor",
    "https": "http",
    "judgement": "judgment",
    "organis": "organiz",
    "recognis": "recogniz",
    "whilst": "while",
    "wilful": "willful",
}

# A copyright line, or the number of a list item, after any comment marks. A line that merely
# starts with the word, as in "copyright notice", belongs to the licence.
_LINE_NOISE = (
    r"\n[^\p{L}\p{N}\n(©]*+(?:"
    r"(?:copyright[ :]*(?:\(c\)|©|[0-9]{4}|[<\[{])|©|\(c\) *[0-9]{4})[^\n]*"
    r"|\(?(?:[0-9]{1,2}|[a-z])[.)][ \t])"
)


def canonical_digest(text: Column) -> Column:
    """The SHA-256 digest, in hexadecimal, of the canonical form of an entire text."""
    return _digest(_normalize_lines(text))


def scan_licenses(documents: DataFrame, licenses: DataFrame | None = None) -> DataFrame:
    """Look each whole `text` up among `licenses` (`license_id`, `text`), or the built-in ones.

    Gives `doc_id`, the `text_digest`, the `license_id` that the entire text is, or null, and
    `licenses`, the sorted ids of all that the text, a paragraph or a line is. Of licences with one
    canonical form, the least id stands for all.

    A null or empty text has the digest of the empty text and no licence. Rows that agree in id and
    text give one row, a null id is an id like any other, and further columns are ignored. Only
    digests are joined, and only one per document and those that matched are gathered.
    """
    texts = built_in_licenses(documents.sparkSession) if licenses is None else licenses
    catalogue = texts.select(
        "license_id", canonical_digest(col("text")).alias("digest")
    )
    if licenses is None:
        catalogue = catalogue.union(built_in_digests(documents.sparkSession))
    known = (
        catalogue.groupBy("digest")
        .agg(F.min("license_id").alias("license_id"))
        .where(col("digest") != sha2(lit(""), 256))
    )
    numbered = posexplode(
        bind(_normalize_lines(text_or_empty()), _split_match_candidates)
    ).alias("place", "unit")
    units = (
        documents.select("doc_id", "text", xxhash64(text_or_empty()).alias("version"))
        .select("doc_id", "version", numbered)
        .select("doc_id", "version", "place", _digest(col("unit")).alias("digest"))
    )
    is_entire = col("place") == 0
    return (
        units.join(known, "digest", "left")
        .where(is_entire | col("license_id").isNotNull())
        .groupBy("doc_id", "version")
        .agg(
            F.max(when(is_entire, col("digest"))).alias("text_digest"),
            F.max(when(is_entire, col("license_id"))).alias("license_id"),
            sort_array(collect_set("license_id")).alias("licenses"),
        )
        .drop("version")
    )


def _normalize_lines(text: Column) -> Column:
    """Only the letters, digits and line feeds that count, in lower case."""
    lines = replace(concat(lit("\n"), lower(text)), lit("&"), lit("and"))
    return regexp_replace(
        regexp_replace(lines, _LINE_NOISE, "\n"), r"[^\p{L}\p{N}\n]+", ""
    )


def _split_match_candidates(lines: Column) -> Column:
    """The entire text, then its paragraphs and its lines where it has several."""

    def parts(separator: str) -> Column:
        pieces = array_remove(split(lines, separator), "")
        return bind(pieces, lambda all_: F.filter(all_, lambda _: size(all_) > 1))

    return concat(array(lines), parts("\n\n+"), parts("\n"))


def _digest(lines: Column) -> Column:
    def respell(text: Column, change: tuple[str, str]) -> Column:
        return replace(text, *map(lit, change))

    # These words end a copyright statement above a licence. On their own they are a notice.
    joined = regexp_replace(replace(lines, lit("\n")), "^allrightsreserved(?=.)", "")
    return sha2(reduce(respell, EQUIVALENT_SPELLINGS.items(), joined), 256)
