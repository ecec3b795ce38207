"""Typed join keys.

A composite key has a source component and a crawl component, each an integer or a string. The
integer 7 never equals the string "7", and integers may exceed 64 bits, so components are encoded
as type-tagged strings: `n:7` for the integer and `s:7` for the string. Keys can then be compared
with plain string equality.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    concat,
    concat_ws,
    length,
    lit,
    regexp_replace,
    struct,
    substr,
    substring_index,
    translate,
    when,
)

KEY = ["source_key", "crawl_key"]
PAGE = ["source_name", "crawl_id"]

# Key column order for large joins. Sorting is faster with the high-cardinality column first.
JOIN_KEY = ["crawl_key", "source_key"]

INTEGER_TAG = "n:"
TEXT_TAG = "s:"

# Placeholder prefixes for the ID of an unregistered name and the name of an unregistered ID.
UNKNOWN_NAME_PREFIX = "unknownsourcename_"
UNKNOWN_ID_PREFIX = "unknownsourceid_"

_PLAIN_INTEGER = r"\A(?:0|-?[1-9][0-9]*)\z"
_PADDED_INTEGER = r"\A\s*[+-]?[0-9]+\s*\z"
_SIGN_AND_DIGITS = r"\A\s*(?:(-)(?=0*[1-9])|[+-])?0*([0-9]+)\s*\z"

# Integers are ranked by signed length, so this rank sorts strings after all integers.
_TEXT_RANK = 2**31 - 1


def integer_key(digits: Column) -> Column:
    """Build a key component from an integer already in canonical decimal form."""
    return concat(lit(INTEGER_TAG), digits)


def text_key(text: Column) -> Column:
    """Build a string key component, even if the value looks numeric."""
    return concat(lit(TEXT_TAG), text)


def key_from_line(text: Column) -> Column:
    """Build a key component from a raw ID. `007`, `+7` and ` 7 ` all normalize to the integer 7."""
    return (
        when(text.rlike(_PLAIN_INTEGER), integer_key(text))
        .when(
            text.rlike(_PADDED_INTEGER),
            regexp_replace(text, _SIGN_AND_DIGITS, f"{INTEGER_TAG}$1$2"),
        )
        .otherwise(text_key(text))
    )


def key_from_json(json_type: Column, text: Column) -> Column:
    """Build a key component from a JSON string or integer. Return null for other values."""
    return when(json_type == "string", text_key(text)).when(
        text.rlike(_PLAIN_INTEGER), integer_key(text)
    )


def key_text(key: Column) -> Column:
    """Strip the type tag from a key component."""
    return substr(key, lit(len(INTEGER_TAG) + 1))


def is_integer_key(key: Column) -> Column:
    """Return whether a key component is tagged as an integer."""
    return key.startswith(INTEGER_TAG)


def key_order(key: Column) -> Column:
    """Build a sort key that orders integers of any length by value, then strings by code point."""
    is_negative = key.startswith(f"{INTEGER_TAG}-")
    rank = when(is_negative, -length(key)).when(is_integer_key(key), length(key))
    sort_text = when(is_negative, translate(key, "0123456789", "9876543210")).otherwise(
        key
    )
    return struct(
        coalesce(rank, lit(_TEXT_RANK)).alias("rank"), sort_text.alias("text")
    )


def lenient_key(key: Column) -> Column:
    """Coerce a string key component to an integer component if it parses as an integer."""
    return when(is_integer_key(key), key).otherwise(key_from_line(key_text(key)))


def key_label() -> Column:
    """Serialize the composite key, length-prefixed to avoid collisions. Null if it is missing."""
    return concat(length("source_key").cast("string"), *KEY)


def page_label() -> Column:
    """Format the page identifier as `source_name:crawl_id`. Neither part can contain a colon."""
    return concat_ws(":", *PAGE)


def parse_page_label(label: Column) -> list[Column]:
    """Split a page label into `source_name` and `crawl_id` columns."""
    return [
        substring_index(label, ":", 1).alias("source_name"),
        substring_index(label, ":", -1).alias("crawl_id"),
    ]
