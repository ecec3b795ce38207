"""Parse arbitrary JSON values into a pair of strings: a type name and a text value."""

from collections.abc import Sequence
from uuid import uuid4

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    btrim,
    coalesce,
    concat,
    create_map,
    from_json,
    get,
    length,
    lit,
    map_from_arrays,
    octet_length,
    regexp_extract,
    regexp_replace,
    rtrim,
    schema_of_variant,
    to_json,
    to_variant_object,
    transform,
    try_parse_json,
    try_variant_get,
    when,
    zeroifnull,
)

# Maps Spark variant type prefixes to JSON type names. Unlisted types are numbers.
_JSON_TYPES = {
    "STRING": "string",
    "VOID": "null",
    "BOOLEAN": "boolean",
    "ARRAY": "array",
    "OBJECT": "object",
}

# Serialized forms of the falsy values, excluding null and the empty string.
_FALSY_TEXTS = ("0", "false", "[]", "{}")

_END_SENTINEL = uuid4().hex

# The variant parser limits nesting depth and the length of numbers, field names and strings.
# Input up to this length cannot exceed any of those limits.
_SAFE_LENGTH = 1_000

# Make `from_json` follow the JSON standard strictly, and lift all configurable limits.
_UNLIMITED_PARSER_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "fault",
    **dict.fromkeys(("maxNestingDepth", "maxNumLen", "maxStringLen"), str(2**31 - 1)),
}

# Each match is anchored to the end of the previous one, so it never starts inside a JSON string.
_STRING = r'"(?:[^"\\]++|\\.)*+"'
_CHARACTER = r'(?:[^"\\\x00-\x1f]|\\["\\/bfnrt]|\\u[0-9a-fA-F]{4})'
_LONG_NAME = rf'"{_CHARACTER}{{{_SAFE_LENGTH},}}+"(?=\s*:)'
_UP_TO_LONG_NAME = rf'\G((?:[^"]++|(?!{_LONG_NAME}){_STRING})*+){_LONG_NAME}'
_UP_TO_NUMBER = rf'\G((?:[^"0-9-]++|{_STRING})*+)([0-9-][0-9.eE+-]*+)'


def parse_envelope(text: Column) -> Column:
    """Parse JSON text into a variant envelope for `is_valid_json` and the `member_` functions.

    Spark stops parsing after the first value and would accept `{} junk`. To detect trailing
    content, the text is wrapped in an array with a sentinel that must parse as the second element.
    """
    return try_parse_json(concat(lit("["), text, lit(f',"{_END_SENTINEL}"]')))


def reparse_without_limits(
    envelope: Column, text: Column, parent: str, members: Sequence[str]
) -> Column:
    """Reparse long input with a null envelope, as it may be valid JSON that exceeds parser limits.

    This fallback lifts those limits and keeps only the given `members` of the `parent` object.
    """
    fields = ", ".join(f"`{name}`: VARIANT" for name in members)
    schema = f"items ARRAY<STRUCT<`{parent}`: STRUCT<{fields}>, `{_END_SENTINEL}`: INT>>, fault STRING"
    suffix = lit(f',{{"{_END_SENTINEL}":1}}]}}')
    wrapped = concat(lit('{"items":['), _blank_long_names(text), suffix)
    needs_reparse = envelope.isNull() & (octet_length(text) > _SAFE_LENGTH)
    return when(needs_reparse, from_json(wrapped, schema, _UNLIMITED_PARSER_OPTIONS))


def envelope_from_reparsed(
    reparsed: Column, parent: str, members: Sequence[str]
) -> Column:
    """Build an envelope from a `reparse_without_limits` result, or return null for invalid JSON."""
    is_valid = (
        reparsed["fault"].isNull()
        & get(reparsed["items"], 1)[_END_SENTINEL].isNotNull()
    )
    fields = get(reparsed["items"], 0)[parent]
    # Use a placeholder key for missing members so they are not mistaken for JSON nulls.
    keys = (
        when(fields[name].isNull(), f"no {name}").otherwise(name) for name in members
    )
    member_map = map_from_arrays(
        array(*keys), array(*(fields[name] for name in members))
    )
    document = to_variant_object(create_map(lit(parent), member_map))
    envelope = array(document, lit(_END_SENTINEL).cast("variant"))
    return when(is_valid, to_variant_object(envelope))


def extract_exact_integers(text: Column, parent: str, members: Sequence[str]) -> Column:
    """Extract `members` of `parent` from valid JSON as an array of exact integer strings."""
    quoted = regexp_replace(_blank_long_names(text), _UP_TO_NUMBER, '$1"$2"')
    fields = ", ".join(f"`{name}`: STRING" for name in members)
    parsed = from_json(
        quoted, f"`{parent}` STRUCT<{fields}>", _UNLIMITED_PARSER_OPTIONS
    )[parent]
    # Lambdas keep this rare path out of codegen, whose output would grow too large to compile.
    raw_values = transform(
        array(parsed), lambda obj: array(*(obj[name] for name in members))
    )
    return transform(raw_values[0], _to_plain_integer)


def is_valid_json(envelope: Column) -> Column:
    """Return whether the input was exactly one valid JSON value. The result is never null."""
    return try_variant_get(envelope, "$[1]", "string").eqNullSafe(_END_SENTINEL)


def member_schema(envelope: Column, path: str) -> Column:
    """Return the Spark type of the member at a dotted path. Null only if the member is missing."""
    return schema_of_variant(try_variant_get(envelope, f"$[0].{path}", "variant"))


def member_string(envelope: Column, path: str) -> Column:
    """Return the member at a dotted path, unquoted if it is a string, otherwise as compact JSON."""
    return try_variant_get(envelope, f"$[0].{path}", "string")


def json_type(schema: Column) -> Column:
    """Map a `member_schema` to its JSON type: string, number, boolean, array, object or null."""
    type_expr = when(schema.isNull(), None)
    for prefix, name in _JSON_TYPES.items():
        type_expr = type_expr.when(schema.startswith(prefix), name)
    return type_expr.otherwise("number")


def is_rounded(schema: Column) -> Column:
    """Return whether a member was parsed as a double, due to an exponent or too many digits."""
    return schema == "DOUBLE"


def json_text(schema: Column, string_value: Column, exact_value: Column) -> Column:
    """Return a rounded member's `extract_exact_integers` value if any, else its `member_string`."""
    return coalesce(when(is_rounded(schema), exact_value), string_value)


def is_truthy(value_type: Column, text: Column) -> Column:
    """Return true unless the value is missing, null, false, 0, `""`, `[]` or `{}`."""
    return when(value_type == "string", text != "").otherwise(~text.isin(*_FALSY_TEXTS))


def json_string(text: Column) -> Column:
    """Serialize text as a quoted and escaped JSON string."""
    return btrim(to_json(array(text)), lit("[]"))


def _blank_long_names(text: Column) -> Column:
    """Replace long field names with empty strings.

    The parser's name length limit is not configurable. No requested member has a name this long.
    """
    return regexp_replace(text, _UP_TO_LONG_NAME, '$1""')


def _to_plain_integer(written: Column) -> Column:
    """Return a JSON number as a plain integer string, or null if fractional or over 38 digits."""
    digits = regexp_replace(written, r"[eE].*|[-.]", "")
    trailing_zeros = length(digits) - length(rtrim(digits, lit("0")))
    exponent = zeroifnull(regexp_extract(written, "[eE](.*)", 1).try_cast("double"))
    is_integer = exponent + trailing_zeros >= length(
        regexp_extract(written, r"\.([0-9]*)", 1)
    )
    integer_str = written.try_cast("decimal(38,0)").cast("string")
    return when(trailing_zeros == length(digits), "0").when(is_integer, integer_str)
