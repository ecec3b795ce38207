"""Find and redact personal data (PII) by anchor expansion.

A single Aho-Corasick pass finds anchors: at-signs, URL schemes, digits and keywords such as "iban".
At each anchor, the matching parser scans backward to the start of the identifier, matches forward
to its end, and validates it. Text without anchors needs no further scanning.
"""

import ipaddress
import re
from collections import defaultdict
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from string import digits

import ahocorasick
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, col, when
from pyspark.sql.pandas.types import from_arrow_type

from linkloom.llm.columns import text_or_empty

# (kind, start, end), with offsets in code points and an exclusive end.
Span = tuple[str, int, int]

_SPANS_TYPE = pa.list_(
    pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())])
)


@dataclass(frozen=True)
class Parser:
    """Rules for expanding an anchor into one kind of identifier.

    `anchors` are lowercase ASCII and match case-insensitively. The `reach` regex matches backward
    from the anchor, then `shape` matches forward from that position. If `shape` has a capture
    group, only the group is the identifier. Matches that fail `is_valid` are dropped, and the
    parser does not rescan their text.
    """

    kind: str
    anchors: Sequence[str]
    shape: str
    reach: str = ""
    is_valid: Callable[[str], bool] = bool


def _extract_digits(value: str) -> str:
    return re.sub("[^0-9]", "", value)


def _passes_luhn(value: str) -> bool:
    weighted = (
        int(digit) << i % 2 for i, digit in enumerate(reversed(_extract_digits(value)))
    )
    return sum(sum(divmod(number, 10)) for number in weighted) % 10 == 0


def _is_card(value: str) -> bool:
    return 16 <= len(_extract_digits(value)) <= 19 and _passes_luhn(value)


def _is_phone(value: str) -> bool:
    return 8 <= len(_extract_digits(value)) <= 15


def _is_ipv4(value: str) -> bool:
    octets = (octet.lstrip("0") for octet in value.split("."))
    return all(len(octet) <= 3 and int(octet or 0) <= 255 for octet in octets)


def _is_ipv6(value: str) -> bool:
    try:
        ipaddress.IPv6Address(value)
    except ValueError:
        return False
    # Matches with fewer groups, such as `a::b`, are far more likely to be code than an address.
    return len(re.findall("[^:]+", value)) >= 3


def _is_iban(value: str) -> bool:
    compact = value.replace(" ", "")
    return (
        int("".join(str(int(char, 36)) for char in compact[4:] + compact[:4])) % 97 == 1
    )


def _make_keyword_parser(
    kind: str,
    keywords: Sequence[str],
    value: str,
    is_valid: Callable[[str], bool] = bool,
) -> Parser:
    """Build a parser for values identified only by a preceding keyword, as in `Account no. 123`."""
    prefix = rf"(?<![A-Za-z])(?i:(?:{'|'.join(keywords)})(?: (?:number|no|nr|id))?)"
    return Parser(
        kind, keywords, rf"{prefix}[ .:=#\"']{{1,5}}({value})", is_valid=is_valid
    )


_OBFUSCATED_AT = r" ?[\[({](?i:at)[\])}] ?"
_OBFUSCATED_DOT = r"(?: ?[\[({](?i:dot)[\])}] ?|\.)"

# The four most common identifiers in their standard formats.
BASE_PARSERS = (
    Parser(
        "email",
        ["@"],
        r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+",
        reach=r"[A-Za-z0-9._%+-]*",
    ),
    Parser(
        "ip", [f".{d}" for d in digits], r"[0-9]+(?:\.[0-9]+){3}", "[0-9]*", _is_ipv4
    ),
    Parser("card", digits, r"[0-9](?:[ -]?[0-9])+", is_valid=_is_card),
    Parser(
        "phone",
        [f"+{d}" for d in digits],
        r"\+[0-9][ ().0-9-]+[0-9]",
        is_valid=_is_phone,
    ),
)

# Additional kinds, and formats the base parsers miss, such as a card next to another number.
EXTENDED_PARSERS = (
    Parser(
        "unicode_email", ["@"], r"[\w.%+-]+@[\w-]+(?:\.[\w-]+)+", reach=r"[\w.%+-]*"
    ),
    Parser(
        "hidden_email",
        ["[at]", "(at)", "{at}"],
        rf"[\w.%+-]+{_OBFUSCATED_AT}[\w-]+(?:{_OBFUSCATED_DOT}[\w-]+)+",
        reach=r" ?[\w.%+-]*",
    ),
    Parser("url_login", ["://"], r"://([^\s/:@]{1,128}:[^\s/@]{1,128})@"),
    Parser(
        "ipv6",
        [f":{char}" for char in f"{digits}abcdef:"],
        r"(?<![\w:])[0-9A-Fa-f]{1,4}(?::{1,2}[0-9A-Fa-f]{1,4}){2,7}(?!:?\w)",
        reach="[0-9A-Fa-f]{0,4}",
        is_valid=_is_ipv6,
    ),
    Parser(
        "street_address",
        [" street", " avenue", " road", " lane", " drive", " boulevard"],
        r"\b[0-9]{1,5}[A-Z]? (?:[A-Z][a-z]+ ){1,3}(?:Street|Avenue|Road|Lane|Drive|Boulevard)\b",
        reach=r"(?:[A-Za-z]{1,24} ){0,3}\w{0,6}",
    ),
    Parser(
        "payment_card",
        "3456",
        r"(?<![\w.])(?:[456][0-9]{3}(?:[ -]?[0-9]{4}){3}"
        r"|3[47][0-9]{2}[ -]?[0-9]{6}[ -]?[0-9]{5})\b",
        is_valid=_passes_luhn,
    ),
    Parser(
        "area_phone",
        ["+1", *(f"({d}" for d in digits)],
        r"(?:\+1[ -]?)?\([0-9]{3}\) ?[0-9]{3}[ -][0-9]{4}(?![0-9])",
    ),
    _make_keyword_parser(
        "listed_phone",
        ["tel", "phone", "fax"],
        r"[+(]?[0-9][ ()/0-9-]{5,22}[0-9]",
        _is_phone,
    ),
    _make_keyword_parser(
        "iban",
        ["iban"],
        r"[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[0-9]{1,3})?",
        _is_iban,
    ),
    _make_keyword_parser("account", ["account", "acct"], r"[0-9][0-9-]{5,20}[0-9]\b"),
    _make_keyword_parser(
        "social_security",
        ["ssn", "social security"],
        r"(?!000|666|9)[0-9]{3}-(?!00)[0-9]{2}-(?!0000)[0-9]{4}\b",
    ),
    _make_keyword_parser(
        "secret",
        ["token", "password", "secret", "api_key", "apikey"],
        r"(?=[\w+/-]{0,64}[0-9])[\w+/-]{12,}={0,2}",
    ),
)

PARSERS = BASE_PARSERS + EXTENDED_PARSERS
BASE_KINDS = tuple(parser.kind for parser in BASE_PARSERS)


class Scanner:
    """Finds PII spans in time linear in the length of the text."""

    def __init__(self, parsers: Sequence[Parser] = PARSERS):
        self._parsers = [(p, re.compile(p.reach), re.compile(p.shape)) for p in parsers]
        parser_ids_by_anchor = defaultdict(list)
        for parser_id, parser in enumerate(parsers):
            for anchor in parser.anchors:
                parser_ids_by_anchor[anchor].append(parser_id)
        self._anchors = ahocorasick.Automaton()
        for anchor, parser_ids in parser_ids_by_anchor.items():
            self._anchors.add_word(anchor, (len(anchor), parser_ids))
        self._anchors.make_automaton()

    def spans(self, text: str) -> list[Span]:
        """Return spans ordered by parser, then start. Duplicates keep the first parser's kind."""
        kinds: dict[tuple[int, int], str] = {}
        for parser_id, start, end in sorted(self._expand_anchors(text)):
            kinds.setdefault((start, end), self._parsers[parser_id][0].kind)
        return [(kind, start, end) for (start, end), kind in kinds.items()]

    def redacted(self, text: str) -> str:
        """Replace each span with a `[KIND]` placeholder. Overlapping spans share one placeholder."""
        parts, cursor = [], 0
        for kind, start, end in sorted(self.spans(text), key=lambda span: span[1]):
            if start >= cursor:
                parts += [text[cursor:start], f"[{kind.upper()}]"]
            cursor = max(cursor, end)
        return "".join(parts) + text[cursor:]

    def _expand_anchors(self, text: str) -> Iterator[tuple[int, int, int]]:
        # Unlike `str.lower`, this preserves code point offsets.
        lowercased = text.encode("ascii", "replace").lower().decode()
        reversed_text, text_len = text[::-1], len(text)
        cursors = [0] * len(self._parsers)
        for last_index, (anchor_len, parser_ids) in self._anchors.iter(lowercased):
            anchor_start = last_index + 1 - anchor_len
            for parser_id in parser_ids:
                if anchor_start < cursors[parser_id]:
                    continue
                parser, backward_re, forward_re = self._parsers[parser_id]
                prefix_match = backward_re.match(
                    reversed_text,
                    text_len - anchor_start,
                    text_len - cursors[parser_id],
                )
                if match := forward_re.match(text, text_len - prefix_match.end()):
                    cursors[parser_id] = match.end()
                    if parser.is_valid(match[forward_re.groups]):
                        yield parser_id, *match.span(forward_re.groups)


def find_personal_data(
    documents: DataFrame, parsers: Sequence[Parser] = PARSERS
) -> DataFrame:
    """Add a `spans` column with the `kind`, `start` and `end` of each identifier in the full `text`.

    All rows are kept, including duplicates. Null or empty text has no spans. An existing `spans`
    column is replaced and other columns pass through. Spans of different kinds may overlap.
    """
    return documents.withColumn(
        "spans", _scan(text_or_empty(), parsers, Scanner.spans, _SPANS_TYPE)
    )


def redact_personal_data(
    documents: DataFrame, parsers: Sequence[Parser] = PARSERS
) -> DataFrame:
    """Replace the identifiers in `text` with placeholders such as `[EMAIL]`.

    All rows and other columns are preserved. Null texts and texts without matches are unchanged.
    """
    redacted = _scan(text_or_empty(), parsers, Scanner.redacted, pa.string())
    return documents.withColumn("text", when(col("text").isNotNull(), redacted))


def _scan(
    text_col: Column,
    parsers: Sequence[Parser],
    scan_fn: Callable,
    return_type: pa.DataType,
) -> Column:
    @arrow_udf(from_arrow_type(return_type))
    def scan(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        scanner = Scanner(parsers)
        for texts in batches:
            yield pa.array(
                [scan_fn(scanner, text.as_py()) for text in texts], return_type
            )

    return scan(text_col)
