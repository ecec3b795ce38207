"""Test anchor-based PII detection against reference regexes. All identifiers are fictional."""

import re
from hashlib import sha256

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from linkloom.llm.personal_data import BASE_KINDS, Scanner
from linkloom.llm.queries import personal_data_spans
from tests.llm.support import read_table_rows

SCANNER = Scanner()


def is_valid(kind, value):
    digits = [int(char) for char in value if char in "0123456789"]
    if kind == "ip":
        return all(int(octet) <= 255 for octet in value.split("."))
    if kind == "card":
        doubled = [2 * digit - 9 * (digit > 4) for digit in digits[-2::-2]]
        return 16 <= len(digits) <= 19 and sum(doubled + digits[::-2]) % 10 == 0
    return kind == "email" or 8 <= len(digits) <= 15


def find_by_regex(text):
    patterns = {
        "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
        "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
        "card": r"[0-9]([\x20-]?[0-9])+",
        "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
    }
    return [
        (kind, *match.span())
        for kind, pattern in patterns.items()
        for match in re.finditer(pattern, text)
        if is_valid(kind, match[0])
    ]


TEXT_FRAGMENTS = [
    *"@..+- ()a_0İ\U0001f600٧\n",
    "1.2",
    "255",
    "256",
    "b.cd",
    "5550100",
    "4111111111111111",
]


@settings(max_examples=1_500, deadline=None, database=None, derandomize=True)
@given(st.lists(st.sampled_from(TEXT_FRAGMENTS), min_size=6, max_size=40).map("".join))
def test_base_spans_match_reference_regexes(text):
    assert [s for s in SCANNER.spans(text) if s[0] in BASE_KINDS] == find_by_regex(text)


@pytest.mark.parametrize(
    "text, redacted",
    [
        ("İ write to jo@mail.example.", "İ write to [EMAIL]."),
        ("jörg@müller.example", "[UNICODE_EMAIL]"),
        ("jörg@mail.example", "[UNICODE_EMAIL]"),
        ("ask jo [AT] mail [dot] example now", "ask [HIDDEN_EMAIL] now"),
        ("ftp://jo:pw!@host/x", "ftp://[URL_LOGIN]@host/x"),
        ("from 2001:db8::8a2e:370 and 192.0.2.1", "from [IPV6] and [IP]"),
        ("lives at 221B Old Example Street.", "lives at [STREET_ADDRESS]."),
        ("12345 4111111111111111", "12345 [PAYMENT_CARD]"),
        ("+1 (202) 555-0100 192.168.10.100", "[AREA_PHONE] [IP]"),
        ("Tel: 030 555 0100", "Tel: [LISTED_PHONE]"),
        ("IBAN GB82 WEST 1234 5698 7654 32.", "IBAN [IBAN]."),
        ("Account no. 12345678", "Account no. [ACCOUNT]"),
        ("SSN: 123-45-6789", "SSN: [SOCIAL_SECURITY]"),
        ('api_token = "0123456789abcdef"', 'api_token = "[SECRET]"'),
    ],
)
def test_redacts_extended_pii_formats(text, redacted):
    assert SCANNER.redacted(text) == redacted


@pytest.mark.parametrize(
    "text",
    [
        "Meet @ 12:30:45 on 2024-04-01, see std::vector and version 1.2.3.",
        "4111111111111112 fails its check, as do 1.2.3.256 and IBAN GB83 WEST 1234 5698 7654 32",
        "A token appreciation for the hotel 12345678, 3 miles down the road.",
        "https://example.org:8080/a",
    ],
)
def test_no_false_positives_on_pii_like_text(text):
    assert SCANNER.spans(text) == []


@pytest.mark.parametrize(
    "unit", ["9", "a", "@", "1.", ":", "+1", "token ", "a@", "a(at)"]
)
def test_detects_email_after_many_repeated_anchors(unit):
    text = unit * 60_000 + " , jo@mail.example"
    assert ("email", len(text) - 15, len(text)) in SCANNER.spans(text)


def test_corpus_spans_match_reference_regexes(spark, medium_archive):
    texts = {
        row["doc_id"]: row["text"]
        for row in read_table_rows(medium_archive, "documents")
    }
    rows = personal_data_spans(spark, medium_archive).collect()
    assert len(rows) == len(texts) and any(row.n_card for row in rows)
    for row in rows:
        spans = find_by_regex(texts[row.doc_id])
        serialized_spans = ",".join(":".join(map(str, span)) for span in spans)
        assert row.base_sha256 == sha256(serialized_spans.encode()).hexdigest()
        assert row.spans.startswith(serialized_spans)
        assert row[1:5] == tuple(
            sum(span[0] == kind for span in spans) for kind in BASE_KINDS
        )
