"""Test data for an archive in which nearly every row is an edge case.

All names, contacts and malformed lines are synthetic. Values are sampled from small pools with a
fixed seed, so that duplicates, ties and conflicts are common.
"""

import random
from datetime import timedelta

from tests.support import day, hour

REGISTRY = [
    (1, "alpha"),
    (4, "delta"),
    (9, "delta2"),
    (10, "ö corner"),
    (12, "idle"),
    (13, "dark"),
]

PROPOSALS = [
    (20, "omega"),
    (20, "omega"),
    (1, "alpha"),
    (4, "other"),
    (30, "delta"),
    (30, "sigma"),
    (31, "tau"),
    (32, "tau"),
    (33, "Alpha"),
    (None, "Alpha"),
    (34, None),
    (34, ""),
    (None, None),
    (None, None),
]

SOURCE_NAMES = ["alpha"] * 6 + ["delta"] * 3 + ["delta2", "ö corner", "dark"]
SOURCE_NAMES += [
    "omega",
    "Alpha",
    " ALPHA ",
    "delta3",
    "dleta",
    "Ö corner",
    "o corne",
    "",
]

LINE_CRAWL_IDS = [str(number) for number in range(2, 26)]
LINE_CRAWL_IDS += [
    "007",
    "+7",
    " 7 ",
    "\x0b7\x0c",
    "0",
    "-0",
    "000",
    "-3",
    "-03",
    "-12",
    "-100",
]
LINE_CRAWL_IDS += [
    "73000000000000000000063",
    "7.0",
    "1e1",
    "k1f",
    "",
    " ",
    "7\u00a0",
    "7\u2028",
]
LINE_CRAWL_IDS += ["٧", "- 3", "true", "\uff5e", "\U0001f527", 'q"\\']

JSON_SOURCES = (
    ["1"] * 9 + ["4"] * 4 + ["9", "10", "20", "33", "4.0", "1e0", '"4"', '" +01"']
)
JSON_SOURCES += ['"unknownsourcename_omega"', '"alpha"', "null", "true", "1.5", "-1"]

JSON_CRAWL_IDS = [str(number) for number in range(2, 22)]
JSON_CRAWL_IDS += [
    "7.0",
    "1e1",
    '"7"',
    '"023"',
    '" +24"',
    '"7.0"',
    '"k1f"',
    '""',
    "0",
    "-3",
]
JSON_CRAWL_IDS += ["73000000000000000000063", "7.5", "null", "true", '"\\ud83d\\udd27"']

JSON_AD_IDS = [str(number) for number in range(80, 140)]
JSON_AD_IDS += [
    "null",
    "false",
    "0",
    "0.0",
    '""',
    "[]",
    "{ }",
    '"0"',
    '"false"',
    '"100"',
    "100.0",
]
JSON_AD_IDS += ["true", "2.5", "[1, 2]", '{"a": "é"}', '"\uff5e"', '"\U0001f527"', "-5"]

JSON_URLS = [f'"http://a.example/{number}"' for number in range(150)]
JSON_URLS += [
    "null",
    '""',
    "0",
    "17",
    '["u"]',
    '"http:\\/\\/a.example\\/1"',
    '" HTTP://A "',
] * 3
JSON_URLS += [
    '"a\\tb\\nc\\r\\nd"',
    '"back\\\\t\\\\\\\\n\\\\"',
    '"\\"quoted\\""',
    '"[é]"',
] * 3

MALFORMED_CRAWL_LINES = [
    None,
    "",
    "\t",
    "no tab",
    "u\t{}\textra",
    "u\t<html>",
    "u\tnull",
    "u\t[]",
    'u\t{"_source": 3}',
    'u\t{"_source": {"sources_id": 1, "incoming_id": 7}}',
    'u\t{"_source": {"sources_id": 1, "incoming_id": 7, "ID": 1}}',
    'u\t{"_source": {"sources_id": [1], "incoming_id": 7, "id": 1}}',
    'u\t{"_source": {"sources_id": 1, "incoming_id": {}, "id": 1}}',
    'u\t{"_source": {"sources_id": 1, "incoming_id": 7, "id": NaN}}',
    'u\t{"_source": {"sources_id": 1, "incoming_id": 7, "id": 1,}}',
    'u\t{"_source": {"sources_id": 1, "incoming_id": 7, "id": 1}} junk',
    'u\t{"_source": {"sources_id": 1, "incoming_id": 7, "id": 1}},{}',
    'u\t[{"_source": {"sources_id": 1, "incoming_id": 7, "id": 1}}]',
    'u\t{"_source": {"sources_id": 1, "incoming_id": 7, "id": 1}, "_source": null}',
]

MALFORMED_EXTRACTION_LINES = [
    None,
    "",
    "alpha:7",
    "alpha7\tx",
    "a:b:7\tx",
    "a\tb\tc\td",
    "\t",
    "alpha:7\tx",
]
MALFORMED_EXTRACTION_LINES += ["aux\talpha:7\tx,y"]

PAYLOADS = {
    "phone": [f"(000) 555-{number:04d}" for number in range(90)]
    + [
        "",
        " ",
        " (000) 555-0001 ",
        "(000) 555-0002,,(000) 555-0003",
        "x@y.example,X@Y.example",
    ]
    + ["(100) 555-0000", "x(100) 555", "100 555-0000", "(100)  555"] * 2,
    "email": [f"u{number}@y.example" for number in range(60)]
    + [
        "x@y.example",
        " X@Y.Example",
        "É@y.example",
        "é@y.example",
        "\u00a0a",
        'a\\t"b" ',
        "",
    ]
    * 3,
    "rate": [
        "90,2 HOURS",
        "45,1 HOUR",
        "045,60 MINS",
        "0,1 HOUR",
        "20,15 MIN",
        "999999,9999 HOURS",
    ]
    + [
        "70,1 HOUR",
        "10,7 MINS",
        "5,00 MINS",
        "1234567,1 HOUR",
        "9,1 hour",
        "$9,1 HOUR",
        "9,",
        "",
    ],
    "service": [
        "onsite",
        "onsite,callout",
        "a,,c",
        "",
        ",",
        " ",
        "0",
        " a,b ",
        "出張",
        '"q"\\',
    ],
    "flag": ["1", "0", "1", "0", "1 ", "", "TRUE", "1,1"],
}

TIMES = [
    None,
    hour(0),
    hour(0.5),
    hour(1),
    hour(72),
    hour(72) + timedelta(microseconds=1),
]
TIMES += [hour(144), hour(200), hour(-500_000.25)]

DAYS = [day(number) for number in (-40, 1, 2, 8, 9, 10, 21, 22, 26, 27, 28, 45)]

# Malformed lines arrive only on these days, so that the other deliveries are clean.
DIRTY_DAYS = DAYS[1:4]


def tables(seed=7):
    rng = random.Random(seed)
    extractions = [_random_extraction_row(rng) for _ in range(700)]
    extractions += [
        (kind, line, rng.choice(TIMES), rng.choice(DIRTY_DAYS))
        for kind in PAYLOADS
        for line in MALFORMED_EXTRACTION_LINES
    ]
    markers = [_page(rng) for _ in range(70)] + MALFORMED_EXTRACTION_LINES
    return {
        "source_registry": REGISTRY,
        "registry_proposals": PROPOSALS,
        "extraction_lines": _with_duplicates(rng, extractions),
        "marker_lines": [
            (
                rng.choice(["movement", "organized"]),
                line,
                rng.choice(TIMES),
                rng.choice(DAYS),
            )
            for line in markers
        ],
        "crawl_lines": _random_crawl_rows(rng, 150),
        "recrawl_pairs": [
            (*_split_key_value(line), *times)
            for line, *times in _random_crawl_rows(rng, 90)
        ],
        "pair_reviews": [
            (pair_id, _page(rng), rng.choice([_page(rng), "no page"]), label)
            for pair_id, label in enumerate([True, False, None] * 20, start=-5)
        ],
    }


def _page(rng):
    return (
        "alpha:7"
        if rng.random() < 0.3
        else f"{rng.choice(SOURCE_NAMES)}:{rng.choice(LINE_CRAWL_IDS)}"
    )


def _random_extraction_row(rng):
    kind = rng.choice(list(PAYLOADS))
    aux = rng.choice(["r1\t", "r:2\t", "\t"]) if kind in ("rate", "email") else ""
    line = f"{aux}{_page(rng)}\t{rng.choice(PAYLOADS[kind])}"
    return kind, line, rng.choice(TIMES), rng.choice(DAYS)


def _random_crawl_line(rng):
    fields = [
        f'"sources_id": {rng.choice(JSON_SOURCES)}',
        f'"incoming_id":{rng.choice(JSON_CRAWL_IDS)}',
        f'"id" : {rng.choice(JSON_AD_IDS)}',
        *(
            f'"url": {rng.choice(JSON_URLS)}'
            for _ in range(rng.choice([0, 1, 1, 1, 1, 2]))
        ),
        rng.choice(
            ['"title": "Two words"', '"title": null', '"city": 3', '"body": {"id": 1}']
        ),
    ]
    rng.shuffle(fields)
    line_key = rng.choice(["http://a.example/1", "http://a.example/2", ""])
    return f'{line_key}\t {{"id": "outer", "_source": {{{",".join(fields)}}}}} '


def _random_crawl_rows(rng, count):
    rows = [
        (_random_crawl_line(rng), rng.choice(TIMES), rng.choice(DAYS))
        for _ in range(count)
    ]
    rows += [
        (line, rng.choice(TIMES), rng.choice(DIRTY_DAYS))
        for line in MALFORMED_CRAWL_LINES
    ]
    return _with_duplicates(rng, rows)


def _split_key_value(line):
    key, _, value = (line or "").partition("\t")
    return key or None, value or None


def _with_duplicates(rng, rows):
    """Return the rows in random order, adding exact duplicates and copies redelivered on other days."""
    redelivered = [
        (*row[:-1], rng.choice(DIRTY_DAYS)) for row in rng.sample(rows, len(rows) // 20)
    ]
    rows = rows + rng.sample(rows, len(rows) // 20) + redelivered
    rng.shuffle(rows)
    return rows
