"""Test reports against hand-computed results on a small archive. All contacts are synthetic.

Each registered source covers the edge cases of a few reports, which are checked on that source only.
"""

from collections import Counter

import pytest

from linkloom.queries import archive_queries
from tests.support import (
    crawl_line,
    crawl_row,
    day,
    extraction_row,
    hour,
    run_concurrently,
    write_archive,
)

SOURCES = ["trend", "waits", "gaps", "profile", "many", "idle", "uncrawled", "gapz"]
TREND, WAITS, GAPS, PROFILE, MANY = range(1, 6)
URL = "http://a.example/"


def lines(source_name, crawl_id, payload="x", kind="service", times=1, **time_kwargs):
    aux = "aux\t" if kind in ("rate", "email") else ""
    return [
        extraction_row(f"{aux}{source_name}:{crawl_id}\t{payload}", kind, **time_kwargs)
    ] * times


def records(source_id, *pages, **time_kwargs):
    return [crawl_row(crawl_line(source_id, *page), **time_kwargs) for page in pages]


def tables():
    extraction_rows = []
    crawl_rows = records(TREND, (1_001, "t"))
    # Linked and unlinked line counts by day. Day 2's yield is exactly half of the prior yield.
    for day_number, (linked, unlinked) in {
        1: (2, 1),
        2: (1, 2),
        8: (1, 4),
        16: (0, 1),
    }.items():
        extraction_rows += lines("trend", 1_001, times=linked, on=day(day_number))
        extraction_rows += lines(
            "trend", 1_002, kind="flag", times=unlinked, on=day(day_number)
        )

    for page in range(2_001, 2_006):
        extraction_rows += lines(
            "waits", page, "", "email", on=day(5), times=1 + 3 * (page == 2_005)
        )
    crawl_rows += records(WAITS, (2_001, "w1"), (2_002, "w2"), (2_004, None), on=day(3))
    crawl_rows += records(WAITS, (2_003, "w3"), on=day(7))
    recrawls = [
        (2_002, "w2"),
        (2_002, None),
        (2_003, "w3"),
        (2_003, "other"),
        (2_004, "w4"),
    ]
    recrawl_rows = [
        (*crawl_line(WAITS, *page).split("\t"), hour(0), day(30)) for page in recrawls
    ]

    for page in (9, 10, 10, 500, 600, 700, "k"):
        extraction_rows += lines("gaps", page)
    crawl_rows += records(GAPS, (500, None, ""), (500, 0, URL.upper()), ("0600", "g"))
    crawl_rows += records("unknownsourcename_gapxy", (3_001, None))
    for source_name in ("uncrawled", " GAPS", "gapxy", "gapxyw"):
        extraction_rows += lines(source_name, 3_001)

    extraction_rows += lines("profile", 4_001, " C00,c01,", "phone", at=hour(5))
    extraction_rows += lines("profile", "04001", " C00,c01,", "phone", at=None)
    extraction_rows += lines("profile", 4_002, "own", "phone")
    for payload in (
        "10,1 HOUR",
        "10,60 MINS",
        "20,1 HOUR",
        "50,1 HOUR",
        "0,1 HOUR",
        "5,0 MINS",
    ):
        extraction_rows += lines("profile", 4_001, payload, "rate")
    extraction_rows += lines("profile", 4_001, "1", "flag") + lines(
        "profile", 4_001, "0", "flag"
    )
    crawl_rows += records(PROFILE, (4_001, 77), (4_001, 77), (4_001, None))

    # Ties at the top-N cutoffs: 11 contacts tie for the top 10, and 100 pages for the top 100.
    for page in range(100, 200):
        extraction_rows += lines(
            "many", page, f"c{page % 11:02d}", "phone", at=hour(page)
        )
    crawl_rows += records(MANY, *((page, f"m{page}") for page in range(110, 121)))
    return {
        "source_registry": list(enumerate(SOURCES, start=1)),
        "extraction_lines": extraction_rows,
        "crawl_lines": crawl_rows,
        "recrawl_pairs": recrawl_rows,
    }


def column_in(column, *values):
    return lambda row: row[column] in values


def of(*source_names):
    return column_in("source_name", *source_names)


EXPECTED_REPORTS = {
    "yield_by_source": (
        of("trend", "idle"),
        [
            ("trend", "service", 4, 4, 1, 1, 1.0),
            ("trend", "flag", 8, 0, 1, 0, 0.0),
            ("trend", "all", 12, 4, 2, 1, 1 / 3),
            ("idle", "all", 0, 0, 0, 0, None),
        ],
    ),
    "yield_daily_trend": (
        of("trend"),
        [
            ("trend", day(1), 3, 2, 2 / 3, None, False),
            ("trend", day(2), 3, 1, 1 / 3, 2 / 3, False),
            ("trend", day(8), 5, 1, 1 / 5, 1 / 2, True),
            ("trend", day(16), 1, 0, 0.0, None, False),
        ],
    ),
    "link_wait_days": (
        column_in("kind", "email"),
        [("email", 0, 2, 2 / 8), ("email", 2, 1, 3 / 8), ("email", 25, 1, 4 / 8)],
    ),
    "compare_crawl_sets": (
        of("waits"),
        [
            ("waits", "first_only", 1, 1),
            ("waits", "same", 1, 1),
            ("waits", "different", 1, 1),
            ("waits", "second_only", 1, 1),
            ("waits", "neither", 1, 4),
        ],
    ),
    "heaviest_join_keys": (
        lambda row: row["place"] in (1, 3, 4) or row["place"] >= 100,
        [
            (1, "profile", "4001", 10, 3, 30, 30 / 163),
            (3, "trend", "1001", 4, 1, 4, 4 / 163),
            (4, "waits", "2005", 4, 0, 4, 4 / 163),
            (100, "many", "186", 1, 0, 1, 1 / 163),
        ],
    ),
    "unlinked_reasons": (
        column_in("crawl_id", "500", "600", "700", "3001"),
        [
            ("gaps", "500", "no_ad_id", 1),
            ("gapxy", "3001", "no_ad_id", 1),
            ("gapxyw", "3001", "unknown_source", 1),
            (" GAPS", "3001", "unknown_source", 1),
            ("gaps", "600", "quoted_key", 1),
            ("uncrawled", "3001", "source_not_crawled", 1),
            ("gaps", "700", "page_not_crawled", 1),
        ],
    ),
    "missing_crawl_ranges": (
        of("gaps"),
        [("gaps", "9", "10", 2, 3), ("gaps", "600", "700", 2, 2)],
    ),
    "ads_missing_extractions": (
        column_in("ad_id", "t", "g", "77"),
        [
            ("t", URL, ("service",)),
            ("g", URL, ()),
            ("77", URL, ("flag", "phone", "rate")),
        ],
    ),
    "unknown_source_names": (
        bool,
        [
            (" GAPS", 1, 1, "gaps", 0),
            ("gapxy", 1, 1, "gaps", 2),
            ("gapxyw", 1, 1, None, None),
        ],
    ),
    "infer_source_ids": (
        of("gaps", "uncrawled"),
        [("gaps", 6, "3", 1, True), ("uncrawled", 1, None, 0, None)],
    ),
    "crawl_key_conflicts": (
        bool,
        [("n:3", "n:500", 2, 0, 1, False), ("n:4", "n:4001", 3, 1, 1, True)],
    ),
    "url_field_audit": (
        bool,
        [(URL, None, None, "no_url"), (URL, URL.upper(), None, "different")],
    ),
    "payload_quality": (
        lambda row: row["kind"] == "email" or row["value_count"] == 3,
        [("email", 1, 8, 5, 8, 0, 0), ("phone", 3, 2, 1, 2, 2, 9)],
    ),
    "document_member_census": (
        lambda row: (row["kind"], row["lane"]) == ("phone", "success")
        and row["share"] < 1,
        [
            ("phone", "success", "adId", "number", 4, 4 / 15),
            ("phone", "success", "adId", "string", 11, 11 / 15),
            ("phone", "success", "extraction2", "string", 4, 4 / 15),
        ],
    ),
    "hourly_rates_by_source": (bool, [("profile", 60, 4, 0.0, 15.0, 20.0, 50.0)]),
    "ad_profiles": (
        column_in("ad_id", "77"),
        [("77", 10, ("c00", "c01"), (), (), 0.0, 50.0, None)],
    ),
    "contact_index": (
        column_in("contact", "c00", "own"),
        [
            ("c00", 10, 2, ("77", "m110"), hour(5), hour(198)),
            ("own", 1, 1, (), hour(0), hour(0)),
        ],
    ),
    "contact_ad_postings": (
        column_in("contact", "c00", "own"),
        [("c00", "many", "m110"), ("c00", "profile", "77")],
    ),
    "top_contacts_by_source": (
        of("many"),
        [("many", n + 1, f"c{n:02d}", 1) for n in range(10)],
    ),
    "source_contact_overlap": (bool, [("many", "profile", 2, 2 / 12)]),
}


@pytest.fixture(scope="module")
def reported(request, spark, tmp_path_factory):
    archive = write_archive(tmp_path_factory.mktemp("by-hand"), **tables())
    return run_concurrently(
        request, lambda name: archive_queries()[name](spark, archive).toArrow()
    )


@pytest.mark.parametrize("name", EXPECTED_REPORTS)
def test_report_matches_expected_rows(reported, name):
    row_filter, expected = EXPECTED_REPORTS[name]
    rows = (
        row.values() for row in reported[name].result().to_pylist() if row_filter(row)
    )
    actual = (
        tuple(tuple(v) if isinstance(v, list) else v for v in row) for row in rows
    )
    assert Counter(actual) == Counter(expected)
