"""Tests for connected components and community detection. All contacts are synthetic."""

import random
from collections import Counter

import pytest
from linkloom.queries.groups import advertiser_communities
from tests import brute_force
from tests.support import (
    crawl_line,
    crawl_row,
    extraction_row,
    write_archive,
)

MEMBERSHIPS_SCHEMA = "node STRING, token STRING"


def mixed_graph():
    """Return (node, token) pairs forming a long chain, a star, random clusters and isolated nodes."""
    rng = random.Random(3)
    chain = [
        (f"chain{n:03d}", f"link{n + step}") for n in range(120) for step in (0, 1)
    ]
    star = [(f"star{n}", "hub") for n in range(100)] * 2
    clusters = [
        (f"node{rng.randrange(150)}", f"token{rng.randrange(150)}") for _ in range(170)
    ]
    corner_cases = [
        ("a", None),
        ("b", None),
        ("", "own"),
        ("nul\0x", "p"),
        ("nul\0y", "q"),
        ("z", "q"),
    ]
    return chain + star + clusters + corner_cases


def test_detects_planted_communities_despite_shared_contacts(spark, tmp_path):
    pages = {"busy": [["busy"], ["busy", "busy mail"]] * 30}
    for n in range(12):
        pages[f"small{n}"] = [
            [f"phone{n}"],
            [f"phone{n}", f"mail{n}"],
            [f"mail{n}", "help line"],
        ]
    pages["agency"] = [["central line", f"worker{n}"] for n in range(12)]
    pages["front page"] = [["busy", "worker1", *(f"phone{n}" for n in range(5))]]
    pages["only the help line"] = [["help line"]]
    ads = [(owner, contacts) for owner in pages for contacts in pages[owner]]
    archive = write_archive(
        tmp_path,
        source_registry=[(1, "alpha")],
        crawl_lines=[
            crawl_row(crawl_line(1, n, f"{owner}/{n}"))
            for n, (owner, _) in enumerate(ads)
        ],
        extraction_lines=[
            extraction_row(f"alpha:{n}\t{','.join(contacts)}", "phone")
            for n, (_, contacts) in enumerate(ads)
        ],
        marker_lines=[
            extraction_row(f"alpha:{n}", "organized")
            for n, (owner, _) in enumerate(ads)
            if owner == "agency" and n % 2
        ],
    )
    rows = advertiser_communities(spark, archive).collect()
    assert {row.cluster_ads for row in rows} == {len(ads)}
    roles = {
        "agency": "agency",
        "front page": "unattributed",
        "only the help line": "unattributed",
    }
    for row in rows:
        owner = row.ad_id.split("/")[0]
        assert row.community_id.split("/")[0] == owner
        assert (row.community_ads, row.role) == (
            len(pages[owner]),
            roles.get(owner, "advertiser"),
        )


def test_communities_agree_with_same_advertiser_labels(spark, medium_archive):
    rows = advertiser_communities(spark, medium_archive).collect()
    community_by_ad = {row.ad_id: row.community_id for row in rows}
    parsed = brute_force.ParsedArchive.read(medium_archive)

    def get_communities(page):
        extraction = brute_force.extraction("flag", f"{page}\t", parsed.source_ids)
        ads = [] if isinstance(extraction, str) else parsed.ad_ids(extraction)
        return {community_by_ad[ad] for ad in ads if ad in community_by_ad}

    labels = [
        label
        for _, page_a, page_b, label in parsed.tables["pair_reviews"]
        if label is not None and get_communities(page_a) & get_communities(page_b)
    ]
    assert len(labels) > 50 and sum(labels) > 0.9 * len(labels)


def test_communities_partition_clusters_on_edge_case_data(
    spark, odd_archive, large_data_paths
):
    ads = brute_force.ParsedArchive.read(odd_archive).by_ad()
    memberships = [
        (ad, contact) for ad in ads for item in ads[ad] for contact in item.contacts
    ]
    cluster_by_ad = {
        ad: min(component)
        for component in brute_force.connected_components(memberships)
        for ad in component
    }
    rows = advertiser_communities(spark, odd_archive).collect()
    assert Counter((row.ad_id, row.cluster_id) for row in rows) == Counter(
        cluster_by_ad.items()
    )
    community_sizes = Counter(row.community_id for row in rows)
    for row in rows:
        assert cluster_by_ad[row.community_id] == row.cluster_id
        assert community_sizes[row.community_id] == row.community_ads
