"""Split contact clusters into communities that likely represent advertisers and agencies.

Two things create spurious links between unrelated advertisers:

- a listing, such as a front page, shows the contacts of many advertisers;
- a shared number, such as a site's help line, appears on the pages of many advertisers.

Frequency cannot identify a shared number, because a high-volume advertiser's own number is also
frequent. Co-occurrence is used instead: an advertiser's number repeatedly appears with the same
few contacts, while a shared number appears with many different ones. An agency's central line has
diverse co-occurrences too, but its pages tend to be marked as organized, so it is retained.

Communities are the connected components that remain after removing listings and shared contacts.
Each community is contained in a single cluster.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_xor,
    coalesce,
    col,
    count,
    lit,
    when,
    xxhash64,
    zeroifnull,
)

from linkloom.functions.keys import KEY
from linkloom.graph.components import add_group_ids
from linkloom.graph.groups import contact_components
from linkloom.operators.balance import lookup_join
from linkloom.operators.values import extract_contact_mentions
from linkloom.sources.scratch import materialize, store
from linkloom.sources.tables import Stored


@dataclass(frozen=True)
class CommunityRules:
    """Thresholds for community detection. All are independent of dataset size.

    listing_contacts   a page with more contacts than this is a listing
    mixed_company      a contact is shared if it co-occurs with more distinct contact sets than
                       this, measured by the inverse Simpson index, which downweights rare sets
    organized_share    minimum fraction marked as organized for an agency contact or community
    agency_ads         minimum number of ads for a community to be classified as an agency
    """

    listing_contacts: int = 4
    mixed_company: float = 8.0
    organized_share: float = 0.3
    agency_ads: int = 3


def detect_communities(
    extractions: DataFrame,
    markers: DataFrame,
    ads: Stored,
    rules: CommunityRules = CommunityRules(),
) -> DataFrame:
    """Return one row per ad that has a contact, with its cluster, community and `role`.

    The role is `agency` or `advertiser`. An ad whose contacts are all shared or come from listings
    is `unattributed` and forms a singleton community.
    """
    page_contacts = materialize(
        extract_contact_mentions(extractions).select(*KEY, "contact").distinct()
    )
    organized_pages = store(markers.where("kind = 'organized'").select(*KEY).distinct())
    marked_ads = lookup_join(ads.rows, organized_pages, KEY).selectExpr(
        "ad_id AS node", "1 AS marked"
    )
    communities = add_group_ids(
        contact_components(
            _exclude_shared_contacts(page_contacts, organized_pages.rows, rules), ads
        ).join(marked_ads.distinct(), "node", "left"),
        community_ads=count("*"),
        community_contacts=F.sum("contacts"),
        organized_share=count("marked") / count("*"),
    )
    clusters = add_group_ids(
        contact_components(page_contacts, ads), cluster_ads=count("*")
    ).selectExpr("node", "group_id AS cluster_id", "cluster_ads")
    is_agency = (col("organized_share") >= rules.organized_share) & (
        col("community_ads") >= rules.agency_ads
    )
    role = when(col("group_id").isNull(), "unattributed").when(is_agency, "agency")
    return clusters.join(communities, "node", "left").select(
        col("node").alias("ad_id"),
        "cluster_id",
        "cluster_ads",
        coalesce("group_id", "node").alias("community_id"),
        coalesce("community_ads", lit(1)).alias("community_ads"),
        zeroifnull("community_contacts").alias("community_contacts"),
        "organized_share",
        role.otherwise("advertiser").alias("role"),
    )


def _exclude_shared_contacts(
    page_contacts: DataFrame, organized_pages: DataFrame, rules: CommunityRules
) -> DataFrame:
    """Filter out page-contact pairs that involve a listing page or a shared contact."""
    non_listing_pages = (
        page_contacts.groupBy(*KEY)
        .agg(
            count("*").alias("contacts"), bit_xor(xxhash64("contact")).alias("company")
        )
        .where(col("contacts") <= rules.listing_contacts)
        .join(organized_pages.withColumn("marked", lit(1)), KEY, "left")
    )
    non_listing_contacts = materialize(
        lookup_join(page_contacts, non_listing_pages, KEY)
    )
    page_count = col("pages").cast("double")
    shared_contacts = (
        non_listing_contacts.where("contacts > 1")
        .groupBy("contact", "company")
        .agg(count("*").alias("pages"), count("marked").alias("marked"))
        .groupBy("contact")
        .agg(
            (F.sum(page_count) ** 2 / F.sum(page_count**2)).alias("companies"),
            (F.sum("marked") / F.sum(page_count)).alias("organized_share"),
        )
        .where(col("companies") > rules.mixed_company)
        .where(col("organized_share") < rules.organized_share)
    )
    return lookup_join(
        non_listing_contacts, shared_contacts, ["contact"], "left"
    ).where("companies IS NULL")
