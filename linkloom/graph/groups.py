"""Group versions of the same ad, and cluster ads and marked pages by shared contacts."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat,
    count,
    explode,
    lit,
    substring_index,
)

from linkloom.functions.keys import KEY, key_label, page_label, parse_page_label
from linkloom.graph.components import connected_components, add_group_ids
from linkloom.graph.reach import find_nearest_origins
from linkloom.operators.balance import lookup_join
from linkloom.operators.linking import HAS_AD
from linkloom.operators.values import extract_contact_mentions
from linkloom.sources.scratch import materialize, store
from linkloom.sources.tables import Stored


def identity_groups(records: DataFrame) -> DataFrame:
    """Group ads whose records share a key or URL, directly or transitively."""
    tokens = array(
        _namespaced_token("key", key_label()), _namespaced_token("url", col("url"))
    )
    memberships = records.where(HAS_AD).select(
        col("ad_id").alias("node"), explode(tokens).alias("token")
    )
    groups = add_group_ids(connected_components(memberships), group_size=count("*"))
    return groups.select(col("node").alias("ad_id"), "group_id", "group_size")


def contact_components(page_contacts: DataFrame, ads: Stored) -> DataFrame:
    """Compute `connected_components` for ads with a contact, given (key, `contact`) rows.

    A page's contacts link to its minimum ad ID, and its other ads link through the page key, so
    the row count grows with ads + contacts rather than ads * contacts. Each contact is counted in
    `contacts` for exactly one ad, so the column can be summed per component.
    """
    min_ads = ads.rows.groupBy(*KEY).agg(F.min("ad_id").alias("node"))
    ad_contacts = materialize(
        lookup_join(page_contacts.select(*KEY, "contact"), min_ads, KEY).distinct()
    )
    by_contact = ad_contacts.select(
        "node", _namespaced_token("contact", col("contact")).alias("token")
    )
    by_page = lookup_join(ads.rows, ad_contacts.select(*KEY).distinct(), KEY).select(
        "ad_id", _namespaced_token("key", key_label())
    )
    contact_counts = (
        ad_contacts.groupBy("contact")
        .agg(F.min("node").alias("node"))
        .groupBy("node")
        .agg(count("*").alias("contacts"))
    )
    return connected_components(by_contact.union(by_page)).join(
        contact_counts, "node", "left"
    )


def contact_clusters(extractions: DataFrame, ads: Stored) -> DataFrame:
    """Cluster ads by shared contacts, with no frequency cap. `ads` holds `distinct_key_ads`."""
    clusters = add_group_ids(
        contact_components(extract_contact_mentions(extractions), ads),
        ad_count=count("*"),
        contact_count=F.sum("contacts"),
    )
    return clusters.selectExpr(
        "node AS ad_id", "group_id AS cluster_id", "ad_count", "contact_count"
    )


def marked_page_groups(markers: DataFrame, extractions: DataFrame) -> DataFrame:
    """Group marked pages by shared contacts, separately for each marker kind."""
    marked_pages = store(markers.select("kind", page_label().alias("page")).distinct())
    contacts = extract_contact_mentions(extractions).select(
        page_label().alias("page"), "contact"
    )
    memberships = (
        lookup_join(contacts, marked_pages, ["page"])
        .unionByName(marked_pages.rows, allowMissingColumns=True)
        .select(
            concat("kind", lit("\t"), "page").alias("node"),
            concat("kind", lit("\t"), "contact").alias("token"),
        )
    )
    return add_group_ids(
        connected_components(memberships), group_size=count("*")
    ).select(
        substring_index("node", "\t", 1).alias("kind"),
        *parse_page_label(substring_index("node", "\t", -1)),
        substring_index("group_id", "\t", -1).alias("group_id"),
        "group_size",
    )


def marked_neighbourhood(
    markers: DataFrame, extractions: DataFrame, max_hops: int = 3
) -> DataFrame:
    """Return pages within `max_hops` contact hops of a marked page, with the nearest `origin`."""
    node = page_label().alias("node")
    memberships = extract_contact_mentions(extractions).select(
        node, col("contact").alias("token")
    )
    reachable = find_nearest_origins(memberships, markers.select(node), max_hops)
    return reachable.select(*parse_page_label(col("node")), "hops", "origin")


def _namespaced_token(namespace: str, value: Column) -> Column:
    """Prefix a value with a namespace so token types cannot collide. Nulls stay null."""
    return concat(lit(f"{namespace} "), value)
