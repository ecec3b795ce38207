"""Graph queries that group ads and pages across the whole archive."""

from pyspark.sql import DataFrame, SparkSession

from linkloom.archive import Archive
from linkloom.graph import groups
from linkloom.graph.communities import detect_communities
from linkloom.operators.linking import distinct_key_ads
from linkloom.sources.scratch import store


def ad_identity_groups(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Assign one stable id to all versions and reposts of an ad, across both crawls."""
    return groups.identity_groups(Archive(spark, archive_dir).all_records())


def ad_contact_clusters(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Cluster ads that are connected through shared contacts."""
    archive = Archive(spark, archive_dir)
    return groups.contact_clusters(
        archive.extractions(), store(distinct_key_ads(archive.records()))
    )


def advertiser_communities(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Split contact clusters into likely advertisers and agencies using community detection."""
    archive = Archive(spark, archive_dir)
    markers = archive.registry.resolve(archive.markers())
    return detect_communities(
        archive.extractions(), markers, store(distinct_key_ads(archive.records()))
    )


def marker_groups(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Group marked pages that share contacts, separately for each marker kind."""
    archive = Archive(spark, archive_dir)
    return groups.marked_page_groups(archive.markers(), archive.extractions_by_name())


def marker_neighbourhood(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Find all pages within three shared-contact hops of a page marked as organized."""
    archive = Archive(spark, archive_dir)
    organized_markers = archive.markers().where("kind = 'organized'")
    return groups.marked_neighbourhood(organized_markers, archive.extractions_by_name())
