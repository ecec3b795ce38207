"""Batch jobs that write a table once and return the persisted result."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from linkloom.archive import Archive
from linkloom.functions.keys import KEY
from linkloom.operators.linking import link
from linkloom.operators.parsing import (
    CRAWL_FEED,
    parse_crawl_lines,
    parse_extraction_lines,
    rejects,
)
from linkloom.plans import staging
from linkloom.plans.all_kinds import select_linked_columns
from linkloom.plans.deliveries import link_clean_deliveries
from linkloom.plans.key_order import build_key_index, write_in_key_order
from linkloom.plans.markers import link_marker_lines
from linkloom.reports.ads import build_ad_profiles
from linkloom.reports.contacts import build_contact_lookup
from linkloom.sources.scratch import new_run_folder, scratch_scope
from linkloom.sources.tables import save_table


def extraction_staging(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Parse all extraction lines into a typed staging table that downstream jobs can reuse."""
    archive = Archive(spark, archive_dir)
    paths = _table_and_quarantine_paths(spark, "extractions")
    lines = archive.lines("extraction_lines")
    return staging.stage_extractions(lines, archive.registry, *paths).rows


def crawl_index_build(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Build a compact crawl index of join keys, ad ids and URLs."""
    lines = Archive(spark, archive_dir).lines("crawl_lines")
    index = staging.build_crawl_index(
        lines, *_table_and_quarantine_paths(spark, "crawl-index")
    )
    return index.rows.select(*KEY, "ad_id", "url", "crawled_at", "delivered_on")


def link_staged_tables(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Stage the extractions, index the crawl, and link the two without rereading the raw lines."""
    archive = Archive(spark, archive_dir)
    staged = extraction_staging(spark, archive_dir)
    paths = _table_and_quarantine_paths(spark, "crawl-index")
    index = staging.build_crawl_index(archive.lines("crawl_lines"), *paths)
    return select_linked_columns(
        link(staging.resolve_staged_extractions(staged, archive.registry), index)
    )


def quarantine_bad_lines(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Record each malformed line's reject reason and fingerprint, without exposing its content."""
    archive = Archive(spark, archive_dir)
    extraction_rejects = rejects(
        parse_extraction_lines(archive.lines("extraction_lines")), col("kind")
    )
    crawl_rejects = rejects(
        parse_crawl_lines(archive.lines("crawl_lines")), lit(CRAWL_FEED)
    )
    return staging.write_quarantine(
        extraction_rejects.union(crawl_rejects), new_run_folder(spark, "quarantine")
    ).rows


def link_markers(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Link markers (key-only extraction kinds) to crawled ads."""
    archive = Archive(spark, archive_dir)
    return link_marker_lines(
        archive.table("marker_lines"),
        archive.lines("crawl_lines"),
        archive.registry,
        *_table_and_quarantine_paths(spark, "markers"),
    )


def link_strict_deliveries(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Link only deliveries with no malformed lines and return each delivery's validation result."""
    archive = Archive(spark, archive_dir)
    return link_clean_deliveries(
        archive.lines("extraction_lines"),
        archive.lines("crawl_lines"),
        archive.registry,
        new_run_folder(spark, "strict"),
    ).drop("faults")


def sort_inputs_by_key(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Write both parsed inputs sorted by key and return each key's start position in the files."""
    archive = Archive(spark, archive_dir)
    folder = new_run_folder(spark, "key-order")

    def write_and_index(side: str, df: DataFrame) -> DataFrame:
        sorted_files = write_in_key_order(df, f"{folder}/{side}")
        return build_key_index(sorted_files).select(lit(side).alias("side"), "*")

    with scratch_scope(spark):
        records = staging.parse_crawl_once(archive.lines("crawl_lines")).records.rows
        return write_and_index("extraction", archive.extractions()).union(
            write_and_index("crawl", records)
        )


def ad_profiles(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Aggregate linked extractions of all kinds into one row per ad."""
    archive = Archive(spark, archive_dir)
    with scratch_scope(spark):
        profiles = build_ad_profiles(archive.extractions(), archive.records())
        return save_table(profiles, new_run_folder(spark, "ad-profiles"))


def contact_index(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Build the lookup table from each phone number or email address to its ads."""
    archive = Archive(spark, archive_dir)
    with scratch_scope(spark):
        lookup = build_contact_lookup(archive.extractions(), archive.records())
        return save_table(lookup, new_run_folder(spark, "contact-index"))


def _table_and_quarantine_paths(spark: SparkSession, name: str) -> tuple[str, str]:
    folder = new_run_folder(spark, name)
    return f"{folder}/table", f"{folder}/quarantine"
