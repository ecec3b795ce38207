"""Reports over the whole archive."""

from pyspark.sql import DataFrame, SparkSession

from linkloom.archive import Archive
from linkloom.operators.parsing import parse_extraction_lines
from linkloom.operators.proposals import validate_proposals
from linkloom.reports import (
    ads,
    contacts,
    estimates,
    gaps,
    quality,
    source_names,
    yields,
)
from linkloom.sources.scratch import new_run_folder
from linkloom.sources.tables import save_table


def yield_by_kind(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Report input size, row counts per lane and link yield for each extraction kind."""
    archive = Archive(spark, archive_dir)
    parsed = parse_extraction_lines(archive.lines("extraction_lines"))
    return yields.link_yield_by_kind(parsed, archive.records(), archive.registry)


def yield_by_source(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Report line-level and page-level link yield for each source."""
    archive = Archive(spark, archive_dir)
    return yields.link_yield_by_source(
        archive.extractions(), archive.records(), archive.registry
    )


def yield_daily_trend(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Compare each source's daily link yield with the preceding week to detect crawler outages."""
    archive = Archive(spark, archive_dir)
    return yields.link_yield_by_day(archive.extractions(), archive.records())


def link_wait_days(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Report the latency from extraction to a usable record, to help size the retry window."""
    archive = Archive(spark, archive_dir)
    return yields.link_latency_by_kind(archive.extractions(), archive.all_records())


def compare_crawl_sets(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Compare link coverage between the initial crawl and the recrawl, including ad mismatches."""
    archive = Archive(spark, archive_dir)
    crawls = archive.records(), archive.recrawl_records()
    return yields.compare_crawls(archive.extractions(), *crawls, archive.registry)


def heaviest_join_keys(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Return the top 100 pages by joined row count."""
    archive = Archive(spark, archive_dir)
    return yields.top_pages_by_joined_rows(
        archive.extractions(), archive.records(), archive.registry
    )


def unlinked_reasons(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Report the failure reason for each unlinked page."""
    archive = Archive(spark, archive_dir)
    return gaps.find_unlinked_pages(
        archive.extractions(), archive.records(), archive.registry
    )


def missing_crawl_ranges(spark: SparkSession, archive_dir: str) -> DataFrame:
    """List the crawler backlog: contiguous ranges of extracted pages missing from the crawl."""
    archive = Archive(spark, archive_dir)
    return gaps.find_uncrawled_ranges(
        archive.extractions(), archive.records(), archive.registry
    )


def ads_missing_extractions(spark: SparkSession, archive_dir: str) -> DataFrame:
    """List the extractor backlog: crawled ads missing a flag or service extraction."""
    archive = Archive(spark, archive_dir)
    return gaps.find_incomplete_ads(archive.extractions(), archive.records())


def registry_check(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Return the validation result for each proposed registry entry."""
    archive = Archive(spark, archive_dir)
    return validate_proposals(archive.table("registry_proposals"), archive.registry)


def unknown_source_names(spark: SparkSession, archive_dir: str) -> DataFrame:
    """List source names missing from the registry, with their most likely spelling corrections."""
    archive = Archive(spark, archive_dir)
    return source_names.find_unknown_names(archive.extractions(), archive.registry)


def infer_source_ids(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Infer an id for each source name from the data and compare it with the registry."""
    archive = Archive(spark, archive_dir)
    extractions = archive.extractions_by_name()
    return source_names.inferred_ids(extractions, archive.records(), archive.registry)


def crawl_key_conflicts(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Find duplicate crawl keys, which cause join fan-out."""
    return quality.find_key_conflicts(Archive(spark, archive_dir).records())


def url_field_audit(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Find records whose URL is missing or differs from the first field of the raw line."""
    return quality.find_url_problems(Archive(spark, archive_dir).records())


def payload_quality(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Profile the payload structure for each extraction kind."""
    return quality.profile_payloads(Archive(spark, archive_dir).extractions_by_name())


def document_member_census(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Profile the fields of the output documents by JSON type and frequency."""
    archive = Archive(spark, archive_dir)
    return quality.profile_document_fields(archive.extractions(), archive.records())


def hourly_rates_by_source(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Summarize the hourly rates of linked offers by source and duration."""
    archive = Archive(spark, archive_dir)
    return ads.summarize_hourly_rates(archive.extractions(), archive.records())


def contact_ad_postings(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Return the contact-to-ad lookup in long format: one row per contact, source and ad."""
    archive = Archive(spark, archive_dir)
    return contacts.build_contact_postings(archive.extractions(), archive.records())


def top_contacts_by_source(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Return the top 10 contacts by ad count for each source."""
    archive = Archive(spark, archive_dir)
    return contacts.top_contacts(archive.extractions(), archive.records())


def source_contact_overlap(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Measure cross-posting by counting the contacts shared by each pair of sources."""
    return contacts.source_overlap(Archive(spark, archive_dir).extractions())


def approx_yield_by_kind(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Estimate link yield per kind to within 0.02, without running the full join."""
    archive = Archive(spark, archive_dir)
    lines = archive.table("extraction_lines")
    return estimates.estimate_link_yields(lines, archive.records(), archive.registry)


def approx_distinct_by_source(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Estimate distinct page and contact counts per source from persisted daily sketches."""
    sketches = estimates.daily_sketches(Archive(spark, archive_dir).extractions())
    return estimates.estimate_distinct_counts(
        save_table(sketches, new_run_folder(spark, "daily-sketches"))
    )


def approx_common_contacts(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Find contacts that account for at least 0.1% of all mentions."""
    return estimates.find_frequent_contacts(
        Archive(spark, archive_dir).extractions_by_name()
    )


def approx_rate_quantiles(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Estimate hourly rate percentiles for each source."""
    return estimates.estimate_rate_quantiles(Archive(spark, archive_dir).extractions())
