"""Queries that return the extraction-to-crawl join and its variants as DataFrames."""

from pyspark.sql import DataFrame, SparkSession

from linkloom.archive import Archive
from linkloom.functions.documents import document, row_key
from linkloom.operators import linking
from linkloom.operators.as_of import link_as_of
from linkloom.operators.sampling import sample_keys
from linkloom.operators.values import explode_payload_values

_EXTRACTION_COLUMNS = ("kind", "source_name", "crawl_id", "payload")


def link_left_outer(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Left join extractions to crawl records and label each row with its lane."""
    archive = Archive(spark, archive_dir)
    joined = linking.link(archive.extractions(), archive.records())
    return joined.select(*_EXTRACTION_COLUMNS, "ad_id", "url", "lane")


def keyed_documents(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Return each joined row's key and JSON document, for consumers that don't need files."""
    archive = Archive(spark, archive_dir)
    joined = linking.link(
        archive.extractions(), archive.records(), linking.TYPED_RECORD_COLUMNS
    )
    return joined.select("kind", "lane", row_key(), document())


def link_coerced_keys(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Link with quoted numeric keys coerced to numbers. `coerced` flags the additional matches."""
    archive = Archive(spark, archive_dir)
    records = linking.with_coerced_keys(archive.records())
    joined = linking.link(archive.extractions(), records, ["ad_id", "url", "coerced"])
    return joined.fillna(False, ["coerced"]).select(
        *_EXTRACTION_COLUMNS, "ad_id", "url", "lane", "coerced"
    )


def link_key_sample(
    spark: SparkSession, archive_dir: str, fraction: float = 0.1
) -> DataFrame:
    """Link a deterministic sample of the join keys (10% by default)."""
    archive = Archive(spark, archive_dir)
    joined = linking.link(
        sample_keys(archive.extractions(), fraction),
        sample_keys(archive.records(), fraction),
    )
    return joined.select(
        "kind", "source_key", "crawl_key", "payload", "ad_id", "url", "lane"
    )


def link_newest_record(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Return one row per extraction, joined to the latest usable record for its page."""
    archive = Archive(spark, archive_dir)
    joined = linking.link_latest(archive.extractions(), archive.records())
    return joined.select(
        *_EXTRACTION_COLUMNS, "candidates", "ad_id", "url", "crawled_at"
    )


def link_as_of_extraction(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Return one row per extraction, joined to its page version as of the extraction time."""
    archive = Archive(spark, archive_dir)
    extractions = archive.extractions().drop("delivered_on", "source_id")
    joined = link_as_of(extractions, archive.records())
    return joined.select(
        *_EXTRACTION_COLUMNS, "extracted_at", "ad_id", "url", "crawled_at", "lane"
    )


def extraction_positions(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Explode success-lane payloads into one row per value, with its position in the payload."""
    archive = Archive(spark, archive_dir)
    joined = linking.link(
        archive.extractions(), archive.records().where(linking.HAS_AD)
    )
    exploded = explode_payload_values(joined.where(linking.HAS_AD))
    return exploded.select("kind", "ad_id", "url", "pos", "value")
