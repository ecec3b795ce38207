"""The delivery archive: a directory of Parquet tables that store every raw line unmodified."""

from collections.abc import Sequence
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from linkloom.operators.balance import ensure_min_partitions
from linkloom.operators.parsing import (
    parse_keyed_extractions,
    parse_crawl_lines,
    parse_extraction_lines,
    parse_marker_lines,
    filter_well_formed,
)
from linkloom.sources.lines import pairs_as_lines
from linkloom.sources.registry import REGISTRY_SCHEMA, SourceRegistry

EXTRACTION_LINES_SCHEMA = (
    "kind STRING, line STRING, extracted_at TIMESTAMP, delivered_on DATE"
)
CRAWL_LINES_SCHEMA = "line STRING, crawled_at TIMESTAMP, delivered_on DATE"

TABLE_SCHEMAS = {
    "extraction_lines": EXTRACTION_LINES_SCHEMA,
    "marker_lines": EXTRACTION_LINES_SCHEMA,
    "crawl_lines": CRAWL_LINES_SCHEMA,
    "recrawl_pairs": "url_key STRING, doc STRING, crawled_at TIMESTAMP, delivered_on DATE",
    "source_registry": REGISTRY_SCHEMA,
    "registry_proposals": REGISTRY_SCHEMA,
    "pair_reviews": "review_id BIGINT, page_a STRING, page_b STRING, same_advertiser BOOLEAN",
}


class Archive:
    """Raw and parsed views of the tables in an archive directory."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    def path(self, table: str) -> str:
        """Return the path to a table."""
        return f"{self.folder}/{table}.parquet"

    def table(self, name: str) -> DataFrame:
        """Read a raw table with its declared schema."""
        return self.spark.read.schema(TABLE_SCHEMAS[name]).parquet(self.path(name))

    def lines(self, name: str) -> DataFrame:
        """Read a table of raw lines with enough partitions to parse it on all cores."""
        return ensure_min_partitions(self.table(name), by=["_metadata.row_index"])

    @cached_property
    def registry(self) -> SourceRegistry:
        """The validated source registry."""
        return SourceRegistry.read(self.spark, self.path("source_registry"))

    def extractions_by_name(self) -> DataFrame:
        """Return well-formed extractions without resolving source IDs."""
        return filter_well_formed(
            parse_extraction_lines(self.lines("extraction_lines"))
        )

    def extractions(self) -> DataFrame:
        """Return well-formed extractions with their join keys."""
        return parse_keyed_extractions(self.lines("extraction_lines"), self.registry)

    def markers(self) -> DataFrame:
        """Return well-formed markers with their page identifiers."""
        return filter_well_formed(parse_marker_lines(self.table("marker_lines"))).drop(
            "line"
        )

    def records(self, page_members: Sequence[str] = ()) -> DataFrame:
        """Return well-formed records from the initial crawl."""
        return filter_well_formed(
            parse_crawl_lines(self.lines("crawl_lines"), page_members)
        )

    def recrawl_records(self) -> DataFrame:
        """Return well-formed records from the recrawl."""
        lines = pairs_as_lines(self.lines("recrawl_pairs"), "url_key", "doc")
        return filter_well_formed(parse_crawl_lines(lines))

    def all_records(self) -> DataFrame:
        """Return the union of the initial crawl and recrawl records."""
        return self.records().unionByName(self.recrawl_records())
