"""Reports on missing data that prevents linking, as backlogs for the crawler and extractor."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_except,
    col,
    count,
    least,
    lit,
    max_by,
    min_by,
    size,
    when,
)

from linkloom.functions.keys import KEY, is_integer_key, key_order, key_text
from linkloom.functions.payloads import KINDS
from linkloom.operators.balance import lookup_join
from linkloom.operators.linking import HAS_AD, HAS_KEY, with_coerced_keys
from linkloom.operators.ordering import running_sum
from linkloom.operators.tallies import compute_link_counts
from linkloom.sources.registry import SourceRegistry
from linkloom.sources.scratch import materialize

# The extractor should emit these kinds for every page.
EXPECTED_KINDS = ("flag", "service")


def find_unlinked_pages(
    extractions: DataFrame, records: DataFrame, registry: SourceRegistry
) -> DataFrame:
    """Return unlinked pages that have extractions, each with the first `reason` that applies.

    no_ad_id             matching records exist, but none has an ad id
    unknown_source       the source name is not in the registry
    quoted_key           a record would match if its quoted keys were coerced to numbers
    source_not_crawled   the crawl has no records for the source
    page_not_crawled     the crawl has records for the source, but not for this page
    """
    keyed_records = materialize(records.where(HAS_KEY).select(*KEY, "ad_id"))
    coerced_keys = (
        with_coerced_keys(keyed_records)
        .where("coerced")
        .select(*KEY, "coerced")
        .distinct()
    )
    # Filter to registered sources so the result is bounded by the registry size.
    crawled_sources = (
        keyed_records.join(registry.keys(), "source_key", "left_semi")
        .select("source_key", lit(True).alias("source_crawled"))
        .distinct()
    )
    reason = (
        when(col("record_count") > 0, "no_ad_id")
        .when(~is_integer_key(col("source_key")), "unknown_source")
        .when(col("coerced"), "quoted_key")
        .when(col("source_crawled"), "page_not_crawled")
        .otherwise("source_not_crawled")
    )
    return (
        compute_link_counts(extractions, keyed_records)
        .where("linked = 0")
        .join(coerced_keys, KEY, "left")
        .transform(registry.with_names)
        .join(crawled_sources, "source_key", "left")
        .select(
            "source_name",
            key_text(col("crawl_key")).alias("crawl_id"),
            reason.alias("reason"),
            "extractions",
        )
    )


def find_uncrawled_ranges(
    extractions: DataFrame, records: DataFrame, registry: SourceRegistry
) -> DataFrame:
    """Return the integer id ranges of extracted but uncrawled pages, per registered source.

    Only a crawled page ends a range; a gap in the ids does not. Uses gaps-and-islands grouping:
    pages in the same range have the same running count of crawled pages.
    """
    crawl_key = col("crawl_key")
    integer_keyed = extractions.where(
        col("source_id").isNotNull() & is_integer_key(crawl_key)
    )
    pages = registry.with_names(compute_link_counts(integer_keyed, records)).select(
        "source_name",
        key_text(crawl_key).alias("crawl_id"),
        key_order(crawl_key).alias("id_order"),
        "extractions",
        least("record_count", lit(1)).alias("crawled"),
    )
    return (
        running_sum(pages, ["source_name"], ["id_order"], "crawled", "crawled_before")
        .where("crawled = 0")
        .groupBy("source_name", "crawled_before")
        .agg(
            min_by("crawl_id", "id_order").alias("first_crawl_id"),
            max_by("crawl_id", "id_order").alias("last_crawl_id"),
            count("*").alias("page_count"),
            F.sum("extractions").alias("extractions"),
        )
        .drop("crawled_before")
    )


def find_incomplete_ads(
    extractions: DataFrame,
    records: DataFrame,
    expected_kinds: Sequence[str] = EXPECTED_KINDS,
) -> DataFrame:
    """Return crawled ads missing an expected kind, with their minimum URL and the kinds found."""
    kind_flags = (F.max(col("kind") == kind).alias(kind) for kind in KINDS)
    kinds_found = array_compact(
        array(*(when(F.max(kind), kind) for kind in sorted(KINDS)))
    )
    ads = records.where(HAS_AD).select(*KEY, "ad_id", "url")
    return (
        lookup_join(ads, extractions.groupBy(*KEY).agg(*kind_flags), KEY, "left")
        .groupBy("ad_id")
        .agg(F.min("url").alias("url"), kinds_found.alias("kinds_found"))
        .where(size(array_except(lit(list(expected_kinds)), "kinds_found")) > 0)
    )
