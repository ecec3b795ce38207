"""Reports on phone numbers and email addresses across pages, ads and sources."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    count_distinct,
    desc,
    explode,
    posexplode,
    row_number,
    size,
    sort_array,
)

from linkloom.functions.keys import KEY
from linkloom.operators.balance import balanced_join
from linkloom.operators.linking import distinct_key_ads
from linkloom.operators.values import extract_contact_mentions
from linkloom.sources.scratch import materialize


def build_contact_postings(extractions: DataFrame, records: DataFrame) -> DataFrame:
    """Return one row per contact, source and ad. Uses no arrays, so it scales to any ad count."""
    pages = (
        extract_contact_mentions(extractions)
        .select("contact", "source_name", *KEY)
        .distinct()
    )
    return balanced_join(pages, distinct_key_ads(records), KEY).drop(*KEY).distinct()


def build_contact_lookup(extractions: DataFrame, records: DataFrame) -> DataFrame:
    """Return each contact's page and source counts, ad ids, and first and last seen times.

    Unlinked contacts are included. Counting and deduplication are distributed across all tasks.
    Only a contact's final `ad_ids` are collected into an array, which must fit in a single row;
    `build_contact_postings` has no such limit.
    """
    pages = materialize(
        extract_contact_mentions(extractions)
        .groupBy("contact", *KEY)
        .agg(
            F.min("extracted_at").alias("first_seen"),
            F.max("extracted_at").alias("last_seen"),
        )
    )
    contact_stats = pages.groupBy("contact").agg(
        count("*").alias("page_count"),
        count_distinct("source_key").alias("source_count"),
        F.min("first_seen").alias("first_seen"),
        F.max("last_seen").alias("last_seen"),
    )
    contact_ads = (
        balanced_join(pages.select("contact", *KEY), distinct_key_ads(records), KEY)
        .drop(*KEY)
        .distinct()
        .groupBy("contact")
        .agg(sort_array(collect_list("ad_id")).alias("ad_ids"))
    )
    return contact_stats.join(contact_ads, "contact", "left").select(
        "contact",
        "page_count",
        "source_count",
        coalesce("ad_ids", array()).alias("ad_ids"),
        "first_seen",
        "last_seen",
    )


def top_contacts(
    extractions: DataFrame, records: DataFrame, top_n: int = 10
) -> DataFrame:
    """Return the `top_n` contacts by ad count for each source.

    Spark applies the limit within each task before the shuffle, so large sources stay cheap.
    """
    rank_window = Window.partitionBy("source_name").orderBy(desc("ad_count"), "contact")
    return (
        build_contact_postings(extractions, records)
        .groupBy("source_name", "contact")
        .agg(count("*").alias("ad_count"))
        .withColumn("place", row_number().over(rank_window))
        .where(col("place") <= top_n)
        .select("source_name", "place", "contact", "ad_count")
    )


def source_overlap(extractions: DataFrame) -> DataFrame:
    """Return the shared contact count and Jaccard index per overlapping registered source pair.

    Contacts are first counted per combination of sources. Only those combinations, whose length
    is bounded by the registry size, are exploded into source pairs.
    """
    combination_counts = (
        extract_contact_mentions(extractions.where("source_id IS NOT NULL"))
        .groupBy("contact")
        .agg(sort_array(collect_set("source_name")).alias("sources"))
        .groupBy("sources")
        .count()
    )
    remaining_sources = F.slice("sources", col("index") + 1, size("sources"))
    pair_counts = (
        combination_counts.select("*", posexplode("sources").alias("index", "source_a"))
        .select("source_a", explode(remaining_sources).alias("source_b"), "count")
        .groupBy("source_a", "source_b")
        .agg(F.sum("count").alias("shared_contacts"))
    )
    # A source's largest overlap is with itself, so the maximum is its total contact count.
    shared = col("shared_contacts")
    size_a, size_b = (
        F.max(shared).over(Window.partitionBy(s)) for s in ("source_a", "source_b")
    )
    with_jaccard = pair_counts.withColumn(
        "jaccard", shared / (size_a + size_b - shared)
    )
    return with_jaccard.where("source_a != source_b")
