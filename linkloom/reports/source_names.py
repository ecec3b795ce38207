"""Validate the manually maintained source registry against the data."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    explode,
    expr,
    length,
    levenshtein,
    min_by,
    sequence,
    shiftright,
    struct,
    when,
    zeroifnull,
)

from linkloom.functions.keys import is_integer_key, key_order, key_text
from linkloom.functions.payloads import normalize_text
from linkloom.operators.balance import balanced_join
from linkloom.operators.linking import HAS_KEY
from linkloom.sources.registry import SourceRegistry
from linkloom.sources.scratch import materialize


def find_unknown_names(
    extractions: DataFrame, registry: SourceRegistry, max_distance: int = 2
) -> DataFrame:
    """Return unregistered source names, each with its closest fuzzy match in the registry.

    Names are compared by edit distance, ignoring surrounding spaces and ASCII case. Length is the
    blocking key: pairs whose lengths differ by more than `max_distance` cannot match, so they
    are never compared.
    """
    normalized = normalize_text(col("source_name"))
    unknown_names = (
        extractions.where("source_id IS NULL")
        .groupBy("source_name")
        .agg(
            count("*").alias("extractions"),
            count_distinct("crawl_key").alias("page_count"),
        )
        .withColumns({"folded": normalized, "length": length(normalized)})
    )
    lengths = sequence(
        length(normalized) - max_distance, length(normalized) + max_distance
    )
    candidates = registry.entries.select(
        "source_id",
        col("source_name").alias("suggestion"),
        normalized.alias("folded_suggestion"),
        explode(lengths).alias("length"),
    )
    match = when(col("distance") >= 0, struct("distance", "source_id", "suggestion"))
    return (
        unknown_names.join(candidates, "length", "left")
        .withColumn(
            "distance", levenshtein("folded", "folded_suggestion", max_distance)
        )
        .groupBy("source_name", "extractions", "page_count")
        .agg(F.min(match).alias("best"))
        .select(
            "source_name",
            "extractions",
            "page_count",
            "best.suggestion",
            "best.distance",
        )
    )


def inferred_ids(
    extractions: DataFrame, records: DataFrame, registry: SourceRegistry
) -> DataFrame:
    """Infer each source name's id from the crawled source that shares the most crawl ids with it.

    Ties go to the smallest id. `agrees` indicates whether the result matches the registry. Crawl
    ids repeat across sources, so they are compared as 64-bit bitmaps rather than individually.
    """
    extracted_bitmaps = materialize(
        _build_id_bitmaps(extractions, "source_name", "extracted")
    )
    integer_keyed = records.where(HAS_KEY).where(is_integer_key(col("source_key")))
    shared_count = col("shared_ids")
    sort_key = struct(-shared_count, key_order(col("source_key")))
    best_matches = (
        balanced_join(
            extracted_bitmaps,
            _build_id_bitmaps(integer_keyed, "source_key", "crawled"),
            ["block"],
        )
        .groupBy("source_name", "source_key")
        .agg(expr("sum(bit_count(extracted & crawled))").alias("shared_ids"))
        .where(shared_count > 0)
        .groupBy("source_name")
        .agg(
            key_text(min_by("source_key", sort_key)).alias("best_source_id"),
            F.max(shared_count).alias("shared_ids"),
        )
    )
    page_counts = extracted_bitmaps.groupBy("source_name").agg(
        expr("sum(bit_count(extracted)) AS page_count")
    )
    return registry.resolve(
        page_counts.join(best_matches, "source_name", "left")
    ).select(
        "source_name",
        "page_count",
        "best_source_id",
        zeroifnull("shared_ids").alias("shared_ids"),
        (col("best_source_id") == col("source_id").cast("string")).alias("agrees"),
    )


def _build_id_bitmaps(df: DataFrame, group_col: str, bitmap_col: str) -> DataFrame:
    """Encode each group's distinct crawl ids as one bitmap per `block` of 64 consecutive integers.

    String ids and integers that exceed 64 bits each get their own block.
    """
    crawl_key = col("crawl_key")
    numeric_id = when(is_integer_key(crawl_key), key_text(crawl_key).try_cast("long"))
    block = coalesce(shiftright("number", 6).cast("string"), crawl_key).alias("block")
    return (
        df.withColumn("number", numeric_id)
        .groupBy(group_col, block)
        .agg(
            expr("bit_or(shiftleft(1L, int(coalesce(number & 63, 0))))").alias(
                bitmap_col
            )
        )
    )
