"""Data profiling and quality checks for the inputs and output documents."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    concat,
    count,
    count_distinct,
    inline,
    length,
    lit,
    map_entries,
    map_from_arrays,
    size,
    struct,
    substring_index,
    transform,
    trim,
    when,
)

from linkloom.functions.documents import VALUE_PREFIX, key_member_type
from linkloom.functions.keys import KEY
from linkloom.functions.payloads import payload_values
from linkloom.operators.linking import HAS_KEY
from linkloom.sources.lanes import FAIL, SUCCESS


def find_key_conflicts(records: DataFrame) -> DataFrame:
    """Return keys with multiple records. `both_lanes` is true if only some of them have ad ids."""
    return (
        records.where(HAS_KEY)
        .groupBy(*KEY)
        .agg(
            count("*").alias("record_count"),
            count_distinct("ad_id").alias("ad_count"),
            count_distinct("url").alias("url_count"),
            count("ad_id").between(1, count("*") - 1).alias("both_lanes"),
        )
        .where("record_count > 1")
    )


def find_url_problems(records: DataFrame) -> DataFrame:
    """Return records whose URL is missing or differs from the first field of their `line`."""
    problem = when(col("url").isNull(), "no_url").otherwise("different")
    line_url = substring_index("line", "\t", 1).alias("line_url")
    url_checks = records.select(line_url, "url", "ad_id", problem.alias("problem"))
    return url_checks.where("url IS DISTINCT FROM line_url")


def profile_payloads(extractions: DataFrame) -> DataFrame:
    """Profile duplicates, empty and padded values, and maximum length per kind and value count."""
    payload_counts = extractions.groupBy(
        "kind", "source_name", "crawl_key", "payload"
    ).count()
    occurrences = col("count")
    empty_count = size(F.filter("values", lambda value: value == ""))
    padded_count = size(F.filter("values", lambda value: value != trim(value)))
    return (
        payload_counts.withColumn("values", payload_values(col("payload")))
        .groupBy("kind", size("values").alias("value_count"))
        .agg(
            F.sum(occurrences).alias("extractions"),
            count("*").alias("distinct_facts"),
            F.sum(occurrences * empty_count).alias("empty_values"),
            F.sum(occurrences * padded_count).alias("padded_values"),
            F.max(length("payload")).alias("longest_payload"),
        )
    )


def profile_document_fields(
    extractions: DataFrame, records: DataFrame, value_prefix: str = VALUE_PREFIX
) -> DataFrame:
    """Count the output documents containing each field, per kind, lane and JSON type.

    No documents are built. Each side of the join is pre-aggregated by key and document shape,
    the counts are multiplied, and only the few distinct shapes are exploded into fields.
    """
    fields = concat(
        map_entries("key_types"),
        transform(
            "filled",
            lambda position: struct(
                concat(lit(value_prefix), position.cast("string")).alias("key"),
                lit("string").alias("value"),
            ),
        ),
    )
    field_counts = (
        _count_document_shapes(extractions, records)
        .select(
            "kind", "lane", "documents", inline(fields).alias("member", "json_type")
        )
        .where("json_type IS NOT NULL")
        .groupBy("kind", "lane", "member", "json_type")
        .agg(F.sum("documents").alias("doc_count"))
    )
    # Every document has a sourceName, so the maximum count is the total document count.
    total_documents = F.max("doc_count").over(Window.partitionBy("kind", "lane"))
    return field_counts.withColumn("share", col("doc_count") / total_documents)


def _count_document_shapes(extractions: DataFrame, records: DataFrame) -> DataFrame:
    """Count documents by the types of their fixed fields and their non-empty value positions."""
    positions = transform(
        payload_values(col("payload")),
        lambda value, index: when(value != "", index + 1),
    )
    line_counts = extractions.groupBy(
        *KEY, "kind", array_compact(positions).alias("filled")
    ).count()
    record_counts = (
        records.where(HAS_KEY)
        .groupBy(*KEY, "ad_id_type", "url_type")
        .agg(count("*").alias("record_count"))
    )
    field_types = {
        "sourceId": key_member_type(col("source_key")),
        "sourceName": lit("string"),
        "crawlId": key_member_type(col("crawl_key")),
        "adId": col("ad_id_type"),
        "url": col("url_type"),
    }
    return (
        line_counts.join(record_counts, KEY, "left")
        .withColumns(field_types)
        .groupBy("kind", "filled", *field_types)
        .agg(F.sum(col("count") * coalesce("record_count", lit(1))).alias("documents"))
        .withColumns(
            {
                "lane": when(col("adId").isNull(), FAIL).otherwise(SUCCESS),
                "key_types": map_from_arrays(
                    lit(list(field_types)), array(*field_types)
                ),
            }
        )
    )
