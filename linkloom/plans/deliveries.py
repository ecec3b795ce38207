"""Strict ingestion: a delivery is linked only if all of its lines are well formed.

A delivery is all lines of one feed (an extraction kind or the crawl) that arrived on one day.
"""

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    lit,
    map_from_entries,
    sort_array,
    struct,
    to_json,
    when,
    zeroifnull,
)

from linkloom.functions.keys import KEY, PAGE
from linkloom.operators.balance import lookup_join
from linkloom.operators.linking import RECORD_COLUMNS, link
from linkloom.operators.parsing import (
    CRAWL_FEED,
    parse_crawl_lines,
    parse_extraction_lines,
)
from linkloom.sources.files import require_new_folders
from linkloom.sources.lanes import LANES, lane_count_expressions
from linkloom.sources.registry import SourceRegistry
from linkloom.sources.scratch import materialize, scratch_scope
from linkloom.sources.tables import write_table

log = logging.getLogger(__name__)

DELIVERY_KEY = ["feed", "delivered_on"]


def link_clean_deliveries(
    extraction_lines: DataFrame,
    crawl_lines: DataFrame,
    registry: SourceRegistry,
    output_dir: str,
) -> DataFrame:
    """Validate all deliveries, link the valid ones, and return one summary row per delivery.

    Writes `deliveries`, with validation results and error counts by reason, and `linked`, with
    both lanes of the accepted deliveries.
    """
    spark = extraction_lines.sparkSession
    require_new_folders(spark, output_dir)
    with scratch_scope(spark):
        parsed = parse_extraction_lines(extraction_lines).withColumnRenamed(
            "kind", "feed"
        )
        extractions = materialize(
            parsed.select(*DELIVERY_KEY, "reason", *PAGE, "crawl_key", "payload")
        )
        crawl = parse_crawl_lines(crawl_lines).withColumn("feed", lit(CRAWL_FEED))
        crawl = materialize(
            crawl.select(*DELIVERY_KEY, "reason", *KEY, *RECORD_COLUMNS)
        )
        validation_results = _validate_deliveries(extractions, crawl)
        validation_table = write_table(
            validation_results, f"{output_dir}/deliveries", **_rejection_metrics()
        )
        log.info(
            "refused deliveries and their faults: %s",
            validation_table.metrics["refused"],
        )
        accepted_keys = validation_table.where("accepted").select(*DELIVERY_KEY)
        valid_extractions, records = (
            lookup_join(df, accepted_keys, DELIVERY_KEY) for df in (extractions, crawl)
        )
        joined = link(registry.resolve(valid_extractions), records, hashed=True)
        output_df = joined.select(
            *DELIVERY_KEY, *PAGE, "payload", *RECORD_COLUMNS, "lane"
        )
        linked_table = write_table(output_df, f"{output_dir}/linked", ["lane"])
    return _with_lane_counts(validation_table.rows, linked_table.rows)


def _validate_deliveries(extractions: DataFrame, crawl: DataFrame) -> DataFrame:
    lines = extractions.select(*DELIVERY_KEY, "reason").union(
        crawl.select(*DELIVERY_KEY, "reason")
    )
    is_malformed = col("reason").isNotNull()
    error_entry = when(is_malformed, struct("reason", "count"))
    return (
        lines.groupBy(*DELIVERY_KEY, "reason")
        .count()
        .groupBy(*DELIVERY_KEY)
        .agg(
            F.sum("count").alias("line_count"),
            F.sum(when(is_malformed, col("count")).otherwise(0)).alias("bad_lines"),
            map_from_entries(sort_array(collect_list(error_entry))).alias("faults"),
        )
        .withColumn("accepted", col("bad_lines") == 0)
    )


def _rejection_metrics() -> dict:
    """Build a metric listing rejected deliveries, bounded to one small entry per feed and day."""
    rejection = when(~col("accepted"), struct(*DELIVERY_KEY, "faults"))
    return {"refused": to_json(collect_list(rejection))}


def _with_lane_counts(validation_results: DataFrame, linked: DataFrame) -> DataFrame:
    counts = linked.groupBy(*DELIVERY_KEY).agg(
        *(expr.alias(lane) for lane, expr in lane_count_expressions().items())
    )
    was_linked = col("accepted") & (col("feed") != CRAWL_FEED)
    return (
        validation_results.join(counts, DELIVERY_KEY, "left")
        .withColumns(
            {f"{lane}_rows": when(was_linked, zeroifnull(lane)) for lane in LANES}
        )
        .drop(*LANES)
    )
