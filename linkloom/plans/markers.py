"""Link the key-only kinds, whose lines identify a page and have no payload."""

import logging

from pyspark.sql import DataFrame

from linkloom.functions.keys import PAGE
from linkloom.operators.linking import RECORD_COLUMNS, link
from linkloom.operators.parsing import prepare_lines_for_link, parse_marker_lines
from linkloom.plans.staging import parse_crawl_once, write_with_quarantine
from linkloom.sources.files import require_new_folders
from linkloom.sources.lanes import REJECT_NOTE, count_lanes
from linkloom.sources.registry import SourceRegistry
from linkloom.sources.scratch import scratch_scope

log = logging.getLogger(__name__)


def link_marker_lines(
    marker_lines: DataFrame,
    crawl_lines: DataFrame,
    registry: SourceRegistry,
    output_dir: str,
    quarantine_dir: str,
) -> DataFrame:
    """Link markers to the crawl, write a table partitioned by lane, and return it."""
    spark = marker_lines.sparkSession
    require_new_folders(spark, output_dir, quarantine_dir)
    parsed = parse_marker_lines(marker_lines)
    with scratch_scope(spark):
        crawl = parse_crawl_once(crawl_lines)
        joined = link(
            prepare_lines_for_link(parsed, registry), crawl.records, hashed=True
        )
        output_df = joined.select("kind", *PAGE, *RECORD_COLUMNS, "lane", REJECT_NOTE)
        table, _ = write_with_quarantine(
            output_df, output_dir, quarantine_dir, ["lane"], crawl.rejects
        )
    log.info("marker rows per lane: %s", count_lanes(table.rows))
    return table.rows
