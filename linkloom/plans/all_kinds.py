"""Link multiple extraction kinds into one typed table, scanning the crawl once."""

import logging
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import col, count_if, lit

from linkloom.errors import SettingsError
from linkloom.functions.payloads import payload_values
from linkloom.operators.balance import ensure_min_partitions
from linkloom.operators.linking import prepare_crawl_side, link
from linkloom.operators.parsing import prepare_lines_for_link, parse_extraction_lines
from linkloom.plans.staging import (
    parse_crawl_once,
    repartition_crawl,
    write_with_quarantine,
)
from linkloom.sources.files import require_new_folders
from linkloom.sources.lanes import FAIL, REJECT_NOTE, SUCCESS
from linkloom.sources.lines import Paths, read_lines
from linkloom.sources.registry import SourceRegistry
from linkloom.sources.scratch import scratch_scope
from linkloom.sources.tables import as_stored
from linkloom.sources.versioned import VersionedTable

log = logging.getLogger(__name__)

_PARTITION_COLUMNS = ("lane", "kind")


@dataclass(frozen=True)
class Feed:
    """The text files of one extraction kind, and the number of leading aux fields per line."""

    paths: Paths
    shift: int = 0

    def __post_init__(self) -> None:
        if self.shift < 0:
            raise SettingsError("shift must not be negative")


@dataclass(frozen=True)
class KindReport:
    """Input line and output row counts for one extraction kind."""

    lines: int
    malformed_lines: int
    success_rows: int
    fail_rows: int


def select_linked_columns(joined: DataFrame, *extra_cols: str) -> DataFrame:
    """Select the columns of the linked table, plus any `extra_cols`."""
    return joined.select(
        "kind",
        "source_name",
        col("source_id").isNotNull().alias("source_known"),
        "source_id",
        "crawl_id",
        payload_values(col("payload")).alias("payload_values"),
        "ad_id",
        "url",
        "lane",
        *extra_cols,
    )


def link_feeds(
    spark: SparkSession,
    *,
    feeds: Mapping[str, Feed],
    crawl: Paths,
    registry: str,
    output: str,
    quarantine: str,
    crawl_format: str = "text",
) -> tuple[DataFrame, dict[str, KindReport]]:
    """Link feeds into a table partitioned by lane and kind. Return it with a report per kind."""
    if not feeds:
        raise SettingsError("name at least one feed")
    require_new_folders(spark, output, quarantine)
    source_registry = SourceRegistry.read(spark, registry)
    lines = ensure_min_partitions(_read_feeds(spark, feeds))
    shift = col("shift")
    input_metrics = Observation()
    count_exprs = (count_if(col("kind") == kind).alias(kind) for kind in feeds)
    parsed = parse_extraction_lines(lines.observe(input_metrics, *count_exprs), shift)
    with scratch_scope(spark):
        parsed_crawl = parse_crawl_once(
            repartition_crawl(read_lines(spark, crawl, crawl_format))
        )
        joined = link(
            prepare_lines_for_link(parsed, source_registry),
            parsed_crawl.records,
            hashed=True,
        )
        table, malformed = write_with_quarantine(
            select_linked_columns(joined, REJECT_NOTE),
            output,
            quarantine,
            _PARTITION_COLUMNS,
            parsed_crawl.rejects,
        )
    # No data columns are scanned: partition paths and file footers are enough for these counts.
    partition_counts = table.rows.groupBy(*_PARTITION_COLUMNS).count().collect()
    row_counts = {(lane, kind): count for lane, kind, count in partition_counts}
    report = {
        kind: KindReport(
            lines=line_count,
            malformed_lines=malformed.lines_of(kind),
            success_rows=row_counts.get((SUCCESS, kind), 0),
            fail_rows=row_counts.get((FAIL, kind), 0),
        )
        for kind, line_count in sorted(input_metrics.get.items())
    }
    log.info("linked into %s: %s", output, report)
    return table.rows, report


def _read_feeds(spark: SparkSession, feeds: Mapping[str, Feed]) -> DataFrame:
    feed_dfs = (
        read_lines(spark, feed.paths).select(
            "line", lit(kind).alias("kind"), lit(feed.shift).alias("shift")
        )
        for kind, feed in feeds.items()
    )
    return reduce(DataFrame.union, feed_dfs)


class ResumableLink:
    """A link job over multiple kinds that can resume after an interruption.

    Each kind is one unit of work: both lanes and the completion marker are published atomically.
    The parsed crawl is persisted with the run, so a restart does not reread the crawl and all
    kinds join against the same snapshot.
    """

    def __init__(self, spark: SparkSession, base_dir: str):
        self._linked = VersionedTable(spark, f"{base_dir}/linked", _PARTITION_COLUMNS)
        self._index = VersionedTable(spark, f"{base_dir}/crawl_index")

    def run(
        self,
        kinds: Sequence[str],
        extractions: DataFrame,
        records: DataFrame,
        may_publish: Callable[[str], bool] = lambda kind: True,
    ) -> list[str]:
        """Link the pending kinds in alphabetical order, and return those that were published.

        `may_publish` is called after each kind is staged. If it returns False, the run stops.
        """
        pending_kinds = [
            kind for kind in sorted(set(kinds)) if not self._linked.has_load(kind)
        ]
        if not pending_kinds:
            return []
        if not self._index.version:
            self._index.replace(
                records.select("source_key", "crawl_key", "ad_id", "url")
            )
        published_kinds = []
        with scratch_scope(extractions.sparkSession):
            crawl_side = prepare_crawl_side(as_stored(self._index.read()))
            for kind in pending_kinds:
                joined = link(
                    extractions.where(col("kind") == kind), crawl_side, hashed=True
                )
                draft = self._linked.draft(select_linked_columns(joined))
                if not may_publish(kind):
                    log.info("stopped before publishing %s", kind)
                    break
                self._linked.publish(draft, load=kind)
                published_kinds.append(kind)
        return published_kinds

    def published(self) -> DataFrame:
        """Return the joined rows of all published kinds."""
        return self._linked.read()
