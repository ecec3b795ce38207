"""Stream-static joins of the extraction feed against a fixed crawl."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, pmod, timestamp_micros, unix_micros
from pyspark.sql.streaming import StreamingQuery

from linkloom.functions.documents import row_key
from linkloom.functions.keys import JOIN_KEY, KEY
from linkloom.operators.balance import lookup_join
from linkloom.operators.linking import HAS_AD, HAS_KEY, prepare_crawl_side, link
from linkloom.operators.parsing import (
    parse_extraction_lines,
    rejects,
    filter_well_formed,
)
from linkloom.sources.merged import MergedTable
from linkloom.sources.registry import SourceRegistry
from linkloom.sources.scratch import materialize, store
from linkloom.sources.tables import Stored
from linkloom.sources.versioned import VersionedTable
from linkloom.streaming.runtime import StreamJob, foreach_batch_writer

_MICROS_PER_HOUR = 3_600_000_000

_EXTRACTION_COLUMNS = ("kind", "source_name", "crawl_id", "payload", "delivered_on")


class LinkStream(StreamJob):
    """Link incoming extraction lines, appending to both lanes and to the quarantine table."""

    def start(
        self, lines_df: DataFrame, crawl_records: Stored, registry: SourceRegistry
    ) -> StreamingQuery:
        """Start or resume the query. `crawl_records` is a stored index, so no batch parses the crawl."""
        lanes = self.lanes()
        quarantine = self.quarantine()
        crawl_index = prepare_crawl_side(crawl_records)

        def process_batch(batch_df: DataFrame, load_id: str) -> None:
            if lanes.has_load(load_id):
                return
            parsed_df = registry.resolve(parse_extraction_lines(batch_df))
            parsed_df = materialize(
                parsed_df.select(*_EXTRACTION_COLUMNS, *KEY, "reason", "line_hash")
            )
            if not quarantine.has_load(load_id):
                quarantine.append(rejects(parsed_df, col("kind")), load_id)
            joined_df = link(
                filter_well_formed(parsed_df), crawl_index.narrowed_to(parsed_df)
            )
            lanes.append(
                joined_df.select(*_EXTRACTION_COLUMNS, "ad_id", row_key(), "lane"),
                load_id,
            )

        return self._start(foreach_batch_writer(lines_df, process_batch))

    def lanes(self) -> VersionedTable:
        """Return the table of joined rows, partitioned by lane."""
        return self._table("lanes", "lane")

    def quarantine(self) -> VersionedTable:
        """Return the table of malformed lines."""
        return self._table("quarantine")


class HourlyYieldStream(StreamJob):
    """Aggregate line counts, malformed counts and link yield per kind and UTC extraction hour."""

    _COUNTS = ("line_count", "bad_lines", "linked")

    def start(
        self, lines_df: DataFrame, crawl_records: Stored, registry: SourceRegistry
    ) -> StreamingQuery:
        """Start or resume the query. Each batch updates its hourly totals, however late the data."""
        linkable_df = crawl_records.rows.where(f"{HAS_KEY} AND {HAS_AD}")
        linked_keys = store(
            linkable_df.select(*KEY, lit(True).alias("is_linked")).distinct()
        )
        table = self.hours()

        def process_batch(batch_df: DataFrame, load_id: str) -> None:
            if table.has_load(load_id):
                return
            parsed_df = parse_extraction_lines(
                batch_df.where("extracted_at IS NOT NULL")
            )
            joined_df = lookup_join(
                registry.resolve(parsed_df), linked_keys, JOIN_KEY, "left"
            )
            table.merge(self._add_up(self._count(joined_df)), load_id)

        return self._start(foreach_batch_writer(lines_df, process_batch))

    def hours(self) -> MergedTable:
        """Return the hourly aggregate table as of the last committed batch."""
        return self._merged_table("hours", ["kind", "hour_start"], self._add_up)

    @staticmethod
    def _count(lines_df: DataFrame) -> DataFrame:
        # Truncate in epoch time so that hour boundaries do not depend on the session time zone.
        micros = unix_micros("extracted_at")
        hour_start = timestamp_micros(micros - pmod(micros, lit(_MICROS_PER_HOUR)))
        return lines_df.withColumn("hour_start", hour_start).selectExpr(
            "kind",
            "hour_start",
            "1L AS line_count",
            "bigint(reason IS NOT NULL) AS bad_lines",
            "bigint(reason IS NULL AND is_linked IS NOT NULL) AS linked",
        )

    def _add_up(self, counts_df: DataFrame) -> DataFrame:
        return (
            counts_df.groupBy("kind", "hour_start")
            .agg(*(F.sum(name).alias(name) for name in self._COUNTS))
            .withColumn(
                "link_yield", expr("try_divide(linked, line_count - bad_lines)")
            )
        )
