"""Streaming jobs that join the extraction and crawl feeds regardless of arrival order."""

import math
from collections.abc import Mapping
from dataclasses import replace
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    count_if,
    explode,
    floor,
    lit,
    sequence,
    struct,
    unix_micros,
    unix_seconds,
    when,
)
from pyspark.sql.streaming import StreamingQuery

from linkloom.functions.keys import JOIN_KEY, KEY, key_text
from linkloom.operators.balance import SplitSide, balanced_join, lookup_join, equi_join
from linkloom.operators.linking import HAS_AD, HAS_KEY, with_lane
from linkloom.operators.parsing import (
    parse_crawl_lines,
    parse_extraction_lines,
    filter_well_formed,
)
from linkloom.session import HIGH_COMPRESSION_SETTINGS, filled_in
from linkloom.sources.merged import MergedTable
from linkloom.sources.registry import SourceRegistry
from linkloom.sources.scratch import materialize
from linkloom.sources.tables import Stored
from linkloom.sources.task_size import small_tasks
from linkloom.sources.versioned import PartitionPredicate, VersionedTable
from linkloom.streaming.runtime import StreamJob, foreach_batch_writer

_EXTRACTION_COLUMNS = ("kind", "source_name", "crawl_id", "payload", "extracted_at")
_RECORD_COLUMNS = ("ad_id", "url", "crawled_at")
_IS_RECORD = "side = 'record'"

# The history table and the unpaired rows are partitioned into periods of this length.
_PERIOD = timedelta(days=3)
_MICROSECOND = timedelta(microseconds=1)


class PendingPagesStream(StreamJob):
    """Track extracted pages that have not yet matched a crawl record with an ad ID."""

    def start(
        self,
        extraction_lines: DataFrame,
        crawl_lines: DataFrame,
        registry: SourceRegistry,
    ) -> StreamingQuery:
        """Start or resume the query. State is one row per key; batches merge only changed keys."""
        extractions, records = _parse_feeds(extraction_lines, crawl_lines, registry)
        events = extractions.select(
            *KEY, "delivered_on", lit(False).alias("is_record")
        ).union(records.where(HAS_AD).select(*KEY, lit(None), lit(True)))
        page_totals = events.groupBy(*KEY).agg(
            count_if(~col("is_record")).alias("extractions"),
            F.min("delivered_on").alias("waiting_since"),
            F.max("is_record").alias("linked"),
        )
        pending_table = self._list()

        def merge_batch(batch_df: DataFrame, _load_id: str) -> None:
            # Batches contain running totals rather than deltas, so the merge is idempotent.
            pending_table.merge(registry.with_names(batch_df))

        return self._start(
            foreach_batch_writer(page_totals, merge_batch).outputMode("update")
        )

    def pending(self) -> DataFrame:
        """Return the pending pages as of the latest batch."""
        crawl_id = key_text(col("crawl_key")).alias("crawl_id")
        return (
            self._list()
            .read()
            .select("source_name", crawl_id, "extractions", "waiting_since")
        )

    def _list(self) -> MergedTable:
        return self._merged_table("pending", KEY, self._latest_totals)

    @staticmethod
    def _latest_totals(totals: DataFrame) -> DataFrame:
        """Return the latest totals per unlinked page. Totals are monotonic, so min/max suffice."""
        latest = totals.groupBy(*KEY, "source_name").agg(
            F.max("extractions").alias("extractions"),
            F.min("waiting_since").alias("waiting_since"),
            F.max("linked").alias("linked"),
        )
        return latest.where("NOT linked")


class PairingStream(StreamJob):
    """Join each extraction to the crawl records of the same page within a time interval.

    Spark's stream-stream join drops late rows and processes all rows for a key in one task, so
    this job keeps its state in a time-partitioned history table instead. Each batch appends the
    pairs that have a new row on at least one side, and reads only the partitions within the join
    interval of its rows. An unmatched extraction stays in the fail lane until its first matching
    record arrives.
    """

    def start(
        self,
        extraction_lines: DataFrame,
        crawl_lines: DataFrame,
        registry: SourceRegistry,
        within: timedelta = timedelta(hours=72),
    ) -> StreamingQuery:
        """Start or resume the query."""
        extractions, records = _parse_feeds(extraction_lines, crawl_lines, registry)
        events = _to_history_rows(
            extractions, "extraction", _EXTRACTION_COLUMNS
        ).unionByName(
            _to_history_rows(records, "record", _RECORD_COLUMNS),
            allowMissingColumns=True,
        )
        history, lanes = self._seen(), self._lanes()

        def process_batch(batch_df: DataFrame, load_id: str) -> None:
            # History is published last, so a retried batch never joins against its own rows there.
            if history.has_load(load_id):
                return
            periods = collect_set(struct("side", "period"))
            with filled_in(batch_df.sparkSession, HIGH_COMPRESSION_SETTINGS):
                staged = history.draft(batch_df, periods=periods)
                if not lanes.has_load(load_id):
                    _update_lanes(lanes, staged.written, history, within, load_id)
            history.publish(staged, load=load_id)

        return self._start(foreach_batch_writer(events, process_batch))

    def joined(self) -> DataFrame:
        """Return the rows of both lanes as of the latest batch."""
        return self._lanes().read().drop(*KEY, "status", "period")

    def _seen(self) -> VersionedTable:
        return self._table("seen", "side", "period")

    def _lanes(self) -> VersionedTable:
        return self._table("lanes", "lane", "status", "period")


def _parse_feeds(
    extraction_lines: DataFrame, crawl_lines: DataFrame, registry: SourceRegistry
) -> tuple[DataFrame, DataFrame]:
    return (
        registry.resolve(filter_well_formed(parse_extraction_lines(extraction_lines))),
        filter_well_formed(parse_crawl_lines(crawl_lines)).where(HAS_KEY),
    )


def _to_history_rows(df: DataFrame, side: str, columns: tuple[str, ...]) -> DataFrame:
    """Select a feed's history columns, deriving the period from the last (timestamp) column."""
    return df.select(*KEY, *columns, lit(side).alias("side"), _period(columns[-1]))


def _period(timestamp_col: str) -> Column:
    return floor(unix_seconds(timestamp_col) / _PERIOD.total_seconds()).alias("period")


def _update_lanes(
    lanes: VersionedTable,
    batch: Stored,
    history: VersionedTable,
    within: timedelta,
    load_id: str,
) -> None:
    """Atomically add a batch's pairs and unpaired rows, and remove unpaired rows it has matched."""
    history_filter = _history_partition_filter(batch.metrics["periods"], within)

    def is_affected_partition(partition: Mapping[str, str]) -> bool:
        return partition["status"] == "unpaired" and history_filter(
            {**partition, "side": "extraction"}
        )

    interval_us = within // _MICROSECOND
    extractions, records = _split_sides(batch.rows)
    updates = []
    if history.has_part(history_filter):
        old_extractions, old_records = _split_sides(history.read(history_filter))
        late_pairs = _interval_join(
            old_extractions, batch.where(_IS_RECORD), interval_us, "inner"
        )
        with small_tasks(late_pairs):
            late_pairs = materialize(late_pairs)
        unpaired = lanes.read(is_affected_partition).select(*extractions.columns)
        updates = [late_pairs, _unmatched_extractions(unpaired, late_pairs)]
        page_keys = extractions.select(*JOIN_KEY).distinct()
        candidate_records = materialize(
            lookup_join(old_records, page_keys, JOIN_KEY, "left_semi")
        )
        records = records.unionByName(candidate_records)
    result_df = _interval_join(
        extractions, replace(batch, rows=records), interval_us, "left"
    )
    for update_df in updates:
        result_df = result_df.unionByName(update_df, allowMissingColumns=True)
    lanes.replace(_to_lane_rows(result_df), is_affected_partition, load_id)


def _history_partition_filter(
    batch_partitions: list[tuple[str, int | None]], within: timedelta
) -> PartitionPredicate:
    """Return a predicate for the history partitions that can match these (side, period) pairs."""
    max_offset = math.ceil(within / _PERIOD)
    candidate_partitions = {
        ("record" if side == "extraction" else "extraction", str(period + offset))
        for side, period in batch_partitions
        if period is not None
        for offset in range(-max_offset, max_offset + 1)
    }
    return (
        lambda partition: (partition["side"], partition["period"])
        in candidate_partitions
    )


def _split_sides(df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split history rows into extractions and records, dropping derivable columns."""
    return (
        df.where("side = 'extraction'")
        .select(*KEY, *_EXTRACTION_COLUMNS)
        .drop("crawl_id"),
        df.where(_IS_RECORD).select(*KEY, *_RECORD_COLUMNS),
    )


def _interval_join(
    extractions: DataFrame, records: Stored, interval_us: int, how: str
) -> DataFrame:
    """Inner or left join to records with the same key at most `interval_us` microseconds apart.

    Nearly all pages have only a few records, so their rows are shuffled once and compared directly.
    """
    right_side = SplitSide.of(records.select(*KEY, *_RECORD_COLUMNS), JOIN_KEY)
    if not right_side.heavy_keys.row_count:
        return right_side.join_to(extractions, how, _is_within_interval(interval_us))
    skewed_keys = right_side.heavy_keys.select(*JOIN_KEY)
    regular_extractions, regular_records, skewed_extractions, skewed_records = (
        lookup_join(df, skewed_keys, JOIN_KEY, join_type)
        for join_type in ("left_anti", "left_semi")
        for df in (extractions, right_side.rows)
    )
    pairs = materialize(
        _binned_interval_join(skewed_extractions, skewed_records, interval_us)
    )
    joined_df = equi_join(
        regular_extractions,
        regular_records,
        JOIN_KEY,
        how,
        _is_within_interval(interval_us),
    )
    if how == "left":
        joined_df = joined_df.unionByName(
            _unmatched_extractions(skewed_extractions, pairs), allowMissingColumns=True
        )
    return joined_df.unionByName(pairs)


def _binned_interval_join(
    extractions: DataFrame, records: DataFrame, interval_us: int
) -> DataFrame:
    """Run the interval join for skewed keys (pages with many records).

    A time bin is added to the join key so that rows far apart in time are never compared. Bins
    are sized so that each record's interval overlaps only two of them.
    """

    def to_time_bin(micros: Column) -> Column:
        return floor(micros / max(2 * interval_us, 1))

    crawled_us = unix_micros("crawled_at")
    bins = explode(
        sequence(
            to_time_bin(crawled_us - interval_us), to_time_bin(crawled_us + interval_us)
        )
    )
    candidates = balanced_join(
        extractions.withColumn("slot", to_time_bin(unix_micros("extracted_at"))),
        records.withColumn("slot", bins),
        [*JOIN_KEY, "slot"],
    )
    return candidates.where(_is_within_interval(interval_us)).drop("slot")


def _is_within_interval(interval_us: int) -> Column:
    return F.abs(unix_micros("extracted_at") - unix_micros("crawled_at")) <= interval_us


def _unmatched_extractions(extractions: DataFrame, pairs: DataFrame) -> DataFrame:
    join_keys = [*JOIN_KEY, "extracted_at"]
    return lookup_join(
        extractions, pairs.select(*join_keys).distinct(), join_keys, "left_anti"
    )


def _to_lane_rows(df: DataFrame) -> DataFrame:
    """Add the lanes table's partition columns. Pairs are final, so only unpaired rows get a period."""
    is_unpaired = col("crawled_at").isNull()
    status = when(is_unpaired, "unpaired").otherwise("paired")
    with_crawl_id = df.withColumn("crawl_id", key_text(col("crawl_key")))
    lanes_df = with_lane(
        with_crawl_id.select(*KEY, *_EXTRACTION_COLUMNS, *_RECORD_COLUMNS)
    ).withColumn("status", status)
    return lanes_df.withColumn("period", when(is_unpaired, _period("extracted_at")))
