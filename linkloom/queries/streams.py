"""Replay the archive through the streaming jobs in delivery order."""

from collections.abc import Callable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, unix_date, width_bucket, zeroifnull
from pyspark.sql.streaming import StreamingQuery

from linkloom.archive import TABLE_SCHEMAS, Archive
from linkloom.functions.keys import KEY
from linkloom.operators.linking import RECORD_COLUMNS
from linkloom.session import HIGH_COMPRESSION_SETTINGS, filled_in
from linkloom.sources.files import Location
from linkloom.sources.scratch import (
    new_run_folder,
    new_scratch_path,
    scratch_scope,
    store,
)
from linkloom.sources.task_size import write_partitioned
from linkloom.streaming.fixed_crawl import HourlyYieldStream, LinkStream
from linkloom.streaming.resent_lines import DeduplicationStream
from linkloom.streaming.runtime import read_inbox
from linkloom.streaming.two_feeds import PairingStream, PendingPagesStream

_ONE_FEED = ("extraction_lines",)
_BOTH_FEEDS = ("extraction_lines", "crawl_lines")

# Number of batches to split the delivery dates into. The stream is restarted between batches.
_NUM_BATCHES = 3


def stream_link_extractions(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Link extraction files as they arrive and return the final contents of both lanes."""
    archive = Archive(spark, archive_dir)
    job = LinkStream(spark, new_run_folder(spark, "link-stream"))
    with scratch_scope(spark):
        records = store(archive.records().select(*KEY, *RECORD_COLUMNS))
        _replay_in_batches(
            archive,
            _ONE_FEED,
            lambda lines: job.start(lines, records, archive.registry),
        )
    return job.lanes().read()


def stream_yield_by_hour(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Aggregate volume and link yield by kind and hour, and return the final table."""
    archive = Archive(spark, archive_dir)
    job = HourlyYieldStream(spark, new_run_folder(spark, "hourly-yield"))
    with scratch_scope(spark):
        records = store(archive.records().select(*KEY, "ad_id"))
        _replay_in_batches(
            archive,
            _ONE_FEED,
            lambda lines: job.start(lines, records, archive.registry),
        )
    return job.hours().read()


def stream_drop_resent_lines(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Deduplicate redelivered lines so that each extraction is emitted once."""
    job = DeduplicationStream(spark, new_run_folder(spark, "first-copies"))
    with scratch_scope(spark):
        _replay_in_batches(Archive(spark, archive_dir), _ONE_FEED, job.start)
    return job.extractions()


def stream_link_both_feeds(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Run a stream-stream join of extractions and records crawled within three days of them."""
    archive = Archive(spark, archive_dir)
    job = PairingStream(spark, new_run_folder(spark, "pairing-stream"))
    with scratch_scope(spark):
        _replay_in_batches(
            archive, _BOTH_FEEDS, lambda *feeds: job.start(*feeds, archive.registry)
        )
    return job.joined()


def stream_pending_pages(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Track pages with no usable record yet and return those still pending after the replay."""
    archive = Archive(spark, archive_dir)
    job = PendingPagesStream(spark, new_run_folder(spark, "pending-pages"))
    with scratch_scope(spark):
        _replay_in_batches(
            archive, _BOTH_FEEDS, lambda *feeds: job.start(*feeds, archive.registry)
        )
    return job.pending()


def _replay_in_batches(
    archive: Archive, tables: Sequence[str], start_query: Callable[..., StreamingQuery]
) -> None:
    """Deliver each table to its own inbox in batches, running the stream after each batch."""
    spark = archive.spark
    batch_col = _batch_index(archive, tables)
    staging = {
        table: Location(spark, new_scratch_path(spark, "waves")) for table in tables
    }
    inboxes = {
        table: Location(spark, new_scratch_path(spark, table)) for table in tables
    }
    for table in tables:
        df = archive.lines(table).withColumn("wave", batch_col)
        with filled_in(spark, HIGH_COMPRESSION_SETTINGS):
            write_partitioned(df, str(staging[table]), ["wave"])
    for batch in range(_NUM_BATCHES):
        for table in tables:
            source = staging[table] / f"wave={batch}"
            target = inboxes[table] / str(batch)
            if source.exists():
                source.move_to(target)
            else:
                archive.table(table).limit(0).write.parquet(str(target))
        feeds = (
            read_inbox(spark, str(inboxes[table]), TABLE_SCHEMAS[table])
            for table in tables
        )
        start_query(*feeds).awaitTermination()


def _batch_index(archive: Archive, tables: Sequence[str]) -> Column:
    """Return a zero-based batch index that buckets delivery dates into equal-width ranges."""
    day = unix_date("delivered_on").alias("day")
    days = reduce(
        DataFrame.union, (archive.table(table).select(day) for table in tables)
    )
    min_day, max_day = days.agg(
        zeroifnull(F.min("day")), zeroifnull(F.max("day"))
    ).first()
    return width_bucket(day, lit(min_day), lit(max_day + 1), _NUM_BATCHES) - 1
