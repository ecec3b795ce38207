"""Streaming commands that monitor input directories and resume from their checkpoints."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from linkloom.archive import CRAWL_LINES_SCHEMA, EXTRACTION_LINES_SCHEMA
from linkloom.cli.call import Call
from linkloom.cli.options import CRAWL, REGISTRY, command, optional, required
from linkloom.streaming.fixed_crawl import HourlyYieldStream, LinkStream
from linkloom.streaming.resent_lines import DeduplicationStream
from linkloom.streaming.runtime import read_inbox, read_text_inbox
from linkloom.streaming.two_feeds import PairingStream, PendingPagesStream

_STREAM_OPTIONS = [
    *required("-s", "--inbox", help="folder in which files of extraction lines land"),
    *optional(
        "--inbox-format",
        choices=("parquet", "text"),
        default="parquet",
        help="text lies in folders such as kind=phone/delivered_on=2024-04-27/",
    ),
    *required(
        "-o", "--output", help="folder for the stream's tables and its saved progress"
    ),
    *optional(
        "--every",
        help='such as "5 minutes"; by default, work off what is there and end',
    ),
]
_CRAWL_INBOX = required(
    "-c", "--crawl-inbox", help="folder in which those of crawl lines land"
)


@command(_STREAM_OPTIONS, CRAWL, REGISTRY)
def follow_link(call: Call) -> dict:
    """Link incoming extraction files against a static crawl."""
    job = LinkStream(call.spark, call.options.output, call.options.every)
    return _await_stream(
        job.start(
            _read_extraction_stream(call), call.records(), call.registry.snapshot()
        )
    )


@command(_STREAM_OPTIONS, CRAWL, REGISTRY)
def follow_yield(call: Call) -> dict:
    """Maintain a live table of volume, malformed line counts and link yield per kind and hour."""
    job = HourlyYieldStream(call.spark, call.options.output, call.options.every)
    return _await_stream(
        job.start(
            _read_extraction_stream(call), call.records(), call.registry.snapshot()
        )
    )


@command(_STREAM_OPTIONS)
def follow_first_copies(call: Call) -> dict:
    """Deduplicate redelivered lines so that each extraction is emitted once."""
    job = DeduplicationStream(call.spark, call.options.output, call.options.every)
    # Redelivered lines arrive in later files, so file timestamps would make them look distinct.
    return _await_stream(job.start(_read_extraction_stream(call, file_times=False)))


@command(_STREAM_OPTIONS, _CRAWL_INBOX, REGISTRY)
def follow_pairs(call: Call) -> dict:
    """Join the extraction and crawl streams, matching rows within three days of each other."""
    job = PairingStream(call.spark, call.options.output, call.options.every)
    return _await_stream(
        job.start(
            _read_extraction_stream(call),
            _read_crawl_stream(call),
            call.registry.snapshot(),
        )
    )


@command(_STREAM_OPTIONS, _CRAWL_INBOX, REGISTRY)
def follow_pending(call: Call) -> dict:
    """Maintain a live list of extracted pages that have no usable crawl record yet."""
    job = PendingPagesStream(call.spark, call.options.output, call.options.every)
    return _await_stream(
        job.start(
            _read_extraction_stream(call),
            _read_crawl_stream(call),
            call.registry.snapshot(),
        )
    )


def _read_extraction_stream(call: Call, file_times: bool = True) -> DataFrame:
    return _read_input_stream(
        call, call.options.inbox, EXTRACTION_LINES_SCHEMA, file_times
    )


def _read_crawl_stream(call: Call) -> DataFrame:
    return _read_input_stream(
        call, call.options.crawl_inbox, CRAWL_LINES_SCHEMA, file_times=True
    )


def _read_input_stream(
    call: Call, input_dir: str, schema: str, file_times: bool
) -> DataFrame:
    if call.options.inbox_format == "text":
        return read_text_inbox(call.spark, input_dir, schema, file_times=file_times)
    return read_inbox(call.spark, input_dir, schema)


def _await_stream(query: StreamingQuery) -> dict:
    query.awaitTermination()
    batch_ids = [
        progress.batchId for progress in query.recentProgress if progress.numInputRows
    ]
    return {"last_batch": max(batch_ids, default=None)}


COMMANDS = [
    follow_link,
    follow_yield,
    follow_first_copies,
    follow_pairs,
    follow_pending,
]
