"""Tests for streaming micro-batch processing and recovery from mid-batch failures."""

from collections import Counter
from contextlib import contextmanager
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from linkloom import cli
from linkloom.archive import CRAWL_LINES_SCHEMA, EXTRACTION_LINES_SCHEMA
from linkloom.sources.versioned import VersionedTable
from linkloom.streaming.fixed_crawl import LinkStream
from linkloom.streaming.resent_lines import DeduplicationStream
from linkloom.streaming.runtime import read_inbox
from linkloom.streaming.two_feeds import PairingStream
from tests.support import (
    to_multiset,
    crawl_line,
    day,
    extraction_row,
    hour,
    write_parquet,
)


class StreamingFileSource:
    def __init__(self, spark, input_dir, schema):
        input_dir.mkdir()
        self._folder, self._schema = input_dir, schema
        self.stream = read_inbox(spark, str(input_dir), schema, batch_bytes=1)

    def land(self, *rows):
        file_index = len(list(self._folder.iterdir()))
        write_parquet(self._folder / f"{file_index}.parquet", self._schema, rows)


@pytest.fixture
def feed(spark, tmp_path):
    return StreamingFileSource(spark, tmp_path / "feed", EXTRACTION_LINES_SCHEMA)


@pytest.fixture
def crawl(spark, tmp_path):
    return StreamingFileSource(spark, tmp_path / "crawl", CRAWL_LINES_SCHEMA)


@pytest.fixture
def folder(tmp_path):
    return str(tmp_path / "job")


@contextmanager
def failing_after(publications):
    """Fail the stream after `publications` publish calls, before it checkpoints its progress."""
    original_publish = VersionedTable.publish
    results = []

    def publish_and_fail(table, *args):
        results.append(original_publish(table, *args))
        if len(results) == publications:
            raise InterruptedError

    with pytest.MonkeyPatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(VersionedTable, "publish", publish_and_fail)
        yield


def test_deduplicates_across_restarts(spark, feed, folder):
    job = DeduplicationStream(spark, folder, every="100 milliseconds")
    row = extraction_row("alpha:1\ta", at=None)
    for batch in (
        [row, row],
        [(*row[:3], day(300)), extraction_row("alpha:01\ta", at=None)],
    ):
        feed.land(*batch)
        query = job.start(feed.stream)
        query.processAllAvailable()
        query.stop()
    assert to_multiset(job.extractions()) == {("service", "alpha", "1", "a", None): 2}


def test_streams_ingest_text_files(spark, tmp_path, folder):
    files = {
        "feed/kind=rate/delivered_on=2024-04-02/a.tsv": "aux\talpha:01\t90,1 HOUR\nbroken\n",
        "feed/kind=phone/delivered_on=2024-04-03/a.tsv": "alpha:2\t555\n",
        "feed/kind=phone/delivered_on=2024-04-04/a.tsv": "alpha:2\t555\n",
        "crawl/delivered_on=2024-04-01/a.tsv": crawl_line(1, 1, 900),
        "sources.csv": "source_id,source_name\n1,alpha\n",
    }
    for path, content in files.items():
        (tmp_path / path).parent.mkdir(parents=True, exist_ok=True)
        (tmp_path / path).write_text(content)
    feed_args = ["-s", f"{tmp_path}/feed", "--inbox-format", "text"]
    lookup_args = ["-c", f"{tmp_path}/crawl", "-r", f"{tmp_path}/sources.csv"]

    cli.run(["follow-link", *feed_args, *lookup_args, "-o", f"{folder}/link"], spark)
    lanes_df = LinkStream(spark, f"{folder}/link").lanes().read()
    expected = [
        ("rate", day(2), "900"),
        ("phone", day(3), None),
        ("phone", day(4), None),
    ]
    assert to_multiset(lanes_df, "kind", "delivered_on", "ad_id") == Counter(expected)

    cli.run(["follow-pairs", *feed_args, *lookup_args, "-o", f"{folder}/pairs"], spark)
    pairs_df = PairingStream(spark, f"{folder}/pairs").joined()
    assert to_multiset(pairs_df, "kind", "ad_id") == {
        ("rate", "900"): 1,
        ("phone", None): 2,
    }

    cli.run(["follow-first-copies", *feed_args, "-o", f"{folder}/copies"], spark)
    assert DeduplicationStream(spark, f"{folder}/copies").extractions().count() == 2


def hour_or_none(offset):
    return None if offset is None else hour(offset)
