"""Commands for incremental table updates. Each can be safely interrupted and rerun."""

from linkloom.cli.call import Call
from linkloom.cli.options import (
    CRAWL,
    DAYS,
    EXTRACTIONS,
    REGISTRY,
    TABLE,
    command,
    required,
)
from linkloom.functions.payloads import KINDS
from linkloom.operators.as_of import build_validity_periods
from linkloom.operators.linking import distinct_key_ads
from linkloom.plans.all_kinds import ResumableLink
from linkloom.plans.incremental import (
    AdValues,
    CurrentRecords,
    DailyLinks,
    delivered_between,
)
from linkloom.plans.recovery import BackfillableLinks, RetriableLinks
from linkloom.plans.staging import get_crawl_records
from linkloom.sources.lanes import count_lanes
from linkloom.sources.versioned import VersionedTable


@command(EXTRACTIONS, CRAWL, REGISTRY, TABLE)
def link_resumable(call: Call) -> dict:
    """Link each extraction kind in turn, skipping those completed by a previous run."""
    job = ResumableLink(call.spark, call.options.table)
    return {
        "published": job.run(KINDS, call.extractions(), get_crawl_records(call.crawl()))
    }


@command(EXTRACTIONS, CRAWL, REGISTRY, TABLE, DAYS)
def link_days(call: Call) -> dict:
    """Link a delivery date range against the crawl as of each day, overwriting only those days."""
    date_range = call.options.first, call.options.last
    table = DailyLinks(call.spark, call.options.table)
    extractions = call.extractions("delivered_on")
    table.link_days(
        extractions, build_validity_periods(call.records("delivered_on")), *date_range
    )
    return count_lanes(delivered_between(table.read(), *date_range))


@command(EXTRACTIONS, CRAWL, REGISTRY, TABLE)
def link_retriable(call: Call) -> dict:
    """Link extractions into a table whose failed rows can be reprocessed with `retry`."""
    table = RetriableLinks(call.spark, call.options.table)
    table.first_attempt(call.extractions(), call.records())
    return count_lanes(table.read())


@command(
    CRAWL,
    TABLE,
    required("--attempt", type=int, help="the number that recovered rows get"),
)
def retry(call: Call) -> dict:
    """Retry failed rows against a newer crawl and move linked rows to the success output."""
    table = RetriableLinks(call.spark, call.options.table)
    table.retry(get_crawl_records(call.crawl()), call.options.attempt)
    return count_lanes(table.read())


@command(EXTRACTIONS, CRAWL, REGISTRY, TABLE)
def backfill(call: Call) -> dict:
    """Link all sources on the first run, and backfill only newly registered ones on later runs."""
    table = BackfillableLinks(call.spark, call.options.table)
    update = table.backfill if table.version else table.link_all
    update(
        call.extractions().drop("source_id", "source_key"),
        call.records(),
        call.registry,
    )
    return count_lanes(table.read())


@command(CRAWL, TABLE)
def merge_crawl(call: Call) -> dict:
    """Upsert a crawl into the table that holds the latest record for each key."""
    table = CurrentRecords(call.spark, call.options.table)
    table.merge(get_crawl_records(call.crawl("crawled_at")))
    return dict(sorted(table.read().groupBy("outcome").count().collect()))


@command(
    EXTRACTIONS,
    CRAWL,
    REGISTRY,
    TABLE,
    DAYS,
    required(
        "--load", help="a name by which this load is recognised if it is offered again"
    ),
)
def merge_values(call: Call) -> dict:
    """Merge a batch exactly once into the table of distinct payloads per ad."""
    extractions = call.extractions("extracted_at", "delivered_on")
    batch = delivered_between(extractions, call.options.first, call.options.last)
    table = AdValues(call.spark, call.options.table)
    return {
        "merged": table.merge(
            call.options.load, batch, distinct_key_ads(get_crawl_records(call.crawl()))
        )
    }


@command(TABLE)
def compact(call: Call) -> dict:
    """Compact a table's small files and list the directories it no longer references.

    No files are deleted. Run this only when no other job or stream is writing to the table.
    """
    table = VersionedTable(call.spark, call.options.table)
    table.compact()
    return {"version": table.version, "unused": table.unused_drafts()}


COMMANDS = [
    link_resumable,
    link_days,
    link_retriable,
    retry,
    backfill,
    merge_crawl,
    merge_values,
    compact,
]
