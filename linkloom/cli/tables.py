"""Commands that write a new table."""

from linkloom.cli.call import Call
from linkloom.cli.options import (
    CRAWL,
    EXTRACTIONS,
    OUTPUT,
    QUARANTINE,
    REGISTRY,
    command,
    required,
)
from linkloom.operators import proposals
from linkloom.plans.deliveries import link_clean_deliveries
from linkloom.plans.key_order import write_in_key_order
from linkloom.plans.markers import link_marker_lines
from linkloom.plans.recovery import replay_with_other_shift
from linkloom.plans.staging import build_crawl_index, stage_extractions
from linkloom.sources.files import require_new_folders
from linkloom.sources.lanes import count_lanes
from linkloom.sources.registry import read_registry_entries
from linkloom.sources.tables import save_table


@command(EXTRACTIONS, REGISTRY, OUTPUT, QUARANTINE)
def stage(call: Call) -> dict:
    """Parse extraction lines into a typed staging table that later runs can reuse."""
    paths = call.options.output, call.options.quarantine
    return {
        "extractions": stage_extractions(call.lines(), call.registry, *paths).row_count
    }


@command(CRAWL, OUTPUT, QUARANTINE)
def index(call: Call) -> dict:
    """Build a compact crawl index that later runs can use instead of the raw crawl."""
    paths = call.options.output, call.options.quarantine
    return {"records": build_crawl_index(call.crawl("line"), *paths).row_count}


@command(EXTRACTIONS, CRAWL, REGISTRY, OUTPUT)
def sort(call: Call) -> dict:
    """Write both parsed inputs sorted by key, for range lookups and merging."""
    require_new_folders(call.spark, call.options.output)
    inputs = {"extraction": call.extractions(), "crawl": call.records().rows}
    return {
        name: write_in_key_order(df, f"{call.options.output}/{name}").count()
        for name, df in inputs.items()
    }


@command(EXTRACTIONS, CRAWL, REGISTRY, OUTPUT, QUARANTINE)
def link_markers(call: Call) -> dict:
    """Link key-only marker lines, which identify a page and have no payload."""
    paths = call.options.output, call.options.quarantine
    return count_lanes(
        link_marker_lines(call.lines(), call.crawl(), call.registry, *paths)
    )


@command(EXTRACTIONS, CRAWL, REGISTRY, OUTPUT)
def link_strict(call: Call) -> dict:
    """Link well-formed deliveries, rejecting an entire delivery if any line is malformed."""
    inputs = call.lines("delivered_on"), call.crawl("line", "delivered_on")
    delivery_results = link_clean_deliveries(
        *inputs, call.registry, call.options.output
    )
    count_exprs = (
        "count_if(accepted) AS accepted",
        "count_if(NOT accepted) AS refused",
    )
    return delivery_results.selectExpr(*count_exprs).first().asDict()


@command(EXTRACTIONS, CRAWL, REGISTRY, OUTPUT, QUARANTINE)
def replay(call: Call) -> dict:
    """Recover and link malformed lines that have one extra or missing aux field."""
    paths = call.options.output, call.options.quarantine
    require_new_folders(call.spark, *paths)
    recovered = replay_with_other_shift(
        call.lines(), call.records(), call.registry, *paths
    )
    return count_lanes(recovered)


@command(
    REGISTRY,
    required("--proposals", help="new entries, in the registry's format"),
    OUTPUT,
)
def extend_registry(call: Call) -> dict:
    """Write a new registry, adding the proposed entries that preserve its one-to-one mapping."""
    require_new_folders(call.spark, call.options.output)
    proposed = read_registry_entries(call.spark, call.options.proposals)
    save_table(
        proposals.extend_registry(call.registry, proposed).entries, call.options.output
    )
    verdict_counts = (
        proposals.validate_proposals(proposed, call.registry).groupBy("verdict").count()
    )
    return dict(sorted(verdict_counts.collect()))


COMMANDS = [stage, index, sort, link_markers, link_strict, replay, extend_registry]
