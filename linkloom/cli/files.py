"""Commands that link delivered text files."""

from dataclasses import asdict

from linkloom.cli.call import Call
from linkloom.cli.options import (
    CRAWL,
    OUTPUT,
    QUARANTINE,
    REGISTRY,
    command,
    optional,
    required,
)
from linkloom.errors import SettingsError
from linkloom.functions.documents import VALUE_PREFIX
from linkloom.operators.sampling import DEFAULT_SEED
from linkloom.plans.all_kinds import Feed, link_feeds
from linkloom.plans.link_job import link_files
from linkloom.sources.lanes import LANE_FORMATS


@command(
    required("-s", "--extractions", nargs="+", help="extraction text files"),
    CRAWL,
    REGISTRY,
    required("-g", "--success", help="new folder for the linked rows"),
    required("-f", "--fail", help="new folder for the other rows"),
    optional(
        "-k",
        "--shift",
        type=int,
        default=0,
        help="leading aux fields to drop (default 0)",
    ),
    optional(
        "-y", "--format", dest="output_format", choices=LANE_FORMATS, default="sequence"
    ),
    optional(
        "-p", "--partitions", type=int, help="least number of partitions per input"
    ),
    optional(
        "--kind",
        default="extraction",
        help="the feed's name in reports and typed output",
    ),
    optional(
        "--value-prefix",
        default=VALUE_PREFIX,
        help="name of the documents' value members",
    ),
    optional("--strict", action="store_true", help="fail on a malformed line"),
    optional(
        "--lenient-keys",
        action="store_true",
        help="let quoted numbers in the crawl match",
    ),
    optional(
        "-l", "--limit", type=int, help="keep about this many lines of each input"
    ),
    optional(
        "--key-ratio",
        type=float,
        help="keep this share of the keys, alike in both inputs",
    ),
    optional(
        "--seed", type=int, default=DEFAULT_SEED, help="for --limit and --key-ratio"
    ),
    optional(
        "-x", "--focus", help="keep only extraction lines that contain this literal"
    ),
    optional(
        "-z",
        "--debug",
        type=int,
        default=0,
        help="1 profiles the stages, 2 also saves them",
    ),
)
def link(call: Call) -> dict:
    """Link one feed and write the results to success and fail directories."""
    return asdict(link_files(call.spark, **vars(call.options)))


@command(
    required(
        "--feed",
        dest="feeds",
        action="append",
        nargs=3,
        metavar=("KIND", "PATH", "SHIFT"),
    ),
    CRAWL,
    REGISTRY,
    OUTPUT,
    QUARANTINE,
)
def link_all(call: Call) -> dict:
    """Link multiple feeds in a single pass over the crawl and write one typed table."""
    feed_args = call.options.feeds
    if not all(shift.isdecimal() for _, _, shift in feed_args):
        raise SettingsError("the shift of a feed must be a number")
    feeds = {kind: Feed(path, int(shift)) for kind, path, shift in feed_args}
    if len(feeds) < len(feed_args):
        raise SettingsError("name each kind once")
    _table, report = link_feeds(call.spark, **(vars(call.options) | {"feeds": feeds}))
    return {kind: asdict(counts) for kind, counts in report.items()}


COMMANDS = [link, link_all]
