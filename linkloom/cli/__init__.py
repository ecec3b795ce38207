"""Command-line interface. See `python -m linkloom --help`."""

import argparse
import json
import logging
import sys
from collections.abc import Sequence

from pyspark.sql import SparkSession

from linkloom.cli import files, query, streams, tables, updates
from linkloom.cli.call import Call
from linkloom.errors import LinkloomError
from linkloom.session import build_session

COMMANDS = (
    files.COMMANDS
    + tables.COMMANDS
    + updates.COMMANDS
    + streams.COMMANDS
    + query.COMMANDS
)


def main(argv: Sequence[str] | None = None) -> int:
    """Run a command and print its report as JSON."""
    try:
        print(json.dumps(run(argv), indent=2))
    except LinkloomError as error:
        print(f"linkloom: {error}", file=sys.stderr)
        return 1
    return 0


def run(argv: Sequence[str] | None, spark: SparkSession | None = None) -> dict:
    """Run a command and return its report, creating a Spark session on demand if none is given."""
    options = vars(_parser().parse_args(argv))
    action = options.pop("action")
    name = options.pop("name")
    verbose = options.pop("verbose")
    if spark is None:
        logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
        logging.getLogger("linkloom").setLevel(
            logging.INFO if verbose else logging.WARNING
        )
    return action(
        Call(argparse.Namespace(**options), lambda: spark or build_session(name))
    )


def _parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="linkloom", description="Link extractions to a crawl."
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for command in COMMANDS:
        command.add_to(subparsers)
    return parser
