"""Helpers for declaring CLI commands and their shared options."""

import inspect
from collections.abc import Callable
from dataclasses import dataclass
from datetime import date

from linkloom.cli.call import Call
from linkloom.sources.lines import INPUT_FORMATS

# One (flags, kwargs) pair per option, passed to `add_argument`.
Options = list[tuple[tuple[str, ...], dict]]
Action = Callable[[Call], dict]


def optional(*flags: str, **kwargs) -> Options:
    """Declare an optional argument."""
    return [(flags, kwargs)]


def required(*flags: str, **kwargs) -> Options:
    """Declare a required option."""
    return optional(*flags, required=True, **kwargs)


def positional(name: str, **kwargs) -> Options:
    """Declare a positional argument."""
    return [((name,), kwargs)]


@dataclass(frozen=True)
class Command:
    """A subcommand and its options. The name and help text come from the action function."""

    action: Action
    options: Options

    @property
    def name(self) -> str:
        """The subcommand name used on the command line."""
        return self.action.__name__.replace("_", "-")

    def add_to(self, subparsers) -> None:
        """Register the command as an argparse subparser."""
        description = inspect.getdoc(self.action)
        summary = description.splitlines()[0]
        parser = subparsers.add_parser(self.name, help=summary, description=description)
        parser.set_defaults(action=self.action)
        for flags, kwargs in self.options + _COMMON_OPTIONS:
            parser.add_argument(*flags, **kwargs)


def command(*groups: Options) -> Callable[[Action], Command]:
    """Return a decorator that turns a function into a command with the given options."""
    return lambda action: Command(
        action, [option for group in groups for option in group]
    )


_COMMON_OPTIONS = [
    *optional("-n", "--name", default="", help="added to the Spark application's name"),
    *optional("-v", "--verbose", action="store_true", help="log each step's counts"),
]

CRAWL = [
    *required("-c", "--crawl", nargs="+", help="crawl files, folders or patterns"),
    *optional(
        "--crawl-format",
        choices=INPUT_FORMATS,
        default="text",
        help="parquet is a table of raw lines, or one from `index` (default text)",
    ),
]
REGISTRY = required(
    "-r", "--registry", help="source registry, as Parquet or a .csv file"
)
EXTRACTIONS = [
    *required(
        "-s", "--extractions", nargs="+", help="extraction lines of any kinds and days"
    ),
    *optional(
        "--extraction-format",
        choices=("text", "parquet"),
        default="parquet",
        help="text lies in subfolders kind=<kind>/delivered_on=<day>; parquet is a table of raw"
        " lines or, unless malformed lines matter to the command, one from `stage` (default)",
    ),
]
OUTPUT = required("-o", "--output", help="new folder for the result")
QUARANTINE = required("-q", "--quarantine", help="new folder for the malformed lines")
TABLE = required("-t", "--table", help="folder of the table that is kept up to date")
DAYS = [
    *optional(
        "--first",
        type=date.fromisoformat,
        help="first delivery day, such as 2024-04-27",
    ),
    *optional(
        "--last", type=date.fromisoformat, help="last delivery day, which is included"
    ),
]
