"""Execution context for a CLI command: parsed options, Spark session and input readers."""

from argparse import Namespace
from collections.abc import Callable
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from linkloom.errors import SettingsError
from linkloom.operators.balance import ensure_min_partitions
from linkloom.operators.parsing import parse_keyed_extractions
from linkloom.plans.staging import (
    parse_crawl_once,
    repartition_crawl,
    resolve_staged_extractions,
)
from linkloom.sources.lines import read_lines
from linkloom.sources.registry import SourceRegistry
from linkloom.sources.tables import Stored


class Call:
    """Provides a command's options, and lazily creates its Spark session and reads its inputs."""

    def __init__(self, options: Namespace, session_factory: Callable[[], SparkSession]):
        self.options = options
        self._open_session = session_factory

    @cached_property
    def spark(self) -> SparkSession:
        """The Spark session, initialized on first access."""
        return self._open_session()

    @cached_property
    def registry(self) -> SourceRegistry:
        """The validated source registry loaded from `--registry`."""
        return SourceRegistry.read(self.spark, self.options.registry)

    def lines(self, *required_cols: str) -> DataFrame:
        """Read raw lines from `--extractions`, checking that `required_cols` are also present."""
        return ensure_min_partitions(
            self._extraction_table("kind", "line", *required_cols)
        )

    def extractions(self, *required_cols: str) -> DataFrame:
        """Return well-formed extractions with join keys from raw or staged `--extractions`."""
        df = self._extraction_table("kind", *required_cols)
        if "payload_values" in df.columns:
            return resolve_staged_extractions(df, self.registry)
        return parse_keyed_extractions(self.lines(), self.registry)

    def crawl(self, *required_cols: str) -> DataFrame:
        """Read `--crawl`, checking that `required_cols` are present."""
        df = read_lines(self.spark, self.options.crawl, self.options.crawl_format)
        return repartition_crawl(_require_columns(df, "the crawl", required_cols))

    def records(self, *required_cols: str) -> Stored:
        """Return parsed records from a raw or indexed `--crawl`."""
        return parse_crawl_once(self.crawl(*required_cols)).records

    def _extraction_table(self, *required_cols: str) -> DataFrame:
        df = read_lines(
            self.spark, self.options.extractions, self.options.extraction_format
        )
        return _require_columns(df, "the extractions", required_cols)


def _require_columns(
    df: DataFrame, name: str, required_cols: tuple[str, ...]
) -> DataFrame:
    if missing := [column for column in required_cols if column not in df.columns]:
        raise SettingsError(
            f"this command needs {name} in a format that has {', '.join(missing)}"
        )
    return df
