"""Parse raw lines once into typed staging tables, routing malformed lines to a quarantine table."""

import logging
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import array_join, coalesce, col, count_if, lit, when

from linkloom.errors import ReconciliationError
from linkloom.functions.keys import KEY, integer_key, is_integer_key, text_key
from linkloom.functions.payloads import payload_values
from linkloom.operators.balance import ensure_min_partitions
from linkloom.operators.parsing import (
    CRAWL_FEED,
    QUARANTINE_SCHEMA,
    prepare_lines_for_link,
    parse_crawl_lines,
    parse_extraction_lines,
    rejects,
    reject_notes_to_quarantine,
    filter_well_formed,
    with_reject_note,
)
from linkloom.sources.files import Location, require_new_folders
from linkloom.sources.lanes import REJECT_NOTE
from linkloom.sources.local import local_frame
from linkloom.sources.registry import SourceRegistry
from linkloom.sources.scratch import store
from linkloom.sources.tables import Stored, as_stored, write_table
from linkloom.sources.task_size import write_partitioned

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class Quarantine:
    """A persisted quarantine table and its line counts, keyed by feed and then by reason."""

    rows: DataFrame
    counts: dict[str, dict[str, int]]

    def lines_of(self, feed: str) -> int:
        """Return the number of malformed lines in `feed`."""
        return sum(self.counts.get(feed, {}).values())

    @property
    def line_count(self) -> int:
        """The total number of malformed lines across all feeds."""
        return sum(map(self.lines_of, self.counts))


@dataclass(frozen=True)
class ParsedCrawl:
    """The result of parsing a crawl: valid records without page text, and quarantine rows."""

    records: Stored
    rejects: DataFrame


def get_crawl_records(crawl: DataFrame) -> DataFrame:
    """Return the valid records from raw crawl lines or a `build_crawl_index` table."""
    return crawl if _is_index(crawl) else filter_well_formed(parse_crawl_lines(crawl))


def repartition_crawl(crawl: DataFrame, min_partitions: int | None = None) -> DataFrame:
    """Repartition raw crawl lines so parsing uses all cores. An index is returned unchanged."""
    return crawl if _is_index(crawl) else ensure_min_partitions(crawl, min_partitions)


def parse_crawl_once(crawl: DataFrame) -> ParsedCrawl:
    """Scan the large raw crawl once and materialize only the columns needed downstream.

    A table from `build_crawl_index` is already parsed, so it is only counted.
    """
    if _is_index(crawl):
        return ParsedCrawl(
            as_stored(crawl), local_frame(crawl.sparkSession, [], QUARANTINE_SCHEMA)
        )
    parsed = store(parse_crawl_lines(crawl).drop("line"))
    return ParsedCrawl(
        records=parsed.where("reason IS NULL").select(
            *filter_well_formed(parsed.rows).columns
        ),
        rejects=rejects(parsed.rows, lit(CRAWL_FEED)),
    )


def write_quarantine(rejected: DataFrame, folder: str) -> Quarantine:
    """Write the quarantine table and return it with row counts per feed and reason."""
    table = write_table(rejected, folder)
    counts: dict[str, dict[str, int]] = {}
    if table.row_count:
        for feed, reason, count in sorted(
            table.rows.groupBy("feed", "reason").count().collect()
        ):
            counts.setdefault(feed, {})[reason] = count
        log.info("malformed lines in %s: %s", folder, counts)
    return Quarantine(table.rows, counts)


def write_with_quarantine(
    df: DataFrame,
    folder: str,
    quarantine_folder: str,
    partition_by: Sequence[str] = (),
    extra_rejects: DataFrame | None = None,
) -> tuple[Stored, Quarantine]:
    """Write valid rows to a table and quarantine those with a `reject_note`, in a single pass."""
    spark = df.sparkSession
    target = Location(df.sparkSession, folder)
    schema = df.drop(REJECT_NOTE).schema
    # Reuse an existing string column for the reject notes to avoid an extra column in the files.
    note_col = next(
        c for c, dtype in df.dtypes if dtype == "string" and c not in partition_by
    )
    is_valid = col(REJECT_NOTE).isNull()
    observation = Observation()
    flagged = df.observe(observation, count_if(is_valid).alias("rows")).withColumns(
        {"sound": is_valid, note_col: coalesce(REJECT_NOTE, note_col)}
    )
    with target.staging_folder() as staging:
        write_partitioned(
            flagged.drop(REJECT_NOTE), f"{staging}/rows", ["sound", *partition_by]
        )
        reject_paths = (
            f"{staging}/{path}" for path in staging.find("rows/sound=false")
        )
        rejected = reject_notes_to_quarantine(
            spark.read.schema(schema).parquet(*reject_paths).select(note_col)
        )
        if extra_rejects is not None:
            rejected = rejected.union(extra_rejects)
        quarantine = write_quarantine(rejected, quarantine_folder)
        (staging / "rows/sound=true").publish_as(target)
    table = spark.read.schema(schema).parquet(folder).select(*schema.names)
    return Stored(table, observation.get["rows"], {}), quarantine


def stage_extractions(
    lines: DataFrame, registry: SourceRegistry, folder: str, quarantine_folder: str
) -> Stored:
    """Write extractions of all kinds to a typed staging table partitioned by kind."""
    require_new_folders(lines.sparkSession, folder, quarantine_folder)
    observed, observation = _observe_line_count(lines)
    typed = prepare_lines_for_link(parse_extraction_lines(observed), registry).select(
        "kind",
        "source_name",
        "source_id",
        "crawl_id",
        is_integer_key(col("crawl_key")).alias("id_is_integer"),
        payload_values(col("payload")).alias("payload_values"),
        *(column for column in lines.columns if column not in ("kind", "line")),
        REJECT_NOTE,
    )
    table, quarantine = write_with_quarantine(
        typed, folder, quarantine_folder, ["kind"]
    )
    _reconcile_counts(observation, table, quarantine)
    return table


def resolve_staged_extractions(
    staged: DataFrame, registry: SourceRegistry
) -> DataFrame:
    """Prepare a `stage_extractions` table for linking, resolving ids with the current registry."""
    crawl_id = col("crawl_id")
    crawl_key = when(col("id_is_integer"), integer_key(crawl_id)).otherwise(
        text_key(crawl_id)
    )
    payload = array_join("payload_values", ",")
    extractions = staged.withColumns({"crawl_key": crawl_key, "payload": payload})
    return registry.resolve(
        extractions.drop("source_id", "id_is_integer", "payload_values")
    )


def build_crawl_index(lines: DataFrame, folder: str, quarantine_folder: str) -> Stored:
    """Write a crawl's join keys, ad ids and URLs to a compact index that link jobs can reuse."""
    require_new_folders(lines.sparkSession, folder, quarantine_folder)
    observed, observation = _observe_line_count(lines)
    parsed = with_reject_note(parse_crawl_lines(observed), lit(CRAWL_FEED))
    reordered = parsed.select(
        *KEY, *(column for column in parsed.columns if column not in KEY)
    )
    index, quarantine = write_with_quarantine(reordered, folder, quarantine_folder)
    _reconcile_counts(observation, index, quarantine)
    return index


def _is_index(crawl: DataFrame) -> bool:
    return "crawl_key" in crawl.columns


def _observe_line_count(lines: DataFrame) -> tuple[DataFrame, Observation]:
    observation = Observation()
    return lines.observe(observation, F.count("*").alias("lines")), observation


def _reconcile_counts(
    observation: Observation, table: Stored, quarantine: Quarantine
) -> None:
    input_count = observation.get["lines"]
    summary = f"{input_count} lines read, {table.row_count} stored, {quarantine.line_count} quarantined"
    if input_count != table.row_count + quarantine.line_count:
        raise ReconciliationError(summary)
    log.info(summary)
