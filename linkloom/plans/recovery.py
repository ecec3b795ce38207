"""Recover rows the initial run could not link, using a later crawl, new source or other shift."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, when

from linkloom.functions.keys import KEY
from linkloom.functions.payloads import shift_of_kind
from linkloom.operators.linking import HAS_AD, RECORD_COLUMNS, link
from linkloom.operators.parsing import (
    parse_extraction_lines,
    rejects,
    filter_well_formed,
)
from linkloom.plans.staging import write_quarantine
from linkloom.sources.files import require_new_folders
from linkloom.sources.lanes import FAIL, SUCCESS, lane_count_expressions
from linkloom.sources.registry import SourceRegistry
from linkloom.sources.scratch import materialize, scratch_scope, store
from linkloom.sources.tables import Stored, write_table
from linkloom.sources.versioned import VersionedTable

log = logging.getLogger(__name__)

_ROW_COLUMNS = ("kind", "source_name", "crawl_id", "payload", *RECORD_COLUMNS, "lane")


class RetriableLinks(VersionedTable):
    """Joined rows partitioned by lane, so the fail lane can be retried against later crawls."""

    _COLUMNS = (*KEY, *_ROW_COLUMNS, "attempt")

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder, ["lane"])

    def first_attempt(
        self, extractions: DataFrame, records: DataFrame | Stored
    ) -> None:
        """Link the extractions and write both lanes as attempt 1."""
        with scratch_scope(extractions.sparkSession):
            joined = link(extractions, records, hashed=True).withColumn(
                "attempt", lit(1)
            )
            self.replace(joined.select(*self._COLUMNS))

    def retry(self, records: DataFrame | Stored, attempt: int) -> None:
        """Retry failed rows against `records` and atomically move matches to the success lane.

        Only the fail partition is read and rewritten. Rows that still fail are unchanged.
        """
        failed = self.read().where(col("lane") == FAIL)
        pending = failed.drop("ad_id", "lane").withColumnRenamed("url", "failed_url")
        is_recovered = col("lane") == SUCCESS
        with scratch_scope(failed.sparkSession):
            retried = link(pending, records.where(HAS_AD), hashed=True).withColumns(
                {
                    "url": when(is_recovered, col("url")).otherwise(col("failed_url")),
                    "attempt": when(is_recovered, attempt).otherwise(col("attempt")),
                }
            )
            self.replace(
                retried.select(*self._COLUMNS),
                lambda partition: partition["lane"] == FAIL,
            )


class BackfillableLinks(VersionedTable):
    """Joined rows partitioned by source status, to backfill unknown sources once registered."""

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder, ["source_status"])

    def link_all(
        self, extractions: DataFrame, records: Stored, registry: SourceRegistry
    ) -> None:
        """Resolve source ids for the extractions, link them and write the joined rows."""
        self.replace(self._linked(extractions, records, registry))

    def backfill(
        self, extractions: DataFrame, records: Stored, registry: SourceRegistry
    ) -> int:
        """Relink sources that were stored as unknown but are now in `registry`.

        Returns the number of backfilled sources. Files of already known sources are not rewritten.
        """
        unknown = self.read().where("source_status = 'unknown'")
        with scratch_scope(unknown.sparkSession):
            registered = unknown.join(registry.entries, "source_name", "left_semi")
            new_sources = store(registered.select("source_name").distinct())
            if new_sources.row_count:
                to_backfill = extractions.join(
                    new_sources.rows, "source_name", "left_semi"
                )
                still_unknown = unknown.join(
                    new_sources.rows, "source_name", "left_anti"
                )
                updated = self._linked(to_backfill, records, registry).unionByName(
                    still_unknown
                )
                self.replace(
                    updated, lambda partition: partition["source_status"] == "unknown"
                )
        log.info("backfilled %d newly known sources", new_sources.row_count)
        return new_sources.row_count

    @staticmethod
    def _linked(
        extractions: DataFrame, records: Stored, registry: SourceRegistry
    ) -> DataFrame:
        status = when(col("source_id").isNull(), "unknown").otherwise("known")
        joined = link(registry.resolve(extractions), records, hashed=True)
        return joined.select(*_ROW_COLUMNS, "source_id", status.alias("source_status"))


def summarize_backfill(before: DataFrame, after: DataFrame) -> DataFrame:
    """Summarize per-source changes between two versions of a `BackfillableLinks` table."""
    count_exprs = lane_count_expressions()
    before_counts = before.groupBy("source_name").agg(
        count_exprs[SUCCESS].alias("success_before"),
        F.max("source_id").alias("id_before"),
    )
    after_counts = after.groupBy("source_name", "source_id").agg(
        count_exprs[SUCCESS].alias("success_rows"), count_exprs[FAIL].alias("fail_rows")
    )
    return after_counts.join(before_counts, "source_name").select(
        "source_name",
        "source_id",
        expr("id_before IS NULL AND source_id IS NOT NULL").alias("newly_known"),
        "success_before",
        "success_rows",
        "fail_rows",
    )


def replay_with_other_shift(
    lines: DataFrame,
    records: DataFrame | Stored,
    registry: SourceRegistry,
    folder: str,
    quarantine_folder: str,
) -> DataFrame:
    """Reparse and link malformed lines whose only defect is an extra or missing aux field.

    Writes the joined rows partitioned by lane and returns them. The remaining malformed lines
    are quarantined with their original reject reason.
    """
    spark = lines.sparkSession
    require_new_folders(spark, folder, quarantine_folder)
    with scratch_scope(spark):
        malformed = materialize(
            parse_extraction_lines(lines)
            .where("reason IS NOT NULL")
            .select(*lines.columns, col("reason").alias("first_reason"))
        ).withColumn("shift_used", 1 - shift_of_kind(col("kind")))
        reparsed = parse_extraction_lines(malformed, col("shift_used"))
        unrecoverable = reparsed.where("reason IS NOT NULL")
        unrecoverable = unrecoverable.withColumn("reason", col("first_reason"))
        write_quarantine(rejects(unrecoverable, col("kind")), quarantine_folder)
        joined = link(
            registry.resolve(filter_well_formed(reparsed)), records, hashed=True
        )
        recovered = joined.select("kind", "shift_used", *_ROW_COLUMNS[1:])
        table = write_table(recovered, folder, ["lane"], **lane_count_expressions())
    log.info("recovered rows per lane: %s", table.metrics)
    return table.rows
