"""Queries that build a table and then update it, following operational workflows."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, count_distinct

from linkloom.archive import Archive
from linkloom.functions.keys import KEY
from linkloom.functions.payloads import KINDS
from linkloom.operators.as_of import build_validity_periods
from linkloom.operators.linking import RECORD_COLUMNS, distinct_key_ads
from linkloom.operators.proposals import extend_registry
from linkloom.plans import recovery
from linkloom.plans.all_kinds import ResumableLink
from linkloom.plans.incremental import (
    AdValues,
    CurrentRecords,
    DailyLinks,
    delivered_between,
)
from linkloom.sources.scratch import materialize, new_run_folder, scratch_scope, store
from linkloom.sources.tables import save_table
from linkloom.sources.task_size import small_tasks


def link_daily_deliveries(
    spark: SparkSession, archive_dir: str, day: date = date(2024, 4, 27)
) -> DataFrame:
    """Link deliveries incrementally: the days before `day`, the rest, then a rerun of `day`."""
    archive = Archive(spark, archive_dir)
    table = DailyLinks(spark, new_run_folder(spark, "daily"))
    extractions = archive.extractions()
    with scratch_scope(spark):
        records = store(archive.records().select(*KEY, *RECORD_COLUMNS, "delivered_on"))
        periods = build_validity_periods(records)
        table.link_days(extractions, periods, last=day - timedelta(days=1))
        table.link_days(extractions, periods, first=day)
        table.link_days(extractions, periods, first=day, last=day)
    return table.read()


def link_resume_after_stop(
    spark: SparkSession, archive_dir: str, stop_at: str = "phone"
) -> DataFrame:
    """Interrupt a run over all kinds just before it publishes `stop_at`, then resume it.

    Returns the published row, page and ad counts per kind, source and lane.
    """
    archive = Archive(spark, archive_dir)
    run_dir = new_run_folder(spark, "resumable")
    inputs = (KINDS, archive.extractions(), archive.records())
    ResumableLink(spark, run_dir).run(*inputs, may_publish=lambda kind: kind != stop_at)
    resumed_job = ResumableLink(spark, run_dir)
    resumed_job.run(*inputs)
    summary = (
        resumed_job.published()
        .groupBy("kind", "source_name", "lane")
        .agg(
            count("*").alias("row_count"),
            count_distinct("crawl_id").alias("page_count"),
            count_distinct("ad_id").alias("ad_count"),
        )
    )
    # Keep tasks small: each holds all distinct pages and ads from its input files in memory.
    with small_tasks(summary):
        return materialize(summary)


def relink_failed_rows(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Link against the first crawl, then retry the stored fail lane against the recrawl."""
    archive = Archive(spark, archive_dir)
    table = recovery.RetriableLinks(spark, new_run_folder(spark, "retried"))
    table.first_attempt(archive.extractions(), archive.records())
    table.retry(archive.recrawl_records(), attempt=2)
    return table.read().drop(*KEY)


def relink_new_sources(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Link extractions, add valid proposals to the registry, and backfill the new sources."""
    archive = Archive(spark, archive_dir)
    run_dir = new_run_folder(spark, "backfilled")
    table = recovery.BackfillableLinks(spark, f"{run_dir}/linked")
    extractions = archive.extractions_by_name().drop("line")
    with scratch_scope(spark):
        records = store(archive.records().select(*KEY, *RECORD_COLUMNS))
        table.link_all(extractions, records, archive.registry)
        before_backfill = table.read()
        extended_registry = extend_registry(
            archive.registry, archive.table("registry_proposals")
        )
        save_table(extended_registry.entries, f"{run_dir}/source_registry")
        table.backfill(extractions, records, extended_registry)
    return recovery.summarize_backfill(before_backfill, table.read())


def replay_wrong_shift(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Recover and link malformed lines that have an extra or missing aux field."""
    archive = Archive(spark, archive_dir)
    run_dir = new_run_folder(spark, "replayed")
    return recovery.replay_with_other_shift(
        archive.lines("extraction_lines"),
        archive.records(),
        archive.registry,
        f"{run_dir}/linked",
        f"{run_dir}/quarantine",
    )


def crawl_index_upsert(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Store the current record for each key, then upsert the recrawl records."""
    archive = Archive(spark, archive_dir)
    table = CurrentRecords(spark, new_run_folder(spark, "current-records"))
    table.merge(archive.records())
    table.merge(archive.recrawl_records())
    return table.read()


def ad_values_upsert(
    spark: SparkSession, archive_dir: str, second_load_from: date = date(2024, 4, 22)
) -> DataFrame:
    """Upsert each ad's payloads in two loads, then replay the second to exercise idempotency."""
    archive = Archive(spark, archive_dir)
    run_dir = new_run_folder(spark, "ad-values")
    extractions = archive.extractions()
    initial_df = delivered_between(
        extractions, None, second_load_from - timedelta(days=1)
    )
    first_load = (f"before-{second_load_from}", initial_df)
    second_load = (
        f"from-{second_load_from}",
        delivered_between(extractions, second_load_from, None),
    )
    with scratch_scope(spark):
        ads = store(distinct_key_ads(archive.records()))
        for load_id, load_df in (first_load, second_load, second_load):
            AdValues(spark, run_dir).merge(load_id, load_df, ads)
    return AdValues(spark, run_dir).read()
