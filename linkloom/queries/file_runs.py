"""File-to-file link jobs. Each job first restores the archived lines to delivery files."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from linkloom import cli
from linkloom.archive import Archive
from linkloom.functions.payloads import SHIFTS
from linkloom.operators.values import with_document_columns
from linkloom.plans.all_kinds import Feed, link_feeds
from linkloom.plans.link_job import LinkOutputs, link_files
from linkloom.sources.files import Location
from linkloom.sources.lines import write_lines
from linkloom.sources.scratch import new_run_folder, new_scratch_path, scratch_scope
from linkloom.sources.sequence_files import write_pairs


def link_phones_to_sequence_files(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Link the phone feed via the CLI and write JSON documents to SequenceFiles."""
    archive = Archive(spark, archive_dir)
    outputs = LinkOutputs.under(new_run_folder(spark, "phones"))
    with scratch_scope(spark):
        options = {
            "--extractions": _restore_feed(archive, "phone"),
            "--crawl": _restore_crawl(archive),
            "--registry": archive.path("source_registry"),
            "--success": outputs.success,
            "--fail": outputs.fail,
            "--kind": "phone",
        }
        cli.run(
            ["link", *(f"{name}={value}" for name, value in options.items())], spark
        )
    return with_document_columns(outputs.read(spark, "sequence"))


def link_rates_to_text_files(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Link the rate feed, whose lines have an aux field, and write JSON documents to text files."""
    return with_document_columns(
        _link_feed(Archive(spark, archive_dir), "rate", "text")
    )


def link_emails_to_tsv_files(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Link the email feed and write flat TSV files."""
    return _link_feed(Archive(spark, archive_dir), "email", "tsv")


def link_services_to_compressed_files(
    spark: SparkSession, archive_dir: str
) -> DataFrame:
    """Link the service feed and write JSON documents to compressed SequenceFiles."""
    linked = _link_feed(Archive(spark, archive_dir), "service", "compressed-sequence")
    return with_document_columns(linked)


def link_flags_from_sequence_crawl(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Link the flag feed against the recrawl, which is delivered as SequenceFiles."""
    linked = _link_feed(Archive(spark, archive_dir), "flag", "sequence", recrawl=True)
    return with_document_columns(linked)


def link_all_kinds(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Link all feeds in one run and write both lanes to a single typed table."""
    archive = Archive(spark, archive_dir)
    folder = new_run_folder(spark, "all-kinds")
    with scratch_scope(spark):
        table, _report = link_feeds(
            spark,
            feeds=_restore_all_feeds(archive),
            crawl=_restore_crawl(archive),
            registry=archive.path("source_registry"),
            output=f"{folder}/linked",
            quarantine=f"{folder}/quarantine",
        )
    return table


def _link_feed(
    archive: Archive, kind: str, output_format: str, recrawl: bool = False
) -> DataFrame:
    outputs = LinkOutputs.under(new_run_folder(archive.spark, kind))
    with scratch_scope(archive.spark):
        link_files(
            archive.spark,
            extractions=_restore_feed(archive, kind),
            crawl=_restore_recrawl(archive) if recrawl else _restore_crawl(archive),
            crawl_format="sequence" if recrawl else "text",
            registry=archive.path("source_registry"),
            success=outputs.success,
            fail=outputs.fail,
            kind=kind,
            shift=SHIFTS[kind],
            output_format=output_format,
        )
    return outputs.read(archive.spark, output_format)


def _restore_feed(archive: Archive, kind: str) -> str:
    folder = new_scratch_path(archive.spark, kind)
    write_lines(archive.table("extraction_lines").where(col("kind") == kind), folder)
    return folder


def _restore_all_feeds(archive: Archive) -> dict[str, Feed]:
    lines = archive.table("extraction_lines")
    feeds_root = Location(archive.spark, new_scratch_path(archive.spark, "feeds"))
    write_lines(lines, str(feeds_root), divided_by=["kind"])
    folders = {kind: feeds_root / f"kind={kind}" for kind in SHIFTS}
    for folder in folders.values():
        if not folder.exists():
            write_lines(lines.limit(0), str(folder))
    return {kind: Feed(str(folders[kind]), shift) for kind, shift in SHIFTS.items()}


def _restore_crawl(archive: Archive) -> str:
    folder = new_scratch_path(archive.spark, "crawl")
    write_lines(archive.table("crawl_lines"), folder)
    return folder


def _restore_recrawl(archive: Archive) -> str:
    folder = new_scratch_path(archive.spark, "recrawl")
    write_pairs(archive.lines("recrawl_pairs").select("url_key", "doc"), folder)
    return folder
