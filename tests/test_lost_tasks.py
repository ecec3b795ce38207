"""Tests that retrying tasks that fail after emitting output neither duplicates nor overcounts rows."""

import pytest

from linkloom.archive import Archive
from linkloom.operators.linking import TYPED_RECORD_COLUMNS, link
from linkloom.plans.staging import build_crawl_index
from linkloom.sources.lanes import read_lanes, write_lanes
from tests.support import to_multiset, dying_once


@pytest.mark.parametrize("output_format", ["text", "sequence"])
def test_link_output_is_unchanged_by_task_retries(
    spark, odd_archive, large_data_paths, tmp_path, output_format
):
    archive = Archive(spark, odd_archive)

    def run_link(name, inject_failure):
        joined = link(
            inject_failure(archive.extractions()),
            inject_failure(archive.records()),
            TYPED_RECORD_COLUMNS,
        )
        output_args = (
            str(tmp_path / name / "success"),
            str(tmp_path / name / "fail"),
            output_format,
        )
        return write_lanes(inject_failure(joined), *output_args), to_multiset(
            read_lanes(spark, *output_args)
        )

    assert run_link("broken", dying_once) == run_link("unbroken", lambda df: df)


def test_index_row_count_is_unchanged_by_task_retries(spark, odd_archive, tmp_path):
    archive = Archive(spark, odd_archive)
    output_dirs = str(tmp_path / "index"), str(tmp_path / "quarantine")
    index = build_crawl_index(dying_once(archive.lines("crawl_lines")), *output_dirs)
    assert index.row_count == index.rows.count() == archive.records().count()
