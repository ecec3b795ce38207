"""Test that table update jobs can be interrupted and rerun without losing or duplicating rows."""

from pathlib import Path

import pyarrow.parquet as pq
import pytest

from linkloom.archive import Archive
from linkloom.functions.keys import KEY
from linkloom.operators.linking import link
from linkloom.operators.proposals import extend_registry
from linkloom.plans import staging
from linkloom.plans.key_order import write_in_key_order
from tests.support import (
    to_multiset,
)


def test_linking_staged_tables_matches_linking_raw_lines(spark, odd_archive, tmp_path):
    archive = Archive(spark, odd_archive)
    output_dirs = [str(tmp_path / name) for name in "abcd"]
    lines_df = archive.table("extraction_lines")
    staged = staging.stage_extractions(lines_df, archive.registry, *output_dirs[:2])
    crawl_index = staging.build_crawl_index(
        archive.table("crawl_lines"), *output_dirs[2:]
    )
    linked_df = link(
        staging.resolve_staged_extractions(staged.rows, archive.registry), crawl_index
    )
    columns = ("kind", *KEY, "payload", "ad_id", "url", "lane")
    assert to_multiset(linked_df, *columns) == to_multiset(
        link(archive.extractions(), archive.records()), *columns
    )


def test_write_in_key_order_sorts_globally_and_splits_hot_key(
    spark, odd_archive, large_data_paths, tmp_path
):
    write_in_key_order(
        Archive(spark, odd_archive).extractions(), str(tmp_path / "sorted")
    )

    def to_sort_key(key_part):
        return (0, int(key_part[2:])) if key_part.startswith("n:") else (1, key_part)

    keys_per_file = [
        [
            tuple(to_sort_key(row[col]) for col in KEY)
            for row in pq.read_table(path).to_pylist()
        ]
        for path in sorted(Path(tmp_path / "sorted").glob("*.parquet"))
    ]
    keys = [key for file_keys in keys_per_file for key in file_keys]
    assert keys == sorted(keys)
    assert sum(((0, 1), (0, 7)) in file_keys for file_keys in keys_per_file) > 1
