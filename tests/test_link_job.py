"""End-to-end tests for the link job, through both the library API and the CLI."""

import gzip
import json
from pathlib import Path

import pytest

from linkloom import cli
from linkloom.errors import RegistryError
from linkloom.plans.all_kinds import Feed, KindReport, link_feeds
from linkloom.sources.lanes import read_lanes
from tests.support import crawl_line

SPECIAL_CHARS_URL = 'a\tb\r\nc\\t\\\\"é" '

# The malformed lines are synthetic.
CRAWL = [crawl_line(1, 1, 900, SPECIAL_CHARS_URL), crawl_line(1, "2", 901), "broken"]
EXTRACTIONS = ['alpha:1\t "x"\\n,y\\', "alpha:2\tz", "omega:3\t", "broken"]


def write_text_file(path, lines, line_ending="\n"):
    path.write_bytes("".join(line + line_ending for line in lines).encode())
    return str(path)


@pytest.fixture
def paths(tmp_path):
    return {
        "extractions": write_text_file(tmp_path / "feed.tsv", EXTRACTIONS),
        "crawl": write_text_file(tmp_path / "crawl.tsv", CRAWL),
        "registry": write_text_file(
            tmp_path / "sources.csv", ["source_id,source_name", "1,alpha"]
        ),
        "success": str(tmp_path / "out" / "good"),
        "fail": str(tmp_path / "elsewhere" / "bad"),
    }


def written(spark, paths, output_format="text"):
    return read_lanes(spark, paths["success"], paths["fail"], output_format)


def build_link_args(paths, *extra_args):
    return ["link", *(f"--{name}={path}" for name, path in paths.items()), *extra_args]


def test_cli_writes_sequence_files_by_default(spark, paths):
    report = cli.run(
        build_link_args(paths, "-n", "trial", "-p", "2", "--value-prefix", "v"), spark
    )
    assert (report["success_rows"], report["fail_rows"]) == (1, 2)
    assert (
        '"v2"'
        in written(spark, paths, "sequence").where("lane = 'success'").first().doc
    )


def test_cli_rejects_unknown_format(paths):
    with pytest.raises(SystemExit):
        cli.main(build_link_args(paths, "-y", "xml"))


def test_cli_runs_archive_query(spark, small_archive, tmp_path):
    args = ["query", "yield_by_kind", "-a", small_archive, "-o", str(tmp_path / "out")]
    assert cli.run(args, spark) == {"rows": 5}


@pytest.fixture
def all_kinds(paths, tmp_path):
    rates_path = write_text_file(tmp_path / "rates.tsv", ["aux\talpha:1\t90,2 HOURS"])
    empty_path = write_text_file(tmp_path / "none.tsv", [])
    return {
        "feeds": {
            "phone": Feed(paths["extractions"]),
            "rate": Feed(rates_path, 1),
            "flag": Feed(empty_path),
        },
        "crawl": paths["crawl"],
        "registry": paths["registry"],
        "output": str(tmp_path / "table"),
        "quarantine": str(tmp_path / "quarantine"),
    }


def test_writes_all_kinds_to_one_partitioned_table(spark, all_kinds):
    _table, report = link_feeds(spark, **all_kinds)
    assert report == {
        "flag": KindReport(0, 0, 0, 0),
        "phone": KindReport(4, 1, 1, 2),
        "rate": KindReport(1, 0, 1, 0),
    }
    assert Path(all_kinds["output"], "lane=success", "kind=rate").is_dir()


def test_rejects_registry_that_is_not_one_to_one(spark, all_kinds, tmp_path):
    conflicting_registry = write_text_file(
        tmp_path / "clash.csv", ["source_id,source_name", "1,alpha", "2,alpha"]
    )
    with pytest.raises(RegistryError):
        link_feeds(spark, **(all_kinds | {"registry": conflicting_registry}))
    assert not Path(all_kinds["output"]).exists()
