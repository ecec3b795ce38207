"""End-to-end tests for each CLI command. The malformed lines are synthetic."""

import json
import shlex
from collections import Counter

import pytest

from linkloom import cli
from linkloom.archive import CRAWL_LINES_SCHEMA, EXTRACTION_LINES_SCHEMA, TABLE_SCHEMAS
from linkloom.errors import MissingInputError, SettingsError
from linkloom.plans.incremental import AdValues
from linkloom.queries import archive_queries
from linkloom.sources.versioned import VersionedTable
from linkloom.streaming.fixed_crawl import HourlyYieldStream, LinkStream
from linkloom.streaming.resent_lines import DeduplicationStream
from linkloom.streaming.two_feeds import PairingStream, PendingPagesStream
from tests.support import (
    to_multiset,
    crawl_line,
    crawl_row,
    day,
    extraction_row,
    hour,
    write_parquet,
)

LINES = [
    extraction_row("alpha:1\ta"),
    extraction_row("alpha:2\tb"),
    extraction_row("omega:1\tc", on=day(2)),
    extraction_row("aux\talpha:1\td", on=day(2)),
]
CRAWL = [crawl_row(crawl_line(1, 1, 900)), crawl_row(crawl_line(20, 1, 901))]
RECRAWL = [
    (*crawl_line(1, crawl_id, 902).split("\t"), hour(9), day(9)) for crawl_id in (1, 2)
]

CRAWL_ARGS = "-c @crawl --crawl-format parquet -r @sources.csv"
INPUT_ARGS = f"-s @lines {CRAWL_ARGS}"


@pytest.fixture
def run(spark, tmp_path):
    """Write the test inputs and return a CLI runner that expands `@` to their directory."""
    write_parquet(tmp_path / "lines" / "0.parquet", EXTRACTION_LINES_SCHEMA, LINES)
    write_parquet(tmp_path / "crawl" / "0.parquet", CRAWL_LINES_SCHEMA, CRAWL)
    write_parquet(
        tmp_path / "later" / "0.parquet", TABLE_SCHEMAS["recrawl_pairs"], RECRAWL
    )
    (tmp_path / "feed.tsv").write_text("alpha:1\ta\nalpha:2\tb\n")
    (tmp_path / "crawl.tsv").write_text(f"{crawl_line(1, 1, 900)}\nbroken\n")
    (tmp_path / "sources.csv").write_text("source_id,source_name\n1,alpha\n")
    (tmp_path / "proposed.csv").write_text("source_id,source_name\n20,omega\n1,sigma\n")

    def run_command(command):
        return cli.run(
            [arg.replace("@", f"{tmp_path}/") for arg in shlex.split(command)], spark
        )

    return run_command


@pytest.mark.parametrize("name", [command.name for command in cli.COMMANDS])
def test_every_command_prints_help(capsys, name):
    with pytest.raises(SystemExit, match="0"):
        cli.main([name, "--help"])
    assert f"usage: linkloom {name}" in capsys.readouterr().out


def test_list_queries_includes_descriptions(capsys):
    assert cli.main(["list-queries"]) == 0
    descriptions = json.loads(capsys.readouterr().out)
    assert list(descriptions) == list(archive_queries()) and all(descriptions.values())


def test_unknown_query_prints_error_and_exits_nonzero(capsys):
    assert cli.main(["query", "nothing", "-a", "archive", "-o", "out"]) == 1
    assert capsys.readouterr().err.startswith("linkloom: unknown query 'nothing'")


@pytest.mark.parametrize(
    "line, error",
    [
        ("index -c @absent*.tsv -o @out -q @bad", MissingInputError),
        ("stage -s @lines -r @absent.csv -o @out -q @bad", MissingInputError),
        ("retry -c @crawl.tsv -t @out --attempt 2", MissingInputError),
        ("merge-crawl -c @crawl.tsv -t @out", SettingsError),
        ("stage -s @crawl -r @sources.csv -o @out -q @bad", SettingsError),
        ("index -c @crawl.tsv -o @out -q @lines", SettingsError),
        (
            f"link-all --feed phone @feed.tsv one {CRAWL_ARGS} -o @out -q @bad",
            SettingsError,
        ),
    ],
)
def test_rejects_invalid_inputs_before_writing(run, tmp_path, line, error):
    with pytest.raises(error):
        run(line)
    assert not (tmp_path / "out").exists()


def test_link_commands_accept_index_as_crawl_input(run):
    assert run("index -c @crawl.tsv -o @index -q @bad") == {"records": 1}
    index_args = "-c @index --crawl-format parquet -r @sources.csv"
    link_report = run(f"link -s @feed.tsv {index_args} -g @good -f @failed -y text")
    link_all_report = run(
        f"link-all --feed phone @feed.tsv 0 {index_args} -o @all -q @none"
    )["phone"]
    for report in (link_report, link_all_report):
        assert (report["success_rows"], report["fail_rows"]) == (1, 1)


def test_commands_accept_staged_extractions_as_input(run):
    assert run("stage -s @lines -r @sources.csv -o @staged -q @bad") == {
        "extractions": 3
    }
    assert run(f"sort -s @staged {CRAWL_ARGS} -o @sorted") == {
        "extraction": 3,
        "crawl": 2,
    }
    command = f"link-days -s @staged {CRAWL_ARGS} -t @daily"
    assert run(f"{command} --last {day(1)}") == {"success": 1, "fail": 1}
    assert run(f"{command} --first {day(2)}") == {"success": 0, "fail": 1}


def test_text_inputs_infer_kind_and_day_from_partition_dirs(run, tmp_path):
    deliveries = {
        f"feeds/kind=phone/delivered_on={day(1)}": "alpha:1\ta",
        f"feeds/kind=rate/delivered_on={day(2)}": "aux\talpha:1\t90,2 HOURS",
        f"pages/site=a/delivered_on={day(2)}": crawl_line(1, 1, 900),
    }
    for partition_dir, line in deliveries.items():
        (tmp_path / partition_dir).mkdir(parents=True)
        (tmp_path / partition_dir / "lines.tsv").write_text(line)
    crawl_args = "-c @pages -r @sources.csv"
    daily_report = run(
        f"link-days -s @feeds --extraction-format text {crawl_args} -t @daily"
    )
    assert daily_report == {"success": 1, "fail": 1}
    feed_args = "--feed rate @feeds/kind=rate 1 --feed flag @feed.tsv 0"
    kind_reports = run(f"link-all {feed_args} {crawl_args} -o @all -q @bad")
    assert {kind: kind_reports[kind]["success_rows"] for kind in kind_reports} == {
        "flag": 1,
        "rate": 1,
    }


def test_link_markers_reports_counts(run, tmp_path):
    write_parquet(
        tmp_path / "markers", EXTRACTION_LINES_SCHEMA, [extraction_row("alpha:1")]
    )
    report = run(f"link-markers -s @markers {CRAWL_ARGS} -o @out -q @bad")
    assert report == {"success": 1, "fail": 0}


def test_replays_malformed_line_from_rejected_delivery(run):
    assert run(f"link-strict {INPUT_ARGS} -o @strict") == {"accepted": 2, "refused": 1}
    assert run(f"replay {INPUT_ARGS} -o @replayed -q @bad") == {"success": 1, "fail": 0}


def test_link_resumable_skips_completed_work(run):
    published_per_run = [
        run(f"link-resumable {INPUT_ARGS} -t @table")["published"] for _ in range(2)
    ]
    assert published_per_run == [["email", "flag", "phone", "rate", "service"], []]


def test_retry_and_compaction(spark, run, tmp_path):
    assert run(f"link-retriable {INPUT_ARGS} -t @table") == {"success": 1, "fail": 2}
    retry_report = run("retry -c @later --crawl-format parquet -t @table --attempt 2")
    assert retry_report == {"success": 2, "fail": 1}
    assert len(run("compact -t @table")["unused"]) == 2
    table = VersionedTable(spark, str(tmp_path / "table"))
    assert table.has_part(lambda partition: partition["lane"] == "fail")
    assert to_multiset(table.read(), "payload", "attempt") == Counter(
        [("a", 1), ("b", 2), ("c", 1)]
    )


def test_backfill_uses_extended_registry(run):
    assert run(f"backfill {INPUT_ARGS} -t @table") == {"success": 1, "fail": 2}
    status_counts = run(
        "extend-registry -r @sources.csv --proposals @proposed.csv -o @extended"
    )
    assert status_counts == {"accepted": 1, "id_taken": 1}
    assert run(f"backfill {INPUT_ARGS} -r @extended -t @table") == {
        "success": 2,
        "fail": 1,
    }


def test_merge_crawl_upserts_and_merge_values_is_idempotent(spark, run, tmp_path):
    merge_command = "merge-crawl --crawl-format parquet -t @current -c"
    assert run(f"{merge_command} @crawl") == {"inserted": 2}
    assert run(f"{merge_command} @later") == {
        "inserted": 1,
        "unchanged": 1,
        "updated": 1,
    }
    reports = [
        run(f"merge-values {INPUT_ARGS} -t @values --load first") for _ in range(2)
    ]
    assert reports == [{"merged": True}, {"merged": False}]
    values = AdValues(spark, str(tmp_path / "values")).read()
    assert to_multiset(values, "ad_id", "payload", "sightings") == {("900", "a", 1): 1}


@pytest.mark.parametrize(
    "line, job, result, rows",
    [
        (f"follow-link {CRAWL_ARGS}", LinkStream, lambda job: job.lanes().read(), 3),
        (
            f"follow-yield {CRAWL_ARGS}",
            HourlyYieldStream,
            lambda job: job.hours().read(),
            1,
        ),
        (
            "follow-first-copies",
            DeduplicationStream,
            DeduplicationStream.extractions,
            3,
        ),
        (
            "follow-pairs -c @crawl -r @sources.csv",
            PairingStream,
            PairingStream.joined,
            3,
        ),
        (
            "follow-pending -c @crawl -r @sources.csv",
            PendingPagesStream,
            lambda job: job.pending(),
            2,
        ),
    ],
)
def test_stream_processes_input_exactly_once(
    spark, run, tmp_path, line, job, result, rows
):
    last_batch_ids = [
        run(f"{line} -s @lines -o @stream")["last_batch"] for _ in range(2)
    ]
    assert last_batch_ids == [0, None]
    assert result(job(spark, str(tmp_path / "stream"))).count() == rows
