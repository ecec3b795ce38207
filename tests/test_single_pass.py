"""Test that jobs scan their raw input only once. All input lines are synthetic."""

import pytest
from linkloom.plans.all_kinds import Feed, link_feeds
from linkloom.plans.staging import build_crawl_index, stage_extractions
from linkloom.queries.links import link_left_outer
from linkloom.queries.reports import approx_yield_by_kind
from linkloom.sources.lines import read_lines
from tests.support import (
    crawl_line,
    crawl_row,
    extraction_row,
    finished_stages,
    write_archive,
)

# Large enough that all other rows a job reads add up to a small fraction of the feed.
FEED_LINES = [f"alpha:{crawl_id}\tx" for crawl_id in range(2_000)] + ["broken"]
CRAWL_LINES = [crawl_line(1, 1, 900), "broken"]


@pytest.fixture
def inputs(tmp_path):
    files = {
        "extractions": ("feed/kind=phone/lines.tsv", FEED_LINES),
        "crawl": ("crawl.tsv", CRAWL_LINES),
        "registry": ("sources.csv", ["source_id,source_name", "1,alpha"]),
    }
    for path, lines in files.values():
        (tmp_path / path).parent.mkdir(parents=True, exist_ok=True)
        (tmp_path / path).write_text("\n".join(lines))
    return {
        name: str(tmp_path / path.split("/")[0]) for name, (path, _) in files.items()
    }


def count_input_passes(stages):
    return round(sum(stage.inputRecords() for stage in stages) / len(FEED_LINES), 1)


def test_link_feeds_scans_input_once(spark, inputs, tmp_path):
    feeds = {"phone": Feed(inputs.pop("extractions"))}
    with finished_stages(spark) as stages:
        link_feeds(
            spark,
            feeds=feeds,
            **inputs,
            output=f"{tmp_path}/t",
            quarantine=f"{tmp_path}/q",
        )
    # The second pass counts the output rows for the report and reads no columns.
    assert count_input_passes(stages) == 2
    assert sum(stage.outputRecords() for stage in stages) < 1.1 * len(FEED_LINES)


def test_build_crawl_index_reads_and_writes_once(spark, tmp_path):
    (tmp_path / "crawl.tsv").write_text(
        "\n".join(CRAWL_LINES + CRAWL_LINES[:1] * len(FEED_LINES))
    )
    lines_df = read_lines(spark, f"{tmp_path}/crawl.tsv")
    with finished_stages(spark) as stages:
        build_crawl_index(lines_df, f"{tmp_path}/index", f"{tmp_path}/quarantine")
    assert count_input_passes(stages) == 1
    assert sum(stage.outputRecords() for stage in stages) < 1.1 * len(FEED_LINES)


@pytest.mark.parametrize("query", [link_left_outer, approx_yield_by_kind])
def test_query_scans_input_once(spark, tmp_path, query):
    # The approximate query materializes a bounded sample, so the feed must be larger than that.
    archive = write_archive(
        tmp_path,
        extraction_lines=list(map(extraction_row, FEED_LINES)) * 100,
        crawl_lines=map(crawl_row, CRAWL_LINES),
        source_registry=[(1, "alpha")],
    )
    with finished_stages(spark) as stages:
        query(spark, archive).write.format("noop").mode("overwrite").save()
    assert [stage.inputRecords() >= 100 * len(FEED_LINES) for stage in stages].count(
        True
    ) == 1
