"""Tests for the physical plan properties that jobs need to scale to large inputs."""

import re

import pytest

from linkloom.archive import Archive
from linkloom.operators.parsing import parse_crawl_lines
from linkloom.queries import archive_queries
from tests.support import explain_plan, session_settings

QUERIES = archive_queries()


def plan_nodes(df):
    return re.findall(r"^\(\d+\) (\w+)", explain_plan(df), re.MULTILINE)


def test_filters_do_not_duplicate_crawl_json_parsing(spark, small_archive):
    records = Archive(spark, small_archive).records()
    assert (
        explain_plan(records.where("ad_id > '1' AND url > 'a'")).count("parseJson") == 1
    )


def test_crawl_parser_codegen_stays_below_jit_method_size_limit(
    spark, small_archive, capsys
):
    parse_crawl_lines(Archive(spark, small_archive).table("crawl_lines")).explain(
        "codegen"
    )
    method_sizes = re.findall(r"maxMethodCodeSize:(\d+)", capsys.readouterr().out)
    assert max(map(int, method_sizes)) < 8_000


def test_kind_and_day_filters_are_pushed_down(spark, small_archive):
    extractions = Archive(spark, small_archive).extractions()
    filtered = extractions.where("kind = 'phone' AND delivered_on = DATE '2024-04-02'")
    plan = explain_plan(filtered.select("source_key", "payload"))
    assert "EqualTo(kind,phone)" in plan and "EqualTo(delivered_on,2024-04-02)" in plan
    assert "extracted_at" not in plan


def test_documents_are_built_in_jvm_with_one_shuffle_per_side(
    spark, small_archive, large_data_paths
):
    documents = QUERIES["keyed_documents"](spark, small_archive)
    assert not [
        node
        for node in plan_nodes(documents)
        if re.search("Python|Arrow|Loop|Cartesian", node)
    ]
    assert explain_plan(documents).count("hashpartitioning(crawl_key") == 2


@pytest.mark.parametrize("name", ["yield_by_kind", "yield_by_source"])
def test_yield_joins_reuse_aggregation_partitioning(spark, small_archive, name):
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        plan = explain_plan(QUERIES[name](spark, small_archive))
    assert plan.count("hashpartitioning(crawl_key") == 2
