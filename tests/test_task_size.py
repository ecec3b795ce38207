"""Test that task size stays bounded as the input grows. All input lines are synthetic."""

import re

import pytest
from pyspark.sql.functions import col, lit, sha2, when, xxhash64

from linkloom.operators.balance import SplitSide
from linkloom.queries import archive_queries
from linkloom.sources import task_size
from linkloom.sources.lanes import write_lanes
from linkloom.sources.scratch import store
from tests.support import (
    to_multiset,
    crawl_line,
    crawl_row,
    extraction_row,
    finished_stages,
    explain_plan,
    session_settings,
    write_archive,
)

LINE_COUNT = 1_000


@pytest.fixture
def new_session(spark):
    """Return a fresh session, unaffected by config changes from earlier writes."""
    return spark.newSession()


@pytest.fixture(scope="module")
def busy_archive(tmp_path_factory):
    return write_archive(
        tmp_path_factory.mktemp("busy page"),
        extraction_lines=[extraction_row(f"alpha:1\t{i}") for i in range(LINE_COUNT)],
        crawl_lines=[crawl_row(crawl_line(1, 1, ad_id)) for ad_id in (900, None)],
        source_registry=[(1, "alpha")],
    )


@pytest.fixture(scope="module")
def wide_archive(tmp_path_factory):
    """Write an archive with three hot keys: crawled, recrawl-only, and from a proposed source."""

    def make_lines(source_id, pages):
        return [
            crawl_line(source_id, page, page, f"http://a.example/{page**9}")
            for page in pages
        ]

    initial = make_lines(1, range(1, 3_000)) + make_lines(2, [1])
    recrawl = make_lines(1, range(3_000, 6_000))
    hot_keys = ["alpha:1", "alpha:3000", "beta:1"]
    return write_archive(
        tmp_path_factory.mktemp("wide crawl"),
        extraction_lines=[
            extraction_row(f"{key}\tonsite") for key in hot_keys * LINE_COUNT
        ],
        crawl_lines=[crawl_row(line) for line in initial],
        recrawl_pairs=[("a", *crawl_row(line.split("\t")[1])) for line in recrawl],
        source_registry=[(1, "alpha")],
        registry_proposals=[(2, "beta")],
    )


def get_recent_query_plans(spark):
    """Return the physical plans of the last 100 SQL executions, keyed by execution ID."""
    spark.sparkContext._jsc.sc().listenerBus().waitUntilEmpty()
    executions = (
        spark._jsparkSession.sharedState().statusStore().executionsList().takeRight(100)
    )
    executions = map(executions.apply, range(executions.size()))
    return {
        execution.executionId(): execution.physicalPlanDescription()
        for execution in executions
    }


def collect_rows_and_key_sorts(spark, archive, query_name, *columns):
    """Run a query with the crawl too large to broadcast; return its rows and join key sorts."""
    last_id = max(get_recent_query_plans(spark), default=-1)
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "16k"}):
        rows = to_multiset(archive_queries()[query_name](spark, archive), *columns)
    plans = "".join(
        plan
        for exec_id, plan in get_recent_query_plans(spark).items()
        if exec_id > last_id
    )
    return rows, re.findall(r"\[crawl_key#\d+ ASC", plans)


def test_hot_key_is_written_by_multiple_tasks(new_session, tmp_path):
    key = (
        when(col("id") % 4 == 0, col("id"))
        .otherwise(0)
        .cast("string")
        .alias("crawl_id")
    )
    payload = sha2(col("id").cast("string"), 512).alias("payload")
    lines_df = new_session.range(600_000, numPartitions=16).select(key, payload)
    crawl_df = new_session.range(1_000).selectExpr(
        "string(id) AS crawl_id", "string(id) AS ad_id"
    )
    literals = {"lane": "success", "url": "a", "source_name": "alpha"}
    joined_df = lines_df.join(crawl_df.hint("merge"), "crawl_id", "left")
    joined_df = joined_df.withColumns(
        {name: lit(value) for name, value in literals.items()}
    )
    assert (
        write_lanes(joined_df, f"{tmp_path}/good", f"{tmp_path}/bad", "tsv")["success"]
        == 600_000
    )
    file_sizes = [file.stat().st_size for file in tmp_path.glob("good/part-*")]
    assert max(file_sizes) / sum(file_sizes) < 0.3


def test_small_tasks_scales_partitions_with_input_and_restores_config(
    new_session, tmp_path, monkeypatch
):
    monkeypatch.setattr(task_size, "_TASK_BYTES", 10_000)
    advisory_size_key = "spark.sql.adaptive.advisoryPartitionSizeInBytes"
    num_partitions = []
    with session_settings(new_session, {advisory_size_key: "1m"}):
        original_conf = new_session.conf.getAll
        for row_count in (10_000, 40_000):
            path = f"{tmp_path}/{row_count} rows"
            new_session.range(row_count).select(
                xxhash64("id").alias("id")
            ).write.parquet(path)
            with task_size.small_tasks(new_session.read.parquet(path)):
                num_partitions.append(
                    int(new_session.conf.get(task_size._INITIAL_PARTITIONS_KEY))
                )
                assert new_session.conf.get(advisory_size_key) == "1m"
        assert new_session.conf.getAll == original_conf
    assert num_partitions[1] > 3 * num_partitions[0]


def test_resumed_run_counts_pages_in_small_tasks(
    new_session, busy_archive, monkeypatch
):
    def measure_task_count():
        with finished_stages(new_session) as stages:
            archive_queries()["link_resume_after_stop"](
                new_session, busy_archive
            ).collect()
        return max(
            stage.numTasks()
            for stage in stages
            if stage.inputRecords() == 2 * LINE_COUNT
        )

    baseline = measure_task_count()
    monkeypatch.setitem(
        task_size._SMALL_TASK_SETTINGS, "spark.sql.files.maxPartitionBytes", "2k"
    )
    assert measure_task_count() > baseline


def test_crawl_keys_are_counted_in_small_tasks(new_session, monkeypatch):
    keys = store(
        new_session.range(50_000, numPartitions=1).select(xxhash64("id").alias("key"))
    )
    monkeypatch.setitem(
        task_size._SMALL_TASK_SETTINGS, "spark.sql.files.maxPartitionBytes", "20k"
    )
    with finished_stages(new_session) as stages:
        SplitSide.of(keys, ["key"])
    assert max(stage.numTasks() for stage in stages) > 15


@pytest.mark.parametrize("how", ["inner", "left"])
@pytest.mark.parametrize("busy_records", [2, 200])
def test_shuffled_hash_join_builds_right_side_and_matches_plain_join(
    new_session, how, busy_records
):
    new_session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    left_df = new_session.range(900).selectExpr(
        "nullif(if(id < 50, 0, id), 300) AS key", "id % 7 a"
    )
    right_key_expr = f"nullif(if(id < {busy_records}, 0, id), 301) AS key"
    right_df = new_session.range(600).selectExpr(right_key_expr, "id % 5 b")
    joined_df = SplitSide.of(right_df, ["key"]).hashed().join_to(left_df, how)
    assert re.search("ShuffledHashJoin .* BuildRight", explain_plan(joined_df))
    assert to_multiset(joined_df, "key", "a", "b") == to_multiset(
        left_df.join(right_df, "key", how)
    )


@pytest.mark.parametrize(
    "settings, suits",
    [
        ({}, True),
        ({"spark.sql.autoBroadcastJoinThreshold": "10MB"}, False),
        ({"spark.sql.adaptive.advisoryPartitionSizeInBytes": "1g"}, False),
        ({"spark.sql.adaptive.coalescePartitions.initialPartitionNum": "2"}, False),
        ({"spark.sql.adaptive.enabled": "false"}, False),
        (
            {
                "spark.sql.adaptive.enabled": "false",
                "spark.sql.shuffle.partitions": "200",
            },
            True,
        ),
    ],
)
def test_uses_hash_join_only_when_partition_fits_in_task(
    new_session, monkeypatch, settings, suits
):
    monkeypatch.setattr(task_size, "_TASK_BYTES", 10_000)
    monkeypatch.setattr(task_size, "_MOST_HASHED_BYTES", 40_000)
    keys = store(new_session.range(50_000).select(xxhash64("id").alias("key")))
    scaled_down_settings = {
        "spark.sql.autoBroadcastJoinThreshold": "6k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10000",
    }
    with session_settings(new_session, scaled_down_settings | settings):
        assert task_size.should_use_hash_join(keys.rows) == suits


def test_link_to_files_avoids_join_key_sort(new_session, wide_archive):
    query_name = "link_services_to_compressed_files"
    rows, sorts = collect_rows_and_key_sorts(
        new_session, wide_archive, query_name, "lane", "doc_ad_id"
    )
    assert rows == {("success", "1"): LINE_COUNT, ("fail", None): 2 * LINE_COUNT}
    assert not sorts


def test_relink_new_sources_avoids_join_key_sort(new_session, wide_archive):
    columns = ("source_name", "success_before", "success_rows", "fail_rows")
    rows, sorts = collect_rows_and_key_sorts(
        new_session, wide_archive, "relink_new_sources", *columns
    )
    assert rows == {
        ("alpha", LINE_COUNT, LINE_COUNT, LINE_COUNT): 1,
        ("beta", 0, LINE_COUNT, 0): 1,
    }
    assert not sorts


def test_relink_failed_rows_avoids_join_key_sort(new_session, wide_archive):
    columns = ("lane", "ad_id", "attempt")
    rows, sorts = collect_rows_and_key_sorts(
        new_session, wide_archive, "relink_failed_rows", *columns
    )
    expected_rows = [("success", "1", 1), ("success", "3000", 2), ("fail", None, 1)]
    assert rows == dict.fromkeys(expected_rows, LINE_COUNT)
    assert not sorts
