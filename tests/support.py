"""Helpers for building small test inputs and comparing results."""

import io
import json
from collections import Counter
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager, redirect_stdout
from datetime import date, datetime, timedelta, timezone
from pathlib import Path
from uuid import uuid4

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark import TaskContext

from linkloom.archive import TABLE_SCHEMAS

# Force small inputs to use the same plans as large ones: shuffle joins over many partitions.
LARGE_DATA_SETTINGS = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}

_ARROW_TYPES = {
    "STRING": pa.string(),
    "BIGINT": pa.int64(),
    "BOOLEAN": pa.bool_(),
    "DATE": pa.date32(),
    "TIMESTAMP": pa.timestamp("us", "UTC"),
}


def day(offset):
    return date(2024, 3, 31) + timedelta(days=offset)


def hour(offset):
    return datetime(2024, 4, 1, tzinfo=timezone.utc) + timedelta(hours=offset)


def crawl_line(source_id, crawl_id, ad_id, url="http://a.example/", **extra_fields):
    fields = {
        "sources_id": source_id,
        "incoming_id": crawl_id,
        "id": ad_id,
        "url": url,
        **extra_fields,
    }
    return f"http://a.example/\t{json.dumps({'_source': fields})}"


def extraction_row(line, kind="service", at=hour(0), on=day(1)):
    return kind, line, at, on


def crawl_row(line, at=hour(0), on=day(1)):
    return line, at, on


def write_parquet(path, schema, rows):
    fields = [field.split() for field in schema.split(",")]
    arrow_schema = pa.schema(
        [(name, _ARROW_TYPES[sql_type]) for name, sql_type in fields]
    )
    records = [dict(zip(arrow_schema.names, row)) for row in rows]
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(records, arrow_schema), path)
    return str(path)


def write_archive(archive_dir, **tables):
    """Write an archive with the given rows and return its path. Omitted tables are empty."""
    for name, schema in TABLE_SCHEMAS.items():
        write_parquet(archive_dir / f"{name}.parquet", schema, tables.get(name, []))
    return str(archive_dir)


def read_archive(archive_dir):
    """Read the rows of each archive table in the format that `write_archive` accepts."""
    tables = {
        name: pq.read_table(f"{archive_dir}/{name}.parquet") for name in TABLE_SCHEMAS
    }
    return {
        name: [tuple(row.values()) for row in t.to_pylist()]
        for name, t in tables.items()
    }


def run_sql(archive_dir, statement):
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for table_path in Path(archive_dir).glob("*.parquet"):
            connection.read_parquet(str(table_path)).create_view(table_path.stem)
        return connection.sql(statement).to_arrow_table()


def to_multiset(rows, *columns):
    """Convert a DataFrame or Arrow table to a multiset of tuples. Floats keep 10 significant digits."""
    if not isinstance(rows, pa.Table):
        rows = (rows.select(*columns) if columns else rows).toArrow()
    values = (map(_normalize_value, column.to_pylist()) for column in rows.columns)
    return Counter(zip(*values))


def _normalize_value(value):
    if isinstance(value, float):
        return float(f"{value:.10g}")
    return tuple(value) if isinstance(value, list) else value


def run_concurrently(request, run):
    """Return completed futures of `run(name)` for each selected test that uses the calling fixture.

    Small jobs spend most of their time in single-threaded query planning, so several run at once.
    """
    tests = (
        test
        for test in request.session.items
        if request.fixturename in test.fixturenames
    )
    names = [test.callspec.params["name"] for test in tests]
    with ThreadPoolExecutor(max_workers=4) as pool:
        return {name: pool.submit(run, name) for name in names}


def dying_once(rows):
    """Return the same rows, but fail each task's first attempt after it has emitted its output."""

    def fail_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise InterruptedError("a failure that is made up for the test")

    return rows.mapInArrow(fail_first_attempt, rows.schema)


def explain_plan(rows):
    with redirect_stdout(io.StringIO()) as output:
        rows.explain("formatted")
    return output.getvalue()


@contextmanager
def session_settings(spark, settings):
    previous_settings = {name: spark.conf.get(name, None) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in previous_settings.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


@contextmanager
def finished_stages(spark):
    """Yield a list that is populated on exit with the metrics of each stage run in the block."""
    sc = spark.sparkContext
    job_group = uuid4().hex
    stages = []
    sc.setJobGroup(job_group, "watched by a test")
    try:
        yield stages
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    stages += get_stages(spark, job_group)


def get_stages(spark, job_group):
    """Return the metrics of each stage in a job group. A streaming query's group is its run ID."""
    sc = spark.sparkContext
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = sc.statusTracker()
    store = sc._jsc.sc().statusStore()
    jobs = map(tracker.getJobInfo, tracker.getJobIdsForGroup(job_group))
    return list(
        map(
            store.lastStageAttempt,
            {stage_id for job in jobs for stage_id in job.stageIds},
        )
    )
