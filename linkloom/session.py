"""Spark session setup and default configuration tuned for the linkloom jobs."""

from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import SparkSession

DEFAULT_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Split skewed join partitions even if that adds a shuffle downstream.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Streaming queries and graph iterations rerun the same plans, so cache their generated code.
    "spark.sql.codegen.cache.maxEntries": "1000",
    # Recording a call site for every column expression doubles the time to build a plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

# For tables that retain every row of a feed, where storage size matters more than compression time.
HIGH_COMPRESSION_SETTINGS = {
    "spark.sql.parquet.compression.codec": "zstd",
    # Spark chooses broadcast joins by file size, and zstd files hold about twice the rows per byte.
    "spark.sql.autoBroadcastJoinThreshold": "5m",
}


def build_session(
    job_name: str = "", settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Start or reuse a session. Master, memory and `spark.checkpoint.dir` are the cluster's."""
    return (
        SparkSession.builder.appName(f"linkloom {job_name}".strip())
        .config(map={**DEFAULT_SETTINGS, **(settings or {})})
        .getOrCreate()
    )


@contextmanager
def filled_in(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Temporarily apply `settings` as defaults for config keys that are unset in the session."""
    unset_keys = [key for key in settings if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, settings[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)
