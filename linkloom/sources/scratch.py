"""Intermediate tables in the cluster's shared directory.

DataFrames that a job reuses are written as Parquet under `spark.checkpoint.dir`. This truncates
their lineage, survives executor loss, and lets Spark plan the next join using their actual size.
"""

import logging
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession

from linkloom.errors import SettingsError
from linkloom.sources.files import Location, OwnFolder
from linkloom.sources.tables import Stored, save_table, write_table

log = logging.getLogger(__name__)

_scope_folder: ContextVar[str | None] = ContextVar("scratch_scope", default=None)
_application_folders: dict[str, str] = {}


def materialize(df: DataFrame) -> DataFrame:
    """Write a DataFrame to scratch space and read it back."""
    return save_table(df, new_scratch_path(df.sparkSession, "rows"))


def store(df: DataFrame, **metrics: Column) -> Stored:
    """Write a DataFrame to scratch space, collecting its row count and metrics in the same pass."""
    return write_table(df, new_scratch_path(df.sparkSession, "rows"), **metrics)


def shared_folder(spark: SparkSession) -> str:
    """Return the checkpoint directory shared by all executors.

    It may be unset only in local mode, which falls back to a directory under `hadoop.tmp.dir` on
    the session's default file system.
    """
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not sc.master.startswith("local"):
        raise SettingsError(
            "set spark.checkpoint.dir to a folder that all executors share"
        )
    hadoop_tmp_dir = spark._jsc.hadoopConfiguration().get("hadoop.tmp.dir")
    return str(Location(spark, hadoop_tmp_dir) / "linkloom")


def new_run_folder(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the shared directory for persistent outputs."""
    path = f"{shared_folder(spark)}/{prefix}-{uuid4().hex}"
    log.info("outputs go to %s", path)
    return path


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path, deleted when the enclosing `scratch_scope` or the application ends."""
    return f"{_scope_folder.get() or _application_folder(spark)}/{prefix}-{uuid4().hex}"


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete a block's intermediate tables on exit. The block must write out all its results."""
    with _new_scratch_folder(spark) as folder:
        token = _scope_folder.set(str(folder))
        try:
            yield
        finally:
            _scope_folder.reset(token)


def _application_folder(spark: SparkSession) -> str:
    app_id = spark.sparkContext.applicationId
    if app_id not in _application_folders:
        folder = _new_scratch_folder(spark)
        folder.remove_at_exit()
        _application_folders[app_id] = str(folder)
    return _application_folders[app_id]


def _new_scratch_folder(spark: SparkSession) -> OwnFolder:
    return OwnFolder(spark, f"{shared_folder(spark)}/scratch-{uuid4().hex}")
