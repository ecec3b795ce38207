"""Tests for the registry, scratch storage and versioned tables."""

from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest

from linkloom.errors import SettingsError
from linkloom.sources.files import OwnFolder
from linkloom.sources.scratch import scratch_scope, shared_folder, store
from linkloom.sources.versioned import VersionedTable


def test_checkpoint_dir_is_required_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(SettingsError, match="spark.checkpoint.dir"):
        shared_folder(SimpleNamespace(sparkContext=context, conf={}))


def test_checkpoint_dir_is_optional_in_local_mode(spark):
    context = SimpleNamespace(master="local[2]", getCheckpointDir=lambda: None)
    spark_stub = SimpleNamespace(
        sparkContext=context, conf={}, _jvm=spark._jvm, _jsc=spark._jsc
    )
    assert shared_folder(spark_stub).startswith("file:/")


def test_scratch_scope_deletes_only_its_own_tables(spark):
    def get_first_file(table):
        return Path(urlparse(table.rows.inputFiles()[0]).path)

    outer_file = get_first_file(store(spark.range(1)))
    with scratch_scope(spark):
        inner_file = get_first_file(store(spark.range(1)))
        assert inner_file.is_relative_to(spark.conf.get("spark.checkpoint.dir"))
    assert outer_file.exists() and not inner_file.exists()


def test_own_folder_rejects_existing_directory(spark, tmp_path):
    with pytest.raises(FileExistsError):
        OwnFolder(spark, str(tmp_path))


@pytest.fixture
def open_table(spark, tmp_path):
    return lambda: VersionedTable(spark, str(tmp_path / "a table"), ["part"])


def test_read_raises_when_table_has_no_version(open_table):
    with pytest.raises(FileNotFoundError):
        open_table().read()
