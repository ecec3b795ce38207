"""A versioned Parquet table with atomic commits.

Rows are staged in a new draft directory that is invisible to readers. They are committed by
renaming a small manifest, which lists the table's partition directories, into place. A job that
fails at any point has therefore committed either its whole change or none of it. Nothing is
overwritten or deleted, so readers of older versions keep a consistent snapshot.

    <table>/data/draft=<id>/[<column>=<value>/...]part-*.parquet
    <table>/versions/<number>.json
"""

import json
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from urllib.parse import unquote
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.types import StructType

from linkloom.errors import MissingInputError, PublishConflictError
from linkloom.sources.files import Location
from linkloom.sources.tables import Stored, write_table

# Selects partitions by the string values of their partition columns.
PartitionPredicate = Callable[[Mapping[str, str]], bool]


def no_parts(_part: Mapping[str, str]) -> bool:
    """Match no partitions, so that a staged write is appended."""
    return False


def all_parts(_part: Mapping[str, str]) -> bool:
    """Match all partitions, so that a staged write replaces the whole table."""
    return True


@dataclass(frozen=True)
class StagedWrite:
    """The partition directories and rows of a write that is not yet committed."""

    parts: list[str]
    written: Stored


class VersionedTable:
    """A table handle pinned to the version that was current when opened, or that it last committed.

    The partition columns (`divided_by`) are fixed by the first commit. All load ids are retained
    unless `loads_kept` limits them to the most recent ones.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        divided_by: Sequence[str] = (),
        loads_kept: int | None = None,
    ):
        self._spark = spark
        self._data = Location(spark, f"{folder}/data")
        self._versions = Location(spark, f"{folder}/versions")
        self._kept_loads = slice(-loads_kept if loads_kept else None, None)
        self._manifest = {"version": 0, "schema": None, "parts": [], "loads": []}
        if manifest_files := self._versions.find("*.json"):
            self._manifest = json.loads(
                (self._versions / manifest_files[-1]).read_text()
            )
        self._divided_by = self._manifest.get("divided_by", list(divided_by))

    @property
    def version(self) -> int:
        """The number of commits, or 0 if the table does not exist yet."""
        return self._manifest["version"]

    def has_load(self, load: str) -> bool:
        """Return whether the manifest records a commit with this load id."""
        return load in self._manifest["loads"]

    def has_part(self, predicate: PartitionPredicate) -> bool:
        """Return whether any committed partition matches the predicate."""
        return any(
            predicate(_parse_partition_values(path)) for path in self._manifest["parts"]
        )

    def read(self, predicate: PartitionPredicate = all_parts) -> DataFrame:
        """Read a snapshot of the matching partitions. Later commits do not affect the result."""
        if not self.version:
            raise MissingInputError(f"nothing is published in {self._versions}")
        schema = StructType.fromJson(self._manifest["schema"])
        matching_paths = (
            path
            for path in self._manifest["parts"]
            if predicate(_parse_partition_values(path))
        )
        full_paths = [f"{self._data}/{path}" for path in matching_paths]
        reader = self._spark.read.schema(schema).option("basePath", str(self._data))
        return reader.parquet(*full_paths).select(*schema.names)

    def draft(self, rows: DataFrame, **metrics: Column) -> StagedWrite:
        """Stage rows without committing them, collecting any metrics during the write."""
        draft_dir = f"draft=x{uuid4().hex}"
        stored = write_table(
            rows, f"{self._data}/{draft_dir}", self._divided_by, **metrics
        )
        pattern = "/".join([draft_dir, *(f"{column}=*" for column in self._divided_by)])
        return StagedWrite(self._data.find(pattern), stored)

    def publish(
        self,
        staged: StagedWrite,
        replace_where: PartitionPredicate = no_parts,
        load: str | None = None,
    ) -> None:
        """Atomically commit a staged write, drop the replaced partitions and record the load id."""
        retained_paths = [
            path
            for path in self._manifest["parts"]
            if not replace_where(_parse_partition_values(path))
        ]
        load_ids = self._manifest["loads"] + ([] if load is None else [load])
        manifest = {
            "version": self.version + 1,
            "schema": staged.written.rows.schema.jsonValue(),
            "divided_by": self._divided_by,
            "parts": retained_paths + staged.parts,
            "loads": load_ids[self._kept_loads],
        }
        pending_file = self._versions / f"{uuid4().hex}.pending"
        pending_file.write_text(json.dumps(manifest))
        try:
            pending_file.move_to(self._versions / f"{manifest['version']:010d}.json")
        except FileExistsError as error:
            raise PublishConflictError(
                f"{self._versions} changed since it was opened"
            ) from error
        self._manifest = manifest

    def append(self, rows: DataFrame, load: str | None = None) -> None:
        """Append rows to the table."""
        self.publish(self.draft(rows), no_parts, load)

    def replace(
        self,
        rows: DataFrame,
        predicate: PartitionPredicate = all_parts,
        load: str | None = None,
    ) -> None:
        """Replace the whole table, or only the matching partitions, with the given rows."""
        self.publish(self.draft(rows), predicate, load)

    def compact(self) -> None:
        """Compact the small files left by appends into larger ones without changing the data."""
        self.replace(self.read().hint("rebalance", *self._divided_by))

    def unused_drafts(self) -> list[str]:
        """List draft directories this version does not reference, for a retention policy to expire.

        This includes drafts that other jobs are still writing, so expire only old ones.
        """
        referenced_dirs = {path.split("/")[0] for path in self._manifest["parts"]}
        return [
            f"{self._data}/{name}"
            for name in self._data.find("draft=*")
            if name not in referenced_dirs
        ]


def _parse_partition_values(path: str) -> dict[str, str]:
    pairs = (segment.split("=", 1) for segment in path.split("/"))
    return {column: unquote(value) for column, value in pairs}
