"""A versioned table with one row per key that supports upserts and deletes."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, struct

from linkloom.sources.scratch import materialize, scratch_scope
from linkloom.sources.versioned import VersionedTable


class MergedTable(VersionedTable):
    """A table updated through atomic merges.

    `combine` reduces the existing rows and any number of changes to one row per `key`. Its inputs
    and output all have the same columns. Omitting a key from the output deletes it.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        key: Sequence[str],
        combine: Callable[[DataFrame], DataFrame],
        loads_kept: int | None = None,
    ):
        super().__init__(spark, folder, loads_kept=loads_kept)
        self._key = struct(*key)
        self._combine = combine

    def merge(self, changes_df: DataFrame, load_id: str | None = None) -> None:
        """Merge changes into a new version, combining only changed keys and copying other rows."""
        if not self.version:
            self.replace(self._combine(changes_df), load=load_id)
            return
        with scratch_scope(self._spark):
            changes_df = materialize(changes_df)
            changed_keys_df = changes_df.select(self._key.alias("_changed")).distinct()
            matched_df, unchanged_df = (
                self.read().join(
                    changed_keys_df, self._key == col("_changed"), join_type
                )
                for join_type in ("left_semi", "left_anti")
            )
            merged_df = self._combine(changes_df.unionByName(matched_df))
            self.replace(merged_df.unionByName(unchanged_df), load=load_id)
