"""Skew-resistant joins that keep tasks balanced even when one key holds a third of the rows.

Spark chooses the join strategy and splits partitions that are skewed on the left side. It cannot
split the right side of a left join, and it does not detect keys that are skewed only in the join
output (left rows times right rows). Only those keys are salted here.
"""

from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    expr,
    least,
    lit,
    monotonically_increasing_id,
    pmod,
    spark_partition_id,
    xxhash64,
)

from linkloom.errors import SettingsError
from linkloom.sources.scratch import materialize, store
from linkloom.sources.tables import Stored
from linkloom.sources.task_size import (
    get_shuffle_partitions,
    small_tasks,
    should_use_hash_join,
)

# Approximate number of output rows per left row in each salt bucket of a skewed key.
ROWS_PER_PART = 4

# Bucket count above which a key is salted, and the cap on its buckets per shuffle partition.
_MIN_PARTS = 8
_PARTS_PER_PARTITION = 4


def ensure_min_partitions(
    df: DataFrame, num_partitions: int | None = None, by: Sequence[str] = ()
) -> DataFrame:
    """Repartition an input that would leave most cores idle, such as a single gzip file.

    Inputs with enough partitions, which includes all large ones, are not shuffled. Partitioning
    `by` evenly distributed columns avoids the sort that round-robin needs to be deterministic.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() >= (num_partitions or cores / 2):
        return df
    return df.repartition(num_partitions or cores, *by)


def row_salt(df: DataFrame) -> Column:
    """Return a per-row salt that is deterministic across task retries.

    A random salt would depend on row order. A hash alone would give all duplicates of a row the
    same salt; adding the partition id separates those read by different tasks.
    """
    return F.hash(*df.columns).cast("long") + spark_partition_id()


def lookup_join(
    left: DataFrame, right: DataFrame | Stored, on: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join to a lookup table with one or a few rows per key.

    The lookup is materialized first, because Spark cannot split a skewed join fed by an aggregate.
    """
    return left.join(_ensure_materialized(right), list(on), how)


def balanced_join(
    left: DataFrame,
    right: DataFrame | Stored,
    on: Sequence[str],
    how: str = "inner",
    rows_per_part: int = ROWS_PER_PART,
) -> DataFrame:
    """Compute `left.join(right, on, how)`, salting keys that are skewed on the right side."""
    return SplitSide.of(right, on, rows_per_part).join_to(left, how)


@dataclass(frozen=True)
class SplitSide:
    """A materialized, reusable right join side with a bucket count (`_parts`) per skewed key."""

    rows: DataFrame
    on: list[str]
    heavy_keys: Stored
    is_hashed: bool = False

    @classmethod
    def of(
        cls,
        right: DataFrame | Stored,
        on: Sequence[str],
        rows_per_part: int = ROWS_PER_PART,
    ) -> "SplitSide":
        """Materialize `right` if needed and count its rows per key to detect skew."""
        right_df = _ensure_materialized(right).dropna(subset=list(on))
        skewed_keys = (
            right_df.groupBy(*on)
            .count()
            .where(col("count") > _MIN_PARTS * rows_per_part)
        )
        # Each task holds all the distinct keys it counts in memory.
        with small_tasks(right_df):
            max_buckets = lit(
                _PARTS_PER_PARTITION * get_shuffle_partitions(right_df.sparkSession)
            )
            num_buckets = least(ceil(col("count") / rows_per_part), max_buckets)
            return cls(
                right_df,
                list(on),
                store(skewed_keys.select(*on, num_buckets.alias("_parts"))),
            )

    def hashed(self) -> "SplitSide":
        """Return a copy that prefers a shuffle hash join, for joins run under `small_tasks`.

        Spark would otherwise sort both sides. Instead, each task builds a hash table from its
        partition of this side and streams the left rows without buffering, however many share a
        key. Spark still chooses if this side can be broadcast, or if the session's size settings
        make a partition too large.
        """
        return replace(self, is_hashed=should_use_hash_join(self.rows))

    def narrowed_to(self, left: DataFrame) -> "SplitSide":
        """Filter to the keys of a materialized `left`. If it is small, other keys skip the shuffle."""
        keys = left.select(*self.on).distinct()
        return replace(self, rows=self.rows.join(keys, self.on, "left_semi"))

    def join_to(
        self, left: DataFrame, how: str, condition: Column | None = None
    ) -> DataFrame:
        """Perform an inner or left join, scanning the left side once.

        A skewed key's right rows are distributed across its salt buckets and its left rows are
        replicated to each, so the replicas are a small fraction of the output. An additional
        `condition` must hold for at least one of the right rows that share a left row's key.
        """
        if how not in ("inner", "left"):
            raise SettingsError(f"unsupported join type {how!r}")
        if not self.heavy_keys.row_count:
            right = self.rows.hint("shuffle_hash") if self.is_hashed else self.rows
            return equi_join(left, right, self.on, how, condition)

        def with_bucket_count(df: DataFrame) -> DataFrame:
            return df.join(self.heavy_keys.rows, self.on, "left").fillna(1, ["_parts"])

        # Materialized rows are always read in the same order, so a retry assigns the same salts.
        right_with_id = self.rows.withColumn("_number", monotonically_increasing_id())
        salted_right = with_bucket_count(right_with_id).withColumn(
            "_part", pmod(xxhash64("_number"), "_parts")
        )
        replicated_left = with_bucket_count(left).withColumn(
            "_part", expr("explode(sequence(0, _parts - 1))")
        )
        # Force a shuffle: a broadcast would leave all replicas of a row in the task that made them.
        hinted_right = salted_right.drop("_parts").hint(
            "shuffle_hash" if self.is_hashed else "merge"
        )
        joined = equi_join(
            replicated_left, hinted_right, [*self.on, "_part"], how, condition
        )
        # A salted key always matches in some bucket, so its unmatched replicas can be dropped.
        return joined.where("_number IS NOT NULL OR _parts = 1").drop(
            "_number", "_part", "_parts"
        )


def _ensure_materialized(side: DataFrame | Stored) -> DataFrame:
    return side.rows if isinstance(side, Stored) else materialize(side)


def equi_join(
    left: DataFrame, right: DataFrame, on: list[str], how: str, condition: Column | None
) -> DataFrame:
    """Equi-join with an optional extra condition, keeping one copy of each join key column."""
    if condition is None:
        return left.join(right, on, how)
    right_aliases = {name: f"_right_{name}" for name in on}
    key_conditions = [col(name) == col(alias) for name, alias in right_aliases.items()]
    joined = left.join(
        right.withColumnsRenamed(right_aliases), [*key_conditions, condition], how
    )
    return joined.drop(*right_aliases.values())
