"""Keep per-task memory usage constant regardless of input size.

Spark sizes tasks by compressed bytes, but short repetitive lines expand tenfold when sorted or
grouped. With the defaults, a single task can therefore receive gigabytes of rows for a hot page.
"""

import re
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession

from linkloom.session import filled_in
from linkloom.sources.files import Location

_TASK_BYTES = 16 << 20

# Maximum expected ratio of shuffle size to input file size.
_SHUFFLE_GROWTH = 4

_SMALL_TASK_SETTINGS = {
    "spark.sql.files.maxPartitionBytes": str(_TASK_BYTES),
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(_TASK_BYTES),
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": str(_TASK_BYTES),
    # Rows with the same key compress best, so a skewed partition looks only slightly larger.
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "1.25",
}

_INITIAL_PARTITIONS_KEY = "spark.sql.adaptive.coalescePartitions.initialPartitionNum"

# Spark honors `initialPartitionNum` and coalesces small partitions only when both are enabled.
_COALESCE_KEYS = (
    "spark.sql.adaptive.enabled",
    "spark.sql.adaptive.coalescePartitions.enabled",
)

# Per-task limit on a hash join's build side, in shuffle bytes. Hash tables cannot spill to disk.
_MOST_HASHED_BYTES = 64 << 20

# A task that writes to more output partitions than this falls back to sorting its remaining rows.
_OPEN_FILES = "spark.sql.maxConcurrentOutputFileWriters"
_MOST_OPEN_FILES = "32"


@contextmanager
def small_tasks(rows: DataFrame) -> Iterator[None]:
    """Temporarily configure Spark to scale task count, rather than task size, with the input.

    Sizes explicitly configured on the session are not overridden.
    """
    spark = rows.sparkSession
    default_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    target_partitions = _estimate_input_bytes(rows) * _SHUFFLE_GROWTH // _TASK_BYTES
    partition_conf = (
        {_INITIAL_PARTITIONS_KEY: str(target_partitions)}
        if target_partitions > default_partitions
        else {}
    )
    with filled_in(spark, _SMALL_TASK_SETTINGS | partition_conf):
        yield


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the initial number of shuffle partitions under the current configuration."""
    default = spark.conf.get("spark.sql.shuffle.partitions")
    return int(
        spark.conf.get(_INITIAL_PARTITIONS_KEY, default)
        if _is_coalescing_enabled(spark)
        else default
    )


def should_use_hash_join(stored_df: DataFrame) -> bool:
    """Return whether the data is too large to broadcast but suits a shuffled hash join.

    Each partition, as sized by `small_tasks`, must fit in a task's hash table.
    """
    spark = stored_df.sparkSession
    input_bytes = _estimate_input_bytes(stored_df)
    if not input_bytes or input_bytes <= _get_conf_bytes(
        spark, "spark.sql.autoBroadcastJoinThreshold"
    ):
        return False
    with small_tasks(stored_df):
        shuffle_bytes = input_bytes * _SHUFFLE_GROWTH
        coalesced_bytes = min(
            shuffle_bytes,
            _get_conf_bytes(spark, "spark.sql.adaptive.advisoryPartitionSizeInBytes"),
        )
        return (
            max(shuffle_bytes // get_shuffle_partitions(spark), coalesced_bytes)
            <= _MOST_HASHED_BYTES
        )


def write_partitioned(
    rows: DataFrame,
    folder: str,
    divided_by: Sequence[str],
    file_format: str = "parquet",
) -> None:
    """Write rows partitioned by `divided_by`, using `small_tasks` and avoiding a sort.

    By default, Spark buffers all of a task's rows to sort them by output partition. Concurrent
    writers keep one file open per partition instead. That setting is deliberately left enabled:
    resetting it would fail any write that another thread has already planned with it.
    """
    conf = rows.sparkSession.conf
    if conf.get(_OPEN_FILES, None) is None:
        conf.set(_OPEN_FILES, _MOST_OPEN_FILES)
    with small_tasks(rows):
        rows.write.partitionBy(*divided_by).format(file_format).save(folder)


def _is_coalescing_enabled(spark: SparkSession) -> bool:
    return all(spark.conf.get(name).lower() == "true" for name in _COALESCE_KEYS)


def _get_conf_bytes(spark: SparkSession, name: str) -> int:
    """Return a size setting in bytes, parsing values such as `-1`, `256k` or `10MB`."""
    number, unit = re.search(
        r"(-?\d+)([kmgtp]?)", spark.conf.get(name).lower()
    ).groups()
    return int(number) * 1024 ** "bkmgtp".index(unit or "b")


def _estimate_input_bytes(rows: DataFrame, max_samples: int = 32) -> int:
    """Estimate the total size of the input files from an evenly spaced sample."""
    files = sorted(rows.inputFiles())
    sampled_files = files[:: len(files) // max_samples + 1]
    sizes = [
        Location(rows.sparkSession, unquote(file)).size() for file in sampled_files
    ]
    return sum(sizes) * len(files) // max(len(sampled_files), 1)
