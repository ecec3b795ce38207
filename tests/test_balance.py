"""Tests that joins and partitioning stay balanced when the data is skewed."""

import random
import statistics
from collections import Counter
from itertools import accumulate

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, length, spark_partition_id, uuid, when

from linkloom.errors import SettingsError
from linkloom.operators.balance import balanced_join, lookup_join, ensure_min_partitions
from tests.support import session_settings

# AQE skew join thresholds, scaled down to the size of the test data.
LOW_SKEW_THRESHOLD_SETTINGS = {
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "16k",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k",
}


def largest_partition_share(df):
    sizes = [row["count"] for row in df.groupBy(spark_partition_id()).count().collect()]
    return max(sizes) / sum(sizes)


def make_skewed_rows(spark, value_col, num_rows, num_hot_rows):
    """Build a DataFrame whose first `num_hot_rows` rows are identical. The rest have unique keys."""
    key = when(col("id") < num_hot_rows, 0).otherwise(col("id"))
    return spark.range(num_rows, numPartitions=32).select(
        key.alias("key"), key.alias(value_col)
    )


@pytest.mark.parametrize("hot_left, hot_right", [(1, 30_000), (400, 400)])
def test_balanced_join_distributes_hot_key(
    spark, large_data_paths, hot_left, hot_right
):
    left = make_skewed_rows(spark, "a", 40_000, hot_left).repartition(16)
    right = make_skewed_rows(spark, "b", 40_000, hot_right).repartition(16)
    assert largest_partition_share(left.join(right, "key", "left")) > 0.5
    assert largest_partition_share(balanced_join(left, right, ["key"], "left")) < 0.3


@pytest.mark.parametrize("join", [balanced_join, lookup_join])
def test_aqe_handles_left_side_skew(spark, large_data_paths, join):
    left = make_skewed_rows(spark, "a", 40_000, 20_000).withColumn("a", uuid())
    right = make_skewed_rows(spark, "b", 40_000, 1).groupBy("key").count()
    with session_settings(spark, LOW_SKEW_THRESHOLD_SETTINGS):
        joined = join(left, right, ["key"], "left").withColumn(
            "task", spark_partition_id()
        )
        sizes = Counter(joined.toArrow()["task"].to_pylist())
    assert max(sizes.values()) / sizes.total() < 0.3


def test_balanced_join_handles_fan_out_skew_with_default_settings(spark):
    left = make_skewed_rows(spark, "a", 240_000, 40_000)
    right = make_skewed_rows(spark, "b", 200_000, 150)
    joined = balanced_join(left.withColumn("a", uuid()), right, ["key"], "left")
    partition_stats = joined.groupBy(spark_partition_id()).agg(
        F.sum(length("a")).alias("size")
    )
    sizes = [row.size for row in partition_stats.collect()]
    assert max(sizes) / sum(sizes) < 0.3


def test_rejects_unsupported_join_type(spark):
    with pytest.raises(SettingsError):
        balanced_join(spark.range(1), spark.range(1), ["id"], "full")


def test_repartitions_only_below_min_partitions(spark):
    df = spark.range(100, numPartitions=20)
    assert ensure_min_partitions(df, 10) is df
    assert ensure_min_partitions(df, 30).rdd.getNumPartitions() == 30


@pytest.fixture(scope="module")
def skewed_rows():
    rng = random.Random(1)
    groups = rng.choices(["big", "a", "b", "c", "d"], weights=[20, 1, 1, 5, 0.2], k=600)
    return [
        (group, position, rng.randint(1, 9)) for position, group in enumerate(groups)
    ]
