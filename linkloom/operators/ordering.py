"""Running aggregates and medians over groups of any size.

A window function sorts a whole group in one task. Here the rows are instead range-partitioned
into roughly equal sizes, the window runs within each partition, and the result is combined with
the group's aggregate over the preceding partitions.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, coalesce, col, greatest, spark_partition_id

from linkloom.operators.balance import lookup_join, row_salt
from linkloom.sources.scratch import materialize


def running_sum(
    df: DataFrame,
    group_cols: Sequence[str],
    order_cols: Sequence[str],
    value_col: str,
    output_col: str,
) -> DataFrame:
    """Add `output_col`, the running sum of `value_col` per group, including the current row."""

    def null_safe_add(left: Column, right: Column) -> Column:
        return coalesce(left + right, left, right)

    return _running_aggregate(
        df, group_cols, order_cols, value_col, output_col, F.sum, null_safe_add
    )


def running_max(
    df: DataFrame,
    group_cols: Sequence[str],
    order_cols: Sequence[str],
    value_col: str,
    output_col: str,
) -> DataFrame:
    """Add `output_col`, the running maximum of `value_col` per group, including the current row."""
    return _running_aggregate(
        df, group_cols, order_cols, value_col, output_col, F.max, greatest
    )


def exact_median(
    df: DataFrame, group_cols: Sequence[str], value_col: str, weight_col: str
) -> DataFrame:
    """Return the `median` of `value_col` per group, using `weight_col` as each row's frequency.

    For an even total weight, the median is the mean of the two middle values.
    """
    cumulative = running_sum(
        df.select(*group_cols, value_col, weight_col),
        group_cols,
        [value_col],
        weight_col,
        "_through",
    )
    totals = cumulative.groupBy(*group_cols).agg(F.sum(weight_col).alias("_total"))
    cum_weight = col("_through")
    total_weight = col("_total")
    spans_midpoint = (2 * cum_weight >= total_weight) & (
        2 * (cum_weight - col(weight_col)) <= total_weight
    )
    return (
        lookup_join(cumulative, totals, group_cols)
        .where(spans_midpoint)
        .groupBy(*group_cols)
        .agg(((F.min(value_col) + F.max(value_col)) / 2).alias("median"))
    )


def _running_aggregate(
    df: DataFrame,
    group_cols: Sequence[str],
    order_cols: Sequence[str],
    value_col: str,
    output_col: str,
    agg_func: Callable[[str], Column],
    combine_func: Callable[[Column, Column], Column],
) -> DataFrame:
    """Add a running aggregate. Group columns must not be null; ties are ordered arbitrarily."""
    partitioned = materialize(
        df.withColumn("_salt", row_salt(df))
        .repartitionByRange(*group_cols, *order_cols, "_salt")
        .select(*df.columns, spark_partition_id().alias("_range"))
    )
    partition_cols = [*group_cols, "_range"]
    group_window = Window.partitionBy(*group_cols).orderBy("_range")
    preceding_window = group_window.rowsBetween(Window.unboundedPreceding, -1)
    # Only one group can span each partition boundary, so there are fewer rows than partitions.
    prefix_aggregates = (
        partitioned.groupBy(*partition_cols)
        .agg(agg_func(value_col).alias("_gathered"))
        .select(
            *partition_cols,
            agg_func("_gathered").over(preceding_window).alias("_carried")
        )
        .where("_carried IS NOT NULL")
    )
    running_window = (
        Window.partitionBy(*partition_cols)
        .orderBy(*order_cols)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return (
        partitioned.withColumn(output_col, agg_func(value_col).over(running_window))
        .join(broadcast(prefix_aggregates), partition_cols, "left")
        .withColumn(output_col, combine_func(col(output_col), col("_carried")))
        .drop("_range", "_carried")
    )
