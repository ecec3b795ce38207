"""Write and index files globally sorted by key, for range lookups and merges."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, count, expr, zeroifnull

from linkloom.functions.keys import KEY, key_order
from linkloom.operators.balance import row_salt
from linkloom.operators.linking import HAS_KEY
from linkloom.sources.tables import save_table


def write_in_key_order(df: DataFrame, output_dir: str) -> DataFrame:
    """Write rows with non-null keys so that the files, read in name order, are sorted by key.

    Salting spreads a skewed key across consecutive files to avoid one oversized file.
    """
    sort_cols = {f"_{key_col}_order": key_order(col(key_col)) for key_col in KEY}
    sorted_df = (
        df.where(HAS_KEY)
        .withColumns(sort_cols | {"_salt": row_salt(df)})
        .repartitionByRange(*sort_cols, "_salt")
        .sortWithinPartitions(*sort_cols)
    )
    return save_table(sorted_df.select(*df.columns), output_dir)


def build_key_index(sorted_df: DataFrame) -> DataFrame:
    """Return the `row_count` and 1-based `first_position` of each key in the sorted files.

    Positions come from file metadata, so the index can also be used to verify the sort order.
    """
    row_positions = sorted_df.select(*KEY, "_metadata.file_name", "_metadata.row_index")
    # This unpartitioned window sees only one row per file, i.e. one per sort partition.
    preceding_window = Window.orderBy("file_name").rowsBetween(
        Window.unboundedPreceding, -1
    )
    file_offsets = (
        row_positions.groupBy("file_name")
        .count()
        .select(
            "file_name",
            zeroifnull(F.sum("count").over(preceding_window)).alias("rows_before"),
        )
    )
    return (
        row_positions.join(broadcast(file_offsets), "file_name")
        .groupBy(*KEY)
        .agg(
            count("*").alias("row_count"),
            expr("min(rows_before + row_index) + 1").alias("first_position"),
        )
    )
