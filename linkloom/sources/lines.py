"""Read raw lines from text files, SequenceFiles or Parquet tables, and write them as text."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, concat_ws, lit

from linkloom.errors import SettingsError
from linkloom.sources.files import require_inputs
from linkloom.sources.sequence_files import read_pairs
from linkloom.sources.task_size import write_partitioned

INPUT_FORMATS = ("text", "sequence", "parquet")

# Optional partition columns for text input, discovered from paths such as `kind=phone/`.
_PARTITION_COLUMNS = ("kind", "delivered_on")

Paths = str | Sequence[str]


def read_lines(
    spark: SparkSession, paths: Paths, input_format: str = "text"
) -> DataFrame:
    """Read files, directories or glob patterns into a `line` column.

    Text input gets `kind` and `delivered_on` from partition directories, if present. Parquet input
    has its `url_key` and `doc` combined into `line` and keeps its other columns.
    """
    if input_format not in INPUT_FORMATS:
        raise SettingsError(
            f"unknown input format {input_format!r}; choose from {INPUT_FORMATS}"
        )
    paths = _as_list(paths)
    require_inputs(spark, *paths)
    if input_format == "text":
        text_df = spark.read.text(paths).withColumnRenamed("value", "line")
        return text_df.select(
            "line", *(name for name in _PARTITION_COLUMNS if name in text_df.columns)
        )
    if input_format == "sequence":
        return pairs_as_lines(read_pairs(spark, paths), "key", "value")
    df = spark.read.parquet(*paths)
    return pairs_as_lines(df, "url_key", "doc") if "url_key" in df.columns else df


def write_lines(lines: DataFrame, folder: str, divided_by: Sequence[str] = ()) -> None:
    """Write the `line` column as text files. Nulls are written as empty lines."""
    text_df = lines.select(coalesce("line", lit("")).alias("line"), *divided_by)
    write_partitioned(text_df, folder, divided_by, "text")


def pairs_as_lines(pairs_df: DataFrame, key_col: str, value_col: str) -> DataFrame:
    """Replace the key and value columns with a tab-separated `line`, treating nulls as empty."""
    filled_df = pairs_df.fillna("", [key_col, value_col])
    return filled_df.withColumn("line", concat_ws("\t", key_col, value_col)).drop(
        key_col, value_col
    )


def _as_list(paths: Paths) -> list[str]:
    return [paths] if isinstance(paths, str) else list(paths)
