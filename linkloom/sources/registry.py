"""The source registry, which maps extraction lines' source names to crawl records' source ids."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, concat, lit, substr

from linkloom.errors import RegistryError
from linkloom.functions.keys import UNKNOWN_NAME_PREFIX, integer_key, key_text, text_key
from linkloom.sources.files import require_inputs
from linkloom.sources.scratch import materialize

REGISTRY_SCHEMA = "source_id BIGINT, source_name STRING"


def read_registry_entries(spark: SparkSession, path: str) -> DataFrame:
    """Read id and name pairs from Parquet, or from a `.csv` file with a header line."""
    require_inputs(spark, path)
    reader = spark.read.schema(REGISTRY_SCHEMA)
    if path.endswith(".csv"):
        return reader.csv(
            path, header=True, enforceSchema=False, mode="FAILFAST", escape='"'
        )
    return reader.parquet(path)


class SourceRegistry:
    """A mapping of source ids to names, validated to be one-to-one with no missing values.

    There is no size limit. Spark broadcasts the registry when it is small enough.
    """

    def __init__(self, entries_df: DataFrame):
        pairs_df = entries_df.selectExpr(
            "bigint(source_id) AS source_id", "source_name"
        )
        self.entries = (
            pairs_df.distinct() if _check_for_duplicates(pairs_df) else pairs_df
        )
        source_key = integer_key(col("source_id").cast("string"))
        self._keyed = self.entries.withColumn("source_key", source_key)

    @classmethod
    def read(cls, spark: SparkSession, path: str) -> "SourceRegistry":
        """Read and validate a registry file."""
        return cls(read_registry_entries(spark, path))

    def snapshot(self) -> "SourceRegistry":
        """Return a materialized copy that isolates long-running jobs from changes to the file."""
        return SourceRegistry(materialize(self.entries))

    def resolve(self, df: DataFrame) -> DataFrame:
        """Add `source_id` (null for an unknown `source_name`) and `source_key` (never null)."""
        fallback_key = text_key(concat(lit(UNKNOWN_NAME_PREFIX), "source_name"))
        joined_df = df.join(self._keyed, "source_name", "left")
        return joined_df.withColumn("source_key", coalesce("source_key", fallback_key))

    def keys(self) -> DataFrame:
        """Return the `source_key` and `source_name` of each entry."""
        return self._keyed.select("source_key", "source_name")

    def with_names(self, df: DataFrame) -> DataFrame:
        """Add the original `source_name` for each `source_key` produced by `resolve`."""
        fallback_name = substr(
            key_text(col("source_key")), lit(len(UNKNOWN_NAME_PREFIX) + 1)
        )
        joined_df = df.join(self.keys(), "source_key", "left")
        return joined_df.withColumn(
            "source_name", coalesce("source_name", fallback_name)
        )


def _check_for_duplicates(entries_df: DataFrame) -> bool:
    """Return whether harmless exact duplicates exist. Raise on incomplete or conflicting entries."""
    # The registry is maintained manually and does not grow with the data, so validate it in a
    # single task to avoid a shuffle.
    row_count, incomplete_count, pair_count, id_count, name_count = (
        entries_df.coalesce(1)
        .selectExpr(
            "count(*)",
            "count_if(source_id IS NULL OR coalesce(source_name, '') = '')",
            "count(DISTINCT source_id, source_name)",
            "count(DISTINCT source_id)",
            "count(DISTINCT source_name)",
        )
        .first()
    )
    if incomplete_count:
        raise RegistryError("the registry has an entry without an id or a name")
    if not pair_count == id_count == name_count:
        raise RegistryError(
            f"the registry is not one to one: {pair_count} pairs of {id_count} ids and {name_count} names"
        )
    return row_count > pair_count
