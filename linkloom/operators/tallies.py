"""Compute the link's output row counts without producing the joined rows.

Both sides are aggregated before the join, so a skewed key reduces to a few rows like any other.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, count, count_if, get, lit, posexplode

from linkloom.functions.keys import JOIN_KEY
from linkloom.functions.payloads import KINDS
from linkloom.operators.linking import HAS_KEY

ALL_KINDS = "all"


def count_records_by_key(records: DataFrame) -> DataFrame:
    """Count all records (`record_count`) and those with an ad id (`ad_records`) per key."""
    return (
        records.where(HAS_KEY)
        .groupBy(*JOIN_KEY)
        .agg(count("*").alias("record_count"), count("ad_id").alias("ad_records"))
    )


def compute_link_counts(
    extractions: DataFrame, records: DataFrame, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Compute link counts per join key and `group_cols`.

    Returns `extractions`, `record_count`, `ad_records`, `linked`, `joined_rows`, `success_rows`
    and `fail_rows`. Without `group_cols`, the join reuses the aggregations' shuffles.
    """
    counts = extractions.groupBy(*JOIN_KEY, *group_cols).agg(
        count("*").alias("extractions")
    )
    return _with_link_metrics(
        counts.join(count_records_by_key(records), JOIN_KEY, "left")
    )


def compute_link_counts_by_kind(
    extractions: DataFrame, records: DataFrame, kinds: Sequence[str] = KINDS
) -> DataFrame:
    """Return the `compute_link_counts` metrics per key and `kind`, plus an `all` total per key.

    All kinds are counted in a single row per key, so the join needs no additional shuffle.
    """
    counts = array(*(count_if(col("kind") == kind) for kind in kinds), count("*"))
    return _with_link_metrics(
        extractions.groupBy(*JOIN_KEY)
        .agg(counts.alias("_counts"))
        .join(count_records_by_key(records), JOIN_KEY, "left")
        .select("*", posexplode("_counts").alias("_place", "extractions"))
        .where("extractions > 0")
        .withColumn("kind", get(lit([*kinds, ALL_KINDS]), "_place"))
        .drop("_counts", "_place")
    )


def _with_link_metrics(counts: DataFrame) -> DataFrame:
    return (
        counts.fillna(0, ["record_count", "ad_records"])
        .selectExpr(
            "*",
            "extractions * least(ad_records, 1) AS linked",
            "extractions * greatest(record_count, 1) AS joined_rows",
            "extractions * ad_records AS success_rows",
        )
        .withColumn("fail_rows", col("joined_rows") - col("success_rows"))
    )
