"""Match extractions to crawl records by their typed key.

The link is a left outer join with bag semantics: an extraction produces one row per matching
record, or a single null-padded row if there is no match. Rows with an ad id go to the `success`
lane. All others go to the `fail` lane, which is kept for later retries.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, struct, when

from linkloom.functions.keys import JOIN_KEY, KEY, lenient_key
from linkloom.operators.balance import SplitSide, balanced_join, lookup_join
from linkloom.sources.lanes import FAIL, SUCCESS
from linkloom.sources.tables import Stored

RECORD_COLUMNS = ("ad_id", "url")
TYPED_RECORD_COLUMNS = ("ad_id", "ad_id_type", "url", "url_type")

# Columns that determine a key's latest record, in order of precedence. Nulls sort lowest.
VERSION_COLUMNS = ("crawled_at", "ad_id", "url")

HAS_KEY = "source_key IS NOT NULL AND crawl_key IS NOT NULL"
HAS_AD = "ad_id IS NOT NULL"


def link(
    extractions: DataFrame,
    records: DataFrame | Stored | SplitSide,
    record_cols: Sequence[str] = RECORD_COLUMNS,
    hashed: bool = False,
) -> DataFrame:
    """Left join extractions to crawl records, adding `record_cols` and `lane`.

    With `hashed`, a hot key's extractions are not buffered in memory. Enable it only if the result
    is computed under `small_tasks`, as it is when writing lanes and partitioned tables.
    """
    crawl_side = (
        records
        if isinstance(records, SplitSide)
        else prepare_crawl_side(records, record_cols)
    )
    return with_lane(
        (crawl_side.hashed() if hashed else crawl_side).join_to(extractions, "left")
    )


def prepare_crawl_side(
    records: DataFrame | Stored, record_cols: Sequence[str] = RECORD_COLUMNS
) -> SplitSide:
    """Prepare the crawl records once for reuse across joins."""
    return SplitSide.of(records.where(HAS_KEY).select(*KEY, *record_cols), JOIN_KEY)


def with_lane(joined: DataFrame) -> DataFrame:
    """Add `lane`. It is never null, so every row is in exactly one lane."""
    return joined.withColumn("lane", when(expr(HAS_AD), SUCCESS).otherwise(FAIL))


def with_coerced_keys(records: DataFrame) -> DataFrame:
    """Coerce numeric string keys to integers, flagging the changed records in `coerced`."""
    coerced_keys = {key_col: lenient_key(col(key_col)) for key_col in KEY}
    source_changed, crawl_changed = (
        coerced_keys[key_col] != col(key_col) for key_col in KEY
    )
    return records.withColumn("coerced", source_changed | crawl_changed).withColumns(
        coerced_keys
    )


def get_latest_records(records: DataFrame) -> DataFrame:
    """Return the latest record for each key, with the key's record count in `candidates`."""
    return (
        records.where(HAS_KEY)
        .groupBy(*KEY)
        .agg(
            F.max(struct(*VERSION_COLUMNS)).alias("newest"),
            count("*").alias("candidates"),
        )
        .select(*KEY, "newest.*", "candidates")
    )


def link_latest(extractions: DataFrame, records: DataFrame) -> DataFrame:
    """Left join each extraction to the latest matching record that has an ad id."""
    latest_records = get_latest_records(records.where(HAS_AD))
    return lookup_join(extractions, latest_records, JOIN_KEY, "left").fillna(
        0, ["candidates"]
    )


def distinct_key_ads(records: DataFrame) -> DataFrame:
    """Return the distinct (key, `ad_id`) pairs."""
    return records.where(f"{HAS_KEY} AND {HAS_AD}").select(*KEY, "ad_id").distinct()


def aggregate_ad_payloads(extractions: DataFrame, ads: DataFrame | Stored) -> DataFrame:
    """Join each page's distinct payloads to its ads, as returned by `distinct_key_ads`.

    Duplicates are aggregated into `sightings`, `first_seen` and `last_seen` before the join.
    """
    payloads = extractions.groupBy(*KEY, "kind", "payload").agg(
        count("*").alias("sightings"),
        F.min("extracted_at").alias("first_seen"),
        F.max("extracted_at").alias("last_seen"),
    )
    return balanced_join(payloads, ads, JOIN_KEY)
