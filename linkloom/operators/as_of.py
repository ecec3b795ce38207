"""Point-in-time (as-of) joins of extractions to crawl records, by extraction or delivery time."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_max, col, collect_list, count, expr, struct

from linkloom.functions.keys import JOIN_KEY, KEY
from linkloom.operators.balance import SplitSide, lookup_join
from linkloom.operators.linking import (
    HAS_KEY,
    RECORD_COLUMNS,
    VERSION_COLUMNS,
    with_lane,
)
from linkloom.operators.ordering import running_max
from linkloom.sources.scratch import materialize, store
from linkloom.sources.tables import Stored


def link_as_of(
    extractions: DataFrame, records: DataFrame, skew_threshold: int = 32
) -> DataFrame:
    """Return one row per extraction, joined to the record that was current at its `extracted_at`.

    Nearly all pages have at most `skew_threshold` versions, and their extractions are joined to an
    array of those versions. The remaining pages use a sort and forward fill instead, which avoids
    a per-key cross product of extractions and versions. The threshold does not affect the result.
    """
    valid_records = records.where(f"{HAS_KEY} AND crawled_at IS NOT NULL")
    versions = materialize(
        valid_records.select(*KEY, struct(*VERSION_COLUMNS).alias("_version"))
    )
    skew_flags = versions.groupBy(*KEY).agg(
        (count("*") > skew_threshold).alias("_long")
    )
    skewed_keys = store(skew_flags.where("_long"))
    if skewed_keys.row_count:
        sides = [
            lookup_join(df, skewed_keys, KEY, "left") for df in (extractions, versions)
        ]
        array_joined = _as_of_join_by_array(
            *(side.where("_long IS NULL") for side in sides)
        )
        joined = array_joined.unionByName(
            _as_of_join_by_forward_fill(*(side.where("_long") for side in sides))
        )
    else:
        joined = _as_of_join_by_array(extractions, versions)
    return with_lane(joined.select(*extractions.columns, "_current.*"))


def build_validity_periods(records: Stored) -> Stored:
    """Return the records with their effective date, `known_from`, for `link_as_of_delivery`.

    Each key also gets a placeholder row that represents "no record yet" before its first delivery.
    """
    periods = records.rows.where(HAS_KEY).select(
        *KEY, *RECORD_COLUMNS, col("delivered_on").alias("known_from")
    )
    placeholders = periods.groupBy(*KEY).agg(F.min("known_from").alias("blank_before"))
    return store(periods.unionByName(placeholders, allowMissingColumns=True))


def link_as_of_delivery(extractions: DataFrame, periods: Stored) -> DataFrame:
    """Join each extraction to the crawl records available as of its `delivered_on`."""
    in_period = expr("delivered_on >= known_from OR delivered_on < blank_before")
    joined = SplitSide.of(periods, JOIN_KEY).join_to(extractions, "left", in_period)
    return with_lane(joined.drop("known_from", "blank_before"))


def _as_of_join_by_array(extractions: DataFrame, versions: DataFrame) -> DataFrame:
    histories = versions.groupBy(*KEY).agg(collect_list("_version").alias("_history"))
    eligible_versions = F.filter(
        "_history", lambda v: v["crawled_at"] <= col("extracted_at")
    )
    return lookup_join(extractions, histories, JOIN_KEY, "left").select(
        *extractions.columns, array_max(eligible_versions).alias("_current")
    )


def _as_of_join_by_forward_fill(
    extractions: DataFrame, versions: DataFrame
) -> DataFrame:
    """Union both sides and forward-fill versions per key. Null timestamps precede all versions."""
    extraction_events = extractions.selectExpr(
        "*", "extracted_at AS _at", "true AS _is_extraction"
    )
    crawl_events = versions.selectExpr(
        "*", "_version.crawled_at AS _at", "false AS _is_extraction"
    )
    timeline = materialize(
        extraction_events.unionByName(crawl_events, allowMissingColumns=True)
    )
    filled = running_max(
        timeline, KEY, ["_at", "_is_extraction"], "_version", "_current"
    )
    return filled.where("_is_extraction").select(*extractions.columns, "_current")
