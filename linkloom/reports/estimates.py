"""Approximate reports that shuffle samples or sketches instead of the full dataset."""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_zip,
    broadcast,
    col,
    count,
    count_if,
    explode,
    expr,
    inline,
    lit,
    max_by,
    min_by,
    monotonically_increasing_id,
    nullif,
    percentile_approx,
    pmod,
    posexplode_outer,
    spark_partition_id,
    theta_sketch_agg,
    theta_sketch_estimate,
    theta_union_agg,
    when,
    xxhash64,
    zeroifnull,
)

from linkloom.functions import payloads
from linkloom.functions.keys import KEY
from linkloom.operators.balance import ensure_min_partitions
from linkloom.operators.linking import HAS_AD, HAS_KEY
from linkloom.operators.parsing import parse_keyed_extractions
from linkloom.operators.sampling import DEFAULT_SEED
from linkloom.operators.values import extract_contact_mentions, prices
from linkloom.sources.registry import SourceRegistry
from linkloom.sources.scratch import materialize

# A theta sketch keeps 2**14 hashes: 128 KiB at most, with a standard error of 0.8%.
_SKETCH_SIZE_LOG2 = 14

# Per-task sketches are first merged into this many groups, so no single task merges them all.
_MERGE_GROUPS = 64


def estimate_link_yields(
    lines: DataFrame,
    records: DataFrame,
    registry: SourceRegistry,
    tolerance: float = 0.02,
    failure_probability: float = 1e-6,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Estimate link yield per kind from a sample whose size is independent of the feed size.

    A single pass assigns `lines`, as scanned from files, to random buckets. Two lines are sampled
    per bucket and weighted by its line count. By Hoeffding's inequality, the error exceeds
    `tolerance` with a probability of about `failure_probability`. Sampling lines rather than keys
    weights hot pages correctly, and kinds with few lines are sampled almost in full.
    """
    num_buckets = math.ceil(math.log(2 / failure_probability) / (2 * tolerance**2))
    hashed_df = lines.withColumn(
        "draw", xxhash64(lit(seed), monotonically_increasing_id())
    )
    extractions = parse_keyed_extractions(
        ensure_min_partitions(hashed_df, by=["draw"]), registry
    )
    page_hash = xxhash64(*KEY)
    sampled_pages = array(min_by(page_hash, "draw"), max_by(page_hash, "draw"))
    sample = materialize(
        extractions.groupBy("kind", pmod("draw", lit(num_buckets)))
        .agg(count("*").alias("lines"), sampled_pages.alias("pages"))
        .select("kind", "lines", explode("pages").alias("page"))
    )
    # Both broadcasts hold at most two pages per bucket and kind.
    crawled_pages = records.where(f"{HAS_KEY} AND {HAS_AD}").select(
        page_hash.alias("page")
    )
    matched_pages = crawled_pages.join(
        broadcast(sample), "page", "left_semi"
    ).distinct()
    return (
        sample.join(broadcast(matched_pages.withColumn("hit", lit(1))), "page", "left")
        .groupBy("kind")
        .agg(
            expr("sum(lines) DIV 2").alias("extractions"),
            expr("zeroifnull(sum(lines * hit)) / sum(lines)").alias("est_yield"),
        )
        .withColumn("est_linked", expr("bigint(round(est_yield * extractions))"))
    )


def daily_sketches(extractions: DataFrame) -> DataFrame:
    """Count extractions and build page and contact sketches per registered source and delivery day.

    A theta sketch depends only on the set of values, so order and duplicates do not affect it.
    """
    has_contacts = col("kind").isin(*payloads.CONTACT_KINDS)
    values = when(has_contacts, payloads.payload_values(col("payload")))
    contact = nullif(payloads.normalize_text(col("value")), lit(""))
    return (
        extractions.where("source_id IS NOT NULL")
        .select("*", posexplode_outer(values).alias("index", "value"))
        .withColumn("contact", contact)
        .groupBy("source_name", "delivered_on")
        .agg(
            count_if(zeroifnull("index") == 0).alias("extractions"),
            theta_sketch_agg("crawl_key", _SKETCH_SIZE_LOG2).alias("pages"),
            theta_sketch_agg("contact", _SKETCH_SIZE_LOG2).alias("contacts"),
        )
    )


def estimate_distinct_counts(sketches: DataFrame) -> DataFrame:
    """Estimate distinct pages and contacts per source from the given `daily_sketches` rows."""
    estimates = [
        theta_sketch_estimate(theta_union_agg(name, _SKETCH_SIZE_LOG2)).alias(
            f"est_{name}"
        )
        for name in ("pages", "contacts")
    ]
    total_extractions = F.sum("extractions").alias("extractions")
    return sketches.groupBy("source_name").agg(total_extractions, *estimates)


def find_frequent_contacts(
    extractions: DataFrame, min_share: float = 0.001
) -> DataFrame:
    """Return every contact with at least `min_share` of all mentions, and none below half that.

    A frequent-items sketch with n counters overestimates a count by at most 3.5 / n of the total
    and never underestimates it. The sketch is sized to keep this error below `min_share` / 4.
    """
    num_counters = math.ceil(3.5 * 4 / min_share)
    top_k = math.ceil(2 / min_share)
    partial_sketches = (
        extract_contact_mentions(extractions)
        .groupBy(pmod(spark_partition_id(), lit(_MERGE_GROUPS)))
        .agg(
            expr(f"approx_top_k_accumulate(contact, {num_counters})").alias("sketch"),
            count("*").alias("mentions"),
        )
    )
    # Group by a constant so that empty input produces no rows rather than an invalid sketch.
    merged_sketch = partial_sketches.groupBy(lit(True)).agg(
        expr(f"approx_top_k_combine(sketch, {num_counters})").alias("sketch"),
        F.sum("mentions").alias("total_mentions"),
    )
    return (
        merged_sketch.selectExpr(
            f"inline(approx_top_k_estimate(sketch, {top_k})) AS (contact, est_mentions)",
            "total_mentions",
        )
        # Relax the threshold slightly so rounding cannot drop a contact at exactly `min_share`.
        .where(col("est_mentions") >= 0.9 * min_share * col("total_mentions"))
    )


def estimate_rate_quantiles(
    extractions: DataFrame,
    percents: Sequence[int] = (1, 25, 50, 75, 99),
    accuracy: int = 10_000,
) -> DataFrame:
    """Estimate hourly rate percentiles per registered source, with rank error <= 1 / `accuracy`."""
    quantiles = percentile_approx(
        "hourly", [percent / 100 for percent in percents], accuracy
    )
    return (
        prices(extractions.where("source_id IS NOT NULL"))
        .groupBy("source_name")
        .agg(count("*").alias("prices"), quantiles.alias("rates"))
        .select(
            "*", inline(arrays_zip(lit(list(percents)), "rates")).alias("pct", "hourly")
        )
        .select("source_name", "pct", "prices", "hourly")
    )
