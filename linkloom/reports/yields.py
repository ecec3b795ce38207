"""Reports on link yield (the share of extractions linked), computed without the row-level join."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    bool_and,
    bool_or,
    coalesce,
    col,
    datediff,
    desc,
    lit,
    row_number,
    try_divide,
    unix_date,
    when,
)

from linkloom.functions.keys import KEY, PAGE, key_text
from linkloom.operators.linking import HAS_AD, HAS_KEY
from linkloom.operators.tallies import (
    ALL_KINDS,
    compute_link_counts,
    compute_link_counts_by_kind,
)
from linkloom.sources.registry import SourceRegistry
from linkloom.sources.scratch import store


def link_yield_by_kind(
    parsed_lines: DataFrame, records: DataFrame, registry: SourceRegistry
) -> DataFrame:
    """Return total and malformed line counts, row counts per lane and link yield for each kind."""
    # Malformed lines are counted in the same pass, under a null crawl key.
    crawl_key = col("crawl_key")
    lines = parsed_lines.withColumn(
        "crawl_key", when(col("reason").isNull(), crawl_key)
    )

    def sum_if(column: str, condition: Column) -> Column:
        return F.sum(when(condition, col(column)).otherwise(0))

    count_cols = ("extractions", "linked", "success_rows", "fail_rows")
    return _with_link_yield(
        compute_link_counts_by_kind(registry.resolve(lines), records)
        .where(col("kind") != ALL_KINDS)
        .groupBy("kind")
        .agg(
            F.sum("extractions").alias("line_count"),
            sum_if("extractions", crawl_key.isNull()).alias("bad_lines"),
            *(
                sum_if(column, crawl_key.isNotNull()).alias(column)
                for column in count_cols
            ),
        )
    )


def link_yield_by_source(
    extractions: DataFrame, records: DataFrame, registry: SourceRegistry
) -> DataFrame:
    """Count linked extractions and pages per source and kind, with an `all` rollup per source.

    A registered source without extractions gets an `all` row of zeros.
    """
    pages = (
        compute_link_counts_by_kind(extractions, records)
        .transform(registry.with_names)
        .selectExpr(
            "source_name",
            "kind",
            "extractions",
            "linked",
            "1 AS page_count",
            "least(linked, 1) AS linked_pages",
        )
    )
    zero_counts = registry.entries.select("source_name", lit(ALL_KINDS), *[lit(0)] * 4)
    totals = _sums("extractions", "linked", "page_count", "linked_pages")
    return _with_link_yield(
        pages.union(zero_counts).groupBy("source_name", "kind").agg(*totals)
    )


def link_yield_by_day(
    extractions: DataFrame, records: DataFrame, lookback_days: int = 7
) -> DataFrame:
    """Compare each registered source's yield per delivery day with its trailing-window yield.

    `dropped` flags days when the yield fell below half the prior yield, as in a crawler outage.
    """
    registered_extractions = extractions.where("source_id IS NOT NULL")
    daily_counts = (
        compute_link_counts(
            registered_extractions, records, ["source_name", "delivered_on"]
        )
        .groupBy("source_name", "delivered_on")
        .agg(*_sums("extractions", "linked"))
    )
    source_window = Window.partitionBy("source_name").orderBy(unix_date("delivered_on"))
    lookback = source_window.rangeBetween(-lookback_days, -1)
    prior_linked = F.sum("linked").over(lookback)
    prior_total = F.sum("extractions").over(lookback)
    # Cross-multiply as decimals so neither rounding nor overflow can affect the comparison.
    linked = _exact(col("linked"))
    total = _exact(col("extractions"))
    dropped = linked * (2 * prior_total) < total * prior_linked
    return _with_link_yield(daily_counts).withColumns(
        {
            "prior_yield": prior_linked / prior_total,
            "dropped": coalesce(dropped, lit(False)),
        }
    )


def link_latency_by_kind(extractions: DataFrame, records: DataFrame) -> DataFrame:
    """Count extractions per kind by days until the first matching record with an ad id arrives.

    `share_linked` is the cumulative yield that retrying for `wait_days` days would achieve.
    """
    linkable_records = records.where(f"{HAS_KEY} AND {HAS_AD}")
    first_linkable = linkable_records.groupBy(*KEY).agg(
        F.min("delivered_on").alias("usable_on")
    )
    latency_days = datediff("usable_on", "delivered_on")
    latency_counts = (
        extractions.groupBy(*KEY, "kind", "delivered_on")
        .count()
        .join(first_linkable, KEY, "left")
        .groupBy(
            "kind", when(latency_days < 0, 0).otherwise(latency_days).alias("wait_days")
        )
        .agg(F.sum("count").alias("extractions"))
    )
    kind_window = Window.partitionBy("kind")
    running_total = F.sum("extractions").over(
        kind_window.orderBy(asc_nulls_last("wait_days"))
    )
    shares = latency_counts.withColumn(
        "share_linked", running_total / F.sum("extractions").over(kind_window)
    )
    return shares.where("wait_days IS NOT NULL")


def compare_crawls(
    extractions: DataFrame,
    first_crawl: DataFrame,
    second_crawl: DataFrame,
    registry: SourceRegistry,
) -> DataFrame:
    """Count pages per source by whether neither, one or both crawls link them, and if ads match."""

    def select_ads(records: DataFrame, is_first: bool) -> DataFrame:
        linkable_records = records.where(f"{HAS_KEY} AND {HAS_AD}")
        return linkable_records.select(*KEY, "ad_id", lit(is_first).alias("is_first"))

    outcome = (
        when(~bool_or("in_second"), "first_only")
        .when(~bool_or("in_first"), "second_only")
        .when(bool_and(col("in_first") & col("in_second")), "same")
        .otherwise("different")
    )
    page_outcomes = (
        select_ads(first_crawl, True)
        .union(select_ads(second_crawl, False))
        .groupBy(*KEY, "ad_id")
        .agg(
            F.max("is_first").alias("in_first"), (~F.min("is_first")).alias("in_second")
        )
        .groupBy(*KEY)
        .agg(outcome.alias("outcome"))
    )
    return (
        extractions.groupBy(*KEY)
        .count()
        .join(page_outcomes, KEY, "left")
        .fillna("neither", ["outcome"])
        .transform(registry.with_names)
        .groupBy("source_name", "outcome")
        .agg(F.count("*").alias("page_count"), F.sum("count").alias("extractions"))
    )


def top_pages_by_joined_rows(
    extractions: DataFrame,
    records: DataFrame,
    registry: SourceRegistry,
    top_n: int = 100,
) -> DataFrame:
    """Return the `top_n` pages by joined row count, with their share of all joined rows."""
    count_cols = ("extractions", "record_count", "joined_rows")
    pages = store(
        registry.with_names(compute_link_counts(extractions, records)).select(
            "source_name", key_text(col("crawl_key")).alias("crawl_id"), *count_cols
        ),
        total=F.sum("joined_rows"),
    )
    sort_order = [desc("joined_rows"), *PAGE]
    return (
        pages.rows.orderBy(*sort_order)
        .limit(top_n)
        .select(
            row_number().over(Window.orderBy(*sort_order)).alias("place"),
            *PAGE,
            *count_cols,
            (col("joined_rows") / (pages.metrics["total"] or 1)).alias("share"),
        )
    )


def _sums(*columns: str) -> list[Column]:
    return [F.sum(column).alias(column) for column in columns]


def _with_link_yield(totals: DataFrame) -> DataFrame:
    return totals.withColumn("link_yield", try_divide("linked", "extractions"))


def _exact(count: Column) -> Column:
    return count.cast("decimal(19,0)")
