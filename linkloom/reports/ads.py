"""Ad profiles and price statistics built from linked extractions."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    count,
    expr,
    percentile,
    posexplode_outer,
    sort_array,
    when,
    zeroifnull,
)

from linkloom.functions import payloads
from linkloom.functions.keys import KEY
from linkloom.operators.balance import lookup_join
from linkloom.operators.linking import (
    HAS_AD,
    HAS_KEY,
    aggregate_ad_payloads,
    distinct_key_ads,
)
from linkloom.operators.values import prices


def build_ad_profiles(extractions: DataFrame, records: DataFrame) -> DataFrame:
    """Return the contacts, services, price range and flag for each ad that has extractions.

    `business` is the majority vote of the ad's flags, or null on a tie.
    """
    kind = col("kind")
    payload = col("payload")
    value = col("value")
    hourly_rate = when(
        (kind == "rate") & payloads.is_price(payload),
        payloads.hourly_rate(
            payloads.price_amount(payload), payloads.price_minutes(payload)
        ),
    )
    is_contact = kind.isin(*payloads.CONTACT_KINDS)
    value_array = when(
        is_contact | (kind == "service"), payloads.payload_values(payload)
    )
    exploded_values = (
        aggregate_ad_payloads(extractions, distinct_key_ads(records))
        .withColumns({"hourly": hourly_rate, "vote": payloads.flag_vote(kind, payload)})
        .select("*", posexplode_outer(value_array).alias("index", "value"))
        .withColumn(
            "value", when(is_contact, payloads.normalize_text(value)).otherwise(value)
        )
    )
    # Payloads are exploded to one row per value; count only the first to avoid double counting.
    extraction_count = when(zeroifnull("index") == 0, col("sightings"))
    net_votes = F.sum(extraction_count * col("vote"))

    def collect_distinct_values(target_kind: str) -> Column:
        return sort_array(
            collect_set(when((kind == target_kind) & (value != ""), value))
        )

    return exploded_values.groupBy("ad_id").agg(
        F.sum(extraction_count).alias("extractions"),
        collect_distinct_values("phone").alias("phones"),
        collect_distinct_values("email").alias("emails"),
        collect_distinct_values("service").alias("services"),
        F.min("hourly").alias("min_hourly"),
        F.max("hourly").alias("max_hourly"),
        when(net_votes != 0, net_votes > 0).alias("business"),
    )


def summarize_hourly_rates(extractions: DataFrame, records: DataFrame) -> DataFrame:
    """Summarize the hourly rates of distinct offers on linked pages, per source and duration.

    The median is exact. It is computed from counts per amount, and amounts have at most six
    digits, so memory usage does not grow with the number of offers.
    """
    linked_keys = records.where(f"{HAS_KEY} AND {HAS_AD}").select(*KEY).distinct()
    offers = prices(extractions).select(*KEY, "source_name", "amount", "minutes")
    amount_counts = (
        lookup_join(offers, linked_keys, KEY)
        .distinct()
        .groupBy("source_name", "minutes", "amount")
        .agg(count("*").alias("offers"))
        .withColumn("hourly", payloads.hourly_rate(col("amount"), col("minutes")))
    )
    return amount_counts.groupBy("source_name", "minutes").agg(
        F.sum("offers").alias("offers"),
        F.min("hourly").alias("min_hourly"),
        percentile("hourly", 0.5, col("offers")).alias("median_hourly"),
        expr("sum(hourly * offers) / sum(offers)").alias("mean_hourly"),
        F.max("hourly").alias("max_hourly"),
    )
