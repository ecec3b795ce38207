"""Flatten payloads and documents into typed rows."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat_ws,
    explode,
    from_json,
    lit,
    map_entries,
    posexplode,
    substr,
    transform,
    trim,
)

from linkloom.functions import payloads
from linkloom.functions.documents import VALUE_PREFIX

# Maps each JSON member to its output column in `with_document_columns`.
_DOCUMENT_COLUMNS = {
    "sourceId": "doc_source_id",
    "sourceName": "doc_source_name",
    "crawlId": "doc_crawl_id",
    "adId": "doc_ad_id",
    "url": "doc_url",
}


def explode_payload_values(df: DataFrame) -> DataFrame:
    """Return one row per non-empty payload `value`. `pos` is 1-based and counts empty values."""
    values = posexplode(payloads.payload_values(col("payload"))).alias("pos", "value")
    return df.select("*", values).where("value != ''").withColumn("pos", col("pos") + 1)


def extract_contact_mentions(extractions: DataFrame) -> DataFrame:
    """Return one row per phone number or email address in a payload, as a normalized `contact`."""
    values = payloads.payload_values(payloads.normalize_text(col("payload")))
    return (
        extractions.where(col("kind").isin(*payloads.CONTACT_KINDS))
        .withColumn("contact", explode(values))
        .withColumn("contact", trim("contact"))
        .where("contact != ''")
    )


def prices(extractions: DataFrame) -> DataFrame:
    """Return the rate extractions that contain a price, adding `amount`, `minutes` and `hourly`."""
    payload = col("payload")
    return (
        extractions.where((col("kind") == "rate") & payloads.is_price(payload))
        .withColumn("amount", payloads.price_amount(payload))
        .withColumn("minutes", payloads.price_minutes(payload))
        .withColumn("hourly", payloads.hourly_rate(col("amount"), col("minutes")))
    )


def with_document_columns(
    documents: DataFrame, value_prefix: str = VALUE_PREFIX
) -> DataFrame:
    """Parse the `doc` JSON into string columns, with its values as `N=value` in `doc_values`."""
    members = col("_members")
    suffix_start = lit(len(value_prefix) + 1)
    values = transform(
        F.filter(
            map_entries(members), lambda entry: ~entry["key"].isin(*_DOCUMENT_COLUMNS)
        ),
        lambda entry: concat_ws(
            "=", substr(entry["key"], suffix_start), entry["value"]
        ),
    )
    return (
        documents.withColumn("_members", from_json("doc", "MAP<STRING, STRING>"))
        .withColumns(
            {column: members[name] for name, column in _DOCUMENT_COLUMNS.items()}
        )
        .withColumn("doc_values", values)
        .drop("_members")
    )
