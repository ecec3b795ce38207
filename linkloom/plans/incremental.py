"""Tables that are updated incrementally as deliveries arrive. All updates are idempotent."""

import logging
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, struct, when

from linkloom.functions.keys import KEY, PAGE
from linkloom.operators.as_of import link_as_of_delivery
from linkloom.operators.linking import (
    HAS_KEY,
    RECORD_COLUMNS,
    VERSION_COLUMNS,
    aggregate_ad_payloads,
)
from linkloom.sources.merged import MergedTable
from linkloom.sources.scratch import scratch_scope
from linkloom.sources.tables import Stored
from linkloom.sources.versioned import VersionedTable

log = logging.getLogger(__name__)


def delivered_between(
    df: DataFrame, first: date | None, last: date | None
) -> DataFrame:
    """Filter to rows delivered from `first` to `last`, inclusive. None means unbounded."""
    if first is not None:
        df = df.where(f"delivered_on >= DATE '{first.isoformat()}'")
    if last is not None:
        df = df.where(f"delivered_on <= DATE '{last.isoformat()}'")
    return df


class DailyLinks(VersionedTable):
    """Joined rows partitioned by delivery date, each linked against the crawl as of that date."""

    _COLUMNS = ("delivered_on", "kind", *PAGE, "payload", *RECORD_COLUMNS, "lane")

    def __init__(self, spark: SparkSession, table_dir: str):
        super().__init__(spark, table_dir, ["delivered_on"])

    def link_days(
        self,
        extractions: DataFrame,
        periods: Stored,
        first: date | None = None,
        last: date | None = None,
    ) -> None:
        """Link the dates from `first` to `last`, inclusive, and overwrite only those partitions.

        `periods` comes from `build_validity_periods`. A bound of None leaves that end open.
        """

        def is_in_range(partition: dict[str, str]) -> bool:
            delivery_date = date.fromisoformat(partition["delivered_on"])
            return (first or date.min) <= delivery_date <= (last or date.max)

        if last is not None:
            periods = periods.where(
                f"known_from IS NULL OR known_from <= DATE '{last}'"
            )
        with scratch_scope(extractions.sparkSession):
            joined = link_as_of_delivery(
                delivered_between(extractions, first, last), periods
            )
            # Rebalance to write few files per date. Unlike a repartition, this splits skewed dates.
            self.replace(
                joined.select(*self._COLUMNS).hint("rebalance", "delivered_on"),
                is_in_range,
            )


class CurrentRecords:
    """A table of the latest record for each key."""

    def __init__(self, spark: SparkSession, table_dir: str):
        self._table = MergedTable(spark, table_dir, KEY, self._keep_newest)

    def merge(self, records: DataFrame) -> None:
        """Upsert crawl records, ignoring any that are older than the stored record."""
        merge_version = lit(self._table.version + 1)
        candidates = records.where(HAS_KEY).select(*KEY, *VERSION_COLUMNS)
        self._table.merge(
            candidates.withColumns({"added_in": merge_version, "set_in": merge_version})
        )

    def read(self) -> DataFrame:
        """Read the table, with `outcome` showing how the last merge affected each row."""
        outcome = (
            when(col("added_in") == self._table.version, "inserted")
            .when(col("set_in") == self._table.version, "updated")
            .otherwise("unchanged")
        )
        columns = (*KEY, *RECORD_COLUMNS, "crawled_at", outcome.alias("outcome"))
        return self._table.read().select(*columns)

    @staticmethod
    def _keep_newest(candidates: DataFrame) -> DataFrame:
        """Keep the latest record per key. Ties go to the earliest merge, so replays are no-ops."""
        latest = F.max(struct(*VERSION_COLUMNS, (-col("set_in")).alias("earliness")))
        return (
            candidates.groupBy(*KEY)
            .agg(latest.alias("newest"), F.min("added_in").alias("added_in"))
            .select(*KEY, "newest.*", "added_in")
            .withColumn("set_in", -col("earliness"))
            .drop("earliness")
        )


class AdValues:
    """A table of each ad's distinct payloads, with occurrence counts and first/last seen times."""

    def __init__(self, spark: SparkSession, table_dir: str):
        self._table = MergedTable(
            spark, table_dir, ["ad_id", "kind", "payload"], self._add_up
        )

    def merge(
        self, load_id: str, extractions: DataFrame, ads: DataFrame | Stored
    ) -> bool:
        """Merge a load using `ads` from `distinct_key_ads`. Return False if already merged."""
        if self._table.has_load(load_id):
            log.info("load %s is merged already", load_id)
            return False
        with scratch_scope(extractions.sparkSession):
            self._table.merge(
                aggregate_ad_payloads(extractions, ads).drop(*KEY), load_id
            )
        return True

    def read(self) -> DataFrame:
        """Return one row per ad, kind and payload."""
        return self._table.read()

    @staticmethod
    def _add_up(payload_stats: DataFrame) -> DataFrame:
        return payload_stats.groupBy("ad_id", "kind", "payload").agg(
            F.sum("sightings").alias("sightings"),
            F.min("first_seen").alias("first_seen"),
            F.max("last_seen").alias("last_seen"),
        )
