"""Shared streaming helpers for file sources, checkpointing and exactly-once batch processing."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit, nullif, regexp_extract
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.types import StructField, StructType, TimestampType

from linkloom.session import filled_in
from linkloom.sources.merged import MergedTable
from linkloom.sources.scratch import scratch_scope
from linkloom.sources.versioned import VersionedTable

# State grows with the data, so store it on disk with RocksDB rather than on the executor heap.
_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

_BATCH_BYTES = 4 << 30

# Only the last batch can be replayed, so tables do not need to retain earlier load ids.
_RETAINED_LOADS = 1


def read_inbox(
    spark: SparkSession, folder: str, schema: str, batch_bytes: int = _BATCH_BYTES
) -> DataFrame:
    """Stream Parquet files arriving under a directory, splitting any backlog into micro-batches."""
    reader = spark.readStream.schema(schema)
    return reader.options(
        recursiveFileLookup=True, maxBytesPerTrigger=batch_bytes
    ).parquet(folder)


def read_text_inbox(
    spark: SparkSession,
    folder: str,
    schema: str,
    batch_bytes: int = _BATCH_BYTES,
    file_times: bool = True,
) -> DataFrame:
    """Stream the text files that suppliers deliver, as `read_inbox` does for Parquet.

    Partition columns are parsed from paths such as `kind=phone/delivered_on=2024-04-27/`. Lines
    have no timestamp, so timestamp columns use the file modification time, or null if `file_times`
    is false.
    """

    def build_column(field: StructField) -> Column:
        if field.name == "line":
            value = col("value")
        elif isinstance(field.dataType, TimestampType):
            value = col("_metadata.file_modification_time") if file_times else lit(None)
        else:
            partition_value = regexp_extract(
                "_metadata.file_path", f".*/{field.name}=([^/]*)/", 1
            )
            value = nullif(partition_value, lit(""))
        return value.try_cast(field.dataType).alias(field.name)

    reader = spark.readStream.options(
        recursiveFileLookup=True, maxBytesPerTrigger=batch_bytes
    )
    return reader.text(folder).select(*map(build_column, StructType.fromDDL(schema)))


def foreach_batch_writer(
    stream_df: DataFrame, process_batch: Callable[[DataFrame, str], None]
) -> DataStreamWriter:
    """Return a writer that calls `process_batch` with each micro-batch and its load id.

    A batch replayed after a failure has the same load id, so a `VersionedTable` can detect whether
    it was already committed.
    """

    def process_in_scratch_scope(batch_df: DataFrame, batch_id: int) -> None:
        with scratch_scope(batch_df.sparkSession):
            process_batch(batch_df, f"batch-{batch_id}")

    return stream_df.writeStream.foreachBatch(process_in_scratch_scope)


class StreamJob:
    """Base class for streaming jobs that store their outputs and checkpoint under one directory.

    If `every` is a trigger interval such as "5 minutes", the query runs until stopped. Otherwise it
    processes all available files and exits, to be restarted by a scheduler.
    """

    def __init__(self, spark: SparkSession, folder: str, every: str | None = None):
        self.spark = spark
        self.folder = folder
        self._trigger = {"processingTime": every} if every else {"availableNow": True}

    def _table(self, name: str, *partition_cols: str) -> VersionedTable:
        return VersionedTable(
            self.spark, f"{self.folder}/{name}", partition_cols, _RETAINED_LOADS
        )

    def _merged_table(
        self,
        name: str,
        key_cols: Sequence[str],
        combine: Callable[[DataFrame], DataFrame],
    ) -> MergedTable:
        return MergedTable(
            self.spark, f"{self.folder}/{name}", key_cols, combine, _RETAINED_LOADS
        )

    def _start(self, writer: DataStreamWriter) -> StreamingQuery:
        writer = writer.option("checkpointLocation", f"{self.folder}/progress")
        # A streaming query captures the session configuration when it starts.
        with filled_in(self.spark, _STATE_SETTINGS):
            return writer.trigger(**self._trigger).start()
