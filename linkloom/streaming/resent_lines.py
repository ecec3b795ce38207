"""Deduplicate lines that a supplier delivered more than once."""

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, concat_ws, lit, sha2, unhex, unix_micros
from pyspark.sql.streaming import StreamingQuery

from linkloom.operators.parsing import parse_extraction_lines, filter_well_formed
from linkloom.streaming.runtime import StreamJob

_SCHEMA = "kind STRING, source_name STRING, crawl_id STRING, payload STRING, extracted_at TIMESTAMP"


class DeduplicationStream(StreamJob):
    """Append extractions, deduplicated by kind, raw line and extraction time."""

    def start(self, lines_df: DataFrame) -> StreamingQuery:
        """Start or resume the query. State holds a 32-byte fingerprint per line and no payloads."""
        event_time = coalesce(unix_micros("extracted_at").cast("string"), lit(""))
        fingerprint = unhex(sha2(concat_ws("\t", "kind", event_time, "line"), 256))
        locally_deduped_df = _deduplicate_locally(
            lines_df.select("kind", "line", "extracted_at")
        )
        deduped_df = (
            filter_well_formed(parse_extraction_lines(locally_deduped_df))
            .withColumn("fingerprint", fingerprint)
            .select(
                "kind",
                "source_name",
                "crawl_id",
                "payload",
                "extracted_at",
                "fingerprint",
            )
            .dropDuplicates(["fingerprint"])
            .drop("fingerprint")
        )
        return self._start(
            deduped_df.writeStream.format("parquet").option("path", self._output)
        )

    def extractions(self) -> DataFrame:
        """Read the extractions from all committed batches."""
        return self.spark.read.schema(_SCHEMA).parquet(self._output)

    @property
    def _output(self) -> str:
        return f"{self.folder}/extractions"


def _deduplicate_locally(df: DataFrame) -> DataFrame:
    """Drop duplicates within each Arrow batch before the shuffle.

    Streaming `dropDuplicates` does no map-side aggregation, so every copy of a heavily duplicated
    line would otherwise be shuffled to a single task.
    """

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            groups = pa.table(batch).group_by(batch.schema.names, use_threads=False)
            yield from groups.aggregate([]).to_batches()

    return df.mapInArrow(deduplicate_batches, df.schema)
