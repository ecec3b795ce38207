"""Write Parquet tables and collect their row counts and metrics in a single pass."""

from collections.abc import Sequence
from dataclasses import dataclass, replace
from typing import Any

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql.functions import expr

from linkloom.sources.task_size import write_partitioned


@dataclass(frozen=True)
class Stored:
    """A file-backed DataFrame with its row count and any aggregate metrics.

    The count and metrics describe the data as written and do not reflect later filters.
    """

    rows: DataFrame
    row_count: int
    metrics: dict[str, Any]

    def where(self, condition: Column | str) -> "Stored":
        """Return a copy filtered by `condition`."""
        return replace(self, rows=self.rows.where(condition))

    def select(self, *columns: str) -> "Stored":
        """Return a copy with only the given columns."""
        return replace(self, rows=self.rows.select(*columns))

    def rename(self, **new_names: str) -> "Stored":
        """Return a copy with the given columns renamed."""
        return replace(self, rows=self.rows.withColumnsRenamed(new_names))


def save_table(
    rows: DataFrame, folder: str, divided_by: Sequence[str] = ()
) -> DataFrame:
    """Write a new Parquet table, optionally partitioned by `divided_by`, and read it back."""
    if divided_by:
        write_partitioned(rows, folder, divided_by)
    else:
        rows.write.parquet(folder)
    saved_df = rows.sparkSession.read.schema(rows.schema).parquet(folder)
    return saved_df.select(*rows.columns) if divided_by else saved_df


def write_table(
    rows: DataFrame, folder: str, divided_by: Sequence[str] = (), **metrics: Column
) -> Stored:
    """Write a new table, collecting its row count and the aggregates in `metrics`."""
    observation = Observation()
    metric_exprs = (metric.alias(name) for name, metric in metrics.items())
    observed_df = rows.observe(
        observation, expr("count(*) AS row_count"), *metric_exprs
    )
    saved_df = save_table(observed_df, folder, divided_by)
    metric_values = observation.get
    return Stored(saved_df, metric_values.pop("row_count"), metric_values)


def as_stored(df: DataFrame) -> Stored:
    """Wrap a previously written table as `Stored`, counting its rows."""
    return Stored(df, df.count(), {})
