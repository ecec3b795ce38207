"""Validate proposed registry entries to keep the mapping between ids and names one-to-one."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, expr, greatest, when

from linkloom.sources.registry import SourceRegistry
from linkloom.sources.scratch import materialize

_IS_COMPLETE = "source_id IS NOT NULL AND coalesce(source_name, '') != ''"


def validate_proposals(proposals: DataFrame, registry: SourceRegistry) -> DataFrame:
    """Return one row per distinct proposal, with its occurrence count (`times`) and `verdict`.

    The verdict is the first that applies: `incomplete`, `known`, `id_taken`, `name_taken`,
    `ambiguous` if another complete proposal has the same id or name, or else `accepted`.
    """
    distinct_proposals = proposals.groupBy("source_id", "source_name").agg(
        count("*").alias("times")
    )
    complete_proposals = distinct_proposals.where(_IS_COMPLETE)
    id_counts = complete_proposals.groupBy("source_id").agg(
        count("*").alias("id_claims")
    )
    name_counts = complete_proposals.groupBy("source_name").agg(
        count("*").alias("name_claims")
    )
    registered_names = registry.entries.withColumnRenamed(
        "source_name", "registered_name"
    )
    registered_ids = registry.entries.withColumnRenamed("source_id", "registered_id")
    verdict = (
        when(~expr(_IS_COMPLETE), "incomplete")
        .when(col("registered_name") == col("source_name"), "known")
        .when(col("registered_name").isNotNull(), "id_taken")
        .when(col("registered_id").isNotNull(), "name_taken")
        .when(greatest("id_claims", "name_claims") > 1, "ambiguous")
        .otherwise("accepted")
    )
    return (
        distinct_proposals.join(id_counts, "source_id", "left")
        .join(name_counts, "source_name", "left")
        .join(registered_names, "source_id", "left")
        .join(registered_ids, "source_name", "left")
        .select("source_id", "source_name", "times", verdict.alias("verdict"))
    )


def extend_registry(registry: SourceRegistry, proposals: DataFrame) -> SourceRegistry:
    """Return a new registry with the accepted proposals added."""
    accepted = validate_proposals(proposals, registry).where("verdict = 'accepted'")
    entries = registry.entries.union(accepted.select("source_id", "source_name"))
    return SourceRegistry(materialize(entries))
