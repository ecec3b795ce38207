"""Multi-source breadth-first search."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from linkloom.operators.balance import lookup_join
from linkloom.sources.scratch import materialize, store


def find_nearest_origins(
    memberships: DataFrame, sources: DataFrame, max_hops: int
) -> DataFrame:
    """Return each `node` within `max_hops` of a source, with its `hops` and nearest `origin`.

    Ties are broken by the smallest source node. Each hop goes from nodes to tokens and back,
    keeping one origin per token, so its cost is linear in the number of memberships.
    """
    node_tokens = materialize(memberships.select("node", "token").distinct())
    frontier = store(
        sources.select("node").distinct().withColumn("origin", col("node"))
    )
    visited = frontier.rows.withColumn("hops", lit(0))
    min_origin = F.min("origin").alias("origin")
    for hops in range(1, max_hops + 1):
        if not frontier.row_count:
            break
        tokens = (
            lookup_join(node_tokens, frontier, ["node"])
            .groupBy("token")
            .agg(min_origin)
        )
        neighbours = (
            lookup_join(node_tokens, tokens, ["token"]).groupBy("node").agg(min_origin)
        )
        frontier = store(neighbours.join(visited, "node", "left_anti"))
        visited = visited.unionByName(frontier.rows.withColumn("hops", lit(hops)))
    return visited.select("node", "hops", "origin")
