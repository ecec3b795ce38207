"""Connected components by randomised contraction.

Each iteration maps every node to the lowest-ranked node in its neighbourhood, then merges the
nodes that share a representative. With hash-based ranks, an iteration removes a constant fraction
of the nodes in expectation, so paths of any length converge in a logarithmic number of iterations
over shrinking tables (Bögeholz, Brand and Todor, "In-database connected component
analysis", 2020).
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    least,
    lit,
    struct,
    xxhash64,
)

from linkloom.operators.balance import lookup_join
from linkloom.sources.scratch import materialize, store
from linkloom.sources.tables import Stored


def connected_components(memberships: DataFrame) -> DataFrame:
    """Label each distinct `node` with its `component`, linking nodes by shared non-null tokens."""
    node_tokens = materialize(memberships.select("node", "token"))
    non_null_tokens = node_tokens.where("token IS NOT NULL")
    # Link each node to the minimum node for its token, so each membership needs only one edge.
    anchors = (
        non_null_tokens.groupBy("token")
        .agg(F.min("node").alias("anchor"), F.max("node").alias("last"))
        .where("anchor != last")
        .drop("last")
    )
    labels = edge_components(
        lookup_join(non_null_tokens, anchors, ["token"]).select("anchor", "node")
    )
    nodes = node_tokens.select("node").distinct().join(labels, "node", "left")
    return nodes.withColumn("component", coalesce("component", "node"))


def edge_components(pairs: DataFrame) -> DataFrame:
    """Label each `node` in a two-column edge list with its `component`, ignoring self-loops.

    The label is a representative node of the component.
    """
    return _contract_graph(_build_edges(pairs), depth=0)


def add_group_ids(labelled_nodes: DataFrame, **aggregations: Column) -> DataFrame:
    """Add `group_id` (the component's minimum node) and per-component aggregates to each node."""
    nodes = materialize(labelled_nodes)
    groups = nodes.groupBy("component").agg(
        F.min("node").alias("group_id"),
        *(expr.alias(name) for name, expr in aggregations.items()),
    )
    return lookup_join(nodes, groups, ["component"]).drop("component")


def _build_edges(pairs: DataFrame) -> Stored:
    """Store node pairs as deduplicated undirected edges (`low`, `high`), dropping self-loops."""
    ordered = pairs.toDF("a", "b").selectExpr(
        "least(a, b) AS low", "greatest(a, b) AS high"
    )
    return store(ordered.where("low != high").distinct())


def _contract_graph(edges: Stored, depth: int) -> DataFrame:
    if not edges.row_count:
        return edges.rows.toDF("node", "component").limit(0)
    leaders = materialize(_select_leaders(edges.rows, depth))
    leader_edges = edges.rows
    for endpoint in ("low", "high"):
        leader_edges = leader_edges.join(
            leaders.toDF(endpoint, f"{endpoint}_leader"), endpoint
        ).drop(endpoint)
    leader_components = _contract_graph(_build_edges(leader_edges), depth + 1)
    labelled_nodes = leaders.join(
        leader_components.toDF("leader", "component"), "leader", "left"
    )
    return labelled_nodes.select(
        "node", coalesce("component", "leader").alias("component")
    )


def _select_leaders(edges: DataFrame, depth: int) -> DataFrame:
    """Select each node's leader: the lowest-ranked node among itself and its neighbours.

    Each ranking is used for two iterations, enough to collapse any star graph. The first ranking
    is by node ID, because most stars are centred on their minimum node and then collapse in one.
    """

    def rank(node_col: str) -> Column:
        priority = xxhash64(lit(depth // 2), node_col) if depth >= 2 else lit(0)
        return struct(priority.alias("draw"), col(node_col).alias("node"))

    return (
        edges.select(
            least(rank("low"), rank("high")).alias("rank"),
            explode(array("low", "high")).alias("node"),
        )
        .groupBy("node")
        .agg(F.min("rank")["node"].alias("leader"))
    )
