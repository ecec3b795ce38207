"""Approximate nearest neighbour search by cosine similarity, using stable projections and a kd-tree.

The top levels of the tree partition the projected space into cells, which Spark stores as shards of
bounded size. The lower levels are built within each shard. A query first searches its home cell.
Those results set the radius of the chi-square test, and only cells in that radius are probed next.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    exists,
    explode,
    forall,
    get,
    greatest,
    lit,
    pmod,
    row_number,
    sequence,
    size,
    when,
    xxhash64,
)

from linkloom.errors import SettingsError
from linkloom.llm.kd_tree import KdTree, build_kd_tree
from linkloom.llm.projected_search import Projection, ShardIndex, chi_square_quantile
from linkloom.llm.training import bounded_sample
from linkloom.sources.scratch import materialize

# Stop splitting cells once they have too few samples to choose a reliable split point.
_MIN_SAMPLES_PER_CELL = 16

_ROUTING_BATCH_SIZE = 1_000

_RESULT_SCHEMA = pa.schema(
    {"query_id": pa.int64(), "vec_id": pa.int64(), "score": pa.float64()}
)


@dataclass(frozen=True)
class VectorIndex:
    """All valid vectors with their `cell` and `shard`, and the shard count for each cell."""

    rows: DataFrame
    projection: Projection
    tree: KdTree
    shards: list[int]


def build_index(
    embeddings: DataFrame,
    projected_dimensions: int = 12,
    confidence: float = 0.98,
    rows_per_shard: int = 4_096,
    max_sample: int = 16_384,
    seed: int = 0,
) -> VectorIndex:
    """Index the `embedding` of every `vec_id`. Sampling is only used to choose cell boundaries.

    A search finds each true neighbour with a probability of at least `confidence`.

    Rows are dropped if the id is null, or if the vector is null, zero, not of the most common
    dimension, or has a null or non-finite component. Duplicate ids keep the minimum vector.
    Other columns are ignored. Identical vectors are distributed across the shards of their cell.
    """
    if projected_dimensions < 2 or projected_dimensions % 2 or not 0 < confidence < 1:
        raise SettingsError(
            "project to an even number of dimensions, with a confidence below 1"
        )
    valid_vectors = materialize(_clean_embeddings(embeddings))
    dimension_counts = valid_vectors.groupBy(size("vector").alias("length")).count()
    dimension, row_count = dimension_counts.orderBy(
        desc("count"), "length"
    ).first() or (1, 0)
    valid_vectors = valid_vectors.where(size("vector") == dimension)

    matrix = np.random.default_rng(seed).standard_normal(
        (dimension, projected_dimensions)
    )
    projection = Projection(
        matrix, chi_square_quantile(projected_dimensions, confidence)
    )
    sample = bounded_sample(valid_vectors, "id", max_sample)
    sample = _add_batch_column(
        sample, "at ARRAY<DOUBLE>", lambda b: list(projection.points(b).projected)
    )
    sample_points = np.array(sorted(row.at for row in sample.select("at").collect()))
    samples_per_cell = max(
        rows_per_shard * len(sample_points) / max(row_count, 1), _MIN_SAMPLES_PER_CELL
    )
    tree, cells = build_kd_tree(
        sample_points.reshape(-1, projected_dimensions), samples_per_cell
    )

    with_cell = _add_batch_column(
        valid_vectors,
        "cell INT",
        lambda b: tree.leaves_of(projection.points(b).projected),
    )
    with_cell = materialize(with_cell)
    shard_counts = _count_partitions_per_cell(with_cell, len(cells), rows_per_shard)
    return VectorIndex(
        with_cell.withColumn("shard", _assign_partition(shard_counts)),
        projection,
        tree,
        shard_counts,
    )


def nearest_neighbours(
    index: VectorIndex, queries: DataFrame, k: int = 5, queries_per_block: int = 4_096
) -> DataFrame:
    """Find up to `k` approximate nearest neighbours per query, excluding its own `vec_id`.

    Returns `query_id`, a 1-based `rank`, `vec_id` and `score`, the double-precision cosine
    similarity of the original vectors. Ties go to the smaller id. Queries that would be invalid
    for indexing return no rows.
    """
    projection, tree = index.projection, index.tree

    def find_home_cells(batch: pa.RecordBatch) -> np.ndarray:
        return tree.leaves_of(projection.points(batch).projected)

    def find_cells_in_radius(batch: pa.RecordBatch) -> list[np.ndarray]:
        sq_distances = tree.regions().squared_distances(
            projection.points(batch).projected
        )
        in_radius = sq_distances <= projection.reach(batch["floor"].to_numpy())[:, None]
        return [np.flatnonzero(cell_mask).astype(np.int32) for cell_mask in in_radius]

    valid_queries = _clean_embeddings(queries).where(
        size("vector") == len(projection.matrix)
    )
    valid_queries = materialize(
        _add_batch_column(valid_queries, "home INT", find_home_cells)
    )
    home_probes = valid_queries.withColumns(
        {"cell": col("home"), "floor": lit(-np.inf)}
    )
    home_results = materialize(
        _select_top_k(_search_cells(index, home_probes, k, queries_per_block), k)
    )

    min_scores = home_results.where(col("rank") == k).selectExpr(
        "query_id AS id", "score AS floor"
    )
    bounded_queries = valid_queries.join(min_scores, "id", "left").fillna(
        -np.inf, "floor"
    )
    bounded_queries = materialize(
        _add_batch_column(bounded_queries, "cells ARRAY<INT>", find_cells_in_radius)
    )
    nearby_probes = bounded_queries.withColumn("cell", explode("cells")).where(
        "cell != home"
    )
    nearby_results = _search_cells(index, nearby_probes, k, queries_per_block)
    return _select_top_k(home_results.drop("rank").unionByName(nearby_results), k)


def _clean_embeddings(embeddings: DataFrame) -> DataFrame:
    vector = col("embedding").cast("array<double>")
    # Spark orders NaN above infinity, and a null component makes the whole predicate null.
    is_valid = forall(vector, lambda x: F.abs(x) < np.inf) & exists(
        vector, lambda x: x != 0
    )
    return (
        embeddings.where(col("vec_id").isNotNull() & is_valid)
        .groupBy(col("vec_id").cast("long").alias("id"))
        .agg(F.min(vector).alias("vector"))
    )


def _add_batch_column(df: DataFrame, field_ddl: str, compute: Callable) -> DataFrame:
    """Add the column declared in `field_ddl` by applying `compute` to each Arrow batch."""

    def append_column(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, len(batch), _ROUTING_BATCH_SIZE):
                chunk = batch.slice(start, _ROUTING_BATCH_SIZE)
                yield chunk.append_column(
                    field_ddl.split()[0], pa.array(compute(chunk))
                )

    return df.mapInArrow(append_column, f"{df.schema.toDDL()}, {field_ddl}")


def _count_partitions_per_cell(
    df: DataFrame, num_cells: int, rows_per_partition: int
) -> list[int]:
    row_counts = dict(df.groupBy("cell").count().collect())
    return [
        -(-row_counts.get(cell, 0) // rows_per_partition) for cell in range(num_cells)
    ]


def _assign_partition(partition_counts: list[int]) -> Column:
    num_partitions = greatest(get(lit(partition_counts), "cell"), lit(1))
    return pmod(xxhash64("id"), num_partitions).cast("int")


def _explode_partitions(partition_counts: list[int]) -> Column:
    num_partitions = get(lit(partition_counts), "cell")
    return explode(when(num_partitions > 0, sequence(lit(0), num_partitions - 1)))


def _search_cells(
    index: VectorIndex, probes: DataFrame, k: int, queries_per_block: int
) -> DataFrame:
    """Cogroup and search each (query block, shard) pair within a cell, to bound task size."""
    projection = index.projection

    def search_shard(queries: pa.Table, shard: pa.Table) -> pa.Table:
        if not len(queries) or not len(shard):
            return _RESULT_SCHEMA.empty_table()
        query_points = projection.points(pa.concat_batches(queries.to_batches()))
        shard_points = projection.points(pa.concat_batches(shard.to_batches()))
        return ShardIndex(shard_points, projection).search(
            query_points, queries["floor"].to_numpy(), k
        )

    block_counts = _count_partitions_per_cell(
        probes, len(index.shards), queries_per_block
    )
    queries = probes.select(
        "id", "vector", "floor", "cell", _assign_partition(block_counts).alias("block")
    )
    queries = queries.withColumn("shard", _explode_partitions(index.shards))
    shards = index.rows.withColumn("block", _explode_partitions(block_counts))
    group_keys = ("cell", "shard", "block")
    cogrouped = queries.groupBy(*group_keys).cogroup(shards.groupBy(*group_keys))
    return cogrouped.applyInArrow(
        search_shard, "query_id BIGINT, vec_id BIGINT, score DOUBLE"
    )


def _select_top_k(candidates: DataFrame, k: int) -> DataFrame:
    rank = row_number().over(
        Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
    )
    return candidates.select("query_id", rank.alias("rank"), "vec_id", "score").where(
        col("rank") <= k
    )
