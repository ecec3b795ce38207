"""Test nearest-neighbour search against brute force."""

import numpy as np
import pyarrow as pa
import pytest

from linkloom.llm.kd_tree import build_kd_tree
from linkloom.llm.projected_search import Projection, ShardIndex, chi_square_quantile
from linkloom.llm.queries import nearest_embeddings
from tests.brute_force import group_by
from tests.llm.support import read_table_rows

EMBEDDINGS_SCHEMA = "vec_id BIGINT, embedding ARRAY<DOUBLE>"


def recall(rows, vectors):
    """Check ranks and scores, and return recall@5. Vector IDs must equal their row indices."""
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    by_query = group_by(sorted(rows), lambda row: row.query_id)
    hits = 0
    assert list(by_query) == list(range(0, len(vectors), 50))
    for query_id, results in by_query.items():
        cosines = unit_vectors @ unit_vectors[query_id]
        ids = [row.vec_id for row in results]
        cosines[query_id] = -np.inf
        assert [row.rank for row in results] == [1, 2, 3, 4, 5]
        assert [row.score for row in results] == pytest.approx(
            sorted(cosines[ids])[::-1], abs=1e-12
        )
        hits += len(set(ids) & set(np.argsort(-cosines)[:5]))
    return hits / (5 * len(by_query))


def clustered_vectors(count, cluster_std):
    rng = np.random.default_rng(1)
    centroids = rng.normal(size=(40, 48))
    return centroids[rng.integers(40, size=count)] + cluster_std * rng.normal(
        size=(count, 48)
    )


@pytest.mark.parametrize(
    "degrees, share, value", [(2, 0.95, 5.991), (12, 0.99, 26.217)]
)
def test_chi_square_quantile_matches_reference_values(degrees, share, value):
    assert chi_square_quantile(degrees, share) == pytest.approx(value, abs=1e-3)


def test_kd_tree_leaf_regions_contain_their_points():
    points = np.random.default_rng(0).normal(size=(1_000, 4))
    tree, leaves = build_kd_tree(points, 40)
    leaf_ids = tree.leaves_of(points)
    assert all(
        (leaf_ids[indices] == leaf_id).all() for leaf_id, indices in enumerate(leaves)
    )
    assert (
        not tree.regions().squared_distances(points)[np.arange(1_000), leaf_ids].any()
    )


def test_search_terminates_early_on_tight_clusters(monkeypatch):
    matrix = np.random.default_rng(0).normal(size=(48, 12))
    projection = Projection(matrix, chi_square_quantile(12, 0.98))
    batch = pa.record_batch(
        {"id": range(4_096), "vector": list(clustered_vectors(4_096, 0.05))}
    )
    points = projection.points(batch)
    visited_leaf_counts = []
    original_verify = ShardIndex._verify

    def verify_spy(index, queries, leaves, reach):
        visited_leaf_counts.append(len(leaves))
        return original_verify(index, queries, leaves, reach)

    monkeypatch.setattr(ShardIndex, "_verify", verify_spy)
    assert (
        len(ShardIndex(points, projection).search(points[:50], np.full(50, -np.inf), 5))
        == 250
    )
    assert sum(visited_leaf_counts) < 0.2 * 50 * 64


def test_nearest_embeddings_meets_recall_target(spark, medium_archive):
    rows = sorted(
        read_table_rows(medium_archive, "embeddings"), key=lambda row: row["vec_id"]
    )
    vectors = np.array([row["embedding"] for row in rows])
    assert recall(nearest_embeddings(spark, medium_archive).collect(), vectors) >= 0.95
