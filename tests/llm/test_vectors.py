"""Test the similarity join and nearest-neighbour search against brute-force references."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from cardlake.llm import queries, tiles
from cardlake.llm.projection_forest import ProjectionForest, nearest_neighbours
from cardlake.llm.subspace_join import near_duplicate_vectors
from cardlake.session import create_local_df
from tests.llm.corpus import components, load_table_as_dict

SCHEMA = "vec_id long, embedding array<double>"


def make_invalid_vectors(dimension: int) -> dict:
    padding = [1.0] * (dimension - 1)
    invalid_vectors = [
        None,
        [],
        [0.0] * dimension,
        [None, *padding],
        [float("nan"), *padding],
        [float("-inf"), *padding],
    ]
    return {-50 * i: vector for i, vector in enumerate(invalid_vectors, 1)}


def compute_cosine_matrix(vectors: dict) -> tuple[np.ndarray, np.ndarray]:
    matrix = np.array(list(vectors.values()), np.float64)
    matrix /= np.abs(matrix).max(axis=1, keepdims=True)
    matrix /= np.linalg.norm(matrix, axis=1, keepdims=True)
    return np.array(list(vectors)), matrix @ matrix.T


def brute_force_clusters(vectors: dict) -> dict:
    ids, scores = compute_cosine_matrix(vectors)
    adjacency = (scores >= 0.95) & ~np.eye(len(ids), dtype=bool)
    roots = components(ids.tolist(), ids[np.argwhere(adjacency)].tolist())
    return {
        vec_id: (degree, roots[vec_id], roots[vec_id] == vec_id)
        for vec_id, degree in zip(ids.tolist(), adjacency.sum(axis=1), strict=True)
    }


def generate_clustered_vectors(dimension: int) -> dict:
    """Generate random vectors, clusters near the similarity threshold, a chain, and duplicates at extreme scales."""
    rng = np.random.default_rng(dimension)
    vectors = list(rng.normal(size=(300, dimension)))
    vectors += [vectors[i % 3] + rng.normal(0, 0.24, dimension) for i in range(200)]
    for _ in range(30):
        vectors.append(vectors[-1] + rng.normal(0, 0.25, dimension))
    vectors += [vectors[5]] * 40 + [
        vectors[5] * 1e200,
        vectors[6] * 1e-200,
        -vectors[7],
    ]
    return dict(
        zip(
            rng.permutation(len(vectors)).tolist(),
            (vector.tolist() for vector in vectors),
            strict=True,
        )
    )


@pytest.mark.parametrize(("dimension", "tile_vectors"), [(64, 10_000), (13, 60)])
def test_similarity_join_finds_all_matching_pairs(
    spark, no_broadcast, dimension, tile_vectors
):
    vectors = generate_clustered_vectors(dimension)
    embeddings_df = create_local_df(
        spark, list((vectors | make_invalid_vectors(dimension)).items()), SCHEMA
    )
    result_df = near_duplicate_vectors(
        embeddings_df,
        block_size=4 if dimension < 20 else 8,
        tile_numbers=tile_vectors * dimension,
    )
    expected = brute_force_clusters(vectors) | {
        vec_id: (0, vec_id, True) for vec_id in make_invalid_vectors(dimension)
    }
    assert {row[0]: row[1:] for row in result_df.collect()} == expected


def compute_recall_at_k(rows, vectors: dict, k: int = 5) -> float:
    ids, scores = compute_cosine_matrix(vectors)
    index_by_id = {vec_id: i for i, vec_id in enumerate(ids.tolist())}
    hits = 0
    for row in rows:
        query_scores = scores[index_by_id[row.query_id]]
        assert row.vec_id != row.query_id and row.score == pytest.approx(
            query_scores[index_by_id[row.vec_id]], abs=1e-12
        )
        hits += row.score >= np.sort(query_scores)[-k - 1] - 1e-12
    assert [
        row.rank
        for row in sorted(rows, key=lambda row: (row.query_id, -row.score, row.vec_id))
    ] == [1, 2, 3, 4, 5] * (ids % 50 == 0).sum()
    return hits / len(rows)


def test_recall_on_queries_not_used_for_calibration(spark):
    vectors = dict(
        enumerate(np.random.default_rng(0).normal(size=(10_000, 32)).tolist())
    )
    vectors |= dict.fromkeys(range(4001, 6000), vectors[0])
    embeddings_df = create_local_df(
        spark, list((vectors | make_invalid_vectors(32)).items()), SCHEMA
    )
    queries_df = embeddings_df.where(F.col("vec_id") % 50 == 0)
    rows = nearest_neighbours(
        queries_df, embeddings_df, leaf_size=64, sample_size=500, trial_queries=50
    ).collect()
    assert compute_recall_at_k(rows, vectors) >= 0.9
    assert sorted(row.vec_id for row in rows if row.query_id == 5000) == [
        0,
        4001,
        4002,
        4003,
        4004,
    ]


def test_forest_traversal_starts_at_query_leaf_and_visits_each_leaf_once():
    vectors = np.random.default_rng(0).normal(size=(100, 8))
    forest = ProjectionForest.fit(vectors[1:], trees=3, depth=5, seed=0)
    visited = list(forest.visit(vectors[0]))
    assert visited[0] in forest.leaves(vectors[:1])[0] and sorted(visited) == list(
        range(3 * 32, 3 * 64)
    )


def test_mixed_dimension_vectors_are_joined_and_searched_in_batches(spark, monkeypatch):
    monkeypatch.setattr(tiles, "FEWEST_BYTES_PER_TURN", 1)
    rows = [
        (1, [1.0, 2.0]),
        (2, [1.0, 2.01]),
        (3, [1.0, 0.0, 0.0]),
        (4, [0.0, 1.0, 0.0]),
        (5, [0.0, 2.0, 0.1]),
    ]
    embeddings_df = create_local_df(spark, rows, SCHEMA)
    cluster_rows = near_duplicate_vectors(embeddings_df, block_size=1).collect()
    assert sorted(row[:3] for row in cluster_rows) == [
        (1, 1, 1),
        (2, 1, 1),
        (3, 0, 3),
        (4, 1, 4),
        (5, 1, 4),
    ]
    neighbour_rows = nearest_neighbours(
        embeddings_df, embeddings_df, k=1, trees=2
    ).collect()
    assert {row.query_id: row.vec_id for row in neighbour_rows} == {
        1: 2,
        2: 1,
        3: 4,
        4: 5,
        5: 4,
    }


def test_handles_invalid_ids_column_collisions_and_small_inputs(spark):
    rows = [
        (1, [1.0, 0.0], 0),
        (1, [1.0, 0.0], 0),
        (1, None, 0),
        (2, [2.0, 0.0], 0),
        (3, [0.0, 1.0], 0),
        (None, [1.0, 0.0], 0),
    ]
    embeddings_df = create_local_df(spark, rows, f"{SCHEMA}, bucket int")
    assert sorted(near_duplicate_vectors(embeddings_df).collect()) == [
        (1, 1, 1, True),
        (2, 1, 1, False),
        (3, 0, 3, True),
    ]
    neighbour_rows = nearest_neighbours(
        embeddings_df.where("vec_id = 3"), embeddings_df
    ).collect()
    assert sorted(neighbour_rows) == [(3, 1, 1, 0.0), (3, 2, 2, 0.0)]
    for small_input in ([], [(1, None)], [(1, [1.0])]):
        small_df = create_local_df(spark, small_input, SCHEMA)
        assert near_duplicate_vectors(small_df).collect() == [(1, 0, 1, True)] * len(
            small_input
        )
        assert nearest_neighbours(small_df, small_df).collect() == []


def test_queries_against_brute_force_on_supplied_embeddings(spark, data_root):
    data_dir = str(data_root / "sf0.1")
    vectors = load_table_as_dict(data_dir, "embeddings", "vec_id", "embedding")
    cluster_rows = queries.near_duplicate_embeddings(spark, data_dir).collect()
    assert {row[0]: row[1:] for row in cluster_rows} == brute_force_clusters(vectors)
    assert (
        compute_recall_at_k(
            queries.embedding_neighbours(spark, data_dir).collect(), vectors
        )
        >= 0.9
    )
