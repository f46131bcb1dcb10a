import math

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from maltlake.llm import block_max, hnsw
from tests.llm.support import EMBEDDING_SCHEMA, with_conflicting_columns
from tests.support import table

INTEGER_VECTOR_SCHEMA = "vec_id long, embedding array<long>"

EDGE_CASE_VECTORS = [
    (0, [1.0, 0.0]),
    (1, None),
    (2, [1.0, None]),
    (3, [1.0, math.nan]),
    (4, [-math.inf, 0.0]),
    (5, [0.0, -0.0]),
    (6, []),
    (7, [1.0, 0.0, 0.0]),
    (None, [1.0, 0.0]),
    (8, [1.0, 2.0]),
    (8, [1.0, 2.0]),
    (9, [1.0, -2.0]),
]


def brute_force_top_k(costs, query_id, k):
    return [
        candidate_id
        for candidate_id in np.argsort(costs, kind="stable").tolist()
        if candidate_id != query_id
    ][:k]


def test_hnsw_has_high_recall_with_clusters_noise_and_duplicates(spark):
    rng = np.random.default_rng(1)
    clustered = (
        rng.normal(size=(8, 48)).repeat(250, axis=0) + rng.normal(size=(2000, 48)) / 50
    )
    points = rng.permutation(
        np.vstack([clustered, rng.normal(size=(4000, 48)), np.ones((3000, 48))])
    ).astype("f4")
    vectors = table(spark, EMBEDDING_SCHEMA, enumerate(points.tolist()))
    index = hnsw.build_index(vectors, shard_rows=3000)
    results = hnsw.search_nearest_neighbours(
        index, vectors.filter(F.col("vec_id") % 30 == 0), block_rows=200
    ).collect()

    true_positives = 0
    for query_id in range(0, len(points), 30):
        distances = np.linalg.norm(points.astype(float) - points[query_id], axis=1)
        _, ranks, ids, scores = zip(
            *sorted(row for row in results if row["query_id"] == query_id), strict=True
        )
        assert ranks == tuple(range(1, 11))
        assert scores == pytest.approx(distances[list(ids)], rel=1e-12)
        true_positives += len(
            set(ids) & set(brute_force_top_k(distances, query_id, 10))
        )
    assert true_positives >= 0.98 * len(results)


def test_hnsw_stores_progressively_sparser_layers_in_flat_neighbour_arrays(spark):
    points = np.random.default_rng(2).normal(size=(600, 8))
    nodes = sorted(
        hnsw.build_index(
            table(spark, EMBEDDING_SCHEMA, enumerate(points.tolist())), links=4
        ).collect()
    )
    levels = [len(node["neighbours"]) // 4 - 2 for node in nodes]
    assert (
        levels == sorted(levels, reverse=True)
        and levels[0] >= 2
        and levels.count(0) > 400
    )
    for node in nodes:
        for slot, neighbour in enumerate(node["neighbours"]):
            assert neighbour == -1 or (
                neighbour != node["node"] and levels[neighbour] >= slot // 4 - 1
            )


def test_hnsw_search_excludes_invalid_vectors(spark):
    vectors = with_conflicting_columns(
        table(spark, EMBEDDING_SCHEMA, EDGE_CASE_VECTORS), "id", "shard", "score"
    )
    results = hnsw.search_nearest_neighbours(hnsw.build_index(vectors), vectors)
    expected = [
        (0, 1, 8, 2),
        (0, 2, 9, 2),
        (8, 1, 0, 2),
        (8, 2, 9, 4),
        (9, 1, 0, 2),
        (9, 2, 8, 4),
    ]
    assert sorted(results.collect()) == expected


def test_top_inner_products_match_brute_force_with_ties_and_duplicates(spark):
    rng = np.random.default_rng(3)
    duplicates = np.full((500, 5), 2)
    zeros = np.zeros((9, 5), int)
    weights = rng.permutation(
        np.vstack([rng.integers(-3, 4, (1000, 5)), duplicates, zeros])
    )
    vectors = table(spark, INTEGER_VECTOR_SCHEMA, enumerate(weights.tolist()))
    results = block_max.search_top_inner_products(
        block_max.build_index(vectors, shard_rows=400), vectors, block_rows=800
    )
    inner_products = weights @ weights.T
    assert sorted(results.collect()) == [
        (query_id, rank, neighbour_id, scores[neighbour_id])
        for query_id, scores in enumerate(inner_products)
        for rank, neighbour_id in enumerate(brute_force_top_k(-scores, query_id, 5), 1)
    ]


def test_block_max_prunes_blocks_that_cannot_reach_top_k():
    rng = np.random.default_rng(4)
    centroids = rng.integers(-100, 100, (20, 32))
    weights = rng.permutation(centroids.repeat(200, axis=0)) + rng.integers(
        -3, 4, (4000, 32)
    )
    index = block_max.BlockIndex(
        block_max.build_blocks(
            pa.table({"id": range(4000), "vector": list(weights)}), 8
        )
    )
    ids, _ = index.top(7, weights[7], 5)
    assert ids.tolist() == brute_force_top_k(-weights @ weights[7], 7, 5)
    assert index.blocks_scored < 500 / 5
    with pytest.raises(OverflowError):
        index.top(7, weights[7] << 54, 5)


def test_inner_product_search_includes_zero_vectors_and_excludes_invalid_vectors(spark):
    vectors = with_conflicting_columns(
        table(spark, EMBEDDING_SCHEMA, EDGE_CASE_VECTORS), "id", "shard", "score"
    )
    vectors = vectors.withColumn("embedding", block_max.quantize("embedding", 2))
    results = block_max.search_top_inner_products(
        block_max.build_index(vectors), vectors.filter(F.col("vec_id") < 8)
    )
    expected = [
        (0, 1, 8, 4),
        (0, 2, 9, 4),
        (0, 3, 5, 0),
        (5, 1, 0, 0),
        (5, 2, 8, 0),
        (5, 3, 9, 0),
    ]
    assert sorted(results.collect()) == expected
