"""Test inner product and cosine similarity search against brute-force pairwise scores."""

import math

import numpy as np
import pyarrow.parquet as pq
import pytest

from railclock.llm.impact_search import ImpactIndex, top_inner_products
from railclock.llm.prefix_forest import PrefixForest, nearest_neighbours
from railclock.llm.queries import cosine_neighbours
from tests.llm.corpora import documents

SCHEMA = "vec_id long, embedding array<double>"
INVALID_VECTORS = [
    (5000, None),
    (5010, [1.0, None]),
    (5020, [math.nan]),
    (5030, [-math.inf, 1.0]),
    (None, [9.0] * 8),
]


def table(spark, matrix, *extra_rows):
    return documents(spark, [*enumerate(matrix.tolist()), *extra_rows], SCHEMA)


def brute_force_top_k(scores, query_ids, k=5):
    def get_top_k(query_id):
        return sorted(
            (-score, row)
            for row, score in enumerate(scores[query_id])
            if row != query_id
        )[:k]

    return [
        (query_id, rank, row, -score)
        for query_id in query_ids
        for rank, (score, row) in enumerate(get_top_k(query_id), start=1)
    ]


def cosine_similarity_matrix(matrix):
    unit_vectors = matrix / np.linalg.norm(matrix, axis=1, keepdims=True)
    return unit_vectors @ unit_vectors.T


def recall(actual, scores):
    expected = brute_force_top_k(scores, sorted({row.query_id for row in actual}))
    assert len(actual) == len(expected)
    assert [row.score for row in actual] == pytest.approx(
        [scores[row.query_id, row.vec_id] for row in actual], abs=1e-12
    )
    return len(
        {(row[0], row[2]) for row in actual} & {(row[0], row[2]) for row in expected}
    ) / len(expected)


@pytest.mark.parametrize("shard_components", [1 << 20, 3000])
def test_top_inner_products_are_exact_with_ties_duplicates_and_invalid_rows(
    spark, shard_components
):
    rng = np.random.default_rng(1)
    matrix = np.concatenate(
        (
            rng.normal(size=(400, 8)),
            rng.integers(-1, 2, (200, 8)),
            np.full((300, 8), 1.5),
        )
    )
    matrix[10], matrix[20] = 0, matrix[20] * 1e5
    vectors = table(
        spark, matrix, *INVALID_VECTORS, (5040, [1e30]), (30, matrix[30].tolist())
    )
    result = top_inner_products(
        vectors, vectors.filter("vec_id % 10 = 0"), shard_components=shard_components
    )
    quantized = np.floor(256 * matrix).astype(np.int64)
    assert sorted(map(tuple, result.collect())) == brute_force_top_k(
        quantized @ quantized.T, range(0, 900, 10)
    )


@pytest.mark.parametrize(("density", "most_read"), [(1, 0.95), (0.1, 0.7)])
def test_impact_index_terminates_early_with_exact_results(density, most_read):
    rng = np.random.default_rng(2)
    quantized = (
        rng.standard_t(3, (5000, 64)) * 30 * (rng.random((5000, 64)) < density)
    ).astype(np.int64)
    index = ImpactIndex(quantized)
    query_ids = np.arange(100)
    _, neighbour_ids, _ = index.search(quantized[query_ids], query_ids, 5)
    assert neighbour_ids.tolist() == [
        row
        for _, _, row, _ in brute_force_top_k(
            quantized[query_ids] @ quantized.T, query_ids
        )
    ]
    assert index.postings_read < most_read * len(query_ids) * np.count_nonzero(
        quantized
    )


def test_prefix_forest_meets_recall_target_on_sample_embeddings(spark, data_root):
    embeddings = pq.read_table(data_root / "sf0.1/embeddings.parquet").sort_by(
        "vec_id"
    )["embedding"]
    result = cosine_neighbours(spark, str(data_root / "sf0.1")).collect()
    assert len(result) == 5 * len(embeddings) // 50
    assert (
        recall(result, cosine_similarity_matrix(np.array(embeddings.to_pylist())))
        >= 0.9
    )


def test_prefix_forest_meets_recall_target_across_shards(spark):
    matrix = np.random.default_rng(3).normal(size=(3000, 24))
    vectors = table(spark, matrix, *INVALID_VECTORS, (5040, [0.0, -0.0]), (5050, []))
    result = nearest_neighbours(
        vectors, vectors.filter("vec_id % 5 = 0"), shard_components=30_000
    ).collect()
    assert recall(result, cosine_similarity_matrix(matrix)) >= 0.95


def test_prefix_forest_compares_few_candidates_on_clustered_data():
    rng = np.random.default_rng(4)
    matrix = (
        np.tile(rng.normal(size=(200, 32)), (25, 1)) + rng.normal(size=(5000, 32)) * 0.2
    )
    forest = PrefixForest(matrix, n_trees=32, seed=0)
    query_ids = np.arange(100)
    _, neighbour_ids, _ = forest.search(matrix[query_ids], query_ids, 5, 0.95)
    assert (
        np.mean(
            neighbour_ids
            == [
                row
                for _, _, row, _ in brute_force_top_k(
                    cosine_similarity_matrix(matrix), query_ids
                )
            ]
        )
        >= 0.9
    )
    assert forest.rows_compared < 0.01 * len(query_ids) * len(matrix)


@pytest.mark.parametrize("search", [top_inner_products, nearest_neighbours])
def test_handles_ties_few_candidates_short_vectors_and_empty_input(spark, search):
    def get_neighbour_ids(rows):
        vectors = documents(spark, rows, SCHEMA)
        return [
            row.vec_id
            for row in search(vectors, vectors.filter("vec_id = 0"))
            .orderBy("rank")
            .collect()
        ]

    assert get_neighbour_ids([(n, [0.1, 0.7, 0.3]) for n in range(400, -1, -1)]) == [
        1,
        2,
        3,
        4,
        5,
    ]
    assert get_neighbour_ids(
        [
            (0, [1.0, 0.0]),
            (1, [-1.0]),
            (2, [-5.0]),
            (2, [1.0, 1.0, 1.0]),
            *INVALID_VECTORS,
        ]
    ) == [2, 1]
    assert get_neighbour_ids([(0, [1.0])]) == get_neighbour_ids([]) == []


def test_cosine_similarity_is_numerically_stable_at_extreme_magnitudes(spark):
    vectors = documents(spark, [(0, [3e200, 4e200]), (1, [4e-200, 3e-200])], SCHEMA)
    assert [
        row.score for row in nearest_neighbours(vectors, vectors).collect()
    ] == pytest.approx([0.96, 0.96])
