"""Block-partitioned vector search for indexes that are built and queried within a single task.

Vectors are hash-partitioned into shards of bounded size, and queries into blocks. Each (shard, block) pair is searched
in one task that returns the top matches per query, and the results are merged. Neither side is collected or broadcast.
"""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, lit, pmod, row_number, xxhash64

from railclock.llm.arrays import find_in_sorted, list_lengths, concat_ranges, runs
from railclock.sources.scratch import materialize

# Parallel arrays of query indices, row indices and scores.
Pairs = tuple[np.ndarray, np.ndarray, np.ndarray]
# Indexes a shard's vectors. The returned search function takes queries and each query's own row index (-1 if absent).
Indexer = Callable[[np.ndarray], Callable[[np.ndarray, np.ndarray], Pairs]]

SHARD_COMPONENTS = 1 << 20
_BATCH_QUERIES = 128
_BATCH_COMPONENTS = 1 << 15


def filter_finite_vectors(df: DataFrame) -> DataFrame:
    """Select ``vec_id`` and ``embedding`` (as doubles) where neither is null and all components are finite."""
    vectors = df.selectExpr(
        "bigint(vec_id) AS vec_id", "CAST(embedding AS array<double>) AS embedding"
    )
    return vectors.filter(
        "vec_id IS NOT NULL AND forall(embedding, x -> abs(x) < double('inf'))"
    )


def inner_products(
    queries: np.ndarray, query_idx: np.ndarray, vectors: np.ndarray, row_idx: np.ndarray
) -> np.ndarray:
    """Compute the inner product of each (query, row) pair. Equal vectors give bitwise identical results."""
    products = np.empty(len(query_idx), vectors.dtype)
    step = max(1, _BATCH_COMPONENTS // vectors.shape[1])
    for i in range(0, len(query_idx), step):
        left = queries.take(query_idx[i : i + step], axis=0)
        right = vectors.take(row_idx[i : i + step], axis=0)
        products[i : i + step] = np.einsum("ij,ij->i", left, right)
    return products


def select_top_k_pairs(
    query_idx: np.ndarray, row_idx: np.ndarray, scores: np.ndarray, k: int
) -> Pairs:
    """Return the top ``k`` pairs per query by descending score, breaking ties by lowest row index."""
    order = np.lexsort((row_idx, -scores, query_idx))
    starts, counts = runs(query_idx[order])
    top_k = order[concat_ranges(starts, np.minimum(counts, k))]
    return query_idx[top_k], row_idx[top_k], scores[top_k]


def _to_padded_matrix(table: pa.Table, dim: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted ids and a matrix of their vectors, zero-padded to ``dim`` columns."""
    table = table.sort_by("vec_id")
    embeddings = table["embedding"].combine_chunks()
    values = embeddings.flatten().to_numpy()
    matrix = np.zeros((len(table), dim), values.dtype)
    matrix[np.arange(dim) < list_lengths(embeddings)[:, None]] = values
    return table["vec_id"].to_numpy(), matrix


def search_in_blocks(
    vectors: DataFrame,
    queries: DataFrame,
    indexer: Indexer,
    k: int,
    shard_components: int,
) -> DataFrame:
    """Return ``query_id``, ``rank``, ``vec_id`` and ``score`` for each query's top ``k`` matches across all shards.

    Both inputs are deduplicated by ``vec_id``, keeping the lexicographically greatest embedding.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    vectors, queries = (
        materialize(
            df.groupBy("vec_id").agg(F.max("embedding").alias("embedding")), "vectors"
        )
        for df in (vectors, queries)
    )
    sizes = [
        df.selectExpr("count(*) AS n", "max(size(embedding)) AS width").first()
        for df in (vectors, queries)
    ]
    dim = max(size.width or 1 for size in sizes)
    n_shards, n_blocks = (
        size.n * max(dim, 64) // shard_components + 1 for size in sizes
    )
    score_type = vectors.schema["embedding"].dataType.elementType.simpleString()

    def bucket_and_replicate(
        df: DataFrame,
        bucket_col: str,
        n_buckets: int,
        replica_col: str,
        n_replicas: int,
    ) -> DataFrame:
        df = df.withColumn(bucket_col, pmod(xxhash64("vec_id"), lit(n_buckets)))
        return df.selectExpr(
            "*", f"explode(sequence(0L, {n_replicas - 1}L)) AS {replica_col}"
        )

    def search_tile(shard: pa.Table, block: pa.Table) -> pa.Table:
        (ids, matrix), (query_ids, query_matrix) = _to_padded_matrix(
            shard, dim
        ), _to_padded_matrix(block, dim)
        results = [(query_ids[:0], ids[:0], matrix[:0, 0])]
        if len(ids) and len(query_ids):
            search = indexer(matrix)
            for start in range(0, len(query_ids), _BATCH_QUERIES):
                batch_slice = slice(start, start + _BATCH_QUERIES)
                query_idx, row_idx, scores = search(
                    query_matrix[batch_slice],
                    find_in_sorted(ids, query_ids[batch_slice]),
                )
                results.append(
                    (query_ids[batch_slice][query_idx], ids[row_idx], scores)
                )
        return pa.table(
            [np.concatenate(column) for column in zip(*results)],
            names=["query_id", "vec_id", "score"],
        )

    shards = bucket_and_replicate(
        vectors, "shard", n_shards, "block", n_blocks
    ).groupBy("shard", "block")
    blocks = bucket_and_replicate(
        queries, "block", n_blocks, "shard", n_shards
    ).groupBy("shard", "block")
    candidates = shards.cogroup(blocks).applyInArrow(
        search_tile, f"query_id long, vec_id long, score {score_type}"
    )
    rank = row_number().over(
        Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
    )
    return candidates.select("query_id", rank.alias("rank"), "vec_id", "score").filter(
        col("rank") <= k
    )
