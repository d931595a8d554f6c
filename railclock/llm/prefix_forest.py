"""Approximate nearest neighbours by cosine similarity, using an LSH forest (Bawa et al., "LSH Forest", 2005).

Each tree is a sorted array with one long random-hyperplane hash per row, so the rows that share a prefix with a
query form a contiguous range. A query descends to its longest prefix match in every tree, then ascends all trees
synchronously, collecting candidates from progressively shorter prefixes. It stops once a row as close as its k-th
best would have been found with the target probability. Queries therefore scan few rows in dense clusters, and many
when no row is clearly closer than the rest.
"""

import numpy as np
from pyspark.sql import DataFrame

from railclock.llm.arrays import concat_ranges, slice_by_size
from railclock.llm.vectors import (
    SHARD_COMPONENTS,
    Pairs,
    select_top_k_pairs,
    filter_finite_vectors,
    inner_products,
    search_in_blocks,
)

_HASH_BITS = 48
_BATCH_ROWS = 1 << 20


def _rescale_vectors(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return rescaled vectors and their norms. Scaling by powers of two keeps cosines exact and avoids overflow."""
    vectors = np.ldexp(
        vectors, -np.frexp(np.abs(vectors).max(axis=1, keepdims=True))[1]
    )
    return vectors, np.sqrt(np.einsum("ij,ij->i", vectors, vectors))


class PrefixForest:
    """LSH forest over one shard of vectors. All trees share one array, keyed by tree index (high bits) and hash."""

    def __init__(self, vectors: np.ndarray, n_trees: int, seed: int):
        self.vectors, self._lengths = _rescale_vectors(vectors)
        self.rows_compared = 0
        self._planes = np.random.default_rng(seed).standard_normal(
            (n_trees, vectors.shape[1], _HASH_BITS), np.float32
        )
        keys = self._keys_of(self.vectors)
        rows = np.argsort(keys, axis=1)
        self._keys = np.take_along_axis(keys, rows, axis=1).ravel()
        self._rows = rows.astype(np.int32).ravel()

    def _keys_of(self, vectors: np.ndarray) -> np.ndarray:
        hashes = np.zeros((len(self._planes), len(vectors), 8), np.uint8)
        vectors = vectors.astype(np.float32)
        for tree_hashes, planes in zip(hashes, self._planes):
            tree_hashes[:, : _HASH_BITS // 8] = np.packbits(
                vectors @ planes > 0, axis=1
            )
        return (
            hashes.view("<i8")[:, :, 0] | np.arange(len(hashes))[:, None] << _HASH_BITS
        )

    def _next_match(
        self, keys: np.ndarray, low: np.ndarray, high: np.ndarray
    ) -> np.ndarray:
        """Return each key's longest common prefix length with a row just outside its range; negative if none."""
        prev_key = self._keys.take(low - 1, mode="clip")
        next_key = self._keys.take(high, mode="clip")
        sentinel = 1 << _HASH_BITS
        diffs = np.where(low > 0, keys ^ prev_key, sentinel), np.where(
            high < len(self._keys), keys ^ next_key, sentinel
        )
        return _HASH_BITS - np.frexp(np.minimum(*diffs))[1].astype(np.int64)

    def search(
        self, queries: np.ndarray, self_rows: np.ndarray, k: int, recall: float
    ) -> Pairs:
        """Return the approximate ``k`` nearest rows for each query, excluding self-matches."""
        queries, norms = _rescale_vectors(queries)
        keys = self._keys_of(queries).T
        low = np.searchsorted(self._keys, keys)
        high = low.copy()
        prefix_lengths = self._next_match(keys, low, high)
        seen = np.arange(len(self.vectors)) == self_rows[:, None]
        top_k, kth_score = (
            np.empty(0, np.int64),
            np.empty(0, np.int64),
            np.empty(0),
        ), np.full(len(queries), -np.inf)
        while True:
            depths = prefix_lengths.max(axis=1)
            bit_collision_prob = 1 - np.arccos(np.clip(kth_score, -1, 1)) / np.pi
            miss_prob = (1 - bit_collision_prob ** np.maximum(depths + 1, 0)) ** len(
                self._planes
            )
            active = (depths >= 0) & (miss_prob > 1 - recall)
            if not active.any():
                return top_k

            idx = query, _ = np.nonzero(
                active[:, None] & (prefix_lengths == depths[:, None])
            )
            mask = (1 << _HASH_BITS - depths[query]) - 1
            bounds = np.searchsorted(self._keys, keys[idx] & ~mask), np.searchsorted(
                self._keys, keys[idx] | mask, "right"
            )
            candidates = self._rows_between(
                len(queries), query, (bounds[0], low[idx]), (high[idx], bounds[1])
            )
            low[idx], high[idx] = bounds
            prefix_lengths[idx] = self._next_match(keys[idx], *bounds)

            query, row = np.divmod(np.flatnonzero(candidates > seen), len(self.vectors))
            seen |= candidates
            self.rows_compared += len(row)
            score = inner_products(queries, query, self.vectors, row) / (
                norms[query] * self._lengths[row]
            )
            keep = score >= kth_score[query]
            top_k = select_top_k_pairs(
                *(
                    np.concatenate((old, new[keep]))
                    for old, new in zip(top_k, (query, row, score))
                ),
                k
            )
            counts = np.bincount(top_k[0], minlength=len(queries))
            kth_score[counts == k] = top_k[2][np.cumsum(counts)[counts == k] - 1]

    def _rows_between(
        self, n_queries: int, query: np.ndarray, *ranges: tuple[np.ndarray, np.ndarray]
    ) -> np.ndarray:
        mask = np.zeros((n_queries, len(self.vectors)), bool)
        for starts, ends in ranges:
            counts = ends - starts
            for chunk in slice_by_size(counts, _BATCH_ROWS):
                mask[
                    np.repeat(query[chunk], counts[chunk]),
                    self._rows[concat_ranges(starts[chunk], counts[chunk])],
                ] = True
        return mask


def nearest_neighbours(
    vectors: DataFrame,
    queries: DataFrame,
    k: int = 5,
    recall: float = 0.95,
    n_trees: int = 128,
    seed: int = 0,
    shard_components: int = SHARD_COMPONENTS,
) -> DataFrame:
    """Find each query's ``k`` nearest rows by cosine similarity, with ``recall`` as the approximate target recall.

    Both DataFrames need ``vec_id`` and ``embedding``, and every row is indexed. Returns ``query_id``, a 1-based
    ``rank``, ``vec_id`` and the exact cosine similarity as ``score``. Ties go to the smaller id and self-matches are
    excluded. A query has fewer than ``k`` results only if it runs out of candidates.

    Rows with a null id, a null, zero or empty vector, or a null or non-finite component are skipped. Shorter vectors
    are zero-padded. Rows with the same id are deduplicated by keeping the greatest vector. Other columns are
    ignored.
    """
    if not 0 < recall < 1:
        raise ValueError("recall must lie between 0 and 1")

    def build_index(matrix: np.ndarray):
        forest = PrefixForest(matrix, n_trees, seed)
        return lambda query_batch, self_rows: forest.search(
            query_batch, self_rows, k, recall
        )

    vectors, queries = (
        filter_finite_vectors(df).filter("exists(embedding, x -> x != 0)")
        for df in (vectors, queries)
    )
    return search_in_blocks(vectors, queries, build_index, k, shard_components)
