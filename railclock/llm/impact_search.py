"""Exact top-k inner product search using an impact-ordered index with score-at-a-time traversal.

Every non-zero component is a posting for its dimension. Its magnitude is quantized to an impact, and postings with
the same dimension, sign and impact form a segment. A search adds segments to one accumulator per row in descending
impact order. By Cauchy-Schwarz, a row's true score differs from its accumulator by at most the query norm times the
norm of the row's residual, the part not covered by the postings read so far. A query terminates early once this
bound prunes all but a few top-k candidates, which are then rescored exactly.
"""

import numpy as np
from pyspark.sql import DataFrame

from railclock.llm.arrays import runs
from railclock.llm.vectors import (
    SHARD_COMPONENTS,
    Pairs,
    select_top_k_pairs,
    filter_finite_vectors,
    inner_products,
    search_in_blocks,
)

_IMPACT_BITS = 3
# Rescoring this many candidates per requested result is cheaper than reading more postings.
_RESCORED_PER_RESULT = 50
# Pruning scans all accumulators, so skip it while the residual norms exceed this fraction of the total row norms.
_EXACT_PRUNING_THRESHOLD = 0.2


class ImpactIndex:
    """An impact-ordered inverted index over one shard of integer vectors."""

    def __init__(self, vectors: np.ndarray):
        self.vectors = vectors
        self.postings_read = 0
        rows, dimensions = np.nonzero(vectors)
        values = vectors[rows, dimensions].astype(np.float64)
        step = np.ldexp(1.0, np.maximum(np.frexp(values)[1] - _IMPACT_BITS, 0))
        impacts = np.floor(np.abs(values) / step) * step + (step - 1) / 2
        order = np.lexsort((values < 0, dimensions, -impacts))
        rows, dimensions, values, impacts = (
            column[order] for column in (rows, dimensions, values, impacts)
        )
        weights = np.copysign(impacts, values)

        residual_sq_norms = np.bincount(rows, values**2, len(vectors))
        norms = np.sqrt(residual_sq_norms)
        # Allow for all float32 rounding error so that the bounds hold for the exact scores.
        rounding_margin = norms * (vectors.shape[1] + 8) * 2.0**-22
        self._levels = []
        for start, size in zip(*runs(impacts)):
            level = slice(start, start + size)
            segments = [
                (
                    dimensions[start + offset],
                    np.float32(weights[start + offset]),
                    rows[start + offset : start + offset + count],
                )
                for offset, count in zip(*runs(dimensions[level], weights[level]))
            ]
            sq_norm_reduction = (
                values[level] ** 2 - (values[level] - weights[level]) ** 2
            )
            residual_sq_norms = residual_sq_norms - np.bincount(
                rows[level], sq_norm_reduction, len(vectors)
            )
            error_bounds = (
                np.sqrt(np.maximum(residual_sq_norms, 0)) + rounding_margin
            ).astype(np.float32)
            should_prune = (
                error_bounds.sum() <= _EXACT_PRUNING_THRESHOLD * norms.sum()
                or start + size == len(rows)
            )
            self._levels.append((segments, error_bounds if should_prune else None))

    def search(self, queries: np.ndarray, self_rows: np.ndarray, k: int) -> Pairs:
        """Return the top ``k`` rows for each query, excluding self-matches."""
        is_eligible = np.arange(len(self.vectors))[:, None] != self_rows
        is_candidate = is_eligible.copy()
        scores = np.where(is_eligible, np.float32(0), np.float32(-np.inf))
        query_weights = queries.T.astype(np.float32, order="C")
        query_norms = np.linalg.norm(queries, axis=1).astype(np.float32)
        active_queries = np.arange(len(queries))
        for segments, error_bounds in self._levels:
            for dimension, weight, rows in segments:
                scores[rows] += weight * query_weights[dimension]
                self.postings_read += len(rows) * len(active_queries)
            if error_bounds is not None:
                is_candidate[:, active_queries] = mask = _top_k_candidate_mask(
                    scores, np.outer(error_bounds, query_norms[active_queries]), k
                )
                pending = np.flatnonzero(
                    np.count_nonzero(mask, axis=0) > k * _RESCORED_PER_RESULT
                )
                if not len(pending):
                    break
                active_queries = active_queries[pending]
                scores = scores.take(pending, 1)
                query_weights = query_weights.take(pending, 1)
        row_idx, query_idx = np.nonzero(is_candidate & is_eligible)
        return select_top_k_pairs(
            query_idx,
            row_idx,
            inner_products(queries, query_idx, self.vectors, row_idx),
            k,
        )


def _top_k_candidate_mask(
    scores: np.ndarray, margins: np.ndarray, k: int
) -> np.ndarray:
    """Flag rows whose score upper bound reaches the ``k``-th largest of the per-group maximum lower bounds."""
    if len(scores) <= k:
        return np.ones(scores.shape, bool)
    max_lower_bounds = [
        group.max(axis=0)
        for group in np.array_split(scores - margins, min(len(scores), 8 * k))
    ]
    return scores + margins >= np.sort(max_lower_bounds, axis=0)[-k]


def _quantize_embeddings(df: DataFrame, scale: float) -> DataFrame:
    finite_df = filter_finite_vectors(df)
    in_range_df = finite_df.filter(
        f"aggregate(embedding, 0D, (sum, x) -> sum + pow(abs(x * {scale}D) + 1, 2)) < pow(2, 62)"
    )
    return in_range_df.selectExpr(
        "vec_id", f"transform(embedding, x -> floor(x * {scale}D)) AS embedding"
    )


def top_inner_products(
    vectors: DataFrame,
    queries: DataFrame,
    k: int = 5,
    scale: float = 256,
    shard_components: int = SHARD_COMPONENTS,
) -> DataFrame:
    """Each query's ``k`` highest integer inner products, after turning every component x into ⌊scale · x⌋.

    Both tables have ``vec_id`` and ``embedding``. Returns ``query_id``, ``rank`` from 1, ``vec_id`` and ``score``:
    exactly, with ties to the smaller id, without the query's own id, and with fewer rows if there are no more.

    A row takes no part if its id or vector is null, a component is null or not finite, or its length on the grid is
    2³¹ or more, for then scores would not fit 64 bits. Short vectors end in zeros. Of rows with one id the greatest
    vector stands for all. Other columns are ignored.
    """

    def build_search_fn(matrix: np.ndarray):
        index = ImpactIndex(matrix)
        return lambda query_batch, self_rows: index.search(query_batch, self_rows, k)

    return search_in_blocks(
        _quantize_embeddings(vectors, scale),
        _quantize_embeddings(queries, scale),
        build_search_fn,
        k,
        shard_components,
    )
