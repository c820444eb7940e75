"""Exact top-k search by inner product, with vector-approximation files.

Based on Weber, Schek and Blott, "A Quantitative Analysis and Performance Study for
Similarity-Search Methods in High-Dimensional Spaces" (1998). Each component is quantised to a cell.
The cells give lower and upper bounds on a vector's score, and exact vectors are read in descending
order of upper bound until no remaining candidate can reach the k-th score. Distance is the negated
score here, so this is equivalent to ascending order of the lower bound on distance.

Vectors and queries are both hash-partitioned into blocks of bounded size, and each task searches
one pair of blocks. Nothing is broadcast, and a task emits k rows per query.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallymart.llm.arrays import concat_ranges

_CELLS_PER_DIMENSION = 64
_BOUNDS_PER_BATCH = 1 << 20
_INITIAL_READ_SIZE = 16
# Below this squared norm, no inner product of two vectors can overflow a signed 64-bit integer.
_MAX_SQUARED_NORM = 2.0**62


class ApproximationFile:
    """A VA-file index over a block of integer vectors, with equal-frequency cells per dimension."""

    def __init__(self, vectors: np.ndarray):
        self._vectors = vectors
        quantile_indices = np.linspace(
            0, len(vectors) - 1, _CELLS_PER_DIMENSION + 1
        ).astype(np.int64)
        self._marks = np.sort(vectors, axis=0)[quantile_indices]
        self._cells = np.empty(vectors.shape, np.uint8)
        for axis, boundaries in enumerate(self._marks.T):
            self._cells[:, axis] = np.searchsorted(
                boundaries[1:-1], vectors[:, axis], "right"
            )

    def bounds(self, queries: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield each query's lower and upper score bounds for all vectors, using only the cells."""
        axes = np.arange(self._cells.shape[1])
        low, high = (
            self._marks.astype(float)[self._cells + offset, axes] for offset in (0, 1)
        )
        centres = (low + high) / 2
        # The margin covers floating-point rounding error in the sums below.
        radii = (high - low) / 2 + 1e-9 * (np.abs(low) + np.abs(high))
        batch_size = max(_BOUNDS_PER_BATCH // len(centres), 1)
        for start in range(0, len(queries), batch_size):
            batch = queries[start : start + batch_size].astype(float)
            estimates = batch @ centres.T
            max_errors = np.abs(batch) @ radii.T
            yield from zip(estimates - max_errors, estimates + max_errors)

    def best(
        self,
        query: np.ndarray,
        lower_bounds: np.ndarray,
        upper_bounds: np.ndarray,
        k: int,
    ) -> tuple[np.ndarray, np.ndarray, int]:
        """Return the top `k` indices (lowest first in ties), their scores and the read count."""
        k = min(k, len(lower_bounds))
        candidates = np.flatnonzero(upper_bounds >= np.partition(lower_bounds, -k)[-k])
        candidates = candidates[np.argsort(-upper_bounds[candidates], kind="stable")]
        indices = candidates[:0]
        scores = np.empty(0, np.int64)
        num_read = 0
        while num_read < len(candidates) and (
            len(indices) < k or upper_bounds[candidates[num_read]] >= scores[-1]
        ):
            batch = candidates[num_read : max(2 * num_read, _INITIAL_READ_SIZE)]
            indices = np.append(indices, batch)
            scores = np.append(scores, self._vectors[batch] @ query)
            top_positions = np.lexsort((indices, -scores))[:k]
            indices = indices[top_positions]
            scores = scores[top_positions]
            num_read = num_read + len(batch)
        return indices, scores, num_read


def _to_matrix(vectors: pa.ChunkedArray, width: int | None = None) -> np.ndarray:
    lists = vectors.combine_chunks()
    sizes = lists.value_lengths().to_numpy()
    matrix = np.zeros((len(lists), max(sizes.max(), width or 0)), np.int64)
    matrix[np.repeat(np.arange(len(lists)), sizes), concat_ranges(0, sizes)] = (
        lists.flatten().to_numpy()
    )
    return matrix[:, :width]


def _search_block(block: pa.Table, queries: pa.Table, k: int) -> pa.Table:
    block = block.sort_by("id")
    query_indices, match_indices, scores = ([np.empty(0, np.int64)] for _ in range(3))
    if len(block) and len(queries):
        vectors = _to_matrix(block["vector"])
        va_file = ApproximationFile(vectors)
        query_vectors = _to_matrix(queries["vector"], vectors.shape[1])
        for query_index, (lower_bounds, upper_bounds) in enumerate(
            va_file.bounds(query_vectors)
        ):
            top_indices, top_scores, _ = va_file.best(
                query_vectors[query_index], lower_bounds, upper_bounds, k
            )
            query_indices.append(np.full(len(top_indices), query_index))
            match_indices.append(top_indices)
            scores.append(top_scores)
    return pa.table(
        {
            "query_id": queries["id"].take(np.concatenate(query_indices)),
            "id": block["id"].take(np.concatenate(match_indices)),
            "score": np.concatenate(scores),
        }
    )


def _quantise_vectors(
    df: DataFrame, id_column: str, vector_column: str, scale: float
) -> DataFrame:
    scaled = F.transform(vector_column, lambda x: x.cast("double") * scale)
    # A null, infinite or NaN component propagates to the sum, so its row fails the norm check.
    squared_norm = F.aggregate(scaled, F.lit(0.0), lambda acc, x: acc + x * x)
    valid_df = df.where(F.isnotnull(id_column) & (squared_norm < _MAX_SQUARED_NORM))
    vector = F.transform(scaled, lambda x: F.floor(x))
    return valid_df.groupBy(F.col(id_column).alias("id")).agg(
        F.min(vector).alias("vector")
    )


def top_k(
    vectors: DataFrame,
    queries: DataFrame,
    k: int,
    *,
    scale: float = 256,
    exclude_own: bool = True,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
    block_components: int = 1 << 19,
) -> DataFrame:
    """Return each query's `k` highest inner products as query_id, rank (from 1), the id and score.

    Each component x is quantised to the integer floor(scale * x), so scores are exact. Ties go to
    the smaller id. With `exclude_own`, a query does not match the vector with the same id. A block
    holds about `block_components` numbers; this setting does not affect the results.

    Rows are dropped if their id or vector is null, a component is null or not finite, or the norm
    is so large that a score could overflow. Shorter vectors are zero-padded. Rows are deduplicated
    by id, keeping the lexicographically smallest vector. If there are fewer than `k` candidates all
    are returned, so an empty table gives no rows. Other columns are ignored.
    """
    if k < 1:
        raise ValueError("k must be at least 1")

    def count_blocks(df: DataFrame) -> Column:
        num_components = df.agg(F.sum(F.array_size(vector_column) + 2)).first()[0] or 1
        return F.lit(math.ceil(num_components / block_components)).cast("long")

    def hash_to_block(num_blocks: Column) -> Column:
        return F.pmod(F.xxhash64("id"), num_blocks)

    def explode_blocks(num_blocks: Column) -> Column:
        return F.explode(F.sequence(F.lit(0), num_blocks - 1))

    def group_by_block_pair(df: DataFrame, vector_block: Column, query_block: Column):
        df = _quantise_vectors(df, id_column, vector_column, scale)
        with_blocks = df.select(
            "*", vector_block.alias("down"), query_block.alias("across")
        )
        return with_blocks.groupBy("down", "across")

    num_vector_blocks = count_blocks(vectors)
    num_query_blocks = count_blocks(queries)
    query_type, id_type = (df.schema[id_column].dataType for df in (queries, vectors))
    candidates = (
        group_by_block_pair(
            vectors, hash_to_block(num_vector_blocks), explode_blocks(num_query_blocks)
        )
        .cogroup(
            group_by_block_pair(
                queries,
                explode_blocks(num_vector_blocks),
                hash_to_block(num_query_blocks),
            )
        )
        .applyInArrow(
            lambda vector_block, query_block: _search_block(
                vector_block, query_block, k + exclude_own
            ),
            f"query_id {query_type.simpleString()}, id {id_type.simpleString()}, score long",
        )
    )
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy(F.desc("score"), "id")
    )
    return (
        (candidates.where("id != query_id") if exclude_own else candidates)
        .select("query_id", rank.alias("rank"), F.col("id").alias(id_column), "score")
        .where(F.col("rank") <= k)
    )
