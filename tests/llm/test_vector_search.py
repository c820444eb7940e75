"""Tests for exact top-k vector search against brute-force scoring of all pairs."""

from __future__ import annotations

import numpy as np

from tallymart.llm.queries import nearest_vectors
from tallymart.llm.vector_search import ApproximationFile, top_k
from tests.llm.support import (
    get_physical_plan,
    run_reference_sql,
    with_conflicting_columns,
)
from tests.support import assert_rows_equal, make_df, sorted_rows

VECTORS_SCHEMA = "vec_id long, embedding array<float>"


def test_top_k_matches_brute_force_with_small_blocks_and_duplicates(large):
    embeddings = np.random.default_rng(1).normal(size=(300, 8)).astype(np.float32)
    embeddings[::3] = 2 * embeddings[0]
    quantized = np.floor(256 * embeddings.astype(float)).astype(np.int64)
    expected = []
    for query_id in range(0, 300, 4):
        ranked = sorted(
            (-quantized[query_id] @ vector, vec_id)
            for vec_id, vector in enumerate(quantized)
            if vec_id != query_id
        )
        expected += [
            (query_id, rank, vec_id, -neg_score)
            for rank, (neg_score, vec_id) in enumerate(ranked[:3], 1)
        ]
    vectors_df = make_df(large, VECTORS_SCHEMA, enumerate(embeddings.tolist()))
    result_df = top_k(
        vectors_df, vectors_df.where("vec_id % 4 = 0"), 3, block_components=400
    )
    assert sorted_rows(result_df) == expected
    assert "Join" not in get_physical_plan(
        result_df
    ) and "Broadcast" not in get_physical_plan(result_df)


def test_score_bounds_hold_and_prune_most_exact_reads():
    vectors = np.random.default_rng(2).normal(0, 32, (5000, 64)).astype(np.int64)
    index, total_reads = ApproximationFile(vectors), 0
    for query, (lower_bounds, upper_bounds) in zip(vectors, index.bounds(vectors[:20])):
        exact_scores = vectors @ query
        assert (lower_bounds <= exact_scores).all() and (
            exact_scores <= upper_bounds
        ).all()
        _, scores, num_reads = index.best(query, lower_bounds, upper_bounds, 5)
        assert scores.tolist() == sorted(exact_scores, reverse=True)[:5]
        total_reads += num_reads
    assert total_reads < 0.05 * 20 * len(vectors)


def test_handles_edge_case_vectors(spark):
    rows = [
        (0, [1.0, -0.001]),
        (1, None),
        (2, [1.0, None]),
        (3, [np.nan, 1.0]),
        (4, [np.inf, 1.0]),
    ]
    rows += [(None, [9.0, 9.0]), (5, [1e30, 0.0]), (6, [])]
    rows += [(7, [0.5]), (7, [0.5]), (8, [0.0, 1, 1])]
    vectors_df = with_conflicting_columns(
        make_df(spark, VECTORS_SCHEMA, rows), ["id", "vector", "score", "rank", "down"]
    )
    assert sorted_rows(top_k(vectors_df, vectors_df.where("vec_id < 6"), 5)) == [
        (0, 1, 7, 256 * 128),
        (0, 2, 6, 0),
        (0, 3, 8, -256),
    ]


def test_empty_vectors_or_queries_return_no_rows(spark):
    vectors_df = make_df(spark, VECTORS_SCHEMA, [(1, [1.0])])
    empty_df = make_df(spark, VECTORS_SCHEMA, [])
    assert (
        top_k(vectors_df, empty_df, 5).collect()
        == top_k(empty_df, vectors_df, 5).collect()
        == []
    )
    assert sorted_rows(top_k(vectors_df, vectors_df, 5, exclude_own=False)) == [
        (1, 1, 1, 65536)
    ]


def test_report_matches_reference_sql(spark, sample_dir):
    expected = run_reference_sql(sample_dir, "embeddings", "nearest_vectors")
    assert_rows_equal(nearest_vectors(spark, sample_dir), expected)
