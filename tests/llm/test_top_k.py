"""Tests for top-k inner product search against a brute-force reference."""

from __future__ import annotations

import math

import duckdb
import numpy as np
import pytest

from tests.comparison import assert_matches_sql, assert_rows_equal
from voltscope.llm import queries, top_k
from voltscope.llm.top_k import quantize_embeddings, top_inner_products

VECTORS_SCHEMA = "vec_id long, vector array<long>"


def brute_force_top_k(query_rows, candidate_rows, k):
    for query_id, query in query_rows:
        scores = [
            (-sum(a * b for a, b in zip(query, v)), i)
            for i, v in candidate_rows
            if i != query_id
        ]
        for rank, (score, vec_id) in enumerate(sorted(scores)[:k], start=1):
            yield query_id, rank, vec_id, -score


def random_vectors(n, dim, sigma, scale):
    rng = np.random.default_rng(dim)
    directions = rng.normal(size=(n, dim))
    directions /= np.linalg.norm(directions, axis=1, keepdims=True)
    return (scale * directions * rng.lognormal(0, sigma, (n, 1))).astype(np.int64)


@pytest.mark.parametrize(
    ("width", "spread", "scale"),
    [(3, 0, 1000), (32, 0, 256), (8, 2, 100), (4, 0.3, 2), (5, 0, 10**9)],
    ids=["narrow angles", "wide angles", "uneven lengths", "ties", "beyond doubles"],
)
def test_tiled_search_matches_brute_force(table, width, spread, scale):
    rows = list(enumerate(random_vectors(900, width, spread, scale).tolist()))

    query_df = table(rows[::6], VECTORS_SCHEMA)
    candidate_df = table(rows, VECTORS_SCHEMA)
    result = top_inner_products(query_df, candidate_df, 4, max_tile_rows=100)

    assert_rows_equal(result, brute_force_top_k(rows[::6], rows, 4))


def test_coordinate_pruning_drops_most_pairs_without_false_negatives():
    values = random_vectors(500, 3, 0, 1000)
    vectors = top_k._Vectors(np.arange(500), values, np.linalg.norm(values, axis=1))

    candidate_mask = top_k._prune_by_coordinates(vectors, np.full(500, 0.95), vectors)

    cosines = values @ values.T / np.outer(vectors.norms, vectors.norms)
    assert candidate_mask[cosines >= 0.95].all() and candidate_mask.mean() < 0.1


def test_duplicate_vectors_break_ties_by_smallest_id(table):
    rows = [(i, [3, 4] if i % 3 else [i % 5, 1]) for i in range(3000)]

    result = top_inner_products(
        table(rows[:9], VECTORS_SCHEMA), table(rows, VECTORS_SCHEMA), 5
    )

    assert_rows_equal(result, brute_force_top_k(rows[:9], rows, 5))


def test_handles_edge_case_rows(table):
    valid = [
        (1, [0.5, -0.3]),
        (2, [0.0, 0.0]),
        (3, [-1.0]),
        (4, []),
        (5, [1.0, 1.0, 1.0]),
    ]
    invalid = [
        (6, None),
        (7, [None, 1.0]),
        (8, [math.nan]),
        (9, [-math.inf]),
        (None, [1.0]),
    ]
    rows = [(*row, "clash") for row in [*valid, valid[0], *invalid]]
    vectors = quantize_embeddings(
        table(rows, "vec_id long, embedding array<float>, norm string"), 4
    )

    quantized = [
        (i, [math.floor(4 * x) for x in vector]) for i, vector in [*valid, valid[0]]
    ]
    assert_rows_equal(
        top_inner_products(vectors, vectors, 9),
        brute_force_top_k(quantized, quantized, 9),
    )
    assert top_inner_products(vectors, vectors.limit(0), 3).count() == 0
    assert top_inner_products(vectors.limit(0), vectors, 3).count() == 0


def test_scores_are_clamped_to_int64_range(table):
    vectors = table([(1, [2**40]), (2, [2**40]), (3, [-(2**40)])], VECTORS_SCHEMA)

    result = top_inner_products(vectors.where("vec_id = 1"), vectors, 2)

    assert_rows_equal(result, [(1, 1, 2, 2**63 - 1), (1, 2, 3, -(2**63))])


def test_job_matches_reference_sql(spark, medium_data):
    with duckdb.connect() as connection:
        connection.read_parquet(f"{medium_data}/embeddings.parquet").create_view(
            "embeddings"
        )
        result = queries.nearest_vectors(spark, medium_data)
        assert_matches_sql(result, connection, queries.NEAREST_VECTORS_SQL)
