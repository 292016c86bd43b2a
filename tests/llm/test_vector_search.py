from __future__ import annotations

import random

import numpy as np
import pytest

from clicktide.llm import vector_search
from tests.support import row_multiset

VECTOR = "vec_id bigint, vector array<bigint>"


def brute_force_top_k(rows, queries, k):
    def filter_valid(rows):
        return {
            (vec_id, tuple(vector))
            for vec_id, vector in rows
            if None not in (vec_id, vector, *(vector or []))
        }

    results = []
    for query_id, query in filter_valid(queries):
        scores = [
            (sum(a * b for a, b in zip(query, vector)), vec_id)
            for vec_id, vector in filter_valid(rows)
            if vec_id != query_id
        ]
        ranked = sorted(
            (-max(min(score, 2**63 - 1), -(2**63)), vec_id) for score, vec_id in scores
        )
        results += [
            (query_id, rank, vec_id, -neg_score)
            for rank, (neg_score, vec_id) in enumerate(ranked[:k], 1)
        ]
    return results


@pytest.mark.parametrize(("bits", "k"), [(2, 5), (8, 400)])
def test_top_k_matches_brute_force(spark, bits, k):
    rng = random.Random(1)
    vectors = [[rng.randint(-9, 9) for _ in range(6)] for _ in range(200)] + [
        [9, 9, 0, 0, 0, 1]
    ] * 100
    vectors += [
        None,
        [1, None],
        [],
        [0] * 6,
        [5],
        [1] * 9,
        [2**62, -(2**62)],
        [2**53 + 1],
        [2**53],
    ]
    rng.shuffle(vectors)
    rows = [*enumerate(vectors), (0, vectors[0]), (None, [1])]
    queries = [
        row for i, row in enumerate(rows) if i % 10 == 0 or len(row[1] or []) != 6
    ]
    df = spark.createDataFrame(rows, VECTOR).selectExpr("*", "1 AS id", "2 AS block")
    index = vector_search.build_approximation_file(df, bits, block_values=500)
    actual = vector_search.top_k(index, spark.createDataFrame(queries, VECTOR), k)
    assert row_multiset(actual) == row_multiset(brute_force_top_k(rows, queries, k))


def test_scan_terminates_early_once_top_k_is_final():
    # There are fewer vectors than bounds, so the scan fails unless it terminates early.
    vectors = np.array([[90], [99], [95], [1], [2], [3]])
    lower_bounds = np.array([-100.0, -99, -98, -97, -96, -95, -94, -9])
    row_indices, scores = vector_search.read_in_bound_order(
        vectors, np.array([1]), lower_bounds, np.inf, 2
    )
    assert (row_indices.tolist(), scores.tolist()) == ([1, 2], [99, 95])


def test_fixed_point_rounds_down_and_returns_null_for_non_finite_input(spark):
    vectors = [
        ([-0.0001, 0.5],),
        ([float("nan")],),
        ([float("-inf")],),
        ([1.0, None],),
        (None,),
    ]
    actual = (
        spark.createDataFrame(vectors, "v array<float>")
        .select(vector_search.to_fixed_point("v", 1024))
        .collect()
    )
    assert [row[0] for row in actual] == [[-1, 512], None, None, None, None]


def test_empty_index_returns_no_results(spark):
    index = vector_search.build_approximation_file(spark.createDataFrame([], VECTOR))
    assert vector_search.top_k(
        index, spark.createDataFrame([(1, [1])], VECTOR), 3
    ).isEmpty()
