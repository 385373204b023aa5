"""Test that histogram-based top-k selection matches a full sort, including ties."""

import math
from operator import mul
from random import Random

import pytest

from bazaargraph.llm.queries import NEAREST_VECTORS_SQL, nearest_vectors
from bazaargraph.llm.top_k import quantize_embedding, top_inner_products
from tests.llm.support import (
    add_conflicting_columns,
    get_physical_plan,
    run_table_sql,
    table,
)
from tests.support import assert_same_rows


def search(spark, queries, candidates, k, **kwargs):
    return top_inner_products(
        add_conflicting_columns(
            table(spark, queries, "query_id long, vector array<long>")
        ),
        add_conflicting_columns(
            table(spark, candidates, "vec_id long, vector array<long>")
        ),
        k,
        **kwargs,
    )


def brute_force_top_k(queries, candidates, k):
    for query_id, query in queries:
        scored = sorted(
            (-sum(map(mul, query, v)), vec_id)
            for vec_id, v in candidates
            if vec_id != query_id
        )
        yield from (
            (query_id, rank, vec_id, -neg_score)
            for rank, (neg_score, vec_id) in enumerate(scored[:k], 1)
        )


@pytest.mark.parametrize(
    ("reach", "k", "block_rows", "n_buckets"),
    [(2, 5, 16, 4), (40, 1, 1000, 64), (3, 500, 50, 2048), (2**28, 7, 64, 2**15)],
)
def test_top_k_matches_full_sort(spark, reach, k, block_rows, n_buckets):
    rng = Random(reach)
    vectors = [
        (n, [rng.randint(-reach, reach) for _ in range(4)]) for n in range(-20, 100)
    ]
    vectors += [(n, [reach] * 4) for n in range(100, 160)]
    result_df = search(
        spark, vectors[::4], vectors, k, block_rows=block_rows, n_buckets=n_buckets
    )
    assert_same_rows(result_df, brute_force_top_k(vectors[::4], vectors, k))


def test_handles_edge_case_rows(spark):
    valid_rows = [(1, [1, 2, 3]), (2, [-1]), (3, []), (4, [0, 0, 0]), (5, [2, 2, 2, 9])]
    rows = [
        *valid_rows,
        (1, [1, 2, 3]),
        (None, [9, 9, 9]),
        (6, None),
        (7, [9, None, 9]),
        (2, [5]),
    ]
    result_df = search(spark, rows, rows, 3, block_rows=2)
    assert_same_rows(
        result_df, brute_force_top_k(valid_rows, [*valid_rows, (2, [5])], 3)
    )


@pytest.mark.parametrize(
    ("n_queries", "n_candidates"), [(0, 0), (0, 1), (1, 0), (1, 1)]
)
def test_returns_no_rows_for_empty_input_or_self_match(spark, n_queries, n_candidates):
    assert (
        search(spark, [(1, [1])] * n_queries, [(1, [1])] * n_candidates, 3).collect()
        == []
    )


def test_quantization_floors_values_and_returns_null_for_non_finite_vectors(spark):
    rows = [
        ([0.5, -0.0001, 0.0],),
        ([],),
        (None,),
        ([None],),
        ([math.nan],),
        ([1.0, -math.inf],),
    ]
    result_df = table(spark, rows, "embedding array<float>").select(
        quantize_embedding("embedding", 1024)
    )
    assert_same_rows(result_df, [([512, -1, 0],), ([],), *[(None,)] * 4])


def test_job_matches_reference_sql_without_cross_join(spark, medium_dir):
    result_df = nearest_vectors(spark, medium_dir)
    assert not any(
        plan_node in get_physical_plan(result_df)
        for plan_node in ("Cartesian", "Broadcast")
    )
    assert_same_rows(
        result_df, run_table_sql(medium_dir, "embeddings", NEAREST_VECTORS_SQL)
    )
