"""Test the top-k threshold algorithm against brute-force scoring of all pairs."""

import numpy as np
import pytest

from chartlake.llm.threshold_search import (
    SortedLists,
    quantize_embeddings,
    top_inner_products,
)
from tests.comparing import collect_rows
from tests.llm.corpus import TABLE_SCHEMAS, make_df, with_conflicting_columns

VECTORS_SCHEMA = "vec_id long, vector array<long>"


def brute_force_top_k(queries: list, candidates: list, k: int) -> list[tuple]:
    results = []
    for query_id, query in queries:
        others = [
            (vec_id, vector) for vec_id, vector in candidates if vec_id != query_id
        ]
        scores = [
            (-sum(x * y for x, y in zip(query, vector)), vec_id)
            for vec_id, vector in others
        ]
        for rank, (neg_score, vec_id) in enumerate(sorted(scores)[:k], 1):
            results.append((query_id, rank, vec_id, -neg_score))
    return sorted(results)


@pytest.mark.parametrize(
    "spread, shard_rows", [(1, 1_000), (1, 40), (30, 40), (2**29, 1_000)]
)
def test_top_inner_products_match_brute_force(spark, spread, shard_rows):
    vectors = np.random.default_rng(1).integers(-spread, spread + 1, (200, 4)).tolist()
    rows = list(
        enumerate(
            [[0, 0, 0, 0], [], [1], [0, 0, 0, 0, 1], *vectors, *[vectors[0]] * 100], -5
        )
    )
    queries = rows[:4] + rows[4::9]
    candidates = rows + rows[-1:]
    invalid_rows = [(None, [1]), (900, None), (901, [1, None])]
    queries_df = with_conflicting_columns(
        make_df(spark, queries * 2 + invalid_rows, VECTORS_SCHEMA)
    )
    candidates_df = with_conflicting_columns(
        make_df(spark, candidates + invalid_rows, VECTORS_SCHEMA)
    )
    top_k_df = top_inner_products(
        queries_df, candidates_df, 7, shard_rows, block_rows=16
    )
    assert collect_rows(top_k_df) == brute_force_top_k(queries, candidates, 7)


def test_returns_all_candidates_when_fewer_than_k_and_clamps_overflowing_scores(spark):
    vectors_df = make_df(
        spark, [(1, [2**62]), (2, [4]), (3, [-4]), (4, [1])], VECTORS_SCHEMA
    )
    actual = collect_rows(
        top_inner_products(vectors_df.filter("vec_id = 1"), vectors_df, 20)
    )
    assert actual == [(1, 1, 2, 2**63 - 1), (1, 2, 4, 2**62), (1, 3, 3, -(2**63))]


def test_search_terminates_early_when_threshold_is_reached():
    vectors = np.random.default_rng(1).integers(-1_000, 1_000, (20_000, 2))
    index = SortedLists(np.arange(20_000), vectors)
    query = np.array([3, -2])
    top_k = index.top(np.array([-1]), query[None], 5)
    assert sorted(top_k["score"]) == sorted(vectors @ query)[-5:]
    assert index.rows_scored < 2_500


def test_quantization_rounds_down_and_drops_null_or_non_finite_vectors(spark):
    invalid_vectors = [None, [None], [float("nan")], [1.0, float("-inf")]]
    embeddings_df = make_df(
        spark,
        enumerate([[0.5, -0.001, 0.03], [], [3e38], *invalid_vectors]),
        TABLE_SCHEMAS["embeddings"],
    )
    quantized_df = quantize_embeddings(with_conflicting_columns(embeddings_df), 64)
    assert collect_rows(quantized_df) == [(0, [32, -1, 1]), (1, []), (2, [2**63 - 1])]
