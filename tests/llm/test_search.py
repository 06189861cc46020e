from __future__ import annotations

import math
import random

import pytest

from starledger.llm.search import quantize_embeddings, top_k_inner_products
from starledger.operators.frames import create_local_table
from tests.llm.support import with_clashing_columns
from tests.support import collect_sorted

SPARSE_VECTOR_SCHEMA = "vec_id long, terms array<long>, weights array<long>"


def brute_force_top_k(embeddings, k):
    quantized = {
        i: [math.floor(256 * x) for x in vector]
        for i, vector in enumerate(embeddings)
        if vector is not None
        and all(x is not None and math.isfinite(x) for x in vector)
    }
    rows = []
    for query_id, query in quantized.items():
        scores = [
            (-sum(map(int.__mul__, query, v)), i)
            for i, v in quantized.items()
            if i != query_id
        ]
        rows += [
            (query_id, rank, i, -s)
            for rank, (s, i) in enumerate(sorted(scores)[:k], start=1)
        ]
    return rows


@pytest.mark.parametrize(
    "k, shard_rows, block_rows", [(5, 4096, 4096), (5, 2, 30), (500, 20, 50)]
)
def test_top_k_matches_brute_force(spark, k, shard_rows, block_rows):
    rng = random.Random(4)
    values = [0.0, 0.0, 0.25, -0.5, -0.001, 1000.0]
    embeddings = [rng.choices(values, k=4) for _ in range(50)] + [[0.25] * 4] * 20
    embeddings += [
        None,
        [],
        [0.5],
        [0.5] * 3000,
        [None, 1.0],
        [math.nan, 1.0],
        [-math.inf],
    ]
    embeddings_df = create_local_table(
        spark, enumerate(embeddings), "vec_id long, embedding array<float>"
    )
    vectors_df = quantize_embeddings(with_clashing_columns(embeddings_df))
    result_df = top_k_inner_products(vectors_df, vectors_df, k, shard_rows, block_rows)
    assert collect_sorted(result_df) == brute_force_top_k(embeddings, k)


def test_handles_null_and_duplicate_ids_malformed_vectors_and_extra_columns(spark):
    term = 2**40
    rows = [
        (1, [term], [2]),
        (1, [term], [2]),
        (2, [term], [-3]),
        (2, [term], [-1]),
        (3, [5], [9]),
    ]
    rows += [
        (None, [term], [9]),
        (4, None, None),
        (5, [term], [None]),
        (6, [term, 5], [1]),
    ]
    vectors_df = with_clashing_columns(
        create_local_table(spark, rows, SPARSE_VECTOR_SCHEMA)
    )
    result_df = top_k_inner_products(vectors_df.filter("vec_id = 1"), vectors_df, 5)
    assert collect_sorted(result_df) == [(1, 1, 3, 0), (1, 2, 2, -2)]


def test_returns_no_rows_without_queries_or_other_candidates(spark):
    single_df = create_local_table(spark, [(1, [], [])], SPARSE_VECTOR_SCHEMA)
    empty_df = create_local_table(spark, [], SPARSE_VECTOR_SCHEMA)
    for queries_df, candidates_df in [
        (single_df, empty_df),
        (empty_df, single_df),
        (single_df, single_df),
        (empty_df, empty_df),
    ]:
        assert collect_sorted(top_k_inner_products(queries_df, candidates_df, 3)) == []
