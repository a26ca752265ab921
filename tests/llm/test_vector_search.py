"""Tests that exact top-k search over a quantized vector index matches brute force."""

import math

import numpy as np
import pytest

from sensorweave.llm.vector_search import (
    TopKSearch,
    build_index,
    to_fixed_point,
    pack_block,
    top_k,
)
from tests.building import table
from tests.comparing import sorted_rows
from tests.llm.corpus import with_clashing_columns

VECTOR_SCHEMA = "vec_id bigint, vector array<bigint>"


def _brute_force_knn(rows: list[tuple], queries: list[tuple], k: int) -> list[tuple]:
    hits = []
    for query_id, query in queries:
        scores = [
            (-sum(a * b for a, b in zip(query, vector)), vec_id)
            for vec_id, vector in rows
            if vec_id != query_id
        ]
        hits += [
            (query_id, rank, vec_id, -score)
            for rank, (score, vec_id) in enumerate(sorted(scores)[:k], 1)
        ]
    return hits


@pytest.mark.parametrize("bits", [1, 3, 8])
@pytest.mark.parametrize("largest", [1, 127, 128, 500, 10**9])
def test_search_is_exact_across_bit_widths_and_magnitudes(bits, largest):
    rng = np.random.default_rng(bits)
    ids = rng.permutation(300)
    vectors = rng.integers(-largest, largest, (300, 8), endpoint=True)
    vectors[0], vectors[200:] = 0, vectors[1]
    search = TopKSearch(ids[:6], vectors[:6], k=10)
    for block_indices in np.split(np.arange(300), [4, 150]):
        search.visit(pack_block(ids[block_indices], vectors[block_indices], bits))
    rows = list(zip(ids.tolist(), vectors.tolist()))
    expected = [
        (query_id, vec_id, score)
        for query_id, _, vec_id, score in _brute_force_knn(rows, rows[:6], 10)
    ]
    assert [tuple(hit.values()) for hit in search.hits()] == expected


def test_search_reads_few_full_precision_vectors():
    ids = np.arange(4000)
    vectors = np.random.default_rng(0).normal(0, 128, (4000, 64)).astype(np.int64)
    search = TopKSearch(ids[:10], vectors[:10], k=10)
    search.visit(pack_block(ids, vectors, bits=8))
    assert search.vectors_read < 0.01 * 10 * len(ids)


def test_top_k_is_exact_across_query_batches_and_partitions(spark):
    rows = list(enumerate(np.random.default_rng(1).integers(-3, 4, (200, 5)).tolist()))
    vectors_df = with_clashing_columns(table(spark, VECTOR_SCHEMA, rows))
    hits_df = top_k(
        build_index(vectors_df.repartition(3), bits=2),
        vectors_df.where("vec_id % 20 = 0"),
        4,
        batch_components=40,
    )
    assert sorted_rows(hits_df) == _brute_force_knn(rows, rows[::20], 4)


def test_top_k_handles_edge_case_rows(spark):
    invalid_embeddings = [
        None,
        [1.0, None],
        [math.nan, 1.0],
        [-math.inf, 1.0],
        [1e30, 1.0],
    ]
    rows = [
        *[(0, [1.0, -0.0001]), (1, [0.5])] * 2,
        (2, []),
        (3, [0.0, 1.0, 9.0]),
        (None, [1.0]),
    ]
    embeddings_df = table(
        spark,
        "vec_id bigint, embedding array<float>",
        [*rows, *enumerate(invalid_embeddings, 100)],
    )
    vectors_df = embeddings_df.select(
        "vec_id", to_fixed_point("embedding").alias("vector")
    )
    hits_df = top_k(
        build_index(vectors_df), vectors_df.where("vec_id = 0 OR vec_id >= 100")
    )
    assert sorted_rows(hits_df) == [
        (0, 1, 1, 524_288),
        (0, 2, 1, 524_288),
        (0, 3, 2, 0),
        (0, 4, 3, -1024),
    ]


def test_empty_input_returns_no_hits(spark):
    vectors_df = table(spark, VECTOR_SCHEMA, [])
    assert top_k(build_index(vectors_df), vectors_df).count() == 0
