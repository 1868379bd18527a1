"""Test top-k search against a brute-force reference implementation."""

import math
from dataclasses import replace

import numpy as np
import pytest

from quartercast.llm.knn import JoinLayout, route_blocks, top_inner_products
from quartercast.llm.queries import nearest_embeddings, read_corpus_table
from tests.comparing import assert_same_rows
from tests.llm.corpora import create_corpus_folder, table, with_clashing_columns

VECTORS_SCHEMA = "vec_id bigint, embedding array<bigint>"
SMALL_BLOCKS = JoinLayout(pivots=48, block_queries=8, block_candidates=64)


def brute_force_knn(queries, candidates, k):
    for query_id, query in queries:
        scores = [
            (sum(a * b for a, b in zip(query, v)), n)
            for n, v in candidates
            if n != query_id
        ]
        top_k = sorted(scores, key=lambda entry: (-entry[0], entry[1]))[:k]
        yield from (
            (query_id, rank, n, score) for rank, (score, n) in enumerate(top_k, start=1)
        )


@pytest.fixture(scope="module")
def clustered():
    rng = np.random.default_rng(1)
    centroids = rng.normal(size=(12, 6))
    centroids *= 1000 / np.linalg.norm(centroids, axis=1, keepdims=True)
    points = centroids[rng.integers(12, size=900)] + rng.normal(scale=4, size=(900, 6))
    return list(enumerate(points.astype(int).tolist()))


def test_bounds_prune_most_candidates_without_losing_matches(spark, clustered):
    queries = table(spark, clustered[::10], VECTORS_SCHEMA)
    candidates = table(spark, clustered, VECTORS_SCHEMA)
    result = top_inner_products(queries, candidates, 5, layout=SMALL_BLOCKS)
    assert_same_rows(result, brute_force_knn(clustered[::10], clustered, 5))
    inputs = [df.toDF("id", "vector") for df in (queries, candidates)]
    routed_queries, routed_candidates = route_blocks(*inputs, 5, SMALL_BLOCKS)
    num_query_blocks = routed_queries.select("pack", "query_block").distinct().count()
    assert routed_candidates.count() < 0.4 * len(clustered) * num_query_blocks


def test_blocks_grow_to_byte_limit_when_nothing_is_pruned(spark):
    rows = list(
        enumerate(np.random.default_rng(3).integers(-99, 100, (3000, 31)).tolist())
    )
    inputs = [
        table(spark, data, "id bigint, vector array<bigint>")
        for data in (rows[::10], rows)
    ]
    max_rows = 400
    routed_queries, routed_candidates = route_blocks(
        *inputs, 5, replace(SMALL_BLOCKS, block_bytes=max_rows * 32 * 8)
    )
    block_keys = ["pack", "query_block", "candidate_block"]
    query_counts, candidate_counts = (
        [row["count"] for row in df.groupBy(block_keys).count().collect()]
        for df in (routed_queries, routed_candidates)
    )
    assert sum(candidate_counts) == len(rows)
    assert 8 <= len(candidate_counts) < len(rows) / SMALL_BLOCKS.block_candidates
    assert max(query_counts + candidate_counts) <= max_rows


@pytest.mark.parametrize("block_bytes", [256, JoinLayout.block_bytes])
def test_handles_ties_varying_norms_and_heavily_duplicated_vector(spark, block_bytes):
    rng = np.random.default_rng(2)
    vectors = rng.integers(-3, 4, size=(400, 3)) * rng.choice([1, 1, 5], size=(400, 1))
    rows = list(enumerate([[0, 0, 0], *vectors.tolist(), *[[15, 0, 15]] * 200]))
    inputs = [table(spark, data, VECTORS_SCHEMA) for data in (rows[::9], rows)]
    result = top_inner_products(
        *inputs, 7, layout=replace(SMALL_BLOCKS, block_bytes=block_bytes)
    )
    assert_same_rows(result, brute_force_knn(rows[::9], rows, 7))


def test_handles_edge_cases_and_scores_beyond_double_precision(spark):
    large_value = 2**30
    valid_rows = [
        (1, [large_value + 1, 1]),
        (2, [large_value + 1, 2]),
        (3, [large_value + 1, 3]),
        (4, [5]),
        (5, []),
        (6, [1, 1, 9]),
    ]
    invalid_rows = [(7, None), (8, [1, None]), (None, [9, 9]), (9, [2**40, 0])]
    vectors = with_clashing_columns(
        table(spark, valid_rows + invalid_rows + valid_rows[3:4], VECTORS_SCHEMA),
        "id",
        "score",
    )
    expected = brute_force_knn(valid_rows, valid_rows + valid_rows[3:4], 10)
    assert_same_rows(top_inner_products(vectors, vectors), expected)


def test_empty_queries_or_candidates_return_no_rows(spark):
    non_empty_df = table(spark, [(1, [1])], VECTORS_SCHEMA)
    empty_df = table(spark, [], VECTORS_SCHEMA)
    assert top_inner_products(non_empty_df, empty_df).collect() == []
    assert top_inner_products(empty_df, non_empty_df).collect() == []


def test_nearest_embeddings_skips_null_and_non_finite_vectors(
    spark, small_dir, tmp_path
):
    sample = read_corpus_table(spark, small_dir, "embeddings").select(
        "vec_id", "embedding"
    )
    rows = [
        (n, [math.floor(1024 * x) for x in vector]) for n, vector in sample.collect()
    ]
    invalid_rows = [
        (-100, [math.nan] * 64),
        (-200, [math.inf] * 64),
        (-300, None),
        (-1, [None] * 64),
    ]
    vectors = sample.union(spark.createDataFrame(invalid_rows, sample.schema))
    result = nearest_embeddings(
        spark, create_corpus_folder(tmp_path, "embeddings", vectors)
    )
    assert [dtype for _, dtype in result.dtypes] == [
        "bigint",
        "int",
        "bigint",
        "bigint",
    ]
    assert_same_rows(
        result, brute_force_knn([r for r in rows if r[0] % 100 == 0], rows, 10)
    )
