"""Test connected components and the linking of bucket members in size-bounded tiles."""

import random
from itertools import combinations, pairwise

import numpy as np
from pyspark.sql import functions as F

from quartercast.llm.components import (
    EDGE_SCHEMA,
    connected_components,
    label_components,
)
from quartercast.llm.linking import Similarity, link_bucket_members
from tests.llm.corpora import find_connected_components, table


def compute_star_edges(nodes, edges) -> set[tuple]:
    components = find_connected_components(nodes, edges)
    return {
        (node, min(members))
        for node, members in components.items()
        if node != min(members)
    }


def test_local_components_match_reference():
    rng = np.random.default_rng(1)
    for num_edges in (0, 30, 100, 400):
        left, right = rng.integers(200, size=(2, num_edges))
        components = find_connected_components(range(200), zip(left, right))
        assert label_components(200, left, right).tolist() == [
            min(components[n]) for n in range(200)
        ]


def test_path_and_star_graphs_are_connected_across_partitions(spark, like_large_data):
    path = random.Random(2).sample(range(60), 60)
    edges = [
        *pairwise(path),
        *[(500, node) for node in range(100, 140)],
        (7, 7),
        (900, 901),
    ] * 2
    result = connected_components(table(spark, edges, EDGE_SCHEMA)).collect()
    assert sorted(map(tuple, result)) == sorted(
        compute_star_edges({n for edge in edges for n in edge}, edges)
    )


def test_oversized_bucket_is_split_into_bounded_tiles_without_losing_links(spark):
    rng = random.Random(3)
    values = dict(
        enumerate([0] * 120 + [rng.randrange(10, 900) for _ in range(150)] + [1])
    )

    def cluster_adjacent_values(batch, offsets):
        assert np.diff(offsets).max() <= 64
        numbers = np.array(batch["text"].to_pylist(), int)
        tile_ids = np.repeat(offsets[:-1], np.diff(offsets))
        adjacency = (abs(numbers[:, None] - numbers) <= 1) & (
            tile_ids[:, None] == tile_ids
        )
        return label_components(len(batch), *np.nonzero(adjacency))

    texts = table(
        spark,
        [(n, str(value)) for n, value in values.items()],
        "node bigint, text string",
    )
    members = texts.select(
        F.lit(5).cast("bigint").alias("bucket"), "node", F.lit(3).alias("size")
    )
    similarity = Similarity(
        lambda nodes: texts.join(nodes, "node"),
        cluster_adjacent_values,
        tile_members=16,
    )
    similar_pairs = [
        (a, b) for a, b in combinations(values, 2) if abs(values[a] - values[b]) <= 1
    ]
    compared_nodes, edges = link_bucket_members(members, similarity)
    assert set(map(tuple, edges.collect())) == compute_star_edges(values, similar_pairs)
    assert sorted(row.node for row in compared_nodes.collect()) == sorted(values)
