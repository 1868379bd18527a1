"""Distributed connected components of a graph."""

from collections.abc import Iterable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quartercast.llm.batches import Batches
from quartercast.llm.frames import stage
from quartercast.operators.joins import lookup_join, salted_join
from quartercast.session import freeze_imports

EDGE_SCHEMA = "node bigint, parent bigint"


def connected_components(edges_df: DataFrame) -> DataFrame:
    """Reduce (``node``, ``parent``) edges to one from each node to its component's smallest node.

    The smallest node itself has no output row. Each iteration merges the edges within a partition
    into stars, then points every node to its grandparent (pointer jumping). Edges are partitioned
    by their larger endpoint, so the centre of a large star does not cause skew. Every iteration is
    materialized.
    """
    endpoints = ("node", "parent")
    edges_df = edges_df.select(
        F.greatest(*endpoints).alias("node"), F.least(*endpoints).alias("parent")
    )
    while True:
        forest_df = stage(
            edges_df.repartition("node").mapInArrow(merge_into_stars, EDGE_SCHEMA)
        )
        if _are_disjoint_stars(forest_df):
            return forest_df.distinct()
        grandparents_df = (
            forest_df.groupBy("node").agg(F.min("parent")).toDF("parent", "grandparent")
        )
        edges_df = salted_join(forest_df, grandparents_df, ["parent"]).select(
            "node", F.coalesce("grandparent", "parent").alias("parent")
        )


def merge_components(existing_df: DataFrame | None, edges_df: DataFrame) -> DataFrame:
    """Merge the existing components, if any, using new edges between their smallest nodes."""
    components_df = connected_components(edges_df)
    if existing_df is None:
        return components_df
    joined_df = lookup_join(
        existing_df, components_df.toDF("parent", "grandparent"), ["parent"]
    )
    return stage(
        components_df.union(
            joined_df.select("node", F.coalesce("grandparent", "parent"))
        )
    )


def label_components(num_nodes: int, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Label each node with the smallest index connected to it by (``left``, ``right``) edges."""
    labels = np.arange(num_nodes)
    while len(left):
        np.minimum.at(labels, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(grandparents := labels[labels], labels):
            labels = grandparents
        is_unmerged = labels[left] != labels[right]
        left = labels[left[is_unmerged]]
        right = labels[right[is_unmerged]]
    return labels


def star_edges(nodes: np.ndarray, labels: np.ndarray) -> pa.RecordBatch:
    """Build an edge from each node to the smallest node in its group, omitting self-loops.

    Each group is labelled by the index of one of its members. Any other centre would be the larger
    endpoint of many edges and skew them into one partition.
    """
    min_nodes = nodes.copy()
    np.minimum.at(min_nodes, labels, nodes)
    parents = min_nodes[labels]
    is_child = nodes != parents
    return pa.record_batch({"node": nodes[is_child], "parent": parents[is_child]})


def merge_into_stars(batches: Iterable[pa.RecordBatch]) -> Batches:
    """Reduce a partition's edges to at most one per node while preserving connectivity."""
    freeze_imports()
    endpoints = [
        np.stack([batch["node"].to_numpy(), batch["parent"].to_numpy()])
        for batch in batches
    ]
    if endpoints:
        nodes, node_idx = np.unique(np.hstack(endpoints), return_inverse=True)
        yield star_edges(nodes, label_components(len(nodes), *node_idx.reshape(2, -1)))


def _are_disjoint_stars(forest_df: DataFrame) -> bool:
    """Return whether every node's incident edges all have the same parent."""
    incident_df = forest_df.select(
        F.explode(F.array("node", "parent")).alias("end"), "parent"
    )
    conflicts_df = incident_df.groupBy("end").agg(
        (F.min("parent") < F.max("parent")).alias("torn")
    )
    return conflicts_df.filter("torn").count() == 0
