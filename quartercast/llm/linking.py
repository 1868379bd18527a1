"""Clustering of similar items that share a hash bucket.

The result is exactly the connected components of all similar pairs within buckets, but pairs are
never materialised as rows. A task compares the members of bounded-size *tiles* and emits one edge
per component it merges into another, regardless of how many of its tiles find that link.

1. Each bucket is one tile, except that oversized buckets are randomly split into several. Each of
   an item's buckets is split differently, so a large cluster of duplicates is connected at a cost
   linear in its size.
2. If an oversized bucket still spans several components, each block of members outside its largest
   component forms a tile with every other block. This covers every pair that could add an edge.
"""

from collections.abc import Callable, Iterable
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quartercast.llm.batches import (
    Batches,
    coalesce_batches,
    to_offsets_and_bytes,
    run_offsets,
    chunk_slices,
    rebatch_by_key,
)
from quartercast.llm.components import (
    EDGE_SCHEMA,
    merge_into_stars,
    merge_components,
    star_edges,
)
from quartercast.llm.frames import sparse_join, stage
from quartercast.operators.joins import lookup_join

TileClusterFunction = Callable[[pa.RecordBatch, np.ndarray], np.ndarray]
"""Takes rows and tile offsets, and returns for each row the first row index of its cluster."""

_PROBES_PER_TILE = 32
_LARGEST_ITEMS_PER_TILE = 4


@dataclass(frozen=True)
class Similarity:
    """Configuration for comparing the members of a tile.

    ``fetch`` maps a DataFrame of ``node`` ids to one row per node, with its ``text`` and any other
    columns that ``verify`` reads. ``known`` optionally holds the edges of an earlier linkage. Each
    row also gets a ``parent``, shared by rows that are already linked, so ``verify`` can skip those
    pairs. A tile holds about ``tile_members`` items or ``tile_bytes`` of text. Each ``verify`` call
    receives tiles totalling up to about ``compared_bytes`` of text.
    """

    fetch: Callable[[DataFrame], DataFrame]
    verify: TileClusterFunction
    tile_members: int
    known: DataFrame | None = None
    tile_bytes: int = 4 << 20
    compared_bytes: int = 4 << 20


class Linkage(NamedTuple):
    """The fetched rows of the ``compared`` items, and the ``edges`` found among them.

    An edge (``node``, ``parent``) points from an item to the smallest node in its component.
    """

    compared: DataFrame
    edges: DataFrame


def link_bucket_members(members: DataFrame, similarity: Similarity) -> Linkage:
    """Cluster similar items that share a bucket. Items that are never compared remain singletons.

    ``members`` has one row per ``bucket`` and ``node``, both integers, with the ``size`` of the
    item's text. It is read several times, so it should be materialised or cheap to recompute.
    """
    capacity = similarity.tile_members
    known_edges = similarity.known
    size_weight = F.ceil(F.col("size") / (similarity.tile_bytes / capacity))
    weight = F.greatest(
        F.least(size_weight, F.lit(capacity // _LARGEST_ITEMS_PER_TILE)), F.lit(1)
    )
    members = members.select("bucket", "node", weight.alias("weight"))

    oversized_buckets = stage(_find_oversized_buckets(members, capacity))
    has_oversized = not oversized_buckets.isEmpty()
    members = lookup_join(members, oversized_buckets, ["bucket"])
    if has_oversized:
        oversized_members = stage(members.filter(F.col("blocks").isNotNull()))
        # Use one representative per known component; the remaining tiles cover the other members.
        representatives = (
            oversized_members
            if known_edges is None
            else oversized_members.join(known_edges, "node", "left_anti")
        )
        members = members.filter(F.col("blocks").isNull()).unionByName(representatives)
    tile_id = F.xxhash64("bucket", _hash_to_block(F.coalesce("blocks", F.lit(1))))
    groups = stage(_find_candidate_groups(members.withColumn("tile", tile_id)))
    candidate_nodes = groups.select(F.explode("nodes").alias("node"))
    if has_oversized:
        candidate_nodes = candidate_nodes.union(oversized_members.select("node"))
    texts = stage(similarity.fetch(candidate_nodes.distinct()))
    edges = _merge_verified_groups(groups, texts, known_edges, similarity)
    if has_oversized:
        remaining_groups = _find_candidate_groups(
            _build_remaining_tiles(oversized_members, edges, capacity)
        )
        remaining_texts = sparse_join(
            texts, oversized_members.select("node").distinct()
        )
        edges = _merge_verified_groups(
            remaining_groups, remaining_texts, edges, similarity
        )
    return Linkage(texts, edges)


def _with_parents(items: DataFrame, edges: DataFrame | None) -> DataFrame:
    """Add each item's ``parent`` from ``edges``, defaulting to its own ``node``."""
    if edges is None:
        return items.withColumn("parent", F.col("node"))
    return items.join(edges, "node", "left").withColumn(
        "parent", F.coalesce("parent", "node")
    )


def _hash_to_block(blocks: Column) -> Column:
    return F.pmod(F.xxhash64("bucket", "node"), blocks)


def _find_oversized_buckets(members: DataFrame, capacity: int) -> DataFrame:
    """Return the buckets that exceed tile capacity, with the number of ``blocks`` to split into.

    Weights are estimated by sampling one in n units, which avoids shuffling all members. The
    estimate only affects how the work is partitioned: any split gives the same components.
    """
    step = max(1, capacity // _PROBES_PER_TILE)
    sample = members.filter(
        F.pmod(F.xxhash64("node", "bucket"), F.lit(step)) < F.col("weight")
    )
    blocks = F.ceil(F.sum(F.greatest("weight", F.lit(step))) / capacity)
    return (
        sample.groupBy("bucket").agg(blocks.alias("blocks")).filter(F.col("blocks") > 1)
    )


def _build_remaining_tiles(
    members: DataFrame, edges: DataFrame, capacity: int
) -> DataFrame:
    """Build tiles covering all pairs in a bucket, except within its largest component by weight."""
    members = stage(_with_parents(members, edges))
    layout = (
        members.groupBy("bucket", "parent")
        .agg(F.sum("weight").alias("weight"))
        .groupBy("bucket")
        .agg(
            F.max_by("parent", "weight").alias("settled"),
            F.ceil(F.max("weight") / capacity).alias("settled_blocks"),
            F.ceil((F.sum("weight") - F.max("weight")) / capacity).alias("open_blocks"),
        )
        .filter(F.col("open_blocks") > 0)
    )
    unresolved_blocks = F.col("open_blocks")
    resolved_blocks = F.col("settled_blocks")
    is_unresolved = F.col("parent") != F.col("settled")
    block = F.when(is_unresolved, _hash_to_block(unresolved_blocks)).otherwise(
        unresolved_blocks + _hash_to_block(resolved_blocks)
    )
    num_partner_blocks = F.when(
        is_unresolved, unresolved_blocks + resolved_blocks
    ).otherwise(unresolved_blocks)
    block_pair = (F.least("block", "partner"), F.greatest("block", "partner"))
    return (
        lookup_join(members, stage(layout), ["bucket"], "inner")
        .withColumn("block", block)
        .withColumn("partner", F.explode(F.sequence(F.lit(0), num_partner_blocks - 1)))
        .filter(F.col("partner") != F.col("block"))
        .withColumn("tile", F.xxhash64("bucket", *block_pair))
    )


def _find_candidate_groups(tiles: DataFrame) -> DataFrame:
    """Return the sets of two or more ``nodes`` to compare, deduplicated across buckets."""
    groups = tiles.groupBy("tile").agg(
        F.sort_array(F.collect_list("node")).alias("nodes")
    )
    return groups.filter(F.size("nodes") > 1).select("nodes").distinct()


def _merge_verified_groups(
    groups: DataFrame,
    texts: DataFrame,
    known_edges: DataFrame | None,
    similarity: Similarity,
) -> DataFrame:
    """Link similar items within each set of ``nodes`` and merge the result with ``known_edges``."""
    members = groups.withColumn("tile", F.xxhash64("nodes")).select(
        "tile", F.explode("nodes").alias("node")
    )
    rows = members.join(_with_parents(texts, known_edges), "node")
    tiles = rows.repartition("tile").sortWithinPartitions("tile")
    verify = partial(_find_new_edges, similarity.verify, similarity.compared_bytes)
    return merge_components(known_edges, tiles.mapInArrow(verify, EDGE_SCHEMA))


def _find_new_edges(
    verify: TileClusterFunction, limit: int, batches: Iterable[pa.RecordBatch]
) -> Batches:
    return merge_into_stars(_verify_groups(verify, limit, batches))


def _verify_groups(
    verify: TileClusterFunction, limit: int, batches: Iterable[pa.RecordBatch]
) -> Batches:
    for rows in rebatch_by_key(coalesce_batches(batches, limit // 2), "tile"):
        bounds = run_offsets(rows["tile"].to_numpy())
        for tile_slice in chunk_slices(
            to_offsets_and_bytes(rows["text"])[0][bounds], limit
        ):
            chunk_bounds = bounds[tile_slice.start : tile_slice.stop + 1]
            chunk = rows[chunk_bounds[0] : chunk_bounds[-1]]
            yield star_edges(
                chunk["parent"].to_numpy(),
                verify(chunk, chunk_bounds - chunk_bounds[0]),
            )
