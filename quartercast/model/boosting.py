"""Gradient boosting with squared loss, using a single shuffle of the training rows by company.

Each tree level takes one pass, in which every task aggregates its blocks into a few histograms.
Blocks are cached and checkpointed to shared scratch storage every few trees, so recovering from
executor loss takes one read. Each pass runs one task per core with the same number of blocks per
task. The resulting trees are identical regardless of partitioning.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quartercast.columns import COMPANY, FEATURES, LABEL
from quartercast.functions.numbers import as_double
from quartercast.model.quantiles import counts_near_quantiles
from quartercast.model.splits import (
    BLOCK_SCHEMA,
    NODE_STATS_SCHEMA,
    TrainingBlock,
    TrainingNode,
    TrainingTree,
    NodeStats,
    find_best_split,
    merge_node_stats,
    fill_sibling_histograms,
)
from quartercast.operators.ordering import SlicedWindow, group_sum, running_sum
from quartercast.session import freeze_imports
from quartercast.sources.files import TemporaryFolder
from quartercast.sources.scratch import ensure_checkpoint_root, materialize

# Absolute residuals sum to under 2 ** 51 units, safely within the exact integer range of a double.
_EXACT_BITS = 51
_TREES_PER_REWRITE = 5
_COLLECTED_TASKS = 32


@dataclass(frozen=True)
class ModelSettings:
    """Training hyperparameters. The loss is squared error, with no row or feature subsampling.

    ``seed`` controls the holdout split. ``block_rows`` sets the target block size and does not
    affect the model.
    """

    features: tuple[str, ...] = FEATURES
    trees: int = 50
    max_depth: int = 5
    step: float = 0.1
    bins: int = 32
    seed: int = 42
    block_rows: int = 100_000

    def __post_init__(self) -> None:
        if self.trees < 1 or not 0 < self.step <= 1 or not 2 <= self.bins <= 256:
            raise ValueError(
                "A model needs a tree, a step in (0, 1] and from 2 to 256 bins"
            )

    def tree_factors(self, index: int) -> tuple[float, float]:
        """Return a tree's weight and the residual multiplier that gives its training target.

        As in Spark ML, the first tree fits the label and later trees fit the negative gradient.
        """
        return (self.step, 2.0) if index else (1.0, 1.0)


def compute_bin_bounds(
    train_df: DataFrame, num_rows: int, settings: ModelSettings
) -> list[list[float]]:
    """Compute each feature's inclusive upper bin bounds as exact quantiles of all rows.

    The last bin's bound is omitted. Low-cardinality features get one bin per distinct value.
    """
    feature_cols = [(as_double(name) + 0.0).alias(name) for name in settings.features]
    counts_df = materialize(
        counts_near_quantiles(train_df.select(feature_cols), num_rows, settings.bins)
    )
    cum_count = F.col("reached")
    start_bin, end_bin = (
        F.floor(n * settings.bins / num_rows)
        for n in (cum_count - F.col("count"), cum_count)
    )
    # Fewer than ``bins`` values are collected per feature.
    bounds = (
        SlicedWindow(counts_df, ["feature"], ["value"])
        .apply(counts_df, reached=running_sum("count"), distinct=group_sum(F.lit(1)))
        .filter(
            (cum_count < num_rows)
            & ((start_bin < end_bin) | (F.col("distinct") <= settings.bins))
        )
        .collect()
    )
    return [
        sorted(bound.value for bound in bounds if bound.feature == name)
        for name in settings.features
    ]


def residual_unit(num_rows: int, max_abs_label: float, sum_of_squares: float) -> float:
    """Return a power-of-two quantization unit that allows residuals to be summed exactly.

    Boosting never increases the squared error, so the sum of absolute residuals is bounded by
    ``sqrt(num_rows * sum_of_squares)``.
    """
    bound = math.sqrt(num_rows * sum_of_squares)
    fallback_exponent = math.frexp(max_abs_label)[1] + num_rows.bit_length()
    exponent = math.frexp(bound)[1] if 0 < bound < math.inf else fallback_exponent
    return max(math.ldexp(1, exponent - _EXACT_BITS), math.ulp(0))


def boost(
    train_df: DataFrame,
    num_rows: int,
    bounds: Sequence[Sequence[float]],
    unit: float,
    settings: ModelSettings,
) -> list[TrainingTree]:
    """Train boosted trees on ``num_rows`` rows. Node totals are in multiples of ``unit``."""
    num_cores = train_df.sparkSession.sparkContext.defaultParallelism
    num_blocks = num_cores * math.ceil(num_rows / settings.block_rows / num_cores)

    def pack_block(table: pa.Table) -> pa.Table:
        return pa.Table.from_batches(
            [_build_block(table, bounds, unit, settings).to_batch()]
        )

    # Each company has at most one row per day, which limits skew in block sizes.
    bucketed_df = train_df.select(
        F.pmod(F.xxhash64(COMPANY), F.lit(num_blocks)).cast("int").alias("block"),
        COMPANY,
        *[as_double(name).alias(name) for name in (LABEL, *settings.features)],
    )
    # Repartition explicitly so adaptive execution does not coalesce small blocks into one task.
    by_block = bucketed_df.repartitionById(num_blocks, "block").groupBy("block")
    distributed_blocks = _SpreadBlocks(
        by_block.applyInArrow(pack_block, BLOCK_SCHEMA), num_cores
    )
    try:
        return _grow_trees(
            distributed_blocks,
            TrainingNode(num_rows, distributed_blocks.total()),
            settings,
        )
    finally:
        distributed_blocks.release()


class _SpreadBlocks:
    """Training blocks distributed across executors that act as a single ``TrainingBlock``."""

    def __init__(self, blocks: DataFrame, num_tasks: int) -> None:
        self._tasks = num_tasks
        self._folder, self._blocks = self._store(blocks)
        self._unwritten: list[tuple[TrainingTree, Mapping[int, float]]] = []

    def total(self) -> float:
        return self._blocks.agg(F.sum("total")).first()[0]

    def tally(
        self, tree: TrainingTree, slots: Sequence[int], bins: int
    ) -> list[NodeStats]:
        compute_stats = partial(_compute_histograms, self._unwritten, tree, slots, bins)
        stats_df = self._blocks.mapInArrow(compute_stats, NODE_STATS_SCHEMA)
        if self._tasks > _COLLECTED_TASKS:
            stats_df = stats_df.repartition(_COLLECTED_TASKS).mapInArrow(
                _merge_histogram_batches, NODE_STATS_SCHEMA
            )
        return merge_node_stats(NodeStats(*row) for row in stats_df.collect())

    def subtract(self, tree: TrainingTree, leaf_outputs: Mapping[int, float]) -> None:
        self._unwritten.append((tree, leaf_outputs))
        if len(self._unwritten) == _TREES_PER_REWRITE:
            apply_updates = partial(_rewrite_blocks, self._unwritten)
            folder, updated_df = self._store(
                self._blocks.mapInArrow(apply_updates, BLOCK_SCHEMA)
            )
            self.release()
            self._folder, self._blocks, self._unwritten = folder, updated_df, []

    def release(self) -> None:
        self._blocks.unpersist()
        self._folder.remove()

    def _store(self, blocks: DataFrame) -> tuple[TemporaryFolder, DataFrame]:
        """Checkpoint and cache the blocks, one per file so Spark distributes them evenly."""
        spark = blocks.sparkSession
        folder = TemporaryFolder(spark, ensure_checkpoint_root(spark), "blocks")
        blocks.write.option("maxRecordsPerFile", 1).parquet(f"{folder}/rows")
        checkpoint_df = spark.read.schema(BLOCK_SCHEMA).parquet(f"{folder}/rows")
        return folder, checkpoint_df.coalesce(self._tasks).persist()


def _grow_trees(
    blocks: _SpreadBlocks, root: TrainingNode, settings: ModelSettings
) -> list[TrainingTree]:
    trees = [_grow_tree(blocks, root, settings)]
    while len(trees) < settings.trees:
        effective_rate = math.prod(settings.tree_factors(len(trees) - 1))
        leaves = {slot: node for slot, node in trees[-1].items() if not node.gain}
        leaf_outputs = {
            slot: round(effective_rate * leaf.total / leaf.count)
            for slot, leaf in leaves.items()
        }
        blocks.subtract(trees[-1], leaf_outputs)
        total_output = sum(
            leaf.count * leaf_outputs[slot] for slot, leaf in leaves.items()
        )
        root = TrainingNode(root.count, root.total - total_output)
        trees.append(_grow_tree(blocks, root, settings))
    return trees


def _grow_tree(
    blocks: _SpreadBlocks, root: TrainingNode, settings: ModelSettings
) -> TrainingTree:
    tree: TrainingTree = {1: root}
    stats_by_slot: dict[int, NodeStats] = {}
    for depth in range(settings.max_depth):
        level_slots = [slot for slot in tree if slot >> depth]
        if all(tree[slot].count == 1 for slot in level_slots):
            break
        stats_by_slot = fill_sibling_histograms(
            blocks.tally(tree, level_slots, settings.bins), stats_by_slot
        )
        for slot, stats in stats_by_slot.items():
            if split := find_best_split(tree[slot], stats, settings.bins):
                tree[slot], tree[2 * slot], tree[2 * slot + 1] = split
    return tree


def _build_block(
    table: pa.Table,
    bounds: Sequence[Sequence[float]],
    unit: float,
    settings: ModelSettings,
) -> TrainingBlock:
    symbols = pc.unique(table[COMPANY]).sort()
    company_indices = pc.index_in(table[COMPANY], symbols).to_numpy()
    table = table.take(np.argsort(company_indices, kind="stable"))
    bin_indices = list(
        map(
            np.searchsorted,
            bounds,
            (table[name].to_numpy() for name in settings.features),
        )
    )
    return TrainingBlock(
        symbols,
        np.bincount(company_indices).astype(np.int32),
        np.array(bin_indices, np.uint8),
        np.rint(table[LABEL].to_numpy() / unit),
    )


def _iter_updated_blocks(
    unwritten: Sequence[tuple], batches: Iterable[pa.RecordBatch]
) -> Iterator[TrainingBlock]:
    """Yield each block after subtracting the outputs of trees trained since its last checkpoint."""
    for batch in batches:
        for row in batch.to_struct_array():
            block = TrainingBlock.from_row(row)
            for tree, leaf_outputs in unwritten:
                block.subtract(tree, leaf_outputs)
            yield block


def _rewrite_blocks(
    unwritten: Sequence[tuple], batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for block in _iter_updated_blocks(unwritten, batches):
        yield block.to_batch()


def _compute_histograms(
    unwritten: Sequence[tuple],
    tree: TrainingTree,
    slots: Sequence[int],
    bins: int,
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    freeze_imports()
    blocks = _iter_updated_blocks(unwritten, batches)
    return _merge_histograms_to_batch(
        stats for block in blocks for stats in block.tally(tree, slots, bins)
    )


def _merge_histogram_batches(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    return _merge_histograms_to_batch(
        NodeStats(**row) for batch in batches for row in batch.to_pylist()
    )


def _merge_histograms_to_batch(
    node_stats: Iterable[NodeStats],
) -> Iterator[pa.RecordBatch]:
    if merged := merge_node_stats(node_stats):
        yield pa.RecordBatch.from_pylist([stats._asdict() for stats in merged])
