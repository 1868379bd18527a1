"""Per-task blocks of binned training rows, and the node statistics used to find splits.

A company's rows never span blocks. Each task can therefore evaluate the one-vs-rest split for each
of its companies from their residual sums and return only the best. The cost scales with the row
count, rather than with rows times companies as it would with one-hot encoding.

Residuals are quantized to integer multiples of a small unit, and stay small enough to be summed
exactly as doubles. Sums are therefore order-independent, and partitioning cannot change a tree.
"""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Iterable, Mapping
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa

BLOCK_SCHEMA = (
    "symbols array<string>, sizes binary, bins binary, residuals binary, total double"
)
NODE_STATS_SCHEMA = """
    slot bigint, histogram binary, gain double, symbol string, count double, total double"""


class TrainingNode(NamedTuple):
    """A tree node during training, with its row count and residual sum.

    A numeric split sends a row right if its bin for ``feature`` is greater than ``cut``. A company
    split sends it right if its company is ``symbol``. Leaves have zero ``gain``.
    """

    count: float
    total: float
    gain: float = 0.0
    feature: int | None = None
    cut: int | None = None
    symbol: str | None = None


TrainingTree = dict[int, TrainingNode]
"""Nodes keyed by slot (heap index): the root is 1, and the children of s are 2s and 2s + 1."""


class NodeStats(NamedTuple):
    """Partial aggregates for a node: its histogram and its best company split.

    ``histogram`` holds row counts and residual sums per feature and bin. It is empty for the larger
    of two siblings, and is derived later by subtracting the smaller sibling's from the parent's.
    """

    slot: int
    histogram: bytes
    gain: float
    symbol: str
    count: float
    total: float


@dataclass
class TrainingBlock:
    """A block of training rows sorted by symbol. ``sizes`` holds the row count of each symbol.

    ``bins`` has shape (features, rows).
    """

    symbols: pa.Array
    sizes: np.ndarray
    bins: np.ndarray
    residuals: np.ndarray

    @classmethod
    def from_row(cls, row: pa.StructScalar) -> TrainingBlock:
        """Deserialize a row produced by ``to_batch`` (zero-copy)."""
        sizes = np.frombuffer(row["sizes"].as_buffer(), np.int32)
        residuals = np.frombuffer(row["residuals"].as_buffer())
        bins = np.frombuffer(row["bins"].as_buffer(), np.uint8).reshape(
            -1, len(residuals)
        )
        return cls(row["symbols"].values, sizes, bins, residuals)

    def to_batch(self) -> pa.RecordBatch:
        """Serialize the block as a single-row batch with ``BLOCK_SCHEMA``."""
        symbols = pa.ListArray.from_arrays([0, len(self.symbols)], self.symbols)
        arrays = {
            name: [getattr(self, name).tobytes()]
            for name in ("sizes", "bins", "residuals")
        }
        return pa.record_batch(
            {"symbols": symbols, **arrays, "total": [self.residuals.sum()]}
        )

    def tally(
        self, tree: TrainingTree, slots: Iterable[int], num_bins: int
    ) -> list[NodeStats]:
        """Compute statistics for the given leaves, skipping those with no rows in this block."""
        leaf_slots, leaf_indices = self._leaves(tree)
        company_ids = np.repeat(np.arange(len(self.sizes), dtype=np.int32), self.sizes)
        node_stats = []
        for slot in slots:
            if not len(rows := np.flatnonzero(leaf_indices == leaf_slots.index(slot))):
                continue
            residuals = self.residuals.take(rows)
            companies = company_ids.take(rows)
            histogram = (
                b""
                if _is_larger_sibling(tree, slot)
                else self._histogram(rows, residuals, num_bins)
            )
            offsets = np.flatnonzero(
                np.concatenate([[True], companies[1:] != companies[:-1], [True]])
            )
            counts = np.diff(offsets).astype(float)
            totals = np.add.reduceat(residuals, offsets[:-1])
            gains = split_gains(tree[slot], counts, totals)
            best = gains.argmax()
            symbol = self.symbols[companies[offsets[best]]].as_py()
            node_stats.append(
                NodeStats(
                    slot, histogram, gains[best], symbol, counts[best], totals[best]
                )
            )
        return node_stats

    def subtract(self, tree: TrainingTree, outputs: Mapping[int, float]) -> None:
        """Subtract each leaf's output from the residuals of its rows."""
        leaf_slots, leaf_indices = self._leaves(tree)
        predictions = np.array([outputs[slot] for slot in leaf_slots], float).take(
            leaf_indices
        )
        self.residuals = np.subtract(self.residuals, predictions, out=predictions)

    def _histogram(
        self, rows: np.ndarray, residuals: np.ndarray, num_bins: int
    ) -> bytes:
        histogram = np.empty((2, len(self.bins), num_bins))
        bin_indices = np.empty(len(rows), np.intp)
        for feature, values in enumerate(self.bins):
            bin_indices[:] = values.take(rows) if len(rows) < len(values) else values
            histogram[0, feature] = np.bincount(bin_indices, None, num_bins)
            histogram[1, feature] = np.bincount(bin_indices, residuals, num_bins)
        return histogram.tobytes()

    def _leaves(self, tree: TrainingTree) -> tuple[list[int], np.ndarray]:
        """Return the tree's leaf slots and, for each row, the index of its leaf in that list.

        Vectorized arithmetic on whole byte columns is much faster than selecting each node's rows.
        """
        dtype = np.min_scalar_type(len(tree) // 2).type
        leaf_slots = [1]
        leaf_indices = np.zeros(len(self.residuals), dtype)
        for slot in sorted(slot for slot, node in tree.items() if node.gain):
            node, left, right = tree[slot], leaf_slots.index(slot), len(leaf_slots)
            leaf_slots[left] = 2 * slot
            leaf_slots.append(2 * slot + 1)
            if node.symbol is None:
                goes_right = (leaf_indices == left) & (
                    self.bins[node.feature] > node.cut
                )
                leaf_indices += goes_right.view(np.uint8) * dtype(right - left)
            else:
                company_leaves = leaf_indices[self._rows_of(node.symbol)]
                company_leaves[company_leaves == left] = right
        return leaf_slots, leaf_indices

    def _rows_of(self, symbol: str) -> slice:
        index = bisect_left(self.symbols, symbol, key=lambda scalar: scalar.as_py())
        if index == len(self.symbols) or self.symbols[index].as_py() != symbol:
            return slice(0)
        start = self.sizes[:index].sum()
        return slice(start, start + self.sizes[index])


def _is_larger_sibling(tree: TrainingTree, slot: int) -> bool:
    """Return whether a node has more rows than its sibling. Ties go to the right child."""
    return slot > 1 and (tree[slot].count, slot) > (tree[slot ^ 1].count, slot ^ 1)


def fill_sibling_histograms(
    node_stats: Iterable[NodeStats], parents: Mapping[int, NodeStats]
) -> dict[int, NodeStats]:
    """Index a level's merged stats by slot, deriving larger siblings' histograms by subtraction."""
    stats_by_slot = {stats.slot: stats for stats in node_stats}
    for slot, stats in stats_by_slot.items():
        if not stats.histogram:
            parent_hist = parents[slot // 2].histogram
            sibling_hist = stats_by_slot[slot ^ 1].histogram
            histogram = np.frombuffer(parent_hist) - np.frombuffer(sibling_hist)
            stats_by_slot[slot] = stats._replace(histogram=histogram.tobytes())
    return stats_by_slot


def split_gains(
    node: TrainingNode, counts: np.ndarray, totals: np.ndarray
) -> np.ndarray:
    """Compute each split's squared error reduction from one side's row count and residual sum."""
    other_counts = node.count - counts
    mean_diff = totals / np.maximum(counts, 1) - (node.total - totals) / np.maximum(
        other_counts, 1
    )
    return mean_diff**2 * (counts * other_counts / node.count)


def merge_node_stats(node_stats: Iterable[NodeStats]) -> list[NodeStats]:
    """Merge partial stats per node. Ties between company splits go to the lowest symbol."""
    merged: dict[int, NodeStats] = {}
    for stats in node_stats:
        if existing := merged.get(stats.slot):
            histogram = np.frombuffer(existing.histogram) + np.frombuffer(
                stats.histogram
            )
            best = min(
                existing,
                stats,
                key=lambda candidate: (-candidate.gain, candidate.symbol),
            )
            merged[stats.slot] = best._replace(histogram=histogram.tobytes())
        else:
            merged[stats.slot] = stats
    return list(merged.values())


def find_best_split(
    node: TrainingNode, stats: NodeStats, num_bins: int
) -> tuple[TrainingNode, TrainingNode, TrainingNode] | None:
    """Return (parent, left, right) for the best split, or None if no split reduces the error."""
    counts, totals = (
        np.frombuffer(stats.histogram).reshape(2, -1, num_bins).cumsum(axis=2)
    )
    gains = split_gains(node, counts, totals)
    best = divmod(int(gains.argmax()), num_bins)
    if stats.gain > gains[best]:
        parent = node._replace(gain=stats.gain, symbol=stats.symbol)
        left = TrainingNode(node.count - stats.count, node.total - stats.total)
    else:
        parent = node._replace(gain=float(gains[best]), feature=best[0], cut=best[1])
        left = TrainingNode(float(counts[best]), float(totals[best]))
    right = TrainingNode(node.count - left.count, node.total - left.total)
    return (parent, left, right) if parent.gain else None
