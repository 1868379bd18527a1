"""Vectorised prefix filtering of candidate line pairs, with no false negatives.

Removing the same number of trailing characters from two lines cannot increase their edit distance
(Ukkonen, 1985). Unrelated lines exceed the edit limit early, so only their prefixes need to be
shuffled and read.
"""

from collections.abc import Callable, Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

from quartercast.llm.batches import (
    Batches,
    counts_to_offsets,
    expand,
    coalesce_batches,
    to_offsets_and_bytes,
    run_offsets,
    run_start_indices,
    chunk_slices,
    rebatch_by_key,
)
from quartercast.llm.buckets import hash_groups
from quartercast.llm.components import label_components
from quartercast.llm.distances import EncodedLines, max_edit_distances

# Prefix length parameters. They affect how many pairs are pruned here, but never the final result.
_CHARACTERS_PER_EDIT = 1.5
_SPARE_CHARACTERS = 8
_LONGEST_OPENING = 768

_SYMBOLS = 32
_SCREENED_BYTES = 16 << 20
_PAIRS_PER_MEMBER = 4
_LISTED_PAIRS = 1 << 19
_NEIGHBOURHOODS = (1, 2, 8)


def prefix_length(size: Column, threshold: float) -> Column:
    """Return a prefix length that usually distinguishes unrelated lines of ``size`` characters."""
    fraction = _prefix_fraction(threshold)
    return F.least(
        (size * fraction).cast("int") + _SPARE_CHARACTERS, F.lit(_LONGEST_OPENING)
    )


def _prefix_fraction(threshold: float) -> float:
    return min(_CHARACTERS_PER_EDIT * (1 - threshold), 1.0)


def split_buckets(threshold: float, batches: Iterable[pa.RecordBatch]) -> Batches:
    """Split buckets so that every similar pair with different parents still shares a bucket.

    Input must be sorted by ``bucket`` and ``parent``. Each row also has its ``node``, the line's
    prefix in ``opening`` and the full line's ``size`` in characters.
    """
    for batch in rebatch_by_key(coalesce_batches(batches, _SCREENED_BYTES), "bucket"):
        prefixes = Openings(batch["opening"], batch["size"].to_numpy(), threshold)
        bounds = run_offsets(batch["bucket"].to_numpy())
        parent_labels = run_start_indices(
            np.union1d(bounds, run_offsets(batch["parent"].to_numpy()))
        )
        labels = prefixes.merge_groups(parent_labels, bounds)
        order = np.argsort(labels, kind="stable")
        labels = run_start_indices(run_offsets(labels[order]))
        pair_counts = run_start_indices(run_offsets(parent_labels[order])) - labels
        # Sparse groups emit one bucket per pair, so a pair found in many buckets is compared once.
        is_dense = np.bincount(labels, pair_counts - _PAIRS_PER_MEMBER)[labels] > 0
        yield _groups_to_buckets(
            batch, order[is_dense], run_start_indices(run_offsets(labels[is_dense]))
        )
        right_indices, offsets = expand(pair_counts * ~is_dense)
        pairs = prefixes.possible(
            order[np.stack([labels[right_indices] + offsets, right_indices])]
        )
        yield _groups_to_buckets(batch, pairs.T.ravel(), np.arange(pairs.size) // 2)


def _groups_to_buckets(
    batch: pa.RecordBatch, indices: np.ndarray, labels: np.ndarray
) -> pa.RecordBatch:
    nodes, sizes = (batch[name].to_numpy()[indices] for name in ("node", "size"))
    return pa.record_batch(
        {"bucket": hash_groups(nodes, labels), "node": nodes, "size": sizes}
    )


def _iter_pair_chunks(
    items: np.ndarray, starts: np.ndarray, stops: np.ndarray
) -> Iterator[np.ndarray]:
    """Pair each item with every index in its [start, stop) range, yielding bounded-size chunks."""
    counts = np.maximum(stops - starts, 0)
    for chunk in chunk_slices(counts_to_offsets(counts), _LISTED_PAIRS):
        indices, offsets = expand(counts[chunk])
        yield np.stack([starts[chunk][indices] + offsets, items[chunk][indices]])


class Openings:
    """Line prefixes encoded in a reduced alphabet, which never increases their edit distance."""

    def __init__(self, prefixes: pa.Array, sizes: np.ndarray, threshold: float) -> None:
        data = to_offsets_and_bytes(prefixes)[1]
        is_char_end = np.append(data[1:] & 0xC0 != 0x80, True)
        self._lengths = pc.utf8_length(prefixes).to_numpy()
        self._coded = EncodedLines(data[is_char_end] % _SYMBOLS, self._lengths)
        self._sizes, self._threshold = sizes, threshold

    @classmethod
    def of_lines(
        cls, lines: Iterable[str], sizes: np.ndarray, threshold: float
    ) -> "Openings":
        """Build prefixes from full lines whose lengths are given by ``sizes``."""
        lengths = (sizes * _prefix_fraction(threshold)).astype(int) + _SPARE_CHARACTERS
        return cls(
            pa.array([line[:n] for line, n in zip(lines, lengths)]), sizes, threshold
        )

    def merge_groups(
        self,
        labels: np.ndarray,
        bounds: np.ndarray,
        verify_pairs: Callable[[np.ndarray], np.ndarray] | None = None,
    ) -> np.ndarray:
        """Merge potentially similar groups in each bucket, labelling each by its first row index.

        If given, ``verify_pairs`` selects which pairs to accept after the prefix filter.
        """
        bucket_keys = run_start_indices(bounds) << 32
        order = np.argsort(bucket_keys + self._sizes)
        sizes = self._sizes[order]
        indices = np.arange(len(labels))
        min_indices = np.searchsorted(
            bucket_keys + sizes, bucket_keys + self._fitting_sizes(sizes)[0]
        )

        def merge_pairs(labels: np.ndarray, pairs: np.ndarray) -> np.ndarray:
            edges = self.possible(pairs[:, np.not_equal(*labels[pairs])])
            edges = edges[:, verify_pairs(edges)] if verify_pairs else edges
            return label_components(len(labels), *labels[edges])[labels]

        # Compare neighbours first to merge large duplicate clusters and skip their remaining pairs.
        for gap_start, gap_stop in pairwise(_NEIGHBOURHOODS):
            starts = np.maximum(min_indices, indices - gap_stop + 1)
            for pairs in _iter_pair_chunks(indices, starts, indices - gap_start + 1):
                labels = merge_pairs(labels, order[pairs])
        rank = np.argsort(order)
        for pairs in self._open_pairs(labels, bounds):
            labels = merge_pairs(
                labels, pairs[:, abs(np.subtract(*rank[pairs])) >= _NEIGHBOURHOODS[-1]]
            )
        return labels

    def _open_pairs(
        self, labels: np.ndarray, bounds: np.ndarray
    ) -> Iterator[np.ndarray]:
        """Yield each bucket's length-compatible pairs, except those within its largest group."""
        priority = np.bincount(labels)[labels] << 32 | labels
        in_largest = priority == np.repeat(
            np.maximum.reduceat(priority, bounds[:-1]), np.diff(bounds)
        )
        segment_keys = 2 * run_start_indices(bounds) + in_largest << 32
        order = np.argsort(segment_keys + self._sizes)
        keys = (segment_keys + self._sizes)[order]
        pending = np.flatnonzero(~in_largest[order])
        pending_base = segment_keys[order[pending]]
        largest_base = segment_keys[order[pending]] + (1 << 32)
        min_sizes, max_sizes = self._fitting_sizes(self._sizes[order[pending]])
        starts = np.searchsorted(
            keys, np.column_stack([pending_base + min_sizes, largest_base + min_sizes])
        )
        stops = np.column_stack(
            [pending, np.searchsorted(keys, largest_base + max_sizes, "right")]
        )
        for pairs in _iter_pair_chunks(
            np.repeat(pending, 2), starts.ravel(), stops.ravel()
        ):
            yield order[pairs]

    def _fitting_sizes(self, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the minimum and maximum length of a similar line for each of ``sizes``."""
        max_sizes = np.minimum(sizes / self._threshold + 1e-6, (1 << 32) - 1)
        return np.ceil(sizes * self._threshold - 1e-6).astype(
            np.int64
        ), max_sizes.astype(np.int64)

    def possible(self, pairs: np.ndarray) -> np.ndarray:
        """Filter ``pairs`` (one pair per column) to those whose lines may be similar."""
        pairs = np.where(np.greater(*self._sizes[pairs]), pairs[::-1], pairs)
        max_sizes = self._sizes[pairs[1]]
        edits = max_sizes - self._sizes[pairs[0]]
        short_lengths = np.minimum(
            self._lengths[pairs[0]], self._lengths[pairs[1]] - edits
        )
        needs_distance = (short_lengths > 0) & (
            short_lengths + edits > (1 - self._threshold) * max_sizes
        )
        lengths = np.stack([short_lengths, short_lengths + edits])[:, needs_distance]
        max_edits = max_edit_distances(max_sizes[needs_distance], self._threshold)
        edits[needs_distance] = self._coded.distances(
            pairs[:, needs_distance], lengths, max_edits
        )
        return pairs[:, (max_sizes - edits) / max_sizes >= self._threshold]
