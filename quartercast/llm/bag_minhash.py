"""Word shingle multisets and their BagMinHash signatures (Ertl, 2018) for a batch of texts.

Each unit of a shingle's weight, called a *level*, drives a rate-1 Poisson process whose points are
assigned to random registers. Each register stores the minimum arrival time over the bag's levels.
All randomness is seeded by the shingle and the level, so the probability that two bags match in a
register is exactly their weighted Jaccard similarity.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from quartercast.llm.batches import counts_to_offsets, expand
from quartercast.llm.hashing import hash_words, splitmix64

_LEVELS = 1 << 31
# With this margin on the expected fill time, about 1 bag in 12 still has an empty register.
_HORIZON_MARGIN = 2.5
_POINTS_PER_STEP = 4096
_OVERLAP_COLUMNS = 8192


class Bags(NamedTuple):
    """Sorted multisets of shingle hashes, stored in a flat array with ``bounds`` as offsets."""

    shingles: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, width: int) -> Bags:
        """Build bags of lowercase ``width``-word shingles. A shorter text yields one shingle."""
        tokens = pc.utf8_split_whitespace(pc.utf8_lower(texts))
        is_word = pc.not_equal(tokens.flatten(), "")
        word_rows = pc.list_parent_indices(tokens).filter(is_word).to_numpy()
        word_counts = np.bincount(word_rows, minlength=len(texts))
        # Zero-pad each text so that shingles never cross text boundaries.
        hashes = np.zeros(len(word_rows) + width * len(texts), np.uint64)
        hashes[np.arange(len(word_rows)) + width * word_rows] = hash_words(
            tokens.flatten().filter(is_word)
        )
        sizes = np.maximum(word_counts - width + 1, 1)
        text_idx, positions = expand(sizes)
        starts = counts_to_offsets(word_counts + width)[text_idx] + positions
        factors = splitmix64(np.zeros(width, np.uint64), np.arange(width)) | 1
        shingles = splitmix64(
            sum(hashes[starts + i] * factors[i] for i in range(width))
        )
        bags = cls(shingles, counts_to_offsets(sizes))
        for bag in bags.each():
            bag.sort()
        return bags

    def each(self) -> list[np.ndarray]:
        """Return an array view of each bag."""
        return [
            self.shingles[start:stop] for start, stop in pairwise(self.bounds.tolist())
        ]

    def between(self, start: int, stop: int) -> Bags:
        """Return the bags in the index range ``[start, stop)``."""
        offsets = self.bounds[start : stop + 1]
        return Bags(self.shingles[offsets[0] : offsets[-1]], offsets - offsets[0])

    def weighted(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the bag index, hash and count of each distinct shingle in each bag."""
        is_new = np.ones(len(self.shingles) + 1, bool)
        is_new[1:-1] = self.shingles[1:] != self.shingles[:-1]
        is_new[self.bounds] = True
        starts = np.flatnonzero(is_new)
        distinct_counts = np.diff(np.searchsorted(starts, self.bounds))
        bag_idx = np.repeat(np.arange(len(distinct_counts)), distinct_counts)
        return bag_idx, self.shingles[starts[:-1]], np.diff(starts)


def compute_signatures(bags: Bags, num_registers: int) -> np.ndarray:
    """Compute each bag's signature as a row of ``num_registers`` minimum arrival times.

    Points are only generated up to a time horizon by which every register is likely to be filled.
    Bags with an empty register are retried with twice the horizon, so the result matches that of
    the untruncated processes.
    """
    bag_idx, shingles, weights = bags.weighted()
    horizons = (
        num_registers
        * (math.log(num_registers) + _HORIZON_MARGIN)
        / np.diff(bags.bounds)
    )
    signatures = np.full((len(horizons), num_registers), np.inf)
    while len(bag_idx):
        for indices, stream, times in _generate_first_points(
            shingles, weights, horizons[bag_idx]
        ):
            _update_registers(signatures, bag_idx[indices], stream, times, horizons)
        needs_retry = (signatures.max(axis=1) > horizons)[bag_idx]
        bag_idx = bag_idx[needs_retry]
        shingles = shingles[needs_retry]
        weights = weights[needs_retry]
        horizons *= 2
    return signatures.astype(np.float32)


def weighted_jaccard(bags: Bags) -> np.ndarray:
    """Compute pairwise weighted Jaccard similarity: sum of min counts / sum of max counts."""
    bag_idx, shingles, weights = bags.weighted()
    shingle_idx, levels = expand(weights)
    level_hashes = splitmix64(shingles[shingle_idx], levels)
    _, inverse, bag_counts = np.unique(
        level_hashes, return_inverse=True, return_counts=True
    )
    is_shared = bag_counts > 1
    rows = bag_idx[shingle_idx][is_shared[inverse]]
    columns = (np.cumsum(is_shared) - 1)[inverse[is_shared[inverse]]]
    sizes = np.diff(bags.bounds)
    num_shared = int(is_shared.sum())
    overlap = np.zeros((len(sizes), len(sizes)))
    for start in range(0, num_shared, _OVERLAP_COLUMNS):
        incidence = np.zeros(
            (len(sizes), min(_OVERLAP_COLUMNS, num_shared - start)), np.float32
        )
        in_block = (columns >= start) & (columns < start + _OVERLAP_COLUMNS)
        incidence[rows[in_block], columns[in_block] - start] = 1
        overlap += incidence @ incidence.T
    np.fill_diagonal(overlap, sizes)
    return overlap / (sizes[:, None] + sizes - overlap)


def _exponential_variate(bits: np.ndarray) -> np.ndarray:
    """Draw an exponential variate from the upper 32 bits, leaving the rest for ``_uniform_int``."""
    return -np.log(((bits >> 32).view(np.int64) + 0.5) * 2.0**-32)


def _uniform_int(bits: np.ndarray, upper_bound: np.ndarray | int) -> np.ndarray:
    """Draw a uniform integer in ``[0, upper_bound)`` from the lower 32 bits."""
    return (bits & 0xFFFFFFFF).view(np.int64) * upper_bound >> 32


def _generate_first_points(
    shingles: np.ndarray, weights: np.ndarray, horizons: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield the shingle index, random stream and first arrival of each level within the horizon.

    A single process represents a range of levels and splits in two at its first point: one
    subrange inherits the point and the other draws a later one. Subranges above the weight or past
    the horizon are pruned, which keeps large weights cheap. Since most shingles occur once, ranges
    split after levels 1, 2, 4 and so on before they are bisected.
    """
    indices = np.arange(len(shingles))
    low = np.zeros_like(indices)
    high = np.full_like(indices, _LEVELS)
    times = _exponential_variate(splitmix64(shingles)) / _LEVELS
    while len(indices):
        pivot = np.clip(2 * low, 1, (low + high) >> 1)
        bits = splitmix64(shingles[indices], pivot)
        lower_inherits = _uniform_int(bits, high - low) < pivot - low
        delays = _exponential_variate(bits)
        upper = np.flatnonzero(pivot < weights[indices])
        upper_times = (
            times[upper] + lower_inherits[upper] * delays[upper] / (high - pivot)[upper]
        )
        times = np.append(times + ~lower_inherits * delays / (pivot - low), upper_times)
        indices = np.append(indices, indices[upper])
        low = np.append(low, pivot[upper])
        high = np.append(pivot, high[upper])

        in_horizon = times <= horizons[indices]
        is_leaf = high - low == 1
        done = np.flatnonzero(in_horizon & is_leaf)
        active = np.flatnonzero(in_horizon & ~is_leaf)
        yield indices[done], splitmix64(
            shingles[indices[done]], _LEVELS + high[done]
        ), times[done]
        indices = indices[active]
        low = low[active]
        high = high[active]
        times = times[active]


def _update_registers(
    signatures: np.ndarray,
    bag_idx: np.ndarray,
    stream: np.ndarray,
    start_times: np.ndarray,
    horizons: np.ndarray,
) -> None:
    """Update ``signatures`` in place by advancing single-level processes to the horizon.

    When few processes remain active, each draws more points per iteration.
    """
    num_registers, num_drawn = signatures.shape[1], 0
    while len(bag_idx):
        num_steps = max(1, min(_POINTS_PER_STEP // len(bag_idx), 2 * num_drawn))
        bits = splitmix64(stream, np.arange(num_drawn, num_drawn + num_steps)[:, None])
        times = np.vstack([start_times, _exponential_variate(bits)])
        for step in range(num_steps):
            times[step + 1] += times[step]
        register_idx = bag_idx * num_registers + _uniform_int(bits, num_registers)
        np.minimum.at(signatures.ravel(), register_idx.ravel(), times[:-1].ravel())
        active = np.flatnonzero(times[-1] <= horizons[bag_idx])
        bag_idx = bag_idx[active]
        stream = stream[active]
        start_times = times[-1][active]
        num_drawn += num_steps
