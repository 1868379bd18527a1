"""Seeds for candidate generation: hashed character n-grams that similar lines are likely to share.

At similarity ``t`` there is at most one edit per ``1 / (1 - t)`` characters, so by the pigeonhole
principle some n-gram of that length is unchanged. Short lines emit all such n-grams and have no
false negatives. Longer lines would all share one by chance, so each of their seeds combines several
n-grams. These are sampled with MinHash, so that similar lines tend to select the same ones, and
from the whole line, so that a boilerplate phrase rarely forms a seed by itself.
"""

import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from quartercast.llm.batches import counts_to_offsets
from quartercast.llm.hashing import splitmix64
from quartercast.llm.simhash import code_points

# Minimum length of a pair's longer line -> (n-grams per seed, n-gram width in edit spacings).
_SEED_SHAPES = {25: (2, 1.0), 50: (2, 1.4), 100: (2, 2.0)}
_MAX_SPACING = 10
_WORD_LENGTH = 6
_MISS_PROBABILITY = 1e-4
_MULTIPLIER = np.uint64(0x100000001B3)
_HASH_BATCH_SIZE = 1 << 14


def seeds_of(
    lines: pa.Array, threshold: float, share: int = 0, shares: int = 1
) -> pa.ListArray:
    """Return each normalised line's distinct seeds, covering every length a match could have.

    Seeds are split into ``shares`` partitions, and only partition ``share`` is returned. A given
    seed falls in the same partition for every line.
    """
    lengths = pc.utf8_length(lines).to_numpy()
    min_levels = np.searchsorted(list(_SEED_SHAPES), lengths, "right")
    max_levels = np.searchsorted(
        list(_SEED_SHAPES), lengths / threshold + 1e-9, "right"
    )
    edit_spacing = int(1 / max(1 - threshold, 1 / _MAX_SPACING))
    line_id_chunks, seed_chunks = [], []
    for level, (ngrams_per_seed, width_factor) in enumerate(
        [(1, 1), *_SEED_SHAPES.values()]
    ):
        selected = np.flatnonzero((min_levels <= level) & (level <= max_levels))
        width = round(edit_spacing * width_factor)
        counts, hashes = _hash_windows(
            lines.take(selected), width, margin=max(edit_spacing - 2, 0)
        )
        if level:
            seed_indices = np.arange(
                share, _seed_count(ngrams_per_seed, width, threshold), shares
            )
            line_ids, hashes = _draw(counts, hashes, seed_indices, ngrams_per_seed)
        else:
            line_ids = np.repeat(np.arange(len(counts)), counts)
            in_partition = hashes % shares == share
            line_ids, hashes = _deduplicate_line_hashes(
                line_ids[in_partition], hashes[in_partition]
            )
        line_id_chunks.append(selected[line_ids])
        seed_chunks.append((hashes >> 16).view(np.int64))
    all_line_ids = np.concatenate(line_id_chunks)
    all_seeds = np.concatenate(seed_chunks)
    order = np.argsort(all_line_ids, kind="stable")
    offsets = counts_to_offsets(
        np.bincount(all_line_ids[order], minlength=len(lines))
    ).astype(np.int32)
    return pa.ListArray.from_arrays(offsets, all_seeds[order])


def _seed_count(ngrams_per_seed: int, width: int, threshold: float) -> int:
    """Estimate the seeds needed to match lines that share a ``threshold`` fraction of words."""
    intact_prob = threshold ** (1 + (width - 1) / _WORD_LENGTH)
    match_prob = min(
        (intact_prob / (2 - intact_prob)) ** ngrams_per_seed, 1 - _MISS_PROBABILITY
    )
    return math.ceil(math.log(_MISS_PROBABILITY) / math.log1p(-match_prob))


def _hash_windows(
    lines: pa.Array, width: int, margin: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return per-line n-gram counts and the n-gram hashes, padding both line ends by ``margin``."""
    padding = "\n" * margin
    characters = code_points(
        "".join(f"{padding}{line}{padding}" for line in lines.to_pylist())
    )
    lengths = pc.utf8_length(lines).to_numpy() + 2 * margin
    hashes = np.zeros(max(len(characters) - width + 1, 0), np.uint64)
    for start in range(0, len(hashes), _HASH_BATCH_SIZE):
        batch_hashes = hashes[start : start + _HASH_BATCH_SIZE]
        window = characters[start : start + len(batch_hashes) + width].astype(np.uint64)
        for shift in range(width):
            batch_hashes ^= window[shift : shift + len(batch_hashes)]
            batch_hashes *= _MULTIPLIER
        batch_hashes[:] = splitmix64(batch_hashes, width)
    counts = np.maximum(lengths - width + 1, 0)
    run_lengths = np.column_stack([counts, lengths - counts]).ravel()
    return (
        counts,
        hashes[
            np.repeat(np.tile([True, False], len(lines)), run_lengths)[: len(hashes)]
        ],
    )


def _deduplicate_line_hashes(
    line_ids: np.ndarray, hashes: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    order = np.lexsort((hashes, line_ids))
    is_first = np.ones(len(order), bool)
    is_first[1:] = (np.diff(line_ids[order]) != 0) | (np.diff(hashes[order]) != 0)
    return line_ids[order[is_first]], hashes[order[is_first]]


def _draw(
    counts: np.ndarray,
    hashes: np.ndarray,
    seed_indices: np.ndarray,
    ngrams_per_seed: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Return line indices and the requested seeds, each combining ``ngrams_per_seed`` MinHashes."""
    line_ids = np.flatnonzero(counts)
    starts = counts_to_offsets(counts)[line_ids]
    hashes32 = hashes.astype(np.uint32)
    permutation_ids = (
        seed_indices[:, None] * ngrams_per_seed + np.arange(ngrams_per_seed)
    ).ravel()
    multipliers = splitmix64(permutation_ids.astype(np.uint64)).astype(np.uint32) | 1
    min_hashes = np.empty((len(line_ids), len(multipliers)), np.uint64)
    permuted = np.empty_like(hashes32)
    for i, multiplier in enumerate(multipliers):
        min_hashes[:, i] = np.minimum.reduceat(
            np.multiply(hashes32, multiplier, out=permuted), starts
        )
    seeds = splitmix64(min_hashes << 32 | multipliers).ravel()
    return np.repeat(line_ids, len(seed_indices)), sum(
        seeds[j::ngrams_per_seed] for j in range(ngrams_per_seed)
    )
