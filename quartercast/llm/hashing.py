"""Vectorised hash functions that are deterministic across machines and runs."""

import hashlib
from collections.abc import Iterable

import numpy as np
import pyarrow as pa

from quartercast.llm.batches import counts_to_offsets, expand, to_offsets_and_bytes

# The increment and the two multipliers of the SplitMix64 generator (Steele, Lea and Flood, 2014).
_STEP = np.uint64(0x9E3779B97F4A7C15)
_FIRST_MULTIPLIER = np.uint64(0xBF58476D1CE4E5B9)
_SECOND_MULTIPLIER = np.uint64(0x94D049BB133111EB)


def splitmix64(seeds: np.ndarray, counter: np.ndarray | int = 0) -> np.ndarray:
    """Return the SplitMix64 output at index ``counter`` for each 64-bit seed."""
    bits = seeds + (np.atleast_1d(counter).astype(np.uint64) + 1) * _STEP
    bits ^= bits >> 30
    bits *= _FIRST_MULTIPLIER
    bits ^= bits >> 27
    bits *= _SECOND_MULTIPLIER
    bits ^= bits >> 31
    return bits


def hash_words(words: pa.Array) -> np.ndarray:
    """Compute a 64-bit hash of each string in 8-byte chunks. All strings must be non-empty."""
    offsets, data = to_offsets_and_bytes(words)
    lengths = np.diff(offsets)
    chunk_counts = (lengths + 7) // 8
    word_idx, chunk_idx = expand(chunk_counts)
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    windows = np.ndarray(len(data), "<u8", padded, strides=(1,))
    excess_bytes = np.maximum(8 * (chunk_idx + 1) - lengths[word_idx], 0)
    chunks = windows[offsets[word_idx] + 8 * chunk_idx] << (8 * excess_bytes).astype(
        np.uint64
    )
    return np.add.reduceat(
        splitmix64(chunks, 8 * chunk_idx + excess_bytes),
        counts_to_offsets(chunk_counts)[:-1],
    )


def compute_digests(contents: Iterable[bytes | np.ndarray]) -> pa.Array:
    """Compute 128-bit digests, wide enough that collisions are negligible at any corpus size."""
    return pa.array(
        [hashlib.blake2b(c, digest_size=16).digest() for c in contents], pa.binary()
    )
