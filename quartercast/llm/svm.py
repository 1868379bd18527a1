"""Hashed character n-gram features and a linear support vector machine trained in a single task."""

from collections.abc import Sequence

import numpy as np

_FEATURE_BITS = 14
NUM_FEATURES = 1 << _FEATURE_BITS

SparseVector = tuple[np.ndarray, np.ndarray]

_MAX_NGRAM_LENGTH = 3
_WINDOW_CHARACTERS = 1 << 20
# The odd number nearest to 2 ** 32 divided by the golden ratio, for multiplicative hashing.
_MULTIPLIER = np.uint32(0x9E3779B9)
_ASCII_LETTERS_ONLY = bytes(
    b if b >= 0x80 or bytes([b]).isalpha() else 0x20 for b in range(256)
)


def ngram_features(text: str) -> SparseVector:
    """Return the L2-normalised square roots of a text's hashed 1- to 3-gram counts.

    Case is ignored, and a run of ASCII characters other than letters counts as one space.
    """
    words = text.lower().encode().translate(_ASCII_LETTERS_ONLY).split()
    padded = b" ".join([b"", *words, b""]).decode()
    counts = np.zeros(NUM_FEATURES, np.int64)
    for start in range(0, len(padded), _WINDOW_CHARACTERS):
        window = padded[start : start + _WINDOW_CHARACTERS + _MAX_NGRAM_LENGTH - 1]
        code_points = np.frombuffer(window.encode("utf-32-le"), np.uint32)
        hashes = np.zeros(len(code_points), np.uint32)
        for offset in range(min(_MAX_NGRAM_LENGTH, len(code_points))):
            hashes = (
                hashes[: len(code_points) - offset] + code_points[offset:]
            ) * _MULTIPLIER
            features = hashes[:_WINDOW_CHARACTERS] >> (32 - _FEATURE_BITS)
            counts += np.bincount(features, minlength=NUM_FEATURES)
    indices = np.flatnonzero(counts > 0).astype(np.int32)
    nonzero_counts = counts[indices]
    return indices, np.sqrt(nonzero_counts / nonzero_counts.sum()).astype(np.float32)


def train_svm(
    vectors: Sequence[SparseVector],
    labels: np.ndarray,
    cost: float = 1.0,
    tolerance: float = 0.01,
    max_epochs: int = 30,
) -> np.ndarray:
    """Fit weights that minimise half their squared L2 norm plus ``cost`` times the hinge loss.

    Uses dual coordinate descent (Hsieh et al., 2008). Labels are +1 or -1, and class weights are
    balanced so that both classes have the same total weight regardless of their size.
    """
    weights = np.zeros(NUM_FEATURES)
    alphas = [0.0] * len(labels)
    class_costs = {
        label: cost * len(labels) / (2 * np.sum(labels == label))
        for label in set(labels.tolist())
    }
    squared_norms = [float(values @ values) or 1.0 for _, values in vectors]
    rng = np.random.default_rng(0)
    for _ in range(max_epochs):
        max_step = 0.0
        for i in rng.permutation(len(labels)).tolist():
            (indices, values), label = vectors[i], int(labels[i])
            neg_gradient = 1 - label * float(weights[indices] @ values)
            alpha = min(
                max(alphas[i] + neg_gradient / squared_norms[i], 0.0),
                class_costs[label],
            )
            if step := alpha - alphas[i]:
                weights[indices] += step * label * values
                alphas[i] = alpha
                max_step = max(max_step, abs(step))
        if max_step < tolerance:
            break
    return weights.astype(np.float32)
