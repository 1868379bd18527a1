"""Vectorised edit distance computation for pairs of lines within a batch of texts."""

from collections.abc import Iterator, Sequence

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from quartercast.llm.batches import counts_to_offsets
from quartercast.llm.simhash import are_similar, code_points

_WORD_BITS = 64
_MEASURED_PAIRS = 1 << 12
_MEASURED_WORDS = 1 << 21
_SHORTEST_STRIDE = 16
# Outside these limits, comparing one pair at a time is faster than vectorising.
LONGEST_LINE = 4096
_LARGEST_ALPHABET = 1024
_FEWEST_PAIRS = 16


def are_similar_batch(
    firsts: Sequence[str], seconds: Sequence[str], threshold: float
) -> np.ndarray:
    """Evaluate ``are_similar`` for each pair of lines. All lines must be non-empty."""
    pairs = np.arange(2 * len(firsts)).reshape(2, -1)
    return EncodedLineCache([*firsts, *seconds], threshold).verdicts(pairs)


def max_edit_distances(max_lengths: np.ndarray, threshold: float) -> np.ndarray:
    """Return an upper bound on each similar pair's edit distance, given its longer line length."""
    return ((1 - threshold) * max_lengths).astype(np.int64) + 1


class EncodedLineCache:
    """Cache of non-empty lines, encoded once and reused across pairwise comparisons."""

    def __init__(self, lines: Sequence[str], threshold: float) -> None:
        self._lines = lines
        self._threshold = threshold
        self._coded = None
        self._lengths = np.array(list(map(len, lines)), int)
        characters = code_points("".join(lines))
        alphabet = np.zeros(characters.max(initial=0) + 1, bool)
        alphabet[characters] = True
        if alphabet.sum() <= _LARGEST_ALPHABET:
            symbols = (np.cumsum(alphabet) - 1).astype(np.int16)[characters]
            self._coded = EncodedLines(symbols, self._lengths)

    def verdicts(self, pairs: np.ndarray) -> np.ndarray:
        """Evaluate ``are_similar`` for the two lines indexed by each column of ``pairs``."""
        lengths = self._lengths[pairs]
        max_lengths = lengths.max(axis=0)
        is_similar, is_batched = np.zeros((2, len(max_lengths)), bool)
        eligible_lengths = np.sort(max_lengths[max_lengths <= LONGEST_LINE])
        if self._coded and len(eligible_lengths) >= _FEWEST_PAIRS:
            is_batched = max_lengths <= eligible_lengths[-_FEWEST_PAIRS]
            max_edits = max_edit_distances(max_lengths[is_batched], self._threshold)
            edits = self._coded.distances(
                pairs[:, is_batched], lengths[:, is_batched], max_edits
            )
            is_similar[is_batched] = (max_lengths[is_batched] - edits) / max_lengths[
                is_batched
            ] >= self._threshold
        for pair_idx in np.flatnonzero(~is_batched):
            first, second = (self._lines[line_idx] for line_idx in pairs[:, pair_idx])
            is_similar[pair_idx] = are_similar(first, second, self._threshold)
        return is_similar


class EncodedLines:
    """Concatenated lines of the given lengths, with characters encoded as small integers."""

    def __init__(self, symbols: np.ndarray, lengths: np.ndarray) -> None:
        self._starts = counts_to_offsets(lengths)[:-1]
        self._filler = int(symbols.max(initial=0)) + 1
        self._windows = sliding_window_view(
            np.pad(symbols, (0, _WORD_BITS)), _WORD_BITS
        )
        self._alphabet = self._filler + 1

    def distances(
        self, pairs: np.ndarray, lengths: np.ndarray, max_edits: np.ndarray
    ) -> np.ndarray:
        """Return the edit distance for each column of ``pairs``, truncating lines to ``lengths``.

        Distances are exact up to the pair's ``max_edits``. For larger distances, the result is only
        guaranteed to exceed ``max_edits``.
        """
        pairs = np.where(np.greater(*lengths), pairs[::-1], pairs)
        widths = lengths.min(axis=0)
        heights = lengths.max(axis=0)
        order = np.argsort(-heights, kind="stable")
        distances = np.empty_like(heights)
        for batch in (
            order[span] for span in _batch_by_height(heights[order], self._alphabet)
        ):
            table_bounds = widths[batch], heights[batch], max_edits[batch]
            distances[batch] = self._fill_tables(*pairs[:, batch], *table_bounds)
        return distances

    def _fill_tables(
        self,
        shorter_lines: np.ndarray,
        longer_lines: np.ndarray,
        widths: np.ndarray,
        heights: np.ndarray,
        max_edits: np.ndarray,
    ) -> np.ndarray:
        """Fill each DP table in column strides until it is complete or exceeds ``max_edits``.

        Values never decrease along the diagonal through a table's final cell, and stay constant
        past that cell, where both lines are padded. Only the band of diagonals reachable within
        ``max_edits`` is computed (Ukkonen, 1985). Outside the band, every step counts as an edit.
        """
        length_diffs = heights - widths
        max_width = int(widths.max())
        band_margins = np.maximum(max_edits - length_diffs, 0) // 2
        stride = int(np.clip(max_edits.max() // 4, _SHORTEST_STRIDE, _WORD_BITS))
        last_rows = np.minimum(widths + -widths % stride, max_width) + length_diffs
        block_starts = np.arange(0, last_rows.max(), _WORD_BITS)
        patterns, pattern_idx = np.unique(
            longer_lines << 32 | heights, return_inverse=True
        )
        match_masks = self._places(patterns >> 32, patterns & 0xFFFFFFFF, block_starts)
        active = np.arange(len(length_diffs))
        distances = np.empty_like(heights)
        deltas = np.zeros((2, len(block_starts), len(length_diffs)), np.uint64)
        deltas[0] = ~np.uint64(0)
        for start in range(0, max_width, stride):
            stop = min(start + stride, max_width)
            rows = stop + length_diffs[active]
            first_block = max(start - band_margins[active].max(), 0) // _WORD_BITS
            end_block = np.searchsorted(
                block_starts,
                np.minimum(stop + length_diffs + band_margins, last_rows)[active].max(),
            )
            symbols = self._stretch(shorter_lines[active], widths[active], start, stop)
            mask_indices = (
                np.ascontiguousarray(symbols.T) + pattern_idx[active] * self._alphabet
            )
            _advance_columns(
                *deltas[:, first_block:end_block],
                match_masks[first_block:end_block],
                mask_indices
            )
            unused_bits = np.clip(
                block_starts[:end_block, None] + _WORD_BITS - rows, 0, _WORD_BITS
            ).astype(np.uint64)
            rises, falls = np.bitwise_count(deltas[:, :end_block] << unused_bits).sum(
                axis=1, dtype=np.int64
            )
            distances[active] = stop + rises - falls
            is_active = (stop < widths[active]) & (
                distances[active] <= max_edits[active]
            )
            if not is_active.any():
                break
            if not is_active.all():
                active = active[is_active]
                deltas = deltas.compress(is_active, axis=2)
        return distances

    def _stretch(
        self, lines: np.ndarray, lengths: np.ndarray, start: int, stop: int
    ) -> np.ndarray:
        """Return symbols ``start:stop`` (at most 64) of each line, padded past its length."""
        symbols = self._windows[
            self._starts[lines] + np.minimum(start, lengths), : stop - start
        ]
        if lengths.min() < stop:
            np.putmask(
                symbols, np.arange(start, stop) >= lengths[:, None], self._filler
            )
        return symbols

    def _places(
        self, lines: np.ndarray, lengths: np.ndarray, block_starts: np.ndarray
    ) -> np.ndarray:
        """Build a bitmask per block, line and symbol of the symbol's positions in that block."""
        match_masks = np.zeros(
            (len(block_starts), len(lines) * self._alphabet), np.uint64
        )
        line_offsets = np.arange(len(lines))[:, None] * self._alphabet
        bits = np.tile(1 << np.arange(_WORD_BITS, dtype=np.uint64), len(lines))
        for block_masks, start in zip(match_masks, block_starts):
            mask_indices = line_offsets + self._stretch(
                lines, lengths, start, start + _WORD_BITS
            )
            np.add.at(block_masks, mask_indices.ravel(), bits)
        return match_masks


def _batch_by_height(heights: np.ndarray, alphabet_size: int) -> Iterator[slice]:
    """Split descending table heights into memory-bounded batches similar enough to share a band."""
    start = 0
    while start < len(heights):
        max_height = int(heights[start])
        words_per_pair = (max_height // _WORD_BITS + 2) * alphabet_size
        batch = heights[
            start : start + min(_MEASURED_PAIRS, _MEASURED_WORDS // words_per_pair + 1)
        ]
        stop = start + np.count_nonzero(batch >= max_height // 2 - _WORD_BITS)
        yield slice(start, stop)
        start = stop


def _advance_columns(
    rises: np.ndarray,
    falls: np.ndarray,
    match_masks: np.ndarray,
    mask_indices: np.ndarray,
) -> None:
    """Advance 64-row blocks in place by one column for each row of ``mask_indices``.

    Each block carries the horizontal deltas of its last row into the next block (Myers, 1999).
    That block lags one column behind, so all blocks can be updated in one vectorised step.
    """
    num_blocks = len(match_masks)
    reversed_indices = mask_indices[::-1]
    carries = np.zeros((2, num_blocks + 1, mask_indices.shape[1]), np.uint64)
    offsets = np.arange(num_blocks)[:, None] * match_masks.shape[1]
    for step in range(len(mask_indices) + num_blocks - 1):
        remaining = len(mask_indices) - 1 - step
        first = max(-remaining, 0)
        end = min(step + 1, num_blocks)
        matches = match_masks.take(
            reversed_indices[remaining + first : remaining + end] + offsets[first:end]
        )
        carry_in = (carries[0, first:end], carries[1, first:end]) if end > 1 else ()
        h_nonpositive, h_negative = _next_column(
            rises[first:end], falls[first:end], matches, carry_in
        )
        if num_blocks > 1:
            np.right_shift(
                h_nonpositive, _WORD_BITS - 1, out=carries[0, first + 1 : end + 1]
            )
            np.right_shift(
                h_negative, _WORD_BITS - 1, out=carries[1, first + 1 : end + 1]
            )


def _next_column(
    rises: np.ndarray,
    falls: np.ndarray,
    matches: np.ndarray,
    above: Sequence[np.ndarray],
) -> tuple[np.ndarray, np.ndarray]:
    """Advance the vertical delta masks ``rises`` (+1) and ``falls`` (-1) one column in place.

    Return masks of the rows with non-positive and negative horizontal deltas. ``above`` holds the
    same flags for the row above each block. If it is empty, that row's delta is taken to be +1.
    """
    matches |= falls
    if above:
        matches |= above[1]
    diagonal_zero = matches & rises
    diagonal_zero += rises
    diagonal_zero ^= rises
    diagonal_zero |= matches
    h_nonpositive = diagonal_zero | rises
    h_negative = diagonal_zero & rises
    h_nonpositive ^= falls
    shifted = np.add(h_nonpositive, h_nonpositive, out=matches)
    np.add(h_negative, h_negative, out=rises)
    if above:
        shifted |= above[0]
        rises |= above[1]
    np.bitwise_and(diagonal_zero, shifted, out=falls)
    shifted ^= falls
    rises |= shifted
    falls ^= diagonal_zero
    return h_nonpositive, h_negative
