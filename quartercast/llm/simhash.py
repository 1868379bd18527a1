"""Line normalisation, SimHash fingerprinting and edit distance for a batch of texts."""

from collections.abc import Iterator, Sequence
from itertools import count

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from quartercast.llm.batches import (
    counts_to_offsets,
    expand,
    from_offsets_and_bytes,
    to_offsets_and_bytes,
    run_offsets,
)
from quartercast.llm.hashing import hash_words, splitmix64

# Kana and common Chinese characters (written without spaces), and their lowest UTF-8 lead byte.
_UNSPACED_SCRIPT_PATTERN = r"[\x{3040}-\x{9FFF}]"
_UNSPACED_LEAD_BYTE = 0xE3
_LOWEST_BIT_OF_EACH_BYTE = np.uint64(0x0101010101010101)
_VOTES_PER_BYTE = 255
_WORD_CLASSES = 7
# A difference set modulo 7: any two classes appear together in one of its seven shifts.
_EXCLUDED_CLASS_OFFSETS = np.array([0, 1, 3])
# With fewer words than this, blocks of unrelated lines would collide too often.
_MIN_VOTING_WORDS = 4
_SHORT_LINE_LENGTH = 2048
_ANCHOR_LENGTH = 24


def _normalise_byte(byte: int) -> int:
    character = bytes([byte])
    if character.isdigit():
        return ord("0")
    return (
        byte if character.isalpha() or character == b"\n" or byte >= 0x80 else ord(" ")
    )


_NORMALISATION_TABLE = bytes(map(_normalise_byte, range(256)))


def normalise_texts(texts: pa.Array) -> pa.Array:
    """Lower-case texts, mapping digits to 0 and other ASCII non-letters except newlines to spaces.

    Characters of unspaced scripts are padded with spaces so that each counts as a word.
    """
    bounds, data = to_offsets_and_bytes(pc.utf8_lower(texts))
    data = np.frombuffer(data.tobytes().translate(_NORMALISATION_TABLE), np.uint8)
    normalised = from_offsets_and_bytes(bounds, data, pa.string())
    if data.max(initial=0) >= _UNSPACED_LEAD_BYTE:
        return pc.replace_substring_regex(normalised, _UNSPACED_SCRIPT_PATTERN, r" \0 ")
    return normalised


def split_words(lines: pa.Array) -> pa.ListArray:
    """Split normalised lines into words. Each line must contain at least one word."""
    return pc.ascii_split_whitespace(pc.ascii_trim_whitespace(lines))


def compute_fingerprints(words: pa.ListArray, width: int) -> np.ndarray:
    """Compute ``width`` 64-bit SimHash values per line by bitwise majority vote of distinct words.

    The first value uses all words. Each half of a later value is a block that excludes three of
    seven word classes. Any two words are excluded together from one of seven blocks, so replacing a
    word leaves that block unchanged, unless too few words remain and it falls back to all words.
    """
    line_ids = pc.list_parent_indices(words).to_numpy().astype(np.uint64)
    pairs = np.sort(line_ids << 32 | hash_words(words.flatten()) >> 32)
    pairs = pairs[run_offsets(pairs)[:-1]]
    bounds = run_offsets(pairs >> 32)
    features = pairs & 0xFFFFFFFF
    # Pack eight one-byte counters per integer, and sum in chunks small enough to avoid overflow.
    chunk_counts = (np.diff(bounds) + _VOTES_PER_BYTE - 1) // _VOTES_PER_BYTE
    chunk_line_ids, chunk_indices = expand(chunk_counts)
    starts = bounds[chunk_line_ids] + chunk_indices * _VOTES_PER_BYTE
    counters = np.empty((len(starts), width, 8, 8), np.uint8)
    subset_sizes = np.empty((len(chunk_counts), 2 * width, 1), np.int32)
    subsets = _iter_feature_subsets(features, bounds)
    for part in range(width):
        bits = splitmix64(features, part)
        for half in range(2):
            is_included, subset_sizes[:, 2 * part + half, 0] = next(subsets)
            bits.view(np.uint32)[half::2] *= is_included
        for shift in range(8):
            packed_counts = np.add.reduceat(
                bits >> shift & _LOWEST_BIT_OF_EACH_BYTE, starts
            )
            counters[:, part, :, shift] = packed_counts.view(np.uint8).reshape(-1, 8)
    chunk_votes = counters.reshape(len(starts), 2 * width, 32)
    votes = chunk_votes[counts_to_offsets(chunk_counts)[:-1]].astype(np.int32)
    np.add.at(votes, chunk_line_ids[chunk_indices > 0], chunk_votes[chunk_indices > 0])
    return np.packbits(votes > subset_sizes // 2).view(np.uint64).reshape(-1, width)


def _iter_feature_subsets(
    features: np.ndarray, bounds: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield a feature mask and per-line feature counts for each 32-bit fingerprint block."""
    totals = np.diff(bounds)
    yield from [(np.ones(len(features), bool), totals)] * 2
    for seed in count():
        classes = (splitmix64(~features, seed) % _WORD_CLASSES).astype(np.uint8)
        for shift in range(_WORD_CLASSES):
            excluded_classes = (
                (_EXCLUDED_CLASS_OFFSETS + shift) % _WORD_CLASSES
            ).astype(np.uint8)
            is_included = (classes != excluded_classes[:, None]).all(axis=0)
            subset_sizes = np.add.reduceat(is_included, bounds[:-1], dtype=np.int32)
            too_few = subset_sizes < _MIN_VOTING_WORDS
            yield is_included | np.repeat(too_few, totals), np.where(
                too_few, totals, subset_sizes
            )


def code_points(text: str) -> np.ndarray:
    """Return the Unicode code points of a text."""
    return np.frombuffer(text.encode("utf-32-le"), "<u4")


class PackedLines:
    """Lines packed into one bit vector for bit-parallel comparison in a single pass."""

    def __init__(self, lines: Sequence[str]) -> None:
        self._characters = code_points("\n".join(lines) + "\n")
        self._bounds = counts_to_offsets(np.array([len(line) + 1 for line in lines]))
        self._inside = _bits_to_int(self._characters != ord("\n"))
        self._places: dict[str, int] = {}

    def common_lengths(self, line: str, first: int, stop: int) -> np.ndarray:
        """Return the LCS length of ``line`` and each line in ``[first, stop)`` (Hyyrö, 2004).

        Each character of the longer line outside the longest common subsequence (LCS) needs an
        edit, which gives an upper bound on similarity.
        """
        start = int(self._bounds[first])
        size = int(self._bounds[stop] - self._bounds[first])
        unmatched = line_mask = self._inside >> start & (1 << size) - 1
        for character in set(line) - self._places.keys():
            self._places[character] = _bits_to_int(self._characters == ord(character))
        char_masks = {
            character: self._places[character] >> start for character in set(line)
        }
        for character in line:
            matches = unmatched & char_masks[character]
            unmatched = ((unmatched + matches) | (unmatched ^ matches)) & line_mask
        matched = np.frombuffer(
            (unmatched ^ line_mask).to_bytes((size + 7) // 8, "little"), np.uint8
        )
        bits = np.unpackbits(matched, bitorder="little")
        return np.add.reduceat(bits, self._bounds[first:stop] - start, dtype=np.int32)


def _bits_to_int(bits: np.ndarray) -> int:
    return int.from_bytes(np.packbits(bits, bitorder="little").tobytes(), "little")


def are_similar(first: str, second: str, threshold: float) -> bool:
    """Return whether the similarity ``1 - edit_distance / max_length`` is at least ``threshold``.

    The exact distance takes quadratic time, so cheap upper bounds are tried first.
    """
    max_length = max(len(first), len(second), 1)
    long_line_fns = [_anchored_distance] if max_length > _SHORT_LINE_LENGTH else []
    distance_fns = [_word_by_word_distance, *long_line_fns, edit_distance]
    return any(
        (max_length - fn(first, second)) / max_length >= threshold
        for fn in distance_fns
    )


def edit_distance(first: str, second: str) -> int:
    """Compute the Levenshtein distance with the bit-parallel algorithm of Myers (1999)."""
    for _ in ("start", "end"):
        mismatches = (
            i for i, (a, b) in enumerate(zip(first, second, strict=False)) if a != b
        )
        common_length = next(mismatches, min(len(first), len(second)))
        first, second = first[common_length:][::-1], second[common_length:][::-1]
    char_masks: dict[str, int] = {}
    for position, character in enumerate(first):
        char_masks[character] = char_masks.get(character, 0) | 1 << position
    mask = (1 << len(first)) - 1
    vert_pos, vert_neg = mask, 0
    for character in second:
        matches = char_masks.get(character, 0) | vert_neg
        diag_zero = (((matches & vert_pos) + vert_pos) ^ vert_pos) | matches
        horiz_pos = (vert_neg | ~(diag_zero | vert_pos)) << 1 | 1
        horiz_neg = (vert_pos & diag_zero) << 1
        vert_pos = (horiz_neg | ~(diag_zero | horiz_pos)) & mask
        vert_neg = horiz_pos & diag_zero & mask
    return len(second) + vert_pos.bit_count() - vert_neg.bit_count()


def _word_by_word_distance(first: str, second: str) -> int:
    """Return an upper bound on edit distance from one greedy pass of whole-word edits."""
    first_words = first.split(" ")
    second_words = second.split(" ")
    i = j = edits = 0
    while i < len(first_words) and j < len(second_words):
        if first_words[i] == second_words[j]:
            i, j = i + 1, j + 1
        elif first_words[i + 1 : i + 3] == second_words[j : j + 2]:
            i, edits = i + 1, edits + len(first_words[i]) + 1
        elif first_words[i : i + 2] == second_words[j + 1 : j + 3]:
            j, edits = j + 1, edits + len(second_words[j]) + 1
        else:
            edits += max(len(first_words[i]), len(second_words[j]))
            i, j = i + 1, j + 1
    return edits + sum(len(word) + 1 for word in first_words[i:] + second_words[j:])


def _anchored_distance(first: str, second: str) -> int:
    """Return an upper bound on edit distance by splitting recursively at a shared middle anchor."""
    if min(len(first), len(second)) <= _SHORT_LINE_LENGTH:
        return edit_distance(first, second)
    for start in range(
        len(first) // 2, len(first) // 2 + _SHORT_LINE_LENGTH // 4, _ANCHOR_LENGTH
    ):
        anchor, middle = first[start : start + _ANCHOR_LENGTH], len(second) // 2
        matches = {
            second.find(anchor, middle),
            second.rfind(anchor, 0, middle + len(anchor)),
        } - {-1}
        if matches:
            split_index = min(
                matches, key=lambda position: (abs(position - middle), position)
            )
            left_distance = _anchored_distance(first[:start], second[:split_index])
            return left_distance + _anchored_distance(
                first[start:], second[split_index:]
            )
    return max(len(first), len(second))
