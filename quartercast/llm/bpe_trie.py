"""Batch byte-pair encoding of distinct words using a depth-first trie traversal.

Dropping the last token of an encoding leaves the encoding of the shorter prefix, so only the last
token of each prefix needs to be stored. That token is the unique suffix in the vocabulary that is
compatible with the preceding token, meaning no merge crosses their boundary (Berglund and van der
Merwe, 2023). It is computed once per trie node, regardless of how many words share the node.

A symbol is a byte value, offset by ``WORD_END`` for the last byte of a word.
"""

from collections.abc import Mapping, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from quartercast.llm.batches import expand, to_offsets_and_bytes

WORD_END = 256

_NO_MERGE_RANK = 1 << 62
_CACHE_ENTRIES = 400_000


def build_trie(sorted_words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the depth and symbol of each node in the words' trie, in depth-first order.

    Words must be distinct, non-empty and sorted. Each word then shares its longest existing prefix
    with the previous word, and only adds the nodes below that prefix.
    """
    offsets, data = to_offsets_and_bytes(sorted_words)
    symbols = data.astype(np.int16)
    symbols[offsets[1:] - 1] += WORD_END
    word_idx, positions = expand(np.diff(offsets))
    is_mismatch = (
        symbols != symbols[offsets[np.maximum(word_idx - 1, 0)] + positions]
    ) | (word_idx == 0)
    cumulative_mismatches = np.concatenate([[0], np.cumsum(is_mismatch)])
    is_new = cumulative_mismatches[1:] > cumulative_mismatches[offsets[word_idx]]
    return positions[is_new] + 1, symbols[is_new]


class TrieEncoder:
    """BPE encoder equivalent to repeatedly merging the leftmost highest-priority pair."""

    def __init__(
        self, symbol_ids: Mapping[int, int], merges: Sequence[tuple[int, int, int]]
    ) -> None:
        """Initialize from each symbol's token id and (left, right, result) merges in rank order."""
        self._ranks = {
            (left, right): rank for rank, (left, right, _) in enumerate(merges)
        }
        self._origins = {token: (-1, token, token) for token in symbol_ids.values()}
        token_texts = {token: chr(symbol) for symbol, token in symbol_ids.items()}
        for rank, (left, right, token) in enumerate(merges):
            if (
                token in self._origins
                or left not in self._origins
                or right not in self._origins
            ):
                raise ValueError("Each merge must make a new token out of earlier ones")
            self._origins[token] = (rank, left, right)
            # Skip unreachable tokens, whose parts are always consumed by an earlier merge.
            if (
                left in token_texts
                and right in token_texts
                and self._stay_apart(left, right, rank)
            ):
                token_texts[token] = token_texts[left] + token_texts[right]
        self._tokens = {text: token for token, text in token_texts.items()}
        self._lengths = {token: len(text) for token, text in token_texts.items()}
        self._beginnings = {
            s[:length] for s in self._tokens for length in range(len(s))
        }
        self._steps: dict[str, tuple[str, list[tuple[int, int]]]] = {}
        self._apart: dict[int, bool] = {}

    def encode(self, words: pa.Array) -> pa.ListArray:
        """Return the token ids of each word. Words must be distinct and non-empty."""
        order = pc.sort_indices(words).to_numpy()
        reversed_tokens, word_offsets = self._walk(*build_trie(words.take(order)))
        offsets = len(reversed_tokens) - np.array(word_offsets[::-1], np.int32)
        encodings = pa.ListArray.from_arrays(
            offsets, np.array(reversed_tokens[::-1], np.int32)
        )
        return encodings.take(np.argsort(order[::-1]))

    def _walk(
        self, depths: np.ndarray, symbols: np.ndarray
    ) -> tuple[list[int], list[int]]:
        """Traverse the trie and return a flat list of each word's reversed tokens, with offsets.

        For each prefix on the current path, ``last_tokens`` stores its last token and ``states``
        stores its longest suffix that can still be extended into a token.
        """
        for cache in (self._steps, self._apart):
            if len(cache) > _CACHE_ENTRIES:
                cache.clear()
        transitions = self._steps
        pair_cache = self._apart
        lengths = self._lengths
        last_tokens = [0] * (depths.max(initial=0) + 1)
        states = [""] * len(last_tokens)
        reversed_tokens = []
        word_offsets = [0]
        word_end = chr(WORD_END)
        symbol_chars = symbols.astype("<u2").tobytes().decode("utf-16-le")
        for depth, symbol in zip(depths.tolist(), symbol_chars, strict=True):
            suffix = states[depth - 1] + symbol
            states[depth], candidates = transitions.get(suffix) or self._learn_step(
                suffix
            )
            for token, length in candidates:
                if length == depth:
                    break
                prev_token = last_tokens[depth - length]
                is_compatible = pair_cache.get(pair := prev_token << 32 | token)
                if is_compatible is None:
                    is_compatible = pair_cache[pair] = self._stay_apart(
                        prev_token, token, _NO_MERGE_RANK
                    )
                if is_compatible:
                    break
            last_tokens[depth] = token
            if symbol >= word_end:
                while depth:
                    reversed_tokens.append(token := last_tokens[depth])
                    depth -= lengths[token]
                word_offsets.append(len(reversed_tokens))
        return reversed_tokens, word_offsets

    def _learn_step(self, text: str) -> tuple[str, list[tuple[int, int]]]:
        """Compute and cache the state transition for ``text``.

        Returns its longest suffix that can still be extended into a token, and the (token, length)
        pairs of the tokens it ends with, longest first.
        """
        suffixes = [text[start:] for start in range(len(text) + 1)]
        next_state = next(suffix for suffix in suffixes if suffix in self._beginnings)
        candidates = [(self._tokens[s], len(s)) for s in suffixes if s in self._tokens]
        self._steps[text] = next_state, candidates
        return next_state, candidates

    def _stay_apart(self, left: int, right: int, rank_limit: int) -> bool:
        """Return whether no merge ranked before ``rank_limit`` crosses the tokens' boundary.

        Undoes the tokens' merges in reverse order. At each step, the two subtokens at the boundary
        must not merge before either is merged within its own token. Ties go to the leftmost pair.
        """
        while self._ranks.get((left, right), _NO_MERGE_RANK) >= rank_limit:
            left_rank, _, left_suffix = self._origins[left]
            right_rank, right_prefix, _ = self._origins[right]
            if left_rank > right_rank:
                left, rank_limit = left_suffix, left_rank
            elif right_rank >= 0:
                right, rank_limit = right_prefix, right_rank + 1
            else:
                return True
        return False
