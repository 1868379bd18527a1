"""Encode and decode texts with a word-level BPE vocabulary in the ``tokenizers`` JSON format.

Each task deduplicates the words in a batch, encodes them in a single trie traversal, and assembles
each text's token ids from the word encodings. No shuffle is required. The output matches the
``tokenizers`` library without added special tokens, truncation or padding.
"""

from __future__ import annotations

import json
import os
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Regex, normalizers, pre_tokenizers

from quartercast.llm.batches import (
    counts_to_offsets,
    from_offsets_and_bytes,
    map_values,
)
from quartercast.llm.bpe_trie import WORD_END, TrieEncoder
from quartercast.llm.frames import column, text_or_empty, with_struct_fields

DEFAULT_VOCABULARY = "word_bpe_49k.json"

_CHUNK_BYTES = 4 << 20
_SEPARATOR = "\n"
# "Plain" means visible ASCII and Latin letters, which all Unicode versions compose and classify
# identically.
_NON_PLAIN_CHAR_PATTERN = r"[^\x21-\x7E\x{A1}-\x{17F}]"
# Bytes that a byte-level vocabulary maps to themselves. The rest map to U+0100 onwards.
_VISIBLE_BYTES = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
_NORMALISERS = [
    {"type": "NFC"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    {"type": "Lowercase"},
]


class WordTokenizer:
    """BPE tokenizer that lowercases, drops whitespace and marks the last token of each word."""

    def __init__(self, description: dict) -> None:
        """Initialize from a parsed tokenizer file; raise ``ValueError`` if it is unsupported."""
        model = description["model"]
        suffix = model.get("end_of_word_suffix")
        normaliser_configs = (description["normalizer"] or {}).get("normalizers")
        steps = (description["pre_tokenizer"] or {}).get("pretokenizers", [])
        has_supported_steps = [step["type"] for step in steps] == ["Split", "ByteLevel"]
        if not (suffix and has_supported_steps and normaliser_configs == _NORMALISERS):
            raise ValueError(
                "Not a lower-casing, byte-level BPE vocabulary with word ends"
            )
        if description["decoder"]:
            raise ValueError(
                "Vocabularies with a decoder of their own are not supported"
            )

        vocab = model["vocab"]
        remapped_bytes = [byte for byte in range(256) if byte not in _VISIBLE_BYTES]
        byte_to_char = {byte: chr(byte) for byte in _VISIBLE_BYTES}
        byte_to_char |= {byte: chr(0x100 + i) for i, byte in enumerate(remapped_bytes)}
        word_end_ids = {
            byte + WORD_END: vocab[char + suffix] for byte, char in byte_to_char.items()
        }
        self._symbol_ids = {
            byte: vocab[char] for byte, char in byte_to_char.items()
        } | word_end_ids
        pairs = (
            merge.split(" ") if isinstance(merge, str) else merge
            for merge in model["merges"]
        )
        self._merges = np.fromiter(
            ((vocab[a], vocab[b], vocab[a + b]) for a, b in pairs), (np.int32, 3)
        )
        self._built: TrieEncoder | None = None

        self._special = {
            token["content"]: token["id"] for token in description["added_tokens"]
        }
        id_to_token = {
            token_id: token for token, token_id in (vocab | self._special).items()
        }
        self._spellings = pa.array(
            [id_to_token.get(i) for i in range(max(id_to_token) + 1)]
        )
        self._word_pattern = steps[0]["pattern"]["Regex"]

    @classmethod
    def from_file(cls, path: str | None = None) -> WordTokenizer:
        """Load a local tokenizer file, defaulting to ``DEFAULT_VOCABULARY`` in ``$TOKENIZER_DIR``.

        The vocabulary is serialized with the tasks, so executors do not need a copy of the file.
        """
        path = path or os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_VOCABULARY)
        return cls(json.loads(Path(path).read_text(encoding="utf-8")))

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Return the token ids of each text. The input must not contain nulls."""
        split_texts = pc.ascii_split_whitespace(texts)
        pieces = split_texts.flatten().dictionary_encode()
        ids_by_piece = self._encode_pieces(pieces.dictionary).take(pieces.indices)
        return pa.ListArray.from_arrays(
            ids_by_piece.offsets.take(split_texts.offsets), ids_by_piece.values
        )

    def decode(self, ids: pa.ListArray) -> pa.Array:
        """Convert each id list to space-separated vocabulary tokens, skipping unknown ids."""
        flat_ids = ids.flatten().fill_null(-1).to_numpy()
        is_unknown = (flat_ids < 0) | (flat_ids >= len(self._spellings))
        tokens = self._spellings.take(pa.array(flat_ids, mask=is_unknown))
        offsets = counts_to_offsets(pc.list_value_length(ids).fill_null(0).to_numpy())
        if tokens.null_count:
            offsets = counts_to_offsets(
                tokens.is_valid().to_numpy(zero_copy_only=False)
            )[offsets]
        token_lists = pa.ListArray.from_arrays(
            offsets.astype(np.int32), tokens.drop_null()
        )
        return pc.binary_join(token_lists, " ")

    @property
    def _encoder(self) -> TrieEncoder:
        """The trie encoder, built lazily because its tables are much larger than the merges."""
        if self._built is None:
            self._built = TrieEncoder(self._symbol_ids, self._merges.tolist())
        return self._built

    def _encode_pieces(self, pieces: pa.Array) -> pa.ListArray:
        """Return the token ids of distinct strings that contain no ASCII whitespace."""
        needs_fallback = pc.match_substring_regex(pieces, _NON_PLAIN_CHAR_PATTERN)
        for special_token in self._special:
            needs_fallback = pc.or_(
                needs_fallback, pc.match_substring(pieces, special_token)
            )
        plain = pieces.filter(pc.invert(needs_fallback))
        fallback = pieces.filter(needs_fallback)
        pre_tokens = self._plain_words(plain.to_pylist()) + self._odd_words(
            fallback.to_pylist()
        )

        # The separator and the special tokens come first in the dictionary, and bypass the trie.
        reserved = {
            _SEPARATOR: [],
            **{token: [token_id] for token, token_id in self._special.items()},
        }
        words = pa.array([*reserved, *pre_tokens], pa.string()).dictionary_encode()
        encodings = pa.concat_arrays(
            [
                pa.array(list(reserved.values()), pa.list_(pa.int32())),
                self._encoder.encode(words.dictionary[len(reserved) :]),
            ]
        )
        word_idx = words.indices.to_numpy()[len(reserved) :]
        ids_by_word = encodings.take(word_idx)
        piece_offsets = np.append(0, np.flatnonzero(word_idx == 0))
        ids_by_piece = pa.ListArray.from_arrays(
            ids_by_word.offsets.take(piece_offsets), ids_by_word.values
        )
        return ids_by_piece.take(
            np.argsort(pc.sort_indices(needs_fallback).to_numpy(), kind="stable")
        )

    def _plain_words(self, pieces: list[str]) -> list[str]:
        """Pre-tokenize plain pieces into lowercase words, adding a separator after each piece."""
        text = _SEPARATOR.join([*pieces, ""]).lower()
        return regex.findall(f"{_SEPARATOR}|{self._word_pattern}", text)

    def _odd_words(self, pieces: list[str]) -> list[str]:
        """Pre-tokenize arbitrary pieces, as a fallback for ``_plain_words``.

        Uses the Unicode tables that the vocabulary was built with.
        """
        normaliser = normalizers.Sequence([normalizers.NFC(), normalizers.Lowercase()])
        splitter = pre_tokenizers.Split(
            Regex(self._word_pattern), "removed", invert=True
        )
        special_pattern = regex.compile(
            r"(\L<special>)", special=[*self._special, _SEPARATOR]
        )
        words = []
        for part in special_pattern.split(_SEPARATOR.join([*pieces, ""])):
            if part == _SEPARATOR or part in self._special:
                words.append(part)
            else:
                normalised = normaliser.normalize_str(part)
                words += [word for word, _ in splitter.pre_tokenize_str(normalised)]
        return words


def encode_texts(
    docs_df: DataFrame,
    tokenizer: WordTokenizer,
    text_column: str = "text",
    ids_column: str = "token_ids",
) -> DataFrame:
    """Add or replace ``ids_column`` with the untruncated token ids of each text.

    Null, empty and blank texts produce no ids. Special token strings in a text are encoded as
    those tokens. Rows are encoded independently, so duplicates are preserved and an empty input
    produces an empty result.
    """
    ids = map_values(
        tokenizer.encode, text_or_empty(text_column), "array<int>", _CHUNK_BYTES
    )
    return docs_df.withColumn(ids_column, ids)


def decode_tokens(
    docs_df: DataFrame,
    tokenizer: WordTokenizer,
    ids_column: str = "token_ids",
    text_column: str = "decoded",
) -> DataFrame:
    """Add or replace ``text_column`` with the decoded text.

    Null and unknown ids are skipped. A row with no ids decodes to an empty string.
    """
    return docs_df.withColumn(
        text_column, map_values(tokenizer.decode, column(ids_column), "string")
    )


def encode_and_decode(
    docs_df: DataFrame, tokenizer: WordTokenizer, text_column: str = "text"
) -> DataFrame:
    """Combine ``encode_texts`` and ``decode_tokens`` in one pass, packing the ids for training.

    Adds or replaces ``packed_ids`` (little-endian unsigned 32-bit integers), ``n_tokens`` and
    ``decoded``.
    """

    def round_trip(texts: pa.Array) -> pa.Array:
        ids = tokenizer.encode(texts)
        data = ids.values.to_numpy().astype("<u4").view(np.uint8)
        packed_ids = from_offsets_and_bytes(
            4 * ids.offsets.to_numpy(), data, pa.binary()
        )
        return pa.StructArray.from_arrays(
            [packed_ids, tokenizer.decode(ids)], ["packed_ids", "decoded"]
        )

    schema = "packed_ids binary, decoded string"
    result = map_values(round_trip, text_or_empty(text_column), schema, _CHUNK_BYTES)
    tokenized_df = with_struct_fields(docs_df, result, "packed_ids", "decoded")
    return tokenized_df.withColumn(
        "n_tokens", F.shiftright(F.octet_length("packed_ids").cast("bigint"), 2)
    )
