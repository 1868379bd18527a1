"""Test the trie encoder against naive BPE, and text encoding against the tokenizers library."""

import hashlib
import os
import random
import struct
from itertools import pairwise, product

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from quartercast.llm.bpe import (
    DEFAULT_VOCABULARY,
    WordTokenizer,
    decode_tokens,
    encode_texts,
)
from quartercast.llm.bpe_trie import WORD_END, TrieEncoder, build_trie
from quartercast.llm.queries import read_corpus_table, token_digests
from tests.comparing import assert_same_rows, get_physical_plan
from tests.llm.corpora import (
    assert_extra_columns_kept,
    create_corpus_folder,
    table,
    with_clashing_columns,
)

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n",
    "It's THEY'RE we'll 'tis ''s!'d 1234 3.14½",
    "e\u0301 É ΟΔΟΣ İstanbul ǅ ẞ ſ µ \u212b",
    "a\u00a0b\u0085c\u001cd\u2028e\u200bf\x00g\u00adh",
    "x<|endoftext|>y <|startoftext|><|ENDOFTEXT|> <|endoftext|>\u0338",
    "日本語のテキスト 🙂👩‍👩‍👧 привет",
    "a" * 20_001 + " " + "!" * 999,
    "many words, " * 60_000 + "and a different end",
]


def get_vocabulary_path(name: str = DEFAULT_VOCABULARY) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


@pytest.fixture(scope="module")
def ours():
    return WordTokenizer.from_file(get_vocabulary_path())


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(get_vocabulary_path())


def compute_reference_digests(tokenizer, rows):
    for doc_id, text in rows:
        ids = tokenizer.encode(text or "", add_special_tokens=False).ids
        payloads = (
            struct.pack(f"<{len(ids)}I", *ids),
            tokenizer.decode(ids, False).encode(),
        )
        yield doc_id, len(ids), *(
            hashlib.sha256(payload).hexdigest() for payload in payloads
        )


def test_common_prefix_shares_one_trie_path():
    depths, symbols = build_trie(pa.array(["tea", "team", "teams", "ten", "x"]))
    decoded = "".join(
        chr(s - WORD_END).upper() if s >= WORD_END else chr(s) for s in symbols
    )
    assert (decoded, depths.tolist()) == ("teAaMmSNX", [1, 2, 3, 3, 4, 4, 5, 3, 1])


@pytest.mark.parametrize("seed", range(8))
def test_trie_encoder_matches_naive_bpe_on_random_vocabularies(seed):
    rng = random.Random(seed)
    ids, merges = {"a": 0, "b": 1, "A": 2, "B": 3}, {}
    while len(merges) < 40:
        left = rng.choice([s for s in ids if s.islower()])
        right = rng.choice(list(ids))
        if left + right not in ids and len(left + right) < 6:
            merges[left, right] = ids[left + right] = len(ids)

    def naive_encode(word):
        parts = [*word[:-1], word[-1].upper()]
        while ranked := [
            (merges[p], pos) for pos, p in enumerate(pairwise(parts)) if p in merges
        ]:
            _, pos = min(ranked)
            parts[pos : pos + 2] = [parts[pos] + parts[pos + 1]]
        return [ids[part] for part in parts]

    symbols = {ord("a"): 0, ord("b"): 1, ord("a") + WORD_END: 2, ord("b") + WORD_END: 3}
    encoder = TrieEncoder(
        symbols, [(ids[a], ids[b], token) for (a, b), token in merges.items()]
    )
    words = [
        "".join(word)
        for length in range(1, 10)
        for word in product("ab", repeat=length)
    ]
    assert encoder.encode(pa.array(words)).to_pylist() == [
        naive_encode(word) for word in words
    ]


@given(st.lists(st.text() | st.text(st.characters(max_codepoint=0x17F)), max_size=5))
@settings(deadline=None, database=None)
def test_encoding_matches_reference_on_arbitrary_text(ours, library, texts):
    expected = [library.encode(text, add_special_tokens=False).ids for text in texts]
    assert ours.encode(pa.array(texts, pa.string())).to_pylist() == expected


def test_encoding_matches_reference_on_vocabulary_and_common_characters(ours, library):
    texts = [token.removesuffix("</w>") for token in library.get_vocab()]
    texts += [f"{c} a{c}b {c}{c}1 !{c}'s" for c in map(chr, range(0x3100))]
    expected = [
        encoding.ids
        for encoding in library.encode_batch(texts, add_special_tokens=False)
    ]
    assert ours.encode(pa.array(texts)).to_pylist() == expected


def test_token_digests_on_edge_cases_and_sample_corpus(
    spark, library, small_dir, tmp_path
):
    sample = read_corpus_table(spark, small_dir).select("doc_id", "text")
    docs = table(
        spark, [*enumerate(EDGE_CASE_TEXTS), (None, "twice"), (None, "twice")]
    ).union(sample)
    result = token_digests(spark, create_corpus_folder(tmp_path, "documents", docs))
    assert_same_rows(result, compute_reference_digests(library, docs.collect()))
    assert get_physical_plan(result).count("ArrowEvalPython") == 1
    assert "Exchange" not in get_physical_plan(result)


def test_encoding_and_decoding_as_separate_steps(spark, ours):
    docs = with_clashing_columns(
        table(spark, [(1, "Hello, World"), (2, None)]), "token_ids"
    )
    rows = decode_tokens(encode_texts(docs, ours), ours).orderBy("doc_id").collect()
    assert [row.decoded for row in rows] == ["hello</w> ,</w> world</w>", ""]
    assert_extra_columns_kept(rows)
    assert encode_texts(table(spark, []), ours).collect() == []


def test_null_and_unknown_ids_are_skipped(spark, ours):
    rows = [(1, None), (2, [None, 0, -5, 10**6, 1]), (3, [])]
    decoded = decode_tokens(
        table(spark, rows, "doc_id bigint, token_ids array<int>", 1), ours
    )
    assert_same_rows(decoded.drop("token_ids"), [(1, ""), (2, '! "'), (3, "")])


def test_rejects_unsupported_vocabulary():
    with pytest.raises(ValueError, match="word ends"):
        WordTokenizer.from_file(get_vocabulary_path("byte_bpe_50k.json"))
