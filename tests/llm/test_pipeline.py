"""Tests for the output of each corpus pipeline stage."""

import random
import struct
from collections import Counter

import pyarrow as pa

import corpus_pipeline
from quartercast.llm.bpe import WordTokenizer
from quartercast.llm.frames import stage
from tests.llm.corpora import (
    LABELLED_DOCUMENTS_SCHEMA,
    assert_extra_columns_kept,
    create_corpus_folder,
    random_words,
    table,
    with_clashing_columns,
)

# Alphabets for two synthetic languages.
LETTERS = {"en": "aehnorst", "fr": "éèciluqx"}


def test_each_stage_drops_expected_documents_and_clean_documents_are_encoded(spark):
    rng = random.Random(1)
    clean_rows = [
        (
            doc_id,
            " ".join(random_words(rng, 100, LETTERS[lang])),
            lang,
            "a" if doc_id < 20 else None,
        )
        for doc_id, lang in enumerate([*LETTERS] * 20, start=10)
    ]
    clean_rows[-1] = (49, clean_rows[-1][1], None, None)
    unreadable_rows = [
        (60, None, "en", "a"),
        (61, "", None, None),
        (62, "12 34 !", "fr", "a"),
    ]
    exact_dups = [
        (1, clean_rows[0][1].upper(), "en", "b"),
        (None, *clean_rows[1][1:]),
        clean_rows[2],
    ]
    near_dups = [
        (70, clean_rows[4][1] + " the", "en", "b"),
        (71, clean_rows[4][1] + " the north", "en", "b"),
    ]
    rows = clean_rows + unreadable_rows + exact_dups + near_dups
    docs_df = stage(
        with_clashing_columns(
            table(spark, rows, LABELLED_DOCUMENTS_SCHEMA), "score", "_shard"
        )
    )

    input_dtypes, stage_outputs = docs_df.dtypes, []
    for _, apply_stage in corpus_pipeline.STAGES:
        assert docs_df.dtypes == input_dtypes
        docs_df = stage(apply_stage(spark, docs_df, ""))
        stage_outputs.append(docs_df.collect())
    filtered, exact_deduped, near_deduped, mixed = (
        Counter(r[:4] for r in output) for output in stage_outputs[:4]
    )
    assert filtered == Counter(clean_rows + exact_dups + near_dups)
    assert exact_deduped == Counter(clean_rows + near_dups)
    assert near_deduped == Counter(clean_rows)
    assert [mixed[row] for row in clean_rows[:10]] == [2] * 10
    assert sorted(mixed[row] for row in clean_rows[10:]) == [1] * 20 + [2] * 10

    token_ids = (
        WordTokenizer.from_file()
        .encode(pa.array([row[1] for row in clean_rows]))
        .to_pylist()
    )
    packed_ids = {
        row[0]: struct.pack(f"<{len(ids)}I", *ids)
        for row, ids in zip(clean_rows, token_ids)
    }
    encoded = Counter((row.doc_id, bytes(row.packed_ids)) for row in stage_outputs[-1])
    assert encoded == {
        (row[0], packed_ids[row[0]]): count for row, count in mixed.items()
    }
    assert_extra_columns_kept(stage_outputs[-1])


def test_empty_table(spark, tmp_path):
    data_dir = create_corpus_folder(
        tmp_path, "documents", table(spark, [], LABELLED_DOCUMENTS_SCHEMA)
    )
    assert corpus_pipeline.run(spark, data_dir).collect() == []


def test_long_document_is_not_truncated(spark, tmp_path):
    docs_df = table(
        spark, [(1, "a long story, " * 100_000, "en", "a")], LABELLED_DOCUMENTS_SCHEMA
    )
    result_df = corpus_pipeline.run(
        spark, create_corpus_folder(tmp_path, "documents", docs_df)
    )
    assert [row.n_tokens for row in result_df.collect()] == [400_000]
