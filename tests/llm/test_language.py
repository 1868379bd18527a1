"""Test language identification on held-out texts."""

import random
import zlib

import pytest
from pyspark.sql import functions as F

from quartercast.llm.language import LanguageModel
from quartercast.llm.queries import identified_languages, read_corpus_table
from tests.comparing import assert_same_rows
from tests.llm.corpora import (
    LABELLED_DOCUMENTS_SCHEMA,
    assert_extra_columns_kept,
    create_corpus_folder,
    random_words,
    table,
    with_clashing_columns,
)

# Synthetic languages. Alphabets within a language family differ by a single letter.
ALPHABETS = {
    "da": "aeknrstø",
    "no": "aeknrstå",
    "sv": "aeknrstö",
    "es": "cilmouñ",
    "xx": "αβγδε",
}


def generate_text(rng: random.Random, language: str, num_words: int = 40) -> str:
    return " ".join(random_words(rng, num_words, ALPHABETS[language]))


def generate_labelled_rows(seed: int, rows_per_language: int) -> list[tuple]:
    rng = random.Random(seed)
    return [
        (n, generate_text(rng, lang), lang, "web")
        for n, lang in enumerate([*ALPHABETS] * rows_per_language)
    ]


@pytest.fixture(scope="module")
def model(spark):
    rows = generate_labelled_rows(1, 60) + [
        (0, None, "da", None),
        (0, "123", "zz", None),
        (0, "a", None, None),
    ]
    return LanguageModel.fit(
        table(spark, rows + rows[:1] * 300, LABELLED_DOCUMENTS_SCHEMA),
        texts_per_language=40,
    )


def test_classifies_by_family_then_pairwise_within_family(spark, model):
    assert model.families.classes == ["(xx)", "germanic", "romance"]
    assert [clf.weights.shape[1] for _, clf in sorted(model.languages.items())] == [
        0,
        3,
        0,
    ]
    rows = model.predict(
        table(spark, generate_labelled_rows(2, 30), LABELLED_DOCUMENTS_SCHEMA)
    ).collect()
    assert all(row.lang_pred == row.lang and 0.5 < row.score <= 1 for row in rows)


def test_handles_edge_cases_and_does_not_truncate_long_text(spark, model):
    rng = random.Random(3)
    mostly_spanish = (
        f"{generate_text(rng, 'da', 50)} {generate_text(rng, 'es', 150_000)}"
    )
    cases = [(None, "und"), ("", "und"), ("12 + 3 € …", "und"), (mostly_spanish, "es")]
    cases += [("ΑΒΓ ΔΕΑ", "xx")] * 2
    docs = with_clashing_columns(
        table(spark, cases, "text string, expected string"), "score"
    )
    rows = model.predict(docs).collect()
    assert len(rows) == len(cases)
    assert all(
        r.lang_pred == r.expected and (r.score == 0) == (r.expected == "und")
        for r in rows
    )
    assert_extra_columns_kept(rows)
    assert_same_rows(model.keep_identified(docs), docs.filter("expected != 'und'"))


def test_filters_out_text_in_unseen_script(spark, model):
    assert (
        model.keep_identified(table(spark, [(1, "漢字仮名交じり文章")])).collect() == []
    )


def test_save_and_load_preserves_predictions(spark, model, tmp_path):
    model.save(spark, str(tmp_path / "model"))
    docs = table(spark, generate_labelled_rows(4, 3), LABELLED_DOCUMENTS_SCHEMA)
    assert_same_rows(
        LanguageModel.load(spark, str(tmp_path / "model")).predict(docs),
        model.predict(docs),
    )


def test_fit_with_zero_one_or_too_many_languages(spark):
    empty_df = table(spark, [], LABELLED_DOCUMENTS_SCHEMA)
    docs = table(spark, [(1, "abc", "en", None)], LABELLED_DOCUMENTS_SCHEMA)
    untrained = LanguageModel.fit(empty_df)
    assert untrained.predict(empty_df).collect() == []
    assert untrained.predict(docs).first().lang_pred == "und"
    assert_same_rows(
        untrained.keep_identified(table(spark, [(1, "a"), (2, "1")])), [(1, "a")]
    )
    assert LanguageModel.fit(docs).predict(docs).first()[-2:] == ("en", 1.0)
    with pytest.raises(ValueError, match="max_languages"):
        LanguageModel.fit(
            table(spark, generate_labelled_rows(5, 1), LABELLED_DOCUMENTS_SCHEMA),
            max_languages=4,
        )


def test_held_out_labels_do_not_leak_into_training(spark, tmp_path):
    held_out_ids = {n for n in range(100) if zlib.crc32(str(n).encode()) % 3 == 1}
    rows = [
        (doc_id, text, "secret" if doc_id in held_out_ids else lang, None)
        for doc_id, text, lang, _ in generate_labelled_rows(6, 20)
    ]
    docs = table(spark, [*rows, (None, "αβγ", "xx", None)], LABELLED_DOCUMENTS_SCHEMA)
    result = identified_languages(
        spark, create_corpus_folder(tmp_path, "documents", docs)
    ).collect()
    assert {row.doc_id for row in result if row.held_out is not False} == held_out_ids
    assert {row.lang_pred for row in result} == set(ALPHABETS)


def test_held_out_accuracy_on_sample_corpus(spark, medium_dir):
    labels = read_corpus_table(spark, medium_dir).select("doc_id", "lang")
    held_out = identified_languages(spark, medium_dir).filter(
        "held_out AND lang_pred != 'und'"
    )
    is_correct = (F.col("lang") == F.col("lang_pred")).cast("int")
    assert held_out.join(labels, "doc_id").agg(F.avg(is_correct)).first()[0] > 0.97
