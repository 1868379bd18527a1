"""Test SimHash, edit distance and line deduplication against brute-force references."""

import random
import re
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from quartercast.llm.hashing import hash_words, splitmix64
from quartercast.llm.line_dedup import LineDedupSettings, drop_duplicate_lines
from quartercast.llm.queries import deduplicated_lines
from quartercast.llm.seeds import seeds_of
from quartercast.llm.simhash import (
    PackedLines,
    are_similar,
    edit_distance,
    compute_fingerprints,
    split_words,
)
from tests.comparing import assert_same_rows
from tests.llm.corpora import (
    assert_extra_columns_kept,
    create_corpus_folder,
    find_connected_components,
    random_words,
    replace_random_words,
    table,
    with_clashing_columns,
)


def compute_line_fingerprints(lines: list[str]) -> np.ndarray:
    return compute_fingerprints(split_words(pa.array(lines)), 5)


def are_candidates(first: np.ndarray, second: np.ndarray) -> bool:
    has_matching_block = (first[1:].view(np.int32) == second[1:].view(np.int32)).any()
    return has_matching_block and int(first[0] ^ second[0]).bit_count() <= 16


def brute_force_dedup(lines: list[str], threshold: float) -> set[int]:
    indices = range(len(lines))
    pairs = combinations(indices, 2)
    edges = [(a, b) for a, b in pairs if are_similar(lines[a], lines[b], threshold)]
    return {
        min(component)
        for component in find_connected_components(indices, edges).values()
    }


@given(st.text("abé", max_size=90), st.text("abé", max_size=90))
@settings(deadline=None, database=None)
def test_edit_distance_matches_dynamic_programming_reference(first, second):
    row = list(range(len(second) + 1))
    for char in first:
        prev_row, row = row, [row[0] + 1]
        for j, other_char in enumerate(second):
            row.append(
                min(
                    row[-1] + 1, prev_row[j + 1] + 1, prev_row[j] + (char != other_char)
                )
            )
    assert edit_distance(first, second) == row[-1]


@given(st.text("ab ", max_size=40), st.text("ab ", max_size=40))
@settings(deadline=None, database=None, max_examples=500)
def test_upper_bounds_do_not_change_similarity_result(first, second):
    max_length = max(len(first), len(second), 1)
    similarity = (max_length - edit_distance(first, second)) / max_length
    assert are_similar(first, second, similarity)
    assert not are_similar(first, second, similarity + 1e-9)


def test_similarity_is_exact_at_threshold_and_fast_for_very_long_lines():
    rng = random.Random(0)
    words = random_words(rng, 100_000)
    assert are_similar(
        " ".join(words), " ".join(replace_random_words(rng, words, 500)), 0.8
    )
    for count in (3, 600):
        first = " ".join(words[:count] + words[count : 2 * count])
        second = " ".join(
            replace_random_words(
                rng, words[count : 2 * count] + words[:count], count // 3
            )
        )
        max_length = max(len(first), len(second))
        similarity = (max_length - edit_distance(first, second)) / max_length
        assert are_similar(first, second, similarity)
        assert not are_similar(first, second, similarity + 1e-9)


def test_fingerprint_bits_are_majority_vote_of_distinct_word_hashes():
    rng = random.Random(1)
    lines = [random_words(rng, count) * 2 for count in (1, 2, 9, 255, 256, 1500)]
    actual = compute_line_fingerprints([" ".join(words) for words in lines])[:, 0]
    expected_bits = []
    for words in lines:
        hashes = splitmix64(hash_words(pa.array(set(words))) >> 32)
        expected_bits.append(
            [2 * np.sum(hashes >> bit & 1) > len(hashes) for bit in range(64)]
        )
    assert np.bitwise_count(actual).tolist() == np.sum(expected_bits, axis=1).tolist()
    for a, b in combinations(range(len(lines)), 2):
        assert (
            int(actual[a] ^ actual[b]).bit_count()
            == np.not_equal(expected_bits[a], expected_bits[b]).sum()
        )


def test_candidates_include_most_similar_pairs_and_no_unrelated_pairs():
    rng = random.Random(2)
    lines = [random_words(rng, 100) for _ in range(300)]
    original = compute_line_fingerprints([" ".join(words) for words in lines])
    edited = compute_line_fingerprints(
        [" ".join(replace_random_words(rng, words, 1)) for words in lines]
    )
    assert np.mean(list(map(are_candidates, original, edited))) > 0.8
    assert not any(map(are_candidates, original, edited[1:]))


@pytest.mark.parametrize(
    ("length", "recall"), [(10, 0.8), (15, 0.97), (30, 1.0), (600, 1.0)]
)
def test_candidate_recall_for_single_word_edits(length, recall):
    rng = random.Random(length)
    lines = [random_words(rng, length) for _ in range(400)]
    original = compute_line_fingerprints([" ".join(words) for words in lines])
    for edited_lines in (
        [replace_random_words(rng, words, 1) for words in lines],
        [words[1:] for words in lines],
    ):
        fingerprints = compute_line_fingerprints(
            [" ".join(words) for words in edited_lines]
        )
        assert np.mean(list(map(are_candidates, original, fingerprints))) >= recall


def test_short_lines_sharing_only_stop_words_do_not_skew_buckets():
    rng = random.Random(4)
    lines = [" ".join(["the", "of", "and", *random_words(rng, 4)]) for _ in range(3000)]
    for block in compute_line_fingerprints(lines).view(np.int32)[:, 2:].T:
        assert np.unique(block, return_counts=True)[1].max() < 30


def test_handles_edge_cases(spark, tmp_path):
    long_text = "\n".join(
        " ".join(random_words(random.Random(n), 6)) for n in range(12_000)
    )
    cases = [
        (2, "Updated 2021-03-04!\n\n---\nsecond", "\n---\nsecond", 4, 1),
        (
            1,
            "updated  1999/12/31\r\nfirst\nFirst.\n\n---",
            "updated  1999/12/31\r\nfirst\n\n---",
            5,
            1,
        ),
        (3, "FIRST\nsecond", "", 2, 2),
        (4, None, None, 0, 0),
        (5, "", "", 1, 0),
        (6, "Ärger\närger\n日本語\n日本 語", "Ärger\n日本語", 4, 2),
        (7, "twice\ntwice\nno id", "twice", 3, 2),
        (7, "twice\ntwice\nno id", "twice", 3, 2),
        (None, "no id", "no id", 1, 0),
        (8, f"{long_text}\n{long_text}", long_text, 24_000, 12_000),
    ]
    corpus_dir = create_corpus_folder(
        tmp_path, "documents", table(spark, [case[:2] for case in cases])
    )
    assert_same_rows(
        deduplicated_lines(spark, corpus_dir), [(c[0], *c[2:]) for c in cases]
    )


@pytest.mark.parametrize("tile_members", [8, 1024])
def test_dedup_matches_brute_force_with_oversized_buckets(spark, tile_members):
    rng = random.Random(3)
    template = random_words(rng, 90)
    chain = [random_words(rng, 120)]
    for _ in range(25):
        chain.append(replace_random_words(rng, chain[-1], 1))
    word_lists = [*chain, *[replace_random_words(rng, template, 1) for _ in range(100)]]
    word_lists += [rng.sample(template, len(template)) for _ in range(14)]
    word_lists += [random_words(rng, 12) for _ in range(20)]
    lines = [" ".join(words) for words in rng.sample(word_lists, len(word_lists))]
    expected_indices = brute_force_dedup(lines, 0.8)
    assert 36 <= len(expected_indices) < 50

    rows = [
        (start, "\n".join(lines[start : start + 4]))
        for start in range(0, len(lines), 4)
    ]
    docs = with_clashing_columns(table(spark, rows), "lines")
    deduplicated = drop_duplicate_lines(
        docs, LineDedupSettings(tile_members=tile_members)
    )
    result = deduplicated.orderBy("doc_id").collect()
    actual = [line for row in result for line in re.findall(".+", row.text)]
    assert actual == [lines[i] for i in sorted(expected_indices)]
    assert_extra_columns_kept(result)


@pytest.mark.parametrize("threshold", [0.7, 0.8])
def test_dedup_matches_brute_force_for_heavily_edited_lines(spark, threshold):
    # Generate synthetic lines, each paired with a copy that has word or character substitutions.
    rng, lines = random.Random(6), []
    for length in (6, 10, 15, 30, 60, 100):
        for edit_rate in (0.1, 0.15, 0.2, 0.25, 0.35):
            words = random_words(rng, length)
            lines += [
                " ".join(words),
                " ".join(replace_random_words(rng, words, round(edit_rate * length))),
            ]
    for length in range(4, 25):
        line = "".join(random_words(rng, 8))[:length]
        lines += [
            line,
            "".join("é" if pos % 5 == 2 else char for pos, char in enumerate(line)),
        ]
    expected_indices = brute_force_dedup(lines, threshold)
    assert len(lines) / 2 < len(expected_indices) < len(lines) - 25

    docs = table(spark, list(enumerate(lines)))
    deduplicated = drop_duplicate_lines(docs, LineDedupSettings(threshold))
    assert {
        row.doc_id for row in deduplicated.collect() if row.text
    } == expected_indices


@given(st.text("abcdé ", min_size=1, max_size=20), st.data())
@settings(deadline=None, database=None, max_examples=300)
def test_similar_short_lines_always_share_a_seed(line, data):
    edited = line
    for _ in range(len(line) // 4):
        pos, deletions = data.draw(
            st.tuples(st.integers(0, len(edited)), st.integers(0, 1))
        )
        edited = (
            edited[:pos]
            + data.draw(st.text("xy", max_size=1))
            + edited[pos + deletions :]
        )
        original_seeds, edited_seeds = seeds_of(
            pa.array([line, edited]), 0.8
        ).to_pylist()
        assert set(original_seeds) & set(edited_seeds) or not are_similar(
            line, edited, 0.8
        )


@given(st.text("abé", max_size=40), st.lists(st.text("abé", max_size=40), min_size=3))
@settings(deadline=None, database=None)
def test_packed_lines_lcs_matches_dynamic_programming_reference(line, other_lines):
    expected = []
    for other_line in other_lines[1:-1]:
        row = [0] * (len(other_line) + 1)
        for char in line:
            prev_row, row = row, [0]
            for j, other_char in enumerate(other_line):
                row.append(
                    max(row[-1], prev_row[j + 1], prev_row[j] + (char == other_char))
                )
        expected.append(row[-1])
    assert (
        PackedLines(other_lines).common_lengths(line, 1, len(other_lines) - 1).tolist()
        == expected
    )


def test_dedup_prefers_null_id_and_removes_near_duplicates_from_repeated_rows(spark):
    rng = random.Random(5)
    words = random_words(rng, 40)
    unique_line = " ".join(random_words(rng, 40))
    first, second, third = (
        " ".join([*words, suffix]) for suffix in random_words(rng, 3)
    )
    rows = [(None, first), (1, second), *[(2, f"{third}\n{unique_line}")] * 300]
    expected = [(None, first, 1, 0), (1, "", 1, 1), *[(2, unique_line, 2, 1)] * 300]
    assert_same_rows(drop_duplicate_lines(table(spark, rows)), expected)


def test_handles_empty_table_and_text_without_words(spark):
    assert drop_duplicate_lines(table(spark, [])).collect() == []
    assert_same_rows(
        drop_duplicate_lines(table(spark, [(1, "\n..\n..")])), [(1, "\n..\n..", 3, 0)]
    )
