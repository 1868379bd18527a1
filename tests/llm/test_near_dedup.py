"""Tests for BagMinHash accuracy and near-duplicate clustering against a brute-force reference."""

import random
from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from quartercast.llm import bag_minhash
from quartercast.llm.bag_minhash import Bags, compute_signatures, weighted_jaccard
from quartercast.llm.near_dedup import (
    NearDedupSettings,
    drop_near_duplicates,
    mark_near_duplicates,
)
from quartercast.llm.queries import near_copies, read_corpus_table
from tests.comparing import assert_same_rows
from tests.llm.corpora import (
    assert_extra_columns_kept,
    find_connected_components,
    null_first,
    random_words,
    replace_random_words,
    table,
    with_clashing_columns,
)


def count_shingles(text: str | None) -> Counter:
    words = (text or "").lower().split()
    return Counter(
        tuple(words[start : start + 5]) for start in range(max(len(words) - 4, 1))
    )


def compute_weighted_jaccard(first: Counter, second: Counter) -> float:
    intersection = sum(
        min(first[key], second[key]) for key in first.keys() & second.keys()
    )
    return intersection / (first.total() + second.total() - intersection)


def brute_force_clusters(rows):
    bags = [count_shingles(text) for _, text in rows]
    pairs = combinations(range(len(rows)), 2)
    clusters = find_connected_components(
        range(len(rows)),
        [(a, b) for a, b in pairs if compute_weighted_jaccard(bags[a], bags[b]) >= 0.8],
    )
    for index, (doc_id, _) in enumerate(rows):
        cluster_id = min(
            (rows[member][0] for member in clusters[index]), key=null_first
        )
        yield doc_id, cluster_id, len(clusters[index]), doc_id == cluster_id


@pytest.mark.parametrize(
    ("first", "second"),
    [
        ({"a": 1}, {"a": 2}),
        ({"a": 1000, "b": 3}, {"a": 700, "c": 90}),
        ({"a": 5, "b": 9, "c": 1}, {"a": 6, "b": 3, "c": 1, "d": 2}),
        (
            {f"w{n}": 1 + n % 3 for n in range(30_000)},
            {f"w{n}": 2 for n in range(5000, 32_000)},
        ),
        ({"a": 4}, {"b": 4}),
    ],
)
def test_register_match_rate_approximates_weighted_jaccard(first, second):
    num_registers, first, second = 3000, Counter(first), Counter(second)
    texts = pa.array([" ".join(counts.elements()) for counts in (first, second)])
    left, right = compute_signatures(Bags.of(texts, 1), num_registers)
    expected = compute_weighted_jaccard(first, second)
    assert abs(np.mean(left == right) - expected) <= 4 * np.sqrt(
        expected * (1 - expected) / num_registers
    )


def test_signature_is_independent_of_batch_and_initial_horizon(monkeypatch):
    rng = random.Random(1)
    texts = [
        "",
        "x",
        "a b " * 300,
        *(" ".join(random_words(rng, n)) for n in (7, 90, 2500)),
    ]
    batched = compute_signatures(Bags.of(pa.array(texts), 5), 160)
    monkeypatch.setattr(bag_minhash, "_HORIZON_MARGIN", -4.5)
    unbatched = [
        compute_signatures(Bags.of(pa.array([text]), 5), 160)[0] for text in texts
    ]
    assert np.array_equal(batched, unbatched)


def test_weighted_jaccard_counts_repeated_shingles():
    rng = random.Random(2)
    long_doc = random_words(rng, 9000)
    texts = [" ".join(rng.choices("ab", k=n)) for n in (0, 3, 4, 5, 60, 200, 201)]
    texts += [" ".join(long_doc), " ".join(replace_random_words(rng, long_doc, 40))]
    expected = [
        [compute_weighted_jaccard(count_shingles(a), count_shingles(b)) for a in texts]
        for b in texts
    ]
    assert np.array_equal(weighted_jaccard(Bags.of(pa.array(texts), 5)), expected)


def test_transitive_chains_large_clusters_and_edge_cases_match_brute_force(spark):
    rng = random.Random(3)
    chain = [random_words(rng, 150)]
    base_doc = random_words(rng, 120)
    long_doc = random_words(rng, 60_000)
    for _ in range(8):
        chain.append(replace_random_words(rng, chain[-1], 2))
    prefix = random_words(rng, 80)
    phrase = random_words(rng, 8)
    boundary_doc = random_words(rng, 104)
    word_lists = [
        *chain,
        *[
            replace_random_words(rng, base_doc, rng.choice([0, 1, 1, 2, 3]))
            for _ in range(90)
        ],
        *[prefix + random_words(rng, 15) for _ in range(30)],
        *[phrase * repeats for repeats in (10, 11, 30)],
        *[boundary_doc, boundary_doc[:84], boundary_doc[21:]],
        *[
            long_doc,
            replace_random_words(rng, long_doc, 500),
            long_doc[:30_000] + random_words(rng, 30_000),
        ],
    ]
    texts = [" ".join(words) for words in word_lists] + [
        None,
        "",
        " \n",
        "a b",
        "A\u2003B",
        "b a",
    ]
    rows = list(zip(rng.sample(range(1000), len(texts)), texts))
    rows += [rows[0], (None, texts[-1]), (2000, "one id"), (2000, "two texts")]
    marked_df = mark_near_duplicates(
        table(spark, rows), NearDedupSettings(tile_members=8)
    )
    assert_same_rows(marked_df.drop("text"), brute_force_clusters(rows))


def test_sample_corpus_clusters_match_brute_force(spark, small_dir):
    rows = read_corpus_table(spark, small_dir).select("doc_id", "text").collect()
    assert_same_rows(near_copies(spark, small_dir), brute_force_clusters(rows))


def test_drop_near_duplicates_keeps_one_unchanged_row_per_cluster(spark):
    words = random_words(random.Random(4), 100)
    rows = [
        (1, " ".join(words)),
        (1, " ".join(words)),
        (2, " ".join(words[:-1])),
        (3, None),
    ]
    deduped_rows = drop_near_duplicates(
        with_clashing_columns(table(spark, rows), "kept")
    ).collect()
    assert sorted((row.doc_id, row.text) for row in deduped_rows) == [rows[0], rows[3]]
    assert_extra_columns_kept(deduped_rows)


def test_empty_table(spark):
    assert mark_near_duplicates(table(spark, [])).collect() == []
