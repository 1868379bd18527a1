"""Test the computational cost of line deduplication. All lines and edits are synthetic."""

import random
from itertools import combinations
from pathlib import Path

import numpy as np
import pytest
from pyspark.sql import functions as F

from quartercast.llm import distances, frames, line_dedup, openings
from quartercast.llm.batches import expand
from quartercast.llm.line_dedup import LineDedupSettings, drop_duplicate_lines
from quartercast.llm.simhash import code_points, edit_distance
from tests.comparing import assert_same_rows
from tests.llm.corpora import random_words, replace_random_words, table
from tests.llm.test_line_candidates import families, cluster_tiles


def test_near_duplicate_cluster_is_not_recompared_in_every_bucket(spark, monkeypatch):
    rng = random.Random(1)
    rows_compared = spark.sparkContext.accumulator(0)
    original_group_similar = line_dedup._group_similar

    def group_similar_spy(threshold, batch, offsets):
        rows_compared.add(len(batch))
        return original_group_similar(threshold, batch, offsets)

    words = random_words(rng, 60)
    lines = [" ".join(replace_random_words(rng, words, 1)) for _ in range(400)]
    monkeypatch.setattr(line_dedup, "_group_similar", group_similar_spy)
    docs = table(spark, list(enumerate(lines)))
    deduplicated = drop_duplicate_lines(docs, LineDedupSettings(tile_members=64))
    assert [row.doc_id for row in deduplicated.collect() if row.text] == [0]
    assert rows_compared.value < 8 * len(lines)


def test_only_retained_line_numbers_remain_in_checkpoint_dir(spark):
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    docs = frames.stage(table(spark, [(1, "the first line"), (2, "the first lines")]))
    paths_before = set(checkpoint_dir.glob("stage-*"))
    deduplicated = drop_duplicate_lines(docs)
    assert len(set(checkpoint_dir.glob("stage-*")) ^ paths_before) == 1
    assert_same_rows(deduplicated, [(1, "the first line", 1, 0), (2, "", 1, 1)])


def test_pairs_are_not_enumerated_within_large_cluster(monkeypatch):
    rng, pair_counts = random.Random(2), []
    words = random_words(rng, 40)
    lines = [" ".join(replace_random_words(rng, words, 1)) for _ in range(500)] + [
        " ".join(words[::-1])
    ]
    monkeypatch.setattr(
        openings, "expand", lambda n: pair_counts.append(n.sum()) or expand(n)
    )
    assert cluster_tiles([lines]) == [0] * 500 + [500]
    assert sum(pair_counts) < 10 * len(lines)


def test_comparison_exits_early_when_edit_limit_is_exceeded(monkeypatch):
    rng = random.Random(3)
    calls = []
    next_column = distances._next_column
    lines = ["".join(rng.choices("abcdefghijklmnop", k=1000)) for _ in range(200)]
    monkeypatch.setattr(
        distances, "_next_column", lambda *args: calls.append(1) or next_column(*args)
    )
    assert not distances.are_similar_batch(lines[:100], lines[100:], 0.8).any()
    assert len(calls) < 500


@pytest.mark.parametrize("most_edits", [1, 12, 70, 300])
def test_prefix_distances_are_exact_up_to_edit_limit(most_edits):
    rng = np.random.default_rng(4)
    lines = families(random.Random(4), "abc")
    sizes = np.array(list(map(len, lines)))
    pairs = np.array(list(combinations(range(len(lines)), 2))).T
    lengths = np.maximum(sizes[pairs] - rng.integers(8, size=pairs.shape), 1)
    limits = rng.integers(most_edits + 1, size=pairs.shape[1])
    expected = [
        edit_distance(lines[a][:m], lines[b][:n])
        for a, b, m, n in zip(*pairs, *lengths)
    ]
    encoded = distances.EncodedLines(code_points("".join(lines)) - ord("a"), sizes)
    actual = encoded.distances(pairs, lengths, limits)
    assert np.array_equal(
        np.minimum(actual, limits + 1), np.minimum(expected, limits + 1)
    )


def test_clustering_is_transitive_across_regular_and_very_long_lines():
    line = "".join(random.Random(5).choices("abcdefghijklmnop", k=6000))
    tile = [line[:size] for size in (6000, 2700, 90, 4900, 3278, 4097, 100)] + [
        line[::-1]
    ]
    assert cluster_tiles([tile]) == [0, 0, 2, 0, 0, 0, 2, 7]
    assert cluster_tiles([tile], [0, 1, 2, 3, 4, 5, 6, 3]) == [0, 0, 2, 0, 0, 0, 2, 0]


@pytest.mark.parametrize("how", ["inner", "left"])
@pytest.mark.parametrize("words", [1, 1 << 20])
def test_sparse_join_matches_regular_join_at_any_bitmap_density(
    spark, monkeypatch, how, words
):
    nodes = [None, -1, -64, 1 << 33, 5, *range(300)]
    left_df = table(
        spark, [(node, str(node)) for node in nodes], "node bigint, text string"
    )
    right_keys = [(node,) for node in (None, -1, 0, 5, 63, 64, 64, 1 << 33, 999)]
    right_df = table(spark, right_keys, "node bigint").withColumn(
        "parent", F.col("node") - 1
    )
    monkeypatch.setattr(frames, "_FILTER_WORDS", words)
    expected = list(map(tuple, left_df.join(right_df, "node", how).collect()))
    assert_same_rows(frames.sparse_join(left_df, right_df, how), expected)
