"""Test candidate generation for line deduplication. All lines and edits are synthetic."""

import random
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from quartercast.llm import distances, line_dedup
from quartercast.llm.batches import counts_to_offsets
from quartercast.llm.buckets import find_candidate_members
from quartercast.llm.distances import are_similar_batch
from quartercast.llm.frames import stage
from quartercast.llm.linking import link_bucket_members
from quartercast.llm.openings import Openings, split_buckets
from quartercast.llm.seeds import seeds_of
from quartercast.llm.simhash import are_similar, edit_distance
from tests.llm.corpora import (
    find_connected_components,
    random_words,
    replace_random_words,
    table,
)


def apply_random_edits(
    rng: random.Random, line: str, num_edits: int, letters: str
) -> str:
    for _ in range(num_edits):
        pos = rng.randrange(len(line))
        line = (
            line[:pos] + rng.choice(["", *letters]) + line[pos + rng.randrange(2) :]
            or line
        )
    return line


def families(rng: random.Random, letters: str) -> list[str]:
    originals = [
        "".join(rng.choices(letters, k=size)) for size in (1, 7, 63, 64, 65, 128, 200)
    ]
    return [
        apply_random_edits(rng, line, len(line) * n // 20, letters)
        for line in originals
        for n in range(7)
    ]


def find_similar_pairs(lines: list[str], threshold: float) -> set[tuple[int, int]]:
    pairs = combinations(range(len(lines)), 2)
    return {(a, b) for a, b in pairs if are_similar(lines[a], lines[b], threshold)}


def find_candidate_pairs(
    lines: list[str], share: float, threshold: float
) -> set[tuple[int, int]]:
    prefixes = pa.array([line[: int(share * len(line)) + 1] for line in lines])
    pairs = np.array(list(combinations(range(len(lines)), 2))).T
    candidates = Openings(
        prefixes, np.array(list(map(len, lines))), threshold
    ).possible(pairs)
    return {tuple(sorted(pair)) for pair in candidates.T.tolist()}


@pytest.mark.parametrize("threshold", [0.3, 0.5, 0.8, 0.9, 1.0])
def test_prefix_filter_has_no_false_negatives_and_is_exact_on_full_ascii_lines(
    threshold,
):
    ascii_lines = families(random.Random(1), "abc ")
    unicode_lines = families(random.Random(2), "ab é日🚀")
    assert find_candidate_pairs(ascii_lines, 1, threshold) == find_similar_pairs(
        ascii_lines, threshold
    )
    for fraction in (0.1, 0.4, 1):
        assert find_candidate_pairs(
            unicode_lines, fraction, threshold
        ) >= find_similar_pairs(unicode_lines, threshold)


@pytest.mark.parametrize("threshold", [0.3, 0.8, 0.9])
def test_batch_similarity_matches_scalar_similarity(threshold):
    rng = random.Random(7)
    letters = "aAbé日🚀 "
    long_line = "abc" * 500
    pairs = [
        *combinations(families(rng, letters), 2),
        (long_line, apply_random_edits(rng, long_line, 250, letters)),
    ]
    expected = [are_similar(*pair, threshold) for pair in pairs]
    assert are_similar_batch(*zip(*pairs), threshold).tolist() == expected
    assert are_similar_batch(*zip(*pairs[-9:]), threshold).tolist() == expected[-9:]
    assert are_similar_batch([], [], threshold).tolist() == []


@pytest.mark.parametrize("size", [65, 320, 1000])
def test_batch_similarity_is_exact_for_shifts_near_edit_limit(size):
    rng, pairs = random.Random(size), []
    for num_edits in [*range(size // 5 - 2, size // 5 + 3)] * 8:
        line = "".join(rng.choices("abcdefghijklmnop", k=size))
        for insertions in (0, num_edits // 4, num_edits // 2):
            deletions = num_edits - insertions
            padding = "z" * insertions
            pairs += [
                (line, line[deletions:] + padding),
                (padding + line[:-deletions], line),
            ]
    expected = [are_similar(*pair, 0.8) for pair in pairs]
    assert 0 < sum(expected) < len(pairs)
    assert are_similar_batch(*zip(*pairs), 0.8).tolist() == expected


def cluster_tiles(tiles: list[list[str]], parents=None) -> list[int]:
    lines = [line for tile in tiles for line in tile]
    batch = pa.record_batch({"text": lines, "parent": parents or range(len(lines))})
    return line_dedup._group_similar(
        0.8, batch, counts_to_offsets(list(map(len, tiles)))
    ).tolist()


@pytest.mark.parametrize("alphabet", [4, 3000])
def test_tile_clustering_matches_brute_force_across_sizes_and_alphabets(alphabet):
    rng = random.Random(8)
    letters = "".join(chr(0x4E00 + n) for n in range(alphabet))
    long_line = "".join(rng.choices(letters, k=5000))
    tiles = [
        rng.sample(families(rng, letters), count) for count in (1, 2, 3, 49, 30, 49, 49)
    ]
    tiles.insert(
        3, [long_line, long_line[::-1], apply_random_edits(rng, long_line, 40, letters)]
    )
    expected = []
    for tile in tiles:
        components, offset = find_connected_components(
            range(len(tile)), find_similar_pairs(tile, 0.8)
        ), len(expected)
        expected += [offset + min(components[i]) for i in range(len(tile))]
    assert cluster_tiles(tiles) == expected


def test_comparisons_are_batched_across_tiles(monkeypatch):
    rng, scalar_calls = random.Random(9), []

    def are_similar_spy(*args):
        scalar_calls.append(args)
        return are_similar(*args)

    for module in (line_dedup, distances):
        monkeypatch.setattr(module, "are_similar", are_similar_spy)
    originals = [random_words(rng, 50) for _ in range(60)]
    tiles = [
        [" ".join(replace_random_words(rng, words, 2)) for _ in range(20)]
        for words in originals
    ]
    assert cluster_tiles(tiles) == [i - i % 20 for i in range(1200)]
    assert len(scalar_calls) < 120


def test_tile_clustering_preserves_existing_links():
    assert cluster_tiles([["aaaaa", "bbbbb", "bbbbc", "ddddd"]], [7, 7, 8, 9]) == [
        0,
        0,
        0,
        3,
    ]


@pytest.mark.parametrize("copies", [0, 3, 30])
def test_split_buckets_groups_similar_lines_and_drops_unrelated_lines(copies):
    rng = random.Random(3)
    words = random_words(rng, 30)
    lines = [" ".join(replace_random_words(rng, words, 2)) for _ in range(copies)]
    lines += [" ".join(random_words(rng, 30)) for _ in range(20)]
    nodes = np.arange(len(lines))
    columns = {
        "bucket": nodes * 0,
        "node": nodes,
        "parent": nodes,
        "size": list(map(len, lines)),
    }
    batch = pa.record_batch({**columns, "opening": [line[:90] for line in lines]})
    result = pa.Table.from_batches(split_buckets(0.8, [batch[:7], batch[7:]]))
    buckets = (
        result.group_by("bucket").aggregate([("node", "list")])["node_list"].to_pylist()
    )
    candidate_pairs = {
        pair for bucket in buckets for pair in combinations(sorted(bucket), 2)
    }
    assert (
        candidate_pairs
        == find_similar_pairs(lines, 0.8)
        == set(combinations(range(copies), 2))
    )


@pytest.mark.parametrize("threshold", [0.4, 0.8, 1.0])
def test_seed_shards_are_disjoint_and_complete(threshold):
    lines = pa.array(families(random.Random(4), "abcdé "))
    shards = [seeds_of(lines, threshold, shard_index, 3) for shard_index in range(3)]
    for all_seeds, *parts in zip(seeds_of(lines, threshold), *shards):
        assert sorted(seed for part in parts for seed in part.as_py()) == sorted(
            set(all_seeds.as_py())
        )
    for left, right in combinations(shards, 2):
        assert not set(left.flatten().to_pylist()) & set(right.flatten().to_pylist())


def test_candidates_exclude_unmatched_members_except_in_oversized_buckets(spark):
    texts = ["a" * 8, "a" * 10, "a" * 13, "b" * 10, *["c" * 2**n for n in range(6)]]
    schema = "node bigint, text string"
    lines = table(spark, list(enumerate(texts)), schema).coalesce(1)
    lines = lines.union(table(spark, [(10, "c" * 99)], schema))

    def bucket_by_first_letter(batch: pa.Array) -> pa.ListArray:
        return pa.array([[ord(text[0]) << 40] for text in batch.to_pylist()])

    members = find_candidate_members(
        lines, 11, bucket_by_first_letter, 0.8, capacity=4
    ).collect()
    assert sorted(row.node for row in members if not row.crowded) == [0, 1]
    assert sorted(row.node for row in members if row.crowded) == list(range(4, 11))
    assert len({row.bucket for row in members}) == 2


def test_linking_input_excludes_unrelated_lines_and_limits_fan_out(spark, monkeypatch):
    rng, member_counts = random.Random(5), []

    def link_members_spy(members, similarity):
        member_counts.append(members.count())
        return link_bucket_members(members, similarity)

    words = random_words(rng, 60)
    lines = [" ".join(random_words(rng, 60)) for _ in range(300)]
    lines += [" ".join(replace_random_words(rng, words, 2)) for _ in range(30)]
    monkeypatch.setattr(line_dedup, "link_bucket_members", link_members_spy)
    deduplicated = line_dedup.drop_duplicate_lines(table(spark, list(enumerate(lines))))
    assert {row.doc_id for row in deduplicated.collect() if row.text} == set(range(301))
    assert sum(member_counts) <= 4 * 30


def test_lines_sharing_few_seeds_are_linked_across_multiple_passes(spark, monkeypatch):
    rng, letters, lines, pass_flags = random.Random(6), "abcdefghijklmnop", [], []
    for _ in range(40):
        line = "".join(rng.choices(letters, k=150))
        lines += [line, apply_random_edits(rng, line, 22, letters)]
    seeds = list(map(set, seeds_of(pa.array(lines), 0.8).to_pylist()))
    shared_seed_counts = {
        (a, a + 1): len(seeds[a] & seeds[a + 1]) for a in range(0, len(lines), 2)
    }
    assert sum(0 < count < 4 for count in shared_seed_counts.values()) > 10
    assert all(edit_distance(lines[a], lines[b]) <= 22 for a, b in shared_seed_counts)

    def stage_spy(df, *args, **kwargs):
        pass_flags.append(df.columns == ["bucket", "node", "size"])
        return stage(df, *args, **kwargs)

    monkeypatch.setattr(line_dedup, "stage", stage_spy)
    monkeypatch.setattr(line_dedup, "_LEAST_PASS_BYTES", 1)
    monkeypatch.setattr(line_dedup, "_PASS_SHARE", 0.1)
    deduplicated = line_dedup.drop_duplicate_lines(table(spark, list(enumerate(lines))))
    components = find_connected_components(
        range(len(lines)), [pair for pair, count in shared_seed_counts.items() if count]
    )
    assert {row.doc_id for row in deduplicated.collect() if row.text} == set(
        map(min, components.values())
    )
    assert sum(pass_flags) > 3
