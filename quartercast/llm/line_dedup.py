"""Corpus-wide removal of exact and near-duplicate lines.

Lines are normalised and exact duplicates merged. Each distinct line gets a SimHash fingerprint of
several 32-bit blocks; by the pigeonhole principle, two fingerprints whose Hamming distance is less
than the number of blocks match on a whole block. This finds lines that differ by about one word.
Lines with more edits, down to the threshold, are matched on seeds: shared substrings whose length
and number are derived from the threshold.

Lines that share a block or a seed are linked if their edit similarity reaches the threshold, and
only the first occurrence in each connected component is retained. Most candidates are false
positives that length and prefix filters rule out, so full texts are shuffled and compared only for
the rest.
"""

import math
from collections.abc import Callable, Iterable
from dataclasses import dataclass, replace
from functools import partial, reduce
from itertools import compress, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quartercast.llm.batches import (
    Batches,
    counts_to_offsets,
    expand,
    split_batches,
    run_offsets,
    run_start_indices,
)
from quartercast.llm.buckets import BUCKET_BITS, MEMBER_SCHEMA, find_candidate_members
from quartercast.llm.components import label_components
from quartercast.llm.distances import LONGEST_LINE, EncodedLineCache, are_similar_batch
from quartercast.llm.frames import (
    join_results,
    column,
    unique_column_name,
    row_key,
    sparse_join,
    stage,
    stage_with_cleanup,
    text_or_empty,
)
from quartercast.llm.hashing import splitmix64
from quartercast.llm.linking import Similarity, link_bucket_members
from quartercast.llm.openings import Openings, prefix_length, split_buckets
from quartercast.llm.seeds import seeds_of
from quartercast.llm.simhash import (
    PackedLines,
    are_similar,
    compute_fingerprints,
    normalise_texts,
    split_words,
)

_PIECE_BYTES = 512 << 10
_COMPARED_BYTES = 20 << 20
# Repacking a tile's unassigned lines pays off once they fall below this fraction of those packed.
_REPACK_SHARE = 0.8
# Very long lines and those with few candidates are compared directly, which is fastest on a match.
_FEW_PARTNERS = 1
_LONGEST_PACKED = 1 << 14
_SEED_SHARES = 2
_FREQUENT_MEETINGS = 4
# Each prefilter pass shuffles about this fraction of the text, subject to a minimum pass size.
_PASS_SHARE = 0.5
_LEAST_PASS_BYTES = 64 << 20
_MEMBER_BYTES = 24


@dataclass(frozen=True)
class LineDedupSettings:
    """Criteria for linking two normalised lines as near duplicates.

    They must share a seed or one of ``blocks`` SimHash blocks, and have an edit similarity of at
    least ``threshold``. ``tile_members`` controls task size and does not affect the result.
    """

    threshold: float = 0.8
    blocks: int = 8
    tile_members: int = 1024

    def __post_init__(self) -> None:
        if min(self.blocks, self.tile_members) < 1 or not 0 < self.threshold <= 1:
            raise ValueError(
                "Counts must be positive, and the threshold above 0 and at most 1"
            )


DEFAULT_SETTINGS = LineDedupSettings()


def drop_duplicate_lines(
    docs: DataFrame,
    settings: LineDedupSettings = DEFAULT_SETTINGS,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Remove duplicate lines from every text; add or replace ``lines`` and ``lines_removed``.

    Lines are split on line feeds and compared ignoring case, ASCII punctuation, spacing and digit
    values. The first occurrence is the earliest line of the smallest id, with null ids sorting
    first. Retained lines are unchanged, and lines without words are always retained.

    No rows are dropped: a text with all its lines removed becomes empty, and a null text stays null
    with a line count of 0. Rows with the same id and text are treated as one document and get the
    same result. Empty input gives an empty result.
    """
    text = column(text_column)
    key = row_key(id_column, text)
    texts = docs.select(key.alias("row"), text_or_empty(text_column).alias("text"))
    retained_column = unique_column_name(docs, "staying")
    result_column = unique_column_name(docs, "outcome")
    retained_df = stage_with_cleanup(
        lambda: _find_retained_lines(texts, settings).toDF("row", retained_column)
    )
    line_numbers = F.coalesce(retained_column, F.array().cast("array<int>"))

    def rebuild_text(lines: Column) -> Column:
        retained_text = F.array_join(
            F.transform(line_numbers, lambda n: lines[n]), "\n"
        )
        return F.struct(retained_text.alias("text"), F.array_size(lines).alias("lines"))

    total_lines = F.col(result_column)["lines"]
    output_columns = {
        text_column: F.col(result_column)["text"],
        "lines": F.zeroifnull(total_lines),
        "lines_removed": F.zeroifnull(total_lines - F.size(line_numbers)),
    }
    return (
        join_results(docs, key, retained_df)
        .withColumn(
            result_column, F.when(text.isNotNull(), _apply_to_lines(text, rebuild_text))
        )
        .withColumns(output_columns)
        .drop(retained_column, result_column)
    )


def _find_retained_lines(texts: DataFrame, settings: LineDedupSettings) -> DataFrame:
    """Return sorted retained line numbers per ``row``, omitting rows with only exact duplicates."""
    schema = f"row {texts.schema['row'].dataType.simpleString()}, line int, text string"
    text = F.col("text")
    position = F.struct("row", "line")
    # Lines without words have null text. Group them by position so they are never deduplicated.
    lines = stage(
        texts.mapInArrow(_split_and_normalise_lines, schema)
        .groupBy(
            F.xxhash64(text), text, F.when(text.isNull(), position).alias("wordless")
        )
        .agg(F.min(position).alias("first"))
        .select(F.monotonically_increasing_id().alias("node"), "first", text)
        .withColumn("size", F.length(text)),
        compression="zstd",
    )
    edges = _cluster_similar_lines(lines.filter(F.col("size") > 0), settings)
    near_duplicates = _find_near_duplicate_lines(lines, edges).toDF("row", "echo")
    return (
        lines.select("first.*")
        .unionByName(near_duplicates, allowMissingColumns=True)
        .groupBy("row")
        .agg(
            F.sort_array(F.array_except(F.collect_list("line"), F.collect_list("echo")))
        )
    )


def _cluster_similar_lines(lines: DataFrame, settings: LineDedupSettings) -> DataFrame:
    """Cluster similar lines that share a bucket; return edges to each component's smallest node.

    Near duplicates collide in most of their buckets, so each line is first compared with its most
    frequent candidate. Buckets are then searched only for links between the resulting components.
    """
    fetch = partial(sparse_join, lines.select("node", "text"))
    verify = partial(_group_similar, settings.threshold)
    similarity = Similarity(
        fetch, verify, settings.tile_members, compared_bytes=_COMPARED_BYTES
    )
    members = stage_with_cleanup(
        partial(_build_bucket_members, lines, settings), "zstd"
    )
    oversized = members.filter("crowded")
    regular = members.filter("NOT crowded")
    # An oversized bucket is processed in parts, which can only be connected through their leaders.
    leaders = oversized.filter("node = leader").select("bucket", "node", "size")
    initial_edges = link_bucket_members(
        stage(_find_frequent_pairs(members).union(leaders)), similarity
    ).edges
    prefiltered = _prefilter_by_prefix(
        lines,
        stage(_find_multi_component_buckets(regular, initial_edges), "zstd"),
        settings,
    )
    remaining = reduce(
        DataFrame.union, prefiltered, oversized.select("bucket", "node", "size")
    )
    return link_bucket_members(
        stage(remaining.distinct()), replace(similarity, known=initial_edges)
    ).edges


def _build_bucket_members(lines: DataFrame, settings: LineDedupSettings) -> DataFrame:
    """Return candidate members of all SimHash and seed buckets, with match counts in ``times``."""
    threshold = settings.threshold
    num_lines = lines.count()
    bucket_fns = [partial(_simhash_buckets, blocks=settings.blocks)] + [
        partial(seeds_of, threshold=threshold, share=share, shares=_SEED_SHARES)
        for share in range(_SEED_SHARES)
    ]
    candidate_dfs = [
        stage(
            find_candidate_members(
                lines, num_lines, bucket_fn, threshold, settings.tile_members
            ),
            "zstd",
        )
        for bucket_fn in bucket_fns
    ]
    # Co-located members compress well, so salt only the oversized buckets.
    salt = F.when(F.col("crowded"), F.col("node"))
    members = reduce(DataFrame.union, candidate_dfs).withColumn("salt", salt)
    grouped = members.repartition("bucket", "salt").groupBy(*members.columns)
    return grouped.agg(F.count("*").alias("times")).drop("salt")


def _find_frequent_pairs(members: DataFrame) -> DataFrame:
    """Build a two-member bucket for each line and its most frequent leader, if frequent enough."""
    pairs = (
        members.filter(F.col("leader") < F.col("node"))
        .groupBy("node", "size", "leader")
        .agg(F.sum("times").alias("times"))
        .filter(F.col("times") >= _FREQUENT_MEETINGS)
        .groupBy(F.col("node").alias("bucket"), "size")
        .agg(F.max_by("leader", "times").alias("leader"))
    )
    return pairs.select(
        "bucket", F.explode(F.array("bucket", "leader")).alias("node"), "size"
    )


def _find_multi_component_buckets(members: DataFrame, edges: DataFrame) -> DataFrame:
    """Return the members of buckets that span multiple components, each with its ``parent``."""
    bucket_window = Window.partitionBy("bucket")
    return (
        sparse_join(members.select("bucket", "node", "size"), edges, "left")
        .select("bucket", "node", "size", F.coalesce("parent", "node").alias("parent"))
        .withColumn(
            "mixed",
            F.min("parent").over(bucket_window) < F.max("parent").over(bucket_window),
        )
        .filter("mixed")
        .drop("mixed")
    )


def _prefilter_by_prefix(
    lines: DataFrame, members: DataFrame, settings: LineDedupSettings
) -> list[DataFrame]:
    """Prune bucket members by line prefix, using enough passes to keep each shuffle small."""
    prefix_len = prefix_length(F.col("size"), settings.threshold)
    total_chars = lines.agg(F.sum("size")).first()[0] or 0
    shuffle_bytes = members.agg(F.sum(prefix_len + _MEMBER_BYTES)).first()[0] or 0
    num_passes = math.ceil(
        shuffle_bytes / max(_PASS_SHARE * total_chars, _LEAST_PASS_BYTES)
    )
    prefixes = lines.select("node", F.left("text", prefix_len).alias("opening"))
    return [
        stage(
            sparse_join(
                prefixes,
                members.filter(F.pmod("bucket", F.lit(num_passes)) == pass_index),
            )
            .repartition("bucket")
            .sortWithinPartitions("bucket", "parent")
            .mapInArrow(partial(split_buckets, settings.threshold), MEMBER_SCHEMA)
        )
        for pass_index in range(num_passes)
    ]


def _find_near_duplicate_lines(lines: DataFrame, edges: DataFrame) -> DataFrame:
    """Return ``row`` and ``line`` for each distinct line that is not the first in its component."""
    components = edges.union(
        edges.select(F.col("parent").alias("node"), "parent").distinct()
    )
    positions = sparse_join(lines.select("node", "first"), components)
    first_nodes = positions.groupBy("parent").agg(
        F.min_by("node", "first").alias("node")
    )
    return stage(positions.join(first_nodes, "node", "left_anti").select("first.*"))


def _apply_to_lines(text: Column, func: Callable[[Column], Column]) -> Column:
    """Apply ``func`` to a text's array of lines, splitting only once however often it is read."""
    return F.transform(F.array(F.split(text, "\n")), func)[0]


def _split_and_normalise_lines(batches: Iterable[pa.RecordBatch]) -> Batches:
    for batch in split_batches(batches, "text", _PIECE_BYTES):
        line_lists = pc.split_pattern(normalise_texts(batch["text"]), "\n")
        row_indices, line_numbers = expand(pc.list_value_length(line_lists).to_numpy())
        trimmed = pc.ascii_trim_whitespace(line_lists.flatten())
        has_words = pc.not_equal(trimmed, "").to_numpy(zero_copy_only=False)
        normalised = pc.binary_join(split_words(trimmed.filter(has_words)), " ")
        normalised_indices = pa.array(np.cumsum(has_words) - 1, mask=~has_words)
        yield pa.record_batch(
            {
                "row": batch["row"].take(row_indices),
                "line": line_numbers.astype(np.int32),
                "text": normalised.take(normalised_indices),
            }
        )


def _simhash_buckets(lines: pa.Array, blocks: int) -> pa.ListArray:
    """Return one bucket id per block of each normalised line's SimHash fingerprint."""
    fingerprints = compute_fingerprints(split_words(lines), 1 + (blocks + 1) // 2)
    block_values = fingerprints.view(np.uint32)[:, 2 : 2 + blocks].astype(np.uint64)
    buckets = splitmix64(block_values, np.arange(blocks)) >> 64 - BUCKET_BITS
    offsets = counts_to_offsets(np.full(len(lines), blocks)).astype(np.int32)
    return pa.ListArray.from_arrays(offsets, buckets.view(np.int64).ravel())


def _group_similar(
    threshold: float, rows: pa.RecordBatch, bounds: np.ndarray
) -> np.ndarray:
    """Cluster each tile's lines. Only very long lines and their candidates are not batched."""
    lines = rows["text"].to_numpy(False)
    lengths = pc.utf8_length(rows["text"]).to_numpy()
    parents = rows["parent"].to_numpy()
    tile_sizes = np.diff(bounds)
    pair_starts = bounds[:-1][tile_sizes == 2]
    matched_starts = pair_starts[
        are_similar_batch(lines[pair_starts], lines[pair_starts + 1], threshold)
    ]
    edges = [(matched_starts, matched_starts + 1)]
    has_long_line = np.maximum.reduceat(lengths, bounds[:-1]) > LONGEST_LINE
    for start, stop in compress(pairwise(bounds), (tile_sizes > 2) & has_long_line):
        idx = start + np.argsort(lengths[start:stop])
        idx = idx[lengths[idx] >= threshold * LONGEST_LINE]
        edges.append(
            (idx, idx[_cluster_tile(lines[idx], lengths[idx], parents[idx], threshold)])
        )
    if len(
        idx := np.flatnonzero(
            np.repeat(tile_sizes > 2, tile_sizes) & (lengths <= LONGEST_LINE)
        )
    ):
        tiles = (
            lines[idx],
            lengths[idx],
            parents[idx],
            run_offsets(run_start_indices(bounds)[idx]),
        )
        edges.append((idx, idx[_cluster_tiles(*tiles, threshold)]))
    return label_components(len(rows), *np.hstack(edges))


def _cluster_tiles(
    lines: np.ndarray,
    lengths: np.ndarray,
    parents: np.ndarray,
    bounds: np.ndarray,
    threshold: float,
) -> np.ndarray:
    """Label each line in a batch of tiles with the index of the first line in its component.

    Lines in a tile that share a parent start in the same component.
    """
    keys = run_start_indices(bounds) << 32 | np.unique(parents, return_inverse=True)[1]
    _, first_indices, inverse = np.unique(keys, return_index=True, return_inverse=True)
    prefixes = Openings.of_lines(lines, lengths, threshold)
    line_cache = EncodedLineCache(lines, threshold)
    return prefixes.merge_groups(first_indices[inverse], bounds, line_cache.verdicts)


def _cluster_tile(
    lines: np.ndarray, lengths: np.ndarray, parents: np.ndarray, threshold: float
) -> np.ndarray:
    """Label each line with the index of the first line in its connected component.

    Lines must be sorted by length. Lines already assigned to the same component are not compared.
    """
    candidate_ranges = np.searchsorted(
        lengths, np.outer(lengths, [threshold, 1 / threshold]) + [-1e-6, 1e-6]
    )
    labels = np.arange(len(lines))
    is_unassigned = np.ones(len(lines), bool)
    packed = packed_indices = None

    def assign_to_component(indices: list[int], root: int) -> list[int]:
        new_members = np.flatnonzero(is_unassigned & np.isin(parents, parents[indices]))
        labels[new_members], is_unassigned[new_members] = root, False
        return new_members.tolist()

    for root in range(len(lines) - 1):
        frontier = assign_to_component([root], root) if is_unassigned[root] else []
        while frontier:
            current = frontier.pop()
            candidates = candidate_ranges[current, 0] + np.flatnonzero(
                is_unassigned[slice(*candidate_ranges[current])]
            )
            if len(candidates) > _FEW_PARTNERS and lengths[current] <= _LONGEST_PACKED:
                if packed is None or np.count_nonzero(
                    is_unassigned
                ) < _REPACK_SHARE * len(packed_indices):
                    packed = PackedLines(lines[is_unassigned])
                    packed_indices = np.flatnonzero(is_unassigned)
                idx = np.searchsorted(packed_indices, candidates)
                common_lengths = packed.common_lengths(
                    lines[current], idx[0], idx[-1] + 1
                )[idx - idx[0]]
                candidates = candidates[
                    common_lengths / np.maximum(lengths[candidates], lengths[current])
                    >= threshold
                ]
            matches = [
                i
                for i in candidates
                if are_similar(lines[current], lines[i], threshold)
            ]
            if matches:
                frontier += assign_to_component(matches, root)
    return labels
