"""Weighted mixing of sources into shuffled shards without a global sort.

Each source's documents are concatenated in a seeded random order, repeated for each additional
epoch, up to its target word count. This stream is split into blocks, and the number of blocks is
the source's exact quota. A binary tree over the shards splits the quotas: each node allocates a
multivariate hypergeometric sample to its left subtree, as a uniform shuffle of all blocks would.
Each shard independently computes its allocation by traversing the tree from the root, selects its
blocks from a keyed permutation of each source so that no two shards get the same block, and
shuffles their documents locally.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass
from fractions import Fraction
from functools import partial
from itertools import cycle, islice

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from quartercast.functions.literals import create_literal_df
from quartercast.llm.batches import Batches, expand, map_values, to_offsets_and_bytes
from quartercast.llm.frames import (
    column,
    serialize_metadata,
    join_docs_to_uses,
    row_key,
    stage,
)
from quartercast.llm.hashing import splitmix64

Weights = Mapping[str | None, float] | Sequence[float]
"""Weights by source (0 if unlisted), or a sequence cycled over the sorted sources (null last)."""

# NumPy's sampler requires fewer than a billion items, so larger mixes use larger blocks.
_MAX_BLOCKS = 500_000_000
_PERMUTATION_PASSES = 4
_WORDS_IN_ONE_SLICE = 4096
_CHUNK_BYTES = 4 << 20


@dataclass(frozen=True)
class MixSettings:
    """Size and shard layout settings for a mix.

    The mix has ``volume`` times the input word count and uses each source for at most
    ``max_epochs`` epochs. A shard has about ``shard_blocks`` blocks of ``block_words`` words.
    Per-source totals are collected and broadcast, so exceeding ``max_sources`` raises an error.
    """

    volume: float = 1.0
    max_epochs: float = 2.0
    block_words: int = 1024
    shard_blocks: int = 256
    seed: int = 0
    max_sources: int = 100_000

    def __post_init__(self) -> None:
        if min(self.volume, self.max_epochs, self.block_words, self.shard_blocks) <= 0:
            raise ValueError(
                "Volume, epochs, block size and shard size must be positive"
            )


def count_words(text_column: str) -> Column:
    """Count words delimited by ASCII whitespace, returning 0 for a null text."""
    text = F.coalesce(column(text_column), F.lit(""))
    return map_values(_count_words, text, "bigint", _CHUNK_BYTES)


def compute_capped_targets(
    sizes: Sequence[int], weights: Sequence[float], volume: float, max_epochs: float
) -> list[float]:
    """Allocate target word counts by weight, redistributing any excess over a source's cap."""
    if min(weights, default=0) < 0:
        raise ValueError("A weight cannot be negative")
    caps = [Fraction(max_epochs) * size for size in sizes]
    active_weights = {
        source: Fraction(weight) for source, weight in enumerate(weights) if weight
    }
    remaining_words = Fraction(volume) * sum(sizes)
    remaining_weight = sum(active_weights.values())
    targets = [0.0] * len(sizes)
    for source in sorted(
        active_weights, key=lambda source: caps[source] / active_weights[source]
    ):
        target = min(
            caps[source], remaining_words * active_weights[source] / remaining_weight
        )
        targets[source] = float(target)
        remaining_words = remaining_words - target
        remaining_weight = remaining_weight - active_weights[source]
    return targets


def compute_shard_allocation(
    quotas: np.ndarray, shards: int, shard: int, seed: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the per-source block counts allocated to earlier shards and to this shard.

    Each tree node seeds its sample with its shard range, so all shards below it get the same split.
    """
    total = int(quotas.sum())
    offsets = np.zeros_like(quotas)
    low, high = 0, shards
    while high - low > 1:
        middle = (low + high) // 2
        left_capacity = total * middle // shards - total * low // shards
        left_quotas = np.random.default_rng(
            [seed, low, high]
        ).multivariate_hypergeometric(quotas, left_capacity)
        if shard < middle:
            quotas, high = left_quotas, middle
        else:
            quotas = quotas - left_quotas
            offsets = offsets + left_quotas
            low = middle
    return offsets, quotas


def permute(indices: np.ndarray, counts: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Map each index through the pseudorandom permutation of ``range(count)`` selected by its key.

    Uses cycle walking: a Feistel network over the next power of four is applied until the result is
    in range.
    """
    half_bits = ((np.frexp(counts - 1)[1] + 1) // 2).astype(np.uint64)
    result = indices.astype(np.uint64)
    pending = np.arange(len(indices))
    while len(pending):
        bits = half_bits[pending]
        mask = (1 << bits) - 1
        left = result[pending] >> bits
        right = result[pending] & mask
        for round_index in range(_PERMUTATION_PASSES):
            left, right = right, left ^ (
                splitmix64(right ^ keys[pending], round_index) & mask
            )
        result[pending] = left << bits | right
        pending = pending[result[pending].view(np.int64) >= counts[pending]]
    return result.view(np.int64)


class Mix:
    """A sampling plan for mixing a DataFrame of documents by source weight.

    Documents are never split. Each source's last document is chosen by best fit, so the source is
    usually within a few words of its target, and never off by more than half a document.

    A null source is treated like any other, and texts without words are never sampled. Duplicate
    rows count as separate documents, and ids may be null. Empty input gives an empty mix. The
    result is deterministic for the same rows and settings, regardless of partitioning.
    """

    def __init__(
        self,
        docs: DataFrame,
        weights: Weights,
        settings: MixSettings,
        id_column: str = "doc_id",
        text_column: str = "text",
        source_column: str = "source",
    ) -> None:
        self._docs, self._settings = docs, settings
        self._id_column = id_column
        self._text_column = text_column
        self._key = row_key(
            id_column, column(text_column), serialize_metadata(docs, text_column)
        )
        doc_sizes = stage(
            docs.select(
                self._key.alias("row"),
                column(source_column).cast("string").alias("source"),
                count_words(text_column).alias("size"),
                F.monotonically_increasing_id().alias("serial"),
            )
        )
        sources = self._plan_sources(doc_sizes, weights)
        schema = "name string, stream int, source_size bigint, target double"
        sources_df = F.broadcast(create_literal_df(docs.sparkSession, sources, schema))
        self._documents = doc_sizes.join(
            sources_df, F.col("source").eqNullSafe(F.col("name"))
        )
        self._draws = stage(self._draw([target for *_, target in sources]))

    def usage(self) -> DataFrame:
        """Return usage statistics for each input row.

        Columns are the id, ``size``, ``source_size``, ``target``, words ``taken`` and ``source``.
        """
        sampled_words = self._draws.groupBy("serial").agg(F.sum("size").alias("taken"))
        return self._documents.join(sampled_words, "serial", "left").select(
            F.col("row.id").alias(self._id_column),
            "size",
            "source_size",
            "target",
            F.zeroifnull("taken").alias("taken"),
            "source",
        )

    def rows(
        self, shard_column: str = "shard", position_column: str = "position"
    ) -> DataFrame:
        """Return one row per document use, adding or replacing its 0-based shard and position."""
        sort_key = F.xxhash64(F.lit(self._settings.seed), "stream", "midpoint")
        shard_window = Window.partitionBy("shard").orderBy(
            sort_key, "stream", "midpoint"
        )
        passthrough_columns = self._docs.drop(shard_column, position_column).columns
        return join_docs_to_uses(
            self._docs, self._key, self._draws, self._text_column
        ).select(
            *[F.col("doc")[name].alias(name) for name in passthrough_columns],
            F.col("shard").alias(shard_column),
            (F.row_number().over(shard_window) - 1).alias(position_column),
        )

    def _plan_sources(self, doc_sizes: DataFrame, weights: Weights) -> list[tuple]:
        """Return the name, index, word count and target word count of each source."""
        settings = self._settings
        totals = doc_sizes.groupBy("source").agg(F.sum("size"))
        sizes = dict(totals.limit(settings.max_sources + 1).collect())
        if len(sizes) > settings.max_sources:
            raise ValueError(
                f"There are over max_sources = {settings.max_sources} sources"
            )
        names = sorted(sizes, key=lambda name: (name is None, name))
        if isinstance(weights, Mapping):
            weights = [weights.get(name, 0) for name in names]
        word_counts = [sizes[name] for name in names]
        source_weights = list(islice(cycle(weights), len(names)))
        targets = compute_capped_targets(
            word_counts, source_weights, settings.volume, settings.max_epochs
        )
        return list(zip(names, range(len(names)), word_counts, targets, strict=True))

    def _draw(self, targets: Sequence[float]) -> DataFrame:
        """Return one row per document use, sharded by the block that contains its midpoint."""
        settings = self._settings
        block_words = max(settings.block_words, math.ceil(sum(targets) / _MAX_BLOCKS))
        quotas = np.array(
            [math.ceil(target / block_words) for target in targets], np.int64
        )
        shards = math.ceil(quotas.sum() / settings.shard_blocks)
        block_assignments = self._docs.sparkSession.range(shards).mapInArrow(
            partial(_assign_blocks_to_shards, quotas, shards, settings.seed),
            "shard int, stream int, block bigint",
        )
        # Force a sort-merge join: the optimizer would otherwise estimate the size from the shard
        # range and broadcast all the blocks.
        block_assignments = block_assignments.hint("merge")

        return (
            _truncate_to_targets(stage(self._streams()))
            .withColumn("midpoint", F.col("start") + F.col("size") / 2)
            .withColumn("block", F.floor(F.col("midpoint") / block_words))
            .join(block_assignments, ["stream", "block"])
            .select("serial", "row", "size", "stream", "midpoint", "shard")
        )

    def _streams(self) -> DataFrame:
        """Compute each document's ``start`` offset in every full or partial epoch of its source.

        The prefix sum is computed over random slices of each source. The slice count grows as the
        square root of the source size, keeping both the slices and the list of their totals small.
        """
        sort_key = F.xxhash64(F.lit(self._settings.seed), "row")
        num_slices = F.floor(F.sqrt(F.col("source_size") / _WORDS_IN_ONE_SLICE)) + 1
        sliced_docs = self._documents.filter(F.col("size") > 0).withColumns(
            {"order": sort_key, "slice": F.pmod(sort_key, num_slices)}
        )

        def sum_preceding_words(window: WindowSpec) -> Column:
            return F.sum("size").over(window) - F.col("size")

        stream_window = Window.partitionBy("stream").orderBy("slice")
        slice_window = Window.partitionBy("stream", "slice").orderBy("order", "serial")
        totals = sliced_docs.groupBy("stream", "slice").agg(F.sum("size").alias("size"))
        offsets = totals.select(
            "stream", "slice", sum_preceding_words(stream_window).alias("offset")
        )
        epochs = F.sequence(F.lit(0), F.floor(F.col("target") / F.col("source_size")))
        start = F.col("epoch") * F.col("source_size") + F.col("offset")
        return (
            sliced_docs.join(offsets, ["stream", "slice"])
            .withColumn("offset", F.col("offset") + sum_preceding_words(slice_window))
            .withColumn("epoch", F.explode(epochs))
            .select("serial", "row", "size", "stream", "target", start.alias("start"))
        )


def _truncate_to_targets(streams: DataFrame) -> DataFrame:
    """Keep the rows that end within their source's target, plus the best fit for the remainder."""
    is_within_target = F.col("start") + F.col("size") <= F.col("target")
    overflow = streams.filter(~is_within_target)
    # Safe to broadcast: one row per source.
    filled_sizes = F.broadcast(
        overflow.groupBy("stream").agg(F.min("start").alias("filled"))
    )
    gap = F.col("target") - F.col("filled")
    repositioned_row = F.struct(*streams.columns).withField("start", F.col("filled"))
    best_fits = (
        overflow.join(filled_sizes, "stream")
        .filter(F.col("size") < 2 * gap)
        .groupBy("stream")
        .agg(
            F.min_by(
                repositioned_row, F.struct(F.abs(F.col("size") - gap), "start")
            ).alias("use")
        )
    )
    return streams.filter(is_within_target).unionByName(best_fits.select("use.*"))


def _count_words(texts: pa.Array) -> pa.Array:
    offsets, data = to_offsets_and_bytes(texts)
    is_space = (data == 0x20) | (data - 0x09 <= 0x0D - 0x09)
    after_space = np.append(True, is_space)
    after_space[offsets] = True
    word_starts = np.flatnonzero(after_space[:-1] & ~is_space)
    return pa.array(np.diff(np.searchsorted(word_starts, offsets)))


def _assign_blocks_to_shards(
    quotas: np.ndarray, shards: int, seed: int, batches: Iterable[pa.RecordBatch]
) -> Batches:
    keys = splitmix64(np.full(len(quotas), seed, np.uint64), np.arange(len(quotas)))
    for batch in batches:
        for shard in batch["id"].to_pylist():
            offsets, block_counts = compute_shard_allocation(
                quotas, shards, shard, seed
            )
            stream_ids, local_indices = expand(block_counts)
            yield pa.record_batch(
                {
                    "shard": np.full(len(stream_ids), shard, np.int32),
                    "stream": stream_ids.astype(np.int32),
                    "block": permute(
                        offsets[stream_ids] + local_indices,
                        quotas[stream_ids],
                        keys[stream_ids],
                    ),
                }
            )
