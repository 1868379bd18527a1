"""Sharding on a consistent-hash ring with bounded loads (Mirrokni, Thorup and Zadimoghaddam, 2018).

Every shard owns several virtual nodes on a ring. A key maps to the next node clockwise, and
overflows to the following node if that shard is full. No shard can exceed its capacity, and adding
a shard moves little more than that shard's share of the rows.

All keys in an arc probe the same nodes, so overflow is resolved from per-arc row counts, and a
row's rank on the ring then determines its shard. Rows are processed only by built-in expressions.
"""

import hashlib
import math
from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from itertools import accumulate, pairwise
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quartercast.functions.literals import create_literal_df
from quartercast.llm.frames import column, stage
from quartercast.operators.ordering import with_row_number

MAX_VIRTUAL_NODES = 1 << 20

_RING_BITS = 62


class VirtualNode(NamedTuple):
    """One of a shard's positions on the hash ring."""

    point: int
    shard: int
    replica: int


class RankRange(NamedTuple):
    """A range of row ranks ``[start, stop)`` assigned to consecutive slots of a shard."""

    start: int
    stop: int
    shard: int
    first_slot: int


@dataclass(frozen=True)
class Ring:
    """A consistent-hash ring of ``shards`` shards with ``replicas`` virtual nodes each.

    A shard holds at most ``1 + slack`` times the mean row count, rounded up. With zero slack, row
    counts differ by at most one; with more slack, fewer keys overflow their own arc.
    """

    shards: int
    replicas: int = 128
    slack: float = 0.0
    seed: int = 0

    def __post_init__(self) -> None:
        if min(self.shards, self.replicas) < 1 or self.slack < 0:
            raise ValueError(
                "A ring needs a shard, a replica and a slack of at least 0"
            )
        if self.shards * self.replicas > MAX_VIRTUAL_NODES:
            raise ValueError(
                f"The ring is broadcast and may have {MAX_VIRTUAL_NODES} nodes at most"
            )

    def nodes(self) -> list[VirtualNode]:
        """Return the virtual nodes in clockwise order. Positions do not depend on shard count."""
        return sorted(
            VirtualNode(self._point(shard, replica), shard, replica)
            for shard in range(self.shards)
            for replica in range(self.replicas)
        )

    def capacities(self, num_rows: int) -> list[int]:
        """Return the maximum row count for each shard."""
        if self.slack:
            return [math.ceil((1 + self.slack) * num_rows / self.shards)] * self.shards
        rows_per_shard, remainder = divmod(num_rows, self.shards)
        return [rows_per_shard + (shard < remainder) for shard in range(self.shards)]

    def settle(self, arc_counts: Sequence[int]) -> list[RankRange]:
        """Assign each arc's rows to shards, moving overflow clockwise one node at a time.

        Arc ``i`` ends at node ``i``, and a final arc runs from the last node to the ring's end.
        Lower-numbered replicas take priority, so the same arcs overflow across runs.
        """
        nodes = self.nodes()
        capacities = self.capacities(sum(arc_counts))
        loads = [0] * self.shards
        end_ranks = list(accumulate(arc_counts))
        unassigned = {arc: count for arc, count in enumerate(arc_counts) if count}
        rank_ranges, hops = [], 0
        while unassigned:
            target_nodes = {arc: nodes[(arc + hops) % len(nodes)] for arc in unassigned}
            for arc, node in sorted(
                target_nodes.items(), key=lambda item: item[1].replica
            ):
                assigned = min(
                    unassigned[arc], capacities[node.shard] - loads[node.shard]
                )
                if assigned:
                    start = end_ranks[arc] - unassigned[arc]
                    rank_ranges.append(
                        RankRange(
                            start, start + assigned, node.shard, loads[node.shard]
                        )
                    )
                    loads[node.shard] += assigned
                    unassigned[arc] -= assigned
            unassigned = {arc: count for arc, count in unassigned.items() if count}
            hops += 1
        return rank_ranges

    def _point(self, shard: int, replica: int) -> int:
        digest = hashlib.blake2b(
            f"{self.seed}/{shard}/{replica}".encode(), digest_size=8
        ).digest()
        return int.from_bytes(digest, "big") >> (64 - _RING_BITS)


def assign_shards(df: DataFrame, ring: Ring, key_column: str = "doc_id") -> DataFrame:
    """Add or replace ``shard`` and ``slot``, a contiguous zero-based row index within the shard.

    Every row gets a unique slot. Null keys are hashed like any other. Duplicate keys and duplicate
    rows are adjacent on the ring and overflow like distinct keys, so the capacity bound holds even
    under heavy key skew. The result does not depend on how ``df`` is partitioned. Empty input
    returns an empty result.
    """
    row_struct = F.struct(*map(column, df.columns))
    point = F.shiftrightunsigned(
        F.xxhash64(F.lit(ring.seed), column(key_column)), 64 - _RING_BITS
    )
    # Materialise so that counting and ranking see the same rows and the same generated ids.
    hashed = stage(
        df.select(
            row_struct.alias("row"),
            point.alias("point"),
            F.xxhash64(row_struct.cast("string")).alias("content"),
            F.monotonically_increasing_id().alias("serial"),
        )
    )
    bounds = [0, *(node.point + 1 for node in ring.nodes()), 1 << _RING_BITS]
    arcs = [(start, stop, arc) for arc, (start, stop) in enumerate(pairwise(bounds))]
    counts = dict(
        _range_join(hashed, "point", arcs, "arc int").groupBy("arc").count().collect()
    )
    rank_ranges = ring.settle([counts.get(arc, 0) for arc in range(len(arcs))])

    ranked = with_row_number(hashed, ["point", "content", "serial"], "rank")
    ranked = ranked.withColumn("rank", F.col("rank") - 1)
    slot = F.col("first_slot") + F.col("rank") - F.col("start")
    input_columns = [
        F.col("row")[name].alias(name) for name in df.drop("shard", "slot").columns
    ]
    sharded = _range_join(ranked, "rank", rank_ranges, "shard int, first_slot bigint")
    return sharded.select(*input_columns, "shard", slot.alias("slot"))


def write_shards(sharded: DataFrame, path: str) -> None:
    """Write a new Parquet table partitioned by ``shard`` and sorted by ``slot``."""
    ordered = sharded.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    ordered.write.partitionBy("shard").parquet(path)


def _range_join(
    df: DataFrame, value_column: str, intervals: Iterable[tuple], schema: str
) -> DataFrame:
    """Join each row to the interval (start, stop, ...) that contains its ``value_column``.

    The intervals, at most a few per virtual node, are assigned to equal-width bins, which turns
    the range join into a broadcast equi-join with about two candidates per row.
    """
    intervals = [interval for interval in intervals if interval[0] < interval[1]]
    width = max((interval[1] for interval in intervals), default=1) // max(
        len(intervals), 1
    )
    shift = width.bit_length() - 1
    bins = F.sequence(
        F.shiftright("start", shift), F.shiftright(F.col("stop") - 1, shift)
    )
    lookup = create_literal_df(
        df.sparkSession, intervals, f"start bigint, stop bigint, {schema}"
    )
    lookup = F.broadcast(lookup.withColumn("cell", F.explode(bins)))
    in_range = (F.col(value_column) >= F.col("start")) & (
        F.col(value_column) < F.col("stop")
    )
    return df.join(
        lookup, (F.shiftright(value_column, shift) == F.col("cell")) & in_range
    )
