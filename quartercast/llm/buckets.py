"""Find near-duplicate candidates: lines that share a bucket with a line of similar length.

Each line hashes to dozens of buckets, most of them singletons. One row per membership would be
several times larger than the text, so members are packed by bucket range for the shuffle, and only
candidates are expanded into rows.
"""

import math
from collections.abc import Callable, Iterable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from quartercast.llm.batches import (
    Batches,
    coalesce_batches,
    split_batches,
    run_offsets,
    run_start_indices,
)
from quartercast.llm.hashing import splitmix64
from quartercast.session import freeze_imports, get_shuffle_partitions

MEMBER_SCHEMA = "bucket bigint, node bigint, size int"
BUCKET_BITS = 48

BucketFunction = Callable[[pa.Array], pa.ListArray]
"""Maps each line to its distinct buckets, as hashes of ``BUCKET_BITS`` bits."""

_MEMBER_DTYPE = np.dtype(
    [("bucket", "<i8"), ("node", "<i8"), ("size", "<i4"), ("crowded", "?")]
)
_CHUNK_BYTES = 256 << 10
_PACKED_BYTES = 8 << 20
_LINES_PER_RANGE = 10_000


def find_candidate_members(
    lines_df: DataFrame,
    num_lines: int,
    bucket_func: BucketFunction,
    threshold: float,
    capacity: int,
) -> DataFrame:
    """Return the ``bucket``, ``node`` and ``size`` of members that may have a match in their bucket.

    ``lines_df`` has ``num_lines`` rows of ``node`` and ``text``. Two lines can only match if the
    ratio of the shorter to the longer character count is at least ``threshold``. A bucket with more
    than ``capacity`` members is flagged as ``crowded`` and is not filtered. Other buckets are
    re-keyed by a hash of their remaining members.

    A member's ``leader`` is the smallest node of similar size seen in the same bucket.
    """
    num_ranges = max(
        get_shuffle_partitions(lines_df.sparkSession),
        math.ceil(num_lines / _LINES_PER_RANGE),
    )

    def pack_partition(batches: Iterable[pa.RecordBatch]) -> Batches:
        exploded = (
            _explode_buckets(chunk, bucket_func)
            for chunk in split_batches(batches, "text", _CHUNK_BYTES)
        )
        for members in coalesce_batches(exploded, _PACKED_BYTES):
            yield _pack_members(members, num_ranges, capacity)

    def select_candidates(packed: pa.Table) -> pa.Table:
        freeze_imports()
        members = _filter_candidate_members(
            _unpack_members(packed), threshold, capacity
        )
        columns = {name: members[name].copy() for name in _MEMBER_DTYPE.names}
        return pa.table(
            {**columns, "leader": _find_representatives(members, threshold)}
        )

    packed_df = lines_df.select("node", "text").mapInArrow(
        pack_partition, "range int, members binary"
    )
    by_range = packed_df.repartitionById(
        get_shuffle_partitions(lines_df.sparkSession), "range"
    ).groupBy("range")
    return by_range.applyInArrow(
        select_candidates, f"{MEMBER_SCHEMA}, crowded boolean, leader bigint"
    )


def hash_groups(nodes: np.ndarray, group_idx: np.ndarray) -> np.ndarray:
    """Return the hash of each node's group, so that identical groups share a bucket key."""
    group_hashes = np.zeros(len(nodes), np.uint64)
    np.add.at(group_hashes, group_idx, splitmix64(nodes.astype(np.uint64)))
    return group_hashes.view(np.int64)[group_idx]


def _explode_buckets(
    lines: pa.RecordBatch, bucket_func: BucketFunction
) -> pa.RecordBatch:
    buckets = bucket_func(lines["text"])
    line_sizes = pa.record_batch(
        {"node": lines["node"], "size": pc.utf8_length(lines["text"])}
    )
    exploded = line_sizes.take(pc.list_parent_indices(buckets))
    return exploded.append_column("bucket", buckets.flatten())


def _pack_members(
    batch: pa.RecordBatch, num_ranges: int, capacity: int
) -> pa.RecordBatch:
    """Pack members into one row per range, transposing bytes to improve shuffle compression."""
    members = np.empty(len(batch), _MEMBER_DTYPE)
    order = np.argsort(batch["bucket"].to_numpy())
    for name in batch.column_names:
        members[name] = batch[name].to_numpy()[order]
    offsets = run_offsets(members["bucket"])
    members["crowded"] = redistribute = np.repeat(
        np.diff(offsets) > capacity, np.diff(offsets)
    )
    # One member stays in an oversized bucket's range to flag it. Spread the rest to avoid skew.
    redistribute[offsets[:-1]] = False
    range_ids = (members["bucket"] >> BUCKET_BITS - 32) * num_ranges >> 32
    range_ids[redistribute] = members["node"][redistribute] % num_ranges
    order = np.argsort(range_ids, kind="stable")
    starts = run_offsets(range_ids[order])[:-1]
    data = members.view(np.uint8).reshape(len(members), -1).take(order, axis=0)
    payloads = [chunk.T.tobytes() for chunk in np.split(data, starts[1:])]
    return pa.record_batch(
        {"range": range_ids[order[starts]].astype(np.int32), "members": payloads}
    )


def _unpack_members(packed: pa.Table) -> np.ndarray:
    chunks = (
        np.frombuffer(payload.as_buffer(), np.uint8) for payload in packed["members"]
    )
    data = np.hstack([chunk.reshape(_MEMBER_DTYPE.itemsize, -1) for chunk in chunks])
    return data.T.ravel().view(_MEMBER_DTYPE)


def _find_representatives(members: np.ndarray, threshold: float) -> np.ndarray:
    """Return the smallest node in each member's size bin. Each bucket must be sorted by size."""
    bucket_offsets = run_offsets(members["bucket"])
    sizes = members["size"]
    size_bins = np.log(sizes / sizes[run_start_indices(bucket_offsets)]) // (
        1e-9 - math.log(threshold)
    )
    offsets = np.union1d(bucket_offsets, run_offsets(size_bins))
    return np.repeat(
        np.minimum.reduceat(members["node"], offsets[:-1]), np.diff(offsets)
    )


def _filter_candidate_members(
    members: np.ndarray, threshold: float, capacity: int
) -> np.ndarray:
    order = np.argsort(members["bucket"].copy())
    counts = np.diff(run_offsets(members["bucket"][order]))
    members = members.take(
        order[np.repeat(counts > 1, counts) | members["crowded"][order]]
    )
    members = members.take(np.lexsort((members["size"], members["bucket"])))
    offsets = run_offsets(members["bucket"])
    sizes = members["size"]
    is_oversized = np.logical_or.reduceat(members["crowded"], offsets[:-1]) | (
        np.diff(offsets) > capacity
    )
    members["crowded"] = np.repeat(is_oversized, np.diff(offsets))
    near_prev_size = np.zeros(len(members) + 1, bool)
    near_prev_size[1:-1] = sizes[:-1] / sizes[1:] >= threshold
    near_prev_size[offsets] = False
    group_hashes = hash_groups(members["node"], np.cumsum(~near_prev_size[:-1]) - 1)
    members["bucket"] = np.where(members["crowded"], members["bucket"], group_hashes)
    return members[members["crowded"] | near_prev_size[:-1] | near_prev_size[1:]]
