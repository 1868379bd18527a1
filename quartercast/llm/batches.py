"""Working through Arrow batches inside a task, in pieces of bounded size."""

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

Batches = Iterator[pa.RecordBatch]


def to_offsets_and_bytes(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bounds, from 0, and the bytes of a string or binary array without nulls."""
    _, offsets, data = values.buffers()
    width = (
        np.int64 if values.type in (pa.large_string(), pa.large_binary()) else np.int32
    )
    bounds = np.frombuffer(offsets, width)[values.offset :][: len(values) + 1].astype(
        np.int64
    )
    return (
        bounds - bounds[0],
        np.frombuffer(data or b"", np.uint8)[bounds[0] : bounds[-1]],
    )


def from_offsets_and_bytes(
    bounds: np.ndarray, data: np.ndarray, kind: pa.DataType
) -> pa.Array:
    """The string or binary array whose values lie between the bounds."""
    buffers = [None, pa.py_buffer(bounds.astype(np.int32)), pa.py_buffer(data)]
    return pa.Array.from_buffers(kind, len(bounds) - 1, buffers)


def counts_to_offsets(counts: np.ndarray) -> np.ndarray:
    """Where consecutive runs of these lengths start, followed by where the last one ends."""
    return np.concatenate([[0], np.cumsum(counts, dtype=np.int64)])


def run_offsets(values: np.ndarray) -> np.ndarray:
    """``bounds_of`` the runs of equal values."""
    starts = np.ones(len(values) + 1, bool)
    starts[1:-1] = values[1:] != values[:-1]
    return np.flatnonzero(starts)


def run_start_indices(bounds: np.ndarray) -> np.ndarray:
    """For every element of the runs with these bounds, the position of its run's first."""
    return np.repeat(bounds[:-1], np.diff(bounds))


def expand(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For every element of consecutive runs of these lengths: its run and its place in it."""
    run = np.repeat(np.arange(len(counts)), counts)
    return run, np.arange(len(run)) - counts_to_offsets(counts)[run]


def chunk_slices(bounds: np.ndarray, limit: int) -> Iterator[slice]:
    """Group consecutive runs up to a total length of ``limit``; a longer run stands alone."""
    start = 0
    while start < len(bounds) - 1:
        stop = max(
            start + 1, int(np.searchsorted(bounds, bounds[start] + limit, "right")) - 1
        )
        yield slice(start, stop)
        start = stop


def split_batches(
    batches: Iterable[pa.RecordBatch], name: str, max_bytes: int
) -> Batches:
    """Cut batches so that each holds about ``max_bytes`` of the named text column at most."""
    for batch in batches:
        for span in chunk_slices(to_offsets_and_bytes(batch[name])[0], max_bytes):
            yield batch[span]


def coalesce_batches(batches: Iterable[pa.RecordBatch], min_bytes: int) -> Batches:
    """Join batches until each but the last holds ``min_bytes``. None of them is empty."""
    waiting, size = [], 0
    for batch in filter(len, batches):
        waiting.append(batch)
        size += batch.nbytes
        if size >= min_bytes:
            yield pa.concat_batches(waiting)
            waiting, size = [], 0
    if waiting:
        yield pa.concat_batches(waiting)


def rebatch_by_key(batches: Iterable[pa.RecordBatch], key: str) -> Batches:
    """Regroup batches that are sorted by an integer key, so that none splits a key's rows."""
    rest = None
    for batch in batches:
        rows = batch if rest is None else pa.concat_batches([rest, batch])
        last = run_offsets(rows[key].to_numpy())[-2]
        if last:
            yield rows[:last]
        rest = rows[last:]
    if rest is not None:
        yield rest


def map_values(
    function: Callable[[pa.Array], pa.Array],
    values: Column,
    return_type: str,
    max_bytes: int | None = None,
) -> Column:
    """Apply an array function to a column, given at most about ``max_bytes`` of text at a time."""

    def apply(arrays: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for array in arrays:
            for span in (
                chunk_slices(to_offsets_and_bytes(array)[0], max_bytes)
                if max_bytes
                else [slice(None)]
            ):
                yield function(array[span])

    # Declared non-deterministic only so that the optimizer never evaluates it twice for a row.
    return F.arrow_udf(apply, return_type).asNondeterministic()(values)
