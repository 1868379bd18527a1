"""Value counts for computing exact quantiles without shuffling every value.

Each column is bucketed into narrow ranges, and one pass counts the rows per range. Per-value counts
are only needed in the few ranges that contain a quantile. Range boundaries come from a sample,
which affects the shuffle size but never the resulting quantiles.
"""

from collections.abc import Iterable, Iterator, Mapping
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_RANGES_PER_BIN = 64
_COUNT_SCHEMA = "feature string, value double, count bigint"

ArraysByFeature = Mapping[str, np.ndarray]


def counts_near_quantiles(df: DataFrame, num_rows: int, num_bins: int) -> DataFrame:
    """Return the ``count`` per ``feature`` and ``value``.

    ``df`` must be materialized and contain ``num_rows`` rows of finite doubles. Adjacent values
    between two of the ``num_bins`` quantiles may be merged into one representative value. A feature
    with more than ``num_bins`` distinct values retains more than ``num_bins``; any other feature
    retains all of its values.
    """
    sample = df.sample(
        min(_RANGES_PER_BIN * num_bins / num_rows, 1.0), seed=0
    ).toArrow()
    upper_bounds = {
        name: np.append(np.unique(sample[name].to_numpy()), np.inf)
        for name in df.columns
    }
    range_counts_df = _sum_counts(
        df.mapInArrow(partial(_count_ranges, upper_bounds), _COUNT_SCHEMA)
    )
    range_counts = range_counts_df.toArrow().sort_by("value")
    representatives = {}
    for name, bounds in upper_bounds.items():
        counts = (
            range_counts["count"]
            .filter(pc.equal(range_counts["feature"], name))
            .to_numpy()
        )
        representatives[name] = _range_representatives(bounds, counts, num_bins)
    return _sum_counts(
        df.mapInArrow(
            partial(_count_values, upper_bounds, representatives), _COUNT_SCHEMA
        )
    )


def _range_representatives(
    tops: np.ndarray, counts: np.ndarray, num_bins: int
) -> np.ndarray:
    """Return each range's representative value, or NaN if the range needs per-value counts."""
    needs_exact = np.diff(np.cumsum(counts) * num_bins // counts.sum(), prepend=0) > 0
    # Keep the lowest ranges exact to detect whether there are more distinct values than bins.
    needs_exact[np.flatnonzero(counts)[: num_bins + 1]] = True
    starts = np.flatnonzero(np.append(True, needs_exact[:-1]))
    return np.where(
        needs_exact, np.nan, np.repeat(tops[starts], np.diff(starts, append=len(tops)))
    )


def _sum_counts(counts_df: DataFrame) -> DataFrame:
    return counts_df.groupBy("feature", "value").agg(F.sum("count").alias("count"))


def _count_ranges(
    tops: ArraysByFeature, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    cum_counts = {
        name: np.zeros(len(bounds), np.int64) for name, bounds in tops.items()
    }
    for batch in batches:
        for name, bounds in tops.items():
            cum_counts[name] += np.searchsorted(
                np.sort(batch[name].to_numpy()), bounds, "right"
            )
    for name, bounds in tops.items():
        yield _build_count_batch(name, bounds, np.diff(cum_counts[name], prepend=0))


def _count_values(
    tops: ArraysByFeature, stand_ins: ArraysByFeature, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for name, bounds in tops.items():
            values = np.sort(batch[name].to_numpy())
            counts = np.diff(np.searchsorted(values, bounds, "right"), prepend=0)
            representatives = np.repeat(stand_ins[name], counts)
            merged = np.where(np.isnan(representatives), values, representatives)
            yield _build_count_batch(name, *np.unique(merged, return_counts=True))


def _build_count_batch(
    name: str, values: np.ndarray, counts: np.ndarray
) -> pa.RecordBatch:
    feature = pa.repeat(name, len(values))
    return pa.record_batch({"feature": feature, "value": values, "count": counts})
