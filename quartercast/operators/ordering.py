"""Exact window functions over groups or whole tables that are too large for a single task.

A regular window sends each group to one task. This module first range-partitions the rows into
slices of roughly equal size, spreading a large group across tasks. The window is evaluated per
slice, and values needed from other slices come from a summary of at most two rows per slice.

Slice boundaries are estimated from a sample, as in Spark's own sort. They affect only load
balancing, never the result, and are embedded as a literal so they stay the same across task
retries. Computing them scans the sort columns twice, so the input should be materialized or cheap
to compute.
"""

import json
from collections import Counter
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from itertools import accumulate, pairwise
from typing import Any, NamedTuple

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from quartercast.functions.literals import ColumnOrName, as_column, constant
from quartercast.session import get_shuffle_partitions

_MAX_SLICES = 32_768
_SLICES_PER_TASK = 4
_SAMPLES_PER_SLICE = 30
_SLICE = "_slice"
_MICROSECOND_FORMAT_OPTIONS = {"timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"}


class _SliceBoundary(NamedTuple):
    key: dict[str, Any]
    tag: int


@dataclass(frozen=True)
class SlicedFunction:
    """A window function that can be evaluated per slice.

    ``over`` is applied twice: to ``value`` across the rows of a slice, and to ``summary`` across
    the slices of a group. ``combine`` merges the two results.
    """

    value: Column
    over: Callable[[Column, WindowSpec], Column]
    summary: Callable[[Column, Column], Column]
    combine: Callable[[Column, Column], Column]


def sliced_lag(value: ColumnOrName) -> SlicedFunction:
    """Return the previous row's value, even if it is null."""
    return _offset_function(value, F.lag, F.max_by)


def sliced_lead(value: ColumnOrName) -> SlicedFunction:
    """Return the next row's value, even if it is null."""
    return _offset_function(value, F.lead, F.min_by)


def last_non_null(value: ColumnOrName) -> SlicedFunction:
    """Return the last non-null value up to and including the current row."""
    return SlicedFunction(
        as_column(value),
        over=lambda col, window: F.last(col, ignorenulls=True).over(
            _preceding_rows(window)
        ),
        summary=lambda col, order: F.max_by(col, F.when(col.isNotNull(), order)),
        combine=lambda in_slice, cross_slice: F.coalesce(value, in_slice, cross_slice),
    )


def running_sum(value: ColumnOrName) -> SlicedFunction:
    """Return the cumulative sum of a non-null column, including the current row."""
    current = as_column(value)
    return SlicedFunction(
        current,
        over=lambda col, window: F.sum(col).over(_preceding_rows(window)),
        summary=lambda col, _order: F.sum(col),
        combine=lambda in_slice, cross_slice: current
        + F.zeroifnull(in_slice)
        + F.zeroifnull(cross_slice),
    )


def group_sum(value: ColumnOrName) -> SlicedFunction:
    """Return the sum of a column over the current row's entire group."""
    unbounded_frame = (Window.unboundedPreceding, Window.unboundedFollowing)
    return SlicedFunction(
        as_column(value),
        over=lambda col, window: F.sum(col).over(window.rowsBetween(*unbounded_frame)),
        summary=lambda col, _order: F.sum(col),
        combine=lambda in_slice, cross_slice: F.coalesce(cross_slice, in_slice),
    )


class SlicedWindow:
    """A skew-resistant equivalent of ``Window.partitionBy(*group_cols).orderBy(*order)``.

    ``order`` is ascending and must be unique within a group. Slice boundaries are sampled from
    ``reference_df`` and can be reused for any table with those columns and a similar distribution.
    """

    def __init__(
        self,
        reference_df: DataFrame,
        group_cols: Sequence[str],
        order: Sequence[ColumnOrName],
    ) -> None:
        self._groups = list(group_cols)
        self._order = list(order)
        group_hash = F.xxhash64(*group_cols)
        num_slices = _SLICES_PER_TASK * get_shuffle_partitions(
            reference_df.sparkSession
        )
        bounds = _find_slice_boundaries(
            reference_df, [*group_cols, *order], num_slices, group_hash
        )
        # A group with fewer than two boundaries is smaller than two slices, so it is not split.
        hot_groups = {
            tag
            for tag, count in Counter(bound.tag for bound in bounds).items()
            if count > 1
        }
        self._cuts = [bound for bound in bounds if bound.tag in hot_groups]
        self._is_hot = group_hash.isin(hot_groups)
        self._has_hot_row = any(
            lower.key == upper.key for lower, upper in pairwise(bounds)
        )
        # Group columns go first because Spark sorts fastest on a high-cardinality leading column.
        self._part = [*group_cols, _SLICE]
        self._inside = Window.partitionBy(*self._part).orderBy(*order)

    def apply(self, df: DataFrame, **functions: SlicedFunction) -> DataFrame:
        """Add or replace one column per function.

        The result keeps the ``_slice`` column, so this window can be applied to it again without
        another shuffle.
        """
        if _SLICE not in df.columns:
            df = _with_slice(df, [*self._groups, *self._order], self._cuts)
        windowed_df = df.withColumns(
            {
                f"_inside_{name}": f.over(f.value, self._inside)
                for name, f in functions.items()
            }
        )
        cross_slice_df = F.broadcast(self._carried(df, functions))
        result_cols = {
            name: f.combine(F.col(f"_inside_{name}"), F.col(f"_carried_{name}"))
            for name, f in functions.items()
        }
        return (
            windowed_df.join(
                cross_slice_df, F.struct(*self._part) == F.col("_part"), "left"
            )
            .withColumns(result_cols)
            .select(*dict.fromkeys([*df.columns, *functions]))
        )

    def apply_to_distinct(
        self, df: DataFrame, **functions: SlicedFunction
    ) -> DataFrame:
        """Run ``apply`` on deduplicated rows. Supports only ``sliced_lag`` and ``last_non_null``.

        Duplicates are adjacent in the window and do not affect those functions, so they are dropped
        there without an extra shuffle. Falls back to ``df.distinct()`` if the duplicates of a
        single row would fill a slice.
        """
        if self._has_hot_row:
            return self.apply(df.distinct(), **functions)
        return (
            self.apply(df, **functions, _first=_is_first_occurrence())
            .filter("_first")
            .drop("_first")
        )

    def _carried(
        self, sliced_df: DataFrame, functions: dict[str, SlicedFunction]
    ) -> DataFrame:
        """Compute the cross-slice values for hot groups, returning at most two rows per slice."""
        order = _sort_key(self._order)
        group_window = Window.partitionBy(*self._groups).orderBy(_SLICE)
        return (
            sliced_df.filter(self._is_hot)
            .groupBy(*self._part)
            .agg(
                *[
                    f.summary(f.value, order).alias(name)
                    for name, f in functions.items()
                ]
            )
            .select(
                F.struct(*self._part).alias("_part"),
                *[
                    f.over(F.col(n), group_window).alias(f"_carried_{n}")
                    for n, f in functions.items()
                ],
            )
        )


def with_running_total(
    df: DataFrame, order: Sequence[ColumnOrName], value: ColumnOrName, output_col: str
) -> DataFrame:
    """Sort globally and add the cumulative sum of an integer column, including the current row."""
    bounds = _find_slice_boundaries(
        df, order, get_shuffle_partitions(df.sparkSession), F.lit(0)
    )
    num_slices = len(bounds) + 1
    sliced_df = _with_slice(df, order, bounds)
    # Only one total per slice is collected to the driver, regardless of the row count.
    slice_totals = dict(sliced_df.groupBy(_SLICE).agg(F.sum(value)).collect())
    if not slice_totals:
        return df.limit(0).withColumn(output_col, F.lit(0).cast("bigint"))
    offsets = list(
        accumulate((slice_totals.get(i, 0) for i in range(num_slices)), initial=0)
    )
    window = (
        Window.partitionBy(_SLICE)
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    total = F.get(constant(offsets, "array<bigint>"), F.col(_SLICE)) + F.sum(
        value
    ).over(window)
    return (
        sliced_df.repartitionById(num_slices, _SLICE)
        .withColumn(output_col, total)
        .drop(_SLICE)
    )


def with_row_number(
    df: DataFrame, order: Sequence[ColumnOrName], output_col: str = "position"
) -> DataFrame:
    """Sort globally and add consecutive row numbers starting at 1."""
    return with_running_total(df, order, F.lit(1), output_col)


def _offset_function(
    value: ColumnOrName, offset_fn: Callable, summary_fn: Callable
) -> SlicedFunction:
    # Wrap the value in a struct to distinguish a null value from a missing adjacent row.
    return SlicedFunction(
        F.struct(as_column(value).alias("value")),
        over=lambda col, window: offset_fn(col).over(window),
        summary=summary_fn,
        combine=lambda in_slice, cross_slice: F.coalesce(in_slice, cross_slice)[
            "value"
        ],
    )


def _is_first_occurrence() -> SlicedFunction:
    # Duplicates share a sort key and therefore a slice, so no cross-slice value is needed.
    return SlicedFunction(
        F.lit(1),
        over=lambda _col, window: F.row_number().over(window) == F.rank().over(window),
        summary=lambda col, _order: F.count(col),
        combine=lambda in_slice, _cross_slice: in_slice,
    )


def _preceding_rows(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, -1)


def _sort_key(columns: Sequence[ColumnOrName]) -> Column:
    return F.struct(
        *[as_column(column).alias(f"c{i}") for i, column in enumerate(columns)]
    )


def _find_slice_boundaries(
    df: DataFrame, order: Sequence[ColumnOrName], num_slices: int, tag: Column
) -> list[_SliceBoundary]:
    """Sample the ascending sort keys that split ``df`` into slices, each with its ``tag`` value."""
    num_slices = min(num_slices, _MAX_SLICES)
    sample_size = num_slices * _SAMPLES_PER_SLICE
    sample = (
        df.select(_sort_key(order).alias("key"), tag.alias("tag"))
        .sample(min(1.0, sample_size / max(df.count(), 1)), seed=0)
        .orderBy("key")
        .limit(2 * sample_size)
        .select(F.to_json("key", _MICROSECOND_FORMAT_OPTIONS), "tag")
        .collect()
    )
    boundary_rows = [
        sample[len(sample) * i // num_slices] for i in range(1, num_slices) if sample
    ]
    return [
        _SliceBoundary(json.loads(key), tag_value) for key, tag_value in boundary_rows
    ]


def _with_slice(
    df: DataFrame, order: Sequence[ColumnOrName], bounds: list[_SliceBoundary]
) -> DataFrame:
    """Add each row's slice index: the number of boundaries at or below its sort key.

    The binary search is unrolled into one projection per step so that Spark can use codegen. A fold
    over an array would be interpreted and cost more than the window itself.
    """
    df = df.withColumns({"_key": _sort_key(order), _SLICE: F.lit(0)})
    boundary_keys = constant(
        [bound.key for bound in bounds], ArrayType(df.schema["_key"].dataType)
    )
    slice_index = F.col(_SLICE)
    for power in reversed(range(len(bounds).bit_length())):
        candidate_index = slice_index + 2**power
        reaches_boundary = F.try_element_at(boundary_keys, candidate_index) <= F.col(
            "_key"
        )
        df = df.withColumn(
            _SLICE, F.when(reaches_boundary, candidate_index).otherwise(slice_index)
        )
    return df.drop("_key")
