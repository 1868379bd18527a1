"""Operators on raw feeds, which hold every estimate, report, restatement and redelivery.

The number of versions per company or period is unbounded, so these operators either aggregate
before the shuffle or use a ``SlicedWindow``.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quartercast.columns import (
    COMPANY,
    DATE,
    ESTIMATE,
    FILLED_LABEL,
    KEY_COLUMNS,
    LABEL,
    VERSION_COLUMNS,
)
from quartercast.functions.literals import named
from quartercast.functions.numbers import change_or_zero
from quartercast.operators.ordering import (
    SlicedFunction,
    SlicedWindow,
    sliced_lead,
    last_non_null,
    sliced_lag,
    running_sum,
)


def drop_null_keys(df: DataFrame) -> DataFrame:
    """Drop rows with a null company or date."""
    return df.filter(F.col(COMPANY).isNotNull() & F.col(DATE).isNotNull())


def is_quarterly() -> Column:
    """Return whether a statement covers one quarter."""
    return F.col("period") == "Quarter"


def is_annual() -> Column:
    """Return whether a statement covers a fiscal year. It has the same date as its last quarter."""
    return F.col("period") == "Year"


def latest_per_group(
    df: DataFrame,
    group_cols: Sequence[str],
    order_cols: Sequence[str],
    **aggregates: Column
) -> DataFrame:
    """Return the last row of each group by ``order_cols``, plus any group-level ``aggregates``.

    The whole row is kept: its nulls are not filled from older rows. ``order_cols`` must be
    non-null, and rows that tie on them must be exact duplicates.
    """
    value_cols = [name for name in df.columns if name not in (*group_cols, *aggregates)]
    grouped = df.groupBy(*group_cols)
    agg_exprs = named(aggregates)
    if len(order_cols) == 1:
        # With no structs in the buffer, Spark uses a hash aggregate, twice as fast as sorting.
        latest = grouped.agg(
            *[F.max_by(name, order_cols[0]).alias(name) for name in value_cols],
            *agg_exprs,
        )
    else:
        latest_row = F.max_by(F.struct(*value_cols), F.struct(*order_cols))
        latest = grouped.agg(latest_row.alias("_row"), *agg_exprs).select(
            *group_cols, "_row.*", *aggregates
        )
    return latest.select(*dict.fromkeys([*df.columns, *aggregates]))


def compare_with_previous(eps: DataFrame) -> DataFrame:
    """Return each EPS version's lagged values and the relative change in its estimate."""
    base_estimate = F.coalesce("lag_estimate", ESTIMATE)
    lagged = _apply_over_versions(
        eps, lag_reported=sliced_lag(LABEL), lag_estimate=sliced_lag(ESTIMATE)
    )
    return lagged.select(
        "row_id",
        *KEY_COLUMNS,
        "lag_reported",
        "lag_estimate",
        base_estimate.alias("base_estimate"),
        change_or_zero(ESTIMATE, base_estimate).alias("estimate_change"),
    )


def fill_versions(eps: DataFrame) -> DataFrame:
    """Forward-fill the estimate and reported EPS across each company's versions."""
    fills = {ESTIMATE: last_non_null(ESTIMATE), FILLED_LABEL: last_non_null(LABEL)}
    return _apply_over_versions(eps, **fills).select(
        "row_id", *KEY_COLUMNS, ESTIMATE, LABEL, FILLED_LABEL
    )


def validity_intervals(eps: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history with a numbered row per change in a period's EPS or estimate.

    Each interval runs from ``valid_from`` (inclusive) to ``valid_to`` (exclusive), which is null
    for the current version. Among rows with the same ``filed_at``, the last one loaded is kept.
    """
    versions = drop_null_keys(eps).select(
        *KEY_COLUMNS, *VERSION_COLUMNS, LABEL, ESTIMATE
    )
    filings = versions.groupBy(*KEY_COLUMNS, "filed_at").agg(
        *[F.max_by(name, "row_id").alias(name) for name in (LABEL, ESTIMATE)]
    )
    filing_window = SlicedWindow(versions, KEY_COLUMNS, ["filed_at"])
    tracked_values = F.struct(LABEL, ESTIMATE)
    changes = (
        filing_window.apply(filings, before=sliced_lag(tracked_values))
        .filter(~tracked_values.eqNullSafe(F.col("before")))
        .drop("before")
    )
    intervals = filing_window.apply(
        changes, version=running_sum(F.lit(1)), valid_to=sliced_lead("filed_at")
    )
    return intervals.select(
        *KEY_COLUMNS,
        "version",
        LABEL,
        ESTIMATE,
        F.col("filed_at").alias("valid_from"),
        "valid_to",
    )


def _apply_over_versions(eps: DataFrame, **functions: SlicedFunction) -> DataFrame:
    """Apply window functions over each company's distinct versions, in period then filing order."""
    versions = drop_null_keys(eps).select(
        *KEY_COLUMNS, *VERSION_COLUMNS, LABEL, ESTIMATE
    )
    return SlicedWindow(
        versions, [COMPANY], [DATE, *VERSION_COLUMNS]
    ).apply_to_distinct(versions, **functions)
