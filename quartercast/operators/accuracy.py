"""Accuracy metrics for published predictions.

Reruns publish additional rows for the same period. Except in ``drift_between_runs``, metrics use
only the latest row for each period.
"""

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quartercast.columns import (
    COMPANY,
    DATE,
    DIFFERENCE,
    KEY_COLUMNS,
    LABEL,
    PREDICTED_EPS,
)
from quartercast.functions.dates import is_before, quarter_label
from quartercast.functions.numbers import finite_or_null, is_finite, root_mean_square
from quartercast.functions.sketches import quantile_sketch
from quartercast.operators.ordering import SlicedWindow, sliced_lag, with_running_total
from quartercast.operators.report import current_rows
from quartercast.sources.scratch import materialize

ABS_ERROR = "abs_error"


def summarise_errors(published: DataFrame) -> DataFrame:
    """Compute counts, MAE, RMSE and maximum error per company, per calendar quarter and overall."""
    quarter_col = "quarter_label"
    scope = F.when(F.grouping(COMPANY) == 0, "company").when(
        F.grouping(quarter_col) == 0, "quarter"
    )
    return (
        _errors(published)
        .withColumn(quarter_col, quarter_label(DATE))
        .groupingSets([[COMPANY], [quarter_col], []], COMPANY, quarter_col)
        .agg(
            scope.otherwise("all").alias("scope"),
            F.coalesce(COMPANY, quarter_col, F.lit("*")).alias("label"),
            F.count("*").alias("row_count"),
            F.count_if(F.col(DIFFERENCE) > 0).alias("too_high"),
            F.count_if(F.col(DIFFERENCE) < 0).alias("too_low"),
            F.avg(ABS_ERROR).alias("mae"),
            root_mean_square(ABS_ERROR).alias("rmse"),
            F.max(ABS_ERROR).alias("max_error"),
        )
        .drop(COMPANY, quarter_col)
    )


def largest_errors(published: DataFrame, per_quarter: int = 10) -> DataFrame:
    """Return the largest absolute errors in each calendar quarter.

    Spark keeps only each task's top rows before the shuffle, so no task receives a whole quarter.
    """
    rank_window = Window.partitionBy("quarter_label").orderBy(
        F.desc(ABS_ERROR), *KEY_COLUMNS
    )
    return (
        _errors(published, [LABEL, PREDICTED_EPS])
        .withColumn("quarter_label", quarter_label(DATE))
        .withColumn("position", F.row_number().over(rank_window))
        .filter(F.col("position") <= per_quarter)
        .select(
            "quarter_label", "position", *KEY_COLUMNS, LABEL, PREDICTED_EPS, ABS_ERROR
        )
    )


def error_percentiles(
    published: DataFrame, percentiles: Sequence[int] = (50, 90, 99)
) -> DataFrame:
    """Compute approximate percentiles of absolute error per calendar year and overall ('*')."""
    sketch = quantile_sketch(
        ABS_ERROR, [percentile / 100 for percentile in percentiles]
    )
    return (
        _errors(published)
        .rollup(F.year(DATE).alias("year"))
        .agg(F.count("*").alias("row_count"), sketch.alias("values"))
        .select("*", F.posexplode("values").alias("index", ABS_ERROR))
        .select(
            F.coalesce(F.col("year").cast("string"), F.lit("*")).alias("label"),
            F.lit(list(percentiles))[F.col("index")].alias("percentile"),
            "row_count",
            ABS_ERROR,
        )
    )


def drift_between_runs(published: DataFrame) -> DataFrame:
    """Measure how often and how much predictions changed for periods predicted more than once."""
    predictions = published.filter(is_finite(PREDICTED_EPS)).select(
        *KEY_COLUMNS, "id", PREDICTED_EPS
    )
    abs_change = F.abs(F.col(PREDICTED_EPS) - F.col("before"))
    return (
        SlicedWindow(predictions, KEY_COLUMNS, ["id"])
        .apply(predictions, before=sliced_lag(PREDICTED_EPS))
        .groupBy(*KEY_COLUMNS)
        .agg(
            F.count("*").alias("publications"),
            F.min_by(PREDICTED_EPS, "id").alias("first_prediction"),
            F.max_by(PREDICTED_EPS, "id").alias("last_prediction"),
            F.count_if(abs_change > 0).alias("changes"),
            F.max(abs_change).alias("largest_step"),
        )
        .filter(F.col("publications") > 1)
    )


def with_prediction_intervals(
    published: DataFrame,
    recent_from: dt.date,
    coverage_pct: int = 90,
    min_errors: int = 10,
) -> DataFrame:
    """Return recent predictions with intervals that cover ``coverage_pct`` of historical errors.

    Companies with at least ``min_errors`` historical errors use their own error quantile; the rest
    fall back to the market-wide quantile. Both quantiles are exact.
    """
    current = materialize(current_rows(published, [PREDICTED_EPS, DIFFERENCE]))
    abs_error = F.abs(finite_or_null(DIFFERENCE))
    past_error = F.when(is_before(DATE, recent_from), abs_error)
    market_quantile = _exact_percentile(current, past_error, coverage_pct)

    # A company has at most one current row per calendar day, so its errors fit in a single task.
    rank_window = Window.partitionBy(COMPANY).orderBy(F.asc_nulls_last("_past"))
    company_window = rank_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    meets_coverage = F.col("_rank") * 100 >= F.col("_errors") * coverage_pct
    company_quantile = F.min(F.when(meets_coverage, F.col("_past"))).over(
        company_window
    )
    has_min_errors = F.col("_errors") >= min_errors
    return (
        current.withColumn("_past", past_error)
        .withColumns(
            {
                "_rank": F.row_number().over(rank_window),
                "_errors": F.count("_past").over(company_window),
            }
        )
        .withColumn(
            "half_width",
            F.when(has_min_errors, company_quantile).otherwise(market_quantile),
        )
        .filter(~is_before(DATE, recent_from) & is_finite(PREDICTED_EPS))
        .select(
            *KEY_COLUMNS,
            PREDICTED_EPS,
            F.when(has_min_errors, "company").otherwise("market").alias("basis"),
            "half_width",
            (abs_error <= F.col("half_width")).alias("covered"),
        )
    )


def company_errors(compacted: DataFrame) -> DataFrame:
    """Aggregate publication counts and error metrics per company from the output of ``compact``."""
    abs_error = F.abs(finite_or_null(DIFFERENCE))
    return compacted.groupBy(COMPANY).agg(
        F.sum("copies").alias("published_rows"),
        F.max(DATE).alias("last_date"),
        F.count(abs_error).alias("scored_periods"),
        F.avg(abs_error).alias("mae"),
        F.max(abs_error).alias("max_error"),
    )


def _errors(published: DataFrame, extra_columns: Sequence[str] = ()) -> DataFrame:
    current = current_rows(published, [DIFFERENCE, *extra_columns])
    return current.filter(is_finite(DIFFERENCE)).withColumn(
        ABS_ERROR, F.abs(DIFFERENCE)
    )


def _exact_percentile(df: DataFrame, value: Column, percentile: int) -> Column:
    """Return the exact nearest-rank percentile of the non-null values as a scalar subquery."""
    counts = materialize(df.groupBy(value.alias("value")).count().dropna())
    total = counts.agg(F.sum("count")).scalar()
    cumulative = with_running_total(counts, ["value"], "count", "reached")
    return (
        cumulative.filter(F.col("reached") * 100 >= total * percentile)
        .agg(F.min("value"))
        .scalar()
    )
