"""Profile the distributions of model features. Non-finite values are treated as missing."""

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quartercast.columns import DATE, FEATURES, LABEL
from quartercast.functions.dates import is_before
from quartercast.functions.literals import create_literal_df
from quartercast.functions.numbers import as_double, finite_or_null
from quartercast.functions.sketches import quantile_sketch
from quartercast.operators.features import RECENT_FROM
from quartercast.operators.ordering import SlicedWindow, group_sum, running_sum
from quartercast.sources.scratch import materialize

# Exclude date-derived features, which differ between older and recent periods by definition.
DRIFT_FEATURES = tuple(
    name for name in FEATURES if name not in ("date_ts", "year", "quarter")
)


def profile_features(df: DataFrame, features: Sequence[str] = FEATURES) -> DataFrame:
    """Compute each feature's missing count, range, mean, stddev and correlation with actual EPS."""
    value = F.col("value")
    statistics = (
        _unpivot_features(df, features, label=finite_or_null(LABEL))
        .groupBy("feature")
        .agg(
            F.count(value).alias("finite_rows"),
            F.count_if(value.isNull()).alias("other_rows"),
            F.min(value).alias("minimum"),
            F.max(value).alias("maximum"),
            F.avg(value).alias("mean"),
            F.stddev_pop(value).alias("stddev"),
            _correlation(value, F.col("label")).alias("label_correlation"),
        )
    )
    return _include_missing_features(
        statistics, features, ["finite_rows", "other_rows"]
    )


def bin_boundaries(
    df: DataFrame, features: Sequence[str] = FEATURES, num_bins: int = 32
) -> DataFrame:
    """Compute approximate equal-frequency bin boundaries for each feature."""
    quantiles = quantile_sketch("value", [i / num_bins for i in range(1, num_bins)])
    return (
        _unpivot_features(df, features)
        .groupBy("feature")
        .agg(F.count("value").alias("value_count"), quantiles.alias("cuts"))
        .select("*", F.posexplode("cuts").alias("index", "cut_value"))
        .select(
            "feature", (F.col("index") + 1).alias("cut_no"), "value_count", "cut_value"
        )
    )


def distribution_shift(
    df: DataFrame,
    features: Sequence[str] = DRIFT_FEATURES,
    recent_from: dt.date = RECENT_FROM,
) -> DataFrame:
    """Compute each feature's exact Kolmogorov-Smirnov distance between older and recent periods."""
    value_counts = materialize(
        _unpivot_features(df, features, is_old=is_before(DATE, recent_from))
        .dropna(subset="value")
        .groupBy("feature", "value")
        .agg(
            F.count_if("is_old").alias("old"),
            F.count_if(~F.col("is_old")).alias("recent"),
        )
    )
    cumulative_counts = SlicedWindow(value_counts, ["feature"], ["value"]).apply(
        value_counts,
        old_so_far=running_sum("old"),
        old_total=group_sum("old"),
        recent_so_far=running_sum("recent"),
        recent_total=group_sum("recent"),
    )
    cdf_diff = F.try_divide("old_so_far", "old_total") - F.try_divide(
        "recent_so_far", "recent_total"
    )
    distances = cumulative_counts.groupBy("feature").agg(
        F.sum("old").alias("old_rows"),
        F.sum("recent").alias("recent_rows"),
        F.max(F.abs(cdf_diff)).alias("distance"),
    )
    return _include_missing_features(distances, features, ["old_rows", "recent_rows"])


def _unpivot_features(
    df: DataFrame, features: Sequence[str], **id_cols: Column
) -> DataFrame:
    """Unpivot features into ``feature`` and ``value``, replacing non-finite values with null."""
    value_cols = {name: finite_or_null(as_double(name)) for name in features}
    return df.withColumns(id_cols | value_cols).unpivot(
        list(id_cols), list(features), "feature", "value"
    )


def _include_missing_features(
    statistics: DataFrame, features: Sequence[str], count_cols: list[str]
) -> DataFrame:
    names_df = create_literal_df(
        statistics.sparkSession, [(name,) for name in features], "feature string"
    )
    return names_df.join(statistics, "feature", "left").fillna(0, count_cols)


def _correlation(col1: Column, col2: Column) -> Column:
    """Return the Pearson correlation, or null for a constant column (``corr`` divides by zero)."""
    x = F.when(col2.isNotNull(), col1)
    y = F.when(col1.isNotNull(), col2)
    both_vary = (F.min(x) < F.max(x)) & (F.min(y) < F.max(y))
    return F.when(
        both_vary, F.try_divide(F.covar_pop(x, y), F.stddev_pop(x) * F.stddev_pop(y))
    )
