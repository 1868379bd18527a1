"""Feature engineering: lags, growth rates, earnings surprise and date features.

The formulas are defined once, in ``derived_features``. Training applies them strictly and drops
rows where they are undefined; scoring uses fallback values so that every period gets a prediction.
"""

import datetime as dt
from collections.abc import Callable, Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quartercast.columns import (
    COMPANY,
    DATE,
    ESTIMATE,
    FEATURES,
    FILLED_LABEL,
    LABEL,
    LEAK_FREE_FEATURES,
    NET_INCOME,
    PRIOR_FEATURES,
)
from quartercast.functions.dates import epoch_seconds, is_before, iso_date
from quartercast.functions.numbers import (
    all_finite,
    all_not_missing,
    all_of,
    change_or_zero,
    relative_change,
)
from quartercast.operators.panel import company_window

SPLIT = "split"
TRAIN = "train"
TEST = "test"

# Periods on or after this date are used to evaluate models trained on earlier periods.
RECENT_FROM = dt.date(2022, 1, 1)

LAGS = ("lag_eps", "lag_netinc")
RATIOS = ("eps_growth", "inc_growth", "eps_surprise")


def derived_features(
    *,
    date: Column,
    eps: Column,
    estimate: Column,
    net_income: Column,
    lag_eps: Column,
    lag_netinc: Column,
    change: Callable[[Column, Column], Column],
) -> dict[str, Column]:
    """Build expressions for the eight derived features, using ``change`` to compute the ratios."""
    return {
        "lag_eps": lag_eps,
        "lag_netinc": lag_netinc,
        "eps_growth": change(eps, lag_eps),
        "inc_growth": change(net_income, lag_netinc),
        "eps_surprise": change(eps, estimate),
        "date_ts": epoch_seconds(date),
        "year": F.year(date),
        "quarter": F.quarter(date),
    }


def previous_period(name: str) -> Column:
    """Lag a column by one row per company, ignoring date gaps. The first row is null."""
    return F.lag(name).over(company_window())


def previous_or_own(name: str) -> Column:
    """Return ``previous_period``, falling back to the current row's value when it is null."""
    return F.coalesce(previous_period(name), F.col(name))


def with_strict_features(observations: DataFrame) -> DataFrame:
    """Add features to every observation, leaving undefined features null."""
    return _with_features(observations, LABEL, previous_period, relative_change)


def with_lenient_features(panel: DataFrame) -> DataFrame:
    """Add features to every panel row. Missing lags default to the current value, ratios to 0."""
    return _with_features(panel, FILLED_LABEL, previous_or_own, change_or_zero)


def training_rules() -> dict[str, Column]:
    """Return validation rules for ``with_strict_features`` rows, keyed by rejection reason.

    Null ratios pass; only NaN ratios are rejected.
    """
    return {
        "missing_lag": all_not_missing(LAGS),
        "zero_lag": all_of(lambda name: F.col(name) != 0, LAGS),
        "nan_ratio": all_of(lambda name: ~F.isnan(name), RATIOS),
    }


def is_training_row() -> Column:
    """Return whether a row passes all ``training_rules``."""
    return reduce(and_, training_rules().values())


def is_trainable(features: Sequence[str] = FEATURES) -> Column:
    """Return whether a row can be used for training: its label and features are all finite."""
    return all_finite([LABEL, *features])


def is_scorable(features: Sequence[str] = FEATURES) -> Column:
    """Return whether a row can be scored: no feature is null or NaN."""
    return all_not_missing(features)


def training_rows(observations: DataFrame) -> DataFrame:
    """Add strict features and keep the observations that pass ``training_rules``."""
    return with_strict_features(observations).filter(is_training_row())


def trainable_rows(observations: DataFrame) -> DataFrame:
    """Return the training rows whose label and features are all finite."""
    return training_rows(observations).filter(is_trainable())


def scorable_rows(panel: DataFrame) -> DataFrame:
    """Add lenient features and keep the panel rows that can be scored."""
    return with_lenient_features(panel).filter(is_scorable())


def with_holdout(
    df: DataFrame, train_fraction: float = 0.8, seed: int = 42
) -> DataFrame:
    """Add a train/test ``split`` column based on a hash of the seed, company and date.

    Unlike ``randomSplit``, this is independent of partitioning and row order, so assignments are
    deterministic across task retries and reruns.
    """
    digest = F.md5(F.concat_ws("|", F.lit(str(seed)), COMPANY, iso_date(DATE)))
    hash_fraction = F.conv(F.substring(digest, 1, 8), 16, 10).cast("bigint") / 2.0**32
    return _with_split(df, hash_fraction < train_fraction)


def with_date_split(df: DataFrame, test_from: dt.date) -> DataFrame:
    """Add a ``split`` column: train for periods before ``test_from``, test otherwise."""
    return _with_split(df, is_before(DATE, test_from))


def in_split(df: DataFrame, split: str) -> DataFrame:
    """Filter to the rows in the given split."""
    return df.filter(F.col(SPLIT) == split)


def leak_free_rows(panel: DataFrame, test_from: dt.date = RECENT_FROM) -> DataFrame:
    """Return labelled rows without target leakage, split by date.

    EPS growth and surprise are derived from the label, so the previous period's values are used.
    """
    prior_features = {name: previous_period(name) for name in PRIOR_FEATURES}
    labelled = (
        with_lenient_features(panel)
        .withColumns(
            {**prior_features, "_has_past": previous_period(FILLED_LABEL).isNotNull()}
        )
        .withColumnsRenamed(PRIOR_FEATURES)
        .filter(F.col("_has_past") & is_trainable(LEAK_FREE_FEATURES))
        .drop("_has_past", FILLED_LABEL)
    )
    return with_date_split(labelled, test_from)


def _with_split(df: DataFrame, is_train: Column) -> DataFrame:
    return df.withColumn(SPLIT, F.when(is_train, TRAIN).otherwise(TEST))


def _with_features(
    df: DataFrame,
    eps: str,
    lag: Callable[[str], Column],
    change: Callable[[Column, Column], Column],
) -> DataFrame:
    lagged = df.withColumns({"lag_eps": lag(eps), "lag_netinc": lag(NET_INCOME)})
    return lagged.withColumns(
        derived_features(
            date=F.col(DATE),
            eps=F.col(eps),
            estimate=F.col(ESTIMATE),
            net_income=F.col(NET_INCOME),
            lag_eps=F.col("lag_eps"),
            lag_netinc=F.col("lag_netinc"),
            change=change,
        )
    )
