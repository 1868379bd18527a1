"""Model evaluation: holdout metrics, backtesting, hyperparameter tuning and promotion.

Every function expects finite labels and features, and materializes its input once before fitting.
If there is no training data, predictions are null and comparisons are empty.
"""

import datetime as dt
from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quartercast.columns import COMPANY, ESTIMATE, LABEL, LEAK_FREE_FEATURES, PREDICTION
from quartercast.functions.literals import create_literal_df
from quartercast.functions.numbers import mean_absolute, root_mean_square
from quartercast.model.boosting import ModelSettings
from quartercast.model.ensemble import COMPANY_INPUT
from quartercast.model.registry import ModelRegistry
from quartercast.model.training import EpsModel, NoTrainingRowsError
from quartercast.operators.features import SPLIT, TEST, TRAIN, in_split, with_date_split
from quartercast.operators.ordering import with_row_number
from quartercast.session import run_concurrently
from quartercast.sources.scratch import materialize

LEAK_FREE_SETTINGS = ModelSettings(features=LEAK_FREE_FEATURES)

_BACKTEST_SCHEMA = """
    test_year int, train_rows bigint, test_rows bigint,
    model_mae double, analyst_mae double, naive_mae double, mean_mae double"""
_GRID_SEARCH_SCHEMA = """
    max_depth int, trees int, train_rows bigint, test_rows bigint,
    train_rmse double, test_rmse double, mean_rmse double, is_best boolean"""
_PROMOTION_SCHEMA = """
    train_rows bigint, test_rows bigint,
    candidate_mae double, saved_mae double, mean_mae double, promoted boolean"""


def fit_if_not_empty(
    train_df: DataFrame, settings: ModelSettings = ModelSettings()
) -> EpsModel | None:
    """Fit a model on materialized training data, or return None if it is empty."""
    try:
        return EpsModel.fit(train_df, settings)
    except NoTrainingRowsError:
        return None


def fit_and_predict(
    split_df: DataFrame,
    settings: ModelSettings = ModelSettings(),
    registry: ModelRegistry | None = None,
) -> DataFrame:
    """Fit on the 'train' split; add ``prediction`` and the baseline ``train_mean`` to all rows.

    If a registry is given, the fitted model replaces its active model.
    """
    df = materialize(split_df)
    model = fit_if_not_empty(in_split(df, TRAIN), settings)
    if model is None:
        null_double = F.lit(None).cast("double")
        return df.withColumns({PREDICTION: null_double, "train_mean": null_double})
    if registry:
        registry.overwrite(model)
    return model.predict(df).withColumn("train_mean", F.lit(model.train_mean))


def compute_holdout_metrics(predictions_df: DataFrame) -> DataFrame:
    """Compute RMSE, MAE and R-squared on the 'test' split, per company and overall ('*')."""
    actual = F.when(F.col(SPLIT) == TEST, F.col(LABEL))
    error = F.col(PREDICTION) - actual
    r2 = 1 - F.try_divide(F.avg(error * error), F.var_pop(actual))
    metrics = [
        F.count("*").alias("trainable_rows"),
        F.count(actual).alias("test_rows"),
        root_mean_square(error).alias("rmse"),
        mean_absolute(error).alias("mae"),
        F.when(F.min(actual) < F.max(actual), r2).alias("r2"),
    ]
    # Unlike a rollup, a separate global aggregate returns a row even for empty input.
    df = materialize(predictions_df.select(COMPANY, SPLIT, LABEL, PREDICTION))
    company_metrics_df = (
        df.groupBy(COMPANY).agg(*metrics).select(F.lit("company").alias("scope"), "*")
    )
    return company_metrics_df.union(df.agg(F.lit("all"), F.lit("*"), *metrics))


def rank_feature_importances(
    train_df: DataFrame, settings: ModelSettings = ModelSettings()
) -> DataFrame:
    """Fit a model and rank its features by their share of the total split gain."""
    model = fit_if_not_empty(materialize(train_df), settings)
    zero_importances = dict.fromkeys([*settings.features, COMPANY_INPUT], 0.0)
    importances = model.importances if model else zero_importances
    ranked = sorted(importances.items(), key=lambda item: (-item[1], item[0]))
    return create_literal_df(
        train_df.sparkSession,
        [
            (name, importance, position)
            for position, (name, importance) in enumerate(ranked, start=1)
        ],
        "feature string, importance double, position int",
    )


def with_company_split(df: DataFrame, holdout_interval: int = 5) -> DataFrame:
    """Add a ``split`` column, holding out all rows of every n-th company in symbol order."""
    df = materialize(df)
    companies_df = with_row_number(
        materialize(df.select(COMPANY).distinct()), [COMPANY]
    )
    split_col = F.when(F.col("position") % holdout_interval == 0, TEST).otherwise(TRAIN)
    return df.join(companies_df.select(COMPANY, split_col.alias(SPLIT)), COMPANY)


def walk_forward(
    labelled_df: DataFrame,
    years: Sequence[int],
    settings: ModelSettings = LEAK_FREE_SETTINGS,
) -> DataFrame:
    """Run a walk-forward backtest, computing each year's MAE after fitting on all earlier years.

    The analyst estimate, the previous EPS and the training mean are evaluated as baselines.
    """
    df = materialize(labelled_df)

    def evaluate_year(year: int) -> tuple:
        train_df = df.filter(F.col("year") < year)
        test_df = df.filter(F.col("year") == year)
        counts = train_df.count(), test_df.count()
        if not all(counts):
            return year, *counts, None, None, None, None
        model = EpsModel.fit(train_df, settings)
        prediction_cols = [
            F.col(PREDICTION),
            F.col(ESTIMATE),
            F.col("lag_eps"),
            F.lit(model.train_mean),
        ]
        return (
            year,
            *counts,
            *_mean_absolute_errors(model.predict(test_df), prediction_cols),
        )

    spark = df.sparkSession
    return create_literal_df(
        spark, run_concurrently(spark, evaluate_year, years), _BACKTEST_SCHEMA
    )


def grid_search(
    split_df: DataFrame,
    registry: ModelRegistry,
    depths: Sequence[int],
    tree_counts: Sequence[int],
    settings: ModelSettings = LEAK_FREE_SETTINGS,
) -> DataFrame:
    """Search over depths and tree counts, and activate the model with the lowest 'test' RMSE.

    A boosted model with fewer trees is a prefix of a larger one, so one fit per depth covers all
    tree counts. Ties are broken by lower depth, then by fewer trees.
    """
    spark = split_df.sparkSession
    df = materialize(split_df)
    train_df = in_split(df, TRAIN)
    test_df = in_split(df, TEST)
    counts = train_df.count(), test_df.count()
    if not all(counts):
        return create_literal_df(spark, [], _GRID_SEARCH_SCHEMA)

    def evaluate_depth(
        depth: int,
    ) -> tuple[dict[int, EpsModel], list[float], list[float]]:
        models = EpsModel.fit_lengths(
            train_df, tree_counts, replace(settings, max_depth=depth)
        )
        largest_model = models[max(tree_counts)]
        return (
            models,
            _staged_rmse(largest_model, train_df),
            _staged_rmse(largest_model, test_df),
        )

    results_by_depth = dict(
        zip(depths, run_concurrently(spark, evaluate_depth, depths))
    )
    errors = {
        (depth, num_trees): (train_rmse[num_trees - 1], test_rmse[num_trees - 1])
        for depth, (_, train_rmse, test_rmse) in results_by_depth.items()
        for num_trees in tree_counts
    }
    best_depth, best_num_trees = best_params = min(
        errors, key=lambda params: (errors[params][1], params)
    )
    model = results_by_depth[best_depth][0][best_num_trees]
    registry.overwrite(model)
    mean_rmse = test_df.agg(root_mean_square(F.col(LABEL) - model.train_mean)).first()[
        0
    ]
    grid = [
        (*params, *counts, *rmses, mean_rmse, params == best_params)
        for params, rmses in errors.items()
    ]
    return create_literal_df(spark, grid, _GRID_SEARCH_SCHEMA)


def evaluate_and_promote_candidate(
    labelled_df: DataFrame,
    registry: ModelRegistry,
    test_start_date: dt.date,
    settings: ModelSettings = ModelSettings(),
) -> DataFrame:
    """Fit a candidate on earlier periods; promote it if it beats the active model on later ones.

    The candidate is saved either way. Returns one row with the MAEs and the promotion decision.
    """
    spark = labelled_df.sparkSession
    df = materialize(with_date_split(labelled_df, test_start_date))
    train_df = in_split(df, TRAIN)
    test_df = in_split(df, TEST)
    counts = train_df.count(), test_df.count()
    if not all(counts):
        return create_literal_df(spark, [], _PROMOTION_SCHEMA)
    active = registry.load()
    candidate = EpsModel.fit(train_df, settings)
    predictions_df = candidate.predict(
        active.predict(test_df).withColumnRenamed(PREDICTION, "active")
    )
    prediction_cols = [F.col(PREDICTION), F.col("active"), F.lit(candidate.train_mean)]
    candidate_mae, active_mae, mean_mae = _mean_absolute_errors(
        predictions_df, prediction_cols
    )
    candidate_name = registry.save(candidate)
    promoted = candidate_mae < active_mae
    if promoted:
        registry.activate(candidate_name)
    result_row = (*counts, candidate_mae, active_mae, mean_mae, promoted)
    return create_literal_df(spark, [result_row], _PROMOTION_SCHEMA)


def _staged_rmse(model: EpsModel, labelled_df: DataFrame) -> list[float]:
    return [stage.rmse for stage in sorted(model.staged_errors(labelled_df).collect())]


def _mean_absolute_errors(
    df: DataFrame, prediction_cols: Sequence[Column]
) -> tuple[float, ...]:
    return tuple(
        df.agg(
            *[
                mean_absolute(prediction - F.col(LABEL))
                for prediction in prediction_cols
            ]
        ).first()
    )
