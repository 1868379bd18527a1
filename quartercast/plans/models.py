"""Training and evaluation of EPS models."""

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from quartercast.columns import ESTIMATE, KEY_COLUMNS, LABEL, PREDICTION
from quartercast.functions.literals import create_literal_df
from quartercast.jobs.refresh import train_on_observations
from quartercast.jobs.serving import TEST_START_DATE, promote
from quartercast.model import evaluation
from quartercast.operators.features import (
    SPLIT,
    TEST,
    TRAIN,
    in_split,
    leak_free_rows,
    scorable_rows,
    trainable_rows,
    with_holdout,
)
from quartercast.operators.panel import fill_panel
from quartercast.plans.inputs import open_outputs, read_observations, read_panel
from quartercast.sources.scratch import materialize
from quartercast.sources.tables import SCHEMAS


def train_eps_model(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Fit the model on 80% of the trainable rows, save it, and score the train and test sets.

    Two features leak the label, so a good fit here does not demonstrate forecast accuracy.
    """
    outputs = open_outputs(spark, output_dir)
    df = _holdout_rows(spark, data_dir)
    with outputs.lease():
        predictions = evaluation.fit_and_predict(df, registry=outputs.models)
    return predictions.select(*KEY_COLUMNS, LABEL, SPLIT, PREDICTION)


def export_model_nodes(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Fit the model, activate it in the output directory, and return its saved node table."""
    train_df = materialize(in_split(_holdout_rows(spark, data_dir), TRAIN))
    if not (model := evaluation.fit_if_not_empty(train_df)):
        return create_literal_df(spark, [], SCHEMAS["model_nodes"])
    outputs = open_outputs(spark, output_dir)
    with outputs.lease():
        outputs.models.overwrite(model)
        return outputs.models.node_table()


def holdout_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the model and compute error metrics on the holdout set, per company and overall."""
    return evaluation.compute_holdout_metrics(
        evaluation.fit_and_predict(_holdout_rows(spark, data_dir))
    )


def feature_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the model and rank its features by how much they reduce its error."""
    return evaluation.rank_feature_importances(
        in_split(_holdout_rows(spark, data_dir), TRAIN)
    )


def model_save_load(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Fit, save and reload the model, then score the panel with both copies to show they agree."""
    observations_df = materialize(read_observations(spark, data_dir))
    outputs = open_outputs(spark, output_dir)
    fitted_model = train_on_observations(observations_df)
    with outputs.lease():
        loaded_model = outputs.models.load(outputs.models.overwrite(fitted_model))
    models = {"fitted_prediction": fitted_model, "loaded_prediction": loaded_model}
    df = scorable_rows(fill_panel(observations_df))
    for name, model in models.items():
        df = model.predict(df).withColumnRenamed(PREDICTION, name)
    return df.select(*KEY_COLUMNS, LABEL, *models)


def train_leak_free_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit on older periods without label-derived features, and predict the recent ones."""
    df = leak_free_rows(read_panel(spark, data_dir))
    predictions = evaluation.fit_and_predict(df, evaluation.LEAK_FREE_SETTINGS)
    return in_split(predictions, TEST).select(
        *KEY_COLUMNS, LABEL, ESTIMATE, "train_mean", PREDICTION
    )


def walk_forward_backtest(
    spark: SparkSession, data_dir: str, years: Sequence[int] = (2022, 2023, 2024)
) -> DataFrame:
    """Retrain before each test year and compare the model with analyst estimates and baselines."""
    return evaluation.walk_forward(leak_free_rows(read_panel(spark, data_dir)), years)


def tune_eps_model(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    depths: Sequence[int] = (3, 5, 7),
    tree_counts: Sequence[int] = (10, 25, 50),
) -> DataFrame:
    """Grid search tree depth and count; save the model with the lowest error on recent periods."""
    outputs = open_outputs(spark, output_dir)
    df = leak_free_rows(read_panel(spark, data_dir))
    with outputs.lease():
        return evaluation.grid_search(df, outputs.leak_free_models, depths, tree_counts)


def unseen_company_test(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hold out every fifth company to evaluate predictions for newly listed companies."""
    df = evaluation.with_company_split(
        trainable_rows(read_observations(spark, data_dir))
    )
    predictions = evaluation.fit_and_predict(df)
    return in_split(predictions, TEST).select(
        *KEY_COLUMNS, LABEL, "train_mean", PREDICTION
    )


def promote_model(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    test_from: dt.date = TEST_START_DATE,
) -> DataFrame:
    """Train a candidate and promote it only if it outperforms the active model on recent periods.

    Until a candidate has been promoted, the active model is ``model_nodes`` in ``data_dir``.
    """
    return promote(data_dir, open_outputs(spark, output_dir), test_from)


def _holdout_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return with_holdout(trainable_rows(read_observations(spark, data_dir)))
