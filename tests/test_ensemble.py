"""Tests for tree ensemble scoring and recursive forecasts against a pure-Python reference."""

import math
import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from quartercast.columns import KEY_COLUMNS
from quartercast.model import ensemble
from quartercast.plans import features, forecasts
from quartercast.plans.inputs import read_saved_model
from quartercast.sources.tables import SCHEMAS, read_table
from tests.comparing import assert_distributed, assert_same_rows
from tests.samples import create_df
from tests.trees import round_to_cents, build_reference_predictor


@pytest.fixture(params=["small_dir", "awkward_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


@pytest.fixture
def walk(spark, data_dir):
    return build_reference_predictor(
        read_table(spark, data_dir, "model_nodes").collect()
    )


def test_predictions_match_reference_and_sum_of_contributions(spark, data_dir, walk):
    model = read_saved_model(spark, data_dir)
    features_df = features.scoring_features(spark, data_dir)
    predictions = model.predict(features_df).collect()
    assert len(predictions) > 100
    assert [row.prediction for row in predictions] == [
        walk(row.asDict()) for row in predictions
    ]
    sums_df = (
        model.explain(features_df).groupBy(*KEY_COLUMNS).agg(F.sum("contribution"))
    )
    assert_same_rows(
        sums_df, [(row.company_symbol, row.date, row.prediction) for row in predictions]
    )


def test_recursive_forecast_matches_per_scenario_loop(spark, data_dir, walk):
    periods_by_scenario = defaultdict(list)
    for row in forecasts.scenario_features(spark, data_dir).orderBy("date").collect():
        periods_by_scenario[row.scenario_id].append(row.asDict())
    expected = []
    for scenario_id, periods in periods_by_scenario.items():
        lag_eps = periods[0]["lag_eps"]
        if lag_eps is None or not math.isfinite(lag_eps):
            continue
        for step, row in enumerate(periods, start=1):
            estimate = row["estimated_eps"]
            surprise = (lag_eps - estimate) / estimate if estimate else 0.0
            prediction = walk(
                {**row, "lag_eps": lag_eps, "eps_growth": 0.0, "eps_surprise": surprise}
            )
            expected.append(
                (
                    scenario_id,
                    row["company_symbol"],
                    step,
                    row["date"],
                    lag_eps,
                    round_to_cents(prediction),
                )
            )
            lag_eps = round_to_cents(prediction)
    assert len(expected) > 50
    result_df = forecasts.recursive_forecast(spark, data_dir)
    assert_same_rows(result_df, expected)
    assert_distributed(result_df)


def test_predict_handles_thousands_of_trees(spark, small_dir):
    leaves = {2: ensemble.Node("leaf", 0.0, 1.0), 3: ensemble.Node("leaf", 0.0, 2.0)}
    stump = {1: ensemble.Node("quarter", 2.0, 0.0), **leaves}
    model = ensemble.TreeEnsemble(
        tuple(ensemble.Tree(n, 0.5, stump) for n in range(2050))
    )
    predictions_df = model.predict(features.scoring_features(spark, small_dir))
    actual = set(predictions_df.select("quarter", "prediction").collect())
    assert actual == {(1, 1025.0), (2, 1025.0), (3, 2050.0), (4, 2050.0)}


def test_multi_pass_scoring_of_large_model_matches_reference(spark, small_dir):
    rng = random.Random(1)
    splits = [
        ("quarter", 2.0),
        ("year", 2017.0),
        ("eps_growth", 0.0),
        ("estimated_eps", 0.5),
    ]
    node_rows = [
        (
            tree_id * 256 + slot,
            tree_id,
            slot,
            *(rng.choice(splits) if slot < 128 else ("leaf", 0.0)),
            rng.random(),
            0.1,
        )
        for tree_id in range(1, 201)
        for slot in range(1, 256)
    ]
    assert len(node_rows) > 50_000
    nodes_df = create_df(spark, node_rows, SCHEMAS["model_nodes"])
    reference_predictor = build_reference_predictor(nodes_df.collect())
    features_df = features.scoring_features(spark, small_dir)
    for row in (
        ensemble.TreeEnsemble.from_table(nodes_df).predict(features_df).collect()[::10]
    ):
        assert row.prediction == pytest.approx(
            reference_predictor(row.asDict()), rel=1e-12
        )


def test_rejects_node_with_unknown_feature(spark):
    nodes_df = create_df(
        spark, [(1, 1, 1, "reported_eps", 0.0, 0.0, 1.0)], SCHEMAS["model_nodes"]
    )
    with pytest.raises(ValueError, match="unknown feature 'reported_eps'"):
        ensemble.TreeEnsemble.from_table(nodes_df)
