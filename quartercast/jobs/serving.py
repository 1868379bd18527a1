"""Model promotion, and batch scoring of the report and forecasts with the active model."""

import datetime as dt

from pyspark.sql import DataFrame

from quartercast.jobs.outputs import Outputs
from quartercast.model.evaluation import evaluate_and_promote_candidate
from quartercast.operators.features import trainable_rows
from quartercast.operators.forecasts import forecast_scenarios
from quartercast.operators.panel import fill_panel, latest_filled_values, observations
from quartercast.operators.report import build_report
from quartercast.operators.scenarios import accepted, check_scenarios
from quartercast.sources.scratch import materialize
from quartercast.sources.tables import read_feeds, read_table, get_table_path

TEST_START_DATE = dt.date(2024, 1, 1)


def promote(
    data_dir: str, outputs: Outputs, test_start: dt.date = TEST_START_DATE
) -> DataFrame:
    """Train a candidate and promote it if it outperforms the active model on the test set.

    The test set begins at ``test_start``. Returns one row with the error metrics and the promotion
    decision, or no rows if the training or test set is empty.
    """
    trainable_df = trainable_rows(observations(*read_feeds(outputs.spark, data_dir)))
    with outputs.lease():
        _bootstrap_model_registry(data_dir, outputs)
        return evaluate_and_promote_candidate(trainable_df, outputs.models, test_start)


def serve(data_dir: str, outputs: Outputs) -> tuple[DataFrame, DataFrame]:
    """Score history and scenarios with the active model and overwrite the report and forecasts.

    Returns the report and forecasts stored by this run, including any quarantined report rows.
    """
    spark = outputs.spark
    with outputs.lease():
        _bootstrap_model_registry(data_dir, outputs)
        model = outputs.models.load()
        panel = materialize(fill_panel(observations(*read_feeds(spark, data_dir))))
        report = materialize(build_report(panel, model))
        outputs.publish_report(report, append=False)
        scenarios = read_table(spark, data_dir, "scenarios")
        validated_df = check_scenarios(scenarios, latest_filled_values(panel))
        forecasts = forecast_scenarios(accepted(validated_df), model)
        return report, outputs.forecasts.read(outputs.forecasts.overwrite(forecasts))


def _bootstrap_model_registry(data_dir: str, outputs: Outputs) -> None:
    if not outputs.models.version():
        outputs.models.activate_node_table(get_table_path(data_dir, "model_nodes"))
