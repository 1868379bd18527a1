"""Refresh jobs that rebuild the panel, model and report, plus downstream forecasting."""

from pyspark.sql import DataFrame

from quartercast.columns import COMPANY, EPS_FEED, INCOME_FEED
from quartercast.jobs.ingest import CsvTables
from quartercast.jobs.outputs import Outputs
from quartercast.model.boosting import ModelSettings
from quartercast.model.training import EpsModel
from quartercast.operators.features import TRAIN, in_split, trainable_rows, with_holdout
from quartercast.operators.forecasts import forecast_scenarios
from quartercast.operators.joins import prefilter_by_keys
from quartercast.operators.panel import fill_panel, latest_filled_values, observations
from quartercast.operators.report import build_report
from quartercast.operators.scenarios import accepted, check_scenarios
from quartercast.sources.lease import Lease
from quartercast.sources.scratch import materialize
from quartercast.sources.tables import read_validated_feeds


def train_on_observations(
    observed_df: DataFrame, settings: ModelSettings = ModelSettings()
) -> EpsModel:
    """Apply a holdout split to the trainable rows and fit the model on the training set."""
    split_df = with_holdout(trainable_rows(observed_df), seed=settings.seed)
    return EpsModel.fit(materialize(in_split(split_df, TRAIN)), settings)


def refresh_from_tables(
    data_dir: str, outputs: Outputs, settings: ModelSettings = ModelSettings()
) -> None:
    """Validate both feed tables, then retrain, rescore and overwrite the report.

    The job is safe to interrupt and rerun because each output is replaced atomically.
    """
    eps, statements = read_validated_feeds(outputs.spark, data_dir)
    with outputs.lease() as lease:
        _refresh(observations(eps, statements), outputs, lease, settings, append=False)


def refresh_from_lines(
    lines: DataFrame, outputs: Outputs, settings: ModelSettings = ModelSettings()
) -> DataFrame:
    """Load the lines of both CSV feeds, then retrain, rescore and append to the report.

    Lines are deduplicated by company and date, keeping the last one received. Returns this run's
    full report, including any quarantined rows.
    """
    with outputs.lease() as lease:
        tables = CsvTables(outputs.spark, outputs.path)
        tables.load(lines)
        eps, statements = (
            tables.typed[feed].read() for feed in (EPS_FEED, INCOME_FEED)
        )
        observed_df = observations(eps, statements, version=["line_id"])
        return _refresh(observed_df, outputs, lease, settings, append=True)


def forecast_from_last_refresh(scenarios: DataFrame, outputs: Outputs) -> DataFrame:
    """Forecast scenarios using the panel and model stored by the last successful refresh."""
    panel, model = outputs.last_complete()
    (panel,) = prefilter_by_keys(scenarios.select(COMPANY).distinct(), panel)
    validated_df = check_scenarios(scenarios, latest_filled_values(panel))
    return forecast_scenarios(accepted(validated_df), model)


def _refresh(
    observed_df: DataFrame,
    outputs: Outputs,
    lease: Lease,
    settings: ModelSettings,
    append: bool,
) -> DataFrame:
    observed_df = materialize(observed_df)
    model = train_on_observations(observed_df, settings)
    # Renew the lease before each write so a stalled run aborts if another run has acquired it.
    lease.renew()
    panel_version = outputs.panel.overwrite(fill_panel(observed_df))
    lease.renew()
    model_version = outputs.models.overwrite(model)
    report = materialize(build_report(outputs.panel.read(panel_version), model))
    lease.renew()
    outputs.publish_report(report, append)
    lease.renew()
    outputs.mark_complete(panel_version, model_version)
    return report
