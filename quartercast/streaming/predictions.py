"""Streaming jobs that generate predictions and monitor prediction errors."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quartercast.columns import COMPANY, DIFFERENCE, KEY_COLUMNS
from quartercast.model import Model
from quartercast.operators.accuracy import company_errors
from quartercast.operators.forecasts import forecast_scenarios
from quartercast.operators.panel import latest_filled_values
from quartercast.operators.scenarios import SCENARIO, accepted, check_scenarios
from quartercast.operators.versions import latest_per_group
from quartercast.sources.scratch import materialize
from quartercast.sources.store import BatchId
from quartercast.streaming.job import StreamJob, select_new_rows, find_stored_matches


class ScenarioForecastJob(StreamJob):
    """Forecasts each submitted scenario once, using a panel and model fixed at initialization.

    ``forecasts`` holds the predictions, and ``statuses`` records why a scenario has none.
    """

    def __init__(
        self, spark: SparkSession, path: str, panel: DataFrame, model: Model
    ) -> None:
        super().__init__(spark, path)
        self._last_figures = materialize(latest_filled_values(panel))
        self._model = model
        schema = (
            "scenario_id bigint, company_symbol string, date date, predicted_eps double"
        )
        self.forecasts = self._table("forecasts", schema)
        schema = "scenario_id bigint, status string"
        self.statuses = self._table("statuses", schema, index=[SCENARIO])

    def apply(self, batch_df: DataFrame, batch_id: BatchId) -> None:
        """Validate unseen scenarios, forecast the accepted ones, then record all their statuses."""
        new_df = select_new_rows(self.statuses, batch_df, [SCENARIO])
        checked_df = materialize(check_scenarios(new_df, self._last_figures))
        self.forecasts.add(
            forecast_scenarios(accepted(checked_df), self._model), batch_id
        )
        self.statuses.add(checked_df, batch_id)


class ErrorMonitor(StreamJob):
    """Maintains ``companies``, a table of per-company errors over the latest published rows."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        super().__init__(spark, path)
        schema = """
            company_symbol string, published_rows bigint, last_date date, scored_periods bigint,
            mae double, max_error double"""
        self.companies = self._table("companies", schema, key=[COMPANY])
        schema = "company_symbol string, date date, id bigint, difference double, copies bigint"
        self._periods = self._table("periods", schema, key=[COMPANY], index=[COMPANY])

    def apply(self, batch_df: DataFrame, batch_id: BatchId) -> None:
        """Recompute affected companies from all their periods, since a max cannot be retracted."""
        incoming_df = batch_df.select(
            *KEY_COLUMNS, "id", DIFFERENCE, F.lit(1).alias("copies")
        )
        candidates_df = incoming_df.unionByName(
            find_stored_matches(self._periods, incoming_df, [COMPANY])
        )
        periods_df = materialize(
            latest_per_group(candidates_df, KEY_COLUMNS, ["id"], copies=F.sum("copies"))
        )
        self.companies.add(company_errors(periods_df), batch_id)
        self._periods.add(periods_df, batch_id)
