"""Queries that run each streaming job until all available input is processed.

When rerun with the same ``output_dir``, a query resumes and processes only new files. To run a
stream continuously, call the job's ``start`` with a trigger interval.
"""

from pyspark.sql import DataFrame, SparkSession

from quartercast.columns import EPS_FEED
from quartercast.plans.inputs import resolve_output_dir, read_panel, read_saved_model
from quartercast.sources.tables import stream_feeds, stream_table
from quartercast.streaming.deliveries import CsvLineIngest
from quartercast.streaming.feeds import (
    EpsUpsertJob,
    PanelUpdateJob,
    StatementJoinJob,
    WeeklySurprisesJob,
)
from quartercast.streaming.predictions import ErrorMonitor, ScenarioForecastJob


def stream_csv_ingest(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Ingest each CSV line exactly once into a typed table or quarantine; return line statuses."""
    job = CsvLineIngest(spark, resolve_output_dir(spark, output_dir))
    job.catch_up(stream_table(spark, data_dir, "csv_lines"))
    return job.tables.line_statuses()


def stream_eps_upsert(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert EPS estimates, reports and restatements, keeping the latest version per period."""
    job = EpsUpsertJob(spark, resolve_output_dir(spark, output_dir))
    job.catch_up(stream_table(spark, data_dir, EPS_FEED))
    return job.current.read()


def stream_statement_join(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Join the stream of EPS reports to the stream of quarterly statements."""
    job = StatementJoinJob(spark, resolve_output_dir(spark, output_dir))
    job.catch_up(stream_feeds(spark, data_dir))
    return job.pairs.read()


def stream_filled_panel(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Update the forward-filled panel incrementally from both feeds, avoiding a daily rebuild."""
    job = PanelUpdateJob(spark, resolve_output_dir(spark, output_dir))
    job.catch_up(stream_feeds(spark, data_dir))
    return job.panel.read()


def stream_weekly_surprises(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Count filings, reports, earnings beats and misses per filing week."""
    job = WeeklySurprisesJob(spark, resolve_output_dir(spark, output_dir))
    job.catch_up(stream_table(spark, data_dir, EPS_FEED))
    return job.weekly.read()


def stream_scenario_forecast(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Score each incoming what-if scenario once, using the panel and the saved model."""
    panel = read_panel(spark, data_dir)
    model = read_saved_model(spark, data_dir, output_dir)
    job = ScenarioForecastJob(
        spark, resolve_output_dir(spark, output_dir), panel, model
    )
    job.catch_up(stream_table(spark, data_dir, "scenarios"))
    return job.forecasts.read()


def stream_error_monitor(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Track prediction error per company as newly published report rows supersede earlier ones."""
    job = ErrorMonitor(spark, resolve_output_dir(spark, output_dir))
    job.catch_up(stream_table(spark, data_dir, "published_report"))
    return job.companies.read()
