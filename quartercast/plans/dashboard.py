"""Queries on the published report: dashboard pages and prediction accuracy."""

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from quartercast.columns import COMPANY, KEY_COLUMNS, PREDICTED_EPS
from quartercast.functions.literals import create_literal_df
from quartercast.operators import accuracy, dashboard
from quartercast.plans.inputs import read_published
from quartercast.sources.tables import Companies, read_table

_DISPLAYED = ("id", *dashboard.DISPLAYED_COLUMNS)


def dashboard_snapshot(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    companies: Companies = None,
) -> DataFrame:
    """Load the report's displayed columns, with row numbers ordered by company and date."""
    return dashboard.build_snapshot(
        read_published(spark, data_dir, output_dir, companies, _DISPLAYED)
    )


def dashboard_overview(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    companies: Companies = None,
) -> DataFrame:
    """Return the snapshot with quarter labels and errors, flagging each company's latest date."""
    return dashboard.build_overview(
        read_published(spark, data_dir, output_dir, companies, _DISPLAYED)
    )


def list_companies(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """List the companies in order, with their latest report date and a default-selection flag."""
    return dashboard.company_list(read_published(spark, data_dir, output_dir))


def company_pages(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    companies: Companies = None,
    metric: str = dashboard.DEFAULT_METRIC,
) -> DataFrame:
    """Build the history, forecast form and comparison pages for the given or default companies."""
    published = read_published(spark, data_dir, output_dir)
    selected_companies = (
        dashboard.default_companies(published) if companies is None else companies
    )
    return dashboard.build_company_pages(published, selected_companies, metric)


def actual_vs_predicted(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    companies: Companies = None,
) -> DataFrame:
    """Return reported EPS, predicted EPS and error for companies selected on the history page."""
    view_requests = _resolve_selections(spark, data_dir, "history", companies)
    return dashboard.build_history_page(
        read_published(spark, data_dir, output_dir, companies), view_requests
    )


def quarterly_metrics(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    companies: Companies = None,
) -> DataFrame:
    """Return the key metrics by quarter for companies selected on the metrics page."""
    view_requests = _resolve_selections(spark, data_dir, "metrics", companies)
    return dashboard.build_metrics_page(
        read_published(spark, data_dir, output_dir, companies), view_requests
    )


def forecast_horizon(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    companies: Companies = None,
) -> DataFrame:
    """Generate four blank future quarters per company for users to fill in."""
    return dashboard.build_forecast_form(
        read_published(spark, data_dir, output_dir, companies)
    )


def requested_dates_lookup(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    companies: Companies = None,
) -> DataFrame:
    """Look up reported and predicted EPS for the company and dates in each request."""
    published = read_published(spark, data_dir, output_dir, companies)
    view_requests = read_table(spark, data_dir, "view_requests", companies)
    return dashboard.lookup_requested_dates(published, view_requests)


def latest_row(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    companies: Companies = None,
) -> DataFrame:
    """Return each company's latest report date and the metrics published for it, even if null."""
    return dashboard.latest_metrics(
        read_published(spark, data_dir, output_dir, companies)
    )


def compare_companies(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Look up the latest metric value for the companies in each comparison request."""
    compare_requests = read_table(spark, data_dir, "compare_requests")
    return dashboard.lookup_comparison_metrics(
        read_published(spark, data_dir, output_dir), compare_requests
    )


def peer_ranking(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Rank all companies by the latest value of each metric."""
    return dashboard.rank_companies(read_published(spark, data_dir, output_dir))


def error_summary(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Summarise the published prediction errors per company, per calendar quarter and overall."""
    return accuracy.summarise_errors(read_published(spark, data_dir, output_dir))


def worst_misses(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """List the ten largest published prediction errors in each calendar quarter."""
    return accuracy.largest_errors(read_published(spark, data_dir, output_dir))


def error_quantiles(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Estimate the median and tail percentiles of the published errors, per year and overall."""
    return accuracy.error_percentiles(read_published(spark, data_dir, output_dir))


def prediction_drift(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Measure how the prediction for each company and period changed between runs."""
    published = read_published(
        spark, data_dir, output_dir, steady=["id", *KEY_COLUMNS, PREDICTED_EPS]
    )
    return accuracy.drift_between_runs(published)


def prediction_intervals(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    recent_from: dt.date = dt.date(2023, 1, 1),
) -> DataFrame:
    """Add a 90% interval based on historical errors, and a coverage flag, to recent predictions."""
    return accuracy.with_prediction_intervals(
        read_published(spark, data_dir, output_dir), recent_from
    )


def _resolve_selections(
    spark: SparkSession, data_dir: str, page: str, companies: Companies
) -> DataFrame:
    """Build view requests for ``companies``, or read the stored user requests if it is None."""
    if companies is None:
        return read_table(spark, data_dir, "view_requests")
    request_rows = [(page, symbol) for symbol in companies]
    return create_literal_df(spark, request_rows, f"page string, {COMPANY} string")
