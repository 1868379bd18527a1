"""Company time series: observations, reporting calendars, the forward-filled panel and trends."""

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quartercast.columns import COMPANY, EPS_FEED, INCOME_FEED
from quartercast.functions.dates import is_before
from quartercast.jobs.incremental import rebuild_companies, get_affected_companies
from quartercast.operators import panel, trends
from quartercast.plans.inputs import open_outputs, read_observations, read_panel
from quartercast.sources.scratch import materialize
from quartercast.sources.tables import read_feeds, read_table


def current_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each period's latest EPS version to its latest quarterly statement."""
    return read_observations(spark, data_dir)


def company_span(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each company's first and last observed date and the days of the year it reports on."""
    return panel.company_date_ranges(panel.observed_dates(*read_feeds(spark, data_dir)))


def reporting_anchors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the years in which a company reported on each month and day.

    A day seen just once is often a misdated row, and adds an expected report to all other years.
    """
    return panel.anchor_counts(panel.observed_dates(*read_feeds(spark, data_dir)))


def reporting_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every date on which a company was expected to report, and whether it did."""
    return panel.complete_calendar(panel.observed_dates(*read_feeds(spark, data_dir)))


def reporting_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each run of consecutive expected reports that a company missed."""
    return panel.find_reporting_gaps(panel.observed_dates(*read_feeds(spark, data_dir)))


def align_to_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the panel before forward fill: every expected period, with nulls where unobserved."""
    return panel.complete_calendar(read_observations(spark, data_dir))


def filled_panel(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the panel, forward-filled over each company's expected periods, and read it back."""
    outputs = open_outputs(spark, output_dir)
    with outputs.lease():
        return outputs.panel.read(outputs.panel.overwrite(read_panel(spark, data_dir)))


def fill_staleness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the source date and age of each forward-filled value, as filling has no age limit."""
    return panel.compute_staleness(read_observations(spark, data_dir))


def incremental_panel_refresh(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    delivered_from: dt.date = dt.date(2025, 6, 1),
) -> DataFrame:
    """Write the panel from filings before ``delivered_from``, then apply the rest incrementally.

    Only companies with filings on or after that date are recomputed; ``rebuilt`` flags their rows.
    """
    feeds = read_feeds(spark, data_dir)
    before_cutoff = is_before("filed_at", delivered_from)
    initial_observations = panel.observations(
        *[feed.filter(before_cutoff) for feed in feeds]
    )
    affected_companies = materialize(
        get_affected_companies(*[feed.filter(~before_cutoff) for feed in feeds])
    )
    rebuilt_flags = affected_companies.withColumn("rebuilt", F.lit(True))
    outputs = open_outputs(spark, output_dir)
    with outputs.lease():
        outputs.panel.overwrite(panel.fill_panel(initial_observations))
        rebuild_companies(outputs.panel, affected_companies, *feeds)
        return (
            outputs.panel.read()
            .join(rebuilt_flags, COMPANY, "left")
            .fillna(False, "rebuilt")
        )


def earnings_surprise(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each reported EPS with its estimate, including periods with no income statement."""
    return trends.compute_surprises(read_table(spark, data_dir, EPS_FEED))


def surprise_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count how often each company beat, met or missed the estimate, and its streaks of beats."""
    return trends.summarise_estimate_beats(read_observations(spark, data_dir))


def growth_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute growth in EPS, net income and sales since the company's previous observation."""
    return trends.period_growth(read_observations(spark, data_dir))


def year_over_year_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute year-over-year growth in EPS, net income and sales, which removes seasonality."""
    return trends.yearly_growth(read_observations(spark, data_dir))


def trailing_year_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum EPS, net income and sales over the trailing twelve months for each observation."""
    return trends.trailing_year_sums(read_observations(spark, data_dir))


def annual_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that each annual statement's net income is the sum of its four quarters."""
    return trends.reconcile_years(read_table(spark, data_dir, INCOME_FEED))
