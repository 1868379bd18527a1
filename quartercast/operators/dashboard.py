"""Datasets for the dashboard pages, computed in batch for all companies and requests.

Both inputs can be skewed by company: the published report grows with every run, so one company may
account for much of it, and some companies are requested far more often than others.
"""

from collections.abc import Sequence
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quartercast.columns import (
    COMPANY,
    DATE,
    DIFFERENCE,
    KEY_COLUMNS,
    LABEL,
    MEASURES,
    METRICS,
    NET_INCOME,
    PREDICTED_EPS,
)
from quartercast.functions.dates import iso_date, quarter_label
from quartercast.functions.literals import create_literal_df
from quartercast.functions.numbers import as_double, is_finite
from quartercast.functions.text import metric_label
from quartercast.operators.forecasts import with_future_dates
from quartercast.operators.joins import lookup_join, salted_join
from quartercast.operators.ordering import SlicedWindow, with_row_number, running_sum
from quartercast.operators.report import current_rows
from quartercast.operators.versions import latest_per_group
from quartercast.sources.scratch import materialize

DEFAULT_METRIC = NET_INCOME
PRESELECTED_COMPANIES = 3
DISPLAYED_COLUMNS = (*KEY_COLUMNS, LABEL, PREDICTED_EPS, DIFFERENCE, *METRICS)


def build_snapshot(published: DataFrame) -> DataFrame:
    """Return the displayed columns of every report row, numbered in company and date order."""
    return with_row_number(published, [*KEY_COLUMNS, "id"]).select(
        "position", *DISPLAYED_COLUMNS
    )


def build_overview(published: DataFrame) -> DataFrame:
    """Extend ``build_snapshot`` with quarter labels, absolute errors and a latest-date flag."""
    companies = company_list(published).withColumnRenamed(
        "position", "company_position"
    )
    return lookup_join(
        build_snapshot(published), materialize(companies), [COMPANY], "inner"
    ).select(
        "position",
        "company_position",
        *KEY_COLUMNS,
        quarter_label(DATE).alias("quarter_label"),
        (F.col(DATE) == F.col("last_report_date")).alias("is_latest"),
        LABEL,
        PREDICTED_EPS,
        DIFFERENCE,
        F.abs(DIFFERENCE).alias("abs_error"),
        *METRICS,
    )


def last_report_dates(published: DataFrame) -> DataFrame:
    """Return the ``last_report_date`` for each company."""
    return published.groupBy(COMPANY).agg(F.max(DATE).alias("last_report_date"))


def company_list(
    published: DataFrame, num_preselected: int = PRESELECTED_COMPANIES
) -> DataFrame:
    """Number the companies in symbol order and flag the first ``num_preselected`` as defaults."""
    return with_row_number(materialize(last_report_dates(published)), [COMPANY]).select(
        "position",
        COMPANY,
        "last_report_date",
        (F.col("position") <= num_preselected).alias("is_default"),
    )


def default_companies(
    published: DataFrame, num_preselected: int = PRESELECTED_COMPANIES
) -> list[str]:
    """Return the symbols that ``company_list`` flags as defaults."""
    defaults = (
        published.select(COMPANY).distinct().orderBy(COMPANY).limit(num_preselected)
    )
    return [symbol for (symbol,) in defaults.collect()]


def filter_by_page_selection(
    published: DataFrame, views: DataFrame, page: str
) -> DataFrame:
    """Filter the report to the companies that users selected on the given page."""
    companies = views.filter(F.col("page") == page).select(COMPANY).distinct()
    return lookup_join(published, companies, [COMPANY], "left_semi")


def build_history_page(published: DataFrame, views: DataFrame) -> DataFrame:
    """Return reported EPS, predicted EPS and absolute error for each selected company."""
    history = published.select(
        "id", *KEY_COLUMNS, LABEL, PREDICTED_EPS, F.abs(DIFFERENCE).alias("abs_error")
    )
    return filter_by_page_selection(history, views, "history").select(history.columns)


def build_metrics_page(published: DataFrame, views: DataFrame) -> DataFrame:
    """Return the key metrics of each selected company, labelled by quarter but not aggregated."""
    selected = filter_by_page_selection(
        published.select("id", *KEY_COLUMNS, *METRICS), views, "metrics"
    )
    return selected.select(
        "id", *KEY_COLUMNS, quarter_label(DATE).alias("quarter_label"), *METRICS
    )


def build_forecast_form(
    published: DataFrame, steps: int = 4, months: int = 3
) -> DataFrame:
    """Generate the periods after each company's last report, with null measures for user input."""
    null_measures = [
        F.lit(None).cast("bigint" if name == NET_INCOME else "double").alias(name)
        for name in MEASURES
    ]
    latest = last_report_dates(published).withColumnRenamed("last_report_date", DATE)
    return with_future_dates(latest, steps, months).select(
        COMPANY, "step", DATE, iso_date(DATE).alias("date_text"), *null_measures
    )


def lookup_requested_dates(published: DataFrame, views: DataFrame) -> DataFrame:
    """Look up the latest published EPS values for each date in each request."""
    requested = views.select(
        "request_id", COMPANY, F.explode("dates").alias(DATE)
    ).distinct()
    matched = salted_join(
        requested, current_rows(published, [LABEL, PREDICTED_EPS]), KEY_COLUMNS, "inner"
    )
    return matched.select("request_id", *KEY_COLUMNS, LABEL, PREDICTED_EPS)


def latest_metrics(published: DataFrame) -> DataFrame:
    """Return the date and metrics (as doubles) of each company's latest row, preserving nulls."""
    latest = latest_per_group(
        published.select(*KEY_COLUMNS, "id", *METRICS), [COMPANY], [DATE, "id"]
    )
    return latest.select(
        *KEY_COLUMNS, *[as_double(name).alias(name) for name in METRICS]
    )


def lookup_comparison_metrics(
    published: DataFrame, comparisons: DataFrame
) -> DataFrame:
    """Look up the latest value of the requested metric for each company in each request.

    Unknown companies default to 0. If a known company's latest value is null, it stays null.
    """
    requested = (
        comparisons.fillna(DEFAULT_METRIC, "metric")
        .filter(F.col("metric").isin(*METRICS))
        .dropDuplicates(["request_id"])
        .select(
            "request_id", "metric", F.posexplode("companies").alias("index", COMPANY)
        )
    )
    metric_value = F.coalesce(
        *[F.when(F.col("metric") == name, F.col(name)) for name in METRICS]
    )
    return salted_join(requested, latest_metrics(published), [COMPANY]).select(
        "request_id",
        (F.col("index") + 1).alias("position"),
        COMPANY,
        metric_label("metric").alias("metric_label"),
        F.when(F.col(DATE).isNull(), 0.0).otherwise(metric_value).alias("value"),
    )


def build_company_pages(
    published: DataFrame, companies: Sequence[str | None], metric: str = DEFAULT_METRIC
) -> DataFrame:
    """Build 'history', 'form' and 'compare' rows for each requested symbol, tagged by ``part``.

    A null or unknown symbol gets only a 'compare' row, with a value of 0.
    """
    if metric not in METRICS:
        raise ValueError(f"The metric must be one of {', '.join(METRICS)}")
    selected = materialize(
        published.filter(F.col(COMPANY).isin(list(companies))).select(
            "id", *DISPLAYED_COLUMNS
        )
    )
    numbered_symbols = enumerate(companies, start=1)
    # Safe to broadcast: this table and the latest metrics have at most len(companies) rows each.
    requested = create_literal_df(
        published.sparkSession, numbered_symbols, f"position int, {COMPANY} string"
    )
    history = SlicedWindow(selected, [COMPANY], [DATE, "id"]).apply(
        selected, step=running_sum(F.lit(1))
    )
    history = history.select(
        COMPANY,
        F.lit("history").alias("part"),
        "step",
        DATE,
        quarter_label(DATE).alias("quarter_label"),
        LABEL,
        PREDICTED_EPS,
        F.abs(DIFFERENCE).alias("abs_error"),
        *METRICS,
    )
    form = build_forecast_form(selected).select(
        COMPANY, F.lit("form").alias("part"), "step", DATE
    )
    comparison = requested.join(
        F.broadcast(latest_metrics(selected)), COMPANY, "left"
    ).select(
        *requested.columns,
        F.lit("compare").alias("part"),
        F.lit(1).alias("step"),
        F.when(F.col(DATE).isNull(), 0.0).otherwise(F.col(metric)).alias("value"),
    )
    parts = [df.join(F.broadcast(requested), COMPANY) for df in (history, form)] + [
        comparison
    ]
    combined = reduce(partial(DataFrame.unionByName, allowMissingColumns=True), parts)
    return combined.select("position", *history.columns, "value")


def rank_companies(published: DataFrame) -> DataFrame:
    """Rank all companies by the latest value of each metric, descending. Ties share a rank.

    Only distinct values are sorted, so a value shared by many companies adds one row to the sort.
    """
    values = materialize(latest_metrics(published)).unpivot(
        list(KEY_COLUMNS), list(METRICS), "metric", "value"
    )
    finite_values = values.filter(is_finite("value"))
    value_counts = finite_values.groupBy("metric", "value").count()
    ranks = (
        SlicedWindow(finite_values, ["metric"], [-F.col("value")])
        .apply(value_counts, reached=running_sum("count"))
        .select(
            "metric", "value", (F.col("reached") - F.col("count") + 1).alias("position")
        )
    )
    # Safe to broadcast: one row per metric, regardless of the number of companies.
    peers_per_metric = finite_values.groupBy("metric").agg(F.count("*").alias("peers"))
    return (
        salted_join(values, ranks, ["metric", "value"])
        .join(F.broadcast(peers_per_metric), "metric", "left")
        .fillna(0, "peers")
        .select("metric", *KEY_COLUMNS, "value", "position", "peers")
    )
