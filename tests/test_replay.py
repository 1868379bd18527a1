"""Test scenario replay against point-in-time feed snapshots recomputed for each submission."""

import datetime as dt
import math
from collections import defaultdict

import pytest
from pyspark.sql import DataFrameWriter

from quartercast.columns import EPS_FEED, INCOME_FEED
from quartercast.operators.panel import union_feed_versions
from quartercast.operators.replay import values_as_of_submission
from quartercast.operators.versions import drop_null_keys
from quartercast.plans import forecasts
from quartercast.sources.tables import read_feeds, read_table
from tests.comparing import assert_distributed, assert_same_rows, get_physical_plan
from tests.samples import NAN, day, append_table_file, period

MARCH = day("2024-03-31")
JUNE = day("2024-06-30")
SEPTEMBER = day("2024-09-30")


@pytest.fixture(params=["small_dir", "awkward_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


@pytest.fixture
def history_at(spark, data_dir):
    """Return a function that lists a company's (date, EPS, net income) rows as of a timestamp."""
    eps, statements = read_feeds(spark, data_dir)
    feeds = [defaultdict(list), defaultdict(list)]
    for rows_by_company, feed in zip(
        feeds, (eps, statements.filter("period = 'Quarter'"))
    ):
        for row in drop_null_keys(feed).sort("filed_at", "row_id").collect():
            rows_by_company[row.company_symbol].append(row)

    def get_observations(symbol, as_of):
        reports, incomes = (
            {r.date: r for r in feed[symbol] if r.filed_at <= as_of} for feed in feeds
        )
        dates = sorted(reports.keys() & incomes.keys())
        return [
            (date, reports[date].reported_eps, incomes[date].net_income)
            for date in dates
        ]

    return get_observations


def test_each_scenario_uses_filings_as_of_submission(spark, data_dir, history_at):
    scenarios = read_table(spark, data_dir, "scenarios")
    expected = []
    for scenario_id, symbol, submitted_at in (
        scenarios.drop("periods").distinct().collect()
    ):
        if history := history_at(symbol, submitted_at):
            latest_values = [
                next((v for v in values[::-1] if v is not None), None)
                for values in zip(*history)
            ]
            expected.append((scenario_id, *latest_values))
    assert len(expected) > 30
    result = values_as_of_submission(
        scenarios, union_feed_versions(*read_feeds(spark, data_dir))
    )
    assert_same_rows(
        result.select("scenario_id", "date", "reported_eps_filled", "net_income"),
        expected,
    )


def test_outcomes_use_last_finite_eps_of_forecast_month(spark, data_dir, history_at):
    result = forecasts.scenario_outcomes(spark, data_dir)
    rows = result.collect()
    assert_distributed(result)
    assert len(rows) > 30
    for row in rows:
        eps_in_month = [
            eps
            for date, eps, _ in history_at(row.company_symbol, dt.datetime.max)
            if date.replace(day=1) == row.date.replace(day=1)
            if eps is not None and math.isfinite(eps)
        ]
        assert row.actual_eps == (eps_in_month[-1] if eps_in_month else None)
        assert row.known_date < row.date


def test_empty_input_returns_no_outcomes(spark, empty_dir):
    assert forecasts.scenario_outcomes(spark, empty_dir).collect() == []


@pytest.fixture
def revised_dir(spark, tmp_path):
    """Write synthetic hourly filings and scenarios, and a model that always predicts 2."""

    def at_hour(hour):
        return dt.datetime(2024, 11, 1, hour)

    reports = [
        (1, "AAA", MARCH, 1.0, 1),
        (2, "AAA", JUNE, 2.0, 2),
        (2, "AAA", JUNE, 2.0, 2),
        (4, "AAA", JUNE, 4.0, 4),
        (3, "AAA", JUNE, 3.0, 4),
        (5, "AAA", JUNE, None, 6),
        (6, "AAA", SEPTEMBER, 0.5, 9),
        (7, "AAA", None, 7.0, 1),
        (8, None, MARCH, 8.0, 1),
        (9, "LONE", MARCH, 9.0, 1),
        (10, "", MARCH, 10.0, 1),
        (11, "", SEPTEMBER, NAN, 9),
    ]
    statements = [
        (1, "AAA", MARCH, "Quarter", 10, 1),
        (2, "AAA", JUNE, "Quarter", None, 3),
        (3, "AAA", JUNE, "Quarter", 30, 7),
        (3, "AAA", JUNE, "Quarter", 30, 7),
        (4, "AAA", JUNE, "Year", 40, 8),
        (5, "AAA", SEPTEMBER, "Quarter", 50, 9),
        (6, "AAA", None, "Quarter", 60, 1),
        (7, None, MARCH, "Quarter", 70, 1),
        (8, "", MARCH, "Quarter", 80, 1),
        (9, "", SEPTEMBER, "Quarter", 90, 9),
    ]
    scenarios = [(hour, "AAA", hour) for hour in (0, 2, 3, 4, 4, 6, 7, 7, 9)]
    scenarios += [(20, None, 5), (21, "LONE", 5), (22, "", 5)]
    periods = [period(str(SEPTEMBER), 1.0, 1.0, 1.0, 1.0, 1.0)]
    append_table_file(
        tmp_path, EPS_FEED, [(*row, None, at_hour(hour)) for *row, hour in reports]
    )
    incomes = [
        (*row, None, income, None, None, at_hour(hour))
        for *row, income, hour in statements
    ]
    append_table_file(tmp_path, INCOME_FEED, incomes)
    append_table_file(
        tmp_path,
        "scenarios",
        [(*row, periods, at_hour(hour)) for *row, hour in scenarios],
    )
    append_table_file(tmp_path, "model_nodes", [(1, 0, 1, "leaf", 0.0, 2.0, 1.0)])
    return str(tmp_path)


@pytest.fixture
def stored(monkeypatch):
    """Capture the DataFrames written to Parquet during the test."""
    written_dfs = []
    original_write = DataFrameWriter.parquet

    def capture_write(writer, *args, **kwargs):
        written_dfs.append(writer._df)
        original_write(writer, *args, **kwargs)

    monkeypatch.setattr(DataFrameWriter, "parquet", capture_write)
    return written_dfs


@pytest.mark.parametrize("broadcast_limit", ["10MB", "-1"])
def test_outcomes_with_ties_duplicates_and_nulls(
    spark, revised_dir, configure, broadcast_limit
):
    configure("spark.sql.autoBroadcastJoinThreshold", broadcast_limit)
    expected = [
        (2, "AAA", SEPTEMBER, MARCH, 1.0, 10, 2.0, 0.5, 1.5),
        (3, "AAA", SEPTEMBER, JUNE, 2.0, 10, 2.0, 0.5, 1.5),
        (4, "AAA", SEPTEMBER, JUNE, 4.0, 10, 2.0, 0.5, 1.5),
        (6, "AAA", SEPTEMBER, JUNE, 1.0, 10, 2.0, 0.5, 1.5),
        (7, "AAA", SEPTEMBER, JUNE, 1.0, 30, 2.0, 0.5, 1.5),
        (22, "", SEPTEMBER, MARCH, 10.0, 80, 2.0, None, None),
    ]
    assert_same_rows(forecasts.scenario_outcomes(spark, revised_dir), expected)


def test_outcomes_resolve_versions_once(spark, revised_dir, configure, stored):
    configure("spark.sql.maxMetadataStringLength", "1000")
    result = forecasts.scenario_outcomes(spark, revised_dir)
    plans = "".join(get_physical_plan(df) for df in [*stored, result])
    assert plans.count("partial_max(eps") == 1
    assert [plans.count(f"{feed}.parquet") for feed in (EPS_FEED, INCOME_FEED)] == [
        2,
        2,
    ]


def test_only_periods_revised_after_submission_are_replayed(spark, revised_dir, stored):
    forecasts.scenario_outcomes(spark, revised_dir)
    (events,) = [df for df in stored if "kind" in df.columns]
    assert_same_rows(
        events.select("company_symbol", "date").distinct(), [("AAA", JUNE)]
    )
