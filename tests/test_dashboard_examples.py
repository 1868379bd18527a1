"""Tests for dashboard queries against hand-computed results for a synthetic published report."""

import datetime as dt
from math import sqrt

import pytest

from quartercast.plans import dashboard
from tests.comparing import assert_same_rows
from tests.samples import NAN, day, append_table_file

FEBRUARY = day("2023-02-28")
MARCH = day("2023-03-31")
JUNE = day("2023-06-30")
NOW = dt.datetime(2025, 1, 1)
CONTINUING_INCOME_COLUMN = "income_from_continuing_operations"


def make_published_row(
    row_id,
    symbol,
    date,
    reported,
    net_income,
    shares,
    continuing_income,
    predicted,
    error,
):
    return (
        row_id,
        symbol,
        date,
        reported,
        None,
        net_income,
        None,
        shares,
        continuing_income,
        predicted,
        error,
    )


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("dashboard")
    report_rows = [
        (1, "AAA", MARCH, 1, 10, 5.0, 7.0, 1.5, 0.5),
        (2, "AAA", JUNE, 2, 20, 5.0, 7.0, 1.0, -1.0),
        (3, "BBB", MARCH, 1, 30, 6.0, 8.0, 0.75, -0.25),
        (4, "BBB", JUNE, None, None, 6.0, NAN, 3.0, None),
        (5, "aaa", FEBRUARY, 1, 25, 6.0, 1.0, 1.0, 0.0),
        (6, "AAA", JUNE, 2, 25, 5.0, 7.0, 1.0, -1.0),
        (7, "AAA", MARCH, 1, 10, 5.0, 7.0, 1.25, 0.25),
        (8, "CCC", MARCH, 1, 40, 2.0, 9.0, NAN, NAN),
    ]
    append_table_file(
        data_dir, "published_report", [make_published_row(*row) for row in report_rows]
    )
    view_requests = [
        *[(1, "history", "BBB", [JUNE, JUNE, None, day("2023-03-30")], NOW)] * 2,
        (2, "History", "AAA", [MARCH], NOW),
        (3, "metrics", "AAA", None, NOW),
        (4, "history", "ZZZ", [MARCH], NOW),
        (5, "metrics", None, [], NOW),
    ]
    append_table_file(data_dir, "view_requests", view_requests)
    compare_requests = [
        *[(1, ["AAA", "BBB", "ZZZ", None, "AAA"], None, NOW)] * 2,
        (2, ["aaa"], CONTINUING_INCOME_COLUMN, NOW),
        (3, ["AAA"], "sales", NOW),
        (4, [], "net_income", NOW),
    ]
    append_table_file(data_dir, "compare_requests", compare_requests)
    return str(data_dir)


EXPECTED = {
    dashboard.list_companies: [
        (1, "AAA", JUNE, True),
        (2, "BBB", JUNE, True),
        (3, "CCC", MARCH, True),
        (4, "aaa", FEBRUARY, False),
    ],
    dashboard.actual_vs_predicted: [
        (3, "BBB", MARCH, 1, 0.75, 0.25),
        (4, "BBB", JUNE, None, 3.0, None),
    ],
    dashboard.quarterly_metrics: [
        (1, "AAA", MARCH, "2023Q1", 10, 5.0, 7.0),
        (2, "AAA", JUNE, "2023Q2", 20, 5.0, 7.0),
        (6, "AAA", JUNE, "2023Q2", 25, 5.0, 7.0),
        (7, "AAA", MARCH, "2023Q1", 10, 5.0, 7.0),
    ],
    dashboard.requested_dates_lookup: [
        (1, "BBB", JUNE, None, 3.0),
        (2, "AAA", MARCH, 1, 1.25),
    ],
    dashboard.latest_row: [
        ("AAA", JUNE, 25.0, 5.0, 7.0),
        ("BBB", JUNE, None, 6.0, NAN),
        ("CCC", MARCH, 40.0, 2.0, 9.0),
        ("aaa", FEBRUARY, 25.0, 6.0, 1.0),
    ],
    dashboard.compare_companies: [
        (1, 1, "AAA", "Net Income", 25.0),
        (1, 2, "BBB", "Net Income", None),
        (1, 3, "ZZZ", "Net Income", 0.0),
        (1, 4, None, "Net Income", 0.0),
        (1, 5, "AAA", "Net Income", 25.0),
        (2, 1, "aaa", "Income From Continuing Operations", 1.0),
    ],
    dashboard.peer_ranking: [
        ("net_income", "CCC", MARCH, 40.0, 1, 3),
        ("net_income", "AAA", JUNE, 25.0, 2, 3),
        ("net_income", "aaa", FEBRUARY, 25.0, 2, 3),
        ("net_income", "BBB", JUNE, None, None, 3),
        ("average_shares", "BBB", JUNE, 6.0, 1, 4),
        ("average_shares", "aaa", FEBRUARY, 6.0, 1, 4),
        ("average_shares", "AAA", JUNE, 5.0, 3, 4),
        ("average_shares", "CCC", MARCH, 2.0, 4, 4),
        (CONTINUING_INCOME_COLUMN, "CCC", MARCH, 9.0, 1, 3),
        (CONTINUING_INCOME_COLUMN, "AAA", JUNE, 7.0, 2, 3),
        (CONTINUING_INCOME_COLUMN, "aaa", FEBRUARY, 1.0, 3, 3),
        (CONTINUING_INCOME_COLUMN, "BBB", JUNE, NAN, None, 3),
    ],
    dashboard.error_summary: [
        ("company", "AAA", 2, 1, 1, 0.625, sqrt(1.0625 / 2), 1.0),
        ("company", "BBB", 1, 0, 1, 0.25, 0.25, 0.25),
        ("company", "aaa", 1, 0, 0, 0.0, 0.0, 0.0),
        ("quarter", "2023Q1", 3, 1, 1, 0.5 / 3, sqrt(0.125 / 3), 0.25),
        ("quarter", "2023Q2", 1, 0, 1, 1.0, 1.0, 1.0),
        ("all", "*", 4, 1, 2, 0.375, sqrt(1.125 / 4), 1.0),
    ],
    dashboard.worst_misses: [
        ("2023Q1", 1, "AAA", MARCH, 1, 1.25, 0.25),
        ("2023Q1", 2, "BBB", MARCH, 1, 0.75, 0.25),
        ("2023Q1", 3, "aaa", FEBRUARY, 1, 1.0, 0.0),
        ("2023Q2", 1, "AAA", JUNE, 2, 1.0, 1.0),
    ],
    dashboard.prediction_drift: [
        ("AAA", MARCH, 2, 1.5, 1.25, 1, 0.25),
        ("AAA", JUNE, 2, 1.0, 1.0, 0, 0.0),
    ],
}


@pytest.mark.parametrize("query", EXPECTED)
def test_query_returns_expected_rows(spark, folder, query):
    assert_same_rows(query(spark, folder), EXPECTED[query])


def test_company_level_prediction_interval_requires_ten_errors(spark, tmp_path):
    past_errors = [
        ("TEN" if n <= 10 else "NINE", dt.date(2000 + n, 3, 31), (-1.0) ** n * n)
        for n in range(1, 20)
    ]
    recent_errors = [
        ("TEN", MARCH, -9.0),
        ("NINE", MARCH, 18.5),
        ("NEW", day("2023-01-01"), None),
    ]
    rows = [
        make_published_row(row_id, symbol, date, 1, 1, 1.0, 1.0, 2.0, error)
        for row_id, (symbol, date, error) in enumerate(past_errors + recent_errors)
    ]
    append_table_file(tmp_path, "published_report", rows)
    expected = [
        ("TEN", MARCH, 2.0, "company", 9.0, True),
        ("NINE", MARCH, 2.0, "market", 18.0, False),
        ("NEW", day("2023-01-01"), 2.0, "market", 18.0, None),
    ]
    assert_same_rows(dashboard.prediction_intervals(spark, str(tmp_path)), expected)


def test_companies_argument_overrides_user_selections(spark, folder):
    history_df = dashboard.actual_vs_predicted(spark, folder, companies=["aaa", "ZZZ"])
    assert_same_rows(history_df, [(5, "aaa", FEBRUARY, 1, 1.0, 0.0)])


def test_company_pages_returns_rows_for_each_requested_entry(spark, folder):
    pages_df = dashboard.company_pages(
        spark, folder, companies=["BBB", None, "bbb", "BBB"]
    )
    future_dates = ["2023-09-30", "2023-12-30", "2024-03-30", "2024-06-30"]
    known_company_rows = [
        ("history", 1, MARCH, 0.25, None),
        ("history", 2, JUNE, None, None),
        *[
            ("form", step, day(text), None, None)
            for step, text in enumerate(future_dates, start=1)
        ],
        ("compare", 1, None, None, None),
    ]
    expected = [(position, *row) for position in (1, 4) for row in known_company_rows]
    expected += [(position, "compare", 1, None, None, 0.0) for position in (2, 3)]
    assert_same_rows(
        pages_df.select("position", "part", "step", "date", "abs_error", "value"),
        expected,
    )
    with pytest.raises(ValueError, match="metric"):
        dashboard.company_pages(spark, folder, companies=[], metric="sales")
