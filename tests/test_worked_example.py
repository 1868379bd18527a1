"""End-to-end tests, from feeds to what-if scenarios, on synthetic data small enough to check by hand.

AAA has nulls, zeros, losses and a report without a statement. LEP reports at the end of February.
NUL starts with a null and has a missing label. ONE has a single row, with amounts exceeding 32 bits.
"""

import datetime as dt

import pytest

from quartercast.columns import COMPANY, KEY_COLUMNS
from quartercast.operators import features, forecasts, panel, scenarios
from quartercast.sources.tables import SCHEMAS, read_feeds
from tests.comparing import assert_same_rows
from tests.samples import NAN, day, append_table_file, create_df, period

FILED_AT = dt.datetime(2025, 1, 1)
DERIVED_COLUMNS = ["lag_eps", "lag_netinc", "eps_growth", "inc_growth", "eps_surprise"]

# Company, date, reported and estimated EPS, then sales and net income if there is a statement.
REPORTS = [
    ("AAA", "2022-03-31", 1.0, 0.8, (1000.0, 100)),
    ("AAA", "2022-06-30", 1.5, None, (None, 150)),
    ("AAA", "2022-09-30", 0.0, 0.5, (900.0, 0)),
    ("AAA", "2022-12-31", -1.0, -0.5, (800.0, -100)),
    ("AAA", "2023-03-31", -0.5, -1.0, (850.0, -50)),
    ("AAA", "2023-06-30", 9.99, 9.99, None),
    ("AAA", "2023-09-30", 2.0, 1.6, (1200.0, 200)),
    ("LEP", "2020-02-29", 1.0, 1.0, (500.0, 50)),
    ("LEP", "2021-02-28", 2.0, 0.0, (600.0, 100)),
    ("LEP", "2024-02-29", 3.0, 2.5, (700.0, 150)),
    ("NUL", "2023-03-31", 0.5, 0.4, (None, 5)),
    ("NUL", "2023-06-30", None, 0.25, (40.0, None)),
    ("ONE", "2023-12-31", 4.0, 5.0, (9e9, 4_000_000_000)),
]


@pytest.fixture(scope="module")
def observed(spark, tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("example")
    eps_rows, statement_rows = [], []
    for row_id, (symbol, date, reported, estimate, statement) in enumerate(REPORTS):
        eps_rows.append((row_id, symbol, day(date), reported, estimate, FILED_AT))
        # A late-arriving older estimate must not overwrite the newer record.
        eps_rows.append(
            (
                100 + row_id,
                symbol,
                day(date),
                None,
                7.0,
                FILED_AT - dt.timedelta(days=1),
            )
        )
        if statement:
            statement_rows.append(
                (row_id, symbol, day(date), "Quarter", *statement, 1.0, 1.0, FILED_AT)
            )
        statement_rows.append(
            (100 + row_id, symbol, day(date), "Year", 7.0, 7, 7.0, 7.0, FILED_AT)
        )
    append_table_file(data_dir, "eps_history", eps_rows)
    append_table_file(data_dir, "income_statement", statement_rows)
    return panel.observations(*read_feeds(spark, str(data_dir)))


def parse_row_dates(rows):
    return [(symbol, day(date), *rest) for symbol, date, *rest in rows]


def test_training_rows_require_valid_previous_observation(observed):
    df = features.training_rows(observed).select(
        *KEY_COLUMNS, *DERIVED_COLUMNS, features.is_trainable()
    )
    expected = [
        ("AAA", "2022-06-30", 1.0, 100, 0.5, 0.5, None, False),
        ("AAA", "2022-09-30", 1.5, 150, -1.0, -1.0, -1.0, True),
        ("AAA", "2023-03-31", -1.0, -100, -0.5, -0.5, -0.5, True),
        ("AAA", "2023-09-30", -0.5, -50, -5.0, -5.0, 0.25, True),
        ("LEP", "2021-02-28", 1.0, 50, 1.0, 1.0, None, False),
        ("LEP", "2024-02-29", 2.0, 100, 0.5, 0.5, 0.2, True),
        ("NUL", "2023-06-30", 0.5, 5, None, None, None, False),
    ]
    assert_same_rows(df, parse_row_dates(expected))


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_panel_has_every_expected_period_with_lenient_features(
    observed, configure, ansi
):
    configure("spark.sql.ansi.enabled", ansi)
    columns = ["reported_eps", "reported_eps_filled", "sales", *DERIVED_COLUMNS]
    df = features.with_lenient_features(panel.fill_panel(observed)).select(
        *KEY_COLUMNS, *columns
    )
    expected = [
        ("AAA", "2022-03-31", 1.0, 1.0, 1000.0, 1.0, 100, 0.0, 0.0, 0.25),
        ("AAA", "2022-06-30", 1.5, 1.5, 1000.0, 1.0, 100, 0.5, 0.5, 0.875),
        ("AAA", "2022-09-30", 0.0, 0.0, 900.0, 1.5, 150, -1.0, -1.0, -1.0),
        ("AAA", "2022-12-31", -1.0, -1.0, 800.0, 0.0, 0, 0.0, 0.0, 1.0),
        ("AAA", "2023-03-31", -0.5, -0.5, 850.0, -1.0, -100, -0.5, -0.5, -0.5),
        ("AAA", "2023-06-30", None, -0.5, 850.0, -0.5, -50, 0.0, 0.0, -0.5),
        ("AAA", "2023-09-30", 2.0, 2.0, 1200.0, -0.5, -50, -5.0, -5.0, 0.25),
        ("LEP", "2020-02-29", 1.0, 1.0, 500.0, 1.0, 50, 0.0, 0.0, 0.0),
        ("LEP", "2021-02-28", 2.0, 2.0, 600.0, 1.0, 50, 1.0, 1.0, 0.0),
        ("LEP", "2022-02-28", None, 2.0, 600.0, 2.0, 100, 0.0, 0.0, 0.0),
        ("LEP", "2023-02-28", None, 2.0, 600.0, 2.0, 100, 0.0, 0.0, 0.0),
        ("LEP", "2024-02-28", None, 2.0, 600.0, 2.0, 100, 0.0, 0.0, 0.0),
        ("LEP", "2024-02-29", 3.0, 3.0, 700.0, 2.0, 100, 0.5, 0.5, 0.2),
        ("NUL", "2023-03-31", 0.5, 0.5, None, 0.5, 5, 0.0, 0.0, 0.25),
        ("NUL", "2023-06-30", None, 0.5, 40.0, 0.5, 5, 0.0, 0.0, 1.0),
        ("ONE", "2023-12-31", 4.0, 4.0, 9e9, 4.0, 4_000_000_000, 0.0, 0.0, -0.2),
    ]
    assert_same_rows(df, parse_row_dates(expected))


def test_nan_is_forward_filled_and_makes_rows_unscorable(observed):
    assert features.scorable_rows(panel.fill_panel(observed)).count() == 15
    nan_sales_df = observed.replace(1000.0, NAN, "sales")
    assert features.scorable_rows(panel.fill_panel(nan_sales_df)).count() == 13


def test_reporting_gaps_group_consecutive_missing_periods(observed):
    expected = [
        ("AAA", day("2023-06-30"), day("2023-06-30"), 1, 183),
        ("LEP", day("2022-02-28"), day("2024-02-28"), 3, 1096),
    ]
    assert_same_rows(panel.find_reporting_gaps(observed), expected)


def test_future_dates_are_offset_from_latest_report(observed):
    latest_df = panel.latest_filled_values(observed).filter(f"{COMPANY} = 'LEP'")
    dates = ["2024-05-29", "2024-08-29", "2024-11-29", "2025-02-28"]
    expected = [(step, day(date)) for step, date in enumerate(dates, start=1)]
    assert_same_rows(
        forecasts.with_future_dates(latest_df).select("step", "date"), expected
    )


def test_scenarios_are_validated_as_a_unit_and_features_extend_history(spark, observed):
    shared_values = 1300.0, 100.0, 250.0
    periods = [
        period("2024-06-30", 0.0, 100.0, *shared_values),
        period("2023-12-30", 2.5, 250.9, *shared_values),
        period("2024-09-30", 1.0, 150.0, *shared_values),
        period("2024-03-30", 2.0, 0.0, *shared_values),
    ]
    cases = {
        "accepted": ("AAA", periods),
        "empty": ("AAA", []),
        "bad_date": ("AAA", [*periods, periods[0]]),
        "incomplete": (
            "AAA",
            [*periods, period("2025-01-01", None, 1.0, *shared_values)],
        ),
        "unknown_company": ("aaa", periods),
        "stale": ("AAA", [*periods, period("2023-09-30", 1.0, 1.0, *shared_values)]),
    }
    rows = [
        (scenario_id, *case, FILED_AT)
        for scenario_id, case in enumerate(cases.values())
    ]
    submitted_df = create_df(spark, rows * 2, SCHEMAS["scenarios"])
    validated_df = scenarios.check_scenarios(
        submitted_df, panel.latest_filled_values(observed)
    )
    assert_same_rows(validated_df.select("scenario_id", "status"), enumerate(cases))
    expected = [
        ("AAA", "2023-12-30", 2.0, 200, 0.0, 0.25, -0.2),
        ("AAA", "2024-03-30", 2.0, 250, 0.0, -1.0, 0.0),
        ("AAA", "2024-06-30", 2.0, 0, 0.0, 0.0, 0.0),
        ("AAA", "2024-09-30", 2.0, 100, 0.0, 0.5, 1.0),
    ]
    features_df = scenarios.period_features(scenarios.accepted(validated_df))
    assert_same_rows(
        features_df.select(*KEY_COLUMNS, *DERIVED_COLUMNS), parse_row_dates(expected)
    )
