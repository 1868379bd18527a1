"""Test feed checks, trends and forecasts against hand-computed rows for one synthetic company.

The company reports twice a year, restates one period, and has no EPS for December 2022.
"""

import datetime as dt
from math import sqrt

import pytest
from quartercast.plans import features, forecasts, panel
from tests.comparing import assert_same_rows
from tests.samples import NAN, day, append_table_file, period

JUN21, DEC21, JUN22, DEC22 = map(
    day, ["2021-06-30", "2021-12-31", "2022-06-30", "2022-12-31"]
)
JUN23, SEP23, DEC23 = map(day, ["2023-06-30", "2023-09-30", "2023-12-31"])
FIRST, SECOND, THIRD, LAST = (dt.datetime(2024, 1, day_num) for day_num in (1, 2, 3, 4))
EPS, INCOME = "eps_history", "income_statement"

TABLES = {
    EPS: [
        (1, "AAA", JUN21, 1.0, 0.5, FIRST),
        (2, "AAA", DEC21, None, 1.5, FIRST),
        (3, "AAA", DEC21, None, 1.5, SECOND),
        (4, "AAA", DEC21, 9.0, 1.75, THIRD),
        *[(5, "AAA", DEC21, 2.0, 2.0, THIRD)] * 2,
        (6, "AAA", JUN22, 3.0, 2.0, THIRD),
        (7, "AAA", JUN23, 6.0, 4.0, THIRD),
        (8, "AAA", SEP23, NAN, 1.0, FIRST),
        (9, " x", None, 1.0, 1.0, FIRST),
        (10, None, JUN21, 1.0, 1.0, FIRST),
    ],
    INCOME: [
        (1, "AAA", JUN21, "Quarter", 100.0, 10, 10.0, 5.0, FIRST),
        (2, "AAA", DEC21, "Quarter", 200.0, 20, 10.0, 5.0, THIRD),
        (3, "AAA", JUN22, "Quarter", 300.0, 40, 10.0, 5.0, FIRST),
        (4, "AAA", DEC22, "Quarter", 1.0, 1, 1.0, 1.0, FIRST),
        (5, "AAA", JUN23, "Quarter", None, 6, 10.0, 5.0, FIRST),
        (6, "AAA", JUN23, "Year", 9.0, 9, 9.0, 9.0, LAST),
        (7, "X" * 21, JUN23, "quarter", 1.0, 1, 1.0, 1.0, FIRST),
    ],
    "model_nodes": [
        (1, 1, 1, "estimated_eps", 4.2, 3.0, 1.0),
        (2, 1, 2, "leaf", 0.0, 2.0, 1.0),
        (3, 1, 3, "leaf", 0.0, 5.0, 1.0),
        (4, 2, 1, "inc_growth", -0.05, 0.0, 0.5),
        (5, 2, 2, "leaf", 0.0, -1.0, 0.5),
        (6, 2, 3, "leaf", 0.0, 1.0, 0.5),
    ],
    "scenarios": [
        (1, "AAA", [period("2023-09-30", 5, 6, 1, 1, 1)], LAST),
        (
            2,
            "AAA",
            [
                period("2023-12-31", 5, 3.9, 1, 1, 1),
                period("2023-09-30", 1, 6, 1, 1, 1),
            ],
            LAST,
        ),
        (
            3,
            "AAA",
            [period("soon", 1, 1, 1, 1, 1), period("2021-12-15", 7, 1, 1, 1, 1)],
            THIRD,
        ),
        (
            4,
            "AAA",
            [period("2021-12-31", 8, 10, 1, 1, 1)],
            THIRD - dt.timedelta(microseconds=1),
        ),
    ],
    "csv_lines": [
        (1, "full.csv", EPS, 1, "act_symbol,reported"),
        (2, "full.csv", EPS, 2, "AAA,1"),
        (3, "full.csv", EPS, 3, ""),
        (4, "full.csv", EPS, 4, "act_symbol,reported"),
        (5, "full.csv", EPS, 5, "AAA,1,1"),
        (6, "full.csv", EPS, 6, "AAA,1"),
        (7, "bare.csv", INCOME, 1, "act_symbol"),
        (8, "other.csv", "prices", 1, "act_symbol"),
    ],
}


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("history")
    for table_name, rows in TABLES.items():
        append_table_file(data_dir, table_name, rows)
    return str(data_dir)


def test_latest_accepted_scenario_is_appended_to_panel(spark, folder):
    columns = [
        "date",
        "scenario_id",
        "net_income",
        "reported_eps",
        "reported_eps_filled",
    ]
    expected = [
        (JUN21, None, 10, 1.0, 1.0),
        (DEC21, None, 20, 2.0, 2.0),
        (JUN22, None, 40, 3.0, 3.0),
        (DEC22, None, 40, None, 3.0),
        (JUN23, None, 6, 6.0, 6.0),
        (SEP23, 2, 6, None, None),
        (DEC23, 2, 3, None, None),
    ]
    assert_same_rows(forecasts.append_scenario(spark, folder).select(columns), expected)


def test_feature_profile_and_drift_use_only_finite_values(spark, folder):
    feature_filter = "feature IN ('sales', 'average_shares', 'net_income')"
    profile = [
        ("sales", 2, 1, 200.0, 300.0, 250.0, 50.0, 1.0),
        ("average_shares", 3, 0, 10.0, 10.0, 10.0, 0.0, None),
        ("net_income", 3, 0, 6.0, 40.0, 22.0, sqrt(584 / 3), -46 / sqrt(584 * 26 / 3)),
    ]
    assert_same_rows(
        features.feature_profile(spark, folder).filter(feature_filter), profile
    )
    drift = [
        ("sales", 1, 1, 1.0),
        ("average_shares", 1, 2, 0.0),
        ("net_income", 1, 2, 0.5),
    ]
    assert_same_rows(
        features.feature_drift(spark, folder).filter(feature_filter), drift
    )


def test_annual_reconciliation_tolerance_is_one_percent_inclusive(spark, tmp_path):
    end_dates = [DEC21, day("2022-03-31"), JUN22, day("2022-09-30"), DEC22]
    incomes = {
        "EDGE": (-700, [99, -175, -175, -175, -182]),
        "OVER": (1000, [99, 250, 250, 250, 261]),
        "SHORT": (100, [25, 25, None, 25, 25]),
    }
    statements = [
        (symbol, DEC22, "Year", total) for symbol, (total, _) in incomes.items()
    ]
    for symbol, (_, quarters) in incomes.items():
        statements += [
            (symbol, end, "Quarter", income) for end, income in zip(end_dates, quarters)
        ]
    rows = [
        (i, *row[:3], None, row[3], None, None, FIRST)
        for i, row in enumerate(statements)
    ]
    append_table_file(tmp_path, INCOME, rows)
    expected = [
        ("EDGE", DEC22, -700, 4, -707, "match"),
        ("OVER", DEC22, 1000, 4, 1011, "mismatch"),
        ("SHORT", DEC22, 100, 3, 75, "incomplete"),
    ]
    assert_same_rows(panel.annual_reconciliation(spark, str(tmp_path)), expected)
