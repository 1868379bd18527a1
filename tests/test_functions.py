"""Edge-case tests for column expressions."""

import calendar
import datetime as dt
import math
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from quartercast.functions import dates, numbers, text
from quartercast.functions.literals import create_literal_df
from quartercast.operators.report import (
    storable_rows,
    with_residual,
    with_storage_status,
)
from tests.comparing import assert_same_rows
from tests.samples import INF, NAN, day, create_df


@pytest.fixture(params=["true", "false"], ids=["ansi", "legacy"])
def check(spark, configure, request):
    """Return a helper that checks a column function against (*inputs, expected) rows."""
    configure("spark.sql.ansi.enabled", request.param)

    def assert_expression(function, types, rows):
        schema = ", ".join(
            ["number int", *[f"x{i} {dtype}" for i, dtype in enumerate(types)]]
        )
        input_df = create_df(
            spark, [(index, *row[:-1]) for index, row in enumerate(rows)], schema
        )
        result = input_df.select("number", function(*map(F.col, input_df.columns[1:])))
        assert_same_rows(result, [(index, row[-1]) for index, row in enumerate(rows)])

    return assert_expression


def test_relative_change_uses_signed_divisor(check):
    rows = [(3.0, 2.0, 0.5), (-0.5, -1.0, -0.5), (1.0, -0.0, None), (None, 1.0, None)]
    check(numbers.relative_change, ["double", "double"], [*rows, (NAN, 1.0, NAN)])


def test_relative_change_of_integers_does_not_overflow(check):
    check(numbers.relative_change, ["bigint", "bigint"], [(2**63 - 1, -(2**63), -2.0)])


def test_change_or_zero_propagates_nan_unless_base_is_zero(check):
    rows = [(1.0, None, 0.0), (NAN, 0.0, 0.0), (1.0, NAN, NAN), (INF, INF, NAN)]
    check(numbers.change_or_zero, ["double", "double"], rows)


def test_round_cents_uses_shortest_decimal_representation(check):
    rows = [(1.005, 1.01), (-1.005, -1.01), (2.675, 2.68), (NAN, NAN), (1e300, 1e300)]
    check(numbers.round_cents, ["double"], rows)


def test_finite_excludes_null_nan_and_infinity(check):
    rows = [(0.0, True), (None, False), (NAN, False), (INF, False), (-INF, False)]
    check(numbers.is_finite, ["double"], rows)
    check(lambda _: numbers.all_finite(["x0"]), ["double"], rows)


def test_truncate_rounds_toward_zero(check):
    check(numbers.truncate, ["double"], [(1.9, 1.0), (-1.9, -1.0), (1e30, 1e30)])
    check(
        numbers.fits_long,
        ["double"],
        [(2.0**63, False), (-(2.0**63), True), (NAN, False)],
    )


def test_build_date_returns_null_for_invalid_dates(check):
    def get_expected_date(year, month, day_of_month):
        is_valid = (
            1 <= month <= 12
            and 1 <= day_of_month <= calendar.monthrange(year, month)[1]
        )
        return dt.date(year, month, day_of_month) if is_valid else None

    days = (0, 1, 28, 29, 30, 31, 32)
    date_parts = [
        (y, m, d) for y in (1900, 2000, 2023, 2024) for m in range(14) for d in days
    ]
    check(
        dates.build_date,
        ["int"] * 3,
        [(*ymd, get_expected_date(*ymd)) for ymd in date_parts],
    )


def test_epoch_seconds_uses_utc_and_supports_dates_after_2038(check):
    rows = [(day("1970-01-01"), 0.0), (day("2040-01-01"), 2208988800.0)]
    check(dates.epoch_seconds, ["date"], rows)


def test_weeks_start_on_monday_at_midnight(check):
    monday = dt.datetime(2024, 12, 30)
    rows = [
        (monday, monday.date()),
        (monday - dt.timedelta(microseconds=1), day("2024-12-23")),
    ]
    check(dates.week_start, ["timestamp_ntz"], rows)


def test_years_between_is_inclusive(check):
    rows = [(day("2021-12-31"), day("2023-01-01"), [2021, 2022, 2023])]
    check(dates.years_between, ["date", "date"], rows)


def test_labels(check):
    check(dates.quarter_label, ["date"], [(day("2023-03-31"), "2023Q1"), (None, None)])
    check(dates.iso_date, ["date"], [(day("2023-03-01"), "2023-03-01")])
    check(
        text.metric_label, ["string"], [("net_income", "Net Income"), ("sales", None)]
    )


@pytest.mark.parametrize(
    ("kind", "good", "bad"),
    [
        (
            "double",
            {"-.5": -0.5, "+1E3": 1000.0, "NaN": NAN},
            ["1d", " 1", "1\n", "inf", "nan"],
        ),
        (
            "bigint",
            {"+007": 7, str(2**63 - 1): 2**63 - 1},
            ["1.0", "1,234", "1e3", str(2**63)],
        ),
        (
            "date",
            {"2024-02-29": day("2024-02-29")},
            ["2023-02-29", "2023-1-5", "2023-01-05T00"],
        ),
    ],
)
def test_values_are_parsed_strictly(check, kind, good, bad):
    rows = [*good.items(), *[(raw_value, None) for raw_value in bad]]
    check(lambda column: text.parse_value(column, kind), ["string"], rows)


def test_residual_uses_rounded_prediction(spark):
    df = create_df(
        spark, [(1.005, 1.004), (1.0, None)], "prediction double, reported_eps double"
    )
    result = with_residual(df).select("predicted_eps", "difference")
    assert_same_rows(result, [(1.01, 0.01), (1.0, None)])


def test_eps_is_storable_up_to_largest_double_that_rounds_below_one_million(spark):
    max_eps = math.nextafter(999999.99995, 0)
    values = [max_eps, -max_eps, 999999.99995, -999999.99995, NAN, INF, -0.12345, None]
    schema = (
        "company_symbol string, date date, reported_eps double, estimated_eps double"
    )
    df = create_df(
        spark, [("", day("2024-01-01"), value, None) for value in values], schema
    )
    expected = [*map(Decimal, ["999999.9999", "-999999.9999", "-0.1235"]), None]
    assert_same_rows(
        storable_rows(with_storage_status(df)).select("reported_eps"), zip(expected)
    )


def test_create_literal_df_preserves_edge_case_values(spark):
    rows = [("\N{ROCKET}'${x}", 2**63 - 1, 0.1 + 0.2), (None, None, NAN), ("", 0, -INF)]
    assert_same_rows(
        create_literal_df(spark, rows, "a string, b bigint, c double"), rows
    )
