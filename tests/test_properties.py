"""Property-based tests for calendar completion, forward fill and CSV parsing."""

import csv
import datetime as dt
import io

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from quartercast.functions.text import csv_fields
from quartercast.operators.panel import complete_calendar, fill_forward
from tests.comparing import assert_same_rows
from tests.samples import NAN, day, create_df

hypothesis_settings = settings(
    max_examples=12, deadline=None, derandomize=True, database=None
)

dates = st.dates(day("2019-01-01"), day("2024-12-31")) | st.sampled_from(
    [day("2020-02-29"), day("2021-02-28"), day("2024-02-29"), day("2022-12-31")]
)
histories = st.dictionaries(
    st.sampled_from(["A", "a", "A ", ""]),
    st.dictionaries(
        dates, st.sampled_from([None, None, NAN, 0.0, 1.0, 2.0]), min_size=1
    ),
)
records = st.lists(st.lists(st.text('a," \\\N{ROCKET}'), min_size=1), min_size=5)


@hypothesis_settings
@given(histories)
def test_calendar_and_forward_fill_match_brute_force_reference(spark, companies):
    expected = []
    for symbol, values in companies.items():
        month_days = {(date.month, date.day) for date in values}
        last_value = None
        for offset in range((max(values) - min(values)).days + 1):
            date = min(values) + dt.timedelta(offset)
            if (date.month, date.day) in month_days:
                last_value = last_value if values.get(date) is None else values[date]
                expected.append((symbol, date, last_value, date in values))
    rows = [
        (symbol, *item)
        for symbol, values in companies.items()
        for item in values.items()
    ]
    observed_df = create_df(
        spark, rows, "company_symbol string, date date, sales double"
    )
    filled_df = fill_forward(complete_calendar(observed_df), {"sales": "sales"})
    assert_same_rows(filled_df, expected)
    assert_same_rows(fill_forward(filled_df, {"sales": "sales"}), expected)


@hypothesis_settings
@given(records, st.sampled_from([csv.QUOTE_MINIMAL, csv.QUOTE_ALL]))
def test_csv_fields_round_trips_csv_writer_output(spark, rows, quoting):
    buffer = io.StringIO()
    csv.writer(buffer, quoting=quoting).writerows(rows)
    lines = create_df(
        spark, enumerate(buffer.getvalue().splitlines()), "number int, line string"
    )
    assert_same_rows(lines.select("number", csv_fields(F.col("line"))), enumerate(rows))
