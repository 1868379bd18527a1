"""Test annual reconciliation with and without hot company keys. All data is synthetic."""

import datetime as dt

import pytest

from quartercast.columns import INCOME_FEED
from quartercast.operators import joins
from quartercast.plans import panel, panel_sql
from tests.comparing import (
    assert_matches_sql,
    assert_same_rows,
    get_physical_plan,
    collect_shuffle_keys,
)
from tests.samples import day, append_table_file

MARCH, JUNE, SEPTEMBER, DECEMBER = (
    day(f"2024-{d}") for d in ("03-31", "06-30", "09-30", "12-28")
)


@pytest.mark.parametrize("hot_above", [0, 4, 1000])
def test_handles_restatements_duplicates_and_nulls(
    spark, tmp_path, monkeypatch, hot_above
):
    monkeypatch.setattr(joins, "ROWS_PER_WHOLE_KEY", hot_above)
    earlier = dt.datetime(2025, 1, 1)
    later = dt.datetime(2025, 2, 1)
    statements = [
        (1, "AAA", MARCH, "Quarter", 10, later),
        (2, "AAA", MARCH, "Quarter", 99, earlier),
        (4, "AAA", JUNE, "Quarter", 20, earlier),
        (3, "AAA", JUNE, "Quarter", 99, earlier),
        *[(5, "AAA", SEPTEMBER, "Quarter", 30, earlier)] * 2,
        (6, "AAA", DECEMBER, "Quarter", 40, earlier),
        *[(7, "AAA", DECEMBER, "Year", 100, earlier)] * 2,
        (8, "AAA", day("2024-12-31"), "Quarter", 99, earlier),
        (9, "AAA", DECEMBER, "quarter", 99, later),
        (10, "AAA", DECEMBER, None, 99, later),
        (11, "AAA", None, "Year", 99, earlier),
        (12, None, DECEMBER, "Year", 99, earlier),
        (13, "", JUNE, "Quarter", 99, earlier),
        (14, "", JUNE, "Quarter", None, later),
        (15, "", DECEMBER, "Year", None, earlier),
    ]
    rows = [
        (*row, None, income, None, None, filed_at)
        for *row, income, filed_at in statements
    ]
    append_table_file(tmp_path, INCOME_FEED, rows[::2])
    append_table_file(tmp_path, INCOME_FEED, rows[1::2])
    expected = [
        ("AAA", DECEMBER, 100, 4, 100, "match"),
        ("", DECEMBER, None, 0, None, "incomplete"),
    ]
    assert_same_rows(panel.annual_reconciliation(spark, str(tmp_path)), expected)


def test_unskewed_data_is_shuffled_and_sorted_once(spark, small_dir, like_large_data):
    result = panel.annual_reconciliation(spark, small_dir)
    shuffles = [
        keys for keys in collect_shuffle_keys(result) if "company_symbol" in keys
    ]
    assert shuffles == [["company_symbol"]]
    assert get_physical_plan(result).partition("Exchange")[0].count("Sort [") == 1


def test_hot_keys_are_deduplicated_first(
    spark, awkward_dir, like_large_data, monkeypatch
):
    monkeypatch.setattr(joins, "ROWS_PER_WHOLE_KEY", 70)
    result = panel.annual_reconciliation(spark, awkward_dir)
    assert_matches_sql(result, awkward_dir, panel_sql.ANNUAL_RECONCILIATION)
    assert ["company_symbol", "date", "period"] in collect_shuffle_keys(result)


def test_empty_input_returns_no_rows(spark, empty_dir):
    assert panel.annual_reconciliation(spark, empty_dir).collect() == []
