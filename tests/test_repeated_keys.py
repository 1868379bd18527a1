"""Test duplicate key counts with and without hot company keys. All data is synthetic."""

import datetime as dt

import pytest

from quartercast.columns import EPS_FEED, INCOME_FEED
from quartercast.operators import joins
from quartercast.plans import feeds, feeds_sql
from tests.comparing import assert_matches_sql, assert_same_rows, collect_shuffle_keys
from tests.samples import NAN, day, append_table_file

JUNE = day("2024-06-30")
FILED = dt.datetime(2024, 8, 1)


@pytest.mark.parametrize("hot_above", [0, 4, 1000])
def test_counts_with_nulls_nans_zeros_and_duplicates(
    spark, tmp_path, monkeypatch, hot_above
):
    monkeypatch.setattr(joins, "ROWS_PER_WHOLE_KEY", hot_above)
    reports = {
        "ONCE": [(1, 1.0, 1.0)],
        "NULLS": [(2, None, None), (2, None, None), (3, None, None)],
        "ODD": [
            (4, 0.0, NAN),
            (5, -0.0, NAN),
            (4, 0.0, NAN),
            (6, None, 1.0),
            (7, 1.0, None),
        ],
        "": [(None, 1.0, 1.0), (None, 1.0, 1.0), (8, 1.0, 1.0), (8, 2.0, 1.0)],
        None: [(9, 1.0, 1.0), (10, 1.0, 1.0)],
    }
    rows = [
        (i, symbol, JUNE, *eps, FILED)
        for symbol, group in reports.items()
        for i, *eps in group
    ]
    append_table_file(
        tmp_path, EPS_FEED, [*rows, *[(11, "ONCE", None, 1.0, 1.0, FILED)] * 2]
    )
    periods = enumerate(["Quarter", "Year", None, None])
    statements = [
        (i, "ONCE", JUNE, period, NAN, 5, None, 0.0, FILED) for i, period in periods
    ]
    append_table_file(tmp_path, INCOME_FEED, statements)
    append_table_file(tmp_path, INCOME_FEED, statements[:1])
    expected = [
        (EPS_FEED, "NULLS", JUNE, 3, 2, 1),
        (EPS_FEED, "ODD", JUNE, 5, 4, 3),
        (EPS_FEED, "", JUNE, 4, 2, 2),
        (INCOME_FEED, "ONCE", JUNE, 5, 4, 3),
    ]
    assert_same_rows(feeds.duplicate_keys(spark, str(tmp_path)), expected)


def test_unskewed_data_is_shuffled_once_per_feed(spark, small_dir, like_large_data):
    shuffles = collect_shuffle_keys(feeds.duplicate_keys(spark, small_dir))
    assert [keys for keys in shuffles if "date" in keys] == [
        ["company_symbol", "date"]
    ] * 2


def test_hot_keys_are_partitioned_by_version(
    spark, awkward_dir, like_large_data, monkeypatch
):
    monkeypatch.setattr(joins, "ROWS_PER_WHOLE_KEY", 300)
    result = feeds.duplicate_keys(spark, awkward_dir)
    assert_matches_sql(result, awkward_dir, feeds_sql.DUPLICATE_KEYS)
    assert [keys[-1] for keys in collect_shuffle_keys(result) if "row_id" in keys] == [
        "row_id",
        "_salt",
    ]


def test_empty_feeds_have_no_duplicate_keys(spark, empty_dir):
    assert feeds.duplicate_keys(spark, empty_dir).collect() == []
