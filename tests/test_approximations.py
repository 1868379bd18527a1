"""Tests that sketch-based queries stay within their error bounds of the exact results."""

from bisect import bisect_left, bisect_right

import pytest

from quartercast.plans import dashboard, features, feeds
from quartercast.plans.dashboard_sql import PUBLISHED_ERRORS
from quartercast.plans.features_sql import FEATURE_VALUES
from tests.comparing import fetch_sql_rows


@pytest.fixture(params=["medium_dir", "awkward_dir", "empty_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def assert_quantiles(actual, values_by_group, steps, denominator):
    """Assert that each value's relative rank in its sorted group is near ``step / denominator``."""
    actual = sorted(actual)
    assert [row[:2] for row in actual] == [
        (group, step) for group in sorted(values_by_group) for step in steps
    ]
    assert actual == sorted(actual, key=lambda row: (row[0], row[3]))
    for group, step, count, value in actual:
        values = values_by_group[group]
        min_rank = bisect_left(values, value) + 1
        max_rank = bisect_right(values, value)
        tolerance = 0.001 * count + 1
        assert count == len(values) and min_rank <= max_rank
        assert (
            min_rank - tolerance <= count * step / denominator <= max_rank + tolerance
        )


def test_feature_quantiles(spark, data_dir):
    exact_sql = (
        f"SELECT feature, list(x ORDER BY x) FROM ({FEATURE_VALUES}) GROUP BY feature"
    )
    actual = features.feature_quantiles(spark, data_dir).collect()
    assert_quantiles(
        actual, dict(fetch_sql_rows(data_dir, exact_sql)), range(1, 32), 32
    )


def test_error_quantiles(spark, data_dir):
    exact_sql = f"""
        SELECT label, list(abs_error ORDER BY abs_error)
        FROM (SELECT *, unnest([year(date)::VARCHAR, '*']) AS label FROM ({PUBLISHED_ERRORS}))
        GROUP BY label"""
    actual = dashboard.error_quantiles(spark, data_dir).collect()
    assert_quantiles(
        actual, dict(fetch_sql_rows(data_dir, exact_sql)), (50, 90, 99), 100
    )


def test_feed_coverage(spark, data_dir):
    exact_sql = """
        SELECT scope, label, count(*), count(DISTINCT act_symbol)
        FROM (SELECT *, unnest(['quarter', 'year', 'all']) AS scope,
                     unnest([year(date) || 'Q' || quarter(date), year(date)::VARCHAR, '*']) AS label
              FROM eps_history)
        WHERE act_symbol IS NOT NULL AND date IS NOT NULL AND isfinite(reported)
        GROUP BY scope, label"""
    actual = sorted(feeds.approx_feed_coverage(spark, data_dir).collect())
    for approx_row, exact_row in zip(
        actual, sorted(fetch_sql_rows(data_dir, exact_sql)), strict=True
    ):
        assert approx_row[:3] == exact_row[:3]
        assert abs(approx_row.companies - exact_row[3]) <= max(2, 0.05 * exact_row[3])
