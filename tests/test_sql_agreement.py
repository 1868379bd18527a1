"""Test that each query with a DuckDB reference query returns the same columns and rows."""

import pytest

from quartercast.session import run_concurrently
from tests.comparing import assert_distributed, assert_matches_sql
from tests.restatements import QUERIES, get_reference_sql


@pytest.mark.parametrize("name", [name for name in QUERIES if get_reference_sql(name)])
def test_query_matches_reference_sql(spark, small_dir, awkward_dir, empty_dir, name):
    def check_query(data_dir: str) -> None:
        result = QUERIES[name](spark, data_dir)
        assert_matches_sql(result, data_dir, get_reference_sql(name))
        assert_distributed(result)

    run_concurrently(spark, check_query, [small_dir, awkward_dir, empty_dir])
