"""Test that salted joins match unsalted joins and distribute hot keys across tasks."""

import pytest

from quartercast.operators.joins import lookup_join, many_to_many_join, salted_join
from tests.comparing import (
    assert_same_rows,
    measure_largest_task_share,
    get_physical_plan,
)
from tests.samples import create_df


@pytest.fixture
def requests(spark):
    keys = ["hot"] * 1000 + [None] * 1000 + [f"cold{i}" for i in range(300)]
    return create_df(spark, enumerate(keys), "number int, name string")


@pytest.fixture
def lookup(spark):
    rows = [("hot", -1), (None, -2), *[(f"cold{i}", i) for i in range(100, 400)]]
    return create_df(spark, rows, "name string, value int")


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_and_reduces_skew(
    like_large_data, requests, lookup, how
):
    salted = salted_join(requests, lookup, ["name"], how, rows_per_salt=10)
    unsalted = requests.join(lookup, "name", how)
    assert salted.columns == unsalted.columns
    assert_same_rows(salted, unsalted)
    assert (
        measure_largest_task_share(salted)
        < 0.3
        < 0.4
        < measure_largest_task_share(unsalted)
    )


def test_many_to_many_join_handles_hot_keys_on_either_side(like_large_data, spark):
    left = create_df(
        spark, enumerate("a" * 900 + "b" + "c" * 30 + "d"), "x int, name string"
    )
    right = create_df(
        spark, enumerate("a" + "b" * 900 + "c" * 30 + "e"), "y int, name string"
    )
    joined = many_to_many_join(left, right, ["name"], rows_per_salt=10)
    assert_same_rows(joined, left.join(right, "name"))
    assert measure_largest_task_share(joined) < 0.3


@pytest.mark.parametrize(
    ("limit", "is_salted"), [("1MB", False), ("1k", True), ("-1", True)]
)
def test_lookup_is_broadcast_only_within_threshold(
    configure, requests, lookup, limit, is_salted
):
    configure("spark.sql.autoBroadcastJoinThreshold", limit)
    joined = lookup_join(requests, lookup, ["name"])
    assert ("_salt" in get_physical_plan(joined)) == is_salted
    assert_same_rows(joined, requests.join(lookup, "name", "left"))


def test_salted_join_rejects_mismatched_key_types(spark):
    with pytest.raises(TypeError, match="same types"):
        salted_join(spark.range(3), spark.range(3).selectExpr("int(id) AS id"), ["id"])
