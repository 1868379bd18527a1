"""Test that sliced windows match native windows and distribute skewed groups across tasks."""

import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from quartercast.operators import ordering
from tests.comparing import assert_same_rows, measure_largest_task_share
from tests.samples import NAN, create_df

pytestmark = pytest.mark.usefixtures("like_large_data")


def build_reference_window():
    return Window.partitionBy("name").orderBy("step")


@pytest.fixture(params=["hot", None], ids=["named", "null"])
def series(spark, request):
    """Return a skewed series whose hot key has a run of null values spanning many slices."""
    rng = random.Random(3)

    def make_row(step):
        name = request.param if rng.random() < 0.7 else f"cold{rng.randrange(200)}"
        value = None if 500 < step < 2500 else rng.choice([None, NAN, rng.random()])
        return name, step, value, rng.randrange(5)

    rows = [make_row(step) for step in rng.sample(range(4000), 4000)]
    return create_df(spark, rows, "name string, step int, value double, weight bigint")


def test_sliced_functions_match_native_window_functions(series):
    sliced = ordering.SlicedWindow(series, ["name"], ["step"]).apply(
        series,
        before=ordering.sliced_lag("value"),
        after=ordering.sliced_lead("value"),
        known=ordering.last_non_null("value"),
        so_far=ordering.running_sum("weight"),
        total=ordering.group_sum("weight"),
    )
    expected = series.select(
        "*",
        F.lag("value").over(build_reference_window()),
        F.lead("value").over(build_reference_window()),
        F.last("value", ignorenulls=True).over(build_reference_window()),
        F.sum("weight").over(build_reference_window()),
        F.sum("weight").over(Window.partitionBy("name")),
    )
    assert_same_rows(sliced.drop("_slice"), expected)
    assert (
        measure_largest_task_share(sliced)
        < 0.3
        < 0.65
        < measure_largest_task_share(expected)
    )


@pytest.mark.parametrize("copies", [3, 4000])
def test_apply_to_distinct_removes_duplicates(series, copies):
    repeats = F.when(F.col("step") == 77, copies).otherwise(F.col("step") % 2 + 1)
    duplicated_df = series.withColumn(
        "copy", F.explode(F.sequence(F.lit(1), repeats))
    ).drop("copy")
    window = ordering.SlicedWindow(duplicated_df, ["name"], ["step"])
    result = window.apply_to_distinct(duplicated_df, before=ordering.sliced_lag("step"))
    assert_same_rows(
        result.drop("_slice"),
        series.select("*", F.lag("step").over(build_reference_window())),
    )


def test_slice_boundaries_from_subset_give_same_result(series):
    window = ordering.SlicedWindow(series.filter("step < 40"), ["name"], ["step"])
    result = window.apply(series, so_far=ordering.running_sum("weight"))
    assert_same_rows(
        result.drop("_slice"),
        series.select("*", F.sum("weight").over(build_reference_window())),
    )


def test_rows_are_numbered_and_returned_in_code_point_order(spark):
    prefixes = ["", " ", "a", "B", "\N{FULLWIDTH LATIN CAPITAL LETTER A}", "\N{ROCKET}"]
    names = [f"{prefix}{i}" for i in range(300) for prefix in prefixes]
    result = ordering.with_row_number(
        create_df(spark, zip(names), "name string"), ["name"]
    )
    expected = [
        (name, position) for position, name in enumerate(sorted(names), start=1)
    ]
    assert [tuple(row) for row in result.collect()] == expected
    assert measure_largest_task_share(result) < 0.3
