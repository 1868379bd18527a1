"""Test helpers for order-insensitive result comparison and query plan assertions."""

import math
import re
from collections import Counter
from collections.abc import Iterable, Sequence
from pathlib import Path
from typing import Any

import duckdb
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_SPARK_TYPES = {
    "varchar": "string",
    "integer": "int",
    "timestamp": "timestamp_ntz",
    "integer[]": "array<int>",
    "double[]": "array<double>",
}


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with one view per table in ``data_dir``."""
    conn = duckdb.connect()
    for path in Path(data_dir).glob("*.parquet"):
        file_pattern = path / "*.parquet" if path.is_dir() else path
        conn.read_parquet(str(file_pattern)).create_view(path.stem)
    return conn


def fetch_sql_rows(data_dir: str, sql: str) -> list[tuple]:
    """Run a DuckDB query against the tables in ``data_dir`` and return its rows."""
    with connect_duckdb(data_dir) as conn:
        return conn.sql(sql).fetchall()


def assert_matches_sql(df: DataFrame, data_dir: str, sql: str) -> None:
    """Assert that ``df`` has the same columns, types and rows as a DuckDB query result."""
    with connect_duckdb(data_dir) as conn:
        expected = conn.sql(sql)
        duckdb_types = [str(dtype).lower() for dtype in expected.types]
        expected_dtypes = list(
            zip(
                expected.columns,
                [_SPARK_TYPES.get(dtype, dtype) for dtype in duckdb_types],
            )
        )
        assert (
            df.dtypes == expected_dtypes
        ), f"{df.dtypes} differs from {expected_dtypes}"
        assert_same_rows(df, expected.fetchall())


def assert_same_rows(
    actual: DataFrame | Iterable[Sequence], expected: DataFrame | Iterable[Sequence]
) -> None:
    """Assert equal rows, ignoring order. Floats are compared with a tolerance; NaN equals NaN."""
    actual_rows = _collect_sorted_rows(actual)
    expected_rows = _collect_sorted_rows(expected)
    for got, want in zip(actual_rows, expected_rows):
        assert _values_equal(
            got, want
        ), f"{got} differs from {want} ({len(actual_rows)}, {len(expected_rows)} rows)"
    assert len(actual_rows) == len(
        expected_rows
    ), f"{len(actual_rows)} rows instead of {len(expected_rows)}"


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan of ``df`` as a string."""
    return df._jdf.queryExecution().executedPlan().toString()


def collect_shuffle_keys(df: DataFrame) -> list[list[str]]:
    """Execute ``df`` and return the hash partitioning keys of each shuffle in its final plan."""
    df.collect()
    final_plan = get_physical_plan(df).partition("== Initial Plan ==")[0]
    shuffles = re.findall(r"- Exchange hashpartitioning\((.*)", final_plan)
    return [re.findall(r"(\w+)#\d+", keys) for keys in shuffles]


def count_scanned_rows(df: DataFrame) -> int:
    """Count the rows output by the file scans of ``df``, which must already have been collected."""

    def sum_scan_rows(node) -> int:
        if node.nodeName() == "AdaptiveSparkPlan":
            return sum_scan_rows(node.executedPlan())
        if node.nodeName().endswith("QueryStage"):
            return sum_scan_rows(node.plan())
        if node.nodeName().startswith("Scan"):
            return node.metrics().apply("numOutputRows").value()
        return sum(
            sum_scan_rows(node.children().apply(index))
            for index in range(node.children().size())
        )

    return sum_scan_rows(df._jdf.queryExecution().executedPlan())


def assert_distributed(df: DataFrame) -> None:
    """Assert that the plan has no cross joins, Python UDFs or unpartitioned windows."""
    plan = get_physical_plan(df)
    assert not re.search(
        "CartesianProduct|NestedLoopJoin|Python|InPandas|InArrow", plan
    ), plan
    assert not re.search(
        r"Window \[.*\n(.*(Sort|QueryStage).*\n)*.*Exchange SinglePartition", plan
    )


def measure_largest_task_share(df: DataFrame) -> float:
    """Return the fraction of rows in the largest partition of ``df``."""
    partition_sizes = Counter(
        row[0] for row in df.select(F.spark_partition_id(), "*").collect()
    )
    return max(partition_sizes.values()) / sum(partition_sizes.values())


def _collect_sorted_rows(rows: DataFrame | Iterable[Sequence]) -> list[tuple]:
    def sort_key(row: tuple) -> tuple:
        exact_values = [
            "" if isinstance(value, float | list) else repr(value) for value in row
        ]
        return exact_values, [
            f"{value + 0.0:.9e}" for value in row if isinstance(value, float)
        ]

    return sorted(
        map(tuple, rows.collect() if isinstance(rows, DataFrame) else rows),
        key=sort_key,
    )


def _values_equal(got: Any, want: Any) -> bool:
    if isinstance(got, tuple | list) and isinstance(want, tuple | list):
        return len(got) == len(want) and all(map(_values_equal, got, want))
    if isinstance(got, float) and isinstance(want, float):
        both_nan = math.isnan(got) and math.isnan(want)
        return both_nan or math.isclose(got, want, rel_tol=1e-9, abs_tol=1e-11)
    return got == want
