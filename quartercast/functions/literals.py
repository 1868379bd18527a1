"""Helpers to convert column names and small Python values to Spark expressions and DataFrames."""

import json
from collections.abc import Iterable, Mapping
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, StructType

ColumnOrName = Column | str


def as_column(value: ColumnOrName) -> Column:
    """Convert a column name to a Column, or return an existing Column unchanged."""
    return F.col(value) if isinstance(value, str) else value


def named(columns: Mapping[str, Column]) -> list[Column]:
    """Alias each expression in the mapping with its key."""
    return [expr.alias(name) for name, expr in columns.items()]


def constant(value: Any, data_type: DataType | str) -> Column:
    """Build a nested literal that is sent to the JVM in one call and constant-folded there."""
    return F.from_json(F.lit(json.dumps(value)), data_type)


def create_literal_df(
    spark: SparkSession, rows: Iterable[tuple], schema: StructType | str
) -> DataFrame:
    """Create a small DataFrame without starting a Python worker, unlike ``createDataFrame``."""
    row_type = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [dict(zip(row_type.names, row, strict=True)) for row in rows]
    df = spark.range(1, numPartitions=1).select(
        F.inline(constant(records, ArrayType(row_type)))
    )
    return df if records else df.limit(0)
