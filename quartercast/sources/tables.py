"""Schemas and batch and streaming readers for the input tables.

Each table is stored in the data directory as ``<name>.parquet``, either a file or a directory.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import StructType

from quartercast.columns import CANONICAL_NAMES, COMPANY, EPS_FEED, INCOME_FEED
from quartercast.sources.files import SharedPath

SCHEMAS = {
    EPS_FEED: """
        row_id bigint, act_symbol string, date date, reported double, estimate double,
        filed_at timestamp_ntz""",
    INCOME_FEED: """
        row_id bigint, act_symbol string, date date, period string, sales double,
        net_income bigint, average_shares double, income_from_continuing_operations double,
        filed_at timestamp_ntz""",
    "csv_lines": "line_id bigint, file_name string, feed string, line_no int, line string",
    "published_report": """
        id bigint, company_symbol string, date date, reported_eps decimal(10,4),
        estimated_eps decimal(10,4), net_income bigint, sales double, average_shares double,
        income_from_continuing_operations double, predicted_eps double, difference double""",
    "scenarios": """
        scenario_id bigint, company_symbol string,
        periods array<struct<
            date: string, estimated_eps: double, net_income: double, sales: double,
            average_shares: double, income_from_continuing_operations: double>>,
        submitted_at timestamp_ntz""",
    "view_requests": """
        request_id bigint, page string, company_symbol string, dates array<date>,
        requested_at timestamp_ntz""",
    "compare_requests": """
        request_id bigint, companies array<string>, metric string, requested_at timestamp_ntz""",
    "model_nodes": """
        node_id bigint, tree_no int, slot int, feature string, threshold double,
        node_value double, tree_weight double""",
}

Companies = Sequence[str] | None
"""Company symbols to filter by, or None for all companies."""


class SchemaError(ValueError):
    """Raised when a required column is missing or has the wrong type."""


def get_table_path(data_dir: str, table_name: str) -> str:
    """Return the path of a table in the data directory."""
    return f"{str(data_dir).rstrip('/')}/{table_name}.parquet"


def normalize_column_names(df: DataFrame) -> DataFrame:
    """Rename feed columns to the canonical names that all operators expect."""
    return df.withColumnsRenamed(CANONICAL_NAMES)


def filter_by_companies(df: DataFrame, companies: Companies) -> DataFrame:
    """Filter to the given companies, or return all rows if ``companies`` is None."""
    return df if companies is None else df.filter(F.col(COMPANY).isin(list(companies)))


def read_table(
    spark: SparkSession, data_dir: str, table_name: str, companies: Companies = None
) -> DataFrame:
    """Read a table with its declared schema and canonical column names."""
    df = spark.read.schema(SCHEMAS[table_name]).parquet(
        get_table_path(data_dir, table_name)
    )
    return filter_by_companies(normalize_column_names(df), companies)


def read_feeds(
    spark: SparkSession, data_dir: str, companies: Companies = None
) -> tuple[DataFrame, DataFrame]:
    """Read the EPS history and income statement feeds without deduplicating versions."""
    return tuple(
        read_table(spark, data_dir, feed, companies) for feed in (EPS_FEED, INCOME_FEED)
    )


def read_validated_feeds(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    """Check both feeds with ``validate_table_schema``, then read them with ``read_feeds``."""
    for feed in (EPS_FEED, INCOME_FEED):
        validate_table_schema(spark, data_dir, feed)
    return read_feeds(spark, data_dir)


def validate_table_schema(spark: SparkSession, data_dir: str, table_name: str) -> None:
    """Raise ``SchemaError`` if a declared column is missing or stored with the wrong type.

    A reader with an explicit schema silently fills missing columns with nulls, so jobs that
    publish results validate the stored schema first.
    """
    actual_types = dict(spark.read.parquet(get_table_path(data_dir, table_name)).dtypes)
    errors = []
    for column in StructType.fromDDL(SCHEMAS[table_name]):
        expected_type = column.dataType.simpleString()
        # A timestamp stored as an instant is read as the equivalent UTC time.
        compatible_types = {
            expected_type,
            expected_type.replace("timestamp_ntz", "timestamp"),
        }
        if column.name not in actual_types:
            errors.append(f"column {column.name} is absent")
        elif actual_types[column.name] not in compatible_types:
            errors.append(
                f"column {column.name} is {actual_types[column.name]}, not {expected_type}"
            )
    if errors:
        raise SchemaError(f"Table {table_name} cannot be used: {'; '.join(errors)}")


def create_file_stream_reader(
    spark: SparkSession, files_per_batch: int | None
) -> DataStreamReader:
    """Create a file stream reader, optionally limited to ``files_per_batch`` files per trigger."""
    # By default the source skips files over a week older than its newest. Accept all late files.
    reader = spark.readStream.option("maxFileAge", "36500d")
    return (
        reader.option("maxFilesPerTrigger", files_per_batch)
        if files_per_batch
        else reader
    )


def stream_table(
    spark: SparkSession,
    data_dir: str,
    table_name: str,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Stream a table's files as they arrive, with the same schema as ``read_table``."""
    path = get_table_path(data_dir, table_name)
    if SharedPath(spark, path).is_file():
        # The file source accepts a directory or a glob pattern, but not a single file path.
        path = f"{path[:-1]}[{path[-1]}]"
    reader = create_file_stream_reader(spark, files_per_batch)
    return normalize_column_names(reader.schema(SCHEMAS[table_name]).parquet(path))


def stream_feeds(
    spark: SparkSession, data_dir: str, files_per_batch: int | None = None
) -> DataFrame:
    """Union both feeds into one stream, with a ``feed`` column identifying each row's source."""
    eps_df, statements_df = (
        stream_table(spark, data_dir, feed, files_per_batch).withColumn(
            "feed", F.lit(feed)
        )
        for feed in (EPS_FEED, INCOME_FEED)
    )
    return eps_df.unionByName(statements_df, allowMissingColumns=True)
