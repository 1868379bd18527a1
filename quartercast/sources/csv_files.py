"""Read incoming CSV files as raw text lines for ``operators.csv_feed`` to number and parse."""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader

from quartercast.sources.tables import create_file_stream_reader


def read_csv_text(spark: SparkSession, paths: Mapping[str, str]) -> DataFrame:
    """Read text lines from each feed's path, which may be a file, a folder or a glob pattern.

    Large files are split across tasks; ``block`` is the byte offset of the split containing a line.
    """
    return _read_feed_lines(spark.read, paths)


def stream_csv_text(
    spark: SparkSession, folders: Mapping[str, str], files_per_batch: int | None = None
) -> DataFrame:
    """Stream lines from files that land in each feed's folder, in the ``read_csv_text`` schema."""
    return _read_feed_lines(create_file_stream_reader(spark, files_per_batch), folders)


def _read_feed_lines(
    reader: DataFrameReader | DataStreamReader, paths: Mapping[str, str]
) -> DataFrame:
    feed_dfs = [
        reader.text(path).select(
            F.col("_metadata.file_path").alias("file_name"),
            F.lit(feed).alias("feed"),
            F.col("_metadata.file_block_start").alias("block"),
            F.col("value").alias("line"),
        )
        for feed, path in paths.items()
    ]
    return reduce(DataFrame.union, feed_dfs)
