"""Ingestion of incoming rows into typed tables, with a quarantine for invalid rows."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quartercast.columns import CANONICAL_NAMES, ESTIMATE, KEY_COLUMNS, LABEL
from quartercast.operators import csv_feed, report
from quartercast.sources.csv_files import read_csv_text
from quartercast.sources.scratch import cached
from quartercast.sources.store import BatchId, StoredTable

_REJECTED_SCHEMA = "line_id bigint, file_name string, feed string, line_no int, line string, reason string"


class CsvTables:
    """One typed table per feed, plus a shared quarantine table for rejected lines."""

    def __init__(
        self, spark: SparkSession, path: str, feeds: Sequence[str] = csv_feed.FEEDS
    ) -> None:
        self.typed = {
            feed: StoredTable(spark, f"{path}/{feed}", _build_feed_schema(feed))
            for feed in feeds
        }
        self.quarantine = StoredTable(
            spark, f"{path}/line_quarantine", _REJECTED_SCHEMA
        )

    def load(self, lines: DataFrame, batch_id: BatchId | None = None) -> None:
        """Parse the lines once and overwrite the tables, or append if ``batch_id`` is given."""
        with cached(csv_feed.parse_lines(lines, list(self.typed))) as parsed_df:
            targets = {
                t: csv_feed.accepted_rows(parsed_df, feed)
                for feed, t in self.typed.items()
            }
            targets[self.quarantine] = csv_feed.rejected_lines(parsed_df)
            for table, df in targets.items():
                if batch_id:
                    table.add(df, batch_id)
                else:
                    table.overwrite(df)

    def line_statuses(self) -> DataFrame:
        """Return each stored line's ingestion status, with company and date for accepted lines."""
        result = self.quarantine.read().select(
            "line_id", "feed", F.col("reason").alias("status")
        )
        for feed, table in self.typed.items():
            status_cols = {"feed": F.lit(feed), "status": F.lit(csv_feed.ACCEPTED)}
            accepted_df = (
                table.read().select("line_id", *KEY_COLUMNS).withColumns(status_cols)
            )
            result = result.unionByName(accepted_df, allowMissingColumns=True)
        return result


def read_typed_csv(
    spark: SparkSession, path: str, types: Mapping[str, str] | None = None
) -> DataFrame:
    """Read CSV files that share a schema, using the given ``types`` or inferring them.

    The path may be a file, a directory or a glob pattern. Empty and malformed lines are
    skipped.
    """
    return csv_feed.typed_table(
        csv_feed.number_lines(read_csv_text(spark, {"any": path})), types
    )


def conform_eps(eps: DataFrame, output_dir: str) -> DataFrame:
    """Write EPS rows using the report table's column types and quarantine incompatible rows.

    Returns all rows read back from storage with their ``status``. Rejected rows have null EPS values.
    """
    spark = eps.sparkSession
    conformed = StoredTable(spark, f"{output_dir}/conformed_eps")
    quarantine = StoredTable(spark, f"{output_dir}/eps_quarantine")
    deduped_df = eps.select("row_id", *KEY_COLUMNS, LABEL, ESTIMATE).distinct()
    validated_df = report.with_storage_status(deduped_df)
    # The status filters are pushed below the shuffle, so each write shuffles only its own rows.
    conformed.overwrite(report.storable_rows(validated_df))
    quarantine.overwrite(report.rejected_rows(validated_df))
    return (
        conformed.read()
        .withColumn(report.STATUS, F.lit(report.STATUS_OK))
        .unionByName(quarantine.read().drop(LABEL, ESTIMATE), allowMissingColumns=True)
    )


def _build_feed_schema(feed: str) -> str:
    column_types = csv_feed.FEED_COLUMNS[feed].items()
    columns = [
        f"{CANONICAL_NAMES.get(name, name)} {data_type}"
        for name, data_type in column_types
    ]
    return ", ".join(["line_id bigint", *columns])
