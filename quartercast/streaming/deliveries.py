"""Streaming jobs that ingest CSV files as they arrive."""

from pyspark.sql import DataFrame, SparkSession

from quartercast.jobs.ingest import CsvTables
from quartercast.operators.csv_feed import number_lines
from quartercast.sources.store import BatchId
from quartercast.streaming.job import StreamJob

_LINE_IDS_PER_BATCH = 10**12


class CsvLineIngest(StreamJob):
    """Appends a stream with the ``csv_lines`` schema to ``tables``. Files must not span batches."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        super().__init__(spark, path)
        self.tables = CsvTables(spark, path)

    def apply(self, batch_df: DataFrame, batch_id: BatchId) -> None:
        """Append valid lines to their feed's table and quarantine the rest."""
        self.tables.load(batch_df, batch_id)


class CsvFileIngest(CsvLineIngest):
    """Ingests the stream from ``stream_csv_text``. Line IDs increase across batches."""

    def apply(self, batch_df: DataFrame, batch_id: BatchId) -> None:
        """Number the lines of the batch's files, then load them."""
        super().apply(
            number_lines(batch_df, batch_id.number * _LINE_IDS_PER_BATCH), batch_id
        )
