"""Base class and helpers for streaming jobs: checkpointing, triggers and state lookups."""

from abc import ABC, abstractmethod
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from quartercast.operators.joins import lookup_join
from quartercast.sources.scratch import scratch_scope
from quartercast.sources.store import BatchId, StoredTable


class StreamJob(ABC):
    """Applies each micro-batch of a stream exactly once to the tables in one directory.

    Spark replays the unfinished batch after a restart. Every write carries its batch ID, so tables
    that have already committed the batch skip it. A job with several tables must order its writes
    so that the uncommitted ones can be recomputed on replay.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._spark = spark
        self._path = path
        self._tables: list[StoredTable] = []

    @abstractmethod
    def apply(self, batch_df: DataFrame, batch_id: BatchId) -> None:
        """Apply one micro-batch to the job's tables."""

    def start(
        self, source_df: DataFrame, interval: str | None = None
    ) -> StreamingQuery:
        """Start the query with a trigger interval (e.g. '1 minute'), or else ``availableNow``."""
        trigger = {"processingTime": interval} if interval else {"availableNow": True}
        return (
            source_df.writeStream.foreachBatch(self._on_batch)
            .option("checkpointLocation", f"{self._path}/checkpoint")
            .trigger(**trigger)
            .start()
        )

    def catch_up(self, source_df: DataFrame) -> None:
        """Process all data that has arrived since the last run, blocking until done."""
        self.start(source_df).awaitTermination()

    def _table(self, name: str, schema: str, **options: Sequence[str]) -> StoredTable:
        self._tables.append(
            StoredTable(self._spark, f"{self._path}/{name}", schema, **options)
        )
        return self._tables[-1]

    def _on_batch(self, batch_df: DataFrame, batch_number: int) -> None:
        # The query ID is tied to the checkpoint, so batch 0 of a new checkpoint is not mistaken
        # for a replay of an earlier batch.
        query_id = self._spark.sparkContext.getLocalProperty("sql.streaming.queryId")
        with scratch_scope():
            self.apply(batch_df, BatchId(query_id, batch_number))
        for table in self._tables:
            table.expire()


def find_stored_matches(
    table: StoredTable, lookup_df: DataFrame, join_keys: Sequence[str]
) -> DataFrame:
    """Return the rows of an indexed table that match ``lookup_df`` on ``join_keys``."""
    if not table.version():
        return table.read()
    candidates_df = table.read_near(lookup_df)
    return lookup_join(
        candidates_df, lookup_df.select(*join_keys).distinct(), join_keys, "left_semi"
    ).select(candidates_df.columns)


def select_new_rows(
    table: StoredTable, df: DataFrame, dedup_keys: Sequence[str]
) -> DataFrame:
    """Deduplicate ``df`` on ``dedup_keys`` and drop keys already in the indexed table."""
    existing_keys_df = find_stored_matches(table, df, dedup_keys).select(*dedup_keys)
    return df.dropDuplicates(list(dedup_keys)).join(
        existing_keys_df, list(dedup_keys), "left_anti"
    )
