"""Streaming jobs for the EPS and income statement feeds."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quartercast.columns import (
    COMPANY,
    EPS_FEED,
    ESTIMATE,
    INCOME_FEED,
    KEY_COLUMNS,
    LABEL,
    NET_INCOME,
    VERSION_COLUMNS,
)
from quartercast.functions.dates import week_start
from quartercast.functions.numbers import finite_or_null
from quartercast.operators.joins import many_to_many_join
from quartercast.operators.panel import (
    current_versions,
    fill_panel,
    matched_periods,
    union_feed_versions,
)
from quartercast.operators.versions import (
    is_quarterly,
    drop_null_keys,
    latest_per_group,
)
from quartercast.sources.scratch import materialize
from quartercast.sources.store import BatchId
from quartercast.streaming.job import StreamJob, select_new_rows, find_stored_matches

_PERIOD = "company_symbol string, date date"
_VERSION = "filed_at timestamp_ntz, row_id bigint"
_EPS = "reported_eps double, estimated_eps double"
_STATEMENT = """
    net_income bigint, sales double, average_shares double,
    income_from_continuing_operations double"""
_PAIRED = f"{_PERIOD}, reported_eps double, net_income bigint, sales double"


class EpsUpsertJob(StreamJob):
    """Maintains the ``current`` table with the latest EPS version per company and date."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        super().__init__(spark, path)
        schema = f"{_PERIOD}, {_EPS}, {_VERSION}"
        self.current = self._table("current", schema, key=KEY_COLUMNS, index=[COMPANY])

    def apply(self, batch_df: DataFrame, batch_id: BatchId) -> None:
        """Upsert the batch's periods. A late-arriving version never overwrites a newer one."""
        incoming_df = drop_null_keys(batch_df)
        candidates_df = incoming_df.unionByName(
            find_stored_matches(self.current, incoming_df, KEY_COLUMNS)
        )
        self.current.add(
            latest_per_group(candidates_df, KEY_COLUMNS, VERSION_COLUMNS), batch_id
        )


class StatementJoinJob(StreamJob):
    """Maintains ``pairs``, a many-to-many join of EPS reports and quarterly statements by period.

    Consumes the stream from ``stream_feeds``. Either side may arrive first, with unbounded delay.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        super().__init__(spark, path)
        self.pairs = self._table(
            "pairs", f"eps_row_id bigint, income_row_id bigint, {_PAIRED}"
        )
        schema = f"feed string, row_id bigint, {_PAIRED}"
        self._received = self._table("received", schema, index=KEY_COLUMNS)

    def apply(self, batch_df: DataFrame, batch_id: BatchId) -> None:
        """Append pairs that include at least one new row, then add the new rows to join state."""
        joinable_df = drop_null_keys(batch_df).filter(
            F.col(LABEL).isNotNull() | is_quarterly()
        )
        incoming_df = joinable_df.select(
            "feed", "row_id", *KEY_COLUMNS, LABEL, NET_INCOME, "sales"
        )
        new_df = materialize(
            select_new_rows(self._received, incoming_df, ["row_id", "feed"])
        )
        other_feed = F.when(F.col("feed") == EPS_FEED, INCOME_FEED).otherwise(EPS_FEED)
        lookup_df = new_df.withColumn("feed", other_feed)
        stored_df = materialize(
            find_stored_matches(self._received, lookup_df, [*KEY_COLUMNS, "feed"])
        )
        self.pairs.add(
            _join_eps_to_statements(new_df, stored_df.unionByName(new_df)).union(
                _join_eps_to_statements(stored_df, new_df)
            ),
            batch_id,
        )
        self._received.add(new_df, batch_id)


class PanelUpdateJob(StreamJob):
    """Maintains the ``panel`` table as the filled panel of all rows received so far.

    Consumes the stream from ``stream_feeds``.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        super().__init__(spark, path)
        schema = f"{_PERIOD}, {_EPS}, {_STATEMENT}, reported_eps_filled double"
        self.panel = self._table("panel", schema, key=[COMPANY])
        schema = f"""
            {_PERIOD}, eps struct<{_VERSION}, {_EPS}>, statement struct<{_VERSION}, {_STATEMENT}>"""
        self._current = self._table("current", schema, key=[COMPANY], index=[COMPANY])

    def apply(self, batch_df: DataFrame, batch_id: BatchId) -> None:
        """Merge the batch into the latest versions and rebuild the panel for affected companies."""
        versions_df = union_feed_versions(
            _filter_by_feed(batch_df, EPS_FEED), _filter_by_feed(batch_df, INCOME_FEED)
        )
        stored_df = find_stored_matches(self._current, versions_df, [COMPANY])
        current_df = materialize(current_versions(versions_df.unionByName(stored_df)))
        self.panel.add(fill_panel(matched_periods(current_df)), batch_id)
        self._current.add(current_df, batch_id)


class WeeklySurprisesJob(StreamJob):
    """Maintains the ``weekly`` table of filing, report, beat and miss counts per filing week."""

    _COUNTS = ("filings", "reports", "beats", "misses")

    def __init__(self, spark: SparkSession, path: str) -> None:
        super().__init__(spark, path)
        schema = ", ".join(
            ["week_start date", *[f"{name} bigint" for name in self._COUNTS]]
        )
        self.weekly = self._table("weekly", schema, key=["week_start"])
        self._counted = self._table("counted", "row_id bigint", index=["row_id"])

    def apply(self, batch_df: DataFrame, batch_id: BatchId) -> None:
        """Add unseen rows to the weekly totals, then record their IDs for deduplication."""
        filings_df = batch_df.select(
            week_start("filed_at").alias("week_start"), "row_id", LABEL, ESTIMATE
        )
        new_df = materialize(select_new_rows(self._counted, filings_df, ["row_id"]))
        reported = finite_or_null(LABEL)
        estimate = finite_or_null(ESTIMATE)
        batch_counts_df = new_df.groupBy("week_start").agg(
            F.count("*").alias("filings"),
            F.count(reported).alias("reports"),
            F.count_if(reported > estimate).alias("beats"),
            F.count_if(reported < estimate).alias("misses"),
        )
        counts_by_week = batch_counts_df.unionByName(self.weekly.read()).groupBy(
            "week_start"
        )
        self.weekly.add(
            counts_by_week.agg(*[F.sum(name).alias(name) for name in self._COUNTS]),
            batch_id,
        )
        self._counted.add(new_df, batch_id)


def _filter_by_feed(df: DataFrame, feed: str) -> DataFrame:
    return df.filter(F.col("feed") == feed)


def _join_eps_to_statements(
    eps_source_df: DataFrame, statement_source_df: DataFrame
) -> DataFrame:
    row_id = F.col("row_id")
    return many_to_many_join(
        _filter_by_feed(eps_source_df, EPS_FEED).select(
            row_id.alias("eps_row_id"), *KEY_COLUMNS, LABEL
        ),
        _filter_by_feed(statement_source_df, INCOME_FEED).select(
            row_id.alias("income_row_id"), *KEY_COLUMNS, NET_INCOME, "sales"
        ),
        KEY_COLUMNS,
    )
