"""Streams give the batch answer however their rows are batched, and wherever they are stopped."""

import datetime as dt
from collections import Counter
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from quartercast.plans import feeds_sql, forecasts_sql, panel_sql, streams, streams_sql
from quartercast.sources.scratch import materialize
from quartercast.sources.store import StoredTable
from quartercast.sources.tables import stream_feeds, stream_table
from quartercast.streaming import feeds
from tests.comparing import assert_matches_sql
from tests.samples import day, append_table_file

BOTH_FEEDS = ["eps_history", "income_statement"]

# Each query with the tables that it streams and the SQL that it must equal.
CASES = [
    (streams.stream_csv_ingest, ["csv_lines"], feeds_sql.CSV_LINE_STATUSES),
    (streams.stream_eps_upsert, ["eps_history"], streams_sql.CURRENT_EPS),
    (streams.stream_statement_join, BOTH_FEEDS, streams_sql.STATEMENT_PAIRS),
    (streams.stream_filled_panel, BOTH_FEEDS, panel_sql.FILLED_PANEL),
    (streams.stream_weekly_surprises, ["eps_history"], streams_sql.WEEKLY_SURPRISES),
    (streams.stream_scenario_forecast, ["scenarios"], forecasts_sql.SCENARIO_FORECAST),
    (streams.stream_error_monitor, ["published_report"], streams_sql.COMPANY_ERRORS),
]


def split_into_two_batches(name, rows):
    """Two deliveries that part copies and partners from each other, but keep CSV files whole."""
    if name == "csv_lines":
        return [[row for row in rows if len(row[1]) % 2 == half] for half in (0, 1)]
    return rows[::2], rows[1::2]


@pytest.mark.parametrize(
    ("query", "streamed", "sql"), CASES, ids=[query.__name__ for query, _, _ in CASES]
)
def test_stream_equals_batch_after_each_delivery_despite_a_stop(
    spark, tmp_path, awkward_tables, monkeypatch, query, streamed, sql
):
    data_dir = str(tmp_path / "data")
    output_dir = str(tmp_path / "out")
    for name, rows in awkward_tables.items():
        append_table_file(
            data_dir,
            name,
            split_into_two_batches(name, rows)[0] if name in streamed else rows,
        )
    assert_matches_sql(query(spark, data_dir, output_dir), data_dir, sql)

    for name in streamed:
        append_table_file(
            data_dir, name, split_into_two_batches(name, awkward_tables[name])[1]
        )
    add = StoredTable.add

    def add_then_stop(*arguments):
        add(*arguments)
        raise RuntimeError("stopped after the batch's first write")

    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="stopped"
    ):
        patch.setattr(StoredTable, "add", add_then_stop)
        query(spark, data_dir, output_dir)
    assert_matches_sql(query(spark, data_dir, output_dir), data_dir, sql)

    writes = Counter(
        entry.parent for entry in Path(output_dir).glob("*/journal/*.json")
    )
    assert set(writes.values()) == {2}


def test_a_running_stream_takes_files_in_batches_as_they_land(
    spark, tmp_path, awkward_tables
):
    data_dir = str(tmp_path / "data")
    rows = awkward_tables["eps_history"]
    append_table_file(data_dir, "eps_history", rows[0::3])
    append_table_file(data_dir, "eps_history", rows[1::3])
    job = feeds.EpsUpsertJob(spark, str(tmp_path / "out"))
    query = job.start(
        stream_table(spark, data_dir, "eps_history", files_per_batch=1), "1 second"
    )
    try:
        query.processAllAvailable()
        append_table_file(data_dir, "eps_history", rows[2::3])
        query.processAllAvailable()
    finally:
        query.stop()
    assert job.current.version() == 3
    assert_matches_sql(job.current.read(), data_dir, streams_sql.CURRENT_EPS)


def test_one_more_version_of_a_hot_period_stages_only_its_partners(
    spark, tmp_path, monkeypatch
):
    data_dir = str(tmp_path)
    key = ("HOT", day("2024-03-31"))
    filed = dt.datetime(2024, 5, 1)
    append_table_file(
        data_dir,
        "eps_history",
        [(number, *key, 1.0, 1.0, filed) for number in range(500)],
    )
    append_table_file(
        data_dir, "income_statement", [(0, *key, "Quarter", 1.0, 1, 1.0, 1.0, filed)]
    )
    job = feeds.StatementJoinJob(spark, str(tmp_path / "out"))
    job.catch_up(stream_feeds(spark, data_dir))
    staged = []

    def count_and_materialize(df):
        staged.append(df.count())
        return materialize(df)

    monkeypatch.setattr(feeds, "materialize", count_and_materialize)
    append_table_file(data_dir, "eps_history", [(500, *key, 2.0, 1.0, filed)])
    job.catch_up(stream_feeds(spark, data_dir))
    assert job.pairs.read().count() == 501
    assert staged == [1, 1]
