"""Tests for journaled tables, the commit journal, leases and scratch storage."""

import time
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from quartercast.session import run_concurrently
from quartercast.sources import scratch, store
from quartercast.sources.journal import ConcurrentWriteError, Journal
from quartercast.sources.lease import Lease
from quartercast.sources.store import BatchId, StoredTable
from quartercast.sources.tables import SchemaError, validate_table_schema
from tests.comparing import assert_same_rows, get_physical_plan, count_scanned_rows
from tests.samples import create_df

SCHEMA = "name string, value int"


@pytest.fixture
def path(tmp_path):
    return str(tmp_path / "stored")


@pytest.fixture
def rows(spark):
    return lambda *values: create_df(spark, values, SCHEMA)


def test_overwrite_replaces_rows_and_retains_old_versions(spark, path, rows):
    table = StoredTable(spark, path)
    first_version = table.overwrite(rows(("a", 1), ("b", 2)))
    table.overwrite(table.read().filter("name = 'b'"))
    assert_same_rows(StoredTable(spark, path).read(), [("b", 2)])
    assert_same_rows(table.read(first_version), [("a", 1), ("b", 2)])


def test_unwritten_table_reads_empty_with_schema_and_raises_without(spark, path):
    assert StoredTable(spark, path, SCHEMA).read().collect() == []
    with pytest.raises(FileNotFoundError):
        StoredTable(spark, path).read()


def test_failed_write_leaves_table_unchanged(spark, path, rows):
    table = StoredTable(spark, path)
    table.overwrite(rows(("a", 1)))
    error_col = F.when(F.col("id") < 90, F.col("id")).otherwise(
        F.raise_error("stopped")
    )
    with pytest.raises(PySparkException, match="stopped"):
        table.overwrite(
            spark.range(100).select(F.lit("b").alias("name"), error_col.alias("value"))
        )
    assert_same_rows(table.read(), [("a", 1)])


def test_add_is_idempotent_per_batch_id(spark, path, rows):
    table = StoredTable(spark, path)
    for value, batch in enumerate(
        [BatchId("x", 0), BatchId("x", 0), BatchId("x", 1), BatchId("y", 0)]
    ):
        table.add(rows(("a", value)), batch)
    assert_same_rows(table.read(), [("a", 0), ("a", 2), ("a", 3)])


def test_upsert_replaces_rows_by_key_without_rewriting_base_segment(
    spark, path, rows, monkeypatch
):
    monkeypatch.setattr(store, "MAX_SEGMENTS", 3)
    table = StoredTable(spark, path, key=["name"], index=["name"])
    base_rows = [(f"name{i}", i) for i in range(5000)]
    table.overwrite(rows(*base_rows, ("a", 0), ("a", 1), ("b", 0)))
    (base_folder,) = table.folders()
    for updates in ([("a", 2)], [("b", 1), ("b", 2)], [], [("a", 3), ("c", None)]):
        table.add(rows(*updates))
    expected = [*base_rows, ("a", 3), ("b", 1), ("b", 2), ("c", None)]
    assert_same_rows(StoredTable(spark, path).read(), expected)
    assert table.folders()[0] == base_folder
    assert len(table.folders()) <= 3


def test_selective_lookup_scans_small_fraction_of_large_table(spark, path):
    table = StoredTable(spark, path, key=["id"], index=["id"])
    table.add(spark.range(500_000))
    table.add(spark.range(0))
    lookup_keys = spark.range(0, 500_000, 10_000)
    result = table.read_near(lookup_keys)
    assert_same_rows(result, lookup_keys)
    assert 50 <= count_scanned_rows(result) < 0.03 * 500_000
    assert table.read_near(spark.range(0)).isEmpty()
    assert table.read_near(spark.range(store.MAX_LOOKUPS + 1)).count() == 500_000


def test_large_lookup_is_split_across_scans_if_table_is_large_enough(
    spark, path, monkeypatch
):
    table = StoredTable(spark, path, key=["id"], index=["id"])
    table.add(spark.range(2_000_000).withColumn("is_new", F.lit(False)))
    table.add(spark.range(0, 2_000_000, 3200).withColumn("is_new", F.lit(True)))
    lookup_keys = spark.range(0, 2_000_000, 1600)
    assert table.read_near(lookup_keys).count() == 2_000_000

    monkeypatch.setattr(store, "BYTES_PER_SCAN", 1 << 20)
    result = table.read_near(lookup_keys)
    assert_same_rows(result, lookup_keys.withColumn("is_new", F.col("id") % 3200 == 0))
    assert count_scanned_rows(result) < 0.15 * 2_000_000


def test_read_scans_each_segment_at_most_twice_and_joins_once(spark, path, rows):
    table = StoredTable(spark, path, key=["name"])
    for value in range(store.MAX_SEGMENTS):
        table.add(rows(("always", value), (f"parity{value % 2}", value)))
    plan = get_physical_plan(table.read())
    assert (plan.count("FileScan"), plan.count("Join")) == (
        2 * store.MAX_SEGMENTS - 1,
        1,
    )
    assert_same_rows(table.read(), [("always", 7), ("parity0", 6), ("parity1", 7)])


def test_writer_expires_only_its_own_superseded_segments(spark, path, rows):
    StoredTable(spark, path).overwrite(rows(("earlier run", 0)))
    (other_writer_folder,) = StoredTable(spark, path).folders()
    table = StoredTable(spark, path)
    pinned = table.overwrite(rows(("pinned", 0)))
    for value in range(10):
        latest = table.overwrite(rows(("a", value)))
        table.expire(keep=[pinned])
    assert len(list(Path(path, "segments").iterdir())) == 4
    retained_rows = [
        table.read(version).first() for version in (1, pinned, latest - 1, latest)
    ]
    assert retained_rows == [("earlier run", 0), ("pinned", 0), ("a", 8), ("a", 9)]
    assert other_writer_folder in table.obsolete_folders(keep=[pinned])
    assert len(table.obsolete_folders(keep=[pinned])) == 2


def test_latest_entry_is_found_for_any_journal_length(spark, path):
    journal = Journal(spark, path)
    for entry_number in range(18):
        assert journal.latest().number == entry_number
        journal.record({}, after=journal.latest())


def test_exactly_one_concurrent_writer_commits(spark, path):
    journal = Journal(spark, path)
    base_entry = journal.latest()

    def try_commit(writer_id):
        try:
            return journal.record({"writer": writer_id}, after=base_entry)
        except ConcurrentWriteError:
            return None

    committed_entries = [
        entry for entry in run_concurrently(spark, try_commit, range(8)) if entry
    ]
    assert committed_entries == [journal.latest()]


def test_lease_is_exclusive_until_released(spark, path):
    with Lease(spark, path, seconds=4):
        with pytest.raises(ConcurrentWriteError), Lease(spark, path):
            pytest.fail("two runs held the lease")
    with pytest.raises(ZeroDivisionError), Lease(spark, path, seconds=3600):
        raise ZeroDivisionError
    with Lease(spark, path) as lease:
        lease.renew()


def test_stale_lease_is_acquired_after_expiry(spark, path):
    journal = Journal(spark, path)
    journal.record({"seconds": 1}, after=journal.latest())
    start_time = time.monotonic()
    with Lease(spark, path):
        assert time.monotonic() - start_time >= 1


def test_lost_lease_cannot_be_renewed(spark, path):
    journal = Journal(spark, path)
    with Lease(spark, path) as lease:
        new_holder_entry = journal.record({"seconds": 60}, after=journal.latest())
        with pytest.raises(ConcurrentWriteError):
            lease.renew()
    assert journal.latest() == new_holder_entry


def test_scratch_uses_checkpoint_dir_and_scope_removes_only_its_own_folders(
    spark, rows
):
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    materialized_df = scratch.materialize(rows(("a", 1)))
    assert all(str(checkpoint_dir) in file for file in materialized_df.inputFiles())
    with scratch.scratch_scope():
        scoped_dir = Path(scratch.create_scratch_folder(spark, "passing"))
        assert scoped_dir.is_dir()
    assert not scoped_dir.exists()
    assert_same_rows(materialized_df, [("a", 1)])


def test_cluster_without_checkpoint_dir_is_rejected():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.ensure_checkpoint_root(SimpleNamespace(sparkContext=context, conf={}))


def test_schema_validation_reports_all_errors(spark, tmp_path, small_dir):
    eps_df = spark.read.parquet(f"{small_dir}/eps_history.parquet")
    invalid_df = eps_df.drop("estimate").withColumn(
        "date", F.col("date").cast("string")
    )
    invalid_df.write.parquet(str(tmp_path / "eps_history.parquet"))
    with pytest.raises(
        SchemaError, match="date is string, not date; column estimate is absent"
    ):
        validate_table_schema(spark, str(tmp_path), "eps_history")
