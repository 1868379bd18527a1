"""Tests for refresh crash recovery, reruns, concurrent writers and incremental updates."""

import pytest
from pyspark.sql import functions as F

from quartercast.columns import COMPANY, KEY_COLUMNS, PREDICTED_EPS
from quartercast.jobs import incremental, refresh
from quartercast.jobs.outputs import Outputs, ParquetReport
from quartercast.model.boosting import ModelSettings
from quartercast.model.registry import ModelRegistry
from quartercast.model.training import NoTrainingRowsError
from quartercast.operators.report import build_report, has_long_symbol
from quartercast.plans import panel_sql
from quartercast.plans.inputs import read_panel
from quartercast.sources.journal import ConcurrentWriteError
from quartercast.sources.lease import Lease
from quartercast.sources.scratch import materialize
from quartercast.sources.tables import SchemaError, read_feeds
from tests.comparing import assert_matches_sql, assert_same_rows
from tests.samples import append_table_file

FAST_MODEL_SETTINGS = ModelSettings(trees=1, max_depth=2)


class SimulatedCrash(Exception):
    """Raised to simulate the process being killed."""


def stop(*_arguments):
    raise SimulatedCrash


def test_crash_between_writes_preserves_last_complete_run_and_rerun_succeeds(
    spark, tmp_path, awkward_dir, small_dir, monkeypatch
):
    outputs = Outputs(spark, str(tmp_path))
    refresh.refresh_from_tables(awkward_dir, outputs, FAST_MODEL_SETTINGS)
    old_panel, old_model = outputs.last_complete()
    old_report = outputs.report.read().collect()

    for crash_point in [(ModelRegistry, "activate"), (ParquetReport, "overwrite")]:
        with monkeypatch.context() as patch, pytest.raises(SimulatedCrash):
            patch.setattr(*crash_point, stop)
            refresh.refresh_from_tables(small_dir, outputs, FAST_MODEL_SETTINGS)
        panel, model = outputs.last_complete()
        assert_same_rows(panel, old_panel)
        assert model.train_rows == old_model.train_rows
        assert_same_rows(outputs.report.read(), old_report)

    refresh.refresh_from_tables(small_dir, outputs, FAST_MODEL_SETTINGS)
    panel, model = outputs.last_complete()
    assert_matches_sql(panel, small_dir, panel_sql.FILLED_PANEL)
    report = outputs.report.read()
    expected = build_report(panel, model).filter(~has_long_symbol())
    assert_same_rows(
        report.select(*KEY_COLUMNS, PREDICTED_EPS),
        expected.select(*KEY_COLUMNS, PREDICTED_EPS),
    )
    assert report.agg(F.min("id")).first()[0] > max(row.id for row in old_report)


def test_invalid_schema_fails_before_any_write(spark, tmp_path):
    append_table_file(tmp_path, "eps_history", [])
    spark.range(1).write.parquet(str(tmp_path / "income_statement.parquet"))
    with pytest.raises(SchemaError, match="income_statement"):
        refresh.refresh_from_tables(
            str(tmp_path), Outputs(spark, str(tmp_path / "out"))
        )
    assert not (tmp_path / "out").exists()


def test_empty_feeds_fail_without_committing_a_run(spark, tmp_path, empty_dir):
    outputs = Outputs(spark, str(tmp_path))
    with pytest.raises(NoTrainingRowsError):
        refresh.refresh_from_tables(empty_dir, outputs)
    assert outputs.panel.version() == 0
    with pytest.raises(FileNotFoundError, match="No refresh"):
        outputs.last_complete()


def test_concurrent_refresh_is_rejected(spark, tmp_path, small_dir):
    outputs = Outputs(spark, str(tmp_path))
    with Lease(spark, str(tmp_path / "lease"), seconds=4), pytest.raises(
        ConcurrentWriteError
    ):
        refresh.refresh_from_tables(small_dir, outputs, FAST_MODEL_SETTINGS)
    assert outputs.panel.version() == 0


def test_rebuild_writes_only_affected_companies_and_is_idempotent(
    spark, tmp_path, awkward_dir
):
    table = Outputs(spark, str(tmp_path)).panel
    is_hot = F.col(COMPANY) == "HOT"
    stale_date = F.when(is_hot, F.date_add("date", 1)).otherwise(F.col("date"))
    table.overwrite(read_panel(spark, awkward_dir).withColumn("date", stale_date))
    feeds = read_feeds(spark, awkward_dir)
    affected_companies = incremental.get_affected_companies(
        *[feed.filter(is_hot) for feed in feeds]
    )
    for _ in range(2):
        incremental.rebuild_companies(table, affected_companies, *feeds)
        assert_matches_sql(table.read(), awkward_dir, panel_sql.FILLED_PANEL)
    assert_same_rows(
        spark.read.parquet(table.folders()[-1]).select(COMPANY).distinct(), [("HOT",)]
    )
