"""Test serving models to forecasts and reports to the dashboard from one output directory."""

import pytest
from quartercast.jobs.outputs import Outputs
from quartercast.jobs.refresh import refresh_from_tables
from quartercast.model.boosting import ModelSettings
from quartercast.plans import dashboard, forecasts, models, panel
from quartercast.sources.journal import ConcurrentWriteError
from quartercast.sources.lease import Lease
from quartercast.sources.tables import get_table_path
from tests.comparing import assert_same_rows
from tests.samples import append_table_file


@pytest.fixture
def weak_model_dir(spark, tmp_path, small_dir):
    """Return a directory with the sample feeds, scenarios and a model that always predicts 50."""
    append_table_file(
        tmp_path / "data", "model_nodes", [(1, 1, 1, "leaf", 0.0, 50.0, 1.0)]
    )
    for name in ("eps_history", "income_statement", "scenarios"):
        (tmp_path / "data" / f"{name}.parquet").symlink_to(
            get_table_path(small_dir, name)
        )
    return str(tmp_path / "data")


def test_dashboard_shows_report_published_by_refresh(spark, tmp_path, small_dir):
    outputs = Outputs(spark, str(tmp_path))
    for num_trees in (1, 2):
        refresh_from_tables(
            small_dir, outputs, ModelSettings(trees=num_trees, max_depth=2)
        )
    snapshot_df = dashboard.dashboard_snapshot(spark, small_dir, outputs.path).drop(
        "position"
    )
    assert_same_rows(snapshot_df, outputs.report.read().select(snapshot_df.columns))

    panel.filled_panel(spark, small_dir, outputs.path)
    obsolete_folders = outputs.obsolete_folders()
    assert [folder.split("/")[-3] for folder in obsolete_folders] == [
        "panel",
        "model",
        "report",
        "report_quarantine",
    ]
    active_files = (
        outputs.last_complete()[0].inputFiles() + outputs.panel.read().inputFiles()
    )
    assert not any(
        folder in file for folder in obsolete_folders for file in active_files
    )


@pytest.mark.parametrize(
    "query", [panel.filled_panel, models.train_eps_model, models.promote_model]
)
def test_other_writers_are_rejected_while_lease_is_held(
    spark, tmp_path, small_dir, query
):
    with Lease(spark, str(tmp_path / "lease"), seconds=4), pytest.raises(
        ConcurrentWriteError
    ):
        query(spark, small_dir, str(tmp_path))
