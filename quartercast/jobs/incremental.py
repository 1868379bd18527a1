"""Incremental updates to stored tables."""

from pyspark.sql import DataFrame

from quartercast.columns import COMPANY
from quartercast.operators.joins import lookup_join
from quartercast.operators.panel import fill_panel, observations
from quartercast.operators.report import merge_reports
from quartercast.sources.store import StoredTable


def get_affected_companies(new_eps: DataFrame, new_statements: DataFrame) -> DataFrame:
    """Return the distinct non-null companies in an incoming batch."""
    return (
        new_eps.select(COMPANY)
        .union(new_statements.select(COMPANY))
        .dropna()
        .distinct()
    )


def rebuild_companies(
    panel: StoredTable, companies: DataFrame, eps: DataFrame, statements: DataFrame
) -> None:
    """Recompute the given companies from the full feeds and replace their rows in the panel.

    Each company is fully recomputed because one late-arriving row can change its entire series: a
    restatement alters every value filled from it, and a new reporting day adds rows in earlier
    years. ``panel`` must be keyed by company. This operation is idempotent.
    """
    filtered = [
        lookup_join(feed, companies, [COMPANY], "left_semi")
        for feed in (eps, statements)
    ]
    panel.add(fill_panel(observations(*filtered)))


def upsert_report(table: StoredTable, report: DataFrame) -> None:
    """Upsert a run's report into the table by company and date, recording each row's action.

    Each run rescores the full history, so the merged table is written as a complete new version.
    """
    existing_df = table.read() if table.version() else report.limit(0)
    table.overwrite(merge_reports(existing_df, report))
