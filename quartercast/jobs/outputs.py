"""Management of the output directory where a refresh stores its panel, model and report."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quartercast.columns import COMPANY, REPORT_COLUMNS, REPORT_VALUES
from quartercast.model import Model
from quartercast.model.registry import ModelRegistry
from quartercast.operators.report import (
    rejected_rows,
    storable_rows,
    with_storage_status,
)
from quartercast.sources.database import JdbcConfig, JdbcReportTable
from quartercast.sources.journal import Journal
from quartercast.sources.lease import Lease
from quartercast.sources.store import StoredTable


class ParquetReport:
    """Report table used when no database is configured. ``id`` increases in publication order."""

    def __init__(self, table: StoredTable) -> None:
        self._table = table

    def add(self, report: DataFrame) -> None:
        """Append one run's report."""
        self._table.add(self._with_ids(report))

    def overwrite(self, report: DataFrame) -> None:
        """Overwrite the table with one run's report."""
        self._table.overwrite(self._with_ids(report))

    def read(self) -> DataFrame:
        """Read the full report table."""
        return self._table.read()

    def exists(self) -> bool:
        """Return whether any report has been published to this table."""
        return self._table.version() > 0

    def _with_ids(self, report: DataFrame) -> DataFrame:
        max_id = self.read().agg(F.max("id")).first()[0] if self.exists() else None
        id_col = F.monotonically_increasing_id() + (max_id or 0) + 1
        return report.select(id_col.alias("id"), *REPORT_COLUMNS)


class Outputs:
    """Tables and models in an output directory. The report uses JDBC if ``connection`` is set."""

    def __init__(
        self, spark: SparkSession, path: str, connection: JdbcConfig | None = None
    ) -> None:
        self.spark = spark
        self.path = path
        self.panel = StoredTable(spark, f"{path}/panel", key=[COMPANY])
        # Each feature set has its own active model.
        self.models = ModelRegistry(spark, f"{path}/model")
        self.leak_free_models = ModelRegistry(spark, f"{path}/leak_free_model")
        report_table = StoredTable(spark, f"{path}/report")
        self.report = (
            JdbcReportTable(spark, connection)
            if connection
            else ParquetReport(report_table)
        )
        self.quarantine = StoredTable(spark, f"{path}/report_quarantine")
        self.forecasts = StoredTable(spark, f"{path}/forecasts")
        self._results = (report_table, self.quarantine, self.forecasts)
        self._completed = Journal(spark, f"{path}/completed")
        # SQL databases do not support NaN or infinity.
        self._must_be_finite = REPORT_VALUES if connection else ()

    def lease(self) -> Lease:
        """Return the lock that a run must hold while writing to this directory."""
        return Lease(self.spark, f"{self.path}/lease")

    def publish_report(self, report: DataFrame, append: bool) -> None:
        """Write rows that conform to the report table's column types and quarantine the rest.

        ``report`` is evaluated once per target table, so it should be materialized first.
        """
        validated_df = with_storage_status(report, self._must_be_finite)
        for table, df in (
            (self.quarantine, rejected_rows(validated_df)),
            (self.report, storable_rows(validated_df)),
        ):
            if append:
                table.add(df)
            else:
                table.overwrite(df)

    def mark_complete(self, panel_version: int, model_version: int) -> None:
        """Record a successful run with its panel and model versions.

        Older table and model versions written through this instance are then deleted.
        """
        versions = {"panel": panel_version, "model": model_version}
        self._completed.record(versions, after=self._completed.latest())
        self.panel.expire(keep=[panel_version])
        self.models.expire(keep=[model_version])
        for table in self._results:
            table.expire()

    def last_complete(self) -> tuple[DataFrame, Model]:
        """Load the panel and model from the last successful run, ignoring any later writes."""
        versions = self._completed.latest().content
        if not versions:
            raise FileNotFoundError(f"No refresh of {self.path} has succeeded yet")
        return self.panel.read(versions["panel"]), self.models.load(versions["model"])

    def obsolete_folders(self) -> list[str]:
        """List table and model paths not needed by the current state or the last successful run."""
        versions = self._completed.latest().content
        return [
            *self.panel.obsolete_folders(keep=[versions.get("panel", 0)]),
            *self.models.obsolete_folders(keep=[versions.get("model", 0)]),
            *self.leak_free_models.obsolete_folders(),
            *(path for table in self._results for path in table.obsolete_folders()),
        ]
