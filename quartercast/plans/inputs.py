"""Input readers and output helpers shared by the queries.

Queries that take an ``output_dir`` use its published report and active model. If either does not
exist yet, they fall back to ``published_report`` or ``model_nodes`` in ``data_dir``. Queries that
take ``companies`` read only the rows for those symbols.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from quartercast.jobs.outputs import Outputs
from quartercast.model.ensemble import TreeEnsemble
from quartercast.operators.panel import fill_panel, observations
from quartercast.sources.database import JdbcConfig, JdbcReportTable
from quartercast.sources.scratch import materialize, create_scratch_folder
from quartercast.sources.tables import (
    Companies,
    filter_by_companies,
    read_feeds,
    read_table,
)


def read_observations(
    spark: SparkSession, data_dir: str, companies: Companies = None
) -> DataFrame:
    """Read both feeds and return the current observation for each company and period."""
    return observations(*read_feeds(spark, data_dir, companies))


def read_panel(
    spark: SparkSession, data_dir: str, companies: Companies = None
) -> DataFrame:
    """Read both feeds and build the forward-filled panel."""
    return fill_panel(read_observations(spark, data_dir, companies))


def read_published(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    companies: Companies = None,
    steady: Sequence[str] = (),
) -> DataFrame:
    """Read the report published by earlier runs, from the database if one is configured.

    Filters and column selection are pushed down to the database. Because the database may change
    between scans, a query that needs consistent reads should list its columns in ``steady``. Only
    those columns are then materialized, as a single snapshot.
    """
    if jdbc_config := JdbcConfig.from_settings(spark):
        df = filter_by_companies(JdbcReportTable(spark, jdbc_config).read(), companies)
        return materialize(df.select(*steady)) if steady else df
    if output_dir and (report := Outputs(spark, output_dir).report).exists():
        return filter_by_companies(report.read(), companies)
    return read_table(spark, data_dir, "published_report", companies)


def read_saved_model(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> TreeEnsemble:
    """Load the active model in ``output_dir``, falling back to ``model_nodes`` in ``data_dir``."""
    if output_dir and (registry := Outputs(spark, output_dir).models).version():
        return registry.load()
    return TreeEnsemble.from_table(read_table(spark, data_dir, "model_nodes"))


def resolve_output_dir(spark: SparkSession, output_dir: str | None) -> str:
    """Return ``output_dir`` if set, otherwise create a directory in the shared scratch space."""
    return output_dir or create_scratch_folder(spark, "output")


def open_outputs(
    spark: SparkSession, output_dir: str | None, jdbc_config: JdbcConfig | None = None
) -> Outputs:
    """Open the outputs in the directory returned by ``resolve_output_dir``.

    The report is stored in the given or configured database, if there is one.
    """
    resolved_config = jdbc_config or JdbcConfig.from_settings(spark)
    return Outputs(spark, resolve_output_dir(spark, output_dir), resolved_config)
