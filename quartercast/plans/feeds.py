"""Queries for raw feed ingestion, data quality checks and version history."""

from pyspark.sql import DataFrame, SparkSession

from quartercast.columns import EPS_FEED, INCOME_FEED
from quartercast.jobs.ingest import CsvTables, conform_eps
from quartercast.operators import csv_feed, quality, versions
from quartercast.operators.panel import join_feeds
from quartercast.plans.inputs import resolve_output_dir, read_observations
from quartercast.sources.store import StoredTable
from quartercast.sources.tables import (
    Companies,
    read_validated_feeds,
    read_feeds,
    read_table,
)


def scan_eps_csv(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load the EPS files into a typed table and return it, quarantining invalid lines."""
    return _load_feed(spark, data_dir, output_dir, EPS_FEED)


def scan_income_csv(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load the statement files into a typed table and return it, quarantining invalid lines."""
    return _load_feed(spark, data_dir, output_dir, INCOME_FEED)


def csv_load_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each file's accepted, empty and rejected lines to detect malformed deliveries."""
    return csv_feed.audit_files(read_table(spark, data_dir, "csv_lines"))


def infer_csv_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer each file's column types to detect schema drift and corrupt columns."""
    return csv_feed.infer_types(read_table(spark, data_dir, "csv_lines"))


def load_inferred_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load files of any schema cell by cell, casting values to each file's inferred types."""
    return csv_feed.typed_cells(read_table(spark, data_dir, "csv_lines"))


def validate_inputs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate both feeds' schemas, then count the rows that fail each data quality rule."""
    return quality.count_rule_failures(*read_validated_feeds(spark, data_dir))


def duplicate_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each feed's duplicate period keys, distinguishing repeated values from conflicts."""
    return quality.repeated_keys(*read_feeds(spark, data_dir))


def join_statements(
    spark: SparkSession, data_dir: str, companies: Companies = None
) -> DataFrame:
    """Join the raw feeds on company and date, without deduplicating versions."""
    return join_feeds(*read_feeds(spark, data_dir, companies))


def join_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each company's periods that the join drops because they appear in only one feed."""
    return quality.unmatched_periods(*read_feeds(spark, data_dir))


def suspect_eps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find reported EPS inconsistent with net income per share, such as a total entered as EPS."""
    return quality.contradicted_eps(read_observations(spark, data_dir))


def row_loss_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows and companies at each pipeline stage, since most stages drop rows silently."""
    return quality.stage_sizes(*read_feeds(spark, data_dir))


def approx_feed_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate how many companies reported EPS in each quarter, each year and overall."""
    return quality.reporting_companies(read_table(spark, data_dir, EPS_FEED))


def conform_report(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write EPS rows cast to the report table's types, and give a reason for each rejected row."""
    return conform_eps(
        read_table(spark, data_dir, EPS_FEED), resolve_output_dir(spark, output_dir)
    )


def previous_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each EPS version with the company's previous one, including the estimate change."""
    return versions.compare_with_previous(read_table(spark, data_dir, EPS_FEED))


def forward_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forward-fill the estimate and reported EPS across each company's versions."""
    return versions.fill_versions(read_table(spark, data_dir, EPS_FEED))


def eps_version_history(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write each EPS version's validity interval so that backtests use point-in-time data."""
    table = StoredTable(spark, f"{resolve_output_dir(spark, output_dir)}/eps_versions")
    table.overwrite(versions.validity_intervals(read_table(spark, data_dir, EPS_FEED)))
    return table.read()


def _load_feed(
    spark: SparkSession, data_dir: str, output_dir: str | None, feed: str
) -> DataFrame:
    tables = CsvTables(spark, resolve_output_dir(spark, output_dir), [feed])
    tables.load(read_table(spark, data_dir, "csv_lines"))
    return tables.typed[feed].read()
