"""Build a gap-free time series per company from the EPS and statement feeds.

After deduplicating versions, a company has at most one row per calendar day, however often it
files. That bound makes the regular per-company windows in this module safe on skewed feeds. They
share one partitioning, so calendar completion, forward fill and features need only one shuffle.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from quartercast.columns import (
    COMPANY,
    DATE,
    ESTIMATE,
    FILLED_LABEL,
    KEY_COLUMNS,
    LABEL,
    MEASURES,
    OBSERVATION_COLUMNS,
    PANEL_COLUMNS,
    STATEMENT_MEASURES,
    VERSION_COLUMNS,
)
from quartercast.functions.dates import (
    build_date,
    month_day,
    split_month_day,
    years_between,
)
from quartercast.functions.literals import ColumnOrName, named
from quartercast.operators.joins import many_to_many_join
from quartercast.operators.versions import is_quarterly, drop_null_keys

OBSERVED = "observed"

# Maps each forward-filled panel column to its source column.
_FILL_COLUMNS = {**{name: name for name in MEASURES}, FILLED_LABEL: LABEL}


def company_window() -> WindowSpec:
    """Return a window partitioned by company and ordered by date."""
    return Window.partitionBy(COMPANY).orderBy(DATE)


def forward_filled(value: ColumnOrName) -> Column:
    """Forward-fill nulls within each company, with no age limit. NaN is not treated as missing."""
    window = company_window().rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return F.last(value, ignorenulls=True).over(window)


def join_feeds(eps: DataFrame, statements: DataFrame) -> DataFrame:
    """Join the feeds on company and exact date, keeping all versions and period types."""
    row_id = F.col("row_id")
    return many_to_many_join(
        drop_null_keys(eps).select(
            *KEY_COLUMNS, LABEL, ESTIMATE, row_id.alias("_report")
        ),
        drop_null_keys(statements).select(
            *KEY_COLUMNS, *STATEMENT_MEASURES, row_id.alias("_statement")
        ),
        KEY_COLUMNS,
    ).drop("_report", "_statement")


def observations(
    eps: DataFrame,
    statements: DataFrame,
    version: Sequence[str] = VERSION_COLUMNS,
    **aggregates: Column
) -> DataFrame:
    """Match the latest EPS record to the latest quarterly statement for each company and date.

    A single aggregation deduplicates the versions and matches the feeds. Map-side partial
    aggregation means even a period with very many versions shuffles only one row per task. Extra
    ``aggregates`` over a period's ``union_feed_versions`` rows are computed in the same pass.
    """
    latest_df = current_versions(
        union_feed_versions(eps, statements, version), **aggregates
    )
    return matched_periods(latest_df, *aggregates)


def union_feed_versions(
    eps: DataFrame, statements: DataFrame, version: Sequence[str] = VERSION_COLUMNS
) -> DataFrame:
    """Union the feeds into keyed rows with either an ``eps`` or a quarterly ``statement`` struct.

    The structs start with the ``version`` columns, so newer versions compare as greater.
    """
    eps_versions = eps.select(
        *KEY_COLUMNS, F.struct(*version, LABEL, ESTIMATE).alias("eps")
    )
    statement_versions = statements.filter(is_quarterly()).select(
        *KEY_COLUMNS, F.struct(*version, *STATEMENT_MEASURES).alias("statement")
    )
    return drop_null_keys(
        eps_versions.unionByName(statement_versions, allowMissingColumns=True)
    )


def current_versions(versions: DataFrame, **aggregates: Column) -> DataFrame:
    """Reduce ``union_feed_versions`` output to one row per key, with each feed's latest struct.

    Without extra ``aggregates`` the result has the same schema as the input, so it can be
    re-aggregated incrementally with later rows.
    """
    latest_cols = [F.max(name).alias(name) for name in ("eps", "statement")]
    return versions.groupBy(*KEY_COLUMNS).agg(*latest_cols, *named(aggregates))


def matched_periods(latest_df: DataFrame, *extra_cols: str) -> DataFrame:
    """Flatten the ``current_versions`` rows present in both feeds, keeping any ``extra_cols``."""
    matched_df = latest_df.filter(
        F.col("eps").isNotNull() & F.col("statement").isNotNull()
    )
    return matched_df.select(*KEY_COLUMNS, "eps.*", "statement.*", *extra_cols).select(
        *OBSERVATION_COLUMNS, *extra_cols
    )


def period_presence(eps: DataFrame, statements: DataFrame) -> DataFrame:
    """Return each company and date in either feed, with ``has_eps`` and ``has_statement`` flags."""
    tagged_df = eps.select(*KEY_COLUMNS, F.lit(True).alias("is_eps")).union(
        statements.filter(is_quarterly()).select(*KEY_COLUMNS, F.lit(False))
    )
    return (
        drop_null_keys(tagged_df)
        .groupBy(*KEY_COLUMNS)
        .agg(
            F.max("is_eps").alias("has_eps"),
            F.max(~F.col("is_eps")).alias("has_statement"),
        )
    )


def observed_dates(eps: DataFrame, statements: DataFrame) -> DataFrame:
    """Return the keys of ``observations`` without reading or sorting any value columns."""
    presence_df = period_presence(eps, statements)
    return presence_df.filter(F.col("has_eps") & F.col("has_statement")).select(
        *KEY_COLUMNS
    )


def company_date_ranges(observed_df: DataFrame) -> DataFrame:
    """Return each company's date range and anchors (the month-day pairs it reports on)."""
    anchors = F.sort_array(F.collect_set(month_day(DATE)))
    labels = F.transform(
        anchors, lambda day: F.format_string("%02d-%02d", *split_month_day(day))
    )
    return observed_df.groupBy(COMPANY).agg(
        F.min(DATE).alias("first_date"),
        F.max(DATE).alias("last_date"),
        F.year(F.min(DATE)).alias("start_year"),
        F.year(F.max(DATE)).alias("end_year"),
        F.count("*").alias("observed_dates"),
        F.array_join(labels, ",").alias("anchors"),
    )


def anchor_counts(observed_df: DataFrame) -> DataFrame:
    """Count the ``years`` in which each company reported on a given month and day."""
    anchor_cols = F.month(DATE).alias("month"), F.dayofmonth(DATE).alias("day")
    return observed_df.groupBy(COMPANY, *anchor_cols).agg(F.count("*").alias("years"))


def complete_calendar(observed_df: DataFrame) -> DataFrame:
    """Insert a row of nulls for each missed report and add an ``observed`` flag.

    Between its first and last date, a company is expected to report on every month and day it has
    ever reported on. Each observation is exploded into the expected dates up to the next one, which
    avoids building a separate date spine and joining the observations back to it.
    """
    window = company_window()
    unbounded_window = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    calendar_cols = {
        "_anchors": F.collect_set(month_day(DATE)).over(unbounded_window),
        "_until": F.coalesce(F.date_sub(F.lead(DATE).over(window), 1), F.col(DATE)),
    }
    is_observed = F.col("_expected") == F.col(DATE)
    value_cols = [name for name in observed_df.columns if name not in KEY_COLUMNS]
    return (
        observed_df.withColumns(calendar_cols)
        .withColumn("_year", F.explode(years_between(DATE, "_until")))
        .withColumn("_anchor", F.explode("_anchors"))
        .withColumn(
            "_expected", build_date(F.col("_year"), *split_month_day(F.col("_anchor")))
        )
        .filter(F.col("_expected").between(F.col(DATE), F.col("_until")))
        .select(
            COMPANY,
            F.col("_expected").alias(DATE),
            *[F.when(is_observed, F.col(name)).alias(name) for name in value_cols],
            is_observed.alias(OBSERVED),
        )
    )


def fill_forward(df: DataFrame, fill_cols: Mapping[str, str]) -> DataFrame:
    """Forward-fill columns, where ``fill_cols`` maps each output column to its source column."""
    return df.withColumns(
        {name: forward_filled(source) for name, source in fill_cols.items()}
    )


def fill_panel(observed_df: DataFrame) -> DataFrame:
    """Build the panel: one forward-filled row per company and expected period.

    Measures are filled in place. Reported EPS is left unchanged and filled in a separate column.
    """
    return fill_forward(complete_calendar(observed_df), _FILL_COLUMNS).select(
        *PANEL_COLUMNS
    )


def latest_filled_values(history: DataFrame, by: str = COMPANY) -> DataFrame:
    """Return the date and forward-filled columns of each company's latest panel row.

    Accepts either the panel or the observations, since gap-filled rows add no new values.
    Set ``by`` to group on a column other than the company.
    """
    latest_cols = [
        F.max_by(source, F.when(F.col(source).isNotNull(), F.col(DATE))).alias(name)
        for name, source in _FILL_COLUMNS.items()
    ]
    return history.groupBy(by).agg(F.max(DATE).alias(DATE), *latest_cols)


def find_reporting_gaps(observed_df: DataFrame) -> DataFrame:
    """Return each run of missed reports, with the days between the surrounding observations."""
    missed_date = F.when(~F.col(OBSERVED), F.col(DATE))
    next_report_date = F.lead("_since").over(
        Window.partitionBy(COMPANY).orderBy("_since")
    )
    return (
        complete_calendar(observed_df.select(*KEY_COLUMNS))
        .withColumn("_since", forward_filled(F.when(F.col(OBSERVED), F.col(DATE))))
        .groupBy(COMPANY, "_since")
        .agg(
            F.min(missed_date).alias("gap_start"),
            F.max(missed_date).alias("gap_end"),
            F.count(missed_date).alias("missed_reports"),
        )
        .withColumn("silent_days", F.datediff(next_report_date, "_since"))
        .filter(F.col("missed_reports") > 0)
        .drop("_since")
    )


def compute_staleness(observed_df: DataFrame) -> DataFrame:
    """Return one row per forward-filled panel value, with its source date and age in days."""
    value_cols = [LABEL, *MEASURES]
    source_dates = [
        forward_filled(F.when(F.col(name).isNotNull(), F.col(DATE))).alias(name)
        for name in value_cols
    ]
    return (
        complete_calendar(observed_df)
        .select(*KEY_COLUMNS, *source_dates)
        .unpivot(list(KEY_COLUMNS), value_cols, "measure", "source_date")
        .filter(F.col("source_date") < F.col(DATE))
        .withColumn("age_days", F.datediff(DATE, "source_date"))
    )
