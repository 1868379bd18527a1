"""Replay scenarios on point-in-time data as of submission and compare them with actual results.

An active company has many scenarios and many versions, so joining them directly would explode the
row count. Instead, each scenario is joined to its relevant periods, of which a company has at most
one per day. Periods with no filings after the submission use their current values. The rest are
resolved with an as-of join that forward-fills versions along the period's timeline.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quartercast.columns import (
    COMPANY,
    DATE,
    DIFFERENCE,
    KEY_COLUMNS,
    LABEL,
    NET_INCOME,
    OBSERVATION_COLUMNS,
    PREDICTED_EPS,
)
from quartercast.functions.dates import month_index
from quartercast.functions.numbers import is_finite, round_cents
from quartercast.operators.joins import salted_join
from quartercast.operators.ordering import SlicedWindow, last_non_null
from quartercast.operators.panel import (
    current_versions,
    latest_filled_values,
    matched_periods,
)
from quartercast.operators.scenarios import SCENARIO
from quartercast.sources.scratch import materialize


def filing_times() -> dict[str, Column]:
    """Return filing-time aggregates over a period's ``union_feed_versions`` rows.

    ``observed_at`` is when both feeds first had the period; ``settled_at`` is its latest filing.
    """
    feeds = ("eps", "statement")
    return {
        "observed_at": F.greatest(*[F.min(f"{feed}.filed_at") for feed in feeds]),
        "settled_at": F.greatest(*[F.max(feed)["filed_at"] for feed in feeds]),
    }


def values_as_of_submission(
    scenarios: DataFrame, versions: DataFrame, observed_df: DataFrame | None = None
) -> DataFrame:
    """Return ``latest_filled_values`` per scenario, using only versions filed by submission time.

    ``versions`` is the output of ``union_feed_versions``. If its observations and their
    ``filing_times`` are already available, provide them as ``observed_df`` to save a pass.
    """
    if observed_df is None:
        time_aggs = filing_times()
        observed_df = matched_periods(
            current_versions(versions, **time_aggs), *time_aggs
        )
    submitted_at = F.col("submitted_at")
    outdated_at = F.col("outdated_at")
    is_revised = (submitted_at < F.col("settled_at")).alias("revised")
    scenario_periods = materialize(
        salted_join(
            scenarios.select(SCENARIO, COMPANY, submitted_at).distinct(),
            _with_outdated_at(observed_df),
            [COMPANY],
            "inner",
        )
        .filter(
            (submitted_at >= F.col("observed_at"))
            & (outdated_at.isNull() | (submitted_at < outdated_at))
        )
        .select(SCENARIO, *OBSERVATION_COLUMNS, submitted_at, is_revised)
    )
    unchanged_df = scenario_periods.filter(~F.col("revised")).select(
        SCENARIO, *OBSERVATION_COLUMNS
    )
    replayed_df = _observations_as_of_submission(
        scenario_periods.filter("revised"), versions
    )
    return latest_filled_values(unchanged_df.unionByName(replayed_df), by=SCENARIO)


def with_outcomes(forecasts: DataFrame, observed_df: DataFrame) -> DataFrame:
    """Add ``actual_eps`` (the latest finite EPS in the period's month) and the ``difference``."""
    month = month_index(DATE).alias("month")
    actuals = (
        observed_df.filter(is_finite(LABEL))
        .groupBy(COMPANY, month)
        .agg(F.max_by(LABEL, DATE).alias("actual_eps"))
    )
    return (
        salted_join(
            materialize(forecasts.select("*", month)), actuals, [COMPANY, "month"]
        )
        .withColumn(DIFFERENCE, round_cents(F.col(PREDICTED_EPS) - F.col("actual_eps")))
        .select(*forecasts.columns, "actual_eps", DIFFERENCE)
    )


def _with_outdated_at(observed_df: DataFrame) -> DataFrame:
    """Add ``outdated_at``, the time at which a period is superseded as a forward-fill source.

    This happens once a later period has its final versions, with non-null EPS and net income.
    """
    has_eps_and_income = F.col(LABEL).isNotNull() & F.col(NET_INCOME).isNotNull()
    finalized_at = F.when(has_eps_and_income, F.col("settled_at"))
    newest_first = Window.partitionBy(COMPANY).orderBy(F.desc(DATE))
    later_periods = newest_first.rowsBetween(Window.unboundedPreceding, -1)
    return observed_df.withColumn(
        "outdated_at", F.min(finalized_at).over(later_periods)
    )


def _observations_as_of_submission(
    scenario_periods: DataFrame, versions: DataFrame
) -> DataFrame:
    """Return the values for each scenario and period as of the scenario's submission time."""
    # Materialized keys have a known size and no aggregate feeding the join, so Spark can broadcast
    # them when small, and otherwise apply skew join handling to periods with very many versions.
    period_keys = materialize(scenario_periods.select(*KEY_COLUMNS).distinct())
    filings = versions.join(period_keys, list(KEY_COLUMNS), "left_semi").select(
        "*",
        F.coalesce("eps.filed_at", "statement.filed_at").alias("time"),
        F.col("eps").isNull().cast("int").alias("kind"),
        F.coalesce("eps.row_id", "statement.row_id").alias("id"),
    )
    submissions = scenario_periods.select(
        *KEY_COLUMNS,
        F.col("submitted_at").alias("time"),
        F.lit(2).alias("kind"),
        F.col(SCENARIO).alias("id"),
    )
    events = materialize(filings.unionByName(submissions, allowMissingColumns=True))
    return (
        SlicedWindow(events, KEY_COLUMNS, ["time", "kind", "id"])
        .apply_to_distinct(
            events, eps=last_non_null("eps"), statement=last_non_null("statement")
        )
        .filter(F.col("kind") == 2)
        .select(F.col("id").alias(SCENARIO), *KEY_COLUMNS, "eps.*", "statement.*")
        .select(SCENARIO, *OBSERVATION_COLUMNS)
    )
