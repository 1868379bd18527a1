"""Validate what-if scenarios (user-supplied values for future periods) and build their features.

A scenario extends its company's history but needs only the latest known EPS and net income from
it. Each scenario is therefore joined to one row per company rather than appended to the full panel,
and its periods are sorted within their array. Scenarios are independent of each other.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quartercast.columns import (
    COMPANY,
    DATE,
    ESTIMATE,
    FILLED_LABEL,
    LABEL,
    MEASURES,
    NET_INCOME,
)
from quartercast.functions.dates import month_index
from quartercast.functions.literals import named
from quartercast.functions.numbers import all_of, change_or_zero, fits_long, is_finite
from quartercast.functions.text import parse_value
from quartercast.operators.features import derived_features
from quartercast.operators.joins import lookup_join, salted_join
from quartercast.operators.ordering import SlicedWindow, last_non_null
from quartercast.operators.versions import latest_per_group
from quartercast.sources.scratch import materialize

SCENARIO = "scenario_id"
ACCEPTED = "accepted"


def parse_scenarios(scenarios: DataFrame) -> DataFrame:
    """Deduplicate scenarios, cast their periods to the panel's types and sort the periods by date.

    Invalid dates and net income values that overflow 64 bits become null.
    """

    def parse_period(period: Column) -> Column:
        income = F.when(
            fits_long(period[NET_INCOME]), period[NET_INCOME].cast("bigint")
        )
        measures = {**{name: period[name] for name in MEASURES}, NET_INCOME: income}
        return F.struct(parse_value(period[DATE], "date").alias(DATE), *named(measures))

    periods = F.sort_array(F.transform("periods", parse_period))
    return scenarios.withColumn("periods", periods).dropDuplicates([SCENARIO])


def is_complete() -> Column:
    """Check that all five measures are finite in every parsed period. Zero is a valid value."""
    return F.forall(
        "periods", lambda period: all_of(is_finite, [period[name] for name in MEASURES])
    )


def explode_periods(scenarios: DataFrame) -> DataFrame:
    """Explode parsed scenarios into one observation per period, with a null reported EPS."""
    periods = scenarios.select(SCENARIO, COMPANY, F.inline("periods"))
    return periods.select(
        SCENARIO, COMPANY, DATE, F.lit(None).cast("double").alias(LABEL), *MEASURES
    )


def check_scenarios(
    scenarios: DataFrame, latest_values: DataFrame, by: str = COMPANY
) -> DataFrame:
    """Parse and validate scenarios, adding ``status`` and the company's latest EPS and net income.

    A scenario is accepted or rejected as a whole; the status names the first failed check.
    ``latest_values`` is the output of ``latest_filled_values`` with the same ``by``.
    """
    history = latest_values.select(
        by,
        F.col(DATE).alias("last_date"),
        F.col(FILLED_LABEL).alias("last_eps"),
        F.col(NET_INCOME).alias("last_income"),
    )
    period_count = F.coalesce(F.array_size("periods"), F.lit(0))
    dates = F.col("periods")[DATE]
    # Nulls sort first, so checking the first date detects any null date.
    first_date = F.get(dates, 0)
    status = (
        F.when(period_count == 0, "empty")
        .when(
            first_date.isNull()
            | (F.array_size(F.array_distinct(dates)) < period_count),
            "bad_date",
        )
        .when(~is_complete(), "incomplete")
        .when(F.col("last_date").isNull(), "unknown_company")
        .when(first_date <= F.col("last_date"), "stale")
        .otherwise(ACCEPTED)
    )
    joined_df = salted_join(parse_scenarios(scenarios), history, [by])
    return joined_df.withColumns({"period_count": period_count, "status": status})


def accepted(validated_df: DataFrame) -> DataFrame:
    """Return the scenarios accepted by ``check_scenarios``."""
    return validated_df.filter(F.col("status") == ACCEPTED)


def latest_scenario_per_company(scenarios: DataFrame) -> DataFrame:
    """Return the most recently submitted scenario for each company."""
    return latest_per_group(scenarios, [COMPANY], ["submitted_at", SCENARIO])


def extend_panel(panel: DataFrame, scenarios: DataFrame) -> DataFrame:
    """Append parsed scenario periods to the panel. Existing rows get a null ``scenario_id``."""
    return panel.unionByName(explode_periods(scenarios), allowMissingColumns=True)


def periods_with_previous_income() -> Column:
    """Add lagged net income as ``previous_income`` to each period of an accepted scenario."""

    def add_previous_income(period: Column, index: Column) -> Column:
        previous_income = F.coalesce(
            F.get("periods", index - 1)[NET_INCOME], F.col("last_income")
        )
        return period.withField("previous_income", previous_income)

    return F.transform("periods", add_previous_income)


def future_features(period: Column, last_eps: Column) -> dict[str, Column]:
    """Build the 13 features for a future period, shaped as in ``periods_with_previous_income``.

    The period has no reported EPS yet, so ``last_eps`` is used as both its EPS and its lagged EPS.
    """
    derived_cols = derived_features(
        date=period[DATE],
        eps=last_eps,
        estimate=period[ESTIMATE],
        net_income=period[NET_INCOME],
        lag_eps=last_eps,
        lag_netinc=F.coalesce(period["previous_income"], period[NET_INCOME]),
        change=change_or_zero,
    )
    return {name: period[name] for name in MEASURES} | derived_cols


def period_features(scenarios: DataFrame, *extra_cols: Column) -> DataFrame:
    """Return one row of model features, plus any ``extra_cols``, per accepted scenario period."""
    period = F.col("period")
    features = future_features(period, F.col("last_eps"))
    return scenarios.withColumn(
        "period", F.explode(periods_with_previous_income())
    ).select(SCENARIO, COMPANY, period[DATE].alias(DATE), *named(features), *extra_cols)


def with_consensus(scenarios: DataFrame, eps: DataFrame) -> DataFrame:
    """Return each dated period with its month's latest analyst estimate as of submission time.

    A direct join would pair every submission with every estimate for the same company and month.
    This as-of join instead unions both into one timeline and forward-fills the latest estimate.
    """
    join_keys = [COMPANY, "_month"]
    scenario_periods = materialize(
        scenarios.select("*", F.posexplode("periods").alias("_index", "_period"))
        .select(
            SCENARIO,
            (F.col("_index") + 1).alias("position"),
            COMPANY,
            parse_value(F.col("_period")[DATE], "date").alias(DATE),
            F.col("_period")[ESTIMATE].alias(ESTIMATE),
            F.col("submitted_at").alias("_at"),
        )
        .filter(F.col(DATE).isNotNull())
        .withColumn("_month", month_index(DATE))
    )
    estimates = eps.filter(is_finite(ESTIMATE)).select(
        COMPANY,
        month_index(DATE).alias("_month"),
        F.col("filed_at").alias("_at"),
        "row_id",
        F.col(ESTIMATE).alias("consensus_eps"),
        F.col("filed_at").alias("consensus_filed_at"),
    )
    matched_estimates = lookup_join(
        estimates, scenario_periods.select(join_keys).distinct(), join_keys, "left_semi"
    )
    events = scenario_periods.unionByName(
        materialize(matched_estimates), allowMissingColumns=True
    )
    # Estimates have a null scenario ID, so they sort before submissions with the same timestamp.
    window = SlicedWindow(events, join_keys, ["_at", SCENARIO, "position", "row_id"])
    consensus_fills = {
        name: last_non_null(name) for name in ("consensus_eps", "consensus_filed_at")
    }
    return (
        window.apply_to_distinct(events, **consensus_fills)
        .filter(F.col(SCENARIO).isNotNull())
        .select(SCENARIO, "position", COMPANY, DATE, ESTIMATE, *consensus_fills)
    )
