"""What-if scenarios and other forecasts of future periods."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quartercast.columns import COMPANY, EPS_FEED, ESTIMATE, KEY_COLUMNS, PREDICTED_EPS
from quartercast.jobs.refresh import forecast_from_last_refresh, refresh_from_tables
from quartercast.jobs.serving import promote, serve
from quartercast.operators import forecasts, replay
from quartercast.operators.joins import prefilter_by_keys
from quartercast.operators.panel import (
    latest_filled_values,
    observations,
    union_feed_versions,
)
from quartercast.operators.scenarios import (
    SCENARIO,
    accepted,
    check_scenarios,
    extend_panel,
    is_complete,
    latest_scenario_per_company,
    period_features,
    explode_periods,
    parse_scenarios,
    with_consensus,
)
from quartercast.plans.inputs import (
    open_outputs,
    read_observations,
    read_panel,
    read_saved_model,
)
from quartercast.sources.scratch import materialize
from quartercast.sources.tables import Companies, read_feeds, read_table


def scenario_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten all submissions into typed rows, one per period; unparseable values become null."""
    return explode_periods(parse_scenarios(read_table(spark, data_dir, "scenarios")))


def complete_scenarios(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten the submissions with no missing measures. This check needs no historical data."""
    parsed = parse_scenarios(read_table(spark, data_dir, "scenarios"))
    return explode_periods(parsed.filter(is_complete()))


def validate_scenarios(
    spark: SparkSession, data_dir: str, companies: Companies = None
) -> DataFrame:
    """Accept or reject each submitted scenario as a whole, with the reason."""
    return _read_checked_scenarios(spark, data_dir, companies).select(
        SCENARIO, COMPANY, "period_count", "status"
    )


def append_scenario(
    spark: SparkSession, data_dir: str, companies: Companies = None
) -> DataFrame:
    """Append each company's latest accepted scenario to the forward-filled panel."""
    panel = materialize(read_panel(spark, data_dir, companies))
    scenarios = read_table(spark, data_dir, "scenarios", companies)
    validated = check_scenarios(scenarios, latest_filled_values(panel))
    return extend_panel(panel, latest_scenario_per_company(accepted(validated)))


def scenario_features(
    spark: SparkSession, data_dir: str, companies: Companies = None
) -> DataFrame:
    """Derive the model features for each period of the accepted scenarios."""
    return period_features(
        accepted(_read_checked_scenarios(spark, data_dir, companies))
    )


def scenario_forecast(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    companies: Companies = None,
) -> DataFrame:
    """Predict EPS for each period of the accepted scenarios with the saved model."""
    scenarios = accepted(_read_checked_scenarios(spark, data_dir, companies))
    model = read_saved_model(spark, data_dir, output_dir)
    return forecasts.forecast_scenarios(scenarios, model).select(
        SCENARIO, *KEY_COLUMNS, PREDICTED_EPS
    )


def recursive_forecast(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    companies: Companies = None,
) -> DataFrame:
    """Forecast the accepted scenarios recursively, feeding each prediction into the next period."""
    scenarios = accepted(_read_checked_scenarios(spark, data_dir, companies))
    return forecasts.forecast_recursively(
        scenarios, read_saved_model(spark, data_dir, output_dir)
    )


def forecast_timeline(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    companies: Companies = None,
) -> DataFrame:
    """Build each company's timeline of reported EPS, predicted EPS and latest scenario forecast."""
    scenarios, *feeds = _read_scenarios_and_feeds(spark, data_dir, companies)
    observations_df = materialize(observations(*feeds))
    accepted_df = accepted(
        check_scenarios(scenarios, latest_filled_values(observations_df))
    )
    return forecasts.build_timeline(
        observations_df, accepted_df, read_saved_model(spark, data_dir, output_dir)
    )


def baseline_forecast(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    companies: Companies = None,
) -> DataFrame:
    """Forecast every company's next four quarters, holding its latest values constant."""
    latest = latest_filled_values(read_observations(spark, data_dir, companies))
    return forecasts.forecast_baseline(
        latest, read_saved_model(spark, data_dir, output_dir)
    )


def scenario_sensitivity(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    companies: Companies = None,
) -> DataFrame:
    """Compute how each company's next forecast changes when one measure is 10% lower or higher."""
    latest = latest_filled_values(read_observations(spark, data_dir, companies))
    return forecasts.compute_sensitivity(
        latest, read_saved_model(spark, data_dir, output_dir)
    )


def scenario_vs_consensus(
    spark: SparkSession, data_dir: str, companies: Companies = None
) -> DataFrame:
    """Join each user's EPS estimate to the analyst consensus as of submission time."""
    scenarios = read_table(spark, data_dir, "scenarios", companies)
    return with_consensus(scenarios, read_table(spark, data_dir, EPS_FEED, companies))


def scenario_outcomes(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    companies: Companies = None,
) -> DataFrame:
    """Replay each scenario on the filings as of submission time and join the EPS reported later."""
    scenarios, *feeds = _read_scenarios_and_feeds(spark, data_dir, companies)
    observations_df = materialize(observations(*feeds, **replay.filing_times()))
    as_of_df = replay.values_as_of_submission(
        scenarios, union_feed_versions(*feeds), observations_df
    )
    accepted_df = accepted(check_scenarios(scenarios, as_of_df, by=SCENARIO))
    model = read_saved_model(spark, data_dir, output_dir)
    known_date = F.col("last_date").alias("known_date")
    predictions = forecasts.forecast_scenarios(accepted_df, model, known_date)
    forecast_df = predictions.select(
        SCENARIO, *KEY_COLUMNS, "known_date", "lag_eps", "lag_netinc", PREDICTED_EPS
    )
    return replay.with_outcomes(forecast_df, observations_df)


def refresh_then_forecast(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run the refresh, then forecast the scenarios using only the panel and model it saved."""
    outputs = open_outputs(spark, output_dir)
    refresh_from_tables(data_dir, outputs)
    predictions = forecast_from_last_refresh(
        read_table(spark, data_dir, "scenarios"), outputs
    )
    return predictions.select(
        SCENARIO, *KEY_COLUMNS, ESTIMATE, "lag_eps", PREDICTED_EPS
    )


def promote_then_serve(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compare the served report and forecasts before and after a model promotion attempt."""
    outputs = open_outputs(spark, output_dir)
    before = forecasts.served_series(*serve(data_dir, outputs))
    promoted = not promote(data_dir, outputs).filter("promoted").isEmpty()
    after = forecasts.served_series(*serve(data_dir, outputs))
    return forecasts.compare_served_series(before, after).withColumn(
        "promoted", F.lit(promoted)
    )


def _read_scenarios_and_feeds(
    spark: SparkSession, data_dir: str, companies: Companies
) -> list[DataFrame]:
    """Return the scenarios followed by both feeds.

    The feeds are prefiltered to the scenarios' companies before versions are resolved.
    """
    scenarios = read_table(spark, data_dir, "scenarios", companies)
    feeds = read_feeds(spark, data_dir, companies)
    return [scenarios, *prefilter_by_keys(scenarios.select(COMPANY).distinct(), *feeds)]


def _read_checked_scenarios(
    spark: SparkSession, data_dir: str, companies: Companies
) -> DataFrame:
    scenarios, *feeds = _read_scenarios_and_feeds(spark, data_dir, companies)
    return check_scenarios(scenarios, latest_filled_values(observations(*feeds)))
