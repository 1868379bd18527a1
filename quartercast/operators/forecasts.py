"""EPS forecasts for future periods."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quartercast.columns import (
    COMPANY,
    DATE,
    FILLED_LABEL,
    KEY_COLUMNS,
    LABEL,
    MEASURES,
    NET_INCOME,
    PREDICTED_EPS,
    PREDICTION,
)
from quartercast.functions.literals import constant
from quartercast.functions.numbers import (
    all_finite,
    as_double,
    is_finite,
    round_cents,
    truncate,
)
from quartercast.model import Model
from quartercast.model.ensemble import TreeEnsemble
from quartercast.operators.panel import fill_panel
from quartercast.operators.report import build_report
from quartercast.operators.scenarios import (
    SCENARIO,
    future_features,
    periods_with_previous_income,
    latest_scenario_per_company,
    period_features,
)
from quartercast.sources.scratch import materialize


def with_future_dates(latest: DataFrame, steps: int = 4, months: int = 3) -> DataFrame:
    """Repeat each row for ``step`` 1 to ``steps``, advancing its date by ``months`` per step.

    Offsets are relative to the original date and preserve the day of the month where possible.
    """
    exploded = latest.withColumn("step", F.explode(F.sequence(F.lit(1), F.lit(steps))))
    return exploded.withColumn(DATE, F.add_months(DATE, F.col("step") * months))


def forecast_scenarios(
    scenarios: DataFrame, model: Model, *extra_columns: Column
) -> DataFrame:
    """Return features and ``predicted_eps`` for every scorable period of the accepted scenarios."""
    return _round_predictions(model.predict(period_features(scenarios, *extra_columns)))


def forecast_recursively(scenarios: DataFrame, model: TreeEnsemble) -> DataFrame:
    """Forecast accepted scenarios, using each prediction as the next period's lagged EPS.

    The recursion runs as ``F.aggregate`` over each scenario's array of periods, so it takes one
    pass and no shuffle regardless of the number of periods.
    """

    def append_prediction(acc: Column, period: Column) -> Column:
        features = future_features(period, F.element_at(acc, -1))
        return F.concat(
            acc, F.array(round_cents(model.predict_values(F.col(COMPANY), features)))
        )

    def build_forecast_row(period: Column, index: Column) -> Column:
        return F.struct(
            (index + 1).alias("step"),
            period[DATE].alias(DATE),
            F.col("_path")[index].alias("lag_eps"),
            F.col("_path")[index + 1].alias(PREDICTED_EPS),
        )

    return (
        scenarios.filter(is_finite("last_eps"))
        .withColumn(
            "_path",
            F.aggregate(
                periods_with_previous_income(), F.array("last_eps"), append_prediction
            ),
        )
        .select(SCENARIO, COMPANY, F.inline(F.transform("periods", build_forecast_row)))
    )


def forecast_baseline(
    latest_values: DataFrame, model: Model, steps: int = 4
) -> DataFrame:
    """Forecast each company's next quarters, holding its latest known values constant."""
    features = future_features(F.col("period"), F.col(FILLED_LABEL))
    inputs = _baseline_periods(latest_values, steps).withColumns(features)
    return _round_predictions(model.predict(inputs)).select(
        COMPANY, "step", DATE, PREDICTED_EPS
    )


def compute_sensitivity(
    latest_values: DataFrame, model: Model, percent: int = 10
) -> DataFrame:
    """Compute the ``effect`` on next quarter's forecast of varying one measure at a time."""
    changes = [
        {"measure": m, "change_pct": p} for m in MEASURES for p in (-percent, percent)
    ]
    variants = constant(
        [{}, *changes], "array<struct<measure: string, change_pct: int>>"
    )
    period = F.col("period")
    for name in MEASURES:
        scaled = as_double(name) * ((100 + F.col("change_pct")) / 100.0)
        perturbed = truncate(scaled) if name == NET_INCOME else scaled
        period = period.withField(
            name, F.when(F.col("measure") == name, perturbed).otherwise(as_double(name))
        )
    inputs = (
        _baseline_periods(latest_values, steps=1)
        .select("*", F.inline(variants))
        .withColumn("period", period)
        .withColumns(future_features(F.col("period"), F.col(FILLED_LABEL)))
    )
    unperturbed_eps = F.when(F.col("measure").isNull(), F.col(PREDICTED_EPS))
    baseline = F.max(unperturbed_eps).over(Window.partitionBy(COMPANY))
    return (
        _round_predictions(model.predict(inputs))
        .withColumn("effect", round_cents(F.col(PREDICTED_EPS) - baseline))
        .filter(F.col("measure").isNotNull())
        .select(COMPANY, "measure", "change_pct", PREDICTED_EPS, "effect")
    )


def build_timeline(
    observations: DataFrame, scenarios: DataFrame, model: Model
) -> DataFrame:
    """Combine reported, predicted and forecast EPS into one timeline, tagged by ``series``.

    Includes each company that has an accepted scenario, and forecasts its latest scenario.
    """
    latest_scenarios = materialize(latest_scenario_per_company(scenarios))
    panel = fill_panel(
        observations.join(latest_scenarios.select(COMPANY), COMPANY, "left_semi")
    )
    series = [F.col(LABEL).alias("reported"), F.col(PREDICTED_EPS).alias("predicted")]
    history = build_report(panel, model).unpivot(
        list(KEY_COLUMNS), series, "series", "value"
    )
    future = forecast_scenarios(latest_scenarios, model).select(
        *KEY_COLUMNS, F.lit("forecast"), PREDICTED_EPS
    )
    return history.union(future)


def served_series(report: DataFrame, forecasts: DataFrame) -> DataFrame:
    """Union report rows (``series`` 'predicted', scenario 0) with forecast rows ('forecast')."""
    history = report.select(
        F.lit("predicted").alias("series"),
        F.lit(0).alias(SCENARIO),
        *KEY_COLUMNS,
        LABEL,
        PREDICTED_EPS
    )
    future = forecasts.select(
        F.lit("forecast"), SCENARIO, *KEY_COLUMNS, F.lit(None), PREDICTED_EPS
    )
    return history.union(future)


def compare_served_series(before: DataFrame, after: DataFrame) -> DataFrame:
    """Join two models' ``served_series`` for the same inputs to compare their predictions."""
    old_predictions = before.withColumnRenamed(PREDICTED_EPS, "eps_before")
    new_predictions = after.drop(LABEL).withColumnRenamed(PREDICTED_EPS, "eps_after")
    return old_predictions.join(new_predictions, ["series", SCENARIO, *KEY_COLUMNS])


def _baseline_periods(latest_values: DataFrame, steps: int) -> DataFrame:
    complete_rows = latest_values.filter(all_finite([FILLED_LABEL, *MEASURES]))
    period = F.struct(DATE, *MEASURES, F.col(NET_INCOME).alias("previous_income"))
    return with_future_dates(complete_rows, steps).withColumn("period", period)


def _round_predictions(predictions: DataFrame) -> DataFrame:
    return predictions.withColumn(PREDICTED_EPS, round_cents(PREDICTION)).drop(
        PREDICTION
    )
