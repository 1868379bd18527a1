"""The forecast queries in DuckDB SQL.

Each scenario's rows are explicitly appended to its company's panel before features are derived.
"""

from quartercast.columns import MEASURES
from quartercast.plans.features_sql import lenient_features
from quartercast.plans.inputs_sql import (
    MEASURE_LIST,
    all_finite,
    finite,
    rounded,
    scored,
    strict_date,
)
from quartercast.plans.panel_sql import CURRENT_OBSERVATIONS, FILLED_PANEL
from quartercast.plans.reports_sql import PREDICTION_REPORT

_SUBMISSIONS = "SELECT DISTINCT ON (scenario_id) * FROM scenarios"

SCENARIO_PERIODS = f"""
    SELECT scenario_id, company_symbol, submitted_at, position, {strict_date("p.date")} AS date,
           {", ".join(f"p.{name} AS {name}" for name in MEASURES)}
    FROM (SELECT *, unnest(periods) AS p, generate_subscripts(periods, 1)::INT AS position
          FROM ({_SUBMISSIONS}))"""

VALIDATE_SCENARIOS = f"""
    WITH forms AS (
        SELECT scenario_id, count(*) AS n, count(DISTINCT date) AS dates, min(date) AS first_date,
               bool_and({all_finite(MEASURES)} AND try_cast(net_income AS BIGINT) IS NOT NULL)
                   AS complete
        FROM ({SCENARIO_PERIODS}) GROUP BY scenario_id),
    companies AS (
        SELECT company_symbol, max(date) AS last_date
        FROM ({CURRENT_OBSERVATIONS}) GROUP BY company_symbol)
    SELECT scenario_id, company_symbol, coalesce(n, 0)::INT AS period_count,
           CASE WHEN n IS NULL THEN 'empty' WHEN dates < n THEN 'bad_date'
                WHEN NOT complete THEN 'incomplete' WHEN last_date IS NULL THEN 'unknown_company'
                WHEN first_date <= last_date THEN 'stale' ELSE 'accepted' END AS status
    FROM ({_SUBMISSIONS})
    LEFT JOIN forms USING (scenario_id) LEFT JOIN companies USING (company_symbol)"""

SCENARIO_SOURCE = f"""
    SELECT scenario_id, company_symbol, date, NULL::DOUBLE AS reported_eps, estimated_eps,
           try_cast(trunc(net_income) AS BIGINT) AS net_income, sales, average_shares,
           income_from_continuing_operations
    FROM ({SCENARIO_PERIODS})"""

COMPLETE_SCENARIOS = f"""
    FROM ({SCENARIO_SOURCE})
    QUALIFY bool_and({all_finite(MEASURES)}) OVER (PARTITION BY scenario_id)"""

_ACCEPTED_PERIODS = f"""
    FROM ({SCENARIO_SOURCE})
    SEMI JOIN (FROM ({VALIDATE_SCENARIOS}) WHERE status = 'accepted') USING (scenario_id)"""

_LATEST_ACCEPTED = f"""
    SELECT DISTINCT ON (s.company_symbol) s.company_symbol, scenario_id
    FROM scenarios s JOIN ({VALIDATE_SCENARIOS}) USING (scenario_id)
    WHERE status = 'accepted' ORDER BY submitted_at DESC, scenario_id DESC"""

APPEND_SCENARIO = f"""
    FROM ({FILLED_PANEL})
    UNION ALL BY NAME FROM ({SCENARIO_SOURCE}) SEMI JOIN ({_LATEST_ACCEPTED}) USING (scenario_id)"""


def _future_features(periods_query: str) -> str:
    extended_panel = f"""
        WITH future AS MATERIALIZED ({periods_query})
        SELECT * REPLACE (
            last_value(reported_eps IGNORE NULLS) OVER (
                PARTITION BY company_symbol, scenario_id ORDER BY date) AS reported_eps_filled)
        FROM (SELECT *, false AS is_future FROM ({FILLED_PANEL})
              JOIN (SELECT DISTINCT scenario_id, company_symbol FROM future) USING (company_symbol)
              UNION ALL BY NAME SELECT *, true AS is_future FROM future)"""
    return f"""
        SELECT scenario_id, company_symbol, date, {MEASURE_LIST}, lag_eps, lag_netinc, eps_growth,
               inc_growth, eps_surprise, date_ts, year, quarter
        FROM ({lenient_features(extended_panel, "company_symbol, scenario_id")}) WHERE is_future"""


SCENARIO_FEATURES = _future_features(_ACCEPTED_PERIODS)

SCENARIO_FORECAST = f"""
    SELECT scenario_id, company_symbol, date, predicted_eps FROM ({scored(SCENARIO_FEATURES)})"""

FORECAST_TIMELINE = f"""
    WITH chosen AS ({_LATEST_ACCEPTED}),
    history AS MATERIALIZED (FROM ({PREDICTION_REPORT}) SEMI JOIN chosen USING (company_symbol))
    SELECT company_symbol, date, 'reported' AS series, reported_eps AS value FROM history
    UNION ALL SELECT company_symbol, date, 'predicted', predicted_eps FROM history
    UNION ALL SELECT company_symbol, date, 'forecast', predicted_eps
              FROM ({SCENARIO_FORECAST}) SEMI JOIN chosen USING (scenario_id)"""

_COMPLETE_LAST_ROWS = f"""
    FROM (FROM ({FILLED_PANEL}) QUALIFY date = max(date) OVER (PARTITION BY company_symbol))
    WHERE {all_finite(["reported_eps_filled", *MEASURES])}"""

_BASELINE_PERIODS = f"""
    SELECT 0 AS scenario_id, company_symbol,
           (date + to_months(unnest([3, 6, 9, 12])))::DATE AS date, {MEASURE_LIST}
    FROM ({_COMPLETE_LAST_ROWS})"""

BASELINE_FORECAST = f"""
    SELECT company_symbol,
           row_number() OVER (PARTITION BY company_symbol ORDER BY date)::INT AS step,
           date, predicted_eps
    FROM ({scored(_future_features(_BASELINE_PERIODS))})"""


def _perturb_measure(name: str) -> str:
    scaled = f"{name}::DOUBLE * if(change_pct < 0, 0.9, 1.1)::DOUBLE"
    perturbed = f"trunc({scaled})" if name == "net_income" else scaled
    return f"if(measure = '{name}', {perturbed}, {name}) AS {name}"


_PERTURBED_PERIODS = f"""
    SELECT struct_pack(measure, change_pct) AS scenario_id, company_symbol,
           (date + INTERVAL 3 MONTH)::DATE AS date, {", ".join(map(_perturb_measure, MEASURES))}
    FROM (SELECT *, unnest([-10, 10]) AS change_pct
          FROM (SELECT *, unnest({list(MEASURES)}) AS measure FROM ({_COMPLETE_LAST_ROWS})))"""

SCENARIO_SENSITIVITY = f"""
    SELECT company_symbol, scenario_id.measure, scenario_id.change_pct, varied.predicted_eps,
           {rounded("varied.predicted_eps - baseline.predicted_eps")} AS effect
    FROM ({scored(_future_features(_PERTURBED_PERIODS))}) varied
    JOIN ({BASELINE_FORECAST}) baseline USING (company_symbol) WHERE step = 1"""

SCENARIO_VS_CONSENSUS = f"""
    SELECT scenario_id, position, company_symbol, p.date, estimated_eps,
           estimate AS consensus_eps, filed_at AS consensus_filed_at
    FROM ({SCENARIO_PERIODS}) p LEFT JOIN (FROM eps_history WHERE {finite("estimate")}) e
      ON act_symbol = company_symbol AND last_day(e.date) = last_day(p.date)
     AND filed_at <= submitted_at
    WHERE p.date IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY scenario_id, position ORDER BY filed_at DESC, row_id DESC) = 1"""
