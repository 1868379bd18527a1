"""DuckDB SQL reference implementations of the queries on the published report."""

from quartercast.columns import METRICS
from quartercast.plans.inputs_sql import finite

_METRIC_LIST = ", ".join(METRICS)
_QUARTER_LABEL = "year(date) || 'Q' || quarter(date)"

CURRENT_REPORT_ROWS = """
    FROM published_report QUALIFY id = max(id) OVER (PARTITION BY company_symbol, date)"""

PUBLISHED_ERRORS = f"""
    SELECT *, abs(difference) AS abs_error, {_QUARTER_LABEL} AS quarter_label
    FROM ({CURRENT_REPORT_ROWS}) WHERE {finite("difference")}"""

LATEST_ROW = f"""
    SELECT DISTINCT ON (company_symbol) company_symbol, date,
           {", ".join(f"{name}::DOUBLE AS {name}" for name in METRICS)}
    FROM published_report ORDER BY date DESC, id DESC"""

_LATEST_VALUES = f"""
    FROM ({LATEST_ROW}) UNPIVOT INCLUDE NULLS (value FOR metric IN ({_METRIC_LIST}))"""

DASHBOARD_SNAPSHOT = f"""
    SELECT row_number() OVER (ORDER BY company_symbol, date, id) AS position, company_symbol, date,
           reported_eps, predicted_eps, difference, {_METRIC_LIST}
    FROM published_report"""

LIST_COMPANIES = """
    SELECT row_number() OVER (ORDER BY company_symbol) AS position, company_symbol,
           max(date) AS last_report_date, position <= 3 AS is_default
    FROM published_report GROUP BY company_symbol"""

DASHBOARD_OVERVIEW = f"""
    SELECT position, dense_rank() OVER (ORDER BY company_symbol) AS company_position,
           company_symbol, date, {_QUARTER_LABEL} AS quarter_label,
           date = max(date) OVER (PARTITION BY company_symbol) AS is_latest,
           reported_eps, predicted_eps, difference, abs(difference) AS abs_error, {_METRIC_LIST}
    FROM ({DASHBOARD_SNAPSHOT})"""

ACTUAL_VS_PREDICTED = """
    SELECT id, company_symbol, date, reported_eps, predicted_eps, abs(difference) AS abs_error
    FROM published_report
    WHERE company_symbol IN (SELECT company_symbol FROM view_requests WHERE page = 'history')"""

QUARTERLY_METRICS = f"""
    SELECT id, company_symbol, date, {_QUARTER_LABEL} AS quarter_label, {_METRIC_LIST}
    FROM published_report
    WHERE company_symbol IN (SELECT company_symbol FROM view_requests WHERE page = 'metrics')"""

FORECAST_HORIZON = """
    SELECT company_symbol, step, (last_date + to_months(3 * step))::DATE AS date,
           strftime(date, '%Y-%m-%d') AS date_text, NULL::DOUBLE AS estimated_eps,
           NULL::BIGINT AS net_income, NULL::DOUBLE AS sales, NULL::DOUBLE AS average_shares,
           NULL::DOUBLE AS income_from_continuing_operations
    FROM (SELECT company_symbol, max(date) AS last_date, unnest([1, 2, 3, 4]) AS step
          FROM published_report GROUP BY company_symbol)"""

REQUESTED_DATES_LOOKUP = f"""
    SELECT DISTINCT request_id, company_symbol, date, reported_eps, predicted_eps
    FROM view_requests JOIN ({CURRENT_REPORT_ROWS}) USING (company_symbol)
    WHERE list_contains(dates, date)"""

COMPARE_COMPANIES = f"""
    WITH listed AS (
        SELECT request_id, coalesce(metric, 'net_income') AS metric,
               generate_subscripts(companies, 1)::INT AS position,
               unnest(companies) AS company_symbol
        FROM (SELECT DISTINCT * FROM compare_requests)),
    labels(metric, metric_label) AS (
        VALUES ('net_income', 'Net Income'), ('average_shares', 'Average Shares'),
               ('income_from_continuing_operations', 'Income From Continuing Operations'))
    SELECT request_id, position, company_symbol, metric_label, if(date IS NULL, 0, value) AS value
    FROM listed JOIN labels USING (metric)
    LEFT JOIN ({_LATEST_VALUES}) USING (company_symbol, metric)"""

PEER_RANKING = f"""
    SELECT metric, company_symbol, date, value,
           if({finite("value")},
              rank() OVER (PARTITION BY metric, {finite("value")} ORDER BY value DESC),
              NULL) AS position,
           count(*) FILTER ({finite("value")}) OVER (PARTITION BY metric) AS peers
    FROM ({_LATEST_VALUES})"""

_SCOPES = {"company": "company_symbol", "quarter": "quarter_label", "all": "'*'"}
ERROR_SUMMARY = " UNION ALL ".join(
    f"""SELECT '{scope}' AS scope, {label} AS label, count(*) AS row_count,
               count(*) FILTER (difference > 0) AS too_high,
               count(*) FILTER (difference < 0) AS too_low, avg(abs_error) AS mae,
               sqrt(avg(abs_error * abs_error)) AS rmse, max(abs_error) AS max_error
        FROM ({PUBLISHED_ERRORS}) GROUP BY label""" for scope, label in _SCOPES.items()
)

WORST_MISSES = f"""
    SELECT quarter_label,
           row_number() OVER (
               PARTITION BY quarter_label ORDER BY abs_error DESC, company_symbol, date
           )::INT AS position,
           company_symbol, date, reported_eps, predicted_eps, abs_error
    FROM ({PUBLISHED_ERRORS}) QUALIFY position <= 10"""

PREDICTION_DRIFT = f"""
    WITH runs AS (
        SELECT company_symbol, date, list(predicted_eps ORDER BY id) AS p
        FROM published_report WHERE {finite("predicted_eps")}
        GROUP BY company_symbol, date HAVING count(*) > 1)
    SELECT company_symbol, date, len(p) AS publications, p[1] AS first_prediction,
           p[-1] AS last_prediction,
           len([i FOR i IN range(1, len(p)) IF p[i] <> p[i + 1]]) AS changes,
           list_max([abs(p[i + 1] - p[i]) FOR i IN range(1, len(p))]) AS largest_step
    FROM runs"""

_P90_ABS_ERROR = "list(abs_error ORDER BY abs_error)[(9 * count(*) + 9) // 10]"
PREDICTION_INTERVALS = f"""
    WITH past AS (FROM ({PUBLISHED_ERRORS}) WHERE date < '2023-01-01'),
    own AS (
        SELECT company_symbol, {_P90_ABS_ERROR} AS width
        FROM past GROUP BY company_symbol HAVING count(*) >= 10),
    banded AS (
        SELECT *, if(width IS NULL, 'market', 'company') AS basis,
               coalesce(width, (SELECT {_P90_ABS_ERROR} FROM past)) AS half_width
        FROM ({CURRENT_REPORT_ROWS}) LEFT JOIN own USING (company_symbol))
    SELECT company_symbol, date, predicted_eps, basis, half_width,
           if({finite("difference")}, abs(difference) <= half_width, NULL) AS covered
    FROM banded WHERE date >= '2023-01-01' AND {finite("predicted_eps")}"""

DEFAULT_COMPANIES = f"""
    (SELECT list(company_symbol ORDER BY position) FROM ({LIST_COMPANIES}) WHERE is_default)"""


def company_pages_sql(symbols: str) -> str:
    """Build SQL for the history, form and net income comparison pages of a SQL list of symbols."""
    return f"""
        WITH entries AS (
            SELECT generate_subscripts(symbols, 1)::INT AS position,
                   unnest(symbols) AS company_symbol
            FROM (SELECT {symbols} AS symbols))
        SELECT position, company_symbol, 'history' AS part,
               row_number() OVER (PARTITION BY position ORDER BY date, id) AS step, date,
               {_QUARTER_LABEL} AS quarter_label, reported_eps, predicted_eps,
               abs(difference) AS abs_error, {_METRIC_LIST}
        FROM entries JOIN published_report USING (company_symbol)
        UNION ALL BY NAME
        SELECT position, company_symbol, 'form' AS part, step, date
        FROM entries JOIN ({FORECAST_HORIZON}) USING (company_symbol)
        UNION ALL BY NAME
        SELECT position, company_symbol, 'compare' AS part, 1 AS step,
               if(date IS NULL, 0, net_income) AS value
        FROM entries LEFT JOIN ({LATEST_ROW}) USING (company_symbol)"""


COMPANY_PAGES = company_pages_sql(DEFAULT_COMPANIES)
