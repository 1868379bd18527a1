"""DuckDB SQL for the expected output of the streaming jobs after all input is processed."""

from quartercast.plans.dashboard_sql import PUBLISHED_ERRORS
from quartercast.plans.inputs_sql import all_finite, finite

CURRENT_EPS = """
    SELECT DISTINCT ON (act_symbol, date) act_symbol AS company_symbol, date,
           reported AS reported_eps, estimate AS estimated_eps, filed_at, row_id
    FROM eps_history WHERE act_symbol IS NOT NULL AND date IS NOT NULL
    ORDER BY filed_at DESC, row_id DESC"""

STATEMENT_PAIRS = """
    SELECT DISTINCT e.row_id AS eps_row_id, s.row_id AS income_row_id,
           act_symbol AS company_symbol, date, reported AS reported_eps, net_income, sales
    FROM eps_history e JOIN income_statement s USING (act_symbol, date)
    WHERE reported IS NOT NULL AND period = 'Quarter'"""

WEEKLY_SURPRISES = f"""
    SELECT date_trunc('week', filed_at)::DATE AS week_start, count(*) AS filings,
           count(*) FILTER ({finite("reported")}) AS reports,
           count(*) FILTER (comparable AND reported > estimate) AS beats,
           count(*) FILTER (comparable AND reported < estimate) AS misses
    FROM (SELECT DISTINCT *, {all_finite(["reported", "estimate"])} AS comparable FROM eps_history)
    GROUP BY week_start"""

COMPANY_ERRORS = f"""
    SELECT company_symbol, count(*) AS published_rows, max(date) AS last_date,
           count(abs_error) AS scored_periods, avg(abs_error) AS mae, max(abs_error) AS max_error
    FROM published_report LEFT JOIN (SELECT id, abs_error FROM ({PUBLISHED_ERRORS})) USING (id)
    GROUP BY company_symbol"""
