"""Time series queries in DuckDB SQL."""

from quartercast.columns import MEASURES
from quartercast.plans.inputs_sql import (
    MEASURE_LIST,
    relative_change_sql,
    finite,
    rounded,
)


def observations_where(condition: str) -> str:
    """Return SQL that filters, deduplicates and joins the EPS and quarterly income feeds."""
    row_num = "row_number() OVER (PARTITION BY act_symbol, date ORDER BY filed_at DESC, row_id DESC)"
    return f"""
        SELECT act_symbol AS company_symbol, date, reported AS reported_eps,
               estimate AS estimated_eps, net_income, sales, average_shares,
               income_from_continuing_operations
        FROM (FROM eps_history WHERE {condition} QUALIFY {row_num} = 1)
        JOIN (FROM income_statement WHERE period = 'Quarter' AND {condition} QUALIFY {row_num} = 1)
        USING (act_symbol, date)"""


def aligned_to_calendar(observations_sql: str) -> str:
    """Return SQL that left joins each company's expected reporting dates to its observations."""
    return f"""
        WITH seen AS ({observations_sql}),
        years AS (
            SELECT company_symbol, min(date) AS first_date, max(date) AS last_date,
                   unnest(generate_series(year(min(date)), year(max(date)))) AS y
            FROM seen GROUP BY company_symbol),
        anchors AS (SELECT DISTINCT company_symbol, month(date) AS m, day(date) AS d FROM seen),
        expected AS (
            SELECT company_symbol, try(make_date(y, m, d)) AS date
            FROM years JOIN anchors USING (company_symbol)
            WHERE date BETWEEN first_date AND last_date)
        SELECT *, seen.date IS NOT NULL AS observed
        FROM expected LEFT JOIN seen USING (company_symbol, date)"""


def filled_panel_sql(observations_sql: str) -> str:
    """Return SQL that builds the forward-filled panel from the given observations."""
    fill_exprs = ", ".join(
        f"last_value({name} IGNORE NULLS) OVER past AS {name}" for name in MEASURES
    )
    return f"""
        SELECT company_symbol, date, reported_eps, {fill_exprs},
               last_value(reported_eps IGNORE NULLS) OVER past AS reported_eps_filled
        FROM ({aligned_to_calendar(observations_sql)})
        WINDOW past AS (PARTITION BY company_symbol ORDER BY date)"""


CURRENT_OBSERVATIONS = observations_where("true")

ALIGN_TO_CALENDAR = aligned_to_calendar(CURRENT_OBSERVATIONS)

REPORTING_CALENDAR = f"SELECT company_symbol, date, observed FROM ({ALIGN_TO_CALENDAR})"

FILLED_PANEL = filled_panel_sql(CURRENT_OBSERVATIONS)

COMPANY_SPAN = f"""
    SELECT company_symbol, min(date) AS first_date, max(date) AS last_date,
           year(min(date))::INT AS start_year, year(max(date))::INT AS end_year,
           count(*) AS observed_dates,
           array_to_string(list_sort(list(DISTINCT strftime(date, '%m-%d'))), ',') AS anchors
    FROM ({CURRENT_OBSERVATIONS}) GROUP BY company_symbol"""

REPORTING_ANCHORS = f"""
    SELECT company_symbol, month(date)::INT AS month, day(date)::INT AS day,
           count(DISTINCT year(date)) AS years
    FROM ({CURRENT_OBSERVATIONS}) GROUP BY ALL"""

REPORTING_GAPS = f"""
    WITH calendar AS ({REPORTING_CALENDAR}),
    reports AS (
        SELECT company_symbol, date AS opened,
               lead(date) OVER (PARTITION BY company_symbol ORDER BY date) AS closed
        FROM calendar WHERE observed)
    SELECT company_symbol, min(date) AS gap_start, max(date) AS gap_end,
           count(*) AS missed_reports, (closed - opened)::INT AS silent_days
    FROM calendar JOIN reports USING (company_symbol)
    WHERE date > opened AND date < closed
    GROUP BY company_symbol, opened, closed"""

FILL_STALENESS = f"""
    WITH cells AS (
        FROM (SELECT * REPLACE (net_income::DOUBLE AS net_income) FROM ({ALIGN_TO_CALENDAR}))
        UNPIVOT INCLUDE NULLS (figure FOR measure IN (reported_eps, {MEASURE_LIST})))
    SELECT company_symbol, blank.date, measure, max(known.date) AS source_date,
           (blank.date - max(known.date))::INT AS age_days
    FROM cells blank JOIN cells known USING (company_symbol, measure)
    WHERE blank.figure IS NULL AND known.figure IS NOT NULL AND known.date < blank.date
    GROUP BY company_symbol, blank.date, measure"""

INCREMENTAL_PANEL_REFRESH = f"""
    WITH delivery AS (
        SELECT act_symbol FROM eps_history WHERE filed_at >= '2025-06-01'
        UNION SELECT act_symbol FROM income_statement WHERE filed_at >= '2025-06-01')
    SELECT *, EXISTS (FROM delivery WHERE act_symbol = company_symbol) AS rebuilt
    FROM ({FILLED_PANEL})"""

SURPRISE_STREAKS = f"""
    WITH records AS (
        SELECT company_symbol,
               count(*) FILTER (reported_eps > estimated_eps) AS beats,
               count(*) FILTER (reported_eps = estimated_eps) AS meets,
               count(*) FILTER (reported_eps < estimated_eps) AS misses,
               string_split(
                   string_agg(if(reported_eps > estimated_eps, 'B', '-'), '' ORDER BY date), '-'
               ) AS runs
        FROM ({CURRENT_OBSERVATIONS})
        WHERE {finite("reported_eps")} AND {finite("estimated_eps")}
        GROUP BY company_symbol)
    SELECT * EXCLUDE (runs), length(list_max(runs)) AS longest_streak,
           length(runs[-1]) AS current_streak
    FROM records"""

EARNINGS_SURPRISE = f"""
    SELECT act_symbol AS company_symbol, date, reported AS reported_eps, estimate AS estimated_eps,
           {relative_change_sql("reported", "estimate")} AS eps_surprise
    FROM (SELECT DISTINCT ON (act_symbol, date) * FROM eps_history
          ORDER BY filed_at DESC, row_id DESC)
    WHERE act_symbol IS NOT NULL AND date IS NOT NULL AND reported IS NOT NULL"""

GROWTH_RATE = f"""
    SELECT company_symbol, date, lag(date) OVER past AS base_date,
           {relative_change_sql("reported_eps", "lag(reported_eps) OVER past")} AS eps_growth,
           {relative_change_sql("net_income", "lag(net_income) OVER past")} AS inc_growth,
           {relative_change_sql("sales", "lag(sales) OVER past")} AS sales_growth
    FROM ({CURRENT_OBSERVATIONS}) WINDOW past AS (PARTITION BY company_symbol ORDER BY date)"""

YEAR_OVER_YEAR_GROWTH = f"""
    WITH seen AS ({CURRENT_OBSERVATIONS})
    SELECT o.company_symbol, o.date, b.date AS base_date,
           {relative_change_sql("o.reported_eps", "b.reported_eps")} AS eps_growth,
           {relative_change_sql("o.net_income", "b.net_income")} AS inc_growth,
           {relative_change_sql("o.sales", "b.sales")} AS sales_growth
    FROM seen o LEFT JOIN seen b
      ON b.company_symbol = o.company_symbol
     AND year(b.date) = year(o.date) - 1 AND month(b.date) = month(o.date)
    QUALIFY row_number() OVER (PARTITION BY o.company_symbol, o.date ORDER BY b.date DESC) = 1"""

_IN_TRAILING_YEAR = """
    p.company_symbol = o.company_symbol
    AND p.date BETWEEN date_trunc('month', o.date) - INTERVAL 11 MONTH AND o.date"""

TRAILING_YEAR_METRICS = f"""
    WITH seen AS ({CURRENT_OBSERVATIONS}),
    sums AS (
        SELECT o.company_symbol, o.date, count(*) AS periods,
               sum(p.reported_eps ORDER BY p.date) FILTER ({finite("p.reported_eps")}) AS eps_ttm,
               sum(p.net_income)::DECIMAL(38, 0) AS net_income_ttm,
               sum(p.sales ORDER BY p.date) FILTER ({finite("p.sales")}) AS sales_ttm
        FROM seen o JOIN seen p ON {_IN_TRAILING_YEAR}
        GROUP BY o.company_symbol, o.date)
    SELECT * REPLACE ({rounded("eps_ttm", 4)} AS eps_ttm) FROM sums"""

ANNUAL_RECONCILIATION = f"""
    WITH statements AS (
        SELECT act_symbol AS company_symbol, date, period, net_income FROM income_statement
        WHERE act_symbol IS NOT NULL AND date IS NOT NULL
        QUALIFY row_number() OVER (
            PARTITION BY act_symbol, date, period ORDER BY filed_at DESC, row_id DESC) = 1)
    SELECT o.company_symbol, o.date, o.net_income AS annual_income,
           count(p.net_income) AS quarters, sum(p.net_income)::DECIMAL(38, 0) AS quarterly_income,
           CASE WHEN annual_income IS NULL OR quarters <> 4 THEN 'incomplete'
                WHEN 100 * abs(sum(p.net_income) - annual_income) <= abs(annual_income::HUGEINT)
                THEN 'match' ELSE 'mismatch' END AS status
    FROM statements o LEFT JOIN statements p ON p.period = 'Quarter' AND {_IN_TRAILING_YEAR}
    WHERE o.period = 'Year'
    GROUP BY o.company_symbol, o.date, o.net_income"""
