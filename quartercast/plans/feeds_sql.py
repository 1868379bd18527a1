"""The feed queries in DuckDB SQL."""

from quartercast.plans.features_sql import (
    SCORABLE_ROWS,
    TRAINABLE_ROWS,
    TRAINING_FEATURES,
)
from quartercast.plans.inputs_sql import as_decimal, relative_change_sql, strict_date
from quartercast.plans.panel_sql import CURRENT_OBSERVATIONS, FILLED_PANEL

_FIELD = '("([^"]|"")*"|[^",]*)'
_INTEGER = "[+-]?[0-9]+"
_DOUBLE = r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?|NaN"


def _parse_as(expr: str, sql_type: str) -> str:
    if sql_type == "DATE":
        return strict_date(expr)
    pattern = {"VARCHAR": "(?s).*", "DOUBLE": _DOUBLE}.get(sql_type, _INTEGER)
    return f"if(regexp_full_match({expr}, '{pattern}'), try_cast({expr} AS {sql_type}), NULL)"


_SPLIT_LINES = f"""
    SELECT *, if(text <> '' AND regexp_full_match(text, '{_FIELD}(,{_FIELD})*'),
                 [if(field[1] = '"', replace(field[2:-2], '""', '"'), field)
                  FOR field IN regexp_extract_all(text || ',', '{_FIELD},', 1)],
                 NULL) AS fields
    FROM (SELECT *, if(line_no = 1 AND line[1] = chr(65279), line[2:], line) AS text
          FROM csv_lines)"""


def _validated_lines(feed: str, schema: dict[str, str]) -> str:
    raw = {
        name: f"nullif(body.fields[list_position(names, '{name}')], '')"
        for name in schema
    }
    parsed = {name: _parse_as(raw[name], sql_type) for name, sql_type in schema.items()}
    has_parse_error = " OR ".join(
        f"({raw[n]} IS NOT NULL AND {parsed[n]} IS NULL)" for n in schema
    )
    return f"""
        WITH split AS (FROM ({_SPLIT_LINES}) WHERE feed = '{feed}'),
        headers AS (
            SELECT file_name, first(fields ORDER BY line_id) AS names
            FROM split WHERE line_no = 1 GROUP BY file_name)
        SELECT line_id, file_name, feed, line_no,
               CASE WHEN line = '' THEN 'empty'
                    WHEN (len(body.fields) = len(names)) IS NOT TRUE THEN 'bad_shape'
                    WHEN {has_parse_error} THEN 'bad_value' ELSE 'accepted' END AS status,
               {", ".join(f"{value} AS {name}" for name, value in parsed.items())}
        FROM split body LEFT JOIN headers USING (file_name) WHERE line_no <> 1"""


_EPS_LINES = _validated_lines(
    "eps_history",
    {
        "act_symbol": "VARCHAR",
        "date": "DATE",
        "reported": "DOUBLE",
        "estimate": "DOUBLE",
    },
)
_INCOME_LINES = _validated_lines(
    "income_statement",
    {
        "act_symbol": "VARCHAR",
        "date": "DATE",
        "period": "VARCHAR",
        "sales": "DOUBLE",
        "net_income": "BIGINT",
        "average_shares": "DOUBLE",
        "income_from_continuing_operations": "DOUBLE",
    },
)
_ALL_LINES = f"FROM ({_EPS_LINES}) UNION ALL BY NAME FROM ({_INCOME_LINES})"

SCAN_EPS_CSV = f"""
    SELECT line_id, act_symbol AS company_symbol, date, reported AS reported_eps,
           estimate AS estimated_eps
    FROM ({_EPS_LINES}) WHERE status = 'accepted'"""

SCAN_INCOME_CSV = f"""
    SELECT line_id, act_symbol AS company_symbol, date, period, sales, net_income, average_shares,
           income_from_continuing_operations
    FROM ({_INCOME_LINES}) WHERE status = 'accepted'"""

CSV_LINE_STATUSES = f"""
    SELECT line_id, feed, status, if(status = 'accepted', act_symbol, NULL) AS company_symbol,
           if(status = 'accepted', date, NULL) AS date
    FROM ({_ALL_LINES}) WHERE status <> 'empty'"""

CSV_LOAD_AUDIT = f"""
    SELECT file_name, feed, count(status) AS data_lines,
           count(*) FILTER (status = 'empty') AS empty_lines,
           count(*) FILTER (status = 'bad_shape') AS bad_shape,
           count(*) FILTER (status = 'bad_value') AS bad_value,
           count(*) FILTER (status = 'accepted') AS accepted,
           min(line_no) FILTER (status LIKE 'bad%') AS first_bad_line
    FROM csv_lines LEFT JOIN (SELECT line_id, status FROM ({_ALL_LINES})) USING (line_id)
    WHERE feed IN ('eps_history', 'income_statement')
    GROUP BY file_name, feed"""

INFER_CSV_SCHEMA = f"""
    WITH split AS ({_SPLIT_LINES}),
    header_fields AS (
        SELECT file_name, len(names) AS width, generate_subscripts(names, 1)::INT AS position,
               unnest(names) AS column_name
        FROM (SELECT file_name, first(fields ORDER BY line_id) AS names
              FROM split WHERE line_no = 1 GROUP BY file_name)),
    cells AS (
        SELECT h.file_name, position, column_name, nullif(fields[position], '') AS cell
        FROM header_fields h LEFT JOIN split s
          ON s.file_name = h.file_name AND line_no <> 1 AND len(fields) = width)
    SELECT file_name, position, column_name,
           CASE count(cell)
               WHEN 0 THEN 'string'
               WHEN count({_parse_as("cell", "INT")}) THEN 'int'
               WHEN count({_parse_as("cell", "BIGINT")}) THEN 'bigint'
               WHEN count({_parse_as("cell", "DOUBLE")}) THEN 'double'
               WHEN count({_parse_as("cell", "DATE")}) THEN 'date'
               ELSE 'string' END AS inferred_type,
           count(cell) AS value_count
    FROM cells GROUP BY file_name, position, column_name"""

LOAD_INFERRED_CSV = f"""
    SELECT line_id, file_name, position, column_name, inferred_type,
           if(inferred_type LIKE '%int', try_cast(cell AS BIGINT), NULL) AS long_value,
           if(inferred_type = 'double', try_cast(cell AS DOUBLE), NULL) AS double_value,
           if(inferred_type = 'date', try_cast(cell AS DATE), NULL) AS date_value,
           if(inferred_type = 'string', cell, NULL) AS text_value
    FROM (SELECT *, nullif(fields[position], '') AS cell
          FROM (SELECT *, count(*) OVER (PARTITION BY file_name) AS width FROM ({INFER_CSV_SCHEMA}))
          JOIN ({_SPLIT_LINES}) USING (file_name)
          WHERE line_no <> 1 AND len(fields) = width)"""

SUSPECT_EPS = f"""
    SELECT company_symbol, date, reported_eps, net_income, average_shares,
           net_income::DOUBLE / average_shares AS implied_eps,
           if(abs(reported_eps - net_income::DOUBLE) < abs(reported_eps - implied_eps),
              'total_as_eps', 'mismatch') AS reason
    FROM ({CURRENT_OBSERVATIONS})
    WHERE isfinite(reported_eps) AND isfinite(average_shares) AND average_shares > 0
      AND abs(reported_eps - implied_eps) > greatest(0.01, 0.01 * abs(implied_eps))"""


def _rule_failures(feed: str, double_cols: list[str], extra_rules: str = "") -> str:
    return f"""
        SELECT '{feed}' AS feed, rule, failed_rows, total_rows
        FROM (SELECT count(*) AS total_rows, {extra_rules}
                     count(*) FILTER (coalesce(act_symbol, '') = '') AS missing_symbol,
                     count(*) FILTER (regexp_matches(act_symbol, '^ | $|[a-z]')) AS untidy_symbol,
                     count(*) FILTER (length(act_symbol) > 20) AS long_symbol,
                     count(*) - count(date) AS missing_date,
                     count(*) FILTER ({" OR ".join(f"NOT isfinite({c})" for c in double_cols)})
                         AS nan_or_infinite,
                     count(*) - count(DISTINCT row_id) AS redelivered
              FROM {feed})
        UNPIVOT (failed_rows FOR rule IN (COLUMNS(* EXCLUDE (total_rows))))"""


VALIDATE_INPUTS = " UNION ALL ".join(
    [
        _rule_failures("eps_history", ["reported", "estimate"]),
        _rule_failures(
            "income_statement",
            ["sales", "average_shares", "income_from_continuing_operations"],
            "count(*) FILTER ((period IN ('Quarter', 'Year')) IS NOT TRUE) AS bad_period,",
        ),
    ]
)


def _duplicate_keys_sql(feed: str, value_cols: str) -> str:
    return f"""
        SELECT '{feed}' AS feed, act_symbol AS company_symbol, date, count(*) AS row_count,
               count(DISTINCT row_id) AS version_count, count(DISTINCT ({value_cols})) AS value_count
        FROM {feed} WHERE act_symbol IS NOT NULL AND date IS NOT NULL
        GROUP BY act_symbol, date HAVING count(*) > 1"""


DUPLICATE_KEYS = " UNION ALL ".join(
    [
        _duplicate_keys_sql("eps_history", "reported, estimate"),
        _duplicate_keys_sql(
            "income_statement",
            "period, sales, net_income, average_shares, income_from_continuing_operations",
        ),
    ]
)

JOIN_STATEMENTS = """
    SELECT act_symbol AS company_symbol, date, reported AS reported_eps, estimate AS estimated_eps,
           net_income, sales, average_shares, income_from_continuing_operations
    FROM eps_history JOIN income_statement USING (act_symbol, date)"""

JOIN_COVERAGE = """
    SELECT act_symbol AS company_symbol,
           count(*) FILTER (in_eps AND in_income) AS matched_dates,
           count(*) FILTER (in_income IS NULL) AS eps_only_dates,
           count(*) FILTER (in_eps IS NULL) AS income_only_dates,
           max(date) FILTER (in_eps IS NULL OR in_income IS NULL) AS last_unmatched_date
    FROM (SELECT DISTINCT act_symbol, date, true AS in_eps FROM eps_history)
    FULL JOIN (SELECT DISTINCT act_symbol, date, true AS in_income
               FROM income_statement WHERE period = 'Quarter') USING (act_symbol, date)
    WHERE act_symbol IS NOT NULL AND date IS NOT NULL
    GROUP BY act_symbol"""

_STAGES = {
    "eps_history": "SELECT act_symbol AS company_symbol FROM eps_history",
    "income_statement": "SELECT act_symbol AS company_symbol FROM income_statement",
    "observations": CURRENT_OBSERVATIONS,
    "training_features": TRAINING_FEATURES,
    "trainable": TRAINABLE_ROWS,
    "panel": FILLED_PANEL,
    "scorable": SCORABLE_ROWS,
}
ROW_LOSS_FUNNEL = " UNION ALL ".join(
    f"""SELECT '{stage}' AS stage, count(*) AS row_count,
               count(DISTINCT company_symbol) AS company_count FROM ({query})"""
    for stage, query in _STAGES.items()
)


def with_storage_status(query: str) -> str:
    """Build SQL that adds a validation ``status`` and casts EPS columns to their storage type."""
    reported, estimated = (
        f"try_cast({as_decimal(name, 4)} AS DECIMAL(10, 4))"
        for name in ("reported_eps", "estimated_eps")
    )
    return f"""
        SELECT * REPLACE (if(status = 'ok', {reported}, NULL) AS reported_eps,
                          if(status = 'ok', {estimated}, NULL) AS estimated_eps)
        FROM (SELECT *, CASE WHEN company_symbol IS NULL THEN 'missing_symbol'
                             WHEN length(company_symbol) > 20 THEN 'long_symbol'
                             WHEN date IS NULL THEN 'missing_date'
                             WHEN reported_eps IS NOT NULL AND {reported} IS NULL
                               OR estimated_eps IS NOT NULL AND {estimated} IS NULL
                             THEN 'bad_number' ELSE 'ok' END AS status
              FROM ({query}))"""


CONFORM_REPORT = with_storage_status(
    """SELECT DISTINCT row_id, act_symbol AS company_symbol, date, reported AS reported_eps,
              estimate AS estimated_eps
       FROM eps_history"""
)

_VERSIONS = """
    (SELECT DISTINCT * FROM eps_history WHERE act_symbol IS NOT NULL AND date IS NOT NULL)
    WINDOW past AS (PARTITION BY act_symbol ORDER BY date, filed_at, row_id)"""

PREVIOUS_VALUES = f"""
    SELECT row_id, act_symbol AS company_symbol, date,
           lag(reported) OVER past AS lag_reported, lag(estimate) OVER past AS lag_estimate,
           coalesce(lag_estimate, estimate) AS base_estimate,
           coalesce({relative_change_sql("estimate", "base_estimate")}, 0) AS estimate_change
    FROM {_VERSIONS}"""

FORWARD_FILL = f"""
    SELECT row_id, act_symbol AS company_symbol, date,
           last_value(estimate IGNORE NULLS) OVER past AS estimated_eps, reported AS reported_eps,
           last_value(reported IGNORE NULLS) OVER past AS reported_eps_filled
    FROM {_VERSIONS}"""

EPS_VERSION_HISTORY = """
    WITH filings AS (
        FROM eps_history WHERE act_symbol IS NOT NULL AND date IS NOT NULL
        QUALIFY row_number() OVER (
            PARTITION BY act_symbol, date, filed_at ORDER BY row_id DESC) = 1),
    changes AS (
        FROM filings WINDOW in_time AS (PARTITION BY act_symbol, date ORDER BY filed_at)
        QUALIFY row_number() OVER in_time = 1
             OR reported IS DISTINCT FROM lag(reported) OVER in_time
             OR estimate IS DISTINCT FROM lag(estimate) OVER in_time)
    SELECT act_symbol AS company_symbol, date, row_number() OVER in_time AS version,
           reported AS reported_eps, estimate AS estimated_eps, filed_at AS valid_from,
           lead(filed_at) OVER in_time AS valid_to
    FROM changes WINDOW in_time AS (PARTITION BY act_symbol, date ORDER BY filed_at)"""
