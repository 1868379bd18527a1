"""Mapping from named queries to their reference SQL."""

import importlib
import importlib.util

from quartercast.plans import (
    features_sql,
    feeds_sql,
    forecasts_sql,
    panel_sql,
    streams_sql,
)
from quartercast.plans.catalog import named_queries

QUERIES = named_queries()

# By default, a query's reference SQL is the constant with its upper-cased name in the sibling
# `<module>_sql` module. These queries are the exceptions.
REFERENCE_SQL_OVERRIDES = {
    "leak_free_features": features_sql.LEAK_FREE_ROWS,
    "stream_csv_ingest": feeds_sql.CSV_LINE_STATUSES,
    "stream_eps_upsert": streams_sql.CURRENT_EPS,
    "stream_statement_join": streams_sql.STATEMENT_PAIRS,
    "stream_filled_panel": panel_sql.FILLED_PANEL,
    "stream_weekly_surprises": streams_sql.WEEKLY_SURPRISES,
    "stream_scenario_forecast": forecasts_sql.SCENARIO_FORECAST,
    "stream_error_monitor": streams_sql.COMPANY_ERRORS,
}


def get_reference_sql(name: str) -> str | None:
    """Return the DuckDB reference SQL for a query, or None if it has no SQL equivalent."""
    sql_module_name = f"{QUERIES[name].__module__}_sql"
    if name in REFERENCE_SQL_OVERRIDES or not importlib.util.find_spec(sql_module_name):
        return REFERENCE_SQL_OVERRIDES.get(name)
    return getattr(importlib.import_module(sql_module_name), name.upper(), None)
