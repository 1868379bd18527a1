"""DuckDB SQL for the report queries that use the saved model."""

from quartercast.columns import FEATURES, REPORT_VALUES
from quartercast.plans.features_sql import SCORABLE_ROWS, lenient_features
from quartercast.plans.feeds_sql import with_storage_status
from quartercast.plans.inputs_sql import (
    MEASURE_LIST,
    finite,
    rounded,
    scored,
    tree_traversal_cte,
)
from quartercast.plans.panel_sql import (
    FILLED_PANEL,
    observations_where,
    filled_panel_sql,
)


def _report_sql(panel_sql: str) -> str:
    return f"""
        SELECT company_symbol, date, reported_eps, {MEASURE_LIST}, predicted_eps,
               {rounded("predicted_eps - reported_eps")} AS difference
        FROM ({scored(lenient_features(panel_sql))})"""


PREDICTION_REPORT = _report_sql(FILLED_PANEL)

_LATEST_SCORABLE = (
    f"{SCORABLE_ROWS} QUALIFY date = max(date) OVER (PARTITION BY company_symbol)"
)

PREDICTION_CONTRIBUTIONS = f"""
    {tree_traversal_cte(_LATEST_SCORABLE)},
    moves AS (
        SELECT input_no,
               coalesce(regexp_replace(parent.feature, '(?s)=.*', ''), 'base') AS feature,
               node.tree_weight * (node.node_value - coalesce(parent.node_value, 0)) AS moved
        FROM walk JOIN model_nodes node USING (tree_no, slot)
        LEFT JOIN model_nodes parent
          ON parent.tree_no = node.tree_no AND parent.slot = node.slot // 2)
    SELECT company_symbol, date, feature, coalesce(sum(moved), 0) AS contribution
    FROM (SELECT *, unnest({["base", "company", *FEATURES]}) AS feature FROM inputs)
    LEFT JOIN moves USING (input_no, feature)
    GROUP BY company_symbol, date, feature"""

BOOSTING_CURVE = f"""
    {tree_traversal_cte(f"{SCORABLE_ROWS} AND {finite('reported_eps')}")},
    errors AS (
        SELECT tree_no,
               sum(tree_weight * node_value) OVER (PARTITION BY input_no ORDER BY tree_no)
                   - reported_eps AS miss
        FROM walk JOIN model_nodes USING (tree_no, slot) JOIN inputs USING (input_no)
        WHERE feature = 'leaf')
    SELECT tree_no, count(miss) AS row_count, sqrt(avg(miss * miss)) AS rmse, avg(abs(miss)) AS mae
    FROM (SELECT DISTINCT tree_no FROM model_nodes) LEFT JOIN errors USING (tree_no)
    GROUP BY tree_no"""

REPORT_APPEND = f"""
    WITH one_run AS MATERIALIZED (
        SELECT * EXCLUDE (status) FROM ({with_storage_status(PREDICTION_REPORT)})
        WHERE status = 'ok'
          AND {" AND ".join(f"isfinite({name}::DOUBLE) IS NOT FALSE" for name in REPORT_VALUES)})
    FROM one_run UNION ALL FROM one_run"""

_EARLIER_REPORT = _report_sql(
    filled_panel_sql(observations_where("filed_at < '2024-07-01'"))
)

REPORT_UPSERT = f"""
    WITH earlier AS MATERIALIZED ({_EARLIER_REPORT}), later AS MATERIALIZED ({PREDICTION_REPORT})
    SELECT *, 'inserted' AS action FROM later ANTI JOIN earlier USING (company_symbol, date)
    UNION ALL SELECT *, 'kept' FROM earlier ANTI JOIN later USING (company_symbol, date)
    UNION ALL SELECT *, 'unchanged' FROM (FROM later INTERSECT FROM earlier)
    UNION ALL SELECT *, 'updated' FROM (FROM later EXCEPT FROM earlier)
              SEMI JOIN earlier USING (company_symbol, date)"""

REPORT_COMPACT = """
    SELECT *, count(*) OVER same_period AS copies FROM published_report
    WINDOW same_period AS (PARTITION BY company_symbol, date)
    QUALIFY id = max(id) OVER same_period"""
