"""DuckDB SQL reference implementations of the feature queries."""

from quartercast.columns import FEATURES, LEAK_FREE_FEATURES
from quartercast.plans.inputs_sql import (
    MEASURE_LIST,
    SCORABLE,
    all_finite,
    relative_change_sql,
    finite,
)
from quartercast.plans.panel_sql import CURRENT_OBSERVATIONS, FILLED_PANEL

DATE_FEATURES = """
    epoch(date)::DOUBLE AS date_ts, year(date)::INT AS year, quarter(date)::INT AS quarter"""

_AS_DOUBLES = ", ".join(f"{name}::DOUBLE" for name in FEATURES)
_FEATURE_NAMES = f"SELECT unnest({list(FEATURES)}) AS feature"


def lenient_features(panel_sql: str, partition_col: str = "company_symbol") -> str:
    """Build SQL that adds the lenient features to a panel, with lags per ``partition_col``."""
    return f"""
        SELECT *,
               coalesce({relative_change_sql("reported_eps_filled", "lag_eps")}, 0) AS eps_growth,
               coalesce({relative_change_sql("net_income", "lag_netinc")}, 0) AS inc_growth,
               coalesce({relative_change_sql("reported_eps_filled", "estimated_eps")}, 0) AS eps_surprise,
               {DATE_FEATURES}
        FROM (SELECT *,
                     coalesce(lag(reported_eps_filled) OVER past, reported_eps_filled) AS lag_eps,
                     coalesce(lag(net_income) OVER past, net_income) AS lag_netinc
              FROM ({panel_sql}) WINDOW past AS (PARTITION BY {partition_col} ORDER BY date))"""


SCORING_FEATURES = lenient_features(FILLED_PANEL)

STRICT_FEATURES = f"""
    SELECT *, {relative_change_sql("reported_eps", "lag_eps")} AS eps_growth,
           {relative_change_sql("net_income", "lag_netinc")} AS inc_growth,
           {relative_change_sql("reported_eps", "estimated_eps")} AS eps_surprise, {DATE_FEATURES}
    FROM (SELECT *, lag(reported_eps) OVER past AS lag_eps, lag(net_income) OVER past AS lag_netinc
          FROM ({CURRENT_OBSERVATIONS})
          WINDOW past AS (PARTITION BY company_symbol ORDER BY date))"""

TRAINING_FEATURES = f"""
    FROM ({STRICT_FEATURES})
    WHERE NOT isnan(lag_eps) AND lag_eps <> 0 AND lag_netinc <> 0
      AND isnan(eps_growth) IS NOT TRUE AND isnan(inc_growth) IS NOT TRUE
      AND isnan(eps_surprise) IS NOT TRUE"""

TRAINABLE_ROWS = (
    f"FROM ({TRAINING_FEATURES}) WHERE {all_finite(['reported_eps', *FEATURES])}"
)

TRAINING_EXCLUSIONS = f"""
    SELECT company_symbol, date,
           CASE WHEN isnan(lag_eps) IS NOT FALSE OR lag_netinc IS NULL THEN 'missing_lag'
                WHEN lag_eps = 0 OR lag_netinc = 0 THEN 'zero_lag'
                WHEN isnan(eps_growth) OR isnan(inc_growth) OR isnan(eps_surprise) THEN 'nan_ratio'
                ELSE 'missing_value' END AS reason
    FROM ({STRICT_FEATURES}) ANTI JOIN ({TRAINABLE_ROWS}) USING (company_symbol, date)"""

SCORABLE_ROWS = f"FROM ({SCORING_FEATURES}) WHERE {SCORABLE}"

LEAK_FREE_ROWS = f"""
    WITH shifted AS (
        SELECT *, lag(eps_growth) OVER past AS prior_eps_growth,
               lag(eps_surprise) OVER past AS prior_eps_surprise,
               lag(reported_eps_filled) OVER past AS prior_eps
        FROM ({SCORING_FEATURES}) WINDOW past AS (PARTITION BY company_symbol ORDER BY date))
    SELECT company_symbol, date, reported_eps, {MEASURE_LIST}, lag_eps, lag_netinc,
           prior_eps_growth, inc_growth, prior_eps_surprise, date_ts, year, quarter,
           if(date < '2022-01-01', 'train', 'test') AS split
    FROM shifted
    WHERE prior_eps IS NOT NULL AND {all_finite(["reported_eps", *LEAK_FREE_FEATURES])}"""

SPLIT_HOLDOUT = f"""
    SELECT company_symbol, date,
           if(('0x' || left(md5('42|' || company_symbol || '|' || date), 8))::BIGINT
              < 0.8 * 2 ** 32, 'train', 'test') AS split
    FROM ({TRAINING_FEATURES})"""

INDEX_COMPANIES = f"""
    WITH numbered AS (
        SELECT company_symbol, count(*) AS n,
               row_number() OVER (ORDER BY count(*) DESC, company_symbol) - 1 AS number
        FROM ({TRAINING_FEATURES}) GROUP BY company_symbol)
    SELECT company_symbol, coalesce(n, 0) AS training_rows,
           coalesce(number, (SELECT count(*) FROM numbered)) AS company_index,
           (SELECT count(*) + 1 FROM numbered) AS slots
    FROM (SELECT DISTINCT company_symbol FROM ({CURRENT_OBSERVATIONS}))
    LEFT JOIN numbered USING (company_symbol)"""

ASSEMBLE_FEATURES = f"""
    WITH dense AS (
        SELECT company_symbol, date,
               [{_AS_DOUBLES}] || [(slot = company_index)::DOUBLE FOR slot IN range(slots)] AS cells
        FROM ({SCORABLE_ROWS}) JOIN ({INDEX_COMPANIES}) USING (company_symbol))
    SELECT company_symbol, date, len(cells)::INT AS vector_size,
           [(place - 1)::INT FOR cell, place IN cells IF cell <> 0] AS positions,
           [cell FOR cell IN cells IF cell <> 0] AS entries
    FROM dense"""

FEATURE_VALUES = f"""
    FROM (SELECT date, reported_eps, unnest({list(FEATURES)}) AS feature,
                 unnest([{_AS_DOUBLES}]) AS x
          FROM ({TRAINING_FEATURES}))
    WHERE {finite("x")}"""

FEATURE_PROFILE = f"""
    WITH cells AS ({FEATURE_VALUES}),
    spread AS (
        SELECT feature, count(*) AS n, min(x) AS minimum, max(x) AS maximum, avg(x) AS mean,
               stddev_pop(x) AS stddev
        FROM cells GROUP BY feature),
    related AS (
        SELECT feature, corr(x, reported_eps) AS label_correlation
        FROM cells WHERE {finite("reported_eps")} GROUP BY feature
        HAVING min(x) < max(x) AND min(reported_eps) < max(reported_eps))
    SELECT feature, coalesce(n, 0) AS finite_rows,
           (SELECT count(*) FROM ({TRAINING_FEATURES})) - finite_rows AS other_rows,
           minimum, maximum, mean, stddev, label_correlation
    FROM ({_FEATURE_NAMES}) LEFT JOIN spread USING (feature) LEFT JOIN related USING (feature)"""

FEATURE_DRIFT = f"""
    WITH shares AS (
        SELECT feature, date < '2022-01-01' AS is_old,
               sum(is_old::INT) OVER up_to / nullif(sum(is_old::INT) OVER whole, 0) AS old_share,
               sum(1 - is_old::INT) OVER up_to / nullif(sum(1 - is_old::INT) OVER whole, 0)
                   AS recent_share
        FROM ({FEATURE_VALUES})
        WINDOW whole AS (PARTITION BY feature), up_to AS (PARTITION BY feature ORDER BY x))
    SELECT feature, count(*) FILTER (is_old) AS old_rows,
           count(*) FILTER (NOT is_old) AS recent_rows,
           max(abs(old_share - recent_share)) AS distance
    FROM ({_FEATURE_NAMES}) LEFT JOIN shares USING (feature)
    WHERE feature NOT IN ('date_ts', 'year', 'quarter')
    GROUP BY feature"""
