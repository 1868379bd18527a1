"""Shared DuckDB SQL fragments. Each table is registered as a view with the same name."""

from collections.abc import Iterable

from quartercast.columns import FEATURES, MEASURES

MEASURE_LIST = ", ".join(MEASURES)


def finite(value: str) -> str:
    """Build a predicate that is true unless the value is null, NaN or infinite."""
    return f"coalesce(isfinite(({value})::DOUBLE), false)"


def all_finite(values: Iterable[str]) -> str:
    """Build a predicate that is true if every value is finite."""
    return " AND ".join(map(finite, values))


def relative_change_sql(current: str, base: str) -> str:
    """Build SQL for the relative change from ``base`` to ``current``; null if ``base`` is zero."""
    return f"((({current})::DOUBLE - ({base})::DOUBLE) / nullif(({base})::DOUBLE, 0))"


def as_decimal(value: str, scale: int) -> str:
    """Build SQL that rounds a double's shortest decimal representation to ``scale`` places.

    The result is null if the value is not finite or overflows the decimal type.
    """
    return f"round(try_cast(({value})::VARCHAR AS DECIMAL(38, 21)), {scale})"


def rounded(value: str, scale: int = 2) -> str:
    """Build SQL that rounds like ``as_decimal`` but returns a double.

    Values that are not finite or overflow the decimal type are returned unchanged.
    """
    return f"coalesce({as_decimal(value, scale)}::VARCHAR::DOUBLE, {value})"


def strict_date(expr: str) -> str:
    """Build SQL that strictly parses a yyyy-MM-dd string; null if it is not a valid date."""
    return f"""
        CASE WHEN regexp_full_match({expr}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') AND {expr} >= '0001'
             THEN try_cast({expr} AS DATE) END"""


def split_feature_value(row: str, node: str) -> str:
    """Build SQL for the feature value in ``row`` that the tree node ``node`` splits on."""
    cases = " ".join(f"WHEN '{name}' THEN {row}.{name}::DOUBLE" for name in FEATURES)
    company_indicator = f"({node}.feature = 'company=' || {row}.company_symbol)::INT"
    return f"CASE {node}.feature {cases} ELSE {company_indicator} END"


SCORABLE = " AND ".join(
    f"coalesce(NOT isnan({name}::DOUBLE), false)" for name in FEATURES
)


def tree_traversal_cte(query: str) -> str:
    """Build a recursive WITH clause that traverses the model's trees.

    ``inputs`` numbers the query's scorable rows and ``walk`` lists the nodes each row visits.
    """
    return f"""
        WITH RECURSIVE
        inputs AS MATERIALIZED (
            SELECT row_number() OVER () AS input_no, * FROM ({query}) WHERE {SCORABLE}),
        walk AS (
            SELECT input_no, unnest((SELECT list(DISTINCT tree_no) FROM model_nodes)) AS tree_no,
                   1 AS slot
            FROM inputs
            UNION ALL
            SELECT w.input_no, w.tree_no, 2 * w.slot + ({split_feature_value("i", "n")} > n.threshold)::INT
            FROM walk w JOIN model_nodes n USING (tree_no, slot) JOIN inputs i USING (input_no)
            WHERE n.feature <> 'leaf')"""


def scored(query: str) -> str:
    """Build SQL that returns the query's scorable rows with the saved model's ``predicted_eps``."""
    return f"""
        {tree_traversal_cte(query)}
        SELECT * EXCLUDE (input_no, prediction), {rounded("prediction")} AS predicted_eps
        FROM inputs JOIN (
            SELECT input_no, sum(tree_weight * node_value ORDER BY tree_no) AS prediction
            FROM walk JOIN model_nodes USING (tree_no, slot)
            WHERE feature = 'leaf' GROUP BY input_no) USING (input_no)"""
