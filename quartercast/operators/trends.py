"""Per-company trend metrics: earnings surprises, growth rates and trailing twelve-month sums.

The windows run on deduplicated periods, with at most one row per company, date and period type.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from quartercast.columns import (
    COMPANY,
    DATE,
    ESTIMATE,
    KEY_COLUMNS,
    LABEL,
    NET_INCOME,
    VERSION_COLUMNS,
)
from quartercast.functions.dates import month_index
from quartercast.functions.numbers import all_finite, finite_or_null, relative_change
from quartercast.operators.joins import split_hot_keys
from quartercast.operators.panel import forward_filled, company_window
from quartercast.operators.versions import (
    is_annual,
    is_quarterly,
    drop_null_keys,
    latest_per_group,
)

# Summing 64-bit amounts can overflow a bigint.
_EXACT_DECIMAL_TYPE = "decimal(38,0)"
_MONTH = "_month"
_GROWTH_COLUMNS = {
    "eps_growth": LABEL,
    "inc_growth": NET_INCOME,
    "sales_growth": "sales",
}


def summarise_estimate_beats(observations: DataFrame) -> DataFrame:
    """Count each company's beats, meets and misses, and its longest and current beat streaks."""
    reported, estimate = F.col(LABEL), F.col(ESTIMATE)
    last_streak_reset = forward_filled(F.when(reported <= estimate, F.col("_number")))
    return (
        observations.filter(all_finite([LABEL, ESTIMATE]))
        .withColumn("_number", F.row_number().over(company_window()).cast("bigint"))
        .withColumn("_streak", F.col("_number") - F.zeroifnull(last_streak_reset))
        .groupBy(COMPANY)
        .agg(
            F.count_if(reported > estimate).alias("beats"),
            F.count_if(reported == estimate).alias("meets"),
            F.count_if(reported < estimate).alias("misses"),
            F.max("_streak").alias("longest_streak"),
            F.max_by("_streak", DATE).alias("current_streak"),
        )
    )


def compute_surprises(eps: DataFrame) -> DataFrame:
    """Return the latest version of each reported period with its relative EPS surprise."""
    latest = latest_per_group(
        drop_null_keys(eps).select(*KEY_COLUMNS, *VERSION_COLUMNS, LABEL, ESTIMATE),
        KEY_COLUMNS,
        VERSION_COLUMNS,
    )
    surprise = relative_change(LABEL, ESTIMATE).alias("eps_surprise")
    return latest.filter(F.col(LABEL).isNotNull()).select(
        *KEY_COLUMNS, LABEL, ESTIMATE, surprise
    )


def period_growth(observations: DataFrame) -> DataFrame:
    """Compute growth against the company's previous observation, regardless of its age."""
    return _compute_growth(
        observations,
        F.lag(F.struct(DATE, *_GROWTH_COLUMNS.values())).over(company_window()),
    )


def yearly_growth(observations: DataFrame) -> DataFrame:
    """Compute growth against the company's latest observation in the same month a year earlier."""
    base_row = F.max(F.struct(DATE, *_GROWTH_COLUMNS.values())).over(
        _month_range_window(-12, -12)
    )
    return _compute_growth(observations.withColumn(_MONTH, month_index(DATE)), base_row)


def trailing_year_sums(observations: DataFrame) -> DataFrame:
    """Compute trailing twelve-month (TTM) period counts and sums of finite values."""
    sum_exprs = {
        "periods": F.lit(1),
        "eps_ttm": finite_or_null(LABEL),
        "net_income_ttm": F.col(NET_INCOME).cast(_EXACT_DECIMAL_TYPE),
        "sales_ttm": finite_or_null("sales"),
    }
    sums = _with_trailing_sums(
        observations.withColumn(_MONTH, month_index(DATE)), sum_exprs
    )
    return sums.withColumn("eps_ttm", F.round("eps_ttm", 4)).select(
        *KEY_COLUMNS, *sum_exprs
    )


def reconcile_years(statements: DataFrame, tolerance_pct: int = 1) -> DataFrame:
    """Compare each annual statement's latest net income with the sum of its four quarters."""
    latest = _current_incomes(
        drop_null_keys(statements).filter(is_quarterly() | is_annual())
    )
    quarterly = F.when(is_quarterly(), F.col(NET_INCOME).cast(_EXACT_DECIMAL_TYPE))
    sum_exprs = {
        "quarters": quarterly.isNotNull().cast("int"),
        "quarterly_income": quarterly,
    }
    annual = F.col(NET_INCOME).cast(_EXACT_DECIMAL_TYPE)
    within_tolerance = (
        F.abs(F.col("quarterly_income") - annual) * 100 <= F.abs(annual) * tolerance_pct
    )
    status = F.when(annual.isNull() | (F.col("quarters") != 4), "incomplete").when(
        within_tolerance, "match"
    )
    return (
        _with_trailing_sums(latest, sum_exprs)
        .filter(is_annual())
        .select(
            *KEY_COLUMNS,
            F.col(NET_INCOME).alias("annual_income"),
            *sum_exprs,
            status.otherwise("mismatch").alias("status"),
        )
    )


def _current_incomes(statements: DataFrame) -> DataFrame:
    """Return each statement's latest net income, partitioned and sorted for the trailing sums.

    Hot keys are deduplicated before repartitioning by company, to avoid a skewed task.
    """
    statement_key = [*KEY_COLUMNS, "period"]
    regular_rows, hot_rows = split_hot_keys(
        statements.select(*statement_key, *VERSION_COLUMNS, NET_INCOME), [COMPANY]
    )
    by_company = regular_rows.unionByName(
        latest_per_group(hot_rows, statement_key, VERSION_COLUMNS)
    ).repartition(COMPANY)
    # The month is derived from the date. Grouping by it too lets the windows reuse the same sort.
    with_month = by_company.withColumn(_MONTH, month_index(DATE))
    return latest_per_group(
        with_month, [COMPANY, _MONTH, DATE, "period"], VERSION_COLUMNS
    )


def _compute_growth(observations: DataFrame, base_row: Column) -> DataFrame:
    base = F.col("_base")
    rates = [
        relative_change(source_col, base[source_col]).alias(name)
        for name, source_col in _GROWTH_COLUMNS.items()
    ]
    with_base = observations.withColumn("_base", base_row)
    return with_base.select(*KEY_COLUMNS, base[DATE].alias("base_date"), *rates)


def _month_range_window(start: int, end: int) -> WindowSpec:
    return Window.partitionBy(COMPANY).orderBy(_MONTH).rangeBetween(start, end)


def _with_trailing_sums(df: DataFrame, sum_exprs: Mapping[str, Column]) -> DataFrame:
    """Sum each expression over the row's ``_month`` to date and the preceding eleven months."""
    month_to_date = Window.partitionBy(COMPANY, _MONTH).orderBy(DATE)
    # Apply the per-company window first so that the per-month window reuses its shuffle.
    prior_sums = {
        f"_old_{name}": F.sum(expr).over(_month_range_window(-11, -1))
        for name, expr in sum_exprs.items()
    }
    current_sums = {
        f"_new_{name}": F.sum(expr).over(month_to_date)
        for name, expr in sum_exprs.items()
    }
    partial_sums = df.withColumns(prior_sums).withColumns(current_sums)
    sum_pairs = {
        name: (F.col(f"_old_{name}"), F.col(f"_new_{name}")) for name in sum_exprs
    }
    totals = {
        name: F.coalesce(prior + current, prior, current)
        for name, (prior, current) in sum_pairs.items()
    }
    return partial_sums.withColumns(totals)
