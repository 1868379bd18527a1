"""Numeric expressions for ratios, rounding and missing-value checks."""

import math
from collections.abc import Callable, Iterable
from functools import reduce
from operator import and_

from pyspark.sql import Column
from pyspark.sql import functions as F

from quartercast.functions.literals import ColumnOrName, as_column

_LONG_LIMIT = 2.0**63


def as_double(value: ColumnOrName) -> Column:
    """Cast to double so that arithmetic cannot raise an overflow error."""
    return as_column(value).cast("double")


def is_finite(value: ColumnOrName) -> Column:
    """Return true unless the value is null, NaN or infinite."""
    # Spark orders NaN above infinity, so one comparison excludes both.
    return as_column(value).isNotNull() & (F.abs(as_double(value)) < math.inf)


def is_finite_or_null(value: ColumnOrName) -> Column:
    """Return true unless the value is NaN or infinite."""
    return as_column(value).isNull() | is_finite(value)


def finite_or_null(value: ColumnOrName) -> Column:
    """Replace NaN and infinite values with null so that aggregates skip them."""
    return F.when(is_finite(value), as_column(value))


def all_of(
    predicate: Callable[[ColumnOrName], Column], values: Iterable[ColumnOrName]
) -> Column:
    """Return true if every value satisfies ``predicate``."""
    return reduce(and_, map(predicate, values))


def all_not_missing(names: Iterable[str]) -> Column:
    """Return true if none of the named columns is null or NaN."""
    return F.expr(
        " AND ".join(f"`{name}` IS NOT NULL AND NOT isnan(`{name}`)" for name in names)
    )


def all_finite(names: Iterable[str]) -> Column:
    """Check ``is_finite`` for all named columns, building the expression in one JVM call."""
    checks = [
        f"`{name}` IS NOT NULL AND abs(double(`{name}`)) < double('inf')"
        for name in names
    ]
    return F.expr(" AND ".join(checks))


def fits_long(value: Column) -> Column:
    """Check whether a double can be truncated to a 64-bit integer without overflow."""
    return (value >= -_LONG_LIMIT) & (value < _LONG_LIMIT)


def truncate(value: Column) -> Column:
    """Truncate a finite double toward zero. The result is a double, so it cannot overflow."""
    return value - value % 1


def relative_change(current: ColumnOrName, base: ColumnOrName) -> Column:
    """Return ``(current - base) / base``, or null if an operand is null or the base is zero.

    Used for growth rates (base is the prior period) and earnings surprises (base is the estimate).
    The divisor keeps its sign, so going from -1 to -0.5 is a change of -0.5.
    """
    return F.try_divide(as_double(current) - as_double(base), as_double(base))


def change_or_zero(current: ColumnOrName, base: ColumnOrName) -> Column:
    """Return ``relative_change``, coalescing null to 0."""
    return F.coalesce(relative_change(current, base), F.lit(0.0))


def round_cents(value: ColumnOrName) -> Column:
    """Round the shortest decimal representation to 2 places, with ties away from zero."""
    return F.round(value, 2)


def root_mean_square(value: ColumnOrName) -> Column:
    """Return the root mean square as an aggregate expression, ignoring nulls."""
    return F.sqrt(F.avg(as_column(value) * as_column(value)))


def mean_absolute(value: ColumnOrName) -> Column:
    """Return the mean absolute value as an aggregate expression, ignoring nulls."""
    return F.avg(F.abs(value))
