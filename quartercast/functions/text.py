"""Strict parsing of CSV records and their values.

Spark's casts trim whitespace and accept values such as ``2023-1-5`` or ``1d``, and its CSV parser
repairs malformed quoting. To keep silently coerced values out of the models, text is validated
against a strict pattern before it is cast.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from quartercast.columns import METRICS
from quartercast.functions.literals import ColumnOrName, as_column, constant

# RFC 4180. The quantifiers are possessive, so matching takes linear time and constant stack space.
_FIELD = r'"(?:[^"]++|"")*+"|[^",]*+'
_RECORD = rf"\A(?:{_FIELD})(?:,(?:{_FIELD}))*+\z"

# Ordered narrowest first. Each numeric type can also represent the numeric types before it.
VALUE_TYPES = ["int", "bigint", "double", "date", "string"]

_VALUE_PATTERNS = {
    "bigint": r"[+-]?[0-9]++",
    "double": r"[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?|NaN",
    "date": r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}",
}


def csv_fields(line: Column) -> Column:
    """Split a CSV record into unquoted fields, or return null if its quoting is malformed."""
    fields = F.regexp_extract_all(F.concat(line, F.lit(",")), F.lit(f"({_FIELD}),"), 1)
    fast_path = F.when(~line.contains('"'), F.split(line, ","))
    return fast_path.when(line.rlike(_RECORD), F.transform(fields, _unquote))


def strip_byte_order_mark(line: Column) -> Column:
    """Remove the byte order mark (BOM) that some programs write at the start of a file."""
    return F.regexp_replace(line, r"\A\x{FEFF}", "")


def parse_value(text: Column, data_type: str) -> Column:
    """Parse text as a string, bigint, double or date, returning null for invalid input."""
    if data_type == "string":
        return text
    return F.when(_matches_type_pattern(text, data_type), text.try_cast(data_type))


def infer_narrowest_type(text: Column) -> Column:
    """Return the index in ``VALUE_TYPES`` of the first type whose format and range fit the text."""
    type_index = VALUE_TYPES.index
    long_value = text.try_cast("bigint")
    integer_type_index = (
        F.when(long_value.between(-(2**31), 2**31 - 1), type_index("int"))
        .when(long_value.isNotNull(), type_index("bigint"))
        .otherwise(type_index("double"))
    )
    return (
        F.when(_matches_type_pattern(text, "bigint"), integer_type_index)
        .when(_matches_type_pattern(text, "double"), type_index("double"))
        .when(parse_value(text, "date").isNotNull(), type_index("date"))
        .otherwise(type_index("string"))
    )


def metric_label(metric: ColumnOrName) -> Column:
    """Return a metric's display label, e.g. ``Net Income`` for ``net_income``."""
    labels = {name: name.replace("_", " ").title() for name in METRICS}
    return constant(labels, "map<string, string>")[as_column(metric)]


def _matches_type_pattern(text: Column, data_type: str) -> Column:
    return text.rlike(rf"\A(?:{_VALUE_PATTERNS[data_type]})\z")


def _unquote(field: Column) -> Column:
    inner = field.substr(F.lit(2), F.length(field) - 2)
    return F.when(
        field.startswith('"'), F.replace(inner, F.lit('""'), F.lit('"'))
    ).otherwise(field)
