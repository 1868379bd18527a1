"""Build the prediction report, conform it to the table schema, and upsert and compact it."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quartercast.columns import (
    COMPANY,
    DATE,
    DIFFERENCE,
    ESTIMATE,
    KEY_COLUMNS,
    LABEL,
    PREDICTED_EPS,
    PREDICTION,
    REPORT_COLUMNS,
    REPORT_VALUES,
)
from quartercast.functions.numbers import all_of, is_finite_or_null, round_cents
from quartercast.model import Model
from quartercast.operators.features import with_lenient_features
from quartercast.operators.versions import latest_per_group

# Schema constraints of the report table.
MAX_SYMBOL_LENGTH = 20
EPS_TYPE = "decimal(10,4)"
_EPS_OVERFLOW_THRESHOLD = 999_999.99995

STATUS = "status"
STATUS_OK = "ok"

_EPS_COLUMNS = (LABEL, ESTIMATE)


def with_residual(predictions: DataFrame) -> DataFrame:
    """Add ``predicted_eps`` and its ``difference`` from reported EPS, both rounded to cents."""
    rounded_df = predictions.withColumn(PREDICTED_EPS, round_cents(PREDICTION))
    return rounded_df.withColumn(
        DIFFERENCE, round_cents(F.col(PREDICTED_EPS) - F.col(LABEL))
    )


def build_report(panel: DataFrame, model: Model) -> DataFrame:
    """Return every scorable panel row with its prediction and residual."""
    return with_residual(model.predict(with_lenient_features(panel))).select(
        *REPORT_COLUMNS
    )


def has_long_symbol() -> Column:
    """Check whether the symbol exceeds the report table's length limit, in code points."""
    return F.length(COMPANY) > MAX_SYMBOL_LENGTH


def with_storage_status(df: DataFrame, finite_cols: Sequence[str] = ()) -> DataFrame:
    """Add ``status``: 'ok', or the first report table constraint that the row violates.

    ``finite_cols`` lists additional columns in which the destination cannot store NaN or infinity.
    """

    def is_storable(name: str) -> Column:
        if name in _EPS_COLUMNS:
            return F.col(name).isNull() | (F.abs(name) < _EPS_OVERFLOW_THRESHOLD)
        return is_finite_or_null(name)

    status = (
        F.when(F.col(COMPANY).isNull(), "missing_symbol")
        .when(has_long_symbol(), "long_symbol")
        .when(F.col(DATE).isNull(), "missing_date")
        .when(~all_of(is_storable, [*_EPS_COLUMNS, *finite_cols]), "bad_number")
        .otherwise(STATUS_OK)
    )
    return df.withColumn(STATUS, status)


def storable_rows(validated_df: DataFrame) -> DataFrame:
    """Return the 'ok' rows from ``with_storage_status``, with EPS columns cast to ``EPS_TYPE``."""
    eps_casts = {name: F.col(name).try_cast(EPS_TYPE) for name in _EPS_COLUMNS}
    return (
        validated_df.filter(F.col(STATUS) == STATUS_OK)
        .drop(STATUS)
        .withColumns(eps_casts)
    )


def rejected_rows(validated_df: DataFrame) -> DataFrame:
    """Return the invalid rows from ``with_storage_status``, with their original values."""
    return validated_df.filter(F.col(STATUS) != STATUS_OK)


def merge_reports(existing_df: DataFrame, updates_df: DataFrame) -> DataFrame:
    """Upsert a report by company and date, recording the ``action`` taken for each row."""
    old_row, new_row = F.col("_old"), F.col("_new")
    action = (
        F.when(old_row.isNull(), "inserted")
        .when(new_row.isNull(), "kept")
        .when(old_row == new_row, "unchanged")
        .otherwise("updated")
    )
    values = F.struct(*REPORT_VALUES)
    return (
        existing_df.select(*KEY_COLUMNS, values.alias("_old"))
        .join(
            updates_df.select(*KEY_COLUMNS, values.alias("_new")),
            list(KEY_COLUMNS),
            "full",
        )
        .select(
            *KEY_COLUMNS,
            F.coalesce(new_row, old_row).alias("_row"),
            action.alias("action"),
        )
        .select(*KEY_COLUMNS, "_row.*", "action")
    )


def compact(published_df: DataFrame) -> DataFrame:
    """Deduplicate by company and date, keeping the last published row and a ``copies`` count."""
    return latest_per_group(published_df, KEY_COLUMNS, ["id"], copies=F.count("*"))


def current_rows(published_df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return the given columns from the last published row for each company and date."""
    return latest_per_group(
        published_df.select(*KEY_COLUMNS, "id", *columns), KEY_COLUMNS, ["id"]
    ).drop("id")
