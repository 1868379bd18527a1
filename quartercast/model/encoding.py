"""One-hot encoding of the company for estimators that take feature vectors.

``StringIndexer`` collects all symbols in one process and sends the list to every task. This index
is a DataFrame that Spark builds and joins, so it scales to any number of companies.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quartercast.columns import COMPANY, FEATURES, KEY_COLUMNS
from quartercast.functions.numbers import as_double
from quartercast.operators.features import is_training_row, with_strict_features
from quartercast.operators.ordering import with_row_number
from quartercast.sources.scratch import materialize


def training_row_counts(observed_df: DataFrame) -> DataFrame:
    """Count ``training_rows`` for every observed company, including companies with none."""
    features_df = with_strict_features(observed_df)
    return features_df.groupBy(COMPANY).agg(
        F.count_if(is_training_row()).alias("training_rows")
    )


def number_companies(counts_df: DataFrame) -> DataFrame:
    """Assign zero-based company indices, ordered by descending ``training_rows``, then by symbol.

    All companies without training rows share the last index, ``slots - 1``.
    """
    counts_df = materialize(counts_df)
    num_seen = F.lit(counts_df.filter(F.col("training_rows") > 0).count()).cast(
        "bigint"
    )
    return with_row_number(counts_df, [-F.col("training_rows"), COMPANY]).select(
        *counts_df.columns,
        F.least(F.col("position") - 1, num_seen).alias("company_index"),
        (num_seen + 1).alias("slots"),
    )


def build_sparse_vectors(scorable_df: DataFrame, index_df: DataFrame) -> DataFrame:
    """Build a sparse vector of each row's features followed by its one-hot encoded company.

    Only non-zero entries are stored, so row size does not grow with the number of companies.
    """
    values = [*map(as_double, FEATURES), F.lit(1.0)]
    indices = [
        *map(F.lit, range(len(FEATURES))),
        len(FEATURES) + F.col("company_index"),
    ]
    masked_indices = [
        F.when(value != 0, index).otherwise(-1) for value, index in zip(values, indices)
    ]
    return scorable_df.join(index_df, COMPANY).select(
        *KEY_COLUMNS,
        (len(FEATURES) + F.col("slots")).cast("int").alias("vector_size"),
        F.array_remove(F.array(*masked_indices).cast("array<int>"), -1).alias(
            "positions"
        ),
        F.array_remove(F.array(*values), 0.0).alias("entries"),
    )
