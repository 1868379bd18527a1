"""Skew-resistant equi-joins for data where one key holds a large share of the rows.

Adaptive query execution (AQE) can split a skewed join only if both sides come directly from a
shuffle, which is not the case when one side is aggregated on the join key. These joins do not
rely on it.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quartercast.session import broadcast_limit, get_shuffle_partitions

ROWS_PER_SALT = 10_000
# A single task can sort this many feed rows in a few megabytes.
ROWS_PER_WHOLE_KEY = 100_000

_SALTS_PER_TASK = 8
_ROW_OVERHEAD_BYTES = 24


def lookup_join(
    df: DataFrame, lookup_df: DataFrame, on: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join to a lookup table with unique keys, broadcasting it if small and salting otherwise.

    ``lookup_df`` is evaluated twice, so it should be materialized or cheap to compute.
    """
    if _is_broadcastable(lookup_df):
        return df.join(F.broadcast(lookup_df), list(on), how)
    return salted_join(df, lookup_df, on, how)


def prefilter_by_keys(keys_df: DataFrame, *dfs: DataFrame) -> list[DataFrame]:
    """Semi-join each DataFrame to the distinct keys in ``keys_df`` if they can be broadcast.

    Use this only when a later join drops the unmatched rows anyway. If the keys are too large to
    broadcast, the inputs are returned unfiltered, as an extra shuffle would outweigh the savings.
    """
    if not _is_broadcastable(keys_df):
        return list(dfs)
    return [df.join(F.broadcast(keys_df), keys_df.columns, "left_semi") for df in dfs]


def salted_join(
    df: DataFrame,
    lookup_df: DataFrame,
    on: Sequence[str],
    how: str = "left",
    rows_per_salt: int = ROWS_PER_SALT,
) -> DataFrame:
    """Run an inner, left, semi or anti join, salting the hot keys of ``df`` to balance tasks.

    Only the lookup rows for hot keys are replicated, once per salt.
    """
    hot_keys = _find_hot_keys(df, on, rows_per_salt)
    # The partition ID spreads out duplicate rows and, unlike rand(), is stable across retries.
    df, lookup_df = _add_salts(
        df, lookup_df, on, hot_keys, "_salt", F.spark_partition_id()
    )
    return df.join(lookup_df, [*on, "_salt"], how).drop("_salt")


def many_to_many_join(
    left: DataFrame,
    right: DataFrame,
    on: Sequence[str],
    rows_per_salt: int = ROWS_PER_SALT,
) -> DataFrame:
    """Run a salted inner join where either or both sides may have hot keys.

    Salts depend only on row values, so a later filter on the join keys can be pushed down to the
    scans. Each side should therefore include a column that uniquely identifies its rows.
    """
    left_hot_keys, right_hot_keys = (
        _find_hot_keys(df, on, rows_per_salt) for df in (left, right)
    )
    left, right = _add_salts(left, right, on, left_hot_keys, "_left_salt")
    right, left = _add_salts(right, left, on, right_hot_keys, "_right_salt")
    return left.join(right, [*on, "_left_salt", "_right_salt"]).drop(
        "_left_salt", "_right_salt"
    )


def split_hot_keys(df: DataFrame, on: Sequence[str]) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into rows whose key fits in a single task and rows with a hot key.

    Counting scans the key columns once and each output scans ``df`` again, so ``df`` should be
    materialized or cheap to compute. If there are no hot keys, AQE skips the second output.
    """
    hot_keys = _find_hot_keys(df, on, ROWS_PER_WHOLE_KEY)
    is_hot = F.xxhash64(*on) == F.col("_hot")
    return df.join(hot_keys, is_hot, "left_anti"), df.join(
        hot_keys, is_hot, "left_semi"
    )


def _is_broadcastable(df: DataFrame) -> bool:
    row_bytes = F.octet_length(F.struct("*").cast("string")) + _ROW_OVERHEAD_BYTES
    return (df.agg(F.sum(row_bytes)).first()[0] or 0) <= broadcast_limit(
        df.sparkSession
    )


def _find_hot_keys(df: DataFrame, on: Sequence[str], rows_per_salt: int) -> DataFrame:
    """Return the hash and salt count of each key that needs salting.

    The limit caps the broadcast size. Keys beyond it are joined unsalted, but each is smaller than
    every returned key and so holds less than an eighth of an average task's rows.
    """
    max_salts = _SALTS_PER_TASK * get_shuffle_partitions(df.sparkSession)
    num_salts = F.least(F.ceil(F.col("count") / rows_per_salt), F.lit(max_salts))
    return F.broadcast(
        df.groupBy(F.xxhash64(*on).alias("_hot"))
        .count()
        .filter(F.col("count") > rows_per_salt)
        .orderBy(F.desc("count"), "_hot")
        .limit(max_salts)
        .select("_hot", num_salts.alias("_salts"))
    )


def _add_salts(
    skewed_df: DataFrame,
    replicated_df: DataFrame,
    on: Sequence[str],
    hot_keys: DataFrame,
    salt_col: str,
    *extra_hash_cols: Column,
) -> tuple[DataFrame, DataFrame]:
    """Assign one salt to each ``skewed_df`` row and copy ``replicated_df`` rows once per salt."""
    if any(
        skewed_df.schema[name].dataType != replicated_df.schema[name].dataType
        for name in on
    ):
        raise TypeError(
            f"The keys {list(on)} must have the same types on both sides to hash alike"
        )
    num_salts = F.coalesce("_salts", F.lit(1))
    hash_bucket = F.pmod(F.xxhash64(*extra_hash_cols, *skewed_df.columns), num_salts)
    row_salt = F.when(num_salts > 1, hash_bucket).otherwise(0)
    all_salts = F.explode(F.sequence(F.lit(0), num_salts - 1))
    return tuple(
        df.join(hot_keys, F.xxhash64(*on) == F.col("_hot"), "left").select(
            *df.columns, salt.alias(salt_col)
        )
        for df, salt in ((skewed_df, row_salt), (replicated_df, all_salts))
    )
