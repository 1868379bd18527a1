"""DataFrame helpers for operators that process narrow rows and join results back to documents."""

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import copy_context

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quartercast.operators.joins import ROWS_PER_SALT, salted_join
from quartercast.sources.scratch import materialize, scratch_scope

_SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_FILTER_WORDS = 1 << 20


def column(name: str) -> Column:
    """Return a top-level column by name, even if the name contains dots or backticks."""
    escaped = name.replace("`", "``")
    return F.col(f"`{escaped}`")


def text_or_empty(name: str) -> Column:
    """Return a text column as valid UTF-8, replacing null with an empty string."""
    return F.coalesce(F.make_valid_utf8(column(name)), F.lit(""))


def unique_column_name(df: DataFrame, base_name: str) -> str:
    """Return a temporary column name that does not collide with any column in ``df``."""
    existing_names = {name.lower() for name in df.columns}
    name = f"_{base_name}"
    while name in existing_names:
        name += "_"
    return name


def with_struct_fields(df: DataFrame, struct: Column, *fields: str) -> DataFrame:
    """Add or replace a column for each given struct field, evaluating the struct only once."""
    temp_column = unique_column_name(df, "fields")
    return (
        df.withColumn(temp_column, struct)
        .withColumns({f: F.col(temp_column)[f] for f in fields})
        .drop(temp_column)
    )


@contextmanager
def freeing_shuffles(spark: SparkSession) -> Iterator[None]:
    """Clean up shuffle files as soon as each write in this context completes.

    The files are never reused and would otherwise accumulate across an operator's steps.
    """
    previous_value = spark.conf.get(_SHUFFLE_CLEANUP)
    spark.conf.set(_SHUFFLE_CLEANUP, "true")
    try:
        yield
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP, previous_value)


def stage(df: DataFrame, compression: str | None = None) -> DataFrame:
    """Materialise ``df`` in shared scratch space, truncating lineage and deleting shuffle files."""
    with freeing_shuffles(df.sparkSession):
        return materialize(df, compression)


def stage_with_cleanup(
    build_fn: Callable[[], DataFrame], compression: str | None = None
) -> DataFrame:
    """Stage the result of ``build_fn``, then delete the intermediate tables it staged."""
    outer_context = copy_context()
    with scratch_scope():
        return outer_context.run(stage, build_fn(), compression)


def row_key(id_column: str, *content: Column) -> Column:
    """Build a document key from a nullable ID and a content hash that disambiguates reused IDs."""
    fields = {"id": column(id_column), "variant": F.xxhash64(*content)}
    # Materialised fields are nullable. These must be too, or joins cast the key and shuffle again.
    return F.struct(
        *[F.when(f.isNotNull(), f).alias(name) for name, f in fields.items()]
    )


def serialize_metadata(docs: DataFrame, text_column: str) -> Column:
    """Serialise all columns except the text to one string, so any type can be hashed and sorted."""
    return F.struct(*map(column, docs.drop(text_column).columns)).cast("string")


def join_results(docs: DataFrame, key: Column, results: DataFrame) -> DataFrame:
    """Left join ``results`` onto ``docs``, replacing any columns with the same name.

    ``results`` must be materialised and unique on its ``row`` key. Both sides of the join read
    directly from a shuffle, so adaptive query execution can split skewed keys.
    """
    key_column = unique_column_name(docs, "row")
    keyed_docs = docs.withColumn(key_column, key).drop(*results.drop("row").columns)
    return keyed_docs.join(
        results.withColumnRenamed("row", key_column), key_column, "left"
    ).drop(key_column)


def sparse_join(rows: DataFrame, few: DataFrame, how: str = "inner") -> DataFrame:
    """Inner or left join on the integer ``node`` column, shuffling only rows that may match.

    A bounded-size bitmap of the keys in ``few`` prefilters ``rows``, and the join resolves false
    positives. Both inputs may be scanned twice, so they should be materialised or cheap to compute.
    """
    word_idx = F.pmod(
        F.xxhash64(F.shiftright("node", 6).cast("bigint")), F.lit(_FILTER_WORDS)
    )
    bit_mask = F.expr("shiftleft(1L, int(node & 63))")
    bitmap = few.groupBy(word_idx.alias("_word")).agg(F.bit_or(bit_mask).alias("_bits"))
    rows_with_bitmap = rows.join(
        F.broadcast(bitmap), word_idx == F.col("_word"), "left"
    )
    may_match = F.coalesce(F.col("_bits").bitwiseAND(bit_mask), F.lit(0)) != 0
    joined = (
        rows_with_bitmap.filter(may_match).drop(*bitmap.columns).join(few, "node", how)
    )
    if how == "inner":
        return joined
    unmatched = rows_with_bitmap.filter(~may_match).drop(*bitmap.columns)
    return joined.unionByName(unmatched, allowMissingColumns=True)


def deduplicate_by_key(docs: DataFrame, key: Column, text_column: str) -> DataFrame:
    """Return one ``doc`` struct per ``row`` key, combining duplicates before the shuffle."""
    doc_struct = F.struct(*map(column, docs.columns))
    keyed_docs = docs.select(
        key.alias("row"),
        doc_struct.alias("doc"),
        serialize_metadata(docs, text_column).alias("order"),
    )
    return keyed_docs.groupBy("row").agg(F.min_by("doc", "order").alias("doc"))


def join_docs_to_uses(
    docs: DataFrame, key: Column, doc_refs: DataFrame, text_column: str
) -> DataFrame:
    """Join the ``doc`` struct for each ``row`` key onto the materialised table ``doc_refs``.

    Salting shuffles the texts a second time, so it is only applied when there is a hot key.
    """
    unique_docs = deduplicate_by_key(docs, key, text_column)
    max_refs_per_key = (
        doc_refs.groupBy(F.xxhash64("row")).count().agg(F.max("count")).first()[0] or 0
    )
    if max_refs_per_key > ROWS_PER_SALT:
        return salted_join(doc_refs, unique_docs, ["row"], "inner")
    return unique_docs.join(doc_refs, "row")


def select_docs_by_key(
    docs: DataFrame, key: Column, selected_keys: DataFrame, text_column: str
) -> DataFrame:
    """Return the documents whose key is in ``selected_keys.row``, deduplicated by key."""
    return (
        deduplicate_by_key(docs, key, text_column)
        .join(selected_keys, "row", "left_semi")
        .select("doc.*")
    )
