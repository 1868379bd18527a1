"""Helpers for small test corpora. All words, pages and addresses in these tests are synthetic."""

import random
import string
from collections.abc import Hashable, Iterable, Sequence
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quartercast.functions.literals import create_literal_df

DOCUMENTS_SCHEMA = "doc_id bigint, text string"
LABELLED_DOCUMENTS_SCHEMA = "doc_id bigint, text string, lang string, source string"
PAGES_SCHEMA = "page_id bigint, url string, html string"

# Column names that the operators use internally, plus one that needs quoting.
INTERNAL_COLUMN_NAMES = [
    "row",
    "_row",
    "_fields",
    "_staying",
    "doc",
    "node",
    "order",
    "size",
    "a.b",
]


def table(
    spark: SparkSession,
    rows: Sequence[tuple],
    schema: str = DOCUMENTS_SCHEMA,
    num_partitions: int = 3,
):
    """Create a DataFrame from ``rows`` with the given number of partitions."""
    return create_literal_df(spark, rows, schema).repartition(num_partitions)


def create_corpus_folder(corpus_dir: Path, table_name: str, df: DataFrame) -> str:
    """Write ``df`` as a table in ``corpus_dir`` and return the directory path."""
    df.write.parquet(str(corpus_dir / f"{table_name}.parquet"))
    return str(corpus_dir)


def with_clashing_columns(df: DataFrame, *output_columns: str) -> DataFrame:
    """Add columns whose names collide with an operator's internal and output columns."""
    return df.withColumns(
        {name: F.lit("mine") for name in [*INTERNAL_COLUMN_NAMES, *output_columns]}
    )


def assert_extra_columns_kept(rows: Iterable) -> None:
    """Assert that the internal-name columns added by ``with_clashing_columns`` are unchanged."""
    assert {row[name] for row in rows for name in INTERNAL_COLUMN_NAMES} == {"mine"}


def random_words(
    rng: random.Random, count: int, alphabet: str = string.ascii_lowercase
) -> list[str]:
    """Generate ``count`` random words of 3 to 11 letters."""
    return ["".join(rng.choices(alphabet, k=rng.randint(3, 11))) for _ in range(count)]


def replace_random_words(
    rng: random.Random, words: Sequence[str], num_replacements: int
) -> list[str]:
    """Return a copy of ``words`` with ``num_replacements`` of them replaced at random."""
    result = list(words)
    for index in rng.sample(range(len(words)), num_replacements):
        result[index] = random_words(rng, 1)[0]
    return result


def find_connected_components(
    nodes: Iterable[Hashable], edges: Iterable[tuple]
) -> dict:
    """Map each node to its connected component by merging sets along the edges."""
    components = {node: {node} for node in nodes}
    for src, dst in edges:
        merged = components[src] | components[dst]
        components.update(dict.fromkeys(merged, merged))
    return components


def null_first(value: int | None) -> tuple:
    """Return a sort key that orders nulls first."""
    return value is not None, value
