"""Tests that corpus queries with exact results match their reference SQL."""

import math
import random

import pytest

from quartercast.llm import queries, queries_sql
from tests.comparing import assert_matches_sql
from tests.llm.corpora import PAGES_SCHEMA, create_corpus_folder, table

REFERENCE_SQL = {
    queries.archived_pages: queries_sql.ARCHIVED_PAGES,
    queries.nearest_embeddings: queries_sql.NEAREST_EMBEDDINGS,
    queries.url_verdicts: queries_sql.URL_VERDICTS,
    queries.exact_copies: queries_sql.EXACT_COPIES,
}


@pytest.fixture(scope="module")
def odd_corpus_dir(spark, tmp_path_factory) -> str:
    """Write corpus tables with many nulls, ties and duplicates. Texts and URLs are synthetic."""
    rng = random.Random(5)
    data_dir = tmp_path_factory.mktemp("odd-corpus")
    ids = [None, *range(-200, 3000, 25)]
    texts = [
        None,
        "",
        " ",
        "Same",
        "sAME",
        "Ärger",
        "ärger",
        "x" * 5000,
        "X" * 5000 + "!",
    ]
    hosts = [
        "net",
        "a.NET",
        "example.net",
        "b.example.com",
        "myexample.com",
        "x.org",
        "org:80",
        "",
    ]
    paths = [
        "",
        "/",
        "/en",
        "/en/a",
        "/de/",
        "/DE/",
        "/fr/b?x",
        "?to=http://net/",
        "#/en/",
    ]
    urls = [None, "net/", *(f"http://{host}{path}" for host in hosts for path in paths)]
    vectors = [
        None,
        [1.0, None],
        [math.nan, 0.0],
        [math.inf, 1.0],
        [0.0, 0.0],
        [-0.3, 0.7],
    ]
    vectors += [[rng.uniform(-1, 1), rng.uniform(-1, 1)] for _ in range(20)]

    pages = [(page_id, rng.choice(urls), rng.choice(texts)) for page_id in ids]
    embeddings = [(vec_id, rng.choice(vectors)) for vec_id in ids]
    schema = "vec_id bigint, embedding array<float>"
    create_corpus_folder(
        data_dir, "pages", table(spark, pages + pages[::7], PAGES_SCHEMA)
    )
    create_corpus_folder(
        data_dir,
        "embeddings",
        spark.createDataFrame(embeddings + embeddings[::7], schema),
    )
    return create_corpus_folder(
        data_dir, "documents", table(spark, [(i, rng.choice(texts)) for i in ids])
    )


@pytest.mark.parametrize("folder", ["small_dir", "odd_corpus_dir"])
@pytest.mark.parametrize("query", REFERENCE_SQL, ids=lambda query: query.__name__)
def test_query_matches_reference_sql(spark, request, folder, query):
    data_dir = request.getfixturevalue(folder)
    assert_matches_sql(query(spark, data_dir), data_dir, REFERENCE_SQL[query])
