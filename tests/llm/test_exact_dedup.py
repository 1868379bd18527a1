"""Test exact deduplication against a dictionary-based reference implementation."""

import hashlib
import random
from collections import defaultdict

from quartercast.llm.exact_dedup import drop_exact_duplicates, mark_exact_duplicates
from quartercast.llm.queries import exact_copies
from tests.comparing import assert_same_rows
from tests.llm.corpora import (
    assert_extra_columns_kept,
    create_corpus_folder,
    null_first,
    table,
    with_clashing_columns,
)

LONG_TEXT = "Lorem ipsum é " * 9000
EDGE_CASE_ROWS = [
    (1, None),
    (2, ""),
    (3, " "),
    (4, "Straße ÄB"),
    (5, "straße Äb"),
    (6, "straße äb"),
    (7, LONG_TEXT),
    (8, LONG_TEXT.replace("L", "l")),
    (9, LONG_TEXT[:-1] + "!"),
    (10, LONG_TEXT[:60_000] + "?" + LONG_TEXT[60_001:]),
    (11, "twice"),
    (11, "twice"),
    (12, "one id"),
    (12, "two texts"),
    (None, "twice"),
    (None, "no id"),
]


def verdicts(rows):
    normalized_rows = [(doc_id, (text or "").encode().lower()) for doc_id, text in rows]
    groups = defaultdict(list)
    for doc_id, text in normalized_rows:
        groups[text].append(doc_id)
    for doc_id, text in normalized_rows:
        keep_id = max(groups[text], key=null_first)
        digest = hashlib.sha256(text).hexdigest()
        yield doc_id, keep_id, len(groups[text]), doc_id == keep_id, digest


def test_edge_cases_match_reference(spark, tmp_path):
    result = exact_copies(
        spark, create_corpus_folder(tmp_path, "documents", table(spark, EDGE_CASE_ROWS))
    )
    assert_same_rows(result, verdicts(EDGE_CASE_ROWS))


def test_identical_small_blocks_get_same_id_across_range_partitions(
    spark, configure, like_large_data
):
    configure("spark.sql.execution.arrow.maxRecordsPerBatch", "37")
    rng = random.Random(1)
    texts = ["".join(rng.choices("ab", k=rng.randrange(8))) for _ in range(400)] + [
        "abababa"
    ] * 200
    rows = list(enumerate(texts))
    marked = mark_exact_duplicates(table(spark, rows), block_bytes=2).drop("text")
    assert_same_rows(marked, [expected_row[:4] for expected_row in verdicts(rows)])


def test_drop_duplicates_keeps_one_unchanged_row_per_text(spark):
    rows = [(1, "a"), (2, "A"), (2, "A"), (3, None), (4, "b"), (4, "B"), (None, "c")]
    docs = with_clashing_columns(table(spark, rows), "kept")
    result = drop_exact_duplicates(docs)
    deduplicated_rows = result.collect()
    assert result.dtypes == docs.dtypes
    assert sorted((row.doc_id for row in deduplicated_rows), key=null_first) == [
        None,
        2,
        3,
        4,
    ]
    assert_extra_columns_kept(deduplicated_rows)


def test_case_sensitive_matching_and_output_column_overwrite(spark):
    docs = with_clashing_columns(
        table(spark, [(1, "a"), (2, "A"), (3, "a")]), "KEPT", "keep_id"
    )
    rows = mark_exact_duplicates(docs, fold_case=False).orderBy("doc_id").collect()
    assert [(row.keep_id, row.kept) for row in rows] == [
        (3, False),
        (2, True),
        (3, True),
    ]
    assert_extra_columns_kept(rows)


def test_empty_table(spark):
    assert mark_exact_duplicates(table(spark, [])).collect() == []
