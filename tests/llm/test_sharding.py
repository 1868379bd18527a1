"""Tests for consistent-hash sharding: load balance, clockwise overflow and bounded reassignment."""

import bisect
import math
import zlib
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from quartercast.llm.queries import document_shards
from quartercast.llm.sharding import Ring, assign_shards, write_shards
from tests.comparing import (
    assert_distributed,
    assert_same_rows,
    measure_largest_task_share,
)
from tests.llm.corpora import (
    assert_extra_columns_kept,
    create_corpus_folder,
    table,
    with_clashing_columns,
)


def count_rows_per_shard(rows) -> Counter:
    """Assert that each shard's slots are contiguous from zero and return row counts per shard."""
    slots_by_shard = defaultdict(list)
    for row in rows:
        slots_by_shard[row.shard].append(row.slot)
    assert all(
        sorted(slots) == list(range(len(slots))) for slots in slots_by_shard.values()
    )
    return Counter(row.shard for row in rows)


def test_clockwise_overflow_skips_only_full_shards(spark):
    ring = Ring(shards=10, replicas=3, slack=0.1)
    ring_position = F.shiftrightunsigned(F.xxhash64(F.lit(ring.seed), "id"), 2)
    rows = assign_shards(
        spark.range(3000).withColumn("point", ring_position), ring, "id"
    ).collect()
    loads = count_rows_per_shard(rows)
    nodes = ring.nodes()
    overflow_count = 0
    assert max(loads.values()) == math.ceil(1.1 * 3000 / 10)
    for row in rows:
        start_index = bisect.bisect_left(nodes, (row.point,))
        clockwise_shards = [
            node.shard for node in nodes[start_index:] + nodes[:start_index]
        ]
        skipped_shards = clockwise_shards[: clockwise_shards.index(row.shard)]
        assert all(loads[shard] == max(loads.values()) for shard in skipped_shards)
        overflow_count += bool(skipped_shards)
    assert overflow_count


def test_adding_shard_or_rows_reassigns_few_rows(spark):
    def get_assignments(num_rows, num_shards):
        return dict(
            assign_shards(spark.range(num_rows), Ring(num_shards), "id")
            .drop("slot")
            .collect()
        )

    before = get_assignments(20_000, 16)
    for after, max_fraction in (
        (get_assignments(20_000, 17), 2 / 17),
        (get_assignments(20_200, 16), 0.02),
    ):
        assert sum(before[key] != after[key] for key in before) < max_fraction * len(
            before
        )


def test_shards_stay_balanced_with_skewed_key(spark, like_large_data):
    docs_df = spark.range(4003).select(
        F.when(F.col("id") % 2 == 0, F.col("id")).alias("doc_id")
    )
    sharded_df = assign_shards(docs_df, Ring(8))
    assert set(count_rows_per_shard(sharded_df.collect()).values()) == {500, 501}
    assert measure_largest_task_share(sharded_df) < 0.25
    assert_same_rows(assign_shards(docs_df.repartition(3), Ring(8)), sharded_df)


def test_edge_case_rows_are_sharded_without_python_udfs(spark, tmp_path):
    rows = [
        (1, None),
        (2, ""),
        (3, "é" * 500_000),
        (None, "x"),
        (4, "y"),
        (4, "y"),
        (4, "z"),
    ]
    result_df = document_shards(
        spark, create_corpus_folder(tmp_path, "documents", table(spark, rows))
    )
    encoded_docs = [(doc_id, (text or "").encode()) for doc_id, text in rows]
    expected = [
        (doc_id, len(data) + 1, zlib.crc32(data), "rows", None)
        for doc_id, data in encoded_docs
    ]
    assert_same_rows(result_df.drop("shard", "slot"), expected)
    assert set(count_rows_per_shard(result_df.collect()).values()) == {1}
    assert_distributed(result_df)


def test_shards_are_written_in_slot_order_with_all_columns(spark, tmp_path):
    docs_df = with_clashing_columns(
        spark.range(100).toDF("doc_id"), "shard", "point", "rank", "_key"
    )
    write_shards(assign_shards(docs_df, Ring(4)), str(tmp_path / "shards"))
    files = sorted((tmp_path / "shards/shard=2").glob("*.parquet"))
    rows = [row for file in files for row in spark.read.parquet(str(file)).collect()]
    assert [row.slot for row in rows] == list(range(25))
    assert_extra_columns_kept(rows)


def test_empty_table_and_invalid_shard_counts(spark):
    assert assign_shards(table(spark, []), Ring(3)).collect() == []
    for num_shards in (0, 10**6):
        with pytest.raises(ValueError):
            Ring(num_shards)
