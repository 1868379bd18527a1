"""Collision-free exact deduplication using block-level content IDs.

Texts are split into fixed-size blocks. A distributed sort groups identical blocks, and each group
gets an integer ID (the ``name`` column). Adjacent IDs are then paired and the pairs assigned IDs in
the same way, halving each text until a single ID remains (Karp, Miller and Rosenberg, 1972). Two
texts get the same final ID if and only if their bytes are equal.

The text bytes are shuffled once, and no sorted row exceeds one block, regardless of text length.
"""

from collections.abc import Iterable
from functools import partial, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quartercast.llm.batches import (
    Batches,
    expand,
    from_offsets_and_bytes,
    split_batches,
    map_values,
    to_offsets_and_bytes,
)
from quartercast.llm.frames import (
    join_results,
    column,
    select_docs_by_key,
    row_key,
    stage,
)
from quartercast.operators.joins import salted_join

BLOCK_BYTES = 2048

_CHUNK_BYTES = 8 << 20
# A content ID packs its level, its sort partition ID and a per-partition counter.
_LEVEL_SHIFT = 56
_PARTITION_SHIFT = 32
_KEY_SCHEMA = "place int, length int, copies bigint, key binary"
_CONTENT_ID_SCHEMA = (
    "place int, length int, copies bigint, name bigint, edge_key binary"
)


def fold_ascii_case(text_column: str) -> Column:
    """Normalise text for comparison: lowercase only A-Z and replace null with an empty string."""
    text = F.coalesce(column(text_column), F.lit(""))
    return map_values(pc.ascii_lower, text, "string", _CHUNK_BYTES)


def mark_exact_duplicates(
    docs: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    fold_case: bool = True,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Flag exact duplicates by adding or replacing ``keep_id``, ``group_size`` and ``kept``.

    Each duplicate group keeps the document with the largest ID, with null IDs sorting lowest. Null
    text is treated as empty, and ``fold_case`` applies to A-Z only. Rows with the same ID and text
    are treated as one document: they get the same result, and each counts towards ``group_size``.
    Empty input produces an empty result.
    """
    key = row_key(id_column, column(text_column))
    return join_results(
        docs,
        key,
        _compute_dedup_results(docs, key, text_column, fold_case, block_bytes),
    )


def drop_exact_duplicates(
    docs: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    fold_case: bool = True,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Return exactly one unmodified row per distinct text, chosen as in ``mark_exact_duplicates``."""
    key = row_key(id_column, column(text_column))
    dedup_results = _compute_dedup_results(
        docs, key, text_column, fold_case, block_bytes
    )
    return select_docs_by_key(docs, key, dedup_results.filter("kept"), text_column)


def assign_content_ids(
    texts: DataFrame, fold_case: bool = True, block_bytes: int = BLOCK_BYTES
) -> DataFrame:
    """Assign content IDs to (``row``, ``text``) records.

    Return each distinct ``row`` with its content ID (``name``) and occurrence count (``copies``).
    """
    if block_bytes < 1:
        raise ValueError("A block must hold at least one byte")
    content = F.coalesce("text", F.lit("")).alias("text")
    split_fn = partial(_split_into_blocks, fold_case, block_bytes)
    blocks = texts.select("row", content).mapInArrow(
        split_fn, _schema_with_row_key(texts, _KEY_SCHEMA)
    )
    levels = [_assign_key_ids(blocks, 0)]
    max_blocks = levels[0].agg(F.max("length")).first()[0] or 1
    for level in range(1, (max_blocks - 1).bit_length() + 1):
        levels.append(_assign_key_ids(_pair_adjacent_ids(levels[-1]), level))
    final_ids = reduce(DataFrame.union, levels).filter(F.col("length") == 1)
    return stage(final_ids.groupBy("row", "name").agg(F.sum("copies").alias("copies")))


def _compute_dedup_results(
    docs: DataFrame, key: Column, text_column: str, fold_case: bool, block_bytes: int
) -> DataFrame:
    texts = docs.select(key.alias("row"), column(text_column).alias("text"))
    content_ids = assign_content_ids(texts, fold_case, block_bytes)
    groups = content_ids.groupBy("name").agg(
        F.max("row").alias("keeper"), F.sum("copies").alias("group_size")
    )
    is_canonical = F.col("row") == F.col("keeper")
    return stage(
        salted_join(content_ids, groups, ["name"], "inner").select(
            "row",
            F.col("keeper.id").alias("keep_id"),
            "group_size",
            is_canonical.alias("kept"),
        )
    )


def _schema_with_row_key(df: DataFrame, schema: str) -> str:
    return f"row {df.schema['row'].dataType.simpleString()}, {schema}"


def _split_into_blocks(
    fold_case: bool, size: int, batches: Iterable[pa.RecordBatch]
) -> Batches:
    """Split texts into one row per block. An empty text produces a single empty block."""
    for batch in split_batches(batches, "text", _CHUNK_BYTES):
        offsets, data = to_offsets_and_bytes(
            pc.ascii_lower(batch["text"]) if fold_case else batch["text"]
        )
        block_counts = np.maximum((np.diff(offsets) + size - 1) // size, 1)
        text_idx, block_idx = expand(block_counts)
        block_offsets = np.append(offsets[text_idx] + block_idx * size, offsets[-1])
        yield pa.record_batch(
            {
                "row": batch["row"].take(text_idx),
                "place": block_idx.astype(np.int32),
                "length": block_counts[text_idx].astype(np.int32),
                "copies": np.ones(len(text_idx), np.int64),
                "key": from_offsets_and_bytes(block_offsets, data, pa.binary()),
            }
        )


def _pair_adjacent_ids(content_ids: DataFrame) -> DataFrame:
    """Build the next level's keys from adjacent ID pairs. An unpaired last ID forms its own key."""
    is_left = F.col("place") % 2 == 0
    left_id, right_id = (
        F.max(F.when(side, F.col("name"))) for side in (is_left, ~is_left)
    )
    return (
        content_ids.filter(F.col("length") > 1)
        .groupBy(
            "row",
            F.shiftright("place", 1).alias("place"),
            F.shiftright(F.col("length") + 1, 1).alias("length"),
        )
        .agg(
            F.sum(F.when(is_left, F.col("copies"))).alias("copies"),
            F.concat_ws(" ", F.hex(left_id), F.hex(right_id))
            .cast("binary")
            .alias("key"),
        )
    )


def _assign_key_ids(keys: DataFrame, level: int) -> DataFrame:
    """Replace ``key`` with an ID (``name``) that rows share if and only if their keys are equal.

    Keys are sorted by hash and then by bytes, which keeps the sampled range boundaries small.
    Equality depends only on the bytes. Range partitioning also splits by document to spread hot
    keys across tasks. Each task assigns its own ID, and the redundant IDs are then remapped. There
    is one per boundary that splits a key, so the mapping scales with partitions rather than rows.
    """
    local_ids = stage(
        keys.withColumn("order", F.xxhash64("key"))
        .repartitionByRange("order", F.xxhash64("row", "place"))
        .sortWithinPartitions("order", "key")
        .mapInArrow(
            partial(_assign_run_ids, level),
            _schema_with_row_key(keys, _CONTENT_ID_SCHEMA),
        )
    )
    id_mapping = (
        local_ids.filter(F.col("edge_key").isNotNull())
        .select(
            "name",
            F.min("name").over(Window.partitionBy("edge_key")).alias("first_name"),
        )
        .filter(F.col("name") != F.col("first_name"))
    )
    return (
        local_ids.join(F.broadcast(id_mapping), "name", "left")
        .withColumn("name", F.coalesce("first_name", "name"))
        .select("row", "place", "length", "copies", "name")
    )


def _assign_run_ids(level: int, batches: Iterable[pa.RecordBatch]) -> Batches:
    """Assign sequential IDs to runs of equal keys in a sorted partition.

    A run that may continue in another partition emits its key once, in ``edge_key``.
    """
    last_id = (
        level << _LEVEL_SHIFT | TaskContext.get().partitionId() << _PARTITION_SHIFT
    )
    last_key = None
    for batch in batches:
        keys = batch["key"]
        hashes = batch["order"].to_numpy()
        key_changed = pc.not_equal(keys[1:], keys[:-1]).to_numpy(zero_copy_only=False)
        is_run_start = np.append(keys[0].as_py() != last_key, key_changed)
        run_ids = last_id + np.cumsum(is_run_start)
        is_boundary = is_run_start & ((hashes == hashes[0]) | (hashes == hashes[-1]))
        yield (
            batch.drop_columns(["key", "order"])
            .append_column("name", pa.array(run_ids))
            .append_column("edge_key", pc.if_else(is_boundary, keys, None))
        )
        last_id, last_key = run_ids[-1], keys[-1].as_py()
