"""Near-duplicate document detection using the weighted Jaccard similarity of word shingles.

Documents with identical shingle bags are grouped first. BagMinHash signatures of the distinct bags
are split into LSH bands, bags that share a band are compared exactly, and each connected component
of similar bags forms a cluster. Only the texts of bags that share a band are sent for comparison.
"""

from collections.abc import Iterable
from dataclasses import dataclass
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quartercast.llm.bag_minhash import Bags, compute_signatures, weighted_jaccard
from quartercast.llm.batches import Batches, split_batches, to_offsets_and_bytes
from quartercast.llm.components import label_components
from quartercast.llm.frames import (
    join_results,
    column,
    select_docs_by_key,
    row_key,
    stage,
    text_or_empty,
)
from quartercast.llm.hashing import compute_digests, splitmix64
from quartercast.llm.linking import Similarity, link_bucket_members
from quartercast.operators.joins import salted_join

_CHUNK_BYTES = 256 << 10


@dataclass(frozen=True)
class NearDedupSettings:
    """Similarity threshold and LSH parameters for near-duplicate detection.

    Two bags of similarity ``s`` share no band with probability ``(1 - s ** band_rows) ** bands``:
    with the defaults, 3 in a million at 0.8 and under 1 in 100 million at 0.85 or above.
    ``tile_members`` controls task size and does not affect the result.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    bands: int = 32
    band_rows: int = 5
    tile_members: int = 256

    def __post_init__(self) -> None:
        counts = (self.shingle_words, self.bands, self.band_rows, self.tile_members)
        if min(counts) < 1 or not 0 < self.threshold <= 1:
            raise ValueError(
                "Counts must be positive, and the threshold above 0 and at most 1"
            )


DEFAULT_SETTINGS = NearDedupSettings()


def mark_near_duplicates(
    docs: DataFrame,
    settings: NearDedupSettings = DEFAULT_SETTINGS,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Mark near-duplicate clusters, adding or replacing ``class_id``, ``class_size`` and ``kept``.

    ``class_id`` is the smallest id in the cluster, and that document is kept; null ids sort first.
    Text is lower-cased and split on whitespace. A text shorter than one shingle matches only texts
    with the same words, and null, empty and blank texts form one cluster. Rows with the same id and
    text are treated as one document: they get the same result, and each counts in ``class_size``.
    Empty input returns an empty result.
    """
    key = row_key(id_column, column(text_column))
    return join_results(
        docs, key, _compute_dedup_results(docs, key, text_column, settings)
    )


def drop_near_duplicates(
    docs: DataFrame,
    settings: NearDedupSettings = DEFAULT_SETTINGS,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return exactly one unchanged row per cluster: the one that ``mark_near_duplicates`` keeps."""
    key = row_key(id_column, column(text_column))
    results = _compute_dedup_results(docs, key, text_column, settings)
    return select_docs_by_key(docs, key, results.filter("kept"), text_column)


def _compute_dedup_results(
    docs: DataFrame, key: Column, text_column: str, settings: NearDedupSettings
) -> DataFrame:
    texts = docs.select(key.alias("row"), text_or_empty(text_column).alias("text"))
    row_type = texts.schema["row"].dataType.simpleString()
    schema = f"row {row_type}, digest binary, size bigint, buckets array<bigint>"
    hashed_docs = stage(
        texts.mapInArrow(partial(_compute_lsh_buckets, settings), schema)
    )
    bags = stage(
        hashed_docs.groupBy("digest")
        .agg(
            F.min("row").alias("first"),
            F.count("*").alias("copies"),
            F.max("size").alias("size"),
            F.first("buckets").alias("buckets"),
        )
        .withColumn("node", F.monotonically_increasing_id())
    )

    def fetch_texts(nodes: DataFrame) -> DataFrame:
        row_keys = bags.join(nodes, "node").select("node", F.col("first").alias("row"))
        return (
            texts.join(row_keys, "row").select("node", "text").dropDuplicates(["node"])
        )

    members = bags.select(F.explode("buckets").alias("bucket"), "node", "size")
    similarity = Similarity(
        fetch_texts, partial(_group_similar, settings), settings.tile_members
    )
    clustered_bags = stage(
        bags.join(
            link_bucket_members(members, similarity).edges, "node", "left"
        ).select(
            "digest", "first", "copies", F.coalesce("parent", "node").alias("class")
        )
    )
    clusters = clustered_bags.groupBy("class").agg(
        F.min("first").alias("keeper"), F.sum("copies").alias("class_size")
    )
    bag_results = salted_join(
        clustered_bags.select("digest", "class"), clusters, ["class"], "inner"
    )
    rows = hashed_docs.select("row", "digest").distinct()
    is_kept = F.col("row") == F.col("keeper")
    return stage(
        salted_join(rows, bag_results, ["digest"], "inner").select(
            "row",
            F.col("keeper.id").alias("class_id"),
            "class_size",
            is_kept.alias("kept"),
        )
    )


def _compute_lsh_buckets(
    settings: NearDedupSettings, batches: Iterable[pa.RecordBatch]
) -> Batches:
    """Compute each text's shingle bag digest and one LSH bucket per signature band."""
    num_hashes = settings.bands * settings.band_rows
    for batch in split_batches(batches, "text", _CHUNK_BYTES):
        bags = Bags.of(batch["text"], settings.shingle_words)
        signatures = (
            compute_signatures(bags, num_hashes).view(np.uint32).astype(np.uint64)
        )
        buckets = (
            splitmix64(signatures, np.arange(num_hashes))
            .reshape(-1, settings.band_rows)
            .sum(axis=1)
        )
        offsets = np.arange(len(batch) + 1, dtype=np.int32) * settings.bands
        yield pa.record_batch(
            {
                "row": batch["row"],
                "digest": compute_digests(bags.each()),
                "size": np.diff(to_offsets_and_bytes(batch["text"])[0]),
                "buckets": pa.ListArray.from_arrays(offsets, buckets.view(np.int64)),
            }
        )


def _group_similar(
    settings: NearDedupSettings, rows: pa.RecordBatch, bounds: np.ndarray
) -> np.ndarray:
    bags = Bags.of(rows["text"], settings.shingle_words)
    labels = []
    for start, stop in pairwise(bounds):
        edges = np.nonzero(
            weighted_jaccard(bags.between(start, stop)) >= settings.threshold
        )
        labels.append(start + label_components(stop - start, *edges))
    return np.concatenate(labels)
