"""Exact top-k inner product search using a Voronoi join (Lu, Shen, Chen and Ooi, 2012).

Queries are normalised to unit length, and candidates are mapped onto the unit sphere with an extra
coordinate. A higher inner product then means a shorter distance, so the triangle inequality applies.

Both sides are partitioned into cells by nearest pivot. Per-cell statistics bound the search radius
of each cell's queries, and a candidate is routed only to queries whose radius it may fall within.
Tasks compute exact integer scores for bounded-size blocks, and the per-block top-k results are
merged. How clustered the vectors are affects how much is pruned, but never the result.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quartercast.functions.literals import create_literal_df
from quartercast.llm.batches import expand, map_values
from quartercast.llm.frames import column, stage, with_struct_fields
from quartercast.session import get_shuffle_partitions

# Vectors with a squared norm below this cannot overflow a 64-bit score.
_MAX_SQUARED_LENGTH = 2.0**62
_MAX_EXACT_DOUBLE = 2.0**52
# Well above the rounding error of a sum of distances between unit vectors.
_ROUNDING_MARGIN = 1e-5
_SCORES_PER_STEP = 1 << 21
_COMPONENT_BYTES = 8
_BLOCKS_PER_TASK = 4
# Maximum scoring cost multiplier for packing cells together to share one copy of their candidates.
_PACKING_OVERHEAD = 1.25
_MATCH_SCHEMA = "query_id bigint, variant bigint, vec_id bigint, score bigint"


@dataclass(frozen=True)
class JoinLayout:
    """Partitioning settings for the search. These do not affect the result.

    Cell statistics and broadcast routing tables have at most ``pivots`` squared rows. Blocks start
    at about ``block_queries`` queries and ``block_candidates`` candidates. Each row is replicated
    per block of the other side, so blocks grow with the input, up to about ``block_bytes`` of
    vectors per side.
    """

    pivots: int = 128
    block_queries: int = 4096
    block_candidates: int = 8192
    block_bytes: int = 32 << 20


DEFAULT_LAYOUT = JoinLayout()


@dataclass(frozen=True)
class _CellStats:
    """Row count and radius (maximum distance to the pivot) of each Voronoi cell."""

    rows: np.ndarray
    radius: np.ndarray

    @classmethod
    def of(cls, cell_assignments: DataFrame, pivots: int) -> _CellStats:
        stats = cls(np.zeros(pivots, np.int64), np.zeros(pivots))
        summary = cell_assignments.groupBy("cell").agg(F.count("*"), F.max("distance"))
        for cell, row_count, radius in summary.collect():
            stats.rows[cell], stats.radius[cell] = row_count, radius
        return stats


def quantise(vector: Column, scale: int = 1024) -> Column:
    """Quantise each component to ``floor(scale * x)``, or null if not a finite 64-bit integer."""

    def quantise_component(value: Column) -> Column:
        scaled = value.cast("double") * scale
        return F.when(F.abs(scaled) < 2.0**63, F.floor(scaled))

    return F.transform(vector, quantise_component)


def top_inner_products(
    queries: DataFrame,
    candidates: DataFrame,
    k: int = 10,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
    layout: JoinLayout = DEFAULT_LAYOUT,
) -> DataFrame:
    """Return up to ``k`` top-scoring candidates per query as ``query_id, rank, vec_id, score``.

    IDs and vector components are integers. Ties go to the smaller ID, and a query never matches its
    own ID. Rows are excluded if the ID, the vector or any component is null, or if the vector's norm
    is at least 2 ** 31. Vectors with fewer components are zero-padded. Queries are deduplicated,
    duplicate candidates are ranked separately, and other columns are ignored. If either input is
    empty, the result is empty.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    queries, candidates = (
        _filter_valid_vectors(df, id_column, vector_column)
        for df in (queries, candidates)
    )
    query_blocks, candidate_blocks = route_blocks(
        queries.distinct(), candidates, k, layout
    )
    block_keys = ["pack", "query_block", "candidate_block"]
    matches = (
        query_blocks.withColumn("variant", F.xxhash64("vector"))
        .groupBy(*block_keys)
        .cogroup(candidate_blocks.groupBy(*block_keys))
        .applyInArrow(
            lambda left, right: _top_k_in_block(left, right, k), _MATCH_SCHEMA
        )
    )
    score_window = Window.partitionBy("query_id", "variant").orderBy(
        F.desc("score"), "vec_id"
    )
    ranked = matches.withColumn("rank", F.row_number().over(score_window))
    return ranked.filter(F.col("rank") <= k).select(
        "query_id", "rank", "vec_id", "score"
    )


def route_blocks(
    queries: DataFrame, candidates: DataFrame, k: int, layout: JoinLayout
) -> tuple[DataFrame, DataFrame]:
    """Replicate query and candidate (``id``, ``vector``) rows to every block that needs them.

    Neighbouring query cells are grouped into a ``pack``. Each pack's queries and required
    candidates are hash-partitioned into blocks, which spreads a skewed cell across many tasks.
    """
    spark = candidates.sparkSession
    dimensions = queries.union(candidates).agg(F.max(F.size("vector"))).first()[0] or 0
    max_norm = math.sqrt(
        candidates.agg(F.max(_squared_length("vector"))).first()[0] or 1
    )
    sample = (
        candidates.orderBy(F.xxhash64("id")).limit(layout.pivots).toArrow()["vector"]
    )
    pivots = np.unique(
        _project_to_sphere(_to_matrix(sample, dimensions), max_norm), axis=0
    )
    if not len(pivots):
        pivots = np.zeros((1, dimensions + 1))
    queries = _assign_cells(queries, pivots, None)
    candidates = _assign_cells(candidates, pivots, max_norm)

    query_stats = _CellStats.of(queries, len(pivots))
    candidate_stats = _CellStats.of(candidates, len(pivots))
    pivot_distances = _pivot_distances(pivots, pivots)
    # A candidate can be within the search radius only if it is at least this far from its own pivot.
    search_radius = query_stats.radius + _search_radius(candidates, pivot_distances, k)
    lower_bounds = (
        pivot_distances
        - (query_stats.radius + search_radius)[:, None]
        - _ROUNDING_MARGIN
    )
    candidate_counts = candidate_stats.rows * (candidate_stats.radius >= lower_bounds)
    max_block_rows = max(layout.block_bytes // (_COMPONENT_BYTES * (dimensions + 1)), 1)
    packs = _pack_cells(
        query_stats.rows,
        candidate_counts,
        pivot_distances,
        layout.block_queries,
        max_block_rows,
    )
    query_routes, candidate_routes = [], []
    for pack_id, query_cells in enumerate(packs):
        min_distances = np.maximum(lower_bounds[query_cells].min(axis=0), 0)
        candidate_cells = np.flatnonzero(
            candidate_counts[query_cells].any(axis=0)
        ).tolist()
        num_queries = query_stats.rows[query_cells].sum()
        num_candidates = candidate_stats.rows[candidate_cells].sum()
        query_blocks = math.ceil(num_queries / max_block_rows)
        # Split candidates beyond what memory requires only as far as needed to keep all tasks busy.
        target_blocks = (
            _BLOCKS_PER_TASK
            * get_shuffle_partitions(spark)
            * num_queries
            / query_stats.rows.sum()
        )
        blocks_for_parallelism = min(
            target_blocks / query_blocks, num_candidates / layout.block_candidates
        )
        candidate_blocks = math.ceil(
            max(num_candidates / max_block_rows, blocks_for_parallelism, 1)
        )
        query_routes += [
            (cell, pack_id, query_blocks, candidate_blocks, 0.0) for cell in query_cells
        ]
        candidate_routes += [
            (cell, pack_id, query_blocks, candidate_blocks, min_distances[cell])
            for cell in candidate_cells
        ]

    def replicate_to_blocks(
        df: DataFrame, routes: list[tuple], hash_column: str, explode_column: str
    ) -> DataFrame:
        schema = (
            "cell int, pack int, query_blocks int, candidate_blocks int, nearest double"
        )
        # The partition ID spreads duplicate rows across blocks and is stable when a scan is retried.
        block_id = F.pmod(
            F.xxhash64("id", F.spark_partition_id()), F.col(f"{hash_column}s")
        ).cast("int")
        return (
            df.join(F.broadcast(create_literal_df(spark, routes, schema)), "cell")
            .filter(F.col("distance") >= F.col("nearest"))
            .withColumn(hash_column, block_id)
            .withColumn(
                explode_column,
                F.explode(F.sequence(F.lit(0), F.col(f"{explode_column}s") - 1)),
            )
            .select("pack", "query_block", "candidate_block", "id", "vector")
        )

    return (
        replicate_to_blocks(queries, query_routes, "query_block", "candidate_block"),
        replicate_to_blocks(
            candidates, candidate_routes, "candidate_block", "query_block"
        ),
    )


def _squared_length(vector_column: str) -> Column:
    return F.aggregate(
        vector_column, F.lit(0.0), lambda acc, x: acc + x.cast("double") * x
    )


def _filter_valid_vectors(
    df: DataFrame, id_column: str, vector_column: str
) -> DataFrame:
    vectors = df.select(
        column(id_column).cast("bigint").alias("id"),
        column(vector_column).cast("array<bigint>").alias("vector"),
    )
    has_valid_norm = _squared_length("vector") < _MAX_SQUARED_LENGTH
    return stage(vectors.filter(F.col("id").isNotNull() & has_valid_norm))


def _to_matrix(vectors: pa.Array | pa.ChunkedArray, dimensions: int) -> np.ndarray:
    lengths = pc.list_value_length(vectors).to_numpy()
    matrix = np.zeros((len(vectors), dimensions))
    matrix[np.arange(dimensions) < lengths[:, None]] = pc.list_flatten(
        vectors
    ).to_numpy()
    return matrix


def _project_to_sphere(matrix: np.ndarray, longest: float | None) -> np.ndarray:
    """Project vectors onto the unit sphere, adding one dimension.

    ``longest`` is the maximum norm when projecting candidates, or ``None`` for queries.
    """
    norms = np.linalg.norm(matrix, axis=1, keepdims=True)
    if longest is None:
        return np.hstack([matrix / np.maximum(norms, 1), np.zeros_like(norms)])
    return np.hstack(
        [matrix / longest, np.sqrt(np.maximum(1 - (norms / longest) ** 2, 0))]
    )


def _pivot_distances(points: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    squared_distances = (
        (points**2).sum(axis=1)[:, None]
        + (pivots**2).sum(axis=1)
        - 2 * points @ pivots.T
    )
    return np.sqrt(np.maximum(squared_distances, 0))


def _assign_cells(
    df: DataFrame, pivots: np.ndarray, longest: float | None
) -> DataFrame:
    """Add each row's nearest pivot (``cell``) and ``distance`` to it, then stage the result."""
    nearest_pivot_fn = partial(_nearest_pivot, pivots, longest)
    assignment = map_values(
        nearest_pivot_fn, F.col("vector"), "cell int, distance double"
    )
    return stage(with_struct_fields(df, assignment, "cell", "distance"))


def _nearest_pivot(
    pivots: np.ndarray, longest: float | None, vectors: pa.Array
) -> pa.Array:
    distances = _pivot_distances(
        _project_to_sphere(_to_matrix(vectors, pivots.shape[1] - 1), longest), pivots
    )
    fields = [distances.argmin(axis=1).astype(np.int32), distances.min(axis=1)]
    return pa.StructArray.from_arrays(fields, ["cell", "distance"])


def _search_radius(
    candidates: DataFrame, pivot_distances: np.ndarray, k: int
) -> np.ndarray:
    """Return a radius around each pivot that is guaranteed to contain ``k + 1`` distinct IDs.

    The extra ID is needed because one of them may be the query's own.
    """
    distance_window = Window.partitionBy("cell").orderBy("distance", "id")
    ranked = candidates.withColumn("rank", F.row_number().over(distance_window))
    neighbours = (
        ranked.filter(F.col("rank") <= k + 1).select("id", "cell", "distance").toArrow()
    )
    _, unique_idx = np.unique(neighbours["id"].to_numpy(), return_index=True)
    if len(unique_idx) <= k:
        return np.full(len(pivot_distances), np.inf)
    cells, distances = (
        neighbours[name].to_numpy()[unique_idx] for name in ("cell", "distance")
    )
    return np.partition(pivot_distances[:, cells] + distances, k, axis=1)[:, k]


def _pack_cells(
    query_counts: np.ndarray,
    candidate_counts: np.ndarray,
    pivot_distances: np.ndarray,
    soft_limit: int,
    hard_limit: int,
) -> list[list[int]]:
    """Greedily pack non-empty query cells, grouping the largest remaining one with its neighbours.

    A multi-cell pack holds up to ``soft_limit`` queries regardless of the candidates they need, and
    up to ``hard_limit`` if their candidates mostly overlap. ``candidate_counts`` gives the number of
    candidates required for each (query cell, candidate cell) pair.
    """
    remaining_cells = sorted(
        np.flatnonzero(query_counts).tolist(), key=lambda cell: -query_counts[cell]
    )
    packs = []
    while remaining_cells:
        nearest_cells = sorted(
            remaining_cells, key=pivot_distances[remaining_cells[0]].__getitem__
        )
        pack_sizes = np.cumsum(query_counts[nearest_cells])
        required_counts = candidate_counts[nearest_cells].astype(float)
        packed_cost = pack_sizes * np.maximum.accumulate(required_counts).sum(axis=1)
        unpacked_cost = np.cumsum(
            query_counts[nearest_cells] * required_counts.sum(axis=1)
        )
        should_pack = (pack_sizes <= soft_limit) | (
            packed_cost <= _PACKING_OVERHEAD * unpacked_cost
        )
        packs.append(
            nearest_cells[
                : np.flatnonzero(should_pack & (pack_sizes <= hard_limit)).max(
                    initial=0
                )
                + 1
            ]
        )
        remaining_cells = [cell for cell in remaining_cells if cell not in packs[-1]]
    return packs


def _top_k_in_block(queries: pa.Table, candidates: pa.Table, k: int) -> pa.Table:
    matches = [np.zeros((4, 0), np.int64)]
    if len(queries) and len(candidates):
        candidates = candidates.sort_by("id")
        vector_columns = (queries["vector"], candidates["vector"])
        dimensions = max(
            pc.max(pc.list_value_length(col)).as_py() for col in vector_columns
        )
        query_matrix, candidate_matrix = (
            _to_matrix(col, dimensions) for col in vector_columns
        )
        if (
            math.prod(
                np.linalg.norm(m, axis=1).max()
                for m in (query_matrix, candidate_matrix)
            )
            > _MAX_EXACT_DOUBLE
        ):
            query_matrix, candidate_matrix = query_matrix.astype(
                np.int64
            ), candidate_matrix.astype(np.int64)
        query_ids = queries["id"].to_numpy()
        variants = queries["variant"].to_numpy()
        candidate_ids = candidates["id"].to_numpy()
        batch_size = max(_SCORES_PER_STEP // len(candidate_ids), 1)
        for start in range(0, len(queries), batch_size):
            batch = slice(start, start + batch_size)
            scores = (query_matrix[batch] @ candidate_matrix.T).astype(np.int64)
            rows, columns = _top_k_indices(
                scores, query_ids[batch, None] != candidate_ids, k
            )
            matches.append(
                [
                    query_ids[batch][rows],
                    variants[batch][rows],
                    candidate_ids[columns],
                    scores[rows, columns],
                ]
            )
    return pa.table(
        list(np.hstack(matches)), ["query_id", "variant", "vec_id", "score"]
    )


def _top_k_indices(
    scores: np.ndarray, valid_mask: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices of each row's top ``k`` valid scores, breaking ties by lowest column."""
    masked = np.where(valid_mask, scores, np.iinfo(np.int64).min)
    kth_idx = max(scores.shape[1] - k, 0)
    rows, columns = np.nonzero(
        valid_mask & (masked >= np.partition(masked, kth_idx)[:, [kth_idx]])
    )
    order = np.lexsort((-scores[rows, columns], rows))
    top_k = order[expand(np.bincount(rows))[1] < k]
    return rows[top_k], columns[top_k]
