"""Exact top-k inner product search using dual cover trees, with the top level distributed across the cluster.

Queries and candidates share one index: each vector is assigned to the cell of the nearest of a few well-separated
centroids. A query first searches one block of its own cell, and the kth score from that block is a lower bound
on its final scores. It is then routed only to cells whose covering radius allows a score that high. For each
pair of a query block and a candidate block, both sides are indexed as cover trees and traversed together.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from chartlake.functions.text import quoted
from chartlake.llm.arrays import lengths_to_offsets
from chartlake.llm.corpus import hash_sample
from chartlake.llm.cover_tree import (
    NO_SCORE,
    Ball,
    CoverTree,
    DualTreeSearch,
    score_bound,
    select_farthest_first_centres,
)
from chartlake.session import materialize, shuffle_partitions

BLOCK_VECTORS = 8192

# Maximum number of vector components sampled for centroid selection, which caps the centroids at 32 MB.
SAMPLE_COMPONENTS = 1 << 22
MAX_CELLS = 4096

# Number of vectors that a task compares against all centroids at once.
ROUTING_BATCH_SIZE = 512

# Inner products fit in 64 bits when the vector norms are below this limit.
MAX_NORM = 2.0**31


def quantize(vector: Column, scale: int) -> Column:
    """Quantize each component to ``floor(scale * x)``, or to null if ``x`` is null or not finite."""
    return F.transform(
        vector, lambda x: F.when(F.abs(x) < math.inf, F.floor(x.cast("double") * scale))
    )


def top_inner_products(
    queries: DataFrame,
    candidates: DataFrame,
    k: int,
    skip_own_id: bool = True,
    id_col: str = "vec_id",
    vector_col: str = "vector",
    block_vectors: int = BLOCK_VECTORS,
    sample_vectors: int = 16_384,
) -> DataFrame:
    """Return the top ``k`` candidates (or all, if fewer) by inner product for each integer query vector.

    Centroids are selected from at most ``sample_vectors`` candidates; they affect pruning but never the result.
    Returns ``query_id``, a 1-based ``rank``, ``vec_id`` and ``score``. Ties are broken by the smaller id, and
    ``skip_own_id`` excludes the candidate with the same id as the query.

    A row is dropped if its id, its vector or any component is null, or if its norm is at least 2 ** 31, where
    scores would overflow. Vectors with fewer dimensions are zero-padded. Rows are deduplicated by id, keeping
    the maximum vector. The result is empty if either input is empty. Other columns are ignored.
    """
    if k < 1:
        raise ValueError(f"k must be at least 1, not {k}")
    valid_queries, valid_candidates = (
        _filter_valid_vectors(df, id_col, vector_col) for df in (queries, candidates)
    )
    index = CellIndex.of(valid_queries, valid_candidates, block_vectors, sample_vectors)
    search = partial(_top_k_in_tile, k, skip_own_id)
    matches = index.meet(
        index.visits(k, skip_own_id), search, "query_id long, vec_id long, score long"
    )
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    )
    return matches.select("query_id", rank.alias("rank"), "vec_id", "score").where(
        F.col("rank") <= k
    )


@dataclass(frozen=True)
class CellIndex:
    """Index that assigns each query and candidate to a ``cell`` and to a ``block`` within that cell.

    For each cell, ``balls`` bounds the candidates and ``blocks`` is the number of blocks they are hash-partitioned
    into by id. This spreads a skewed cell, such as one with many duplicates of a vector, across many tasks.
    """

    queries: DataFrame
    candidates: DataFrame
    balls: Ball
    blocks: np.ndarray
    block_vectors: int

    @classmethod
    def of(
        cls,
        queries: DataFrame,
        candidates: DataFrame,
        block_vectors: int,
        sample_vectors: int,
    ) -> CellIndex:
        """Build the index from two DataFrames with ``id`` and ``vector`` columns."""
        centroids = _select_centroids(candidates, block_vectors, sample_vectors)
        combined = queries.withColumn("asks", F.lit(True)).union(
            candidates.withColumn("asks", F.lit(False))
        )
        vectors = combined.groupBy("asks", "id").agg(F.max("vector").alias("vector"))
        assign_cells = partial(
            _assign_nearest_centroid,
            queries.sparkSession.sparkContext.broadcast(centroids),
        )
        schema = "asks boolean, id long, vector array<long>, cell long, distance double, length double"
        assigned = materialize(vectors.mapInArrow(assign_cells, schema))

        aggregates = F.count("*"), F.max("distance"), F.max("length")
        sizes, radii, max_norms = _collect_cell_stats(
            assigned.where("NOT asks"), len(centroids), *aggregates
        )
        balls = Ball(centroids, np.linalg.norm(centroids, axis=1), radii, max_norms)
        block_counts = np.maximum(np.ceil(sizes / block_vectors), 1)
        columns = (
            "id",
            "vector",
            "cell",
            F.pmod(F.hash("id"), _lookup_cell_count(block_counts)).alias("block"),
        )
        query_df, candidate_df = (
            assigned.where(condition).select(*columns)
            for condition in ("asks", "NOT asks")
        )
        return cls(query_df, candidate_df, balls, block_counts, block_vectors)

    def visits(self, k: int, skip_own_id: bool) -> DataFrame:
        """Replicate each query, with its score lower bound ``floor``, to all blocks of the cells that may reach it."""
        route = partial(
            _routes_from_tile,
            k,
            skip_own_id,
            self.queries.sparkSession.sparkContext.broadcast(self.balls),
        )
        routed = materialize(
            self.meet(
                self.queries,
                route,
                "id long, vector array<long>, floor long, to array<long>",
            )
        )
        query_cells = routed.select(
            "id", "vector", "floor", F.explode("to").alias("cell")
        )
        return query_cells.withColumn(
            "block",
            F.explode(F.sequence(F.lit(0), _lookup_cell_count(self.blocks) - 1)),
        )

    def meet(
        self,
        probes: DataFrame,
        search: Callable[[pa.Table, pa.Table], pa.Table],
        schema: str,
    ) -> DataFrame:
        """Cogroup the queries in ``probes`` with the candidates and apply ``search`` to each block that has queries.

        Queries are salted into groups of about ``block_vectors`` rows, and the block is replicated to each group.
        """
        (probe_counts,) = _collect_cell_stats(probes, len(self.blocks), F.count("*"))
        salt_counts = np.ceil(probe_counts / self.blocks / self.block_vectors)
        num_partitions = int(
            np.clip(
                salt_counts @ self.blocks,
                1,
                4 * shuffle_partitions(probes.sparkSession),
            )
        )
        num_salts = _lookup_cell_count(salt_counts).cast("long")
        keys = ("cell", "block", "strip")
        salted = probes.withColumn("strip", F.pmod(F.xxhash64("id"), num_salts))
        replicated = self.candidates.where(num_salts > 0).withColumn(
            "strip", F.explode(F.sequence(F.lit(0), num_salts - 1))
        )
        query_groups, candidate_groups = (
            df.repartition(num_partitions, *keys).groupBy(*keys)
            for df in (salted, replicated)
        )
        empty_result = to_arrow_schema(StructType.fromDDL(schema)).empty_table()
        return query_groups.cogroup(candidate_groups).applyInArrow(
            lambda queries, block: (
                search(queries, block) if len(queries) else empty_result
            ),
            schema,
        )


def _filter_valid_vectors(df: DataFrame, id_col: str, vector_col: str) -> DataFrame:
    vectors = df.selectExpr(
        f"bigint({quoted(id_col)}) AS id",
        f"CAST({quoted(vector_col)} AS array<long>) AS vector",
    )
    squared_norm = F.aggregate(
        "vector", F.lit(0.0), lambda acc, x: acc + x.cast("double") * x
    )
    return vectors.where(F.col("id").isNotNull() & (squared_norm < MAX_NORM**2))


def _select_centroids(
    candidates: DataFrame, block_vectors: int, sample_vectors: int
) -> np.ndarray:
    """Select about one centroid per block of candidates, falling back to the origin if the sample is empty."""
    count, dim = candidates.agg(F.count("*"), F.max(F.size("vector"))).first()
    sample_size = min(sample_vectors, SAMPLE_COMPONENTS // (dim or 1))
    sample = _to_matrix(
        hash_sample(candidates, "id", sample_size, count).toArrow()["vector"]
    )
    if not len(sample):
        return np.zeros((1, 0))
    return select_farthest_first_centres(
        sample.astype(float), min(math.ceil(count / block_vectors), MAX_CELLS)
    )


def _collect_cell_stats(
    df: DataFrame, num_cells: int, *aggregates: Column
) -> np.ndarray:
    """Collect an array with one row per aggregate and one column per cell, using 0 for empty cells."""
    stats = np.zeros((num_cells, len(aggregates)))
    for cell, *values in df.groupBy("cell").agg(*aggregates).collect():
        stats[cell] = values
    return stats.T


def _lookup_cell_count(counts: np.ndarray) -> Column:
    return F.expr(f"array({', '.join(map(str, counts.astype(int)))})[int(cell)]")


def _assign_nearest_centroid(
    shared: Broadcast, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in _slice_batches(batches):
        points, centroids = _pad_to_same_width(
            _to_matrix(batch["vector"]).astype(float), shared.value
        )
        cells = ((centroids**2).sum(axis=1) - 2 * points @ centroids.T).argmin(axis=1)
        distances = np.linalg.norm(points - centroids[cells], axis=1)
        norms = np.linalg.norm(points, axis=1)
        names = [*batch.schema.names, "cell", "distance", "length"]
        yield pa.record_batch([*batch.columns, cells, distances, norms], names)


def _routes_from_tile(
    k: int, skip_own_id: bool, shared: Broadcast, queries: pa.Table, block: pa.Table
) -> pa.Table:
    search = _search(queries, block, k, skip_own_id)
    with_bounds = (
        queries.select(["id", "vector"])
        .take(search.queries.order)
        .append_column("floor", [search.scores[:, -1]])
    )
    balls, routes = shared.value, []
    for batch in _slice_batches(with_bounds.to_batches()):
        points, centroids = _pad_to_same_width(
            _to_matrix(batch["vector"]).astype(float), balls.centre
        )
        norms = np.linalg.norm(points, axis=1, keepdims=True)
        cell_balls = Ball(centroids, balls.length, balls.radius, balls.longest)
        probe_mask = (
            score_bound(Ball(points, norms, 0.0, norms), cell_balls)
            >= batch["floor"].to_numpy()[:, None]
        )
        routes.append(
            pa.ListArray.from_arrays(
                lengths_to_offsets(probe_mask.sum(axis=1)), np.nonzero(probe_mask)[1]
            )
        )
    return with_bounds.append_column("to", pa.chunked_array(routes))


def _top_k_in_tile(
    k: int, skip_own_id: bool, queries: pa.Table, block: pa.Table
) -> pa.Table:
    search = _search(queries, block, k, skip_own_id, queries["floor"].to_numpy())
    has_match = search.scores != NO_SCORE
    query_ids = search.queries.ids[np.nonzero(has_match)[0]]
    return pa.table(
        {
            "query_id": query_ids,
            "vec_id": search.ids[has_match],
            "score": search.scores[has_match],
        }
    )


def _search(
    queries: pa.Table,
    block: pa.Table,
    k: int,
    skip_own_id: bool,
    lower_bounds: np.ndarray | None = None,
) -> DualTreeSearch:
    query_matrix, candidate_matrix = _pad_to_same_width(
        _to_matrix(queries["vector"]), _to_matrix(block["vector"])
    )
    search = DualTreeSearch(
        CoverTree(queries["id"].to_numpy(), query_matrix), k, skip_own_id, lower_bounds
    )
    if len(block):
        search.add(CoverTree(block["id"].to_numpy(), candidate_matrix))
    return search


def _slice_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    return (
        batch.slice(start, ROUTING_BATCH_SIZE)
        for batch in batches
        for start in range(0, len(batch), ROUTING_BATCH_SIZE)
    )


def _to_matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert ``vectors`` to a zero-padded matrix with one row per vector."""
    lengths = pc.list_value_length(vectors).to_numpy()
    matrix = np.zeros((len(lengths), lengths.max(initial=0)), np.int64)
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = pc.list_flatten(
        vectors
    ).to_numpy()
    return matrix


def _pad_to_same_width(*matrices: np.ndarray) -> list[np.ndarray]:
    width = max(matrix.shape[1] for matrix in matrices)
    return [
        np.pad(matrix, ((0, 0), (0, width - matrix.shape[1]))) for matrix in matrices
    ]
