"""Nearest-neighbour search by cosine similarity, using one vantage-point tree per shard.

On the unit sphere, Euclidean distance gives the same ranking as cosine similarity and satisfies the
triangle inequality. Each node splits its vectors at the median distance from a vantage point
(Yianilos, 1993), and the search uses the inequality to prune branches that cannot contain a close
enough vector.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    desc,
    exists,
    explode,
    forall,
    lit,
    row_number,
    sequence,
    size,
    zeroifnull,
)
from pyspark.sql.pandas.types import from_arrow_schema

from milepost.functions.arithmetic import hash_bucket
from milepost.llm.corpus import deduplicate_by_id, materialize

# Node n has children 2n and 2n + 1. ``near`` and ``far`` are the min and max distance of a node's
# vectors from its parent's vantage point. Leaves store the original vectors as one flat array.
NODE_FIELDS = pa.schema(
    {
        "dims": pa.int32(),
        "shard": pa.int32(),
        "node": pa.int64(),
        "near": pa.float64(),
        "far": pa.float64(),
        "vantage": pa.list_(pa.float64()),
        "vec_ids": pa.list_(pa.int64()),
        "vectors": pa.list_(pa.float64()),
    }
)
# Well above the floating-point error of a cosine similarity or a distance derived from it.
ROUNDING_TOLERANCE = 1e-6


def build_index(
    vectors: DataFrame, shard_values: int = 2**20, leaf_size: int = 128
) -> DataFrame:
    """Index the valid (``vec_id``, ``embedding``) rows as a materialized table of tree nodes.

    Each shard holds about ``shard_values`` vector components. Rows are hash-partitioned by id, so
    duplicate vectors are spread evenly. Vectors that are null, all zero, or have a null or
    non-finite component are excluded. Rows with the same id are deduplicated, keeping the greatest
    vector.
    """
    if leaf_size < 1:
        raise ValueError("leaf_size must be at least 1")

    def build_shard(key: tuple[pa.Scalar, ...], rows: pa.Table) -> pa.Table:
        dims, shard = (part.as_py() for part in key)
        rows = rows.sort_by("vec_id")
        nodes = _build_tree(
            rows["vec_id"].to_numpy(), _to_matrix(rows["embedding"], dims), leaf_size
        )
        shard_key = {"dims": dims, "shard": shard}
        return pa.Table.from_pylist([shard_key | node for node in nodes], NODE_FIELDS)

    sharded, _ = _partition_vectors(vectors, shard_values, "shard")
    shards = sharded.groupBy("dims", "shard")
    return materialize(shards.applyInArrow(build_shard, from_arrow_schema(NODE_FIELDS)))


def find_nearest_neighbours(
    index: DataFrame,
    queries: DataFrame,
    k: int = 5,
    factor: float = 3.0,
    block_values: int = 2**20,
) -> DataFrame:
    """Return each query's top ``k`` neighbours: ``query_id``, ``rank``, ``vec_id`` and ``score``.

    The search is approximate: a branch is pruned unless it could contain a vector ``factor`` times
    closer than the current k-th neighbour. A factor of 1 makes it exact. The score is always the
    exact cosine similarity, with ties broken by the smaller id. A query never matches its own id or
    vectors of a different dimension, and invalid queries are excluded as in ``build_index``. Each
    task searches one shard for one block of queries.
    """
    if k < 1 or factor < 1:
        raise ValueError("k and factor must be at least 1")

    def search_shard(nodes: pa.Table, query_block: pa.Table) -> pa.Table:
        return _TreeSearch(nodes, query_block, k, factor).run()

    query_blocks, n_blocks = _partition_vectors(queries, block_values, "block")
    n_shards = (index.agg(F.max("shard")).first()[0] or 0) + 1
    group_keys = ("dims", "shard", "block")
    rank_window = Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
    return (
        index.withColumn("block", _explode_range(n_blocks))
        .groupBy(*group_keys)
        .cogroup(
            query_blocks.withColumn("shard", _explode_range(n_shards)).groupBy(
                *group_keys
            )
        )
        .applyInArrow(search_shard, "query_id bigint, vec_id bigint, score double")
        .select(
            "query_id", row_number().over(rank_window).alias("rank"), "vec_id", "score"
        )
        .where(col("rank") <= k)
    )


def compute_recall(approximate: DataFrame, exact: DataFrame) -> float:
    """Return the fraction of ``exact`` neighbours in ``approximate``, for tuning ``factor``."""
    hits = approximate.select("query_id", "vec_id", lit(1).alias("hit"))
    recall = exact.join(hits, ["query_id", "vec_id"], "left").agg(
        avg(zeroifnull("hit"))
    )
    return recall.fillna(1.0).first()[0]


def _partition_vectors(
    vectors: DataFrame, values_per_partition: int, partition_col: str
) -> tuple[DataFrame, int]:
    """Return the valid vectors with a partition id column, and the number of partitions."""
    vector = col("embedding")
    is_finite = forall(vector, lambda value: F.abs(value) < float("inf"))
    valid_vectors = (
        deduplicate_by_id(vectors.select("vec_id", "embedding"), "vec_id", "embedding")
        .select(col("vec_id").cast("bigint"), vector, size(vector).alias("dims"))
        .where(is_finite & exists(vector, lambda value: value != 0))
    )
    n_partitions = (
        valid_vectors.agg(F.sum("dims")).first()[0] or 0
    ) // values_per_partition + 1
    return (
        valid_vectors.withColumn(
            partition_col, hash_bucket(n_partitions, "vec_id").cast("int")
        ),
        n_partitions,
    )


def _explode_range(count: int) -> Column:
    return explode(sequence(lit(0), lit(count - 1)))


def _to_matrix(embeddings: pa.ChunkedArray, dims: int) -> np.ndarray:
    return (
        embeddings.combine_chunks()
        .flatten()
        .to_numpy()
        .astype(np.float64)
        .reshape(-1, dims)
    )


def _rescale_vectors(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the rescaled vectors and their norms.

    Each vector is scaled by a power of two, which is exact and prevents overflow.
    """
    scaled = np.ldexp(vectors, -np.frexp(np.abs(vectors).max(axis=1, keepdims=True))[1])
    return scaled, np.sqrt(np.einsum("vd,vd->v", scaled, scaled))


def _cosine_to_euclidean(cosine: np.ndarray) -> np.ndarray:
    return np.sqrt(np.maximum(2 - 2 * cosine, 0))


def _build_tree(ids: np.ndarray, vectors: np.ndarray, leaf_size: int) -> Iterator[dict]:
    """Yield the nodes of one tree. Splitting by rank keeps it balanced even with duplicates."""
    scaled, norms = _rescale_vectors(vectors)
    unit_vectors = scaled / norms[:, None]
    stack = [(1, np.arange(len(ids)), 0.0, 0.0)]
    while stack:
        node, members, min_distance, max_distance = stack.pop()
        bounds = {"node": node, "near": min_distance, "far": max_distance}
        if len(members) <= leaf_size:
            yield {
                **bounds,
                "vec_ids": ids[members],
                "vectors": vectors[members].ravel(),
            }
            continue
        # Use the member farthest from the parent's vantage point: a point on the boundary gives a
        # wide spread of distances.
        vantage = unit_vectors[members[-1]]
        yield {**bounds, "vantage": vantage}
        distances = _cosine_to_euclidean(unit_vectors[members] @ vantage)
        for side, half in enumerate(
            np.array_split(np.argsort(distances, kind="stable"), 2)
        ):
            stack.append((2 * node + side, members[half], *distances[half[[0, -1]]]))


class _TreeSearch:
    """Searches one tree for a block of queries, vectorizing each step as a matrix product."""

    def __init__(self, nodes: pa.Table, query_block: pa.Table, k: int, factor: float):
        self.nodes, self.k, self.factor = nodes, k, factor
        self.row_of = {node: row for row, node in enumerate(nodes["node"].to_pylist())}
        self.near = nodes["near"].to_numpy()
        self.far = nodes["far"].to_numpy()
        self.dims = query_block["dims"][0].as_py() if len(query_block) else 1
        self.query_ids = query_block["vec_id"].to_numpy()
        self.queries, self.norms = _rescale_vectors(
            _to_matrix(query_block["embedding"], self.dims)
        )
        self.scores = np.full((len(query_block), k), -np.inf)
        self.found = np.zeros((len(query_block), k), np.int64)
        self.home = np.zeros(len(query_block), np.int64)

    def run(self) -> pa.Table:
        all_queries = np.arange(len(self.query_ids))
        if self.row_of:
            self._start_at_home(1, all_queries)
            self._explore(1, all_queries)
        query_idx, rank_idx = np.nonzero(np.isfinite(self.scores))
        return pa.table(
            {
                "query_id": self.query_ids[query_idx],
                "vec_id": self.found[query_idx, rank_idx],
                "score": self.scores[query_idx, rank_idx],
            }
        )

    def _start_at_home(self, node: int, active: np.ndarray) -> None:
        """Scan each query's most promising leaf first to get a tight initial pruning bound."""
        if not len(active):
            return
        if 2 * node not in self.row_of:
            self.home[active] = node
            self._scan(node, active)
            return
        inner_bound, outer_bound = self._gaps(node, active)
        self._start_at_home(2 * node, active[inner_bound <= outer_bound])
        self._start_at_home(2 * node + 1, active[inner_bound > outer_bound])

    def _explore(self, node: int, active: np.ndarray) -> None:
        if not len(active):
            return
        if 2 * node not in self.row_of:
            self._scan(node, active[self.home[active] != node])
            return
        for side, lower_bound in enumerate(self._gaps(node, active)):
            radius = _cosine_to_euclidean(self.scores[active, -1])
            self._explore(
                2 * node + side,
                active[self.factor * (lower_bound - ROUNDING_TOLERANCE) <= radius],
            )

    def _gaps(self, node: int, active: np.ndarray) -> list[np.ndarray]:
        """Return, per child, a lower bound on each query's distance to any vector in that child."""
        vantage = self.nodes["vantage"][self.row_of[node]].values.to_numpy()
        distance = _cosine_to_euclidean(
            self.queries[active] @ vantage / self.norms[active]
        )
        child_rows = self.row_of[2 * node], self.row_of[2 * node + 1]
        return [
            np.maximum(self.near[row] - distance, distance - self.far[row])
            for row in child_rows
        ]

    def _scan(self, leaf: int, active: np.ndarray) -> None:
        row = self.row_of[leaf]
        ids, values = (
            self.nodes[name][row].values.to_numpy() for name in ("vec_ids", "vectors")
        )
        vectors, norms = _rescale_vectors(values.reshape(-1, self.dims))
        approx_max_scores = (self.queries[active] @ (vectors.T / norms)).max(
            axis=1
        ) / self.norms[active]
        active = active[
            approx_max_scores >= self.scores[active, -1] - ROUNDING_TOLERANCE
        ]

        # Unlike matmul, einsum sums in a fixed order, so duplicate vectors get identical scores.
        dot_products = np.einsum("qd,vd->qv", self.queries[active], vectors)
        cosines = dot_products / (self.norms[active, None] * norms)
        cosines[self.query_ids[active, None] == ids] = -np.inf
        scores = np.hstack([self.scores[active], cosines])
        candidate_ids = np.hstack(
            [self.found[active], np.broadcast_to(ids, cosines.shape)]
        )
        top_k = np.lexsort((candidate_ids, -scores))[:, : self.k]
        self.scores[active] = np.take_along_axis(scores, top_k, axis=1)
        self.found[active] = np.take_along_axis(candidate_ids, top_k, axis=1)
