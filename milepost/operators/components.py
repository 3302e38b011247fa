"""Connected components by randomised contraction.

In each iteration every node merges into the neighbour with the lowest random priority, which
shrinks any graph, long chains included, by a constant fraction (Boegeholz, Brand and Todor,
"In-database connected component analysis", ICDE 2020). Once the contracted graph fits the session's
per-task edge limit, a single-task union-find replaces the remaining iterations.
"""

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    greatest,
    least,
    lit,
    min_by,
    when,
    xxhash64,
)

from milepost.session import TASK_EDGES
from milepost.sources.scratch import checkpoint_to_shared_folder


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each node with its connected component.

    ``edges`` holds undirected edges ``(a, b)`` between 64-bit node ids, without self-loops.
    The result has ``node`` and ``component``, which is the id of one of the component's nodes.
    """
    max_task_edges = TASK_EDGES.of(edges.sparkSession)
    edges = checkpoint_to_shared_folder(edges.select("a", "b"))
    leader_mappings = []
    while edges.count() > max_task_edges:
        leaders = checkpoint_to_shared_folder(
            _elect_leaders(edges, seed=len(leader_mappings))
        )
        edges = checkpoint_to_shared_folder(_contract_edges(edges, leaders))
        leader_mappings.append(leaders)

    labels = edges.coalesce(1).mapInArrow(_union_find, "node bigint, component bigint")
    for leaders in reversed(leader_mappings):
        labels = leaders.join(
            labels.withColumnRenamed("node", "leader"), "leader", "left"
        ).select("node", coalesce("component", "leader").alias("component"))
    return labels


def _elect_leaders(edges: DataFrame, seed: int) -> DataFrame:
    a_is_leader = xxhash64("a", lit(seed)) < xxhash64("b", lit(seed))
    candidates = edges.select(
        explode(array("a", "b")).alias("node"),
        when(a_is_leader, col("a")).otherwise(col("b")).alias("leader"),
    )
    priority = xxhash64("leader", lit(seed))
    return candidates.groupBy("node").agg(min_by("leader", priority).alias("leader"))


def _contract_edges(edges: DataFrame, leaders: DataFrame) -> DataFrame:
    return (
        edges.join(leaders.toDF("a", "x"), "a")
        .join(leaders.toDF("b", "y"), "b")
        .filter(col("x") != col("y"))
        .select(least("x", "y").alias("a"), greatest("x", "y").alias("b"))
        .distinct()
    )


def _union_find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    parent: dict[int, int] = {}

    def find_root(node: int) -> int:
        while parent.setdefault(node, node) != node:
            parent[node] = parent[parent[node]]
            node = parent[node]
        return node

    for batch in batches:
        for a, b in zip(batch["a"].to_pylist(), batch["b"].to_pylist()):
            min_root, max_root = sorted((find_root(a), find_root(b)))
            parent[max_root] = min_root
    nodes = list(parent)
    columns = {"node": nodes, "component": [find_root(node) for node in nodes]}
    yield pa.record_batch(
        {name: pa.array(ids, pa.int64()) for name, ids in columns.items()}
    )
