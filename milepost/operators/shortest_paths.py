"""Shortest paths from multiple sources in a graph partitioned into regions.

Relaxing one link per Spark job would take as many jobs as the longest path has links, which is
hundreds on a road network. Instead, each task runs Dijkstra's algorithm on one region for one
bucket of sources, and only improvements that cross into another region trigger another iteration.
A graph within the session's per-task edge limit is treated as one region and needs one iteration.
"""

import heapq
from collections import defaultdict

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, lit, sequence, struct

from milepost.functions.arithmetic import hash_bucket, wide
from milepost.session import TASK_EDGES
from milepost.sources.scratch import checkpoint_to_shared_folder

SOURCES_PER_TASK = 4


def shortest_paths(links: DataFrame, sources: DataFrame) -> DataFrame:
    """Return the minimum ``cost`` from each ``source`` to each reachable ``node``, itself included.

    ``links`` holds directed edges from ``node`` to ``target``, with a non-negative ``cost`` and the
    64-bit ``region`` of ``node``. ``sources`` has one column of distinct node ids.
    """
    links = checkpoint_to_shared_folder(
        links.groupBy("region", "node", "target").agg(F.min("cost").alias("cost"))
    )
    n_buckets = sources.count() // SOURCES_PER_TASK + 1
    best = sources.toDF("source").withColumns({"node": col("source"), "cost": lit(0.0)})
    if links.count() <= TASK_EDGES.of(links.sparkSession):
        single_region = {"region": wide(0)}
        return _search_regions(
            best.withColumns(single_region), links.withColumns(single_region), n_buckets
        ).drop("crossed")

    regions = checkpoint_to_shared_folder(links.select("node", "region").distinct())
    frontier = best
    while not frontier.isEmpty():
        candidates = _search_regions(frontier.join(regions, "node"), links, n_buckets)
        # On equal cost, prefer the route that has already been expanded.
        routes = checkpoint_to_shared_folder(
            candidates.unionByName(best.withColumn("crossed", lit(False)))
            .groupBy("source", "node")
            .agg(F.min(struct("cost", "crossed")).alias("route"))
            .select("source", "node", "route.*")
        )
        best = routes.drop("crossed")
        frontier = routes.filter("crossed").drop("crossed")
    return best


def _search_regions(starts: DataFrame, links: DataFrame, n_buckets: int) -> DataFrame:
    starts = starts.withColumnRenamed("region", "start_region")
    starts = starts.withColumn("share", hash_bucket(n_buckets, "source"))
    links = links.withColumn("share", explode(sequence(wide(0), wide(n_buckets - 1))))
    return (
        starts.groupBy("start_region", "share")
        .cogroup(links.groupBy("region", "share"))
        .applyInArrow(
            _dijkstra, "source bigint, node bigint, cost double, crossed boolean"
        )
    )


def _dijkstra(starts: pa.Table, links: pa.Table) -> pa.Table:
    """Search one region. ``crossed`` marks the nodes that have no outgoing links in it."""
    adjacency = defaultdict(list)
    for link in links.to_pylist():
        adjacency[link["node"]].append((link["target"], link["cost"]))
    queue = sorted(
        (start["source"], start["cost"], start["node"]) for start in starts.to_pylist()
    )
    settled = {}
    while queue:
        source, cost, node = heapq.heappop(queue)
        if (source, node) not in settled:
            settled[source, node] = cost
            for target, link_cost in adjacency.get(node, ()):
                heapq.heappush(queue, (source, cost + link_cost, target))
    return pa.table(
        {
            "source": pa.array([source for source, _ in settled], pa.int64()),
            "node": pa.array([node for _, node in settled], pa.int64()),
            "cost": pa.array(settled.values(), pa.float64()),
            "crossed": pa.array(
                [node not in adjacency for _, node in settled], pa.bool_()
            ),
        }
    )
